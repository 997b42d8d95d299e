"""Score toxicity using averaged subword embeddings and a linear softmax classifier.

Implements the classifier from Joulin et al., "Bag of Tricks for Efficient Text Classification", on
hashed character n-grams, so a misspelt word shares most of its vectors with the correct spelling.
Because a few words can make a long text toxic, the embedding table is pruned before training to
the n-grams that are significantly more frequent in toxic texts. All others map to the zero vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.llm.rows import get_consistent_labels, expand_struct
from ledgerflow.llm.tasks import (
    blocks,
    apply_text_udf,
    make_struct_array,
    sanitise_text,
)
from ledgerflow.llm.words import NgramBags, softmax
from ledgerflow.session import materialise

_NGRAM_LENGTHS = range(3, 6)
_BUCKET_BITS = 20
_BUCKETS = 2**_BUCKET_BITS

# Critical value of the G-test with one degree of freedom at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_LOG_RATIO = 1.0
_PRIOR_COUNT = 4.0
# Compute averages per 100 n-grams to bring the hidden layer close to unit scale.
_AVERAGE_SCALE = 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for `fit_toxicity_model`.

    Attributes:
        max_rows: Maximum number of labelled training texts, split evenly between the classes.
        max_bytes: Maximum total size of the texts, also split evenly. Texts are never truncated.
        dimensions: Embedding size. Each dimension adds at most 4 MB to the model.
        steps: Number of full-batch Adam steps.
        weight_decay: L2 penalty, relative to the loss summed over the texts.
    """

    max_rows: int = 16_000
    max_bytes: int = 32 * 2**20
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected n-gram ``buckets``, and the softmax layer's parameters."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram embedding of each text, or a zero vector if it has no words."""
        return _Shares.of(texts, self.buckets).times(self.embeddings)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return softmax(self.embed(texts) @ self.weights + self.bias)[:, 1]


@dataclass(frozen=True)
class _Shares:
    """Sparse (COO) matrix of the relative frequency of each selected n-gram bucket per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: pa.Array, buckets: np.ndarray) -> "_Shares":
        bucket_to_column = np.full(_BUCKETS, -1, np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        parts = []
        for block, bags in _iter_ngram_bags(texts):
            columns = bucket_to_column[bags.buckets]
            ngrams_per_word = ragged.segment_sums(columns >= 0, bags.word_offsets)
            indices = ragged.concat_ranges(
                ragged.lengths_to_offsets(ngrams_per_word)[bags.words],
                ngrams_per_word[bags.words],
            )
            rows = ragged.parent_indices(
                ragged.segment_sums(ngrams_per_word[bags.words], bags.text_offsets)
            )
            flat_indices, counts = np.unique(
                rows * _BUCKETS + columns[columns >= 0][indices], return_counts=True
            )
            rows, columns = np.divmod(flat_indices, _BUCKETS)
            parts.append(
                (
                    rows + block.start,
                    columns,
                    _AVERAGE_SCALE * counts / bags.sizes[rows],
                )
            )
        return cls(*map(np.concatenate, zip(*parts)), (len(texts), len(buckets)))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = (self.values * column[self.columns] for column in matrix.T)
        return np.column_stack(
            [np.bincount(self.rows, p, self.shape[0]) for p in products]
        )

    def transposed(self) -> "_Shares":
        return _Shares(self.columns, self.rows, self.values, self.shape[::-1])


def _iter_ngram_bags(texts: pa.Array) -> Iterator[tuple[slice, NgramBags]]:
    for block in blocks(texts):
        yield block, NgramBags.of(texts[block], _NGRAM_LENGTHS, _BUCKET_BITS)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a sample of the labelled documents, within the `TrainingConfig` limits.

    Sampling is by text hash, so it is deterministic and duplicate texts count once. Null ids, null
    labels and documents with conflicting labels are excluded. If either class has no examples, the
    model scores every text with the fraction of toxic labels, or 0 if there are none.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    texts = texts.withColumn("draw", F.xxhash64("text", F.lit(config.seed)))
    labelled = materialise(
        texts.select("id", "draw", F.octet_length("text").alias("bytes"))
        .distinct()
        .join(get_consistent_labels(labels, id_column, label_column), "id")
        .select("draw", "bytes", "label")
        .distinct()
    )
    class_sizes = np.zeros(2)
    for row in labelled.groupBy("label").count().collect():
        class_sizes[row.label] = row["count"]
    class_samples = [
        _sample_by_hash(labelled.filter(F.col("label") == y), config) for y in (0, 1)
    ]
    if not all(table.num_rows for table in class_samples):
        zero_params = np.zeros((0, config.dimensions)), np.zeros((config.dimensions, 2))
        return ToxicityModel(
            np.empty(0, np.int64), *zero_params, np.log(class_sizes + [1e-9, 1e-30])
        )

    sample = (
        texts.join(
            F.broadcast(
                docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
            ),
            "draw",
        )
        .select("draw", "label", "text")
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    classes = sample["label"].to_numpy()
    class_weights = class_sizes / class_sizes.sum() / np.bincount(classes)
    return _train(
        sample["text"].combine_chunks(), classes, class_weights[classes], config
    )


def _sample_by_hash(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    byte_budget = config.max_bytes // 2
    eligible = labelled.filter(F.col("bytes") <= byte_budget)
    candidates = eligible.orderBy("draw").limit(config.max_rows // 2).toArrow()
    return candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy()) <= byte_budget
    ).select(["draw", "label"])


def _select_informative_buckets(
    texts: pa.Array, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in toxic texts, and their log-ratios."""
    counts = np.zeros((2, _BUCKETS))
    for block, bags in _iter_ngram_bags(texts):
        # Deduplicate words within each text so that repetition cannot inflate significance.
        stride = len(bags.word_offsets)
        pairs = np.unique(
            ragged.parent_indices(np.diff(bags.text_offsets)) * stride + bags.words
        )
        offsets = np.searchsorted(pairs, np.arange(len(bags.text_offsets)) * stride)
        deduplicated_bags = replace(bags, words=pairs % stride, text_offsets=offsets)
        for y in (0, 1):
            counts[y] += deduplicated_bags.sum_per_bucket(classes[block] == y, _BUCKETS)

    candidate_buckets = np.flatnonzero(counts[1])
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts = counts[:, candidate_buckets]
    expected = class_fractions * counts.sum(axis=0)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_clean, log_toxic = np.log(counts / class_fractions + _PRIOR_COUNT)
    is_informative = (g_statistic > _CHI_SQUARE_THRESHOLD) & (
        log_toxic - log_clean > _MIN_LOG_RATIO
    )
    return candidate_buckets[is_informative], (log_toxic - log_clean)[is_informative]


def _train(
    texts: pa.Array,
    classes: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimising weighted cross-entropy.

    Each embedding is a trainable vector scaled by its bucket's log-ratio, so the most informative
    n-grams are regularised least.
    """
    buckets, log_ratios = _select_informative_buckets(texts, classes)
    features = _Shares.of(texts, buckets)
    scale = log_ratios[:, None]
    rng = np.random.default_rng(config.seed)
    vectors = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.zeros(2)
    adam_state = [
        (p, np.zeros_like(p), np.zeros_like(p)) for p in (vectors, weights, bias)
    ]
    targets = np.eye(2)[classes]
    decay = config.weight_decay / len(texts)

    for step in range(1, config.steps + 1):
        # Averaging is linear, so the output weights can be applied to the embedding table first.
        errors = softmax(features.times(scale * vectors @ weights) + bias) - targets
        errors *= sample_weights[:, None]
        bucket_errors = scale * features.transposed().times(errors)
        gradients = (
            bucket_errors @ weights.T + decay * vectors,
            vectors.T @ bucket_errors + decay * weights,
            errors.sum(axis=0),
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            adam_state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            parameter -= config.learning_rate * first_moment / (1 - 0.9**step) / rms
    return ToxicityModel(buckets, (scale * vectors).astype(np.float32), weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least the threshold, else 0).

    Existing columns with these names are overwritten. The score depends only on the full text, so
    duplicate rows score identically. Null or empty text scores the same as any text with no
    informative n-grams. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        score = broadcast_model.value.score(texts)
        return make_struct_array(
            score=score, predicted=(score >= threshold).astype(np.int32)
        )

    prediction = apply_text_udf(
        docs.sparkSession, predict_batch, text_column, "score double, predicted int"
    )
    return expand_struct(docs, prediction)

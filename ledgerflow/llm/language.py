"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors. The model is a matrix of
log-probabilities whose size depends only on the number of languages, so it is broadcast and
scoring needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import unique_column_name, expand_struct
from ledgerflow.llm.tasks import (
    blocks,
    apply_text_udf,
    ship_package,
    make_struct_array,
    sanitise_text,
)
from ledgerflow.llm.words import NgramBags, softmax
from ledgerflow.session import materialise

UNDETERMINED = "und"
# Limits the broadcast matrix to 128 MB.
MAX_LANGUAGES = 512

_NGRAM_LENGTHS = range(1, 5)
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes with their log priors and per-bucket n-gram log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior; ties go to the first code."""
        if not self.languages:
            return make_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        bags = NgramBags.of(texts, _NGRAM_LENGTHS, _BUCKET_BITS)
        log_likelihoods = np.column_stack(
            [bags.sum_per_text(row) for row in self.log_probabilities]
        )
        # Each n-gram length covers the same text, so average them to avoid overcounting evidence.
        posterior = softmax(self.log_priors + log_likelihoods / len(_NGRAM_LENGTHS))
        predictions = pa.array(self.languages).take(posterior.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return make_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, posterior.max(axis=1), 0.0),
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5
) -> LanguageModel:
    """Fit the model on all rows that have a language label and at least one letter.

    Duplicate rows are counted each time they occur.

    Args:
        smoothing: The pseudocount added to every bucket of the language with the least text. It is
            scaled up proportionally for larger languages, so an unseen n-gram favours none of them.

    Raises:
        ValueError: There are more than `MAX_LANGUAGES` languages.
    """
    ship_package(docs.sparkSession)
    counts_df = materialise(
        docs.select(
            F.col(language).cast("string").alias("lang"),
            sanitise_text(text).alias("text"),
        )
        .filter(F.col("lang").isNotNull())
        .mapInArrow(_count_ngrams, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    language_rows = counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language} names more than {MAX_LANGUAGES} languages."
        )
    if not language_rows:
        return LanguageModel([], np.empty(0), np.empty((0, _BUCKETS)))

    languages = sorted(row.lang for row in language_rows)
    counts_table = counts_df.toArrow()
    matrix = np.zeros((len(languages), _BUCKETS + 1))
    row_indices = pc.index_in(counts_table["lang"], pa.array(languages))
    matrix[row_indices.to_numpy(), counts_table["bucket"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()
    ngram_counts = matrix[:, :_BUCKETS]
    doc_counts = matrix[:, _BUCKETS]
    totals = ngram_counts.sum(axis=1, keepdims=True)
    alpha = smoothing / totals.min()
    probs = (ngram_counts / totals + alpha) / (1 + alpha * _BUCKETS)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(probs).astype(np.float32),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language; an extra final bucket holds the document count."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    for batch in batches:
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}")
        for language in batch["lang"].filter(has_letter).unique().to_pylist():
            texts = batch["text"].filter(
                pc.and_(has_letter, pc.equal(batch["lang"], language))
            )
            counts[language][_BUCKETS] += len(texts)
            for block in blocks(texts):
                bags = NgramBags.of(texts[block], _NGRAM_LENGTHS, _BUCKET_BITS)
                unit_weights = np.ones(block.stop - block.start)
                counts[language][:_BUCKETS] += bags.sum_per_bucket(
                    unit_weights, _BUCKETS
                )
            if len(counts) > MAX_LANGUAGES:
                yield _to_sparse_batch(*counts.popitem())
    yield from (_to_sparse_batch(language, row) for language, row in counts.items())


def _to_sparse_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    columns = [
        pa.repeat(language, len(buckets)),
        buckets,
        counts[buckets].astype(np.int64),
    ]
    return pa.record_batch(columns, ["lang", "bucket", "n"])


def _predict_language(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        text,
        "lang_pred string, score double",
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred`` and ``score``, the prediction's probability.

    A text that is null or has no letters gets `UNDETERMINED` and a score of 0, as does every text
    if the model had no training data. The prediction depends only on the full text, so duplicate
    rows get the same result. Ties go to the first language code. Empty input returns no rows.
    """
    return expand_struct(docs, _predict_language(docs.sparkSession, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If the model has none, it cannot
    classify anything, so the default only drops texts without letters.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitise_text(text).rlike(r"\p{L}"))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    pred_col = unique_column_name(docs, "_language")
    return (
        docs.withColumn(pred_col, _predict_language(docs.sparkSession, model, text))
        .filter(
            F.col(pred_col)["lang_pred"].isin(sorted(allowed))
            & (F.col(pred_col)["score"] >= min_score)
        )
        .drop(pred_col)
    )

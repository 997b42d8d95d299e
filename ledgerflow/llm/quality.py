"""Quality filtering with two fixed rules, followed by an isolation forest on the rule statistics.

The texts are read once. All later steps use a narrow table of counts: the forest's subsamples are
drawn from the whole table, and the threshold is calibrated on all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.llm.isolation_forest import IsolationForest
from ledgerflow.llm.rows import get_consistent_labels, expand_struct
from ledgerflow.llm.tasks import apply_text_udf, ship_package, make_struct_array
from ledgerflow.llm.words import Words, to_utf8_buffers
from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialise

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_punctuation",
    "n_symbol_words",
    "n_doubled_words",
)

_IS_SYMBOL = np.array([byte in SYMBOLS for byte in range(256)])
_IS_PUNCTUATION = np.array(
    [32 < byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
# Smooth ratios with a prior of this many typical words, so shortness alone is not anomalous.
_PRIOR_WORDS = 20
_PRIOR_WORD_LENGTH = 5
_THRESHOLD_STEPS = 1000


def add_rule_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `STATISTICS` count columns (all 0 for null or empty text) and ``base_failed``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated 5-gram. A text fails the base rules if it has fewer than `MIN_WORDS` words
    or if repeated 5-grams cover more than `MAX_REPEATED_PERCENT` percent of its words.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    stats_df = expand_struct(
        docs, apply_text_udf(docs.sparkSession, _compute_text_statistics, text, schema)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    offsets = words.starts[words.first]
    raw_data, raw_offsets = to_utf8_buffers(texts)
    lines_per_text = [
        [line for line in raw_data[start:stop].tobytes().split(b"\n") if line.strip()]
        for start, stop in zip(raw_offsets, raw_offsets[1:])
    ]
    tokens = words.as_arrow()
    is_doubled = np.append(np.asarray(pc.equal(tokens[1:], tokens[:-1])), False)[
        : len(tokens)
    ]
    is_doubled[words.first[1:][words.counts > 0] - 1] = False
    return make_struct_array(
        n_words=words.counts,
        word_chars=ragged.segment_sums(data & 0xC0 != 0x80, offsets) - words.counts,
        n_symbols=ragged.segment_sums(_IS_SYMBOL.take(data), offsets),
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=_count_repeated_window_words(words),
        n_lines=[len(lines) for lines in lines_per_text],
        n_upper_words=ragged.segment_sums(
            np.asarray(pc.utf8_is_upper(tokens)), words.first
        ),
        n_punctuation=ragged.segment_sums(_IS_PUNCTUATION.take(data), offsets),
        n_symbol_words=ragged.segment_sums(
            _IS_SYMBOL.take(data[words.starts[:-1]]), words.first
        ),
        n_doubled_words=ragged.segment_sums(is_doubled, words.first),
    )


def _count_repeated_window_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated `REPEAT_WINDOW`-word window.

    Windows are extended one word at a time, dropping those that are unique within their text.
    """
    word_ids = words.as_arrow().dictionary_encode().indices.to_numpy()
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = ragged.concat_ranges(words.first[:-1], window_counts)
    group_ids = ragged.parent_indices(window_counts)
    for offset in range(REPEAT_WINDOW):
        prefix_keys = pa.array(group_ids * len(word_ids) + word_ids[starts + offset])
        group_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return ragged.segment_sums(covered, words.first)


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Convert the counts to smoothed ratios, all scaled so that a difference of 1 is large."""
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    smoothed_words = counts["n_words"] + _PRIOR_WORDS
    smoothed_chars = counts["word_chars"] + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    return np.column_stack(
        [
            smoothed_chars / smoothed_words / _PRIOR_WORD_LENGTH,
            counts["n_symbols"] / smoothed_words,
            counts["n_repeat_words"] / smoothed_words,
            counts["n_upper_words"] / smoothed_words,
            counts["n_symbol_words"] / smoothed_words,
            counts["n_doubled_words"] / smoothed_words,
            counts["n_punctuation"] / smoothed_chars,
            counts["n_dup_lines"] / (counts["n_lines"] + _PRIOR_WORDS),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is dropped."""

    forest: IsolationForest
    threshold: float


def _with_anomaly_score(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly_scores(_build_features(batch)))

    ship_package(statistics.sparkSession)
    return statistics.withColumn(
        "anomaly", F.arrow_udf(score_batch, "double")(F.struct(*STATISTICS))
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label: str = "quality",
    num_trees: int = 128,
    sample_size: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit an isolation forest on the rows that pass the base rules and calibrate its threshold.

    The threshold minimises errors on the labelled rows, where 1 is good and 0 is bad. Null and
    conflicting labels are ignored. Unless both classes are present, no row is flagged as anomalous.

    Args:
        statistics: The output of `add_rule_statistics`.
        sample_size: The number of samples per tree. Small subsamples are part of the method, as
            they stop clusters of anomalies from masking each other. In total,
            ``num_trees * sample_size`` rows are sampled.
    """
    passing_df = statistics.filter(~F.col("base_failed"))
    passing_df = passing_df.select(F.col(id_column).alias("id"), *STATISTICS)
    sample_key = F.xxhash64("id", *STATISTICS, F.lit(seed))
    sample_df = (
        passing_df.distinct()
        .orderBy(sample_key)
        .limit(num_trees * sample_size)
        .select(F.struct("*"))
    )
    features = _build_features(sample_df.toArrow().column(0).combine_chunks())
    forest = IsolationForest.grow(features, num_trees, sample_size, seed)

    labelled_df = lookup_join(
        passing_df, get_consistent_labels(labels, id_column, label), ["id"], "inner"
    )
    score_bin = F.floor(F.col("anomaly") * _THRESHOLD_STEPS).alias("step")
    histogram = np.zeros((2, _THRESHOLD_STEPS), np.int64)
    for row in (
        _with_anomaly_score(labelled_df, forest)
        .groupBy("label", score_bin)
        .count()
        .collect()
    ):
        histogram[row.label, row.step] = row["count"]
    return QualityModel(forest, _best_threshold(*histogram))


def _best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the median of the thresholds that minimise errors, given per-label histograms."""
    if not (bad_counts.any() and good_counts.any()):
        return 1.0
    errors = (
        ragged.lengths_to_offsets(bad_counts)
        + good_counts.sum()
        - ragged.lengths_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly`` and ``kept`` to the output of `add_rule_statistics`, without a shuffle."""
    passes_filter = ~F.col("base_failed") & (F.col("anomaly") < model.threshold)
    return _with_anomaly_score(statistics, model.forest).withColumn(
        "kept", passes_filter
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit and apply a quality model, reading the texts only once.

    Returns one row per input row with its id, counts and classification; other columns are dropped.
    Every row is classified on its full text alone, including rows with a null or duplicate id. A
    null or empty text fails the base rules. Empty input returns no rows.
    """
    docs_with_stats = add_rule_statistics(docs.select(id_column, text), text)
    statistics = materialise(
        docs_with_stats.select(id_column, *STATISTICS, "base_failed")
    )
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, id_column)
    )

"""Tests for quality rule statistics and the isolation forest. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.isolation_forest import IsolationForest
from ledgerflow.llm.quality import classify_quality, add_rule_statistics
from ledgerflow.llm.queries import read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, collect_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_rule_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b\n", "#é\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e " + generate_text(40, 1),
        generate_text(300_000, 2),
    ] * 2
    stats_df = add_rule_statistics(with_conflicting_columns(documents(spark, texts)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(stats_df["doc_id", *COUNT_COLUMNS], expected)


def test_isolation_forest_scores_outliers_higher():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 0], [0, -8, 8]]]
    )
    scores = IsolationForest.grow(
        points, trees=100, sample_size=256, seed=0
    ).anomaly_scores(points)
    assert (
        scores[-2:].min() > np.quantile(scores[:-2], 0.99) and np.median(scores) < 0.5
    )


def test_held_out_predictions_match_labels(spark, data_root):
    docs, labels_df = (
        read(spark, str(data_root / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    classified_df = classify_quality(docs, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    retention_df = (
        classified_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_by_label = dict(collect_tuples(retention_df))
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_handles_edge_case_rows_and_labels(spark, either_size):
    rows = [(n, generate_text(60, n)) for n in range(60)]
    rows += [
        (60, "$$$ ".join(words(generate_text(60, 1)))),
        (None, generate_text(60, 1)),
        (61, None),
        rows[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(n, 1) for n in range(60)] + [
        (60, 0),
        (60, 0),
        (3, 0),
        (None, 0),
        (4, None),
    ]
    classified_df = classify_quality(docs, frame(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        classified_df["doc_id", "kept"],
        [(doc_id, doc_id not in (60, 61)) for doc_id, _ in rows],
    )
    unlabelled_df = classify_quality(docs, frame(spark, [], LABEL_SCHEMA))
    assert collect_tuples(unlabelled_df.filter("NOT kept")[["doc_id"]]) == [(61,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            documents(spark, []), frame(spark, [(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )

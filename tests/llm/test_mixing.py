"""Tests for entropy balancing and rounding sampling rates to integer copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_copies,
)
from ledgerflow.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, collect_tuples

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, sum(source_sizes.values())
    while weights:
        allocations = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (
            capped_sources := [
                s for s in weights if allocations[s] > 3 * source_sizes[s]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_balanced(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(r.copies <= 3 and abs(r.copies - r.rate) < 1 for r in source_rows)
        assert sum(r.rate * r.size for r in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert abs(sum(r.copies * r.size for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )
        tilts = [
            math.log(r.rate) / r.size
            for r in source_rows
            if r.size and 1e-200 < r.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def corpus(doc_counts):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    sizes = [1 + int(rng.lognormvariate(3, 1.2)) for _ in sources]
    return [(n, "w " * sizes[n], None, source) for n, source in enumerate(sources)]


def test_sample_mix_meets_source_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert_balanced(rows)
    target_ratios = Counter()
    for row in rows:
        target_ratios[row.source] += row.taken / row.target
    assert all(abs(ratio - 1) < 0.02 for ratio in target_ratios.values())


def test_handles_skewed_capped_null_and_empty_sources(spark, either_size):
    rows = corpus(
        {"hot": 1500, "Z": 2, "": 150, "é": 1, None: 120, "😀": 400, "～": 90}
    )
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    rows += [(5000, None, None, "void"), (5001, "w " * 100_000, None, "hot")]
    docs = with_conflicting_columns(documents(spark, rows))
    plan_rows = plan_copies(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect()
    expected_sizes = [(doc_id, len(words(text))) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in plan_rows], expected_sizes)
    assert_balanced(plan_rows)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, corpus({"a": 60, "b": 20}) * 2))
    weights_df = assign_cyclic_weights(docs, (1, 2))
    copy_counts = Counter()
    for doc_id, count in collect_tuples(
        plan_copies(docs, weights_df)["doc_id", "copies"]
    ):
        copy_counts[doc_id] += count
    rows_by_id = {row[0]: row for row in collect_tuples(docs)}
    expected = [rows_by_id[doc_id] for doc_id in copy_counts.elements()]
    assert_same_rows(mix_sources(docs.repartition(7), weights_df), expected)


def test_applies_explicit_weights_and_budget_with_uniform_rates(spark):
    docs = documents(spark, [(n, "w " * 10, None, "abcd"[n % 4]) for n in range(400)])
    weights_df = frame(
        spark,
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", None), ("x", 9.0)],
        WEIGHT_SCHEMA,
    )
    plan_df = plan_copies(docs, weights_df, MixConfig(budget=0.5, tilt_by_size=False))
    sampled_sizes = dict(collect_tuples(plan_df.groupBy("source").sum("taken")))
    assert sampled_sizes == {"a": 1500, "b": 500, "c": 0, "d": 0}
    assert plan_df.select("source", "rate").distinct().count() == 4


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_is_unchanged(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))), docs)

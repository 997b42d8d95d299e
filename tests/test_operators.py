"""Compare the generic operators with brute-force results, with and without skew handling."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import joins, keyed, ordered
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.nearest import nearest_join
from tests.support import assert_same_rows, frame, settings, collect_tuples


def generate_skewed_rows(seed, num_rows, hot_key):
    rng = random.Random(seed)
    keys = [hot_key, hot_key, None, *range(5)]
    return [(rng.choice(keys), rng.choice([None, *range(9)])) for _ in range(num_rows)]


def largest_task_share(df):
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            row[-1]
            for row in collect_tuples(df.withColumn("task", F.spark_partition_id()))
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, as_if_large, how):
    facts_df = frame(spark, generate_skewed_rows(1, 300, hot_key=1), "k int, v int")
    lookup_df = frame(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")], "k int, w string"
    )
    assert_same_rows(
        joins.lookup_join(facts_df, lookup_df, ["k"], how),
        facts_df.join(lookup_df, "k", how),
    )


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, as_if_large):
    left_df = frame(spark, generate_skewed_rows(1, 120, hot_key=1), "k int, v int")
    right_df = frame(spark, generate_skewed_rows(2, 120, hot_key=2), "k int, w int")
    assert_same_rows(
        joins.many_to_many_join(left_df, right_df, ["k"]), left_df.join(right_df, "k")
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "id DIV 10000 AS k"
    )
    joined_df = joins.lookup_join(
        duplicates_df, spark.range(5).selectExpr("id AS k", "id AS w"), ["k"]
    )
    numbered_df = ordered.number_rows(
        duplicates_df.withColumn("v", F.col("k")), ["k"], ["v"], "n"
    )
    assert largest_task_share(joined_df) < 0.35
    assert largest_task_share(numbered_df) < 0.35
    assert sorted(row[-1] for row in collect_tuples(numbered_df)) == list(
        range(1, 6401)
    )


def test_scan_groups_matches_brute_force(spark, either_size):
    rows = generate_skewed_rows(3, 400, hot_key=1) + [(77, 1), (77, None), (78, 5)]
    scans = {
        "position": ordered.aggregate_preceding(F.sum, F.lit(1)),
        "highest": ordered.aggregate_preceding(F.max, F.col("v")),
        "size": ordered.aggregate_group(F.sum, F.lit(1)),
        "previous": ordered.lag_value(F.col("v")),
        "next": ordered.lead_value(F.col("v")),
    }
    expected = []
    for key in {k for k, _ in rows}:
        values = sorted((v for k, v in rows if k == key), key=lambda v: (v is None, v))
        padded = [None, *values, None]
        for i, value in enumerate(values):
            preceding_max = max((v for v in values[:i] if v is not None), default=None)
            expected.append(
                (
                    key,
                    value,
                    i or None,
                    preceding_max,
                    len(values),
                    padded[i],
                    padded[i + 2],
                )
            )
    result_df = ordered.scan_groups(
        frame(spark, rows, "k int, v int"), ["k"], ["v"], scans
    )
    assert_same_rows(result_df, expected)


def test_nearest_join_matches_brute_force(spark, either_size):
    start = dt.date(1969, 11, 1)
    offsets = {
        1: [0, 1, 3, 6, 70, 135, 201, 268, 600],
        2: [40],
        3: [-700_000, 2_000_000],
    }
    right_rows = [
        (k, start + dt.timedelta(n), n or None) for k in offsets for n in offsets[k]
    ]
    days = [
        None,
        *(start + dt.timedelta(n) for n in [*range(-40, 650), 650_000, 650_001]),
    ]
    left_rows = [(key, day) for key in (1, 2, 3, 4, None) for day in days]

    def find_nearest(key, day):
        candidates = [row[1:] for row in right_rows if row[0] == key and day]
        return min(
            candidates, key=lambda c: (abs(c[0] - day), c[0]), default=(None, None)
        )

    left_df = frame(spark, left_rows, "k int, day date")
    right_df = frame(
        spark, [*right_rows, (None, start, 1), (4, None, 1)], "k int, seen date, v int"
    )
    joined_df = nearest_join(left_df, right_df, ["k"], "day", "seen")
    assert_same_rows(joined_df, [(*row, *find_nearest(*row)) for row in left_rows])


def test_update_from_writes_nulls_and_skips_null_keys(spark):
    target_df = frame(spark, [(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    source_df = frame(
        spark, [(1, None, 7), (3, "x", 8), (None, "y", 9)], "k int, v string, n int"
    )
    expected = [(1, None, 7), (2, "b", None), (None, "c", None)]
    assert_same_rows(keyed.update_from(target_df, source_df, ["k"]), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark, either_size):
    chain = range(300)
    star = range(1000, 1100)
    cycle = range(2000, 2007)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[50], leaf) for leaf in star],
        (9999, 9999),
        (5, None),
    ]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]])] * 2
    components = {}
    for node, component_id in collect_tuples(
        connected_components(frame(spark, edges, "a long, b long"))
    ):
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(cycle),
    ]

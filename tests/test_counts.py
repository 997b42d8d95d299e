"""Test that value counts are exact and task size stays bounded as the input grows."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.counts import partial_counts
from ledgerflow.profiling.keys import profile_columns
from ledgerflow.profiling.relations import Relation, key, build_match_histogram
from tests.support import assert_same_rows


def count_pre_aggregation_tasks(df, capsys):
    """Return the total number of shuffle partitions upstream of the first hash aggregation."""
    df.explain()
    upstream_plan = capsys.readouterr().out.rpartition("HashAggregate")[2]
    return sum(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", upstream_plan))
    )


@pytest.mark.parametrize(
    "value", ["n", "string(n)", "CAST(n AS DECIMAL(17,2))", "array(n)"]
)
def test_partial_counts_sum_to_exact_totals_across_blocks(spark, as_if_large, value):
    numbers_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id", "nullif(id % 700, 3) AS n"
    )
    df = numbers_df.selectExpr("id % 3 AS side", f"{value} AS value")
    counts_df = partial_counts(df, ["value"], block_bytes=200_000)
    totals_df = counts_df.groupBy(*df.columns).agg(F.sum("count"))
    assert_same_rows(totals_df, df.groupBy(*df.columns).count())


def test_frequent_value_is_pre_aggregated_before_shuffle(spark, as_if_large):
    df = spark.range(0, 50_000, 1, 2).select(F.lit(7).alias("value"))
    assert_same_rows(partial_counts(df, ["value"]), [(7, 25_000), (7, 25_000)])


@pytest.mark.parametrize("rows", [10**8, 10**9])
def test_join_key_counting_bounds_task_size(spark, capsys, rows):
    tables = {"child": spark.range(rows), "parent": spark.range(10)}
    histogram = build_match_histogram(
        tables, [Relation(key("child", "id"), key("parent", "id"))]
    )
    assert count_pre_aggregation_tasks(histogram, capsys) >= rows / 10**6


@pytest.mark.parametrize("rows", [10**8, 10**9])
def test_column_profiling_bounds_task_size(spark, capsys, rows):
    assert (
        count_pre_aggregation_tasks(profile_columns(spark.range(rows)), capsys)
        >= rows / 10**6
    )

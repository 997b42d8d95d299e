"""Tests for physical plan properties that matter only at scale."""

import inspect
import re

import pytest

from ledgerflow.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerflow.plans.catalog import JOBS
from ledgerflow.rates.sql_function import register_conversion_function
from ledgerflow.schemas import RATES
from ledgerflow.sources.inputs import read_table
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    lose_shuffle_output,
    settings,
)

REPORTS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]
REPORTS += ["rate_mean_update_one", "rates_backfill_inverse"]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_dir, explain, name
):
    plan = explain(JOBS[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("rates_in_period", "GreaterThanOrEqual(conversion_date,2019-12-01)"),
        ("rates_by_source", "EqualTo(exchgrates_source,EXTERNAL_APP)"),
        ("revenue_by_product_type", "EqualTo(status,Active)"),
        ("top_invoiced_users", "ReadSchema: struct<userid:bigint,duedate:string>"),
        ("top_invoiced_users", "StringContains(duedate,/2018)"),
        ("invoices_in_period", "StringContains(duedate,/2018)"),
        ("revenue_by_billed_product", "StringContains(duedate,/2019)"),
        ("user_invoice_history", "10, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, sample_dir, explain, name, expected
):
    assert expected in explain(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["rate_lookups_answer", "rates_mirror"])
def test_materialized_result_is_not_recomputed(spark, awkward_dir, explain, name):
    assert not re.search("Join|Window", explain(JOBS[name](spark, awkward_dir)))


def test_filtered_date_column_is_parsed_once(spark, sample_dir, explain):
    assert (
        explain(JOBS["top_invoiced_users"](spark, sample_dir)).count("regexp_replace")
        == 1
    )


def test_linkage_uses_one_shuffle_and_no_intermediate_writes(
    spark, awkward_dir, explain
):
    plan = explain(JOBS["invoice_product_linkage"](spark, awkward_dir))
    assert plan.count("Exchange") == 1 and "intermediate" not in plan


@pytest.mark.parametrize("hot_key_rows", ["6", "1000"])
def test_linkage_is_unchanged_when_skewed_users_are_split(
    spark, sample_dir, hot_key_rows
):
    expected = JOBS["invoice_product_linkage"](spark, sample_dir).toArrow()
    with settings(spark, {**LARGE_TABLE_CONF, HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_same_rows(JOBS["invoice_product_linkage"](spark, sample_dir), expected)


def test_sql_function_supports_aqe_skew_join(spark, sample_dir, explain):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        register_conversion_function(read_table(spark, sample_dir, RATES))
        total_df = spark.sql(
            """SELECT sum(convert_currency(id, DATE '2020-01-01' + zero, 1 + zero, 53 + zero))
            FROM (SELECT id, CAST(id DIV 1000000 AS INT) AS zero FROM range(0, 100000, 1, 8))"""
        )
        total_df.collect()
    assert explain(total_df).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize(
    "name", ["conversion_restatement", "purchase_labels", "active_products"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, as_if_large, name
):
    result_df = JOBS[name](spark, awkward_dir)
    expected = list(map(tuple, result_df.collect()))
    lose_shuffle_output(spark)
    assert_same_rows(list(map(tuple, result_df.collect())), expected)

"""Scan-level sampling detects hot keys without computing derived columns for every row.

All invoice lines in this module are synthetic test data.
"""

import re

import pytest

from ledgerflow.operators import skew
from ledgerflow.plans import billing, deliveries
from ledgerflow.plans.catalog import get_expected_sql
from tests.support import assert_matches_sql, assert_same_rows, settings, write_tables


@pytest.mark.parametrize(
    "job", [billing.purchase_labels, deliveries.invoice_delivery_merge]
)
def test_sampling_runs_before_date_parsing(spark, sample_dir, monkeypatch, capsys, job):
    monkeypatch.setattr(skew, "_heaviest", lambda counts, keys, load: counts.explain())
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "1000"}):
        job(spark, sample_dir)
    first_plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    plan_nodes = re.findall(r"- (Sample|Generate|Filter|FileScan) ", first_plan)
    assert plan_nodes == ["Generate", "Filter", "FileScan"]


def test_detects_duplicate_rows_and_null_hot_keys_across_small_files(spark, tmp_path):
    key_expr = "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE xxhash64(id) END AS k"
    spark.range(0, 50_000, numPartitions=20).selectExpr(key_expr).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "4000"}):
        hot_df, _ = skew.find_hot_keys(df, ["k"], at_scan=True).split(df)
    assert_same_rows(hot_df.groupBy("k").count(), [(-1, 10_000), (None, 10_000)])


def test_labels_skewed_products_from_extract_or_store(spark, tmp_path, as_if_large):
    lines = [
        (1, 1, "Domain", relid, "a.test", None, "1/2/2020") for relid in (7, None)
    ] * 20
    lines += [(None, 1, None, 7, None, None, None), (2, 2, "", 0, "", None, "1/1/2020")]
    input_dir = write_tables(tmp_path, {"stg_invoice": lines})
    store_dir = f"{tmp_path}/store"
    billing.invoice_table_build(spark, input_dir, store_dir)
    for source_dir in (input_dir, store_dir):
        labelled_df = billing.purchase_labels(spark, source_dir)
        assert_matches_sql(
            labelled_df, input_dir, get_expected_sql(billing.purchase_labels)
        )

"""Sequential jobs on a shared store read earlier output, lose no data and limit rewrites."""

import datetime as dt
import json
from decimal import Decimal
from functools import partial

import pytest

from ledgerflow.cli import main
from ledgerflow.operators.integrity import LoadRejectedError
from ledgerflow.plans import (
    billing,
    deliveries,
    profiles,
    rate_audits,
    rates,
    service,
    upkeep,
)
from ledgerflow.plans.catalog import get_expected_sql
from ledgerflow.rates.changes import get_latest_changes
from ledgerflow.rates.means import refresh_means
from ledgerflow.rates.storage import BUCKETS_SETTING
from ledgerflow.schemas import CHANGES, RATE_KEY, RATES
from ledgerflow.sources.inputs import read_table
from ledgerflow.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    collect_tuples,
    write_tables,
)

DAY = dt.date(2021, 3, 1)
NOON = dt.datetime(2021, 6, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def measure_job_writes(store, table, job):
    folders_before = set(store.snapshot().folders(table))
    job()
    new_folders = set(store.snapshot().folders(table)) - folders_before
    return len(new_folders), store.spark.read.parquet(*new_folders).count()


def test_sequential_rate_jobs_preserve_all_but_deleted_rows(spark, awkward_dir, store):
    changes_df = get_latest_changes(read_table(spark, awkward_dir, CHANGES))
    deleted_keys = set(collect_tuples(changes_df.filter("op = 'delete'")[RATE_KEY]))
    keys = set(
        collect_tuples(rates.rate_table_build(spark, awkward_dir, store.root)[RATE_KEY])
    )
    for job in (
        service.rate_submissions_ingest,
        rates.external_quotes_append,
        rates.rates_keyed_update,
        rates.rates_mirror,
        rates.rates_mirror,
        rates.rate_changes_merge,
        rates.rates_backfill_inverse,
        rates.rate_mean_update_one,
        rates.rate_means_refresh,
    ):
        previous_version = store.snapshot().version
        job(spark, awkward_dir, out_dir=store.root)
        stored_df = store.read(RATES.name, schema=RATES.schema)
        previous_keys = keys
        keys = set(collect_tuples(stored_df[RATE_KEY]))
        assert (
            store.snapshot().version > previous_version
            and len(keys) == stored_df.count()
        )
        assert previous_keys - keys <= (
            deleted_keys if job is rates.rate_changes_merge else set()
        )
        if job in (rates.rate_changes_merge, rates.rate_means_refresh):
            assert_same_rows(stored_df, refresh_means(stored_df))
    assert (
        rates.rates_backfill_inverse(spark, store.root).filter("backfilled").isEmpty()
    )
    assert (
        rate_audits.yearly_mean_audit(spark, store.root).filter("NOT agrees").isEmpty()
    )
    assert service.rates_json_export(spark, store.root).count() == len(keys)


@pytest.mark.parametrize(
    "job",
    [
        rates.rate_changes_merge,
        rates.external_quotes_append,
        service.rate_submissions_ingest,
    ],
)
def test_initial_run_commits_once_without_rewrites(spark, awkward_dir, store, job):
    job(spark, awkward_dir, out_dir=store.root)
    assert store.snapshot().version == 1 and store.superseded_folders() == []


def test_replayed_quotes_return_no_rows(spark, awkward_dir, store):
    first_df, second_df = (
        rates.external_quotes_append(spark, awkward_dir, store.root) for _ in "12"
    )
    assert first_df.count() > 0 and second_df.isEmpty()


@pytest.mark.parametrize(
    ("job", "stages"),
    [
        (
            upkeep.rate_store_upkeep,
            "build deliveries submissions changes inverses means",
        ),
        (upkeep.rate_store_answers, "build submissions submissions report"),
        (upkeep.billing_store_upkeep, "build deliveries deliveries report"),
    ],
)
def test_stages_can_run_individually(spark, awkward_dir, store, job, stages):
    for stage in stages.split():
        result_df = job(spark, awkward_dir, store.root, stage)
    assert_matches_sql(result_df, awkward_dir, get_expected_sql(job))
    with pytest.raises(ValueError, match="Unknown stage"):
        job(spark, awkward_dir, store.root, "polish")


def test_cli_runs_ingest_lookup_and_conversion_against_store(tmp_path, store):
    payload = json.dumps(dict(zip(RATES.columns, [str(DAY), 1, 3, 5])))
    lines = [
        (n, n % 2, "Domain", 7, "a.test", Decimal(n), f"{n}/2/2020") for n in (1, 2, 3)
    ]
    tables = {
        "currency_d": [(1, "A"), (2, "B"), (3, "C")],
        RATES.name: [(DAY, 1, 2, Decimal(4))],
        "rate_submissions": [(1, NOON, payload)],
        "lookup_requests": [(1, NOON, DAY, 1, 3), (2, NOON, DAY, 3, 1)],
        "conversion_requests": [(1, NOON, Decimal(100), DAY, 2, 1)],
        "stg_invoice": lines,
    }
    input_dir = write_tables(tmp_path, tables)

    def run_cli(job, *args):
        assert main([job, "--output", store.root, "--show", "0", "--input", *args]) == 0

    run_cli("rate_table_build", input_dir)
    for outcome in ("accepted", "duplicate"):
        run_cli("rate_submissions_ingest", input_dir)
        assert collect_tuples(store.read("submission_outcomes")[["outcome"]]) == [
            (outcome,)
        ]
    run_cli("rate_lookups_answer", store.root, input_dir)
    statuses = dict(
        collect_tuples(store.read("lookup_responses")["lookup_id", "status"])
    )
    assert statuses == {1: "found", 2: "not_found"}
    run_cli("amounts_convert", store.root, input_dir)
    assert collect_tuples(store.read("amounts_convert")[["converted_amount"]]) == [
        (25,)
    ]

    run_cli("invoice_table_build", input_dir)
    run_cli("user_invoice_history", store.root, "--userid", "1")
    history_df = store.read("user_invoice_history")["invoiceid", "purchase_type"]
    assert_same_rows(history_df, [(1, "new"), (3, "renew")])


def test_billing_reports_read_stored_tables(spark, sample_dir, store):
    report_df = billing.billing_report_run(spark, sample_dir, store.root)
    relationships_df = profiles.relationship_report(spark, store.root)
    assert_same_rows(relationships_df, store.read("relationship_report"))
    revenue_df = billing.revenue_by_product_type(spark, store.root).filter(
        "duedate = '2019-10-01'"
    )
    assert_same_rows(revenue_df[report_df.columns], report_df)
    august_df = store.read("invoice").filter(
        "duedate BETWEEN '2018-08-01' AND '2018-08-31'"
    )
    assert_same_rows(
        billing.invoices_in_period(spark, store.root), august_df.drop("purchase_type")
    )


def test_single_rate_change_rewrites_one_bucket_of_one_year(spark, tmp_path, store):
    existing = [
        (DAY.replace(year), 1, n, Decimal(2))
        for year in (2020, 2021)
        for n in range(2, 82)
    ]
    change_log = [(1, NOON, "update", DAY, 1, 2)]
    input_dir = write_tables(
        tmp_path, {RATES.name: existing, "rate_changes": change_log}
    )
    with settings(spark, {BUCKETS_SETTING: "8"}):
        rates.rate_means_refresh(spark, input_dir, store.root)
    run_merge = partial(rates.rate_changes_merge, spark, input_dir, store.root)
    partitions_written, rows_written = measure_job_writes(store, RATES.name, run_merge)
    assert partitions_written == 1 and rows_written < 20
    assert store.read(RATES.name).count() == 160


@pytest.mark.parametrize(("duedate", "rows"), [("1/12/2020", 1), ("1/1/2019", 3)])
def test_delivery_merge_rewrites_at_most_first_purchases(
    spark, tmp_path, store, duedate, rows
):
    lines = [
        (n, 1, "Domain", n % 2, "a.test", Decimal(5), f"1/{n}/2020")
        for n in range(1, 11)
    ]
    records = [
        (1, "invoice", 1, "header"),
        (1, "invoice", 2, f"99,1,Domain,1,a.test,5,{duedate},"),
    ]
    input_dir = write_tables(tmp_path, {"stg_invoice": lines, "csv_records": records})
    billing.invoice_table_build(spark, input_dir, store.root)
    run_merge = partial(deliveries.invoice_delivery_merge, spark, input_dir, store.root)
    assert measure_job_writes(store, "invoice", run_merge)[1] == rows
    label_counts_df = store.read("invoice").groupBy("purchase_type").count()
    assert dict(collect_tuples(label_counts_df)) == {"new": 2, "renew": 9}


@pytest.mark.parametrize("second", [(2, "AAA"), (2, "BBBB"), (2, "B", None, "toolong")])
def test_strict_rate_build_rejects_duplicate_codes_and_overlong_text(
    spark, tmp_path, second
):
    tables = {"currency_d": [(1, "AAA"), second], RATES.name: [(DAY, 1, 2, Decimal(4))]}
    input_dir = write_tables(tmp_path, tables)
    with pytest.raises(LoadRejectedError, match="duplicate_code|too_long"):
        rates.rate_table_build(spark, input_dir, strict=True)
    assert rates.rate_table_build(spark, input_dir).count() == 2

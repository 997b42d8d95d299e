"""Tests for job side outputs, options and idempotency."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.billing.storage import add_invoice_label, read_invoices
from ledgerflow.operators.integrity import LoadRejectedError
from ledgerflow.plans import billing, deliveries, rates, service, upkeep
from ledgerflow.plans.catalog import JOBS, get_expected_sql
from ledgerflow.rates import means
from ledgerflow.schemas import FORWARD_RATE, INVOICE, RATES
from ledgerflow.sources.inputs import read_billing_table, read_table
from ledgerflow.sources.store import TableStore
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    frame,
    collect_tuples,
    write_tables,
)

DAY = dt.date(2021, 3, 1)
NOON = dt.datetime(2021, 6, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "out")


def count_by_reason(df):
    return dict(collect_tuples(df.groupBy("reason").count()))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upkeep.rate_store_upkeep, RATES.name),
        (upkeep.billing_store_upkeep, "invoice"),
        (rates.rate_table_build, RATES.name),
        (rates.rate_changes_merge, RATES.name),
        (rates.external_quotes_append, RATES.name),
        (service.rate_submissions_ingest, RATES.name),
        (service.rates_json_export, "rate_export"),
        (billing.invoice_table_build, "invoice"),
        (deliveries.rate_csv_load, "delivered_rates"),
        (deliveries.invoice_csv_load, "staged_invoice"),
        (deliveries.product_csv_load, "staged_hosting"),
        (deliveries.domain_delivery_upsert, "domain"),
        (deliveries.invoice_delivery_merge, "invoice"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, store, job, table):
    job(spark, awkward_dir, store.root)
    first_run_rows = collect_tuples(store.read(table))
    job(spark, awkward_dir, store.root)
    assert first_run_rows
    assert_same_rows(store.read(table), first_run_rows)


def test_currency_build_rejects_duplicate_codes_and_is_idempotent(
    spark, tmp_path, store
):
    currencies = [(1, "EUR  "), (2, "USD"), (3, "USD", None, "dollar"), (4, "usd")]
    input_dir = write_tables(
        tmp_path, {"currency_d": currencies, RATES.name: [(DAY, 1, 1), (DAY, 1, 2)]}
    )
    expected = [
        (1, "loaded", 2),
        (2, "duplicate_code", 1),
        (3, "too_long", 0),
        (4, "loaded", 0),
    ]
    for _ in range(2):
        result_df = rates.currency_table_build(spark, input_dir, store.root)
        assert_same_rows(
            result_df["currency_key", "outcome", "dependent_rates"], expected
        )
        assert_same_rows(store.read("currency_d")[["currency_key"]], [(1,), (4,)])


def test_rate_build_quarantines_dropped_candidates_with_reason(spark, tmp_path, store):
    feed = [(DAY, 1, 2, Decimal(2)), (DAY, 1, 3, Decimal(0)), (DAY, 1, 9, Decimal(5))]
    quotes = [(1, NOON, DAY, 2, 1, Decimal(4)), (2, NOON, DAY, 2, 2, Decimal(1))]
    tables = {RATES.name: feed, "external_quotes": quotes}
    input_dir = write_tables(
        tmp_path, tables | {"currency_d": [(1, "A"), (2, "B"), (3, "C")]}
    )
    rates_df = rates.rate_table_build(spark, input_dir, store.root)
    assert sorted(row[1:4] for row in collect_tuples(rates_df)) == [
        (1, 2, 2),
        (1, 3, 0),
        (2, 1, 0.5),
    ]
    expected = {
        "unknown_currency": 1,
        "zero_rate": 1,
        "displaced": 2,
        "same_currency": 2,
    }
    assert count_by_reason(store.read("rate_quarantine")) == expected
    for audit_table in ("monthly_mean_audit", "yearly_mean_audit"):
        assert collect_tuples(store.read(audit_table).groupBy("agrees").count()) == [
            (True, 6)
        ]


def test_unmirrored_rates_are_reported_with_reason(spark, tmp_path, store):
    pairs = {
        (1, 2): "2",
        (2, 1): "3",
        (1, 1): "1",
        (1, 3): "0",
        (1, 4): "1e-9",
        (1, 5): "4",
    }
    input_dir = write_tables(
        tmp_path, {RATES.name: [(DAY, *p, Decimal(r)) for p, r in pairs.items()]}
    )
    assert (
        rates.rates_mirror(spark, input_dir, store.root).filter("is_mirror").count()
        == 1
    )
    expected = {"reverse_stored": 3, "zero_rate": 1, "reciprocal_overflow": 1}
    assert count_by_reason(store.read("unmirrored_rates")) == expected


def test_merge_drops_empty_year_partition_and_refreshes_stale_means(
    spark, tmp_path, store
):
    stale_values = [None, Decimal(7)]
    existing = [
        (DAY.replace(year), 1, 2, Decimal(2), *stale_values)
        for year in (2019, 2020, 2021)
    ]
    existing.append((DAY, 1, 3, Decimal(2), *stale_values))
    change_log = [(1, NOON, "delete", DAY.replace(2020), 1, 2)]
    change_log.append((2, NOON, "insert", DAY.replace(day=2), 1, 2, Decimal(4)))
    input_dir = write_tables(
        tmp_path, {RATES.name: existing, "rate_changes": change_log}
    )
    store.publish(
        RATES.name, read_table(spark, input_dir, RATES), by_year_of="conversion_date"
    )

    merged_df = rates.rate_changes_merge(spark, input_dir, store.root)
    monthly_means = {(row[0].year, row[2]): row[5] for row in collect_tuples(merged_df)}
    assert monthly_means == {(2019, 2): 2, (2021, 2): 3, (2021, 3): 2}
    assert store.snapshot().folders(RATES.name, [2020]) == []


@pytest.mark.parametrize("period", means.PERIODS)
@pytest.mark.parametrize("direction", means.DIRECTIONS)
def test_mean_update_changes_only_requested_column(
    spark, awkward_dir, period, direction
):
    rates_df = read_table(spark, awkward_dir, RATES)
    column = f"{direction}_{period}_avg"
    updated_df = rates.rate_mean_update_one(spark, awkward_dir, period, direction)
    assert_same_rows(updated_df.drop(column), rates_df.drop(column))
    assert_same_rows(
        updated_df[*RATES.key, column],
        means.refresh_means(rates_df)[*RATES.key, column],
    )


def test_mean_update_validates_period_before_direction(spark):
    with pytest.raises(ValueError, match="period 'week'"):
        rates.rate_mean_update_one(spark, "nowhere", "week", "sideways")
    with pytest.raises(ValueError, match="direction 'sideways'"):
        rates.rate_mean_update_one(spark, "nowhere", "year", "sideways")


def test_with_mean_accepts_custom_column_names(spark):
    rows = [(DAY.replace(day=n), 1, 2, Decimal(n)) for n in (1, 2)]
    bids_df = frame(spark, rows, RATES.schema).withColumnRenamed(FORWARD_RATE, "bid")
    assert (
        collect_tuples(
            means.with_mean(bids_df, "month", "bid", "mean_bid")[["mean_bid"]]
        )
        == [(1.5,)] * 2
    )


def test_rates_in_period_filters_by_full_year_and_currency_pair(spark, awkward_dir):
    all_rates = collect_tuples(read_table(spark, awkward_dir, RATES))
    expected = [row for row in all_rates if (row[0].year, *row[1:3]) == (2020, 2, 3)]
    assert_same_rows(
        rates.rates_in_period(spark, awkward_dir, 2020, None, 2, 3), expected
    )


def test_every_lookup_response_has_rate_or_reason(spark, awkward_dir, store):
    result_df = service.rate_lookups_answer(spark, awkward_dir, store.root)
    json_lines = collect_tuples(
        spark.read.text(store.snapshot().folders("lookup_responses"))
    )
    responses = [json.loads(line) for (line,) in json_lines]
    assert_same_rows(
        result_df["lookup_id", "status"],
        [(r["lookup_id"], r["status"]) for r in responses],
    )
    for response in responses:
        if response["status"] == "found":
            assert (
                list(response["rate"]) == RATES.columns and response["reason"] is None
            )
        else:
            assert response["rate"] is None and response["reason"]


def test_loaded_and_quarantined_counts_reconcile_with_source(spark, awkward_dir, store):
    billing.billing_report_run(spark, awkward_dir, store.root)
    for table in ("domain", "hosting", "invoice"):
        source_df = read_table(spark, awkward_dir, INPUT_TABLES[f"stg_{table}"])
        reason_counts = count_by_reason(store.read(f"{table}_quarantine"))
        assert None not in reason_counts and "missing:userid" in reason_counts
        assert (
            store.read(table).count() + sum(reason_counts.values()) == source_df.count()
        )
    assert store.read("relationship_report").count() == 28


@pytest.mark.parametrize(
    "job",
    [
        billing.invoice_table_build,
        billing.product_tables_build,
        billing.billing_report_run,
        rates.rate_table_build,
        rates.currency_table_build,
    ],
)
def test_rejected_strict_load_writes_nothing(spark, awkward_dir, tmp_path, job):
    with pytest.raises(LoadRejectedError):
        job(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_strict_load_accepts_valid_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"stg_invoice": [(1, 1, "Domain", 1, "a.test")] * 2}
    )
    labels_df = billing.invoice_table_build(spark, input_dir, strict=True).select(
        "purchase_type"
    )
    assert_same_rows(labels_df, [("new",), ("renew",)])


def test_missing_label_column_is_read_as_null(spark, store):
    store.publish(INVOICE.name, frame(spark, [(1, 2)], INVOICE.schema))
    assert collect_tuples(read_invoices(store).select("userid", "purchase_type")) == [
        (2, None)
    ]


def test_label_all_also_labels_incomplete_lines(spark, awkward_dir):
    labelled_df = billing.purchase_labels(spark, awkward_dir, label_all=True)
    labels_df = labelled_df.select(
        F.col("purchase_order") == 1, "purchase_type"
    ).distinct()
    assert_same_rows(labels_df, [(True, "new"), (False, "renew")])


def test_delivery_merge_matches_full_relabelling(spark, sample_dir, store):
    effects_df = deliveries.invoice_delivery_merge(spark, sample_dir, store.root)
    incoming_df = deliveries.invoice_csv_load(spark, sample_dir).drop("file_id")
    all_lines_df = read_billing_table(spark, sample_dir, INVOICE).unionByName(
        incoming_df
    )
    assert_same_rows(read_invoices(store), add_invoice_label(all_lines_df))
    assert effects_df.filter("effect = 'backdated'").count() > 0
    assert None not in count_by_reason(store.read("rejected_invoice_files"))


def test_deliveries_are_reprocessed_after_table_rebuild(spark, tmp_path, store):
    records = [
        (1, "invoice", 1, "header"),
        (1, "invoice", 2, "2,1,Domain,7,a.test,5,1/1/2020,"),
    ]
    input_dir = write_tables(
        tmp_path, {"stg_invoice": [(1, 1)], "csv_records": records}
    )
    for _ in range(2):
        assert billing.invoice_table_build(spark, input_dir, store.root).count() == 1
        deliveries.invoice_delivery_merge(spark, input_dir, store.root)
        assert read_invoices(store).count() == 2


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_expected_sql(job)]
)
def test_empty_input_returns_only_fixed_rows(spark, empty_dir, name):
    fixed_row_counts = {
        "key_profile_approx": 22,
        "key_overlap_approx": 21,
        "revenue_forecast": 12,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == fixed_row_counts.get(name, 0)

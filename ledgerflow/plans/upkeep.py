"""Multi-stage pipelines on a single store, where each stage builds on the previous stage's output.

Pass ``stage`` to run only that stage. Each stage commits its tables atomically, so an interrupted
stage leaves the previously committed tables readable.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.billing import storage as billing
from ledgerflow.billing.products import union_products
from ledgerflow.billing.revenue import total_by_product_and_purchase
from ledgerflow.plans import deliveries, rates, service
from ledgerflow.rates.lookups import answer_requests
from ledgerflow.rates.storage import adding_rates
from ledgerflow.schemas import (
    DOMAIN,
    HOSTING,
    INVOICE,
    LOOKUPS,
    RATE_KEY,
    RATES,
    REQUESTS,
)
from ledgerflow.sources.inputs import (
    Folders,
    read_deliveries,
    read_parquet_or_csv,
    read_table,
)
from ledgerflow.sources.store import TableStore


def rate_store_upkeep(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the rate table maintenance pipeline and return the stored table.

    The stages are build, deliveries, submissions, changes, inverses and means.
    """
    stages = {
        "build": rates.rate_table_build,
        "deliveries": _add_delivered_rates,
        "submissions": service.rate_submissions_ingest,
        "changes": rates.rate_changes_merge,
        "inverses": rates.rates_backfill_inverse,
        "means": rates.rate_means_refresh,
    }
    return _run_stages(stages, stage, spark, data_dir, out_dir).read(
        RATES.name, schema=RATES.schema
    )


def rate_store_answers(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Serve all lookup and conversion requests from the stored rates.

    The stages are build and submissions; ``stage="report"`` is read-only.
    """
    stages = {
        "build": rates.rate_table_build,
        "submissions": service.rate_submissions_ingest,
    }
    rates_df = _run_stages(stages, stage, spark, data_dir, out_dir).read(
        RATES.name, schema=RATES.schema
    )
    lookups_df, requests_df = (
        read_table(spark, data_dir, table) for table in (LOOKUPS, REQUESTS)
    )
    return answer_requests(lookups_df, requests_df, rates_df)


def billing_store_upkeep(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Update the stored billing tables and report new and renewal revenue from them.

    The stages are build and deliveries; ``stage="report"`` is read-only.
    """
    stages = {"build": _build_billing_tables, "deliveries": _apply_billing_deliveries}
    store = _run_stages(stages, stage, spark, data_dir, out_dir)
    products_df = union_products(store.read(DOMAIN.name), store.read(HOSTING.name))
    return total_by_product_and_purchase(billing.read_invoices(store), products_df)


def _run_stages(
    stages: Mapping[str, Callable[..., object]],
    chosen: str | None,
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None,
) -> TableStore:
    if chosen not in (None, "report", *stages):
        raise ValueError(
            f"Unknown stage {chosen!r}; expected {', '.join(stages)} or report."
        )
    store = TableStore(spark, out_dir)
    for name, stage in stages.items():
        if chosen in (None, name):
            stage(spark, data_dir, out_dir=store.root)
    return store


def _add_delivered_rates(spark: SparkSession, data_dir: Folders, out_dir: str) -> None:
    delivered_df = deliveries.rate_csv_load(spark, data_dir, out_dir)
    with adding_rates(TableStore(spark, out_dir), data_dir) as (commit, existing_df):
        new_rates_df = delivered_df.join(
            existing_df.select(*RATE_KEY), RATE_KEY, "left_anti"
        )
        commit.append(RATES.name, new_rates_df.select(*RATES.columns))


def _build_billing_tables(spark: SparkSession, data_dir: Folders, out_dir: str) -> None:
    with TableStore(spark, out_dir).commit() as commit:
        tables = (INVOICE, HOSTING, DOMAIN)
        extracts = [
            (table, read_parquet_or_csv(spark, data_dir, table.as_extract()))
            for table in tables
        ]
        billing.load_extracts(commit, extracts)


def _apply_billing_deliveries(
    spark: SparkSession, data_dir: Folders, out_dir: str
) -> None:
    with TableStore(spark, out_dir).commit() as commit:
        records_df = read_deliveries(spark, data_dir)
        for table in (DOMAIN, HOSTING):
            billing.upsert_products(commit, commit.read(table.name), records_df, table)
        billing.merge_invoice_files(commit, records_df)

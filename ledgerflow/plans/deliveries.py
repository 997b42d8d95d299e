"""Jobs that load delivered CSV files. A file is rejected if any of its records is invalid."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.billing.products import PRODUCT_COLUMNS, union_products
from ledgerflow.billing.purchases import PRODUCT_KEY
from ledgerflow.billing.storage import (
    merge_invoice_files,
    replace_invoices,
    upsert_products,
)
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.integrity import flag_duplicate_keys
from ledgerflow.operators.keyed import first_per_key
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.rates.currencies import flag_unknown_currencies
from ledgerflow.schemas import (
    CURRENCIES,
    DATE,
    DOMAIN,
    HOSTING,
    INVOICE,
    RATE_KEY,
    RATES,
    Table,
)
from ledgerflow.session import materialise
from ledgerflow.sources.csv import data_records
from ledgerflow.sources.deliveries import (
    TABLE_BY_KIND,
    reject_invalid_files,
    check_delivery_records,
    parse_delivery_records,
)
from ledgerflow.sources.inputs import (
    Folders,
    with_store_fallback,
    read_billing_table,
    read_deliveries,
    read_table,
)
from ledgerflow.sources.store import Commit, TableStore


def csv_delivery_check(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Count unparseable records per file and write them to ``bad_records`` with a reason."""
    records = read_deliveries(spark, data_dir)
    checked_dfs = [parse_delivery_records(records, kind) for kind in TABLE_BY_KIND]
    unknown_kind_df = data_records(records).filter(
        ~F.col("file_kind").isin(*TABLE_BY_KIND)
    )
    checked_dfs.append(unknown_kind_df.withColumn("reason", F.lit("unknown_kind")))
    bad_records = union_by_name(
        [df.select(*records.columns, "reason") for df in checked_dfs]
    ).dropna(subset="reason")
    bad_records = TableStore(spark, out_dir).publish("bad_records", bad_records)

    is_bad_record = F.isnotnull("reason")
    return (
        union_by_name([records, bad_records])
        .groupBy("file_id", "file_kind", "file_name")
        .agg(
            F.count_if(~is_bad_record & (F.col("record_no") != 1)).alias(
                "data_records"
            ),
            F.count_if(is_bad_record).alias("bad_records"),
            F.min(F.when(is_bad_record, F.col("record_no"))).alias(
                "first_bad_record_no"
            ),
        )
        .drop("file_name")
    )


def rate_csv_load(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Load rate files that satisfy all constraints, keeping the earliest file's row per rate key."""
    checked_df = check_delivery_records(
        read_deliveries(spark, data_dir), "rates", RATES
    )
    store = TableStore(spark, out_dir)
    currencies = read_table(spark, with_store_fallback(data_dir, store), CURRENCIES)
    checked_df = flag_unknown_currencies(checked_df, currencies)
    with store.commit() as commit:
        checked_df = flag_duplicate_keys(
            materialise(checked_df), ["file_id", *RATE_KEY]
        )
        accepted_df = reject_invalid_files(commit, checked_df, "rejected_rate_files")
        deduplicated_df = first_per_key(
            accepted_df.select(*RATES.columns, "file_id"), RATE_KEY, ["file_id"]
        )
        commit.replace("delivered_rates", deduplicated_df, by_year_of=DATE)
    return store.read("delivered_rates")


def invoice_csv_load(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Load invoice files into the typed staging table ``staged_invoice``."""
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        _load_staging(commit, read_deliveries(spark, data_dir), INVOICE)
    return store.read("staged_invoice")


def product_csv_load(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Load product files into ``staged_domain`` and ``staged_hosting``, and return their union."""
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        for table in (DOMAIN, HOSTING):
            _load_staging(commit, read_deliveries(spark, data_dir), table)
    products = union_products(store.read("staged_domain"), store.read("staged_hosting"))
    return products.select(
        F.col("source_table").alias("file_kind"), "file_id", *PRODUCT_COLUMNS
    )


def domain_delivery_upsert(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert domain files into the domain table, initialising it from the extract if missing."""
    store = TableStore(spark, out_dir)
    if store.has(DOMAIN.name):
        target_df = store.read(DOMAIN.name)
    else:
        extract_df = flag_duplicate_keys(
            read_billing_table(spark, data_dir, DOMAIN), DOMAIN.key
        )
        target_df = extract_df.filter("reason IS NULL").dropna(subset=DOMAIN.required)[
            DOMAIN.columns
        ]
    with store.commit() as commit:
        upsert_products(commit, target_df, read_deliveries(spark, data_dir), DOMAIN)
    return store.read(DOMAIN.name)


def invoice_delivery_merge(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Append new invoice files to the labelled invoice table and summarise changes per product.

    The table is initialised from the full extract if missing. Files already listed in
    ``merged_invoice_files`` are skipped.
    """
    store = TableStore(spark, out_dir)
    if not store.has(INVOICE.name):
        with store.commit() as commit:
            lines = read_billing_table(spark, data_dir, INVOICE)
            replace_invoices(
                commit, lines, find_hot_keys(lines, PRODUCT_KEY, at_scan=True)
            )
    with store.commit() as commit:
        merge_summary = merge_invoice_files(commit, read_deliveries(spark, data_dir))
        commit.replace("delivery_effects", merge_summary)
    return store.read("delivery_effects")


def _load_staging(commit: Commit, records: DataFrame, table: Table) -> None:
    # Staging tables have no key constraints, so only userid is required.
    checked_df = check_delivery_records(
        records, table.name, replace(table, required=("userid",))
    )
    accepted_df = reject_invalid_files(
        commit, materialise(checked_df), f"rejected_{table.name}_files"
    )
    commit.replace(
        f"staged_{table.name}", accepted_df.select("file_id", *table.columns)
    )

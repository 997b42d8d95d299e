"""Jobs that profile the billing extracts for candidate keys and table relationships."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.billing.purchases import LINE_KEY
from ledgerflow.profiling import candidates, keys, relations, sketches
from ledgerflow.profiling.discovery import discover_relations
from ledgerflow.schemas import (
    DOMAIN,
    EXTRACTS,
    HOSTING,
    INVOICE,
    INVOICE_EXTRACT,
    Table,
)
from ledgerflow.sources.inputs import (
    Folders,
    read_billing_table,
    read_table,
    run_report_per_table,
)

_TABLES = (INVOICE, HOSTING, DOMAIN)


def relationship_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score the 28 candidate join keys by number of matching row pairs, best first."""
    candidate_relations = (
        candidates.SINGLE_COLUMN_CANDIDATES + candidates.TWO_COLUMN_CANDIDATES
    )
    return relations.count_join_matches(
        _read_extracts(spark, data_dir), candidate_relations
    )


def foreign_key_trial(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check each candidate foreign key for referential integrity and count the violations."""
    candidate_relations = (
        candidates.SINGLE_COLUMN_CANDIDATES + candidates.BILLED_PRODUCT_CANDIDATES
    )
    return relations.check_foreign_keys(
        _read_extracts(spark, data_dir), candidate_relations
    )


def join_key_discovery(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Discover and rank join keys across all columns, without a predefined candidate list."""
    return discover_relations(
        {t.name: read_billing_table(spark, data_dir, t) for t in _TABLES}
    )


def key_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute row, non-null and distinct counts per column to identify unique keys."""
    return run_report_per_table(
        spark, data_dir, EXTRACTS, lambda df, _: keys.profile_columns(df)
    )


def invoice_key_search(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure the uniqueness of each combination of the five invoice line key columns."""
    lines = read_table(spark, data_dir, INVOICE_EXTRACT)
    return keys.profile_candidate_keys(
        lines, LINE_KEY, selective=["description", "invoiceid"]
    )


def key_profile_approx(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the cardinality of every column as a cheap first pass for finding keys."""
    return run_report_per_table(
        spark,
        data_dir,
        EXTRACTS,
        lambda df, _: sketches.estimate_column_cardinality(df),
    )


def key_overlap_approx(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the distinct values shared by both sides of each single-column candidate join."""
    return sketches.estimate_overlaps(
        _read_extracts(spark, data_dir), candidates.SINGLE_COLUMN_CANDIDATES
    )


def heavy_join_keys_approx(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find heavy hitters that inflate joins: values making up at least 1% of an ID column."""

    def find_heavy_hitters(df: DataFrame, table: Table) -> DataFrame:
        id_columns = candidates.ID_COLUMNS[table.name.removeprefix("stg_")]
        return sketches.estimate_frequent_values(df, id_columns)

    return run_report_per_table(spark, data_dir, EXTRACTS, find_heavy_hitters)


def amount_quantiles_approx(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate invoice amount quantiles per line type and year."""
    return sketches.estimate_amount_quantiles(
        read_billing_table(spark, data_dir, INVOICE)
    )


def billed_users_approx(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct invoiced users per month and over a trailing 12-month window."""
    return sketches.estimate_billed_users(read_billing_table(spark, data_dir, INVOICE))


def _read_extracts(spark: SparkSession, data_dir: Folders) -> dict[str, DataFrame]:
    return {
        table.name: read_table(spark, data_dir, table.as_extract()) for table in _TABLES
    }

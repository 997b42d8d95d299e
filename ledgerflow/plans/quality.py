"""Data quality reports for table constraint violations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import day_first_date
from ledgerflow.operators import integrity
from ledgerflow.schemas import (
    CHANGES,
    CURRENCIES,
    DOMAIN,
    DOMAIN_EXTRACT,
    EXTRACTS,
    HOSTING,
    HOSTING_EXTRACT,
    INVOICE,
    PAIR,
    QUOTES,
    RATE_KEY,
    RATES,
    Table,
)
from ledgerflow.sources.inputs import Folders, read_table, run_report_per_table


def staged_dates_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report how each date string in the extracts is parsed; a null result would fail the load."""
    date_columns = {
        table.as_extract().name: table.date_columns
        for table in (DOMAIN, HOSTING, INVOICE)
    }

    def unpivot_dates(df: DataFrame, table: Table) -> DataFrame:
        return df.unpivot(
            [], date_columns[table.name], "column_name", "date_text"
        ).dropna()

    dates_df = run_report_per_table(spark, data_dir, EXTRACTS, unpivot_dates)
    return dates_df.groupBy(*dates_df.columns).agg(
        day_first_date(F.col("date_text")).alias("parsed_date"),
        F.count("*").alias("row_count"),
    )


def duplicate_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find duplicate primary keys and duplicate currency codes."""

    def report_duplicates(df: DataFrame, table: Table) -> DataFrame:
        key_value = F.concat_ws("|", *table.key).alias("key_value")
        return integrity.find_duplicate_keys(df, table.key).select(
            key_value, "row_count", "version_count"
        )

    tables = [
        DOMAIN_EXTRACT,
        HOSTING_EXTRACT,
        QUOTES,
        replace(CURRENCIES, key=("currency_code",)),
    ]
    return run_report_per_table(spark, data_dir, tables, report_duplicates)


def orphan_currency_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the rates, quotes and changes whose currency key is missing from the dimension table."""
    currency_keys_df = read_table(spark, data_dir, CURRENCIES).select("currency_key")

    def report_orphans(df: DataFrame, table: Table) -> DataFrame:
        row_id = (
            F.lit(None).cast("bigint") if table is RATES else F.col(table.columns[0])
        )
        orphans_df = integrity.orphan_rows(df, PAIR, currency_keys_df)
        return orphans_df.select("column_name", row_id.alias("row_id"), *RATE_KEY)

    return run_report_per_table(
        spark, data_dir, [RATES, QUOTES, CHANGES], report_orphans
    )


def null_violations(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the rows with a null in a required or primary key column."""

    def report_nulls(df: DataFrame, table: Table) -> DataFrame:
        user_columns = [name for name in table.columns if name == "userid"]
        violations_df = integrity.find_null_violations(df, table.required)
        return violations_df.select(
            "column_name", F.col(table.columns[0]).alias("row_id"), *user_columns
        )

    return run_report_per_table(spark, data_dir, [*EXTRACTS, QUOTES], report_nulls)


def length_violations(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the string values that exceed their column's maximum length."""

    def report_length_violations(df: DataFrame, table: Table) -> DataFrame:
        row_id = F.col(table.columns[0]).cast("string").alias("row_id")
        violations_df = integrity.find_length_violations(df, table.widths)
        return violations_df.select(
            "column_name", row_id, "text_value", "text_length", "max_length"
        )

    return run_report_per_table(
        spark, data_dir, [*EXTRACTS, CURRENCIES, RATES], report_length_violations
    )

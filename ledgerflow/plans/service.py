"""Batch plans for the rate service's JSON inserts, lookups and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.columns import conform_to_schema
from ledgerflow.rates import submissions
from ledgerflow.rates.lookups import RESPONSE_SCHEMA, lookup_rates, responses
from ledgerflow.rates.storage import adding_rates
from ledgerflow.schemas import (
    CURRENCIES,
    LOOKUPS,
    NUMERIC_RATE_COLUMNS,
    RATES,
    SUBMISSIONS,
    PROVENANCE_TAG,
)
from ledgerflow.session import materialise
from ledgerflow.sources.inputs import Folders, with_store_fallback, read_table
from ledgerflow.sources.store import TableStore


def rate_submissions_ingest(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Append valid JSON submissions with new keys to the stored rates, and return each outcome.

    Existing rates are never overwritten, so the append is idempotent. Rejected rows are written to
    ``rejected_submissions``.
    """
    store = TableStore(spark, out_dir)
    currencies_df = read_table(spark, with_store_fallback(data_dir, store), CURRENCIES)
    parsed_df = submissions.parse_submissions(read_table(spark, data_dir, SUBMISSIONS))
    with adding_rates(store, data_dir) as (commit, existing_df):
        checked_df = submissions.check_submissions(
            materialise(parsed_df), existing_df, currencies_df
        )
        checked_df = materialise(checked_df)
        commit.append(
            RATES.name, checked_df.filter("reason IS NULL").select(*RATES.columns)
        )
        commit.replace("rejected_submissions", submissions.rejections(checked_df))
        commit.replace("submission_outcomes", submissions.outcomes(checked_df))
    return store.read("submission_outcomes")


def submission_errors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the field-level validation errors for each submission."""
    parsed_df = submissions.parse_submissions(read_table(spark, data_dir, SUBMISSIONS))
    return parsed_df.select("submission_id", F.inline("errors"))


def rate_lookups_answer(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Look up rates by exact key and write one JSON response per request."""
    lookups_df = read_table(spark, data_dir, LOOKUPS)
    rates_df = read_table(spark, data_dir, RATES)
    store = TableStore(spark, out_dir)
    results_df = lookup_rates(lookups_df, rates_df)
    with store.commit() as commit:
        commit.replace("lookup_responses", responses(results_df), file_format="json")
    rate_fields = [f"rate.{name}" for name in (*NUMERIC_RATE_COLUMNS, PROVENANCE_TAG)]
    return store.read("lookup_responses").select("lookup_id", "status", *rate_fields)


def rates_json_export(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Export the rates as JSON Lines with explicit nulls, then read back and return the records."""
    export_df = conform_to_schema(read_table(spark, data_dir, RATES), RESPONSE_SCHEMA)
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        commit.replace("rate_export", export_df, file_format="json")
    records_df = spark.read.text(store.snapshot().folders("rate_export")).toDF("record")
    parsed_df = records_df.withColumn("rate", F.from_json("record", RESPONSE_SCHEMA))
    return parsed_df.select("rate.*", "record")

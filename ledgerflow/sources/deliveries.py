"""Validation of delivered files. A file is rejected if any of its records is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.integrity import flag_violations, row_violation_conditions
from ledgerflow.operators.joins import lookup_join
from ledgerflow.schemas import DOMAIN, HOSTING, INVOICE, RATES, Table
from ledgerflow.sources.csv import data_records, parse_records
from ledgerflow.sources.store import Commit

TABLE_BY_KIND = {
    "rates": RATES,
    "domain": DOMAIN,
    "hosting": HOSTING,
    "invoice": INVOICE,
}


def parse_delivery_records(records: DataFrame, kind: str) -> DataFrame:
    """Parse the data records of one file kind, adding misnamed files' headers as invalid records."""
    kind_records = records.filter(F.col("file_kind") == kind)
    misnamed_headers = kind_records.filter("record_no = 1 AND file_fault IS NOT NULL")
    parsed_df = parse_records(data_records(kind_records), TABLE_BY_KIND[kind])
    return union_by_name(
        [parsed_df, misnamed_headers.withColumn("reason", F.col("file_fault"))]
    )


def check_delivery_records(records: DataFrame, kind: str, table: Table) -> DataFrame:
    """Run `parse_delivery_records`, then check the not-null and length constraints of ``table``."""
    return flag_violations(
        parse_delivery_records(records, kind), row_violation_conditions(table)
    ).drop("record_text")


def reject_invalid_files(
    commit: Commit, checked_df: DataFrame, report_name: str
) -> DataFrame:
    """List files with invalid records in table ``report_name``; return the other files' records."""
    rejected_files = (
        checked_df.filter("reason IS NOT NULL")
        .groupBy("file_kind", "file_id", "file_name")
        .agg(
            F.count("*").alias("bad_records"),
            F.min("record_no").alias("first_bad_record_no"),
            F.min_by("reason", "record_no").alias("reason"),
        )
    )
    commit.replace(report_name, rejected_files)
    return exclude_files(
        checked_df.filter("file_fault IS NULL"), commit.read(report_name)
    )


def exclude_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Drop all records of the listed files."""
    join_keys = ["file_kind", "file_id"]
    return lookup_join(records, files.select(*join_keys), join_keys, "left_anti")

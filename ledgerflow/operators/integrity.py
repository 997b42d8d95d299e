"""Integrity constraints implemented as queries, since files do not enforce them.

Load validation records each row's first violation in a ``reason`` column, which is null for valid
rows. The remaining checks list violations for reporting.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import day_first_date
from ledgerflow.functions.text import exceeds_length, text_length
from ledgerflow.operators.columns import compute_once
from ledgerflow.operators.joins import lookup_join, materialise_for_broadcast
from ledgerflow.operators.keyed import flag_key_exists
from ledgerflow.operators.ordered import number_rows
from ledgerflow.operators.skew import HotKeys
from ledgerflow.schemas import Table


class LoadRejectedError(ValueError):
    """Raised when a row violates a constraint during a strict load."""


class ValidationResult(NamedTuple):
    """The accepted rows, and the rejected rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def first_violation(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if there is none."""
    reasons = [F.when(condition, reason) for reason, condition in conditions.items()]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def flag_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Set ``reason`` to the `first_violation` on rows that are not already flagged."""
    existing_reason = ["reason"] if "reason" in df.columns else []
    return df.withColumn(
        "reason", F.coalesce(*existing_reason, first_violation(conditions))
    )


def row_violation_conditions(table: Table) -> dict[str, Column]:
    """Build the conditions that detect not-null and maximum-length violations, keyed by reason."""
    missing = {f"missing:{name}": F.isnull(name) for name in table.required}
    too_long = {
        f"too_long:{name}": exceeds_length(name, n) for name, n in table.widths.items()
    }
    return missing | too_long


def flag_duplicate_keys(
    df: DataFrame, key: Sequence[str], reason: str = "duplicate_key"
) -> DataFrame:
    """Flag every row whose key occurs more than once with ``reason``."""
    duplicates = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    flagged = flag_key_exists(df, materialise_for_broadcast(duplicates), "_repeated")
    return flag_violations(flagged, {reason: F.col("_repeated")}).drop("_repeated")


def flag_duplicates_after_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    reason: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Flag all but the first valid row per key with ``reason``, preserving existing reasons."""
    marked = df.withColumn("_faulty", F.isnotnull("reason"))
    numbered = number_rows(marked, key, ["_faulty", *order], "_number", hot)
    return flag_violations(numbered, {reason: F.col("_number") > 1}).drop(
        "_faulty", "_number"
    )


def flag_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Flag rows that violate the not-null, maximum-length or primary key constraints."""
    checked = flag_violations(df, row_violation_conditions(table))
    return flag_duplicate_keys(checked, table.key) if table.key else checked


def split_valid_and_rejected(df: DataFrame) -> ValidationResult:
    """Split rows into accepted and rejected based on whether ``reason`` is null."""
    return ValidationResult(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )


def validate_extract(extract: DataFrame, table: Table) -> DataFrame:
    """Parse an extract's day-first dates and validate it against the table's constraints.

    For invalid rows, all of the table's columns are null and the ``rejected`` struct holds the
    raw row with its ``reason``.
    """
    date_aliases = {name: f"_{name}" for name in table.date_columns}
    parsed = compute_once(
        extract,
        {date_aliases[name]: day_first_date(F.col(name)) for name in date_aliases},
    )
    parse_errors = {
        f"unreadable:{name}": F.isnotnull(name) & F.isnull(date_aliases[name])
        for name in date_aliases
    }
    checked = flag_constraint_violations(flag_violations(parsed, parse_errors), table)
    is_valid = F.isnull("reason")
    raw_row = F.struct(*checked.drop(*date_aliases.values()).columns)
    return checked.select(
        *[
            F.when(is_valid, F.col(date_aliases.get(name, name))).alias(name)
            for name in table.columns
        ],
        F.when(~is_valid, raw_row).alias("rejected"),
    )


def validate_and_split(extract: DataFrame, table: Table) -> ValidationResult:
    """Run `validate_extract` and split the result into accepted and rejected rows."""
    checked = validate_extract(extract, table)
    accepted = checked.filter("rejected IS NULL").drop("rejected")
    return ValidationResult(
        accepted, checked.filter("rejected IS NOT NULL").select("rejected.*")
    )


def raise_if_rejected(rejected: DataFrame, table_name: str) -> None:
    """Raise `LoadRejectedError` if any row was rejected."""
    example = rejected.select("reason").first()
    if example is not None:
        raise LoadRejectedError(
            f"{table_name} breaks its constraints, for example: {example.reason}"
        )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and its number of distinct rows."""
    versions = (
        df.dropna(subset=list(key))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    return (
        versions.groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def find_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per null in a required column, identified by ``column_name``."""
    any_null = reduce(or_, map(F.isnull, required))
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in required])
    )
    return df.filter(any_null).withColumn("column_name", F.explode(null_columns))


def find_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one row per string that is too long, with its value, length and maximum length."""
    length_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("text_value"),
            text_length(name).alias("text_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    any_too_long = reduce(
        or_, [exceeds_length(name, limit) for name, limit in max_lengths.items()]
    )
    exploded = df.filter(any_too_long).select("*", F.inline(F.array(*length_checks)))
    return exploded.filter("text_length > max_length")


def orphan_rows(
    child: DataFrame, columns: Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return one row per foreign key value missing from ``parent_keys``, ignoring nulls."""
    foreign_keys = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_key")) for c in columns
    ]
    exploded = child.select("*", F.inline(F.array(*foreign_keys))).filter(
        "_key IS NOT NULL"
    )
    return lookup_join(exploded, parent_keys.toDF("_key"), ["_key"], "left_anti").drop(
        "_key"
    )

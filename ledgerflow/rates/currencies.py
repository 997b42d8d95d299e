"""Validation, lookups and referential integrity checks for the currency dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.integrity import (
    flag_violations,
    flag_duplicate_keys,
    flag_constraint_violations,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.keyed import flag_key_exists
from ledgerflow.schemas import CURRENCIES, DATE, DESTINATION, FORWARD_RATE, PAIR, SOURCE


def get_base_currency(currencies: DataFrame) -> Column:
    """Return the base (invoice billing) currency, which is the lowest key, as a scalar subquery."""
    return currencies.agg(F.min("currency_key")).scalar()


def check_currencies(currencies: DataFrame) -> DataFrame:
    """Set ``reason`` on rows that violate a constraint and on all rows with a duplicated code."""
    flagged = flag_constraint_violations(currencies, CURRENCIES)
    return flag_duplicate_keys(flagged, ["currency_code"], "duplicate_code")


def with_dependent_rate_count(currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``dependent_rates``, the count of rates using the currency as source, destination or both."""
    references = rates.select(
        F.explode(F.array_distinct(F.array(*PAIR))).alias("currency_key")
    )
    joined = currencies.join(
        references.groupBy("currency_key").count(), "currency_key", "left"
    )
    dependent_count = F.coalesce("count", F.lit(0)).alias("dependent_rates")
    return joined.select(*currencies.columns, dependent_count)


def flag_unknown_currencies(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Flag rows as ``unknown_currency`` if either currency key is null or not in ``currencies``."""
    for key_column in PAIR:
        df = flag_key_exists(
            df, currencies.select(F.col("currency_key").alias(key_column)), "_known"
        )
        df = flag_violations(df, {"unknown_currency": ~F.col("_known")}).drop("_known")
    return df


def with_currency_details(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the code, name and symbol of both currencies (null for an unknown currency)."""
    output_columns = list(rates.columns)
    for prefix, join_key in (("source", SOURCE), ("destination", DESTINATION)):
        renames = {
            f"currency_{attribute}": f"{prefix}_{attribute}"
            for attribute in ("code", "name", "symbol")
        }
        details = currencies.select("currency_key", *renames).toDF(
            join_key, *renames.values()
        )
        rates = lookup_join(rates, details, [join_key])
        output_columns += renames.values()
    return rates.select(*output_columns)


def list_daily_rates_by_currency(currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Collect each currency's ``outgoing`` and ``incoming`` rates into arrays, one row per day.

    Grouping by day limits each array to one entry per counter currency. A currency without rates
    gets one row with a null date.
    """

    def build_side_struct(currency_column: str, counter_column: str) -> Column:
        entry = F.struct(
            F.col(counter_column).alias("other_currency_key"),
            F.col(FORWARD_RATE).alias("rate"),
        )
        return F.struct(
            F.col(currency_column).alias("currency_key"),
            F.lit(currency_column == SOURCE).alias("out"),
            entry.alias("entry"),
        )

    def collect_entries(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("entry"))))

    both_sides = F.array(
        build_side_struct(SOURCE, DESTINATION), build_side_struct(DESTINATION, SOURCE)
    )
    exploded = rates.select(DATE, F.inline(both_sides))
    codes = currencies.select("currency_key", "currency_code")
    quoted = lookup_join(exploded, codes, ["currency_key"], "inner")
    unquoted = codes.join(
        exploded.select("currency_key").distinct(), "currency_key", "left_anti"
    )
    return (
        union_by_name([quoted, unquoted])
        .groupBy("currency_key", DATE, "currency_code")
        .agg(
            collect_entries(F.col("out")).alias("outgoing"),
            collect_entries(~F.col("out")).alias("incoming"),
        )
    )

"""Validation of quotes from an external application and their expansion to both directions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import reciprocal
from ledgerflow.operators.integrity import flag_duplicates_after_first, flag_violations
from ledgerflow.operators.keyed import flag_key_exists
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.rates.currencies import flag_unknown_currencies
from ledgerflow.rates.reverse import get_inversion_error_conditions
from ledgerflow.schemas import (
    DATE,
    DESTINATION,
    FORWARD_RATE,
    INVERSE_RATE,
    MEAN_COLUMNS,
    PAIR,
    RATE_TYPE,
    RATE_KEY,
    SOURCE,
    PROVENANCE_TAG,
)

# Provenance tag for rates derived from external quotes.
QUOTE_TAG = "EXTERNAL_APP"


def flag_invalid_quotes(quotes: DataFrame, currencies: DataFrame) -> DataFrame:
    """Set ``reason`` on quotes that cannot be stored in both directions."""
    violations = {f"missing:{name}": F.isnull(name) for name in (*RATE_KEY, "rate")}
    violations |= {
        "same_currency": F.col(SOURCE) == F.col(DESTINATION),
        **get_inversion_error_conditions("rate"),
    }
    return flag_unknown_currencies(flag_violations(quotes, violations), currencies)


def check_quotes(
    quotes: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Set ``reason`` on quotes that are invalid, duplicated or would overwrite a stored rate.

    Among valid quotes with the same date and unordered currency pair, only the first by
    ``quote_id`` is accepted.
    """
    unordered_pair = {"_low": F.least(*PAIR), "_high": F.greatest(*PAIR)}
    key_columns = [DATE, *unordered_pair]
    keyed_quotes = quotes.withColumns(unordered_pair)
    stored_keys = rates.withColumns(unordered_pair).select(key_columns)
    hot_keys = find_hot_keys(keyed_quotes, key_columns)
    flagged = flag_key_exists(
        flag_invalid_quotes(keyed_quotes, currencies),
        stored_keys.distinct(),
        "_stored",
        hot_keys,
    )
    flagged = flag_violations(flagged, {"already_stored": F.col("_stored")})
    flagged = flag_duplicates_after_first(
        flagged, key_columns, ["quote_id"], "quoted_before", hot_keys
    )
    return flagged.select(*quotes.columns, "reason")


def expand_to_both_directions(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each quote into forward and reverse rate rows with null means and ``extra_columns``."""

    def build_rate_struct(*input_columns: str) -> Column:
        field_names = (SOURCE, DESTINATION, FORWARD_RATE, INVERSE_RATE)
        return F.struct(
            *[
                F.col(column).alias(name)
                for column, name in zip(input_columns, field_names)
            ]
        )

    forward = build_rate_struct(SOURCE, DESTINATION, "rate", "_reciprocal")
    reverse = build_rate_struct(DESTINATION, SOURCE, "_reciprocal", "rate")
    return quotes.withColumn("_reciprocal", reciprocal(F.col("rate"))).select(
        DATE,
        F.inline(F.array(forward, reverse)),
        *[F.lit(None).cast(RATE_TYPE).alias(name) for name in MEAN_COLUMNS],
        F.lit(QUOTE_TAG).alias(PROVENANCE_TAG),
        *extra_columns,
    )

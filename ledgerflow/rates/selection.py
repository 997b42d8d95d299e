"""Rate table filters that support predicate pushdown to the Parquet scan."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import in_period
from ledgerflow.schemas import DATE, DESTINATION, RATE_KEY, SOURCE, PROVENANCE_TAG


def filter_by_tag(rates: DataFrame, tag: str) -> DataFrame:
    """Return the rates whose provenance tag is exactly ``tag``."""
    return rates.filter(F.col(PROVENANCE_TAG) == tag)


def filter_by_pair(
    rates: DataFrame, source: int | None, destination: int | None
) -> DataFrame:
    """Return the rates for a directed currency pair; None matches any currency."""
    for column, currency_key in ((SOURCE, source), (DESTINATION, destination)):
        if currency_key is not None:
            rates = rates.filter(F.col(column) == currency_key)
    return rates


def filter_by_period(
    rates: DataFrame, year: int, month: int | None = None
) -> DataFrame:
    """Return the rates for a calendar year, or for one month of that year."""
    return rates.filter(in_period(F.col(DATE), year, month))


def filter_by_date(rates: DataFrame, date: datetime.date) -> DataFrame:
    """Return the rates for an exact date, with no fallback to the nearest date."""
    return rates.filter(F.col(DATE) == date)


def preview_rates(rates: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by the rate key."""
    return rates.orderBy(*RATE_KEY).limit(num_rows)

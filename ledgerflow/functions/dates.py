"""Strict date parsing and calendar arithmetic, independent of time zone and parser settings."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?"
_DAY_FIRST_PATTERN = rf"\A *(\d\d?)/(\d\d?)/(?!0000)(\d{{4}})(?: {_TIME_PATTERN})? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def day_first_date(text: Column) -> Column:
    """Parse ``D/M/YYYY[ H:M[:S]]`` as a date, returning null for other formats or invalid dates."""
    # Other formats match the catch-all regex alternative and become "--", which casts to null.
    return F.regexp_replace(text, f"{_DAY_FIRST_PATTERN}|(?s).+", "$3-$2-$1").try_cast(
        "date"
    )


def iso_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD`` as a date, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def in_period(date_col: Column, year: int, month: int | None = None) -> Column:
    """Check whether a date is in a calendar year or month, using a range to allow predicate pushdown."""
    period_start = F.lit(datetime.date(year, 1 if month is None else month, 1))
    return (date_col >= period_start) & (
        date_col < F.add_months(period_start, 12 if month is None else 1)
    )


def weekdays_between(earlier: Column, later: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (
        _count_weekdays_before(later) - _count_weekdays_before(F.date_add(earlier, 1))
    ).cast("int")


def _count_weekdays_before(date_col: Column) -> Column:
    # The Unix epoch is a Thursday, so offset by three days to align weeks to Monday.
    full_weeks = F.floor((F.unix_date(date_col) + 3) / 7)
    return full_weeks * 5 + F.least(F.weekday(date_col), F.lit(5))

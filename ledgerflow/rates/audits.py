"""Data quality checks for missing, mistyped and inconsistent rates.

Every group and window here covers a single currency pair, with at most one rate per calendar day.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start, weekdays_between
from ledgerflow.rates.reverse import with_reverse_rate
from ledgerflow.schemas import (
    DATE,
    DESTINATION,
    FORWARD_RATE,
    INVERSE_RATE,
    PAIR,
    RATE_KEY,
    SOURCE,
)


def check_reverse_consistency(
    rates: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Count rates with a missing or inconsistent inverse or reverse rate, per pair and year."""

    def count_mismatches(reciprocal_col: str) -> Column:
        return F.count_if(
            _is_reciprocal_mismatch(
                F.col(FORWARD_RATE), F.col(reciprocal_col), tolerance
            )
        )

    return (
        with_reverse_rate(rates)
        .groupBy(*PAIR, F.year(DATE).alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(INVERSE_RATE)).alias("without_inverse"),
            F.count_if(~F.col("has_reverse")).alias("without_reverse"),
            count_mismatches(INVERSE_RATE).alias("inverse_mismatches"),
            count_mismatches("reverse_rate").alias("reverse_mismatches"),
        )
    )


def _is_reciprocal_mismatch(a: Column, b: Column, tolerance: Decimal) -> Column:
    # The product of two rates has 24 decimal places, but Spark would keep only 21. Scaling to
    # integers keeps it exact, and it can only overflow when the product is far from 1.
    scaled_rates = [
        (rate * F.lit(Decimal(10**12))).cast("decimal(20,0)") for rate in (a, b)
    ]
    is_overflow_safe = F.abs(a.cast("double") * b) < 1e12
    low, high = (
        F.lit(Decimal(int((1 + sign * tolerance) * 10**24))) for sign in (-1, 1)
    )
    return F.when(
        is_overflow_safe, ~(scaled_rates[0] * scaled_rates[1]).between(low, high)
    ).otherwise(~is_overflow_safe)


def compare_cross_rates(rates: DataFrame, base_currency: Column) -> DataFrame:
    """Compare each positive rate with the same-day cross rate implied via the base currency."""
    positive_rates = rates.filter(F.col(FORWARD_RATE) > 0).filter(
        F.col(SOURCE) != F.col(DESTINATION)
    )
    base_rates = positive_rates.filter(F.col(SOURCE) == base_currency).select(
        DATE, DESTINATION, FORWARD_RATE
    )
    implied_rate = F.col("to_destination").cast("double") / F.col("to_source")
    return (
        positive_rates.filter(F.col(SOURCE) != base_currency)
        .join(base_rates.toDF(DATE, SOURCE, "to_source"), [DATE, SOURCE])
        .join(base_rates.toDF(DATE, DESTINATION, "to_destination"), [DATE, DESTINATION])
        .select(
            *RATE_KEY,
            F.col(FORWARD_RATE).alias("direct_rate"),
            implied_rate.alias("implied_rate")
        )
        .withColumn("ratio", F.col("direct_rate") / F.col("implied_rate"))
    )


def find_gaps(rates: DataFrame) -> DataFrame:
    """Find gaps between a pair's consecutive rates that include at least one weekday."""
    last_before = F.col("last_before")
    first_after = F.col("first_after")
    next_date = F.lead(DATE).over(Window.partitionBy(*PAIR).orderBy(DATE))
    return (
        rates.filter(F.isnotnull(FORWARD_RATE))
        .select(*PAIR, F.col(DATE).alias("last_before"), next_date.alias("first_after"))
        .withColumn("missing_days", F.datediff(first_after, last_before) - 1)
        .withColumn("missing_weekdays", weekdays_between(last_before, first_after))
        .filter("missing_weekdays > 0")
    )


def find_spikes(rates: DataFrame, factor: Decimal = Decimal("1.25")) -> DataFrame:
    """Find rates that are non-positive or more than ``factor`` times off the exact monthly median."""
    rate = F.col("rate")
    monthly_rates = (
        rates.select(*RATE_KEY, F.col(FORWARD_RATE).alias("rate"))
        .filter(rate.isNotNull())
        .groupBy(*PAIR, month_start(DATE))
        .agg(
            F.collect_list(F.struct(DATE, rate)).alias("days"),
            F.sort_array(F.collect_list(F.when(rate > 0, rate))).alias("positive"),
        )
    )
    median_low, median_high = (
        F.get("positive", F.shiftright(F.size("positive") - i, 1)) for i in (1, 0)
    )
    median = F.col("median")
    spike_kind = (
        F.when(rate <= 0, "not_positive")
        .when(rate > median * F.lit(factor), "high")
        .when(rate * F.lit(factor) < median, "low")
    )
    return (
        monthly_rates.withColumn(
            "median", (median_low + median_high) * F.lit(Decimal("0.5"))
        )
        .select(*PAIR, "median", F.inline("days"))
        .select(
            *RATE_KEY,
            rate,
            median.cast("double").alias("month_median"),
            spike_kind.alias("kind")
        )
        .filter("kind IS NOT NULL")
    )


def fit_yearly_trends(rates: DataFrame, min_quotes: int = 10) -> DataFrame:
    """Fit a log-linear least-squares trend to the positive rates of each pair and year."""
    day = F.dayofyear(DATE)
    log_rate = F.ln(FORWARD_RATE)
    slope = F.regr_slope(log_rate, day)
    intercept = F.regr_intercept(log_rate, day)
    return (
        rates.filter(F.col(FORWARD_RATE) > 0)
        .groupBy(*PAIR, F.year(DATE).alias("year"))
        .agg(
            F.count("*").alias("quote_count"),
            F.exp(slope).alias("daily_factor"),
            F.exp(intercept + slope * F.min(day)).alias("start_rate"),
            F.exp(intercept + slope * F.max(day)).alias("end_rate"),
        )
        .filter(F.col("quote_count") >= min_quotes)
    )

"""Currency conversion using the exchange rate with the nearest date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.numbers import total_times_rate
from ledgerflow.operators.nearest import nearest_join, add_nearest_spans
from ledgerflow.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from ledgerflow.schemas import (
    CONVERTED_AMOUNT_TYPE,
    DATE,
    DESTINATION,
    FORWARD_RATE,
    INVERSE_RATE,
    MONEY_TYPE,
    PAIR,
    RATE_KEY,
    SOURCE,
    TOTAL_TYPE,
)


def select_rate_series(rates: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the currency pair, ``rate_date``, forward ``rate`` and any ``extra_columns``."""
    return rates.select(
        *PAIR,
        F.col(DATE).alias("rate_date"),
        F.col(FORWARD_RATE).alias("rate"),
        *extra_columns,
    )


def with_nearest_rate(
    requests: DataFrame,
    rates: DataFrame,
    *extra_columns: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the `select_rate_series` columns of the pair's nearest row, even if its rate is null."""
    return nearest_join(
        requests,
        select_rate_series(rates, *extra_columns),
        PAIR,
        DATE,
        "rate_date",
        hot,
    )


def convert_amounts(
    requests: DataFrame,
    rates: DataFrame,
    *extra_columns: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the nearest rate and the unrounded ``converted_amount`` (null if there is no rate).

    Only the directed pair is matched, with no fallback to an identity, inverse or cross rate.
    """
    requests_with_rate = with_nearest_rate(requests, rates, *extra_columns, hot=hot)
    return requests_with_rate.withColumn("converted_amount", compute_converted_amount())


def compute_converted_amount() -> Column:
    """Return the exact decimal product of ``amount`` and ``rate``."""
    return F.col("amount").cast(MONEY_TYPE) * F.col("rate")


def convert_via_base(
    requests: DataFrame, rates: DataFrame, base_currency: Column
) -> DataFrame:
    """Convert at the nearest positive rate, falling back to a cross rate via the base currency.

    Adds ``route`` (``direct``, ``via_base`` or ``none``), ``rate`` and ``converted_amount``. The
    cross rate is the ratio of the two rates from the base, each taken at its own nearest date.
    """
    positive_rates = rates.filter(F.col(FORWARD_RATE) > 0)
    base_rates = positive_rates.filter(F.col(SOURCE) == base_currency).select(
        DESTINATION, DATE, FORWARD_RATE
    )
    joined = with_nearest_rate(requests, positive_rates)
    legs = {}
    for key_column in PAIR:
        leg_rates = base_rates.toDF(key_column, "_leg_date", f"_{key_column}_rate")
        hot_keys = find_hot_keys(requests, [key_column])
        joined = nearest_join(
            joined, leg_rates, [key_column], DATE, "_leg_date", hot_keys
        ).drop("_leg_date")
        legs[key_column] = F.when(F.col(key_column) == base_currency, 1.0).otherwise(
            F.col(f"_{key_column}_rate")
        )

    cross_rate = F.when(F.isnotnull(DATE), legs[DESTINATION] / legs[SOURCE])
    route = F.when(F.isnotnull("rate"), "direct").when(
        cross_rate.isNotNull(), "via_base"
    )
    rate = F.coalesce(F.col("rate").cast("double"), cross_rate)
    return joined.select(
        *requests.columns, route.otherwise("none").alias("route"), rate.alias("rate")
    ).withColumn("converted_amount", F.col("amount") * F.col("rate"))


def find_restatements(
    requests: DataFrame, rates_before: DataFrame, rates_after: DataFrame
) -> DataFrame:
    """Return requests whose converted amount differs between two rate tables, with both results."""
    hot_keys = find_hot_keys(requests, PAIR)
    for suffix, rates in (("before", rates_before), ("after", rates_after)):
        renames = {
            "rate_date": f"rate_date_{suffix}",
            "converted_amount": f"amount_{suffix}",
        }
        requests = (
            convert_amounts(requests, rates, hot=hot_keys)
            .drop("rate")
            .withColumnsRenamed(renames)
        )
    return requests.filter(~F.col("amount_before").eqNullSafe(F.col("amount_after")))


def audit_conversion(rates: DataFrame, amount: int = 100) -> DataFrame:
    """Convert a fixed amount for every rate row, adding ``manual_check`` (amount * row's rate)."""
    columns = [*RATE_KEY, FORWARD_RATE, INVERSE_RATE]
    requests = rates.select(*columns, F.lit(amount).cast(MONEY_TYPE).alias("amount"))
    manual_check = (F.col("amount") * F.col(FORWARD_RATE)).alias("manual_check")
    converted = convert_amounts(requests, rates, hot=NO_HOT_KEYS)
    return converted.select(*columns, "converted_amount", manual_check)


def build_rate_calendar(rates: DataFrame) -> DataFrame:
    """Return the nearest rate for every day from each pair's first to its last stored date."""
    span_bounds = [
        F.coalesce(bound, "rate_date") for bound in ("span_start", "span_end")
    ]
    return (
        add_nearest_spans(select_rate_series(rates), PAIR, "rate_date")
        .select(
            *PAIR,
            F.explode(F.sequence(*map(F.unix_date, span_bounds))),
            "rate_date",
            "rate",
        )
        .select(
            *PAIR,
            F.date_from_unix_date("col").alias("calendar_date"),
            "rate_date",
            "rate",
        )
        .withColumn("day_offset", F.datediff("rate_date", "calendar_date"))
    )


def coverage(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Count each pair's requests matched to a same-day, earlier or later rate, or unmatched."""
    day_offset = F.datediff("rate_date", DATE)
    distance_sum = F.sum(F.abs(day_offset).cast("double") * F.col("asked"))

    def count_requests(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("asked")).otherwise(0))

    return (
        _aggregate_daily_requests(requests, rates)
        .groupBy(*PAIR)
        .agg(
            F.sum("asked").alias("requests"),
            count_requests(day_offset == 0).alias("same_day"),
            count_requests(day_offset < 0).alias("from_past"),
            count_requests(day_offset > 0).alias("from_future"),
            count_requests(day_offset.isNull()).alias("unmatched"),
            count_requests(day_offset.isNotNull() & F.isnull("rate")).alias(
                "null_rate"
            ),
            F.max(F.abs(day_offset)).alias("max_distance"),
            F.try_divide(distance_sum, count_requests(day_offset.isNotNull())).alias(
                "mean_distance"
            ),
        )
    )


def compute_totals_by_rate_basis(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum amounts per pair and month at the nearest daily, monthly mean and yearly mean rates."""
    total_amount = F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
    totals = (
        _aggregate_daily_requests(
            requests.filter("amount IS NOT NULL"), rates, total_amount
        )
        .groupBy(*PAIR, month_start(DATE))
        .agg(
            F.sum("asked").alias("requests"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.sum(total_times_rate(F.col("total_amount"), F.col("rate")))
            .cast(CONVERTED_AMOUNT_TYPE)
            .alias("at_nearest"),
        )
    )
    for period in ("month", "year"):
        mean_rate = F.try_divide(
            F.sum(FORWARD_RATE).cast("double"), F.count(FORWARD_RATE)
        ).alias("_mean")
        period_means = rates.groupBy(*PAIR, F.trunc(DATE, period).alias("_period")).agg(
            mean_rate
        )
        total_at_mean = (F.col("total_amount") * F.col("_mean")).alias(
            f"at_{period}_mean"
        )
        totals = (
            totals.withColumn("_period", F.trunc("month_start", period))
            .join(period_means, [*PAIR, "_period"], "left")
            .select(*totals.columns, total_at_mean)
        )
    return totals


def _aggregate_daily_requests(
    requests: DataFrame, rates: DataFrame, *aggregations: Column
) -> DataFrame:
    """Aggregate requests per pair and day, which removes skew, then join the nearest rate."""
    valid_requests = requests.dropna(subset=RATE_KEY)
    daily_requests = valid_requests.groupBy(*RATE_KEY).agg(
        F.count("*").alias("asked"), *aggregations
    )
    return with_nearest_rate(daily_requests, rates, hot=NO_HOT_KEYS)

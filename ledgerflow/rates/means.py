"""Monthly and yearly mean rates.

A currency pair has at most 366 rates per year, so group sizes are bounded regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import DATE, PAIR, RATE_TYPE

PERIODS = ("month", "year")
DIRECTIONS = ("source_destination", "destination_source")


def get_mean_columns(period: str, direction: str) -> tuple[str, str]:
    """Return the rate and mean column names for a period and direction.

    Raises:
        ValueError: If the period or direction is unknown. The period is checked first.
    """
    _validate_choice("period", period, PERIODS)
    _validate_choice("direction", direction, DIRECTIONS)
    return f"{direction}_exchrate", f"{direction}_{period}_avg"


def with_mean(
    rates: DataFrame, period: str, rate_column: str, mean_column: str
) -> DataFrame:
    """Set ``mean_column`` to the pair's mean of ``rate_column`` over the whole month or year."""
    _validate_choice("period", period, PERIODS)
    return _with_means(rates, [(period, rate_column, mean_column)])


def refresh_means(
    rates: DataFrame,
    periods: Sequence[str] = PERIODS,
    directions: Sequence[str] = DIRECTIONS,
) -> DataFrame:
    """Recompute the stored mean columns (all four by default) in a single shuffle."""
    return _with_means(
        rates, [(p, *get_mean_columns(p, d)) for p in periods for d in directions]
    )


def _with_means(
    rates: DataFrame, mean_specs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    df = rates.withColumns({"_year": F.year(DATE), "_month": F.month(DATE)})
    # Apply the yearly window first so that the monthly window can reuse its partitioning.
    for period, period_columns in (("year", ["_year"]), ("month", ["_year", "_month"])):
        window = Window.partitionBy(*PAIR, *period_columns)
        df = df.withColumns(
            {
                mean: F.avg(rate).over(window).cast(RATE_TYPE)
                for p, rate, mean in mean_specs
                if p == period
            }
        )
    return df.drop("_year", "_month")


def audit_means(rates: DataFrame, period: str) -> DataFrame:
    """Compare each distinct stored mean per pair, period and direction with recomputed means.

    ``recomputed_mean`` averages the rows with that stored mean, and ``period_mean`` averages all
    rows in the period. ``agrees`` is true if the stored mean equals ``period_mean``. Only
    aggregates are shuffled.
    """

    def build_direction_struct(direction: str) -> Column:
        rate_column, mean_column = get_mean_columns(period, direction)
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(mean_column).alias("stored_mean"),
            F.col(rate_column).alias("rate"),
        )

    period_columns = {"year": F.year(DATE)} | (
        {"month": F.month(DATE)} if period == "month" else {}
    )
    group_keys = [*PAIR, *period_columns, "direction"]
    period_totals = [
        F.sum(name).over(Window.partitionBy(*group_keys)) for name in ("total", "rates")
    ]
    return (
        rates.withColumns(period_columns)
        .select(
            *PAIR,
            *period_columns,
            F.inline(F.array(*map(build_direction_struct, DIRECTIONS))),
        )
        .groupBy(*group_keys, "stored_mean")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("rate").alias("total"),
            F.count("rate").alias("rates"),
        )
        .withColumn("recomputed_mean", _mean(F.col("total"), F.col("rates")))
        .withColumn("period_mean", _mean(*period_totals))
        .withColumn("agrees", F.col("stored_mean").eqNullSafe(F.col("period_mean")))
        .drop("total", "rates")
    )


def _mean(total: Column, count: Column) -> Column:
    # Reduce the total's precision so the quotient keeps enough scale to avoid double rounding.
    return F.try_divide(total.cast("decimal(30,12)"), count).cast(RATE_TYPE)


def _validate_choice(param_name: str, value: str, allowed: Sequence[str]) -> None:
    if value not in allowed:
        raise ValueError(
            f"Unknown {param_name} {value!r}; expected one of {', '.join(allowed)}."
        )

"""Forecast monthly revenue as a linear trend plus a seasonal component.

Slope, level and seasonality are weighted medians over the full history, which makes the forecast
robust to outlier invoices. Recent months are weighted more heavily, especially for the level.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import TOTAL_TYPE

# Half-lives of the exponentially decaying weights, in months.
SEASONALITY_HALF_LIFE = 18
LEVEL_HALF_LIFE = 6


def forecast_revenue(lines: DataFrame, year: int) -> DataFrame:
    """Forecast revenue for each month of ``year`` from prior years, alongside actual revenue."""
    # Months are offsets from January of the forecast year, so historical months are negative.
    month = F.col("month")
    monthly_totals = (
        lines.withColumn(
            "month", (F.year("duedate") - year) * 12 + F.month("duedate") - 1
        )
        .filter(month < 12)
        .groupBy("month")
        .agg(F.sum("amount").alias("revenue"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "by_month"
            )
        )
    )

    def revenue_at(offset: Column) -> Column:
        return F.try_element_at("by_month", offset)

    def trend_at(offset: Column) -> Column:
        return F.col("level") + F.col("slope") * offset

    history = F.filter(F.map_keys("by_month"), lambda offset: offset < 0)
    same_season = F.filter(history, lambda offset: (month - offset) % 12 == 0)
    yearly_growth = _weighted_median(
        history,
        lambda offset: revenue_at(offset) - revenue_at(offset - 12),
        SEASONALITY_HALF_LIFE,
    )
    level = _weighted_median(
        history,
        lambda offset: revenue_at(offset) - F.col("slope") * offset,
        LEVEL_HALF_LIFE,
    )
    seasonality = _weighted_median(
        same_season,
        lambda offset: revenue_at(offset) - trend_at(offset),
        SEASONALITY_HALF_LIFE,
    )
    return (
        monthly_totals.withColumn("slope", yearly_growth / 12)
        .withColumn("level", level)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .select(
            F.make_date(F.lit(year), month + 1, F.lit(1)).alias("month_start"),
            F.round(trend_at(month) + seasonality, 2).alias("forecast_revenue"),
            F.coalesce(revenue_at(month), F.lit(0))
            .cast(TOTAL_TYPE)
            .alias("actual_revenue"),
        )
    )


def _weighted_median(
    months: Column, value_fn: Callable[[Column], Column], half_life: float
) -> Column:
    """Return the recency-weighted median of the non-null monthly values, or 0 if there are none."""

    def to_weighted_point(offset: Column) -> Column:
        weight = F.pow(2, offset / half_life)
        return F.struct(
            value_fn(offset).cast("double").alias("value"), weight.alias("weight")
        )

    def find_median(points: Column) -> Column:
        def sum_weights(subset: Column) -> Column:
            return F.aggregate(subset["weight"], F.lit(0.0), lambda acc, x: acc + x)

        def reaches_half_weight(_: Column, index: Column) -> Column:
            return 2 * sum_weights(F.slice(points, 1, index + 1)) >= sum_weights(points)

        return F.get(F.filter(points, reaches_half_weight), 0)["value"]

    points = F.filter(
        F.transform(months, to_weighted_point), lambda point: point["value"].isNotNull()
    )
    return F.coalesce(
        F.transform(F.array(F.sort_array(points)), find_median)[0], F.lit(0.0)
    )

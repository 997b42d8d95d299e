"""Single-pass approximate statistics that shuffle only fixed-size sketches.

Every input split produces its own sketches, and a large table has hundreds of thousands of splits.
Sketches are therefore merged in two stages, so that no single task receives them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.operators.columns import union_by_name
from ledgerflow.profiling.relations import JoinKey, Relation
from ledgerflow.schemas import MONEY_TYPE

# Sketch sizes: distinct counts have a standard error near 0.8%, ranks an error near 0.1%, and
# frequencies an error under 0.1% of the column's non-null count.
DISTINCT_SKETCH_LOG_SIZE = 14
QUANTILE_SKETCH_SIZE = 4096
FREQUENT_ITEMS_SKETCH_SIZE = 4096
MERGE_BUCKETS = 1024


def _group_by_merge_bucket(df: DataFrame, *group_cols: Column | str) -> GroupedData:
    return df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *group_cols, "lane"
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and approximate distinct count of each column."""

    def build_partial_profile(name: str) -> Column:
        # Hash first so the sketch accepts any data type and does not skip empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_SKETCH_LOG_SIZE
        )
        counts = F.count("*").alias("rows"), F.count(name).alias("values")
        return F.struct(*counts, sketch.alias("sketch")).alias(name)

    def merge_profiles(name: str) -> Column:
        row_count, non_null_count = (
            F.coalesce(F.sum(f"{name}.{field}"), F.lit(0))
            for field in ("rows", "values")
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch"))
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            non_null_count.alias("non_null_count"),
            F.least(estimate, non_null_count).alias("distinct_estimate"),
        )

    return (
        _group_by_merge_bucket(df)
        .agg(*map(build_partial_profile, df.columns))
        .agg(F.array(*map(merge_profiles, df.columns)).alias("profiles"))
        .select(F.inline("profiles"))
    )


def estimate_overlaps(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> DataFrame:
    """Estimate the left, right and shared distinct key counts of single-column relations."""
    sketch_cols = {
        side: f"sketch_{n}" for n, side in enumerate(sorted(set().union(*relations)))
    }

    def build_sketch(side: JoinKey) -> Column:
        return F.theta_sketch_agg(side.columns[0], DISTINCT_SKETCH_LOG_SIZE).alias(
            sketch_cols[side]
        )

    def estimate_overlap(relation: Relation) -> Column:
        left, right = (sketch_cols[side] for side in relation)
        intersection = F.theta_intersection(left, right)
        estimates = [
            F.theta_sketch_estimate(sketch) for sketch in (left, right, intersection)
        ]
        return F.struct(
            F.lit(str(relation)).alias("relation"),
            estimates[0].alias("left_keys"),
            estimates[1].alias("right_keys"),
            F.least(*estimates).alias("shared_keys"),
        )

    table_sketches = [
        _group_by_merge_bucket(tables[name]).agg(
            *[build_sketch(side) for side in sketch_cols if side.table == name]
        )
        for name in sorted({side.table for side in sketch_cols})
    ]
    merged = [
        F.theta_union_agg(name, DISTINCT_SKETCH_LOG_SIZE).alias(name)
        for name in sketch_cols.values()
    ]
    return (
        union_by_name(table_sketches)
        .agg(*merged)
        .select(F.inline(F.array(*map(estimate_overlap, relations))))
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return the values estimated to occur in at least ``min_share`` of a column's non-null rows."""
    sketch = F.expr(f"approx_top_k_accumulate(value, {FREQUENT_ITEMS_SKETCH_SIZE})")
    merged = F.expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEMS_SKETCH_SIZE})")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(1 / min_share) + 1})")
    return (
        _group_by_merge_bucket(
            df.unpivot([], list(columns), "column_name", "value").dropna(),
            "column_name",
        )
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("values").alias("values"), merged.alias("sketch"))
        .select("column_name", F.inline(top_k), "values")
        .toDF("column_name", "key_value", "count_estimate", "non_null_count")
        .filter(F.col("count_estimate") >= F.col("non_null_count") * min_share)
    )


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles per line type and due year, without interpolation.

    The sketch stores integer cents; ``percentile_approx`` would convert to double and lose
    precision on large amounts.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    merged = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)

    def estimate_quantile(percentile: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint(merged, F.lit(percentile / 100))
        return (
            (cents.cast("decimal(19,0)") / 100).cast(MONEY_TYPE).alias(f"p{percentile}")
        )

    billed_lines = lines.dropna(subset=["duedate", "amount"])
    return (
        _group_by_merge_bucket(billed_lines, "type", F.year("duedate").alias("year"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .groupBy("type", "year")
        .agg(F.sum("lines").alias("line_count"), *map(estimate_quantile, percentiles))
    )


def estimate_billed_users(lines: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate distinct users per due month and, by merging sketches, over a trailing window."""
    sketch = F.hll_sketch_agg("userid", DISTINCT_SKETCH_LOG_SIZE)
    monthly_sketches = (
        _group_by_merge_bucket(
            lines.dropna(subset=["duedate", "userid"]), month_start("duedate")
        )
        .agg(F.count("*").alias("lines"), sketch.alias("users"))
        .groupBy("month_start")
        .agg(F.sum("lines").alias("lines"), F.hll_union_agg("users").alias("users"))
    )
    is_current_month = F.col("later") == 0
    return (
        monthly_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
        )
        .groupBy(F.add_months("month_start", "later").alias("month_start"))
        .agg(
            F.max(F.when(is_current_month, F.col("lines"))).alias("line_count"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("users"))).alias(
                "month_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("trailing_users"),
        )
        .filter("line_count IS NOT NULL")
    )

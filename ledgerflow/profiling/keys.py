"""Exact uniqueness profiling for columns and candidate keys."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.counts import partial_counts
from ledgerflow.operators.ordered import aggregate_group, scan_groups


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, non-null and distinct counts per column; a column is a key if all are equal."""
    cells = F.posexplode(F.array(*[F.col(name).cast("string") for name in df.columns]))
    group_cols = ["pos", "col"]
    value_counts = (
        partial_counts(df.select(cells), group_cols)
        .groupBy(group_cols)
        .agg(F.sum("count").alias("count"))
    )
    # Placeholder rows keep every column in the report for an empty table without affecting counts.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS pos"
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("pos")
        .agg(
            _sum_or_zero("count").alias("row_count"),
            _sum_or_zero(F.when(F.isnotnull("col"), F.col("count"))).alias(
                "non_null_count"
            ),
            F.count("col").alias("distinct_count"),
        )
        .select(F.get(F.lit(df.columns), "pos").alias("column_name"), "*")
        .withColumn("is_key", F.col("row_count") == F.col("distinct_count"))
        .drop("pos")
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def profile_candidate_keys(
    df: DataFrame, columns: Sequence[str], selective: Sequence[str] = ()
) -> DataFrame:
    """Compute null and uniqueness statistics for each non-empty subset of the columns.

    Only duplicate keys are counted; the number of unique keys is derived from the row count.

    Args:
        selective: High-cardinality columns, most selective first. A row that is unique in one of
            them is skipped for all subsets containing that column. Affects performance only.
    """
    duplicate_dfs, remaining_cols = [], list(columns)
    for selective_col in selective:
        possible_duplicates = _filter_repeated_values(
            df.select(*remaining_cols), selective_col
        )
        subsets = [
            subset
            for subset in _list_column_subsets(remaining_cols)
            if selective_col in subset
        ]
        duplicate_dfs.append(
            _find_duplicate_keys(
                possible_duplicates.withColumn("count", F.lit(1)), subsets
            )
        )
        remaining_cols.remove(selective_col)
    if remaining_cols:
        duplicate_dfs.append(
            _find_duplicate_keys(
                df.groupBy(*remaining_cols).count(),
                _list_column_subsets(remaining_cols),
            )
        )

    non_null_count = _sum_or_zero("keyed_rows")
    duplicate_count = _sum_or_zero("repeats")
    return (
        union_by_name([*duplicate_dfs, _count_null_keys(df, columns)])
        .groupBy("key_columns")
        .agg(
            _sum_or_zero("null_rows").alias("null_rows"),
            (non_null_count - duplicate_count + F.count("repeats")).alias(
                "distinct_keys"
            ),
            duplicate_count.alias("repeated_rows"),
            F.greatest(F.max("repeats"), F.least(non_null_count, F.lit(1))).alias(
                "largest_group"
            ),
        )
    )


def _list_column_subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        s for size in range(1, len(columns) + 1) for s in combinations(columns, size)
    ]


def _filter_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a duplicated non-null value; hash collisions only add harmless extra rows."""
    hashed = df.filter(F.isnotnull(column)).withColumn("_hash", F.xxhash64(column))
    with_counts = scan_groups(
        hashed, ["_hash"], ["_hash"], {"_rows": aggregate_group(F.sum, F.lit(1))}
    )
    return with_counts.filter("_rows > 1").select(*df.columns)


def _find_duplicate_keys(
    counts_df: DataFrame, subsets: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Return one row per subset and duplicate non-null key, with its row count in ``repeats``."""
    in_subset = {name: F.grouping(name) == 0 for name in max(subsets, key=len)}
    label = F.concat_ws(
        ",", *[F.when(included, name) for name, included in in_subset.items()]
    )
    has_null = F.greatest(
        F.lit(False),
        *[included & F.isnull(name) for name, included in in_subset.items()]
    )
    return (
        counts_df.groupingSets(subsets, *in_subset)
        .agg(
            label.alias("key_columns"),
            F.when(~has_null, F.sum("count")).alias("repeats"),
        )
        .filter("repeats > 1")
        .select("key_columns", "repeats")
    )


def _count_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each subset's rows with and without nulls, using a null bitmask per row."""
    column_bits = {name: 1 << position for position, name in enumerate(columns)}
    null_mask = sum(
        F.when(F.isnull(name), bit).otherwise(0) for name, bit in column_bits.items()
    )
    # A zero-count placeholder keeps all subsets in the report when the table is empty.
    placeholder = df.sparkSession.sql("SELECT 0 AS pattern, 0 AS count")
    null_mask_counts = placeholder.union(df.groupBy(null_mask).count())
    subset_masks = {
        ",".join(subset): sum(map(column_bits.get, subset))
        for subset in _list_column_subsets(columns)
    }
    subset_mask_map = F.map_from_arrays(
        F.lit(list(subset_masks)), F.lit(list(subset_masks.values()))
    )
    has_null = F.col("pattern").bitwiseAND(F.col("mask")) != 0
    return null_mask_counts.select(
        "*", F.explode(subset_mask_map).alias("key_columns", "mask")
    ).select(
        "key_columns",
        F.when(has_null, F.col("count")).alias("null_rows"),
        F.when(~has_null, F.col("count")).alias("keyed_rows"),
    )

"""Key-based deduplication, existence checks and updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.ordering import sort_key
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.skew import HotKeys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``, nulls last, using map-side partial aggregation."""
    return _one_per_key(df, keys, F.min_by, sort_key(order))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest version per key, treating a null version as the oldest."""
    return _one_per_key(df, keys, F.max_by, F.struct(*version))


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    rank: Column,
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(values, rank).alias("_row"))
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def flag_key_exists(
    df: DataFrame, keys: DataFrame, name: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``keys``, which must be distinct."""
    joined = lookup_join(df, keys.withColumn(name, F.lit(True)), keys.columns, hot=hot)
    return joined.select(*df.columns, F.col(name).isNotNull().alias(name))


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Update target rows with the values, including nulls, of the source row with the same key.

    No rows are inserted or deleted. ``source`` must have at most one row per key. Source-only
    columns are appended, and are null on unmatched rows.
    """
    update_columns = [name for name in source.columns if name not in on]
    joined = lookup_join(
        target, source.select(*on, F.struct(*update_columns).alias("_new")), on
    )
    source_row = F.col("_new")
    values = {name: F.col(name) for name in target.columns}
    for name in update_columns:
        values[name] = F.when(source_row.isNotNull(), source_row[name]).otherwise(
            values.get(name)
        )
    return joined.select(*[value.alias(name) for name, value in values.items()])

"""Skew-aware joins that use salting to spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.sizes import fits_broadcast
from ledgerflow.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_key_rows,
    is_small_input,
    repartition_by_salt,
    find_hot_keys_by_load,
)
from ledgerflow.session import materialise


def materialise_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is usually much smaller than Spark's size estimate.

    This lets Spark plan a broadcast join up front. Otherwise it would learn the actual size only
    after shuffling the other side of the join.
    """
    return df if is_small_input(df) or fits_broadcast(df) else materialise(df)


def prune_lookup(lookup: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large lookup at scan time to the keys in small ``facts``, such as a micro-batch."""
    if fits_broadcast(lookup) or not fits_broadcast(facts):
        return lookup
    return lookup.join(facts.select(*on).distinct(), list(on), "left_semi")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a lookup table with few rows per key (inner, left, semi or anti).

    Spark broadcasts a small lookup table automatically. Otherwise the ``hot`` keys are salted;
    they are detected by sampling if not provided.
    """
    if fits_broadcast(lookup):
        return facts.join(lookup, list(on), how)
    if hot is None:
        hot = find_hot_keys(facts, on)
    replicated = hot.replicate(prune_lookup(lookup, facts, on))
    return (
        hot.salt(facts)
        .join(replicated, [*on, *hot.salt_columns], how)
        .drop(*hot.salt_columns)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two tables that may both have many rows per join key.

    A key counts as hot if it produces many output rows, even from a small input, which adaptive
    query execution cannot detect. Its larger side is salted and its smaller side is replicated to
    every salt bucket.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    load = (left_count + 1.0) * (right_count + 1.0) / hot_key_rows(left.sparkSession)
    key_loads = (
        tagged_keys.dropna()
        .groupBy(*on)
        .agg(load.alias("load"), (left_count >= right_count).alias("cut_left"))
    )
    key_loads = materialise(key_loads.filter("load > 1"))
    if key_loads.isEmpty():
        return left.join(right, list(on))

    results = []
    for salt_left in (True, False):
        if hot := find_hot_keys_by_load(
            key_loads.filter(F.col("cut_left") == salt_left), on, F.col("load")
        ):
            (hot_left, left), (hot_right, right) = hot.split(left), hot.split(right)
            larger, smaller = (
                (hot_left, hot_right) if salt_left else (hot_right, hot_left)
            )
            salted_keys = [*on, *hot.salt_columns]
            joined = repartition_by_salt(hot.salt(larger), salted_keys).join(
                hot.replicate(smaller), salted_keys
            )
            results.append(joined.drop(*hot.salt_columns))
    return union_by_name([left.join(right, list(on)), *results])

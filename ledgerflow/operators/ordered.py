"""Skew-aware window functions over ordered groups of any size.

A plain window sorts each group in a single task. This module range-partitions hot groups into
slices and pads each slice with two boundary rows that summarise all preceding and following rows.
The same window functions then give exact results within each slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions.ordering import ascending, sort_key
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.skew import (
    HotKeys,
    find_hot_keys,
    repartition_by_salt,
    get_max_salt_buckets,
)
from ledgerflow.session import materialise

Aggregate = Callable[[str], Column]


class _WindowFrame(Enum):
    EARLIER_ROWS = auto()
    WHOLE_GROUP = auto()
    PREVIOUS_ROW = auto()
    NEXT_ROW = auto()


@dataclass(frozen=True)
class WindowScan:
    """Specification of one `scan_groups` output column, built by the four functions below."""

    frame: _WindowFrame
    value: Column
    aggregate: Aggregate | None = None


def aggregate_preceding(aggregate: Aggregate, value: Column) -> WindowScan:
    """Aggregate the rows before the current row with ``sum``, ``min``, ``max`` or ``bit_xor``."""
    return WindowScan(_WindowFrame.EARLIER_ROWS, value, aggregate)


def aggregate_group(aggregate: Aggregate, value: Column) -> WindowScan:
    """Aggregate all rows of the group with ``sum``, ``min``, ``max`` or ``bit_xor``."""
    return WindowScan(_WindowFrame.WHOLE_GROUP, value, aggregate)


def lag_value(value: Column) -> WindowScan:
    """Take ``value`` from the previous row."""
    return WindowScan(_WindowFrame.PREVIOUS_ROW, value)


def lead_value(value: Column) -> WindowScan:
    """Take ``value`` from the next row."""
    return WindowScan(_WindowFrame.NEXT_ROW, value)


def scan_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one window column per scan, with each group sorted ascending by ``order``, nulls last.

    Args:
        hot: Hot keys for a subset of the group columns, if known; otherwise detected by sampling.
    """
    if hot is None:
        hot = find_hot_keys(df, group)
    rows = df.withColumns({name: scan.value for name, scan in scans.items()})
    if not hot:
        return _apply_windows(rows, group, order, scans)

    hot_rows, other_rows = hot.split(rows)
    sliced = _assign_range_slices(materialise(hot_rows), [*group, *order])
    padded = union_by_name(
        [
            sliced.withColumn("_edge", F.lit(0)),
            *_summarise_slice_boundaries(sliced, group, order, scans),
        ]
    )
    slice_keys = [*group, "_slice"]
    windowed = _apply_windows(
        repartition_by_salt(padded, slice_keys), slice_keys, ["_edge", *order], scans
    )
    return _apply_windows(other_rows, group, order, scans).unionByName(
        windowed.filter(F.col("_edge") == 0).drop("_slice", "_edge")
    )


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but as a 64-bit integer."""
    counted = scan_groups(
        df, group, order, {name: aggregate_preceding(F.sum, F.lit(1))}, hot
    )
    return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)


def _apply_windows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*ascending(order))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_window_expr(name: str, scan: WindowScan) -> Column:
        if scan.frame is _WindowFrame.WHOLE_GROUP:
            return scan.aggregate(name).over(unbounded_window)
        if scan.frame is _WindowFrame.NEXT_ROW:
            return F.lead(name).over(window)
        return _aggregate_preceding_window(name, scan, window)

    return df.withColumns(
        {name: build_window_expr(name, scan) for name, scan in scans.items()}
    )


def _aggregate_preceding_window(
    name: str, scan: WindowScan, window: WindowSpec
) -> Column:
    if scan.aggregate is None:
        return F.lag(name).over(window)
    return scan.aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _assign_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add a ``_slice`` ID; identical rows can span slices.

    The range bounds are resampled on every evaluation, so the result is materialised.
    """
    partitioned = df.withColumn("_slice", F.spark_partition_id()).repartitionByRange(
        get_max_salt_buckets(df.sparkSession), *ascending([*order, "_slice"])
    )
    return materialise(partitioned.withColumn("_slice", F.spark_partition_id()))


def _summarise_slice_boundaries(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> list[DataFrame]:
    """Summarise the slices before (``_edge`` = -1) and after (``_edge`` = 1) each slice."""

    def build_summary_expr(name: str, scan: WindowScan) -> Column:
        if scan.aggregate is not None:
            return scan.aggregate(name)
        agg_func = F.max_by if scan.frame is _WindowFrame.PREVIOUS_ROW else F.min_by
        return agg_func(name, sort_key(order))

    summaries = sliced.groupBy(*group, "_slice").agg(
        *[build_summary_expr(name, scan).alias(name) for name, scan in scans.items()]
    )
    boundary_dfs = []
    for edge, slice_order in ((-1, F.asc("_slice")), (1, F.desc("_slice"))):
        window = Window.partitionBy(*group).orderBy(slice_order)
        boundary_values = {
            name: _aggregate_preceding_window(name, scan, window)
            for name, scan in scans.items()
        }
        boundary_dfs.append(
            summaries.withColumns({**boundary_values, "_edge": F.lit(edge)})
        )
    return boundary_dfs

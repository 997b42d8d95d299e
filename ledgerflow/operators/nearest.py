"""As-of join that matches each row to the nearest observation in time, past or future.

Each observation is assigned the span of days for which it is the nearest. Spans within a series do
not overlap, so rows are matched with equi-joins and a range predicate. The large side is never
sorted, and it is not shuffled either when the observations are small enough to broadcast.

A series has at most one observation per day, so its date range bounds the window partition size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import prune_lookup, materialise_for_broadcast
from ledgerflow.operators.sizes import fits_broadcast
from ledgerflow.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys

# Dates within REACH_DAYS of an observation are matched with a range join binned by BLOCK_DAYS.
# The few spans that extend further are joined without binning, so long gaps never explode rows.
BLOCK_DAYS = 8
REACH_DAYS = 32


def add_nearest_spans(observations: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Add ``span_start`` and ``span_end``, the date range in which each observation is nearest.

    A day midway between two observations goes to the earlier one. The first span's start and the
    last span's end are null (unbounded).
    """
    window = Window.partitionBy(*by).orderBy(on)
    gap_before = F.datediff(on, F.lag(on).over(window))
    gap_after = F.datediff(F.lead(on).over(window), on)
    return observations.withColumns(
        {
            "span_start": F.date_sub(on, ((gap_before - 1) / 2).cast("int")),
            "span_end": F.date_add(on, (gap_after / 2).cast("int")),
        }
    )


def split_spans(spans: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Return all spans clipped to `REACH_DAYS`, and the unclipped spans that extend beyond it."""
    earliest = F.date_sub(on, REACH_DAYS)
    latest = F.date_add(on, REACH_DAYS)
    near_spans = spans.withColumns(
        {
            "span_start": F.greatest("span_start", earliest),
            "span_end": F.least("span_end", latest),
        }
    )
    within_bounds = (F.col("span_start") >= earliest) & (F.col("span_end") <= latest)
    return near_spans, spans.filter(~within_bounds.eqNullSafe(True))


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each row to the right row with the nearest date in the same series.

    There is no maximum distance, and ties go to the earlier date. Rows with a null date or no
    matching series get nulls.

    Args:
        right: At most one row per series and date. Only the ``by`` columns may share names with
            ``left``.
        by: The key columns that identify a series.
        hot: The hot series keys of ``left``, if known; otherwise detected by sampling when needed.
    """
    value_columns = [name for name in right.columns if name not in by]
    observations = prune_lookup(right.dropna(subset=[*by, right_on]), left, by)
    spans = add_nearest_spans(observations, by, right_on)
    near_spans, far_spans = split_spans(spans, right_on)
    blocks = F.sequence(_block(F.col("span_start")), _block(F.col("span_end")))
    near_spans = near_spans.withColumn("_block", F.explode(blocks))

    if fits_broadcast(near_spans):
        hot = NO_HOT_KEYS
    elif hot is None:
        hot = find_hot_keys(left, by)
    join_keys = [*by, *hot.salt_columns]
    day = F.col(left_on)

    def join_spans(
        df: DataFrame, candidates: DataFrame, keys: list[str], name: str
    ) -> DataFrame:
        span = F.col(name)
        renamed = hot.replicate(candidates).select(
            *[F.col(key).alias(f"{name}_{key}") for key in keys],
            F.struct("span_start", "span_end", *value_columns).alias(name),
        )
        in_span = day.between(
            F.coalesce(span["span_start"], day), F.coalesce(span["span_end"], day)
        )
        key_conditions = [F.col(key) == F.col(f"{name}_{key}") for key in keys]
        return df.join(renamed, [*key_conditions, in_span], "left")

    df = hot.salt(left).withColumn("_block", _block(day))
    df = join_spans(df, near_spans, [*join_keys, "_block"], "_near")
    df = join_spans(df, materialise_for_broadcast(far_spans), join_keys, "_far")
    match = F.coalesce("_near", "_far")
    return df.select(
        *left.columns, *[match[name].alias(name) for name in value_columns]
    )


def _block(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BLOCK_DAYS)

"""Point-in-time currency conversion, using the rate table as of each request's timestamp.

Joining every request to every version of its currency pair would be quadratic, so the lookup runs
in three steps:

1. Stable dates (stored and never deleted) are visible to every request. The nearest one bounds
   the search distance. If no other date can be nearer and that date has no changes after the
   request, the request is resolved here.
2. The other dates are grouped into 62-day blocks, each with a time-varying bitmask of the dates
   that exist. A request reads the masks of the blocks within its bound, as of its timestamp.
3. Once the date is chosen, a final as-of join finds the version that was in effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.joins import lookup_join, materialise_for_broadcast
from ledgerflow.operators.nearest import nearest_join
from ledgerflow.operators.ordered import (
    WindowScan,
    aggregate_preceding,
    aggregate_group,
    scan_groups,
)
from ledgerflow.operators.skew import HotKeys, find_hot_keys, is_small_input
from ledgerflow.rates.changes import build_rate_events
from ledgerflow.rates.conversion import compute_converted_amount
from ledgerflow.schemas import DATE, FORWARD_RATE, PAIR, RATE_KEY
from ledgerflow.session import materialise

# Use 62 of a long's 64 bits so that masks and their bounds stay positive.
MASK_DAYS = 62


def convert_as_known(
    requests: DataFrame, rates: DataFrame, changes: DataFrame
) -> DataFrame:
    """Convert each distinct request using only the changes made up to its ``requested_at``.

    Adds ``rate_date``, ``rate``, ``change_id`` (null for a stored row) and ``converted_amount``.
    """
    hot_keys = find_hot_keys(requests.select(*PAIR).union(changes.select(*PAIR)), PAIR)
    versions = materialise(_build_validity_intervals(rates, changes))
    toggles = _build_availability_toggles(versions)
    latest_stable = versions.filter("steady AND valid_to IS NULL").drop(
        "steady", "valid_to"
    )
    nearest = nearest_join(
        requests.distinct(), latest_stable, PAIR, DATE, "rate_date", hot_keys
    )
    with_blocks = materialise(_with_candidate_blocks(nearest, toggles, hot_keys))
    changed_after_request = (F.col("valid_from") > F.col("requested_at")).eqNullSafe(
        True
    )
    is_unresolved = (F.size("blocks") > 0) | changed_after_request

    with_rate_dates = _resolve_rate_dates(
        with_blocks.filter(is_unresolved), requests.columns, toggles
    )
    latest_version = aggregate_preceding(F.max, F.col("version"))
    updates = versions.select(
        *PAIR,
        "rate_date",
        F.col("valid_from").alias("requested_at"),
        F.struct("change_id", "rate").alias("version"),
    )
    as_of_matches = _join_as_of(
        with_rate_dates, updates, [*PAIR, "rate_date"], latest_version
    ).select("*", "state.*")
    return (
        union_by_name([with_blocks.filter(~is_unresolved), as_of_matches])
        .select(*requests.columns, "rate_date", "rate", "change_id")
        .withColumn("converted_amount", compute_converted_amount())
    )


def _build_validity_intervals(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the ``valid_from`` and ``valid_to`` of each rate version.

    A version ends at the earliest change with a higher ``change_id``. That change may predate the
    version, so versions with an empty interval are dropped.
    """
    is_delete = F.col("op") == "delete"
    scans = {
        "valid_to": aggregate_preceding(F.min, F.col("changed_at")),
        "was_stored": aggregate_group(F.max, F.isnull("change_id")),
        "was_deleted": aggregate_group(F.max, is_delete),
    }
    events = build_rate_events(rates, changes).withColumn(
        "highest_first", F.bitwise_not("change_id")
    )
    min_timestamp = F.lit("0001-01-01").cast("timestamp_ntz")
    return (
        scan_groups(
            events, RATE_KEY, ["highest_first"], scans, find_hot_keys(changes, RATE_KEY)
        )
        .filter(~is_delete)
        .select(
            *PAIR,
            F.col(DATE).alias("rate_date"),
            F.col(FORWARD_RATE).alias("rate"),
            "change_id",
            F.coalesce("changed_at", min_timestamp).alias("valid_from"),
            "valid_to",
            (F.col("was_stored") & ~F.col("was_deleted")).alias("steady"),
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
    )


def _build_availability_toggles(versions: DataFrame) -> DataFrame:
    """Emit a toggle of a non-stable date's bit in its block whenever it appears or disappears."""
    epoch_day = F.unix_date("rate_date")
    return (
        versions.filter("NOT steady")
        .select(
            *PAIR,
            (epoch_day - F.pmod(epoch_day, MASK_DAYS)).alias("block"),
            F.explode(F.array("valid_from", "valid_to")).alias("requested_at"),
            _bit_mask(F.pmod(epoch_day, MASK_DAYS)).alias("flip"),
        )
        .dropna()
    )


def _resolve_rate_dates(
    requests: DataFrame, request_cols: list[str], toggles: DataFrame
) -> DataFrame:
    """Find the nearest ``rate_date`` that existed at each request's ``requested_at``."""
    probes = requests.select(
        *request_cols, "rate_date", F.explode_outer("blocks").alias("block")
    )
    mask_scan = aggregate_preceding(F.bit_xor, F.col("flip"))
    with_masks = _join_as_of(probes, toggles, [*PAIR, "block"], mask_scan)

    block_offsets = _nearest_set_bit_offsets(
        F.col("state"), F.unix_date(DATE) - F.col("block")
    )
    offsets = [F.datediff("rate_date", DATE), *block_offsets]
    # Rank by twice the distance, plus one for future dates, so ties resolve to the earlier date.
    ranks = [2 * F.abs(offset) + (offset > 0).cast("int") for offset in offsets]
    best_rank = F.min(F.least(*ranks))
    offset = F.shiftright(best_rank, 1) * F.when(best_rank % 2 == 1, 1).otherwise(-1)
    return with_masks.groupBy(*request_cols).agg(
        F.date_add(DATE, offset).alias("rate_date")
    )


def _with_candidate_blocks(
    requests: DataFrame, toggles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the ``blocks`` that could hold a better match than each request's stable ``rate_date``."""
    blocks_by_pair = materialise_for_broadcast(
        toggles.groupBy(*PAIR, "block")
        .agg(F.min("requested_at").alias("since"))
        .groupBy(*PAIR)
        .agg(F.collect_list(F.struct("block", "since")).alias("blocks"))
    )
    requested_day = F.unix_date(DATE)
    max_distance = F.abs(F.datediff("rate_date", DATE))

    def is_candidate(entry: Column) -> Column:
        distance = F.greatest(
            entry["block"] - requested_day,
            requested_day - entry["block"] - (MASK_DAYS - 1),
        )
        in_range = max_distance.isNull() | (
            (max_distance > 0) & (distance <= max_distance)
        )
        return (
            requested_day.isNotNull()
            & in_range
            & (entry["since"] <= F.col("requested_at"))
        )

    candidates = F.filter("blocks", is_candidate)["block"]
    joined = lookup_join(requests, blocks_by_pair, PAIR, hot=hot_keys)
    return joined.withColumn("blocks", F.coalesce(candidates, F.array()))


def _join_as_of(
    probes: DataFrame, updates: DataFrame, join_keys: list[str], state_scan: WindowScan
) -> DataFrame:
    """Add to each probe row the ``state`` aggregated from its key's updates at or before its time."""
    events = union_by_name(
        [
            updates.withColumn("is_probe", F.lit(False)),
            probes.withColumn("is_probe", F.lit(True)),
        ]
    )
    if not is_small_input(events):
        # Sampling for hot keys and reading them separately would otherwise recompute the lineage.
        events = materialise(events)
    scanned = scan_groups(
        events, join_keys, ["requested_at", "is_probe"], {"state": state_scan}
    )
    return scanned.filter("is_probe").select(*probes.columns, "state")


def _nearest_set_bit_offsets(mask: Column, position: Column) -> list[Column]:
    """Return the offsets from ``position`` to the nearest set bit below it, and at or above it."""
    lower_bits = mask.bitwiseAND(
        _bit_mask(F.least(F.greatest(position, F.lit(0)), F.lit(MASK_DAYS))) - 1
    )
    upper_bits = mask - lower_bits
    highest_below = F.length(F.bin(lower_bits)) - 1
    lowest_above = F.bit_count(upper_bits.bitwiseAND(-upper_bits) - 1)
    return [
        F.when(lower_bits > 0, highest_below - position),
        F.when(upper_bits > 0, lowest_above - position),
    ]


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

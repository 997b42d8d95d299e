"""Link 64-bit codes within a small Hamming distance using multi-index hashing.

This follows Norouzi, Punjani and Fleet. Codes are split into segments, and two near-duplicate codes
must be within a much smaller radius on at least one segment. Each code therefore enumerates the
Hamming ball around each of its segments, looks up the codes stored under those values, and verifies
the full distance.

Each segment's table is partitioned into *cells* by its leading bits. Only that part of the ball is
shuffled; the rest is enumerated within the cell. Skewed cells are split into *tiles* of bounded
size, and each tile returns a spanning forest of its edges rather than all matching pairs.

Near duplicates of one text concentrate on a few hot segment values, where an all-pairs comparison
would be quadratic. These codes are first linked to their neighbours in sorted order, which connects
nearly all of them. The search then skips only pairs that are already connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.llm.tasks import ship_package
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialise

_EDGE_SCHEMA = "a bigint, b bigint"
_CELL_KEY = ["segment", "cell"]
_PAIR_BATCH_SIZE = 2**20
_HOT_VALUE_TILE_FRACTION = 1 / 8
_ROTATIONS = (0, 16, 32, 48)
_NEIGHBOUR_WINDOW_SIZE = 16


@dataclass(frozen=True)
class Segment:
    """A range of ``bits`` bits starting at bit ``shift``, searched within Hamming ``radius``."""

    shift: int
    bits: int
    radius: int

    def leading(self, bits: int) -> Column:
        """Extract the leading ``bits`` bits of this segment from the ``code`` column."""
        return F.shiftrightunsigned("code", self.shift + self.bits - bits).bitwiseAND(
            2**bits - 1
        )


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits evenly, with radii such that any pair within ``max_distance`` matches on a segment."""
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    return [
        Segment(bounds[index], bounds[index + 1] - bounds[index], distance_budget - 1)
        for index in range(num_segments)
        if (distance_budget := (max_distance + 1 + index) // num_segments)
    ]


def choose_optimal_segments(num_codes: int, max_distance: int) -> list[Segment]:
    """Trade off Hamming ball size against random collisions; more codes favour longer segments."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(segment.bits, flips) * (1 + num_codes / 2**segment.bits)
            for segment in segments
            for flips in range(segment.radius + 1)
        )

    segment_counts = range(2, max(2, max_distance // 2 + 1) + 1)
    return min(
        (split_into_segments(count, max_distance) for count in segment_counts),
        key=estimate_cost,
    )


@cache
def hamming_ball(bits: int, radius: int) -> list[int]:
    """Return every bit mask of width ``bits`` with at most ``radius`` bits set."""
    combos_by_weight = (combinations(range(bits), flips) for flips in range(radius + 1))
    return [
        sum(1 << bit for bit in positions)
        for combos in combos_by_weight
        for positions in combos
    ]


def find_near_duplicate_edges(
    codes: DataFrame,
    max_distance: int,
    tile_rows: int = 8192,
    segments: list[Segment] | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full near-duplicate graph.

    Args:
        codes: A materialised DataFrame with one column of distinct, non-null ``bigint`` codes.
        tile_rows: Approximate maximum number of stored codes per tile.
        segments: How to split the codes. Like ``tile_rows``, this only affects performance.
    """
    ship_package(codes.sparkSession)
    codes = codes.toDF("code")
    num_codes = codes.count()
    segments = segments or choose_optimal_segments(num_codes, max_distance)
    min_segment_bits = min(segment.bits for segment in segments)
    cell_bits = min((2 * num_codes // tile_rows).bit_length(), min_segment_bits)
    max_probes = tile_rows * len(
        hamming_ball(cell_bits, max(s.radius for s in segments))
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                _assign_probe_cells(df, index, s, cell_bits)
                for index, s in enumerate(segments)
            ]
        )

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _search_tile(tile, segments[key[0].as_py()], cell_bits, max_distance)

    def search_cells(df: DataFrame, cell_key: list[str]) -> DataFrame:
        tiles_df = _split_into_tiles(df, cell_key, tile_rows, max_probes)
        return tiles_df.groupBy(*cell_key, "stored_slice", "probe_slice").applyInArrow(
            search_tile, _EDGE_SCHEMA
        )

    hot_threshold = (
        tile_rows * _HOT_VALUE_TILE_FRACTION + 2 * num_codes / 2**min_segment_bits
    )
    if (
        hot_codes_df := _find_hot_segment_codes(codes, segments, hot_threshold)
    ) is None:
        return search_cells(assign_cells(codes), _CELL_KEY)
    components_df = connected_components(
        _link_sorted_neighbours(hot_codes_df, max_distance)
    )
    labelled_df = materialise(
        codes.join(components_df.toDF("code", "group"), "code", "left")
    )
    return search_cells(
        _exclude_core_pairs(assign_cells(labelled_df)), [*_CELL_KEY, "half"]
    ).union(components_df)


def _find_hot_segment_codes(
    codes: DataFrame, segments: list[Segment], hot_threshold: float
) -> DataFrame | None:
    segment_values = F.posexplode(
        F.array(*[segment.leading(segment.bits) for segment in segments])
    )
    entries_df = codes.select("code", segment_values.alias("segment", "value"))
    join_key = ["segment", "value"]
    hot_keys_df = materialise(
        entries_df.groupBy(*join_key).count().filter(F.col("count") > hot_threshold)
    )
    return (
        None
        if hot_keys_df.isEmpty()
        else lookup_join(entries_df, hot_keys_df, join_key, "left_semi")[["code"]]
    )


def _link_sorted_neighbours(codes: DataFrame, max_distance: int) -> DataFrame:
    """Link near duplicates within a sliding window in Gray code order, for several bit rotations."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_codes = batch["code"].to_numpy().view(np.uint64)
            roots = np.arange(len(batch))
            for lag in range(1, _NEIGHBOUR_WINDOW_SIZE + 1):
                matches = np.flatnonzero(
                    np.bitwise_count(batch_codes[lag:] ^ batch_codes[:-lag])
                    <= max_distance
                )
                _union_sets(roots, matches, matches + lag)
            yield from _spanning_forest_edges(batch_codes, roots).to_batches()

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    def gray_rank(bits: int) -> Column:
        rotated = F.shiftleft("code", bits).bitwiseOR(
            F.shiftrightunsigned("code", 64 - bits)
        )
        # Use a different mask per rotation so that each ordering gets different partition boundaries.
        masked = rotated.bitwiseXOR(F.xxhash64(F.lit(bits)))
        return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), masked, xor_shift)

    sort_keys = F.posexplode(F.array(*map(gray_rank, _ROTATIONS)))
    return (
        codes.distinct()
        .select("code", sort_keys)
        .sort("pos", "col")
        .mapInArrow(link_batches, _EDGE_SCHEMA)
    )


def _assign_probe_cells(
    codes: DataFrame, segment_idx: int, segment: Segment, cell_bits: int
) -> DataFrame:
    """Assign each code to its home cell and nearby higher cells; lower cells are covered by symmetry."""
    home_cell = segment.leading(cell_bits)
    flip_mask = F.col("flip")
    cell_cols = {
        "segment": F.lit(segment_idx),
        "cell": home_cell.bitwiseXOR(flip_mask),
        "flips": F.bit_count(flip_mask),
    }
    return (
        codes.withColumn(
            "flip", F.explode(F.lit(hamming_ball(cell_bits, segment.radius)))
        )
        .withColumns({**cell_cols, "stores": flip_mask == 0, "asks": F.lit(True)})
        .filter(F.col("cell") >= home_cell)
    )


def _exclude_core_pairs(cells_df: DataFrame) -> DataFrame:
    """Split each cell in two to skip comparisons within its largest connected component (the core).

    In one half, all codes probe the non-core codes. In the other, non-core codes probe the core.
    """
    sizes_df = (
        cells_df.filter("stores AND group IS NOT NULL")
        .groupBy(*_CELL_KEY, "group")
        .count()
    )
    core = F.max(F.struct("count", "group"))["group"].alias("core")
    in_core = (F.col("group") == F.col("core")).eqNullSafe(True)
    is_core_half = F.col("half")
    halves = F.when(F.isnull("core"), F.lit([False])).otherwise(F.lit([False, True]))
    return (
        lookup_join(
            cells_df, materialise(sizes_df.groupBy(*_CELL_KEY).agg(core)), _CELL_KEY
        )
        .withColumn("half", F.explode(halves))
        .withColumn("stores", F.col("stores") & (in_core == is_core_half))
        .withColumn("asks", ~(in_core & is_core_half))
        .filter("stores OR asks")
    )


def _split_into_tiles(
    cells_df: DataFrame, cell_key: list[str], max_stored: int, max_probes: int
) -> DataFrame:
    """Salt the stored codes and probes of skewed cells into slices, with one tile per pair of slices."""
    skewed_cells_df = materialise(
        cells_df.groupBy(*cell_key)
        .agg(
            F.ceil(F.count_if("stores") / max_stored).alias("stored_slices"),
            F.ceil(F.count_if("asks") / max_probes).alias("probe_slices"),
        )
        .filter("stored_slices > 1 OR probe_slices > 1")
    )
    stored_slices = F.greatest("stored_slices", F.lit(1))
    probe_slices = F.greatest("probe_slices", F.lit(1))
    stored_salt = F.pmod(F.xxhash64("code"), stored_slices)
    probe_salt = F.pmod(F.hash("code"), probe_slices)

    # Replicate each code down its column of the tile grid as a probe, then across the rest of its row.
    step = F.col("step")
    stored_slice = F.when(step < stored_slices, step).otherwise(stored_salt)
    probe_slice = (
        probe_salt + F.greatest(step - stored_slices + 1, F.lit(0))
    ) % probe_slices
    first_step = F.when(F.col("asks"), 0).otherwise(stored_slices)
    row_steps = F.when(
        F.col("stores"), probe_slices - F.col("asks").cast("int")
    ).otherwise(0)
    last_step = stored_slices - 1 + row_steps
    return (
        lookup_join(cells_df, skewed_cells_df, cell_key)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            *cell_key,
            "code",
            "flips",
            stored_slice.alias("stored_slice"),
            probe_slice.alias("probe_slice"),
            (F.col("stores") & (stored_slice == stored_salt)).alias("is_stored"),
            (F.col("asks") & (probe_slice == probe_salt)).alias("is_probe"),
        )
    )


def _search_tile(
    tile: pa.Table, segment: Segment, cell_bits: int, max_distance: int
) -> pa.Table:
    tile = tile.sort_by("code")
    codes = tile["code"].to_numpy().view(np.uint64)
    flips = tile["flips"].to_numpy()
    suffix_bits = segment.bits - cell_bits
    keys = (codes >> segment.shift) & (2**suffix_bits - 1)
    key_order = np.argsort(keys)
    stored, probes = (
        key_order[tile[role].to_numpy()[key_order]]
        for role in ("is_stored", "is_probe")
    )
    stored_keys = keys[stored]
    roots = np.arange(len(codes))

    for flip_mask in hamming_ball(suffix_bits, segment.radius):
        active_probes = probes[flips[probes] + flip_mask.bit_count() <= segment.radius]
        match_starts = np.searchsorted(stored_keys, keys[active_probes] ^ flip_mask)
        match_counts = (
            np.searchsorted(stored_keys, keys[active_probes] ^ flip_mask, "right")
            - match_starts
        )
        for batch in ragged.split_by_budget(match_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(active_probes[batch], match_counts[batch])
            b = stored[ragged.concat_ranges(match_starts[batch], match_counts[batch])]
            is_match = np.bitwise_count(codes[a] ^ codes[b]) <= max_distance
            _union_sets(roots, a[is_match], b[is_match])
    return _spanning_forest_edges(codes, roots)


def _spanning_forest_edges(codes: np.ndarray, roots: np.ndarray) -> pa.Table:
    is_non_root = roots != np.arange(len(codes))
    signed_codes = codes.view(np.int64)
    return pa.table(
        {"a": signed_codes[is_non_root], "b": signed_codes[roots[is_non_root]]}
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Apply union-find to each pair in place; ``roots`` maps every node to the smallest in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item's containment is the fraction of its distinct word shingles that appear in a document.
Whole-document signatures cannot measure it, because a short item has very low Jaccard similarity
to a long document. Instead, only the items get a bottom-k MinHash sketch, and the fraction of a
sketch found in a document estimates the containment (Broder, "On the Resemblance and Containment
of Documents").

Items are partitioned by size, and each partition's ``k`` exceeds the number of shingles that may
be missing for its largest item. This guarantees no false negatives, wherever in the document the
shingles occur. Candidates are then verified against the actual shingles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.llm.rows import unique_column_name, with_lookup
from ledgerflow.llm.tasks import (
    blocks,
    apply_text_udf,
    make_struct_array,
    sanitise_text,
)
from ledgerflow.llm.words import Words, folded
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.ordered import aggregate_preceding, scan_groups
from ledgerflow.session import materialise

# Sketch values beyond the allowed misses, so that a common phrase alone does not produce a candidate.
_EXTRA_SKETCH_VALUES = 4
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and block size for benchmark leak detection.

    Attributes:
        shingle_words: Words per shingle, compared ignoring case and punctuation. A shorter item
            forms a single shingle, and an item with no words never matches.
        threshold: Minimum containment for a match. Must be greater than 0.
        block_bytes: Bytes of item text per broadcast index. Larger benchmarks are searched block by
            block, which does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 32 * 2**20

    def needed(self, num_shingles: int) -> int:
        """Return how many of an item's shingles a document must contain to match."""
        return max(1, math.ceil(round(self.threshold * num_shingles, 9)))


@dataclass(frozen=True)
class _Partition:
    """Sketches of similarly sized items. ``owners`` maps the sorted hash ``values`` to ``items``."""

    items: np.ndarray
    needed_hits: np.ndarray
    needed_shingles: int
    values: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, hashes_by_item: dict[int, np.ndarray], config: LeakSearchConfig
    ) -> "_Partition":
        sizes = np.array([len(item_hashes) for item_hashes in hashes_by_item.values()])
        min_shared = np.array([config.needed(size) for size in sizes])
        k = (sizes - min_shared).max() + _EXTRA_SKETCH_VALUES
        sketch_sizes = np.minimum(sizes, k)
        values = np.concatenate(
            [item_hashes[:k] for item_hashes in hashes_by_item.values()]
        )
        order = np.argsort(values)
        owners = ragged.parent_indices(sketch_sizes)[order]
        min_hits = sketch_sizes - (sizes - min_shared)
        return cls(
            np.array(list(hashes_by_item)),
            min_hits,
            min_shared.min(),
            values[order],
            owners,
        )

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the index and candidate items of each text that has enough sketch hits."""
        has_enough_shingles = np.repeat(counts >= self.needed_shingles, counts)
        probes = np.flatnonzero(has_enough_shingles & (hashes <= self.values[-1]))
        probes = probes[
            self.values[np.searchsorted(self.values, hashes[probes])] == hashes[probes]
        ]
        bounds = np.searchsorted(probes, ragged.lengths_to_offsets(counts))
        for text_idx in np.flatnonzero(np.diff(bounds) >= self.needed_hits.min()):
            matched_hashes = np.unique(
                hashes[probes[bounds[text_idx] : bounds[text_idx + 1]]]
            )
            _, entries = ragged.find_matching_indices(self.values, matched_hashes)
            owners, hits = np.unique(self.owners[entries], return_counts=True)
            if candidate_items := self.items[
                owners[hits >= self.needed_hits[owners]]
            ].tolist():
                yield text_idx, candidate_items


class _BenchmarkIndex:
    """Index of one block of items: normalised text plus sketches by shingle width and size bucket."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._ids = items["item_id"].combine_chunks()
        self._texts = folded(items["text"].combine_chunks())
        buckets = defaultdict(dict)
        for block in blocks(self._texts):
            words = Words.of(self._texts[block])
            hashes, counts = words.shingle_hashes(
                config.shingle_words, whole_if_short=True
            )
            widths = np.minimum(words.counts, config.shingle_words).tolist()
            for item_idx, item_hashes in enumerate(
                map(np.unique, np.split(hashes, counts.cumsum()[:-1]))
            ):
                if len(item_hashes):
                    buckets[widths[item_idx], len(item_hashes).bit_length()][
                        block.start + item_idx
                    ] = item_hashes
        self._partitions = defaultdict(list)
        for (width, _), hashes_by_item in buckets.items():
            self._partitions[width].append(_Partition.of(hashes_by_item, config))

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the benchmark items contained in each text."""
        words, matches = Words.of(folded(texts)), []
        for width, partitions in self._partitions.items():
            hashes, counts = words.shingle_hashes(width)
            for partition in partitions:
                for text_idx, item_indices in partition.candidates(hashes, counts):
                    verified = self._verify(
                        words.of_text(text_idx), item_indices, width
                    )
                    matches += [(text_idx, *leak) for leak in verified]
        text_indices, item_indices, shared, sizes = (
            np.array(sorted(matches), np.int64).reshape(-1, 4).T
        )
        leaks = make_struct_array(
            item_id=self._ids.take(item_indices),
            shared=shared,
            containment=shared / sizes,
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), leaks)

    def _verify(
        self, words: list[bytes], item_indices: list[int], width: int
    ) -> Iterator[tuple[int, int, int]]:
        shingles_by_item = {
            i: set(_shingles(self._texts[i].as_py().encode().split(), width))
            for i in item_indices
        }
        matched_shingles = (
            set()
            .union(*shingles_by_item.values())
            .intersection(_shingles(words, width))
        )
        for item_idx, shingles in shingles_by_item.items():
            if (shared := len(shingles & matched_shingles)) >= self._search.needed(
                len(shingles)
            ):
                yield item_idx, shared, len(shingles)


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*[words[offset:] for offset in range(width)])


def _build_leak_columns(
    items: DataFrame, text_col: str, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one leak column per block of items, and at least one even if there are no items."""
    items = items.select("item_id", sanitise_text("text").alias("text")).distinct()
    preceding_bytes = aggregate_preceding(
        F.sum, F.octet_length("text") + _BYTES_PER_ITEM
    )
    items = items.withColumn("benchmark", F.lit("all"))
    assigned_df = scan_groups(
        items, ["benchmark"], ["item_id", "text"], {"before": preceding_bytes}
    )
    block = F.floor(F.coalesce("before", F.lit(0)) / config.block_bytes)
    assigned_df = materialise(
        assigned_df.select("item_id", "text", block.alias("block"))
    )

    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, shared: bigint, containment: double>>"
    )
    spark = items.sparkSession
    for block_id in sorted(
        row.block for row in assigned_df.select("block").distinct().collect()
    ) or [0]:
        block_items = assigned_df.filter(F.col("block") == block_id).toArrow()
        index = spark.sparkContext.broadcast(_BenchmarkIndex(block_items, config))
        yield apply_text_udf(
            spark,
            lambda texts, index=index: index.value.leaks(texts),
            text_col,
            return_type,
        )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace a column listing the items (``item_id``, ``text``) found in each document.

    Each entry has the ``item_id``, the number of ``shared`` shingles and the exact ``containment``.
    Entries are sorted by id, and the array is empty for uncontaminated, null or empty text. The
    result depends only on the text, so duplicate rows get the same result. Duplicate items are
    listed once, and an item without an id is listed with a null id. Text is never truncated.
    If ``items`` is empty, every array is empty; if ``docs`` is empty, no rows are returned.
    """
    first_block_leaks, *other_block_leaks = _build_leak_columns(items, text_col, config)
    if not other_block_leaks:
        return docs.withColumn(output_col, F.sort_array(first_block_leaks))

    digest = F.unhex(F.sha1(sanitise_text(text_col)))
    leaks_df = union_by_name(
        [
            docs.select(digest.alias("key"), leaks.alias("own"))
            for leaks in other_block_leaks
        ]
    )
    distinct_df = leaks_df.select("key", F.explode("own").alias("leak")).distinct()
    lookup_df = materialise(
        distinct_df.groupBy("key").agg(F.collect_list("leak").alias("value"))
    )
    temp_col = unique_column_name(docs, f"_more_{output_col}")
    leaks = F.concat(first_block_leaks, F.coalesce(temp_col, F.array()))
    return (
        with_lookup(docs, digest, lookup_df, temp_col)
        .withColumn(output_col, F.sort_array(leaks))
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `with_leaks` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        with_leaks(docs, items, config, text_col, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )

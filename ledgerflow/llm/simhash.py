"""Near-duplicate detection with Charikar's SimHash.

Each text is read once and hashed to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, so exact copies add no search cost; `ledgerflow.llm.hamming` then finds the
near-duplicate edges between distinct fingerprints.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.llm.hamming import find_near_duplicate_edges
from ledgerflow.llm.tasks import apply_text_udf
from ledgerflow.llm.words import Words
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialise

HASH_SEED = 42


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash, setting the bits that are set in over half its shingle hashes.

    Only ASCII letters are lower-cased, and repeated shingles count each time. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = Words.of(texts)
    lowercased = Words(words.data.lower(), words.starts, words.first)
    hashes, shingle_counts = lowercased.shingle_hashes(
        shingle_words, HASH_SEED, whole_if_short=True
    )
    offsets = ragged.lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = ragged.segment_sums((hashes >> bit) & 1, offsets, np.uint64)
        fingerprints[2 * bit_counts > shingle_counts] |= 1 << bit
    return fingerprints.view(np.int64)


def _fingerprint_column(docs: DataFrame, text: str, shingle_words: int) -> Column:
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)),
        text,
        "long",
    ).alias("code")


def _with_group_min_member(members: DataFrame, max_distance: int) -> DataFrame:
    """Add ``least``, the minimum ``member`` of the group, to each (``member``, ``code``) row."""
    members = materialise(members)
    fingerprints = materialise(
        members.groupBy("code").agg(F.min("member").alias("least"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("code"), max_distance)
    )
    clustered = materialise(
        fingerprints.join(components.toDF("code", "component"), "code")
    )
    min_by_component = clustered.groupBy("component").agg(F.min("least").alias("least"))
    relabelled = lookup_join(
        clustered.drop("least"), min_by_component, ["component"]
    ).drop("component")
    min_by_code = (
        fingerprints.unionByName(relabelled)
        .groupBy("code")
        .agg(F.min("least").alias("least"))
    )
    return lookup_join(members, materialise(min_by_code), ["code"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, hexadecimal ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, where edges join
    fingerprints within a Hamming distance of ``max_distance``. Null and empty texts share
    fingerprint zero. A row with a null id is grouped like any other but never supplies the
    component id. Duplicate rows are preserved, and other columns are dropped. Texts are never
    truncated, and empty input yields no rows.
    """
    member = F.col(id_column).alias("member")
    members = docs.select(member, _fingerprint_column(docs, text, shingle_words))
    return _with_group_min_member(members, max_distance).select(
        F.col("member").alias(id_column),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken deterministically
    by content hash.
    """
    member = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("content"),
    ).alias("member")
    members = docs.select(member, _fingerprint_column(docs, text, shingle_words))
    duplicate_members = materialise(
        _with_group_min_member(members, max_distance)
        .groupBy("member")
        .agg(F.count_if(F.col("member") == F.col("least")).alias("winners"))
        .filter("winners != 1")
    )
    rows = docs.select(F.struct("*").alias("row"), member)
    deduplicated = lookup_join(
        rows, duplicate_members.select("member"), ["member"], "left_anti"
    ).select("row")
    tied_members = duplicate_members.filter("winners > 1").select("member")
    if not tied_members.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        tied_rows = lookup_join(rows, tied_members, ["member"], "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("member").agg(min_hash_row).select("row")
        )
    return deduplicated.select("row.*")

"""Tests for SimHash grouping and Hamming distance search against a brute-force reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerflow.llm.hamming import (
    choose_optimal_segments,
    split_into_segments,
    find_near_duplicate_edges,
)
from ledgerflow.llm.queries import read, simhash_groups
from ledgerflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_connected_components(fingerprints, near_pairs)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = collect_tuples(read(spark, sample_dir, "documents")["doc_id", "text"])
    assert_same_rows(simhash_groups(spark, sample_dir), reference_groups(rows))


def test_edge_case_texts_and_edit_chains_match_brute_force(spark, either_size):
    edit_chain = [
        " ".join(generate_text(900, 1).split()[i : i + 600]) for i in range(0, 240, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "école",
        "École",
        generate_text(250_000, 2),
        *edit_chain,
    ]
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    assert_same_rows(groups_df, reference_groups(enumerate(texts)))


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, 3, 8192), (4, 3, 16), (4, 2, 64), (7, 4, 64), (1, 2, 16), (0, 2, 16)],
)
def test_connected_components_match_all_pairs_search(
    spark, distance, segments, tile_rows
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [
        0,
        2**64 - 1,
        2**63,
        *range(200),
    ]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(distance, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    to_signed = {fp: fp - (fp >> 63 << 64) for fp in fingerprints}
    fingerprints_df = frame(spark, [(fp,) for fp in to_signed.values()], "code bigint")
    edges = collect_tuples(
        find_near_duplicate_edges(
            fingerprints_df,
            distance,
            tile_rows,
            split_into_segments(segments, distance),
        )
    )
    near_pairs = [
        (a, b) for a in to_signed for b in to_signed if (a ^ b).bit_count() <= distance
    ]
    expected = find_connected_components(
        to_signed.values(), [(to_signed[a], to_signed[b]) for a, b in near_pairs]
    )
    assert find_connected_components(to_signed.values(), edges) == expected


def test_dense_cluster_has_bounded_edge_count(spark):
    assert find_near_duplicate_edges(spark.range(2000), 4).count() <= 3 * 2000


def test_dense_cluster_with_outliers_matches_brute_force(spark, either_size):
    flipped_bits = (
        np.random.default_rng(1).random((1500, 64))
        < np.linspace(0, 0.9, 64) ** 8 + 0.02
    )
    fingerprints = set(
        np.packbits(flipped_bits, axis=1).view(np.int64).ravel().tolist()
    )
    edges = collect_tuples(
        find_near_duplicate_edges(
            frame(spark, list(zip(fingerprints)), "code bigint"), 4, tile_rows=128
        )
    )
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    expected = find_connected_components(fingerprints, near_pairs)
    assert 10 < len(set(expected.values())) < len(fingerprints) / 2
    assert find_connected_components(fingerprints, edges) == expected


def test_larger_inputs_use_longer_segments():
    assert [
        len(choose_optimal_segments(num_fingerprints, 4))
        for num_fingerprints in (10**5, 10**10)
    ] == [3, 2]


def test_deduplication_keeps_exactly_one_row_per_group(spark, either_size):
    a, b, c = (generate_text(300, seed) for seed in (1, 2, 3))
    expected_rows = [(2, a), (7, b), (None, c), (8, None), (9, generate_text(300, 4))]
    duplicate_rows = [
        (5, a.upper()),
        (None, a),
        *[(7, b)] * 20,
        (None, c),
        (9, ""),
        *[(11, a)] * 20,
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected_rows))
    )


def test_grouping_preserves_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (None, generate_text(50, 1))]
    groups_df = near_duplicate_groups(documents(spark, rows))["doc_id", "component_id"]
    assert_same_rows(groups_df, [(None, 4), (4, 4), (4, 4), (None, None)])


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []

"""Tests for benchmark decontamination, comparing containment search with a brute-force reference."""

import random

import pytest
import regex

from ledgerflow.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(texts, items, threshold):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(tokens, width):
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    for doc_id, doc_tokens in enumerate(map(tokenize, texts)):
        doc_shingles = {
            width: build_shingles(doc_tokens, width) for width in range(1, 6)
        }
        for item_id, item_text in set(items):
            if width := min(len(tokenize(item_text)), 5):
                item_shingles = build_shingles(tokenize(item_text), width)
                if (overlap := len(item_shingles & doc_shingles[width])) / len(
                    item_shingles
                ) >= threshold:
                    yield doc_id, item_id, overlap, overlap / len(item_shingles)


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(threshold=0.5),
        LeakSearchConfig(block_bytes=4000),
    ],
)
def test_leaks_match_brute_force(spark, either_size, search):
    rng = random.Random(1)
    items = [
        (n, generate_text(size, 100 + n))
        for n, size in enumerate([3, 5, 9, 14, 24, 54, 104, 900])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1) + " " + items[3][1].upper().replace(" ", " – "),
    ]
    for seed in range(150):
        leaked_words = rng.choice(items)[1].split()
        leaked_words = leaked_words[: round(len(leaked_words) * rng.uniform(0.7, 1.2))]
        leaked_words.insert(
            rng.randrange(len(leaked_words)),
            generate_text(rng.choice([0, 1, 400]), seed),
        )
        texts.append(f"{generate_text(seed, seed)} {' '.join(leaked_words)}")
    texts += [items[4][1] + " " + items[5][1]] * 20
    items += [items[4], (None, items[5][1]), (20, None), (21, "?!"), (22, "two, words")]

    result_df = with_leaks(
        documents(spark, texts), frame(spark, items, ITEM_SCHEMA), search
    )
    expected = list(reference_contamination(texts, items, search.threshold))
    assert len(expected) > 100
    assert_same_rows(result_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_containment_threshold_is_inclusive(spark):
    item_words = [f"w{n}" for n in range(14)]
    docs = documents(spark, [" ".join(item_words[:12]), " ".join(item_words[:11])])
    clean_df = drop_contaminated(
        docs, frame(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert collect_tuples(clean_df[["doc_id"]]) == [(1,)]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=1)]
)
def test_drop_contaminated_filters_by_text_and_preserves_rows(spark, search):
    items = [(1, generate_text(20, 1)), (2, generate_text(20, 2))]
    clean_rows = [(1, generate_text(50, 3)), (1, generate_text(50, 3)), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, items[0][1]), (None, items[1][1])])
    )
    result_df = drop_contaminated(
        docs, with_conflicting_columns(frame(spark, items, ITEM_SCHEMA)), search
    )
    assert_same_rows(result_df, with_conflicting_columns(documents(spark, clean_rows)))


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c"]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        with_leaks(
            documents(spark, []), frame(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )

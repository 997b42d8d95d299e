"""Test vectorized tokenization and n-gram extraction against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ledgerflow.llm import ragged
from ledgerflow.llm.words import NgramBags, Words, folded
from tests.llm.support import words

given_text_lists = given(
    st.lists(st.text("ab É,\n\t\0 中😀", max_size=30), min_size=1, max_size=6)
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given_text_lists
def test_tokens_and_shingles_match_reference(texts):
    tokenized = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [words(text) for text in texts]
    assert [
        [w.decode() for w in tokenized.of_text(n)] for n in range(len(texts))
    ] == expected
    shingles = [
        tokens[i : i + 3]
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    hashes, _ = tokenized.shingle_hashes(3, seed=7, whole_if_short=True)
    assert hashes.tolist() == [
        xxh64_intdigest(" ".join(s).encode(), 7) for s in shingles
    ]


@deterministic_settings
@given_text_lists
def test_ngrams_do_not_cross_word_boundaries(texts):
    normalized = folded(pa.array(texts)).to_pylist()
    assert list(map(len, normalized)) == list(map(len, texts))

    def sum_bucket_ids(batch):
        return NgramBags.of(pa.array(batch), range(2, 5), 8).sum_per_text(
            np.arange(256.0)
        )

    expected_sizes = [
        sum(max(len(w) + 3 - n, 0) for w in words(t) for n in (2, 3, 4))
        for t in normalized
    ]
    assert (
        NgramBags.of(pa.array(texts), range(2, 5), 8).sizes.tolist() == expected_sizes
    )
    assert sum_bucket_ids(texts).tolist() == [
        sum(sum_bucket_ids([w])[0] for w in words(t)) for t in normalized
    ]


def test_batches_respect_size_budget_without_splitting_lists():
    batches = ragged.split_by_budget(np.array([3, 3, 9, 0, 1, 5, 1]), 6)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]

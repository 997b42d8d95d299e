"""Tests that token shards round-trip the tokenizer output exactly."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import pfor, tokenizing
from ledgerflow.llm.queries import read
from ledgerflow.llm.token_files import Shard, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 300_000])
@pytest.mark.parametrize("percentile", [0, 0.5, 0.95, 1])
def test_pfor_blocks_round_trip(size, percentile):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(
        np.uint32
    )
    values[size // 2 : size // 2 + 300] = 2**32 - 1
    data, block_offsets = pfor.encode(values, percentile)
    for start, stop in ((0, size), (size // 3, size // 2)):
        decoded = pfor.decode(np.frombuffer(data, np.uint8), block_offsets, start, stop)
        assert np.array_equal(decoded, values[start:stop])


def test_pfor_encodes_outlier_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[5] = 1000 + (0x1234 << 2 | 1)
    data, block_offsets = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data == header + bytes([0b11100100] * 32) + bytes([5, 0x34, 0x12])
    assert block_offsets.tolist() == [0, len(data)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_in_order(
    spark, sample_dir, tokenizer_dir, tmp_path, name
):
    rows = collect_tuples(read(spark, sample_dir, "documents")["doc_id", "text"])[:200]
    rows += [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id"), (2**62, generate_text(200_000, 1)), *[rows[7]] * 3]
    output_dir = tmp_path / "tokens"
    tokenizer_path = str(tokenizer_dir / name)
    docs = with_conflicting_columns(documents(spark, rows))
    write_tokens(docs, str(output_dir), tokenizer_path, end_id=1, shard_tokens=20_000)

    stored_rows = sorted(
        collect_tuples(read_tokens(spark, str(output_dir))), key=lambda row: row[1]
    )
    doc_ids, offsets, token_counts, token_buffers = zip(*stored_rows)
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, np.frombuffer(buffer, "<u4").tolist())
            for doc_id, buffer in zip(doc_ids, token_buffers)
        ],
        expected,
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(offsets) == [0, *np.cumsum(token_counts)[:-1]]

    shards = [Shard(path.read_bytes()) for path in sorted(output_dir.glob("*.pfor"))]
    assert b"".join(
        shard.ids(0, shard.n_tokens).tobytes() for shard in shards
    ) == b"".join(token_buffers)


def test_encoder_with_small_word_cache_matches_tokenizer(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    encoder = tokenizing.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.works_by_word
    for seed in range(20):
        text = generate_text(
            100, seed, ("a", "^", "'s", "́", "Σ", "7", " ", "é", ".", "th")
        )
        (token_ids,) = encoder.encode(pa.array([text]))
        assert token_ids.tolist() == reference_tokenizer.encode(text).ids


def test_corrupt_shard_raises():
    shard_bytes = bytearray(Shard.pack([(1, 3)], np.uint32([5, 6, 1]).tobytes(), 0.95))
    # Flip one bit to simulate corruption.
    shard_bytes[-12] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard(shard_bytes)


def test_empty_input_round_trips_and_existing_output_dir_raises(
    spark, tokenizer_dir, tmp_path
):
    write_args = str(tmp_path / "tokens"), str(tokenizer_dir / "word_bpe_49k.json"), 1
    write_tokens(documents(spark, []), *write_args)
    assert read_tokens(spark, write_args[0]).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, ["again"]), *write_args)

"""Read and write token ids as binary shards of patched frame-of-reference (PFOR) blocks.

A corpus is a directory of shards, each named by its global token offset (the number of tokens in
all preceding shards). Documents never span shards. Shard layout, with all numbers little-endian:

    header        "PFORTOK1", then the token, document and block counts as u64
    block index   u64 start offset of each block within the block data, plus the end offset
    documents     per document: an i64 id, a u32 token count, and a u8 that is 0 if the id is null
    blocks        see `ledgerflow.llm.pfor`
    trailer       the CRC-32 of all of the above, as u64
"""

import re
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import pfor, ragged
from ledgerflow.llm.binary_files import map_concurrently, write_chunks
from ledgerflow.llm.tasks import (
    blocks,
    iter_with_memory_release,
    ship_package,
    sanitise_text,
)
from ledgerflow.llm.tokenizing import BYTES_PER_CALL, shared_encoder
from ledgerflow.operators.sizes import get_partition_count
from ledgerflow.sources.files import HadoopFileSystem

_MAGIC = b"PFORTOK1"
_HEADER = struct.Struct("<8s3Q")
_TRAILER = struct.Struct("<Q")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_SHARD_NAME_PATTERN = re.compile(r"(?:.*/)?tokens-(\d+)\.pfor")
_IDS_PER_BATCH = 2**20


class Shard:
    """A parsed shard file with random access to its token ids; usable standalone in data loaders."""

    def __init__(self, content: bytes | memoryview):
        body = memoryview(content)[: -_TRAILER.size]
        trailer = content[-_TRAILER.size :]
        if bytes(body[:8]) != _MAGIC or _TRAILER.unpack(trailer) != (zlib.crc32(body),):
            raise ValueError("Not a token shard, or a damaged one.")
        _, self.n_tokens, n_documents, n_blocks = _HEADER.unpack_from(body)
        self._starts = np.frombuffer(body, "<u8", n_blocks + 1, _HEADER.size)
        documents_offset = _HEADER.size + self._starts.nbytes
        self.documents = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_documents, documents_offset
        )
        self._blocks = np.frombuffer(
            body, np.uint8, offset=documents_offset + self.documents.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)`` of this shard."""
        return pfor.decode(self._blocks, self._starts, start, min(stop, self.n_tokens))

    @staticmethod
    def pack(
        documents: list[tuple[int | None, int]], token_ids: bytes, percentile: float
    ) -> bytes:
        """Serialise a shard from (document id, token count) pairs and their 32-bit token ids."""
        data, block_offsets = pfor.encode(
            np.frombuffer(token_ids, np.uint32), percentile
        )
        doc_table = np.array(
            [(doc_id or 0, n, doc_id is not None) for doc_id, n in documents],
            _DOCUMENT_DTYPE,
        )
        header = _HEADER.pack(
            _MAGIC, len(token_ids) // 4, len(documents), len(block_offsets) - 1
        )
        metadata = header + block_offsets.astype("<u8").tobytes() + doc_table.tobytes()
        return b"".join(
            [metadata, data, _TRAILER.pack(zlib.crc32(data, zlib.crc32(metadata)))]
        )


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**22,
    percentile: float = 0.95,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write shards in ascending id order.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort last,
    and rows with the same id are ordered by text hash. Other columns are ignored. Empty input
    yields an empty corpus.

    Args:
        output_dir: Destination directory, which must not already exist.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        shard_tokens: A shard is closed after the document that brings it to this many tokens.
        percentile: The fraction of a block's token ids that must fit in its bit width.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition_broadcast = spark.sparkContext.broadcast(file.read())
    end_id_bytes = np.uint32(end_id).tobytes()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, token_buffer = [], bytearray()
        for doc_id, token_ids in _encode_documents(batches, definition_broadcast.value):
            documents.append((doc_id, len(token_ids) + 1))
            token_buffer += token_ids.tobytes() + end_id_bytes
            if len(token_buffer) >= 4 * shard_tokens:
                yield pa.record_batch(
                    {"shard": [Shard.pack(documents, token_buffer, percentile)]}
                )
                documents, token_buffer = [], bytearray()
        if documents:
            yield pa.record_batch(
                {"shard": [Shard.pack(documents, token_buffer, percentile)]}
            )

    ship_package(spark)
    shards = _sort_documents(docs, id_column, text).mapInArrow(
        build_shards, "shard binary"
    )
    part_paths = write_chunks(shards, output_dir, chunks_per_file=1)
    fs = HadoopFileSystem(spark, output_dir)
    headers = map_concurrently(
        lambda path: fs.read_start(path, _HEADER.size), part_paths
    )
    token_counts = [_HEADER.unpack(header)[1] if header else 0 for header in headers]
    shard_paths = [
        f"{output_dir}/tokens-{start:016d}.pfor" if n_tokens else f"{output_dir}/_empty"
        for start, n_tokens in zip(accumulate(token_counts, initial=0), token_counts)
    ]
    map_concurrently(fs.rename, part_paths, shard_paths)


def _sort_documents(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Sort globally by id; the text hash and input partition id spread hot ids across partitions."""
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"), sanitise_text(text).alias("text")
    )
    rows = rows.withColumns(
        {"content": F.xxhash64("text"), "split": F.spark_partition_id()}
    )
    sort_keys = F.asc_nulls_last("id"), "content", "split"
    partitioned = rows.repartitionByRange(get_partition_count(docs), *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).select("id", "text")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in iter_with_memory_release(batches):
        for block in blocks(batch["text"], BYTES_PER_CALL):
            token_ids = shared_encoder(definition).encode(batch["text"][block])
            yield from zip(batch["id"][block].to_pylist(), token_ids)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start``, ``n_tokens`` and ``ids``, without a shuffle.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. The read fails on a corrupt shard or on the output of an interrupted write.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(
        _decode_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in iter_with_memory_release(batches)
        for file in zip(*batch.columns)
    )
    for path, content in files:
        if not (name_match := _SHARD_NAME_PATTERN.fullmatch(path.as_py())):
            raise ValueError(f"{path} is not a finished token shard.")
        shard = Shard(memoryview(content.as_buffer()))
        token_counts = shard.documents["n_tokens"].astype(np.int64)
        starts = ragged.lengths_to_offsets(token_counts)
        for doc_slice in ragged.split_by_budget(token_counts, _IDS_PER_BATCH):
            documents = shard.documents[doc_slice]
            token_ids = shard.ids(starts[doc_slice.start], starts[doc_slice.stop])
            byte_offsets = (
                4 * ragged.lengths_to_offsets(token_counts[doc_slice])
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": int(name_match[1]) + starts[doc_slice],
                    "n_tokens": token_counts[doc_slice],
                    "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
                }
            )

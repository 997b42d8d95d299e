"""Read and write web archives (WARC 1.1, ISO 28500) with per-record compression.

Record DataFrames follow `RECORD_SCHEMA`. For records containing an HTTP message, ``http_head`` is
the status line and headers and ``payload`` is the body; otherwise the whole block is the payload.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.binary_files import map_concurrently, write_chunks
from ledgerflow.llm.tasks import BLOCK_BYTES, blocks, ship_package
from ledgerflow.sources.files import HadoopFileSystem

# Maps column names to the header field names defined by the WARC standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    [
        *[(column, pa.string()) for column in HEADER_FIELDS],
        (
            "other_fields",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)

_HEADER_TO_COLUMN = {name.lower(): column for column, name in HEADER_FIELDS.items()}
_BLANK_LINE = b"\r\n\r\n"
_RECORD_PREFIX = b"WARC/1."
_ESCAPED_CONTROLS = {code: quote(chr(code)) for code in [*range(32), 127]}
_GZIP_WBITS = 31


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 6
) -> None:
    """Write one ``.warc.gz`` file per partition to a directory that must not already exist.

    Null fields are omitted, null payloads are written as empty, and control characters in fields
    are percent-encoded. ``Content-Length`` is computed automatically.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["payload"]):
                members = [
                    _gzip_member(_serialise(r), compression_level)
                    for r in batch[block].to_pylist()
                ]
                yield pa.record_batch({"member": members})

    ship_package(records.sparkSession)
    normalised = records.select(*RECORD_SCHEMA.names).withColumn(
        "payload", F.coalesce("payload", F.lit(b""))
    )
    part_paths = write_chunks(
        normalised.mapInArrow(compress_records, "member binary"), output_dir
    )
    archive_paths = [
        f"{output_dir}/archive-{index:06d}.warc.gz" for index in range(len(part_paths))
    ]
    map_concurrently(
        HadoopFileSystem(records.sparkSession, output_dir).rename,
        part_paths,
        archive_paths,
    )


def _serialise(record: dict) -> bytes:
    block = (record["http_head"] or b"") + record["payload"]
    fields = [(name, record[column]) for column, name in HEADER_FIELDS.items()]
    fields += [
        (field["name"], field["value"]) for field in record["other_fields"] or []
    ]
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_ESCAPED_CONTROLS)
        for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _gzip_member(record: bytes, compression_level: int) -> bytes:
    """Compress a record as a gzip member, ensuring the output ends in a zero byte.

    A member ends with its uncompressed size, whose last byte is zero for records under 16 MB.
    If that byte is non-zero, an empty member is appended.
    """
    member = zlib.compress(record, compression_level, _GZIP_WBITS)
    return (
        member + zlib.compress(b"", compression_level, _GZIP_WBITS)
        if member[-1]
        else member
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read gzip-compressed archives of any size, failing on corrupt archives or any other file.

    Spark streams each compressed file to a single task as ordered chunks, so only one batch of
    records is held in memory at a time.
    """
    ship_package(spark)
    chunks = spark.read.text(path, lineSep=_RECORD_PREFIX.decode())
    chunks = chunks.select("_metadata.file_path", F.col("value").cast("binary"))
    return chunks.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["value"])
    )
    records, buffered_bytes = [], 0
    for path, file_rows in groupby(rows, key=lambda row: row[0]):
        if not path.endswith(".gz"):
            raise ValueError(f"{path} is not a finished, gzip-compressed archive.")
        for record in _parse_records(path, (chunk.as_py() for _, chunk in file_rows)):
            records.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_records(path: str, chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse a file split on the record prefix, rejoining chunks that were split mid-record."""
    if next(chunks).strip():
        raise ValueError(f"{path} does not start with a WARC record.")
    for chunk in chunks:
        content = bytearray(chunk)
        while (header_end := content.find(_BLANK_LINE)) < 0:
            content += _read_continuation(path, chunks)
        record, content_length = _parse_header_fields(
            content[:header_end].decode(errors="replace").split("\r\n")[1:]
        )
        if not content_length.isdecimal():
            raise ValueError(f"{path} has a record without a Content-Length.")
        block_start = header_end + len(_BLANK_LINE)
        while len(content) <= block_start + int(content_length):
            content += _read_continuation(path, chunks)
        block = bytes(content[block_start : block_start + int(content_length)])
        trailing = content[block_start + int(content_length) :]
        if trailing.strip():
            raise ValueError(
                f"{path} has a record that is longer than its Content-Length."
            )
        if record.get("content_type", "").lower().startswith("application/http"):
            http_head, separator, block = block.partition(_BLANK_LINE)
            record["http_head"] = http_head + separator
        yield {**record, "payload": block}


def _read_continuation(path: str, chunks: Iterator[bytes]) -> bytes:
    if (chunk := next(chunks, None)) is None:
        raise ValueError(f"{path} ends inside a record.")
    return _RECORD_PREFIX + chunk


def _parse_header_fields(lines: Iterable[str]) -> tuple[dict, str]:
    unfolded = []
    for line in lines:
        if unfolded and line.startswith((" ", "\t")):
            unfolded[-1] += " " + line.lstrip(" \t")
        else:
            unfolded.append(line)
    record, content_length = {"other_fields": []}, ""
    for name, _, value in (line.partition(":") for line in unfolded):
        value = value.strip(" \t")
        if name.lower() == "content-length":
            content_length = value
        elif name.lower() in _HEADER_TO_COLUMN:
            record[_HEADER_TO_COLUMN[name.lower()]] = value
        else:
            record["other_fields"].append({"name": name, "value": value})
    return record, content_length

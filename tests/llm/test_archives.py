"""Tests for WARC archives and revisit records. All pages and archives are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import revisits
from ledgerflow.llm.queries import archived_pages
from ledgerflow.llm.warc import read_archives, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/WARC/1." * 30
)


def archive_and_read_pages(spark, base_dir, pages):
    with_conflicting_columns(frame(spark, pages, PAGE_SCHEMA)).write.parquet(
        str(base_dir / "pages.parquet")
    )
    return archived_pages(spark, str(base_dir), str(base_dir / "out"))


def record(record_type, header_fields, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{header_fields}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n"


def test_deduplicates_large_payloads_keeping_max_page_id(spark, tmp_path, either_size):
    texts = [*EDGE_CASE_TEXTS, "a" * 999, "é" * 500, WARC_LIKE_PAYLOAD] * 2 + [
        generate_text(400, 1)
    ] * 40
    urls = [None, "http://a.test/WARC/1.", "http://b.test/\r\nWARC-Type: forged"]
    pages = [(7 * n % 101 - 20, urls[n % 3], text) for n, text in enumerate(texts)]
    expected = []
    for page_id, _, text in pages:
        payload = (text or "").encode()
        canonical_id = (
            max(other_id for other_id, _, other_text in pages if other_text == text)
            if len(payload) >= 1000
            else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(archive_and_read_pages(spark, tmp_path, pages), expected)

    stored_df = read_archives(spark, str(tmp_path / "out"))
    assert stored_df.filter("record_type = 'revisit' AND length(payload) > 0").isEmpty()
    assert stored_df.select("record_id").distinct().count() == len(pages)
    page_id_col = revisits.get_header_field(revisits.PAGE_ID_FIELD).cast("bigint")
    restored_df = revisits.restore_responses(stored_df).select(
        page_id_col, "record_type", "payload"
    )
    assert_same_rows(
        restored_df,
        [(page_id, "response", (text or "").encode()) for page_id, _, text in pages],
    )


def test_handles_null_and_duplicate_ids(spark, tmp_path):
    text = generate_text(400, 1)
    pages = [(page_id, "http://a.test/", text) for page_id in (None, 1, 1, 2, 2)]
    result_df = archive_and_read_pages(spark, tmp_path, pages)[
        "page_id", "record_type", "refers_to"
    ]
    expected = [(None, "revisit", 2), *[(1, "revisit", 2), (2, "response", None)] * 2]
    assert_same_rows(result_df, expected)


def test_writes_one_gzip_member_per_record_including_large_records(spark, tmp_path):
    pages_df = frame(
        spark, [(1, "http://a.test/", "<p>hi</p>"), (2, None, "x" * 2**24)], PAGE_SCHEMA
    )
    write_archives(
        revisits.pages_to_responses(pages_df).coalesce(1), str(tmp_path / "out")
    )
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    warc_header, http_header, body = decompressor.decompress(path.read_bytes()).split(
        b"\r\n\r\n", 2
    )
    assert warc_header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert warc_header.endswith(
        b"Content-Length: %d" % (len(http_header) + 4 + len("<p>hi</p>"))
    )
    assert body == b"<p>hi</p>\r\n\r\n"
    assert gzip.decompress(decompressor.unused_data).endswith(
        b"x" * 2**24 + b"\r\n\r\n"
    )
    assert collect_tuples(
        read_archives(spark, str(path)).select(F.length("payload"))
    ) == [(9,), (2**24,)]


def test_resolves_third_party_revisits_by_digest(spark, tmp_path):
    header_prefix = "Content-Type: application/http\r\nWARC-Payload-Digest: sha1:"
    records = [
        record("warcinfo", "X-Note: folded\r\n\tline\r\n", "software: none"),
        record("response", f"{header_prefix}AAA\r\n", "HTTP/1.1 200 OK\r\n\r\nbody"),
        record("revisit", f"{header_prefix}AAA\r\n", ""),
        record("revisit", f"{header_prefix}BBB\r\n", ""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress("".join(records).encode()))
    restored_df = revisits.restore_responses(read_archives(spark, str(tmp_path)))
    expected = [("warcinfo", b"software: none", "folded line"), ("revisit", b"", None)]
    result_df = restored_df.select(
        "record_type", "payload", revisits.get_header_field("x-note")
    )
    assert_same_rows(result_df, expected + [("response", b"body", None)] * 2)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (record("resource", "", "cut short")[:-8], "ends inside a record"),
        (
            record("resource", "", "ab").replace("ab", "abc"),
            "longer than its Content-Length",
        ),
        ("<html>", "does not start with a WARC record"),
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, content, message):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content.encode()))
    with pytest.raises(Exception, match=message):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archive_and_read_pages(spark, tmp_path, []).collect() == []

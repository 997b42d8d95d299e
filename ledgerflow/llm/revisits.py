"""Deduplicate web archives using WARC revisit records, and resolve revisits to their originals.

Only headers are shuffled by payload digest, pre-aggregated to one original per digest, so even a
payload shared by a third of the crawl causes no skew. Payloads are shuffled only if the revisits
table is too large to broadcast, and then only once, evenly partitioned by record. See
`ledgerflow.llm.warc` for the record schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.warc import RECORD_SCHEMA
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.session import materialise

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "X-Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLOCK_HEADER_FIELDS = ("warc-block-digest", "warc-truncated")


def get_header_field(name: str) -> Column:
    """Return the first value of a header field in ``other_fields``, matched case-insensitively."""
    matches = F.filter(
        "other_fields", lambda field: F.lower(field["name"]) == name.lower()
    )
    return F.get(matches, 0)["value"]


def _payload_digest(payload: Column) -> Column:
    return F.concat(F.lit("sha1:"), F.sha1(payload))


def _record_id(*parts: Column) -> Column:
    """Build a deterministic name-based UUID, so task retries and reruns write the same records."""
    hex_digest = F.md5(F.to_json(F.array(*[part.cast("string") for part in parts])))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def pages_to_responses(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Convert each page to a response record, storing its id in the `PAGE_ID_FIELD` header.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. A null URL becomes
    ``about:blank``, and a null id omits the header. Rows with the same id, URL and HTML are the
    same capture and share a record id. Other columns are ignored, and empty input yields no records.
    """
    page_id, payload = F.col("page"), F.col("payload")
    captures = pages.select(
        F.col(id_column).cast("string").alias("page"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        F.coalesce(html, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("payload_digest", _payload_digest(payload))
    derived_columns = {
        "record_type": F.lit("response"),
        "record_id": _record_id(
            page_id, F.col("url"), F.col("payload_digest"), F.lit(date)
        ),
        "date": F.lit(date),
        "content_type": F.lit("application/http; msgtype=response"),
        "other_fields": F.array(
            F.struct(F.lit(PAGE_ID_FIELD).alias("name"), page_id.alias("value"))
        ),
        "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload)).cast(
            "binary"
        ),
    }
    missing = [
        name
        for name in RECORD_SCHEMA.names
        if name not in [*derived_columns, *captures.columns]
    ]
    null_columns = dict.fromkeys(missing, F.lit(None).cast("string"))
    return captures.withColumns({**derived_columns, **null_columns}).select(
        *RECORD_SCHEMA.names
    )


def deduplicate_responses(
    records: DataFrame, preference: Column, min_bytes: int = 1000
) -> DataFrame:
    """Keep one response per distinct payload and convert its duplicates to revisit records.

    A revisit keeps its HTTP headers and drops its payload. It gets a new record id and fields that
    reference the original. The digest of every response is recomputed. All other records, including
    existing revisits, pass through unchanged; to deduplicate those revisits again, call
    `restore_responses` first.

    Args:
        preference: The response with the largest value is kept; nulls rank lowest. Ties go to the
            largest record id, and exact duplicates of the chosen record are all kept.
        min_bytes: Smaller payloads are not deduplicated, as a reference would save too little.
    """
    payload = F.coalesce("payload", F.lit(b""))
    is_response = F.col("record_type") == "response"
    digest = F.when(is_response, _payload_digest(payload)).otherwise(
        F.col("payload_digest")
    )
    record_key = F.struct(preference.alias("preference"), "record_id", "url", "date")
    records = records.select(
        *RECORD_SCHEMA.names, record_key.alias("identity")
    ).withColumns(
        {
            "payload_digest": digest,
            "eligible": is_response & (F.length(payload) >= min_bytes),
        }
    )
    headers = materialise(
        records.filter("eligible").select("payload_digest", "identity")
    )
    originals = materialise(
        headers.groupBy("payload_digest")
        .agg(F.max("identity").alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    revisits = materialise(
        lookup_join(headers, originals, ["payload_digest"], "inner")
        .filter(F.col("identity") != F.col("original"))
        .select("payload_digest", "identity", "original")
        .distinct()
    )
    join_keys = ["payload_digest", "identity"]
    joined = lookup_join(
        records, revisits, join_keys, hot=find_hot_keys(headers, join_keys)
    )

    original = F.col("original")
    updates = {
        "record_type": F.lit("revisit"),
        "record_id": _record_id(F.col("record_id"), original["record_id"]),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to_id": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    return _update_records_where(
        joined, F.col("eligible") & original.isNotNull(), updates
    )


def _update_records_where(
    records: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    retained_fields = F.filter(
        "other_fields",
        lambda field: ~F.lower(field["name"]).isin(*_BLOCK_HEADER_FIELDS),
    )
    updates = {**updates, "other_fields": retained_fields}
    columns = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return records.withColumns(columns).select(*RECORD_SCHEMA.names)


def resolve_revisits(records: DataFrame, value: Column) -> DataFrame:
    """Add ``original``: for each revisit, ``value`` from the response with the same payload digest.

    The column is null for other record types and for revisits with no matching response. If several
    responses match, the one the revisit references is used, falling back to the largest value.
    ``records`` is scanned several times, so materialise it first and drop payloads unless needed.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).select(
        F.struct("*").alias("record"), "payload_digest", "refers_to_id"
    )
    responses = records.filter("record_type = 'response'").select(
        "payload_digest", F.col("record_id").alias("refers_to_id"), value.alias("value")
    )
    revisit_digests = materialise(revisits.select("payload_digest").distinct())
    values_by_id = materialise(
        lookup_join(responses, revisit_digests, ["payload_digest"], "left_semi")
        .groupBy("payload_digest", "refers_to_id")
        .agg(F.max("value").alias("named"))
    )
    values_by_digest = materialise(
        values_by_id.groupBy("payload_digest").agg(F.max("named").alias("equal"))
    )
    joined = lookup_join(revisits, values_by_id, ["payload_digest", "refers_to_id"])
    joined = lookup_join(joined, values_by_digest, ["payload_digest"])
    resolved = (
        F.col("record")
        .withField("original", F.coalesce("named", "equal"))
        .alias("record")
    )
    non_revisits = records.filter(~is_revisit).withColumn("original", F.lit(None))
    return joined.select(resolved).select("record.*").union(non_revisits)


def restore_responses(records: DataFrame) -> DataFrame:
    """Convert revisits back to responses with their payload; unmatched revisits are unchanged."""
    resolved = resolve_revisits(records.select(*RECORD_SCHEMA.names), F.col("payload"))
    reference_columns = ["profile", "refers_to_id", "refers_to_url", "refers_to_date"]
    updates = {
        "record_type": F.lit("response"),
        "record_id": _record_id(F.col("record_id")),
        "payload": F.col("original"),
        **dict.fromkeys(reference_columns, F.lit(None)),
    }
    return _update_records_where(resolved, F.col("original").isNotNull(), updates)

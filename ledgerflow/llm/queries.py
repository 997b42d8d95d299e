"""Predefined queries that each apply one operator to full tables in an input directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each at ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import revisits
from ledgerflow.llm.decontamination import with_leaks
from ledgerflow.llm.language import fit_language_model, identify_languages
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.mixing import assign_cyclic_weights, plan_copies
from ledgerflow.llm.quality import classify_quality
from ledgerflow.llm.simhash import near_duplicate_groups
from ledgerflow.llm.token_files import read_tokens, write_tokens
from ledgerflow.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerflow.llm.warc import read_archives, write_archives
from ledgerflow.operators.sizes import ensure_parallelism
from ledgerflow.session import materialise, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and its rule and isolation forest filter results."""
    classified = classify_quality(
        _read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read back and summarise the records.

    Among pages with the same payload, the one with the largest id is stored as the original.
    """
    output_path = out_dir or new_scratch_path(spark, "archives")
    page_id = revisits.get_header_field(revisits.PAGE_ID_FIELD).cast("bigint")
    responses = revisits.pages_to_responses(read(spark, data_dir, "pages"))
    write_archives(
        revisits.deduplicate_responses(responses, preference=page_id), output_path
    )

    headers = read_archives(spark, output_path).select(
        "record_type",
        "record_id",
        "refers_to_id",
        "payload_digest",
        page_id.alias("page_id"),
        F.length("payload").cast("bigint").alias("bytes"),
        F.sha1("payload").alias("sha1"),
    )
    return revisits.resolve_revisits(
        materialise(headers), F.struct("page_id", "bytes", "sha1")
    ).select(
        "page_id",
        F.coalesce("original.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("original.sha1", "sha1").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and matched benchmark ids."""
    return with_leaks(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, weighting sources by `SOURCE_WEIGHTS`."""
    docs = read(spark, data_dir, "documents")
    return plan_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def export_tokens(
    docs: DataFrame, out_dir: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_path = out_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_path, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards and return each one's offset, length and checksum."""
    return export_tokens(read(spark, data_dir, "documents"), out_dir, tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(ensure_parallelism(docs), model, threshold=0.3)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes, with their coverage and spans."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.sort_array(F.array_distinct("license_matches.license")).alias("licenses"),
        F.coalesce(F.array_max("license_matches.coverage"), F.lit(0.0)).alias(
            "coverage"
        ),
        "license_matches",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 20% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

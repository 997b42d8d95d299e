"""Convert raw documents to token shards: ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

Each stage processes the full output of the previous one. Its result is checkpointed to Parquet,
so losing an executor recomputes at most part of one stage.

All stages except the last return input rows unchanged, including any extra columns regardless of
name. They process full texts of any length, accept nulls in every column, and return an empty
table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import queries
from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.language import fit_language_model, filter_by_language
from ledgerflow.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerflow.llm.simhash import drop_near_duplicates
from ledgerflow.operators.sizes import ensure_parallelism
from ledgerflow.session import build_session, discarding_intermediates, materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus languages.

    Texts that are null, empty or have no letters are dropped. Rows without a ``lang`` are excluded
    from training but still classified, and duplicate rows get the same result. A tie between two
    languages does not disqualify a document.
    """
    docs = ensure_parallelism(docs)
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates.

    The document with the lowest id is kept, nulls last; exactly one of any duplicate or tied rows
    remains. All texts without words count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item of the ``benchmark`` table.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null and empty
    texts are kept.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source has its target share of the words.

    A null source is treated as a separate source, a text without words is kept once, and duplicate
    rows each get the same number of copies. Copies keep their id.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and return an index of their locations.

    Rows are written by ascending id, nulls last. A null or empty text yields only the end token.
    """
    return queries.export_tokens(docs, out_dir, tokenizer_dir=None)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on a folder's ``documents`` table, writing shards to ``out_dir`` if given."""
    *selection_stages, (_, export_stage) = STAGES
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return export_stage(spark, docs, sf_dir, out_dir)


def main() -> None:
    """Write the shards to ``tokens`` in the output folder, and their index to ``index``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the results")
    args, spark = parser.parse_args(), build_session()
    with discarding_intermediates(spark):
        index = run(spark, args.input, f"{args.output}/tokens")
        index.write.parquet(f"{args.output}/index")


if __name__ == "__main__":
    main()

"""Tests for the corpus pipeline stages and the built-in reports."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.__main__ import main
from ledgerflow.session import materialise
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, frame, collect_tuples


def write_inputs(input_dir, docs, items):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = frame(docs.sparkSession, items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tokenizer_dir, tmp_path):
    item_text = generate_text(30, 500)
    clean_rows = [(n, generate_text(100, n), "xx", "ab"[n % 3 == 0]) for n in range(30)]
    clean_rows += [
        (None, generate_text(100, 40), None, None),
        (31, generate_text(500, 41), "xx", "a"),
    ]
    invalid_rows = [
        (40, None, "xx", "a"),
        (41, "", None, None),
        (42, "1 2 3", "xx", "a"),
    ]
    duplicate_rows = [clean_rows[1], (50, clean_rows[2][1].upper(), "xx", "b")]
    contaminated_rows = [(60, f"{generate_text(200, 60)} {item_text}", "xx", "a")]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + invalid_rows + duplicate_rows + contaminated_rows)
    )
    input_dir = write_inputs(tmp_path, docs, [(1, item_text)])

    stage_outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(materialise(stage(spark, stage_outputs[-1], input_dir)))
    _, *filtered_dfs, mixed_df, exported_df = stage_outputs
    for result_df, expected in zip(
        filtered_dfs,
        [
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        ],
        strict=True,
    ):
        assert_same_rows(
            result_df, with_conflicting_columns(documents(spark, expected))
        )
    sampled_rows = [row[:4] for row in collect_tuples(mixed_df)]
    assert mixed_df.columns == docs.columns
    assert set(sampled_rows) < set(clean_rows) and len(sampled_rows) > len(
        set(sampled_rows)
    )

    encode = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE)).encode
    checksums = [
        (row[0], zlib.crc32(np.uint32([*encode(row[1]).ids, 1])))
        for row in sampled_rows
    ]
    assert_same_rows(exported_df["doc_id", "ids_crc32"], checksums)
    assert_same_rows(corpus_pipeline.run(spark, input_dir), exported_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_inputs(tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=["archives", "leaks"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    assert_matches_sql(report(spark, sample_dir), sample_dir, sql)


def test_cli_writes_report_and_shard_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path, documents(spark, ["one two", None]), [])
    main(["token_shards", "--input", input_dir, "--output", str(tmp_path / "out")])
    report_df = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert_same_rows(report_df["doc_id", "start", "n_tokens"], [(0, 0, 3), (1, 3, 1)])
    assert (tmp_path / "out" / "files" / f"tokens-{0:016d}.pfor").exists()

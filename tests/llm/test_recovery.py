"""Tests that results and output files are unaffected by task retries or lost shuffle output."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerflow.llm import revisits
from ledgerflow.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerflow.llm.simhash import drop_near_duplicates
from ledgerflow.llm.token_files import read_tokens, write_tokens
from ledgerflow.llm.warc import read_archives, write_archives
from ledgerflow.session import materialise
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, lose_shuffle_output, settings


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, generate_text(200, n % 40), "xx", "abc"[n % 3]) for n in range(60)]
    return materialise(documents(spark, rows + rows[:5]))


@pytest.fixture
def unreliable_docs(spark, docs, tmp_path):
    """Yield `docs` wrapped so that each task's first attempt fails after emitting all its rows."""
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("This failure is made up for the test.")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        yield docs.mapInArrow(fail_first_attempt, docs.schema)
    assert failure_marker.exists()


def test_task_retries_write_each_archive_record_exactly_once(
    spark, docs, unreliable_docs, tmp_path
):
    def round_trip_archives(pages_df, output_dir):
        responses_df = revisits.pages_to_responses(
            pages_df, id_column="doc_id", url="lang", html="text"
        )
        write_archives(
            revisits.deduplicate_responses(responses_df, F.col("record_id")),
            str(output_dir),
        )
        return read_archives(spark, str(output_dir))

    assert_same_rows(
        round_trip_archives(unreliable_docs, tmp_path / "a"),
        round_trip_archives(docs, tmp_path / "b"),
    )


def test_task_retries_write_identical_token_ids(
    spark, docs, unreliable_docs, tokenizer_dir, tmp_path
):
    def round_trip_tokens(df, output_dir):
        write_tokens(
            df, str(output_dir), str(tokenizer_dir / "word_bpe_49k.json"), 1, 1000
        )
        return read_tokens(spark, str(output_dir))

    assert_same_rows(
        round_trip_tokens(unreliable_docs, tmp_path / "a"),
        round_trip_tokens(docs, tmp_path / "b"),
    )


@pytest.mark.parametrize(
    "select",
    [
        drop_near_duplicates,
        lambda docs: mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))),
    ],
    ids=["near_duplicates", "mix"],
)
def test_salted_operators_are_deterministic_after_shuffle_output_loss(
    spark, docs, as_if_large, select
):
    result_df = select(docs)
    expected = list(map(tuple, result_df.collect()))
    lose_shuffle_output(spark)
    assert_same_rows(list(map(tuple, result_df.collect())), expected)

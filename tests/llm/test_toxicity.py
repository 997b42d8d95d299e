"""Tests for toxicity scoring. Synthetic nonsense words stand in for toxic terms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.queries import read, toxicity_scores
from ledgerflow.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
TEXTS = [generate_text(60, n) + " snarglewump" * 2 * (n % 4 == 0) for n in range(120)]
LABEL_ROWS = [(n, int(n % 4 == 0)) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*TEXTS, (0, TEXTS[0]), (None, "x"), (200, None)])
    edge_case_labels = [(None, 1), (1, None), (2, 0), (3, 1), (200, 0), (999, 1)]
    return fit_toxicity_model(
        with_conflicting_columns(docs),
        frame(spark, LABEL_ROWS + edge_case_labels, LABEL_SCHEMA),
    )


def test_held_out_precision_and_recall(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir).join(
        read(spark, input_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_tuples(scored_df.filter("held_out")["predicted", "toxic"])
    ).T
    assert predicted[toxic == 1].mean() > 0.92 and toxic[predicted == 1].mean() > 0.92


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_dir)
    )


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    suffixes = ["snarglewummp SNARGGLEWUMP! znarglewump", "harmless different nonsense"]
    misspelled_score, clean_score = model.score(
        pa.array([f"{generate_text(60, 500)} {suffix}" for suffix in suffixes])
    )
    assert misspelled_score > 0.5 and clean_score < 0.1


def test_scores_edge_case_and_long_texts(spark, model):
    long_toxic_text = generate_text(200_000, 1) + " snarglewump" * 8000
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, long_toxic_text), (None, long_toxic_text)]
    )
    rows = score_toxicity(with_conflicting_columns(docs), model).drop("text").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id is None) for row in rows
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_bounded_training_sample_is_deterministic(spark):
    docs = documents(spark, TEXTS)
    labels = frame(spark, LABEL_ROWS, LABEL_SCHEMA)
    config = TrainingConfig(max_rows=50, max_bytes=16_000)
    first, second = (
        fit_toxicity_model(docs.repartition(n), labels, config) for n in (1, 5)
    )
    assert len(first.buckets) and np.array_equal(first.embeddings, second.embeddings)


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_predicts_constant_class_with_empty_or_single_class_labels(
    spark, marks, predicted
):
    docs = documents(spark, ["some text", None])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, frame(spark, marks, LABEL_SCHEMA))
    )
    assert collect_tuples(scored_df[["predicted"]]) == [(predicted,)] * 2


def test_falls_back_to_class_prior_without_informative_ngrams(spark):
    docs = documents(spark, ["", "a", "b", "c"])
    model = fit_toxicity_model(
        docs, frame(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert score_toxicity(docs, model).first().score == pytest.approx(0.25, abs=0.01)

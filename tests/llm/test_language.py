"""Tests for language identification."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language
from ledgerflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from ledgerflow.llm.queries import predicted_languages, read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

SYLLABLES = {"aa": ("ka", "lo", "mi"), "bb": ("ж", "ру", "ст")}
LABELLED_DOCS = [
    (n, generate_text(40, n, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 5)
]


def test_held_out_accuracy(spark, sample_dir):
    docs = read(spark, sample_dir, "documents")
    predictions_df = predicted_languages(spark, sample_dir).join(docs, "doc_id")
    is_correct = collect_tuples(
        predictions_df.filter("held_out").select(F.col("lang") == F.col("lang_pred"))
    )
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.98


def test_model_is_normalised_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [*LABELLED_DOCS, (20, "unlabelled"), (21, None, "cc"), (22, "42", "cc")]
    )
    single_partition_model, multi_partition_model = (
        fit_language_model(docs.repartition(n)) for n in (1, 7)
    )
    assert (
        single_partition_model.languages
        == multi_partition_model.languages
        == ["aa", "bb"]
    )
    assert np.array_equal(
        single_partition_model.log_probabilities,
        multi_partition_model.log_probabilities,
    )
    assert np.exp(single_partition_model.log_probabilities).sum(
        axis=1
    ) == pytest.approx([1, 1], abs=1e-4)


def test_handles_edge_case_and_long_texts(spark):
    mixed_language_text = (
        generate_text(2000, 1, SYLLABLES["aa"])
        + " "
        + generate_text(300_000, 1, SYLLABLES["bb"])
    )
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, (None, mixed_language_text), (None, mixed_language_text)],
    )
    model = fit_language_model(
        with_conflicting_columns(documents(spark, LABELLED_DOCS))
    )
    rows = (
        identify_languages(with_conflicting_columns(docs), model).drop("text").collect()
    )
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        0,
        1,
        2,
        5,
    }
    assert [row.lang_pred for row in rows if row.doc_id is None] == ["bb", "bb"]
    assert all(0 <= row.score <= 1 and row["_fields"] == "mine" for row in rows)


def test_handles_invalid_utf8(spark):
    docs = spark.range(1).select(
        F.lit(b"kalo \xff\xc3 mika").cast("string").alias("text")
    )
    model = fit_language_model(documents(spark, LABELLED_DOCS))
    assert identify_languages(docs, model).first().lang_pred == "aa"


def test_breaks_ties_alphabetically_by_language_code(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert collect_tuples(predictions_df["lang_pred", "score"]) == [("aa", 0.5)] * 2


def test_filter_by_language_preserves_matching_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*LABELLED_DOCS, (20, None), (21, "1 2 3")])
    )
    model = fit_language_model(docs)
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id < 20"))
    assert_same_rows(
        filter_by_language(docs, model, languages=["bb"]), docs.filter("lang = 'bb'")
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["words", "123"])
    model = fit_language_model(documents(spark, []))
    assert (
        collect_tuples(identify_languages(docs, model)["lang_pred", "score"])
        == [("und", 0)] * 2
    )
    assert collect_tuples(filter_by_language(docs, model)[["text"]]) == [("words",)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_exceeding_max_languages_raises(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(documents(spark, LABELLED_DOCS))

"""Evaluate the models on held-out data and check that it does not leak into training."""

import datetime as dt
import random
from decimal import Decimal
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.billing.linkage import link_lines_to_products
from ledgerflow.billing.products import union_products
from ledgerflow.models import line_types
from ledgerflow.models.forecast import forecast_revenue
from ledgerflow.models.renewals import predict_renewals
from ledgerflow.models.segments import segment_users
from ledgerflow.operators.joins import lookup_join
from ledgerflow.plans import accounts, models
from ledgerflow.plans.sql_fragments import INVOICE_LINES
from ledgerflow.schemas import DOMAIN, HOSTING, INVOICE
from ledgerflow.sources.inputs import read_billing_table
from ledgerflow.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_renewal_model_meets_and_reports_quality_metrics(spark, folder, tmp_path):
    pdf = models.renewal_prediction(spark, folder, str(tmp_path)).toArrow().to_pandas()
    n_pos = pdf.renewed.sum()
    n_neg = (~pdf.renewed).sum()
    auc = (pdf.probability.rank()[pdf.renewed].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    brier_score = ((pdf.probability - pdf.renewed) ** 2).mean()
    assert auc >= 0.72 and brier_score < pdf.renewed.var(ddof=0)
    reported_metrics = TableStore(spark, tmp_path).read("renewal_quality").first()
    expected = (len(pdf), auc, brier_score, pdf.renewed.var(ddof=0))
    assert tuple(reported_metrics) == pytest.approx(expected, abs=1e-3)


def test_renewal_model_scores_every_product_billed_in_year(spark, awkward_dir):
    predictions_df = models.renewal_prediction(spark, awkward_dir)
    sql = f"""SELECT userid, relid, bool_or(year(duedate) = 2021) AS renewed FROM {INVOICE_LINES}
        WHERE userid IS NOT NULL AND relid <> 0 GROUP BY ALL HAVING bool_or(year(duedate) = 2020)"""
    valid_df = predictions_df.where("probability BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.drop("probability"), awkward_dir, sql)


def test_future_and_undated_lines_do_not_leak_into_predictions(spark, sample_dir):
    lines_df = read_billing_table(spark, sample_dir, INVOICE)
    history_df = lines_df.where("year(duedate) < 2021").repartition(3)
    assert_same_rows(
        *[predict_renewals(df, 2020).drop("renewed") for df in (lines_df, history_df)]
    )
    assert_same_rows(
        *[
            forecast_revenue(df, 2021).drop("actual_revenue")
            for df in (lines_df, history_df)
        ]
    )


def test_line_type_model_meets_and_reports_accuracy(spark, folder, tmp_path):
    pdf = (
        models.invoice_type_prediction(spark, folder, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    accuracy = (pdf.known_type == pdf.predicted_type).sum() / pdf.known_type.count()
    assert accuracy >= 0.9
    assert (
        TableStore(spark, tmp_path).read("type_accuracy").first().accuracy == accuracy
    )


def test_every_held_out_line_gets_type_seen_in_training(
    spark, awkward_dir, either_size
):
    labelled_sql = f"""(SELECT *, nullif(lower(trim(type)), '') AS known_type,
        (known_type IS NOT NULL AND year(duedate) < 2021) IS TRUE AS trains FROM {INVOICE_LINES})"""
    predictions_df = models.invoice_type_prediction(spark, awkward_dir)
    columns = "invoiceid, userid, relid, description, amount, known_type"
    held_out_sql = f"SELECT {columns} FROM {labelled_sql} WHERE NOT trains"
    assert_matches_sql(predictions_df.drop("predicted_type"), awkward_dir, held_out_sql)
    train_types = set(
        collect_tuples(
            run_sql(awkward_dir, f"SELECT known_type FROM {labelled_sql} WHERE trains")
        )
    )
    predictions = set(
        collect_tuples(predictions_df.select("description", "amount", "predicted_type"))
    )
    assert {row[2:] for row in predictions} <= train_types
    assert len({row[:2] for row in predictions}) == len(predictions)


def test_predicted_type_is_null_without_training_data(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"stg_invoice": [(1, 1, "Domain")]})
    assert (
        models.invoice_type_prediction(spark, input_dir).first().predicted_type is None
    )


def test_long_description_is_not_duplicated_per_token(spark, monkeypatch):
    join_input_sizes = []

    def spy_lookup_join(facts, lookup, *args):
        for df in (facts, lookup):
            join_input_sizes.append(
                df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
            )
        return lookup_join(facts, lookup, *args)

    monkeypatch.setattr(line_types, "lookup_join", spy_lookup_join)
    # Synthetic description made of random tokens.
    rng = random.Random(3)
    long_text = " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(500))
    rows = [
        (long_text, "fee", True),
        ("Plan", "hosting", True),
        (long_text, None, False),
    ]
    lines_df = frame(
        spark, rows, "description string, known_type string, trains boolean, amount int"
    )
    predictions_df = line_types.predict_types(lines_df, F.col("trains"))
    assert collect_tuples(predictions_df.select("description", "predicted_type")) == [
        (long_text, "fee")
    ]
    assert max(join_input_sizes) < 20 * len(long_text)


def test_forecast_error_is_within_tolerance(spark, folder):
    rows = sorted(collect_tuples(models.revenue_forecast(spark, folder)))
    sql = f"""SELECT date_trunc('month', duedate)::DATE, sum(amount) FROM {INVOICE_LINES}
        WHERE year(duedate) = 2021 GROUP BY 1"""
    assert_same_rows(
        [(month, actual) for month, _, actual in rows], run_sql(folder, sql)
    )
    abs_error = sum(abs(forecast - float(actual)) for _, forecast, actual in rows)
    assert abs_error <= (0.08 if folder.endswith("sf0.1") else 0.2) * float(
        sum(r[2] for r in rows)
    )


def test_forecast_uses_history_of_any_age(spark):
    old_rows = [(dt.date(2012, month, 1), Decimal(50)) for month in range(1, 13)]
    forecast_df = forecast_revenue(
        frame(spark, old_rows, "duedate date, amount decimal(17,2)"), 2021
    )
    assert collect_tuples(forecast_df.select("forecast_revenue").distinct()) == [
        (50.0,)
    ]


def test_segments_are_compact_and_converged(spark, folder):
    users = models.user_segments(spark, folder).toArrow().to_pandas()
    log_features = np.log1p(
        users[["line_count", "total_amount", "product_count"]].astype(float).clip(0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    sq_dists = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[np.arange(len(users)), users.segment]
    assert list(centroids.index) == list(range(6))
    assert (
        assigned_sq_dists.sum() <= 0.25 * features.size
        and (assigned_sq_dists == sq_dists.min(axis=1)).mean() >= 0.95
    )


def test_segments_preserve_exact_user_metrics(spark, awkward_dir):
    sql = """SELECT userid, count(*) AS line_count,
            coalesce(sum(amount), 0)::DECIMAL(27,2) AS total_amount,
            count(DISTINCT nullif(relid, 0)) AS product_count
        FROM stg_invoice WHERE userid IS NOT NULL GROUP BY 1"""
    assert_matches_sql(
        models.user_segments(spark, awkward_dir).drop("segment"), awkward_dir, sql
    )


@pytest.mark.parametrize("users", [[1, 2, 3], [1, 2, 3, 3]])
def test_users_with_identical_features_share_segment(spark, users):
    lines_df = frame(spark, [(1, user) for user in users], INVOICE.schema)
    segments = dict(collect_tuples(segment_users(lines_df).select("userid", "segment")))
    assert segments[1] == segments[2] and (segments[2] == segments[3]) == (
        len(users) == 3
    )


def test_linkage_recovers_masked_product_ids(spark, sample_dir):
    products_df = union_products(
        *[read_billing_table(spark, sample_dir, t) for t in (DOMAIN, HOSTING)]
    )
    keys_df = products_df.select("userid", F.col("id").alias("relid"))
    lines_df = read_billing_table(spark, sample_dir, INVOICE).join(
        keys_df, keys_df.columns, "left_semi"
    )
    masked_df = lines_df.withColumns(
        {"hidden": F.col("relid"), "relid": F.lit(None).cast("bigint")}
    )
    links_pdf = link_lines_to_products(masked_df, products_df).toArrow().to_pandas()
    n_correct = (links_pdf.product_id == links_pdf.hidden).sum()
    assert (
        n_correct >= 0.9 * len(links_pdf)
        and n_correct >= 0.95 * links_pdf.product_id.count()
    )


def test_linkage_matches_on_id_name_type_and_dates(spark, either_size):
    start, switch_date, end = (dt.date(year, 1, 1) for year in (2015, 2018, 2022))
    domain_df = frame(spark, [(7, 1, None, start, "a.test", None, end)], DOMAIN.schema)
    hosting_rows = [
        (7, 1, 1, start, "b.test", None, switch_date),
        (8, 1, 1, switch_date, " B.test", None, end),
    ]
    duedate = dt.date(2019, 5, 1)
    expected = {
        (1, 1, None, 7, "Renewal - A.test (1/5/2019)", None, duedate): ("domain", 7),
        (2, 1, "Hosting", 7, None, None, start): ("hosting", 7),
        (3, 1, "Hosting", None, "Plan - b.test", None, start): ("hosting", 7),
        (4, 1, "Hosting", None, "Plan - b.test", None, duedate): ("hosting", 8),
        (5, 1, "Domain", None, "Renewal", None, duedate): ("domain", 7),
        (6, 1, "Fee", 0, "Reminder", None, duedate): (None, None),
        (8, 1, "Hosting", 99, "Plan - a.test", None, duedate): (None, None),
        (7, 2, "Domain", 7, "Renewal - a.test", None, duedate): (None, None),
    }
    products_df = union_products(domain_df, frame(spark, hosting_rows, HOSTING.schema))
    links_df = link_lines_to_products(
        frame(spark, expected, INVOICE.schema), products_df
    )
    assert {row[:7]: row[8:10] for row in collect_tuples(links_df)} == expected


def test_linkage_picks_nearest_term_and_checks_all_domain_names(spark, either_size):
    terms = [
        (dt.date(year, 1, 1), dt.date(year + 2, 12, 31)) for year in (2014, 2017, 2020)
    ]
    hosting_rows = [
        (n, 1, 1, start, "b.test", None, end) for n, (start, end) in enumerate(terms, 1)
    ]
    domain_df = frame(
        spark, [(9, 1, None, terms[0][0], "c.test", None, terms[2][1])], DOMAIN.schema
    )
    expected = {
        (1, 1, "Hosting", None, "Plan - b.test", None, dt.date(2018, 5, 2)): (
            "hosting",
            2,
        ),
        (2, 1, "Hosting", None, "Plan - b.test", None, dt.date(2010, 5, 2)): (
            "hosting",
            1,
        ),
        (3, 1, "Hosting", None, "Plan - b.test", None, dt.date(2030, 5, 2)): (
            "hosting",
            3,
        ),
        (4, 1, None, None, "Moved from old.test to c.test", None, None): ("domain", 9),
    }
    products_df = union_products(domain_df, frame(spark, hosting_rows, HOSTING.schema))
    links_df = link_lines_to_products(
        frame(spark, expected, INVOICE.schema), products_df
    )
    assert {row[:7]: row[8:10] for row in collect_tuples(links_df)} == expected


def test_linkage_does_not_drop_or_duplicate_lines(spark, awkward_dir, either_size):
    links_df = accounts.invoice_product_linkage(spark, awkward_dir)
    assert_same_rows(
        links_df[INVOICE.columns], read_billing_table(spark, awkward_dir, INVOICE)
    )

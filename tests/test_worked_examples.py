"""Test small datasets against hand-calculated expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans import billing, profiles, rates
from ledgerflow.rates.conversion import convert_amounts
from ledgerflow.rates.sql_function import register_conversion_function
from ledgerflow.schemas import RATES, REQUESTS
from tests.support import assert_same_rows, frame, collect_tuples, write_tables

day = dt.date.fromisoformat
STORED_RATES = [
    (day("2021-03-01"), 1, 2, Decimal(2)),
    (day("2021-03-03"), 1, 2, Decimal(4)),
    (day("2021-03-10"), 1, 2, None),
    (day("2021-04-01"), 1, 2, Decimal(8)),
    (day("2022-03-01"), 1, 2, Decimal(5)),
    (day("2021-03-01"), 1, 3, Decimal("0.5")),
]
CONVERSION_CASES = {
    "exact date": (day("2021-03-03"), 1, 2, 400),
    "a tie goes to the past": (day("2021-03-02"), 1, 2, 200),
    "the past is nearer": (day("2021-03-06"), 1, 2, 400),
    "the future is nearer": (day("2021-03-30"), 1, 2, 800),
    "the nearest rate is null": (day("2021-03-09"), 1, 2, None),
    "before the first rate": (day("2000-01-01"), 1, 2, 200),
    "after the last rate": (day("2030-01-01"), 1, 2, 500),
    "no detour": (day("2021-03-01"), 2, 3, None),
    "no identity rate": (day("2021-03-01"), 1, 1, None),
    "no date": (None, 1, 2, None),
}


@pytest.fixture
def billing_dir(tmp_path):
    domains = [
        (1, 10, "Register"),
        (2, 10, "Transfer"),
        (4, 30, "Register"),
        (5, 10, "Register"),
    ]
    tables = {
        "stg_domain": [(*row, None, None, "Active") for row in domains]
        + [(3, 20, "Register", None, None, "Expired")],
        "stg_hosting": [
            (7, 10, 100, None, None, "Active"),
            (8, 20, 100, None, None, "Suspended"),
        ],
        "stg_invoice": [
            (100, 10, "Domain", 1, "a.test 2018", Decimal(10), "1/10/2018"),
            (101, 10, "Domain", 1, "a.test 2019", Decimal(12), "1/10/2019"),
            (101, 10, "Hosting", 7, "basic plan", Decimal(50), "01/10/2019 10:30"),
            (102, 20, "Domain", 3, "c.test", Decimal(9), "01/10/2019 00:00:00"),
            (103, 30, "Domain", 4, None, Decimal(7), "1/10/2019"),
            (104, 30, "Domain", 4, "d.test", Decimal(8), None),
            (105, 40, "Fee", None, "late fee", Decimal(3), "1/10/2019"),
        ],
    }
    return write_tables(tmp_path, tables)


def test_conversion_with_dataframe_api(spark):
    cases = list(CONVERSION_CASES.values())
    request_rows = [
        (request_id, None, Decimal(100), *case[:3])
        for request_id, case in enumerate(cases)
    ]
    rates_df = frame(spark, STORED_RATES, RATES.schema)
    converted_df = convert_amounts(
        frame(spark, request_rows, REQUESTS.schema), rates_df
    )
    expected = [(request_id, case[3]) for request_id, case in enumerate(cases)]
    assert_same_rows(converted_df.select("request_id", "converted_amount"), expected)


def test_conversion_in_sql_with_literal_arguments(spark):
    register_conversion_function(
        frame(spark, STORED_RATES, RATES.schema), "to_currency"
    )
    for case_name, (*lookup_key, expected) in CONVERSION_CASES.items():
        assert (
            spark.sql("SELECT to_currency(100, ?, ?, ?)", args=lookup_key).first()[0]
            == expected
        ), case_name


def test_rate_table_build_computes_mean_rates(spark, tmp_path):
    tables = {
        RATES.name: STORED_RATES,
        "currency_d": [(1, "AAA"), (2, "BBB"), (3, "CCC")],
    }
    rate_rows = collect_tuples(
        rates.rate_table_build(spark, write_tables(tmp_path, tables))
    )
    means = {row[:3]: (row[5], row[7]) for row in rate_rows}
    assert len(rate_rows) == 12
    assert means[day("2021-03-10"), 1, 2] == (3, Decimal("4.666666666667"))
    # The mean of the reciprocals is not the reciprocal of the mean.
    assert means[day("2021-03-10"), 2, 1] == (
        Decimal("0.375"),
        Decimal("0.291666666667"),
    )


def test_purchase_labels(spark, billing_dir):
    labels = dict(
        collect_tuples(
            billing.purchase_labels(spark, billing_dir)["amount", "purchase_type"]
        )
    )
    assert labels == {
        10: "new",
        12: "renew",
        50: "new",
        9: "new",
        7: None,
        8: "renew",
        3: None,
    }


def test_revenue_join_fans_out_by_user_but_not_by_product(spark, billing_dir):
    by_user_df = billing.billing_report_run(spark, billing_dir)
    assert collect_tuples(by_user_df) == [("Register", 131, 5), ("Transfer", 62, 2)]
    by_product_df = billing.revenue_by_billed_product(spark, billing_dir)
    assert_same_rows(by_product_df, [("Hosting", 50, 1), ("Register", 19, 2)])


def test_relationship_report_match_percentages(spark, billing_dir):
    report = {
        row[0]: row[1:]
        for row in collect_tuples(profiles.relationship_report(spark, billing_dir))
    }
    assert len(report) == 28
    assert report["invoice(userid)=domain(userid)"] == (12, pytest.approx(1200 / 7))
    assert report["invoice(relid)=domain(id)"] == (5, pytest.approx(500 / 7))
    assert report["invoice(relid,userid)=hosting(id,userid)"] == (
        1,
        pytest.approx(100 / 7),
    )
    assert report["hosting(packageid)=domain(id)"] == (0, 0)

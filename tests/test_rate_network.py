"""Test currency routes and fitted values against brute-force reference implementations."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import rate_audits
from ledgerflow.rates.routes import find_shortest_routes
from ledgerflow.rates.valuation import fit_currency_values
from ledgerflow.schemas import RATES
from tests.support import assert_same_rows, frame, run_sql, collect_tuples

DAY = dt.date(2020, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def stored(folder):
    [(base_currency,)] = collect_tuples(
        run_sql(folder, "SELECT min(currency_key) FROM currency_d")
    )
    return (
        collect_tuples(run_sql(folder, "SELECT * FROM currency_conversion_f")),
        base_currency,
    )


def group_quotes_by(period_fn, rows):
    grouped = defaultdict(list)
    for day, source, destination, rate, *_ in rows:
        if source != destination and rate is not None and rate > 0:
            grouped[period_fn(day)].append((source, destination, float(rate)))
    return grouped


def search(quotes, base_currency):
    edges = {(dst, src): 1 / rate for src, dst, rate in quotes} | {
        (src, dst): rate for src, dst, rate in quotes
    }
    routes = {base_currency: (0, None, 1.0)}
    frontier = {base_currency}
    while frontier:
        previous_frontier, frontier = frontier, set()
        for (src, dst), rate in sorted(edges.items()):
            if src in previous_frontier and dst not in routes:
                routes[dst] = (routes[src][0] + 1, src, routes[src][2] * rate)
                frontier.add(dst)
    return {
        currency: route
        for currency, route in routes.items()
        if currency != base_currency
    }


def expected_routes(rows, base_currency):
    return [
        (day, currency, *route)
        for day, quotes in group_quotes_by(lambda day: day, rows).items()
        for currency, route in search(quotes, base_currency).items()
    ]


def expected_values(rows, base_currency):
    expected = []
    for month, quotes in group_quotes_by(lambda day: day.replace(day=1), rows).items():
        if reachable := list(search(quotes, base_currency)):
            design_matrix = np.array(
                [[(c == dst) - (c == src) for c in reachable] for src, dst, _ in quotes]
            )
            log_values = np.linalg.lstsq(
                design_matrix, [math.log(rate) for *_, rate in quotes]
            )[0]
            fitted = zip(
                reachable,
                map(math.exp, log_values),
                np.abs(design_matrix).sum(axis=0).tolist(),
            )
            expected += [(month, *row) for row in fitted]
    return expected


def test_routes_match_breadth_first_search(spark, folder):
    assert_same_rows(
        rate_audits.currency_routes(spark, folder), expected_routes(*stored(folder))
    )


def test_routes_have_no_length_limit(spark):
    cycle_rows = [(DAY, n, (n + 1) % 24, Decimal(n + 2) / 8) for n in range(24)]
    routes_df = find_shortest_routes(frame(spark, cycle_rows, RATES.schema), F.lit(0))
    assert_same_rows(routes_df, expected_routes(cycle_rows, 0))


def test_fitted_values_match_ordinary_least_squares(spark, folder):
    fitted_df = rate_audits.currency_values_fit(spark, folder)
    assert_same_rows(fitted_df, expected_values(*stored(folder)))


def test_fit_converges_for_months_with_different_graph_sizes(spark, either_size):
    pairs_by_month = {
        1: [(0, 1), (1, 2), (2, 0), (3, 2), (1, 0), (8, 9)],
        2: [(0, 1)],
        3: [(5, 6), (6, 7)],
    }
    rows = [
        (DAY.replace(month=month), src, dst, Decimal(3 + src + 5 * dst) / 4)
        for month in pairs_by_month
        for src, dst in pairs_by_month[month]
    ]
    rates_df = frame(spark, rows, RATES.schema)
    fitted_df = fit_currency_values(rates_df, F.lit(0))
    assert_same_rows(fitted_df, expected_values(rows, 0))


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.rates.valuation._STEPS_PER_CURRENCY", 0)
    rates_df = frame(
        spark, [(DAY, n, n + 1, Decimal(n + 2)) for n in range(4)], RATES.schema
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_currency_values(rates_df, F.lit(0))


def test_null_base_currency_returns_empty_results(spark):
    rates_df = frame(spark, [(DAY, 1, 2, Decimal(2))], RATES.schema)
    base_currency = F.lit(None).cast("bigint")
    assert (
        find_shortest_routes(rates_df, base_currency).isEmpty()
        and fit_currency_values(rates_df, base_currency).isEmpty()
    )

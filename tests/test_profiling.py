"""Test error bounds of approximate profiles and accuracy of join key discovery."""

import bisect
import random
from collections import Counter

import pytest

from ledgerflow.plans import profiles, profiles_sql
from ledgerflow.plans.sql_fragments import INVOICE_LINES
from ledgerflow.profiling.candidates import ID_COLUMNS, SINGLE_COLUMN_CANDIDATES
from tests.support import frame, run_sql, collect_tuples


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def value_counts(folder, table, column):
    sql = f"SELECT {column}, count(*) FROM stg_{table} WHERE {column} IS NOT NULL GROUP BY 1"
    return Counter(dict(collect_tuples(run_sql(folder, sql))))


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        row[:4]: row[4]
        for row in collect_tuples(run_sql(folder, profiles_sql.KEY_PROFILE))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(profiles.key_profile_approx(spark, folder))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        close(estimates[key], exact[key]) and estimates[key] <= key[3] for key in exact
    )


def test_approx_key_overlap_is_within_tolerance(spark, folder):
    estimates = {
        row[0]: row[1:]
        for row in collect_tuples(profiles.key_overlap_approx(spark, folder))
    }
    assert len(estimates) == 21
    for relation in SINGLE_COLUMN_CANDIDATES:
        left_keys, right_keys = (
            set(value_counts(folder, side.table, *side.columns)) for side in relation
        )
        left_count, right_count, overlap = estimates[str(relation)]
        assert close(left_count, len(left_keys)) and close(right_count, len(right_keys))
        assert close(
            overlap, len(left_keys & right_keys), len(left_keys | right_keys)
        ) and 0 <= overlap <= min(left_count, right_count)


def test_approx_heavy_hitters_are_within_tolerance(spark, folder):
    reported = collect_tuples(profiles.heavy_join_keys_approx(spark, folder))
    for table, columns in ID_COLUMNS.items():
        for column in columns:
            counts = value_counts(folder, table, column)
            total = counts.total()
            heavy_hitters = {
                row[2]: row[3:]
                for row in reported
                if row[:2] == (f"stg_{table}", column)
            }
            assert {
                value for value, n in counts.items() if n >= 0.01 * total
            } <= heavy_hitters.keys()
            for value, (estimate, non_null_count) in heavy_hitters.items():
                assert counts[value] >= 0.005 * total and non_null_count == total
                assert abs(estimate - counts[value]) <= 0.0025 * total


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = f"""SELECT type, year(duedate), list(amount ORDER BY amount) FROM {INVOICE_LINES}
        WHERE duedate IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in collect_tuples(run_sql(folder, sql))}
    for line_type, year, count, *quantiles in collect_tuples(
        profiles.amount_quantiles_approx(spark, folder)
    ):
        amounts = amounts_by_group.pop((line_type, year))
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(amounts, value)
            upper_rank = bisect.bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )
    assert not amounts_by_group


def test_approx_monthly_and_trailing_user_counts_are_within_tolerance(spark, folder):
    sql = f"""SELECT year(duedate) * 12 + month(duedate), list(userid) FROM {INVOICE_LINES}
        WHERE duedate IS NOT NULL AND userid IS NOT NULL GROUP BY ALL"""
    users_by_month = dict(collect_tuples(run_sql(folder, sql)))
    estimates = collect_tuples(profiles.billed_users_approx(spark, folder))
    assert len(estimates) == len(users_by_month)
    for month_start, line_count, monthly_users, trailing_users in estimates:
        month = month_start.year * 12 + month_start.month
        assert line_count == len(users_by_month[month]) and close(
            monthly_users, len(set(users_by_month[month]))
        )
        assert close(
            trailing_users,
            len({u for lag in range(12) for u in users_by_month.get(month - lag, [])}),
        )


def test_relationship_report_is_sorted_by_percentage(spark, sample_dir):
    report_df = profiles.relationship_report(spark, sample_dir)
    percentages = [row.percentage for row in report_df.collect()]
    assert percentages == sorted(percentages, reverse=True)


def test_discovers_join_keys_in_billing_tables(spark, sample_dir, awkward_dir):
    top_candidates_df = profiles.join_key_discovery(spark, sample_dir).filter(
        "likelihood_rank <= 12"
    )
    top_relations = {row.relation for row in top_candidates_df.collect()}
    assert {
        "invoice(userid,relid)=hosting(userid,id)",
        "hosting(domain)=domain(domain)",
    } <= top_relations
    assert "invoice(userid,relid)=domain(userid,id)" in top_relations
    assert not any("invoiceid" in relation for relation in top_relations)
    assert all(
        0 <= r.score <= 1
        for r in profiles.join_key_discovery(spark, awkward_dir).collect()
    )

"""Test jobs against brute-force Python references that share no code with the jobs or their SQL."""

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import combinations, pairwise

import pytest

from ledgerflow.plans import (
    accounts,
    billing,
    conversions,
    profiles,
    rate_audits,
    rates,
)
from tests.support import INPUT_TABLES, assert_same_rows, run_sql, collect_tuples

DECIMAL_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["awkward", "sf0.001"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return {
        name: collect_tuples(run_sql(folder, f"FROM {name}")) for name in INPUT_TABLES
    }


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def day_first(text):
    for date_format in ("%d/%m/%Y", "%d/%m/%Y %H:%M", "%d/%m/%Y %H:%M:%S"):
        try:
            return dt.datetime.strptime((text or "").strip(" "), date_format).date()
        except ValueError:
            continue
    return None


def parse_invoice_lines(tables):
    return [(*line[:6], day_first(line[6]), line[7]) for line in tables["stg_invoice"]]


def total(amounts):
    non_null_amounts = [amount for amount in amounts if amount is not None]
    return sum(non_null_amounts) if non_null_amounts else None


def times(amount, rate):
    return None if None in (amount, rate) else DECIMAL_CONTEXT.multiply(amount, rate)


def get_forward_rates(tables):
    return {row[:3]: row[3] for row in tables["currency_conversion_f"]}


def changes(tables):
    return sorted(
        {c for c in tables["rate_changes"] if c[2] in ("insert", "update", "delete")}
    )


def get_rates_as_of(tables, as_of):
    snapshot = {key: (rate, None) for key, rate in get_forward_rates(tables).items()}
    for change_id, changed_at, op, day, source, destination, rate, *_ in changes(
        tables
    ):
        if changed_at <= as_of:
            snapshot[day, source, destination] = (
                None if op == "delete" else (rate, change_id)
            )
    return {key: value for key, value in snapshot.items() if value}


def find_nearest_rate(rate_lookup, day, *pair):
    days = [key[0] for key in rate_lookup if key[1:] == pair and day]
    nearest_day = min(
        days, key=lambda candidate: (abs(candidate - day), candidate), default=None
    )
    return (
        (nearest_day, *rate_lookup[nearest_day, *pair])
        if nearest_day
        else (None, None, None)
    )


def test_point_in_time_conversion(spark, folder, tables, either_size):
    expected = []
    for request_id, requested_at, amount, *key in set(tables["conversion_requests"]):
        nearest = find_nearest_rate(get_rates_as_of(tables, requested_at), *key)
        expected.append((request_id, *nearest, times(amount, nearest[1])))
    assert_same_rows(conversions.amounts_convert_as_known(spark, folder), expected)


def test_conversion_restatement(spark, folder, tables):
    snapshots = [get_rates_as_of(tables, t) for t in (dt.datetime.min, dt.datetime.max)]
    expected = []
    for request_id, _, amount, *key in set(tables["conversion_requests"]):
        days, matched_rates, _ = zip(
            *[find_nearest_rate(snapshot, *key) for snapshot in snapshots]
        )
        before, after = (times(amount, rate) for rate in matched_rates)
        if before != after:
            expected.append((request_id, *days, before, after))
    assert_same_rows(conversions.conversion_restatement(spark, folder), expected)


def test_conversion_with_inverse_rates(spark, folder, tables):
    rate_lookup = {
        key: (rate, False) for key, rate in get_forward_rates(tables).items()
    }
    for (day, source, destination), rate in get_forward_rates(tables).items():
        inverse = rate and DECIMAL_CONTEXT.quantize(
            DECIMAL_CONTEXT.divide(1, rate), Decimal("1e-12")
        )
        if rate is None or 0 < abs(inverse) < 10**8:
            rate_lookup.setdefault((day, destination, source), (inverse, True))
    expected = []
    for request_id, _, amount, *key in set(tables["conversion_requests"]):
        nearest = find_nearest_rate(rate_lookup, *key)
        expected.append((request_id, *nearest, times(amount, nearest[1])))
    assert_same_rows(conversions.amounts_convert_mirrored(spark, folder), expected)


def test_conversion_via_base_currency(spark, folder, tables):
    base = min(tables["currency_d"])[0]
    rate_lookup = {
        key: (float(r), None)
        for key, r in get_forward_rates(tables).items()
        if r and r > 0
    }
    expected = []
    for request_id, _, amount, day, *pair in set(tables["conversion_requests"]):
        route = "direct"
        rate = find_nearest_rate(rate_lookup, day, *pair)[1]
        if rate is None:
            legs = [
                (
                    1.0
                    if currency == base
                    else find_nearest_rate(rate_lookup, day, base, currency)[1]
                )
                for currency in pair
            ]
            route, rate = (
                ("via_base", legs[1] / legs[0]) if day and all(legs) else ("none", None)
            )
        converted = None if None in (amount, rate) else float(amount) * rate
        expected.append((request_id, route, rate, converted))
    assert_same_rows(conversions.amounts_convert_via_base(spark, folder), expected)


def test_rate_version_history(spark, folder, tables):
    events = [
        (r[:3], None, "insert", *r[3:5], r[9]) for r in tables["currency_conversion_f"]
    ]
    events += [(change[3:6], *change[1:3], *change[6:]) for change in changes(tables)]
    expected = []
    for key, key_events in group_rows(events, lambda event: event[0]).items():
        versions = [
            pair
            for pair in pairwise([*key_events, (None,) * 3])
            if pair[0][2] != "delete"
        ]
        for version_no, (event, next_event) in enumerate(versions, 1):
            expected.append((*key, version_no, *event[3:], event[1], *next_event[1:3]))
    assert_same_rows(rates.rate_version_history(spark, folder), expected)


def test_rate_spikes(spark, folder, tables):
    quoted_rows = [
        row[:4] for row in tables["currency_conversion_f"] if row[3] is not None
    ]
    expected = []
    for group in group_rows(
        quoted_rows, lambda row: (row[0].replace(day=1), *row[1:3])
    ).values():
        positive_rates = [row[3] for row in group if row[3] > 0]
        median = statistics.median(positive_rates) if positive_rates else None
        for row in group:
            if row[3] <= 0:
                expected.append((*row, median and float(median), "not_positive"))
            elif not Decimal("0.8") * median <= row[3] <= Decimal("1.25") * median:
                expected.append(
                    (*row, float(median), "high" if row[3] > median else "low")
                )
    assert_same_rows(rate_audits.rate_spikes(spark, folder), expected)


def test_rate_trend_fit(spark, folder, tables):
    positive_rows = [
        row for row in tables["currency_conversion_f"] if row[3] and row[3] > 0
    ]
    expected = []
    for key, group in group_rows(
        positive_rows, lambda row: (*row[1:3], row[0].year)
    ).items():
        if len(group) >= 10:
            days = [row[0].timetuple().tm_yday for row in group]
            slope, intercept = statistics.linear_regression(
                days, [math.log(row[3]) for row in group]
            )
            log_estimates = (
                slope,
                intercept + slope * min(days),
                intercept + slope * max(days),
            )
            expected.append((*key, len(group), *map(math.exp, log_estimates)))
    assert_same_rows(rate_audits.rate_trend_fit(spark, folder), expected)


def test_rate_gaps(spark, folder, tables):
    quoted_keys = sorted(
        key for key, rate in get_forward_rates(tables).items() if rate is not None
    )
    expected = []
    for pair, pair_keys in group_rows(quoted_keys, lambda key: key[1:]).items():
        for prev_day, next_day in pairwise(key[0] for key in pair_keys):
            missing_days = [
                prev_day + dt.timedelta(n) for n in range(1, (next_day - prev_day).days)
            ]
            if weekday_count := sum(day.weekday() < 5 for day in missing_days):
                expected.append(
                    (*pair, prev_day, next_day, len(missing_days), weekday_count)
                )
    assert_same_rows(rate_audits.rate_gaps(spark, folder), expected)


def test_rate_lookup_by_date_and_currency_pair(spark, folder, tables):
    row = tables["currency_conversion_f"][0]
    assert collect_tuples(rates.rates_on_date(spark, folder, *row[:3])) == [row]
    assert rates.rates_on_date(spark, folder, dt.date(1999, 1, 1), *row[1:3]).isEmpty()


def test_invoice_lookups_by_user(spark, folder, tables):
    lines = [line for line in parse_invoice_lines(tables) if line[1] is not None]
    user_id, user_lines = max(
        group_rows(lines, lambda line: line[1]).items(), key=lambda item: len(item[1])
    )
    user_lines.sort(
        key=lambda line: [(line[n] is None, line[n]) for n in (6, 0, 2, 4, 5, 7, 3)]
    )
    history = []
    for line_no, line in enumerate(user_lines[:10], 1):
        label = (
            "renew"
            if line[3] in [prior_line[3] for prior_line in user_lines[: line_no - 1]]
            else "new"
        )
        history.append((line_no, *line, None if None in line[:5] else label))
    assert_same_rows(billing.user_invoice_history(spark, folder, user_id), history)

    month = user_lines[0][6].timetuple()[:2]
    due_lines = [
        line for line in user_lines if line[6] and line[6].timetuple()[:2] == month
    ]
    assert_same_rows(
        billing.invoices_in_period(spark, folder, *month, user_id), due_lines
    )


def test_renewals_due(spark, folder, tables):
    active_products = {
        (name, *row[:2], day_first(row[6]))
        for name in ("domain", "hosting")
        for row in tables[f"stg_{name}"]
        if row[5] == "Active" and None not in (*row[:2], day_first(row[6]))
    }
    by_month = group_rows(
        sorted(active_products), lambda product: product[3].timetuple()[:2]
    )
    month = max(by_month, key=lambda month: len(by_month[month]))
    lines_by_key = group_rows(
        parse_invoice_lines(tables), lambda line: (line[3], line[1])
    )
    expected = []
    for product in by_month[month]:
        prior_lines = [
            line
            for line in lines_by_key[product[1:3]]
            if line[6] and line[6] < product[3]
        ]
        last_due_date = max((line[6] for line in prior_lines), default=None)
        expected.append(
            (
                *product,
                last_due_date,
                total(line[5] for line in prior_lines if line[6] == last_due_date),
            )
        )
    assert_same_rows(accounts.renewals_due(spark, folder, *month), expected)


def test_orphan_invoice_lines(spark, folder, tables):
    product_owners = {row[:2] for row in tables["stg_domain"] + tables["stg_hosting"]}
    expected = []
    for (user_id, product_id), lines in group_rows(
        parse_invoice_lines(tables), lambda r: (r[1], r[3])
    ).items():
        if (
            user_id is not None
            and product_id
            and (product_id, user_id) not in product_owners
        ):
            problem = (
                "other_user" if product_id in dict(product_owners) else "no_product"
            )
            due_dates = sorted(line[6] for line in lines if line[6]) or [None]
            billed_amount = total(line[5] for line in lines)
            expected.append(
                (
                    user_id,
                    product_id,
                    problem,
                    len(lines),
                    billed_amount,
                    due_dates[0],
                    due_dates[-1],
                )
            )
    assert_same_rows(accounts.orphan_invoice_lines(spark, folder), expected)


def count_keys(tables, table, columns):
    column_indexes = [
        INPUT_TABLES[f"stg_{table}"].columns.index(name) for name in columns.split(",")
    ]
    keys = (tuple(row[i] for i in column_indexes) for row in tables[f"stg_{table}"])
    return Counter(key for key in keys if None not in key)


def test_foreign_key_validation(spark, folder, tables):
    results = {
        row[0]: row[1:]
        for row in collect_tuples(profiles.foreign_key_trial(spark, folder))
    }
    assert len(results) == 23
    for relation, actual in results.items():
        sides = re.findall(r"(\w+)\((.+?)\)", relation)
        child, parent = (count_keys(tables, *side) for side in sides)
        orphan_counts = [count for key, count in child.items() if key not in parent]
        ambiguous_count = sum(count for key, count in child.items() if parent[key] > 1)
        is_parent_unique = len(parent) == parent.total()
        counts = child.total(), sum(orphan_counts), len(orphan_counts), ambiguous_count
        assert actual == (
            *counts,
            is_parent_unique,
            is_parent_unique and not orphan_counts,
        )


def test_candidate_key_search(spark, folder, tables):
    names = ["invoiceid", "userid", "relid", "type", "description"]
    expected = []
    for columns in (
        ",".join(subset) for size in range(1, 6) for subset in combinations(names, size)
    ):
        group_sizes = count_keys(tables, "invoice", columns).values()
        null_count = len(tables["stg_invoice"]) - sum(group_sizes)
        duplicate_count = sum(n for n in group_sizes if n > 1)
        expected.append(
            (columns, null_count, len(group_sizes), duplicate_count, max(group_sizes))
        )
    assert_same_rows(profiles.invoice_key_search(spark, folder), expected)

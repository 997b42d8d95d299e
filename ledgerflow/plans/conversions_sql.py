"""DuckDB SQL for the expected results of the jobs in `ledgerflow.plans.conversions`."""

from ledgerflow.plans.sql_fragments import (
    BASE_CURRENCY,
    RATES_AFTER_CHANGES,
    EVENTS,
    FORWARD_RATE,
    INVERSE_RATE,
    RATE_KEY,
    PAIR,
    reciprocal,
    times,
)

_REQUESTS = "(SELECT DISTINCT * FROM conversion_requests)"


def conversion_sql(
    rates: str = "currency_conversion_f", asked: str = _REQUESTS, extra: str = ""
) -> str:
    """Build a subquery that joins each request to its pair's rates and keeps the nearest by date."""
    return f"""(
    SELECT q.*, r.conversion_date AS rate_date, r.{FORWARD_RATE} AS rate,
        {times("q.amount", "r." + FORWARD_RATE)} AS converted_amount {extra}
    FROM {asked} q
    LEFT JOIN {rates} r ON r.source_currency_key = q.source_currency_key
        AND r.destination_currency_key = q.destination_currency_key
        AND q.conversion_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.request_id
        ORDER BY abs(r.conversion_date - q.conversion_date), r.conversion_date) = 1)"""


def _replace_request_columns(replacements: str) -> str:
    return f"(SELECT q.* REPLACE ({replacements}) FROM {_REQUESTS} q)"


AMOUNTS_CONVERT = (
    f"SELECT request_id, rate_date, rate, converted_amount FROM {conversion_sql()}"
)

AMOUNTS_CONVERT_IN_SQL = f"""
SELECT request_id, a.converted_amount, b.converted_amount AS converted_on_request_day
FROM {conversion_sql()} a
JOIN {conversion_sql(asked=_replace_request_columns("requested_at::DATE AS conversion_date"))} b USING (request_id)
"""

AMOUNTS_CONVERT_MIRRORED = f"""
WITH offered AS (
    SELECT {RATE_KEY}, {FORWARD_RATE}, false AS is_mirror FROM currency_conversion_f
    UNION ALL
    SELECT conversion_date, destination_currency_key, source_currency_key,
        {reciprocal(FORWARD_RATE)} AS back, true
    FROM currency_conversion_f WHERE {FORWARD_RATE} IS NULL OR back IS NOT NULL),
available AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY is_mirror) = 1)
SELECT request_id, rate_date, rate, is_mirror, converted_amount
FROM {conversion_sql("available", extra=", is_mirror")}
"""

_BASE_TO_SOURCE_REQUESTS = _replace_request_columns(
    f"{BASE_CURRENCY} AS source_currency_key, q.source_currency_key AS destination_currency_key"
)
_BASE_TO_DESTINATION_REQUESTS = _replace_request_columns(
    f"{BASE_CURRENCY} AS source_currency_key"
)

AMOUNTS_CONVERT_VIA_BASE = f"""
WITH positive AS (SELECT * FROM currency_conversion_f WHERE {FORWARD_RATE} > 0),
routes AS (
    SELECT request_id, d.amount, d.rate AS direct,
        CASE WHEN d.conversion_date IS NOT NULL THEN
            if(d.destination_currency_key = {BASE_CURRENCY}, 1, b.rate::DOUBLE)
            / if(d.source_currency_key = {BASE_CURRENCY}, 1, a.rate::DOUBLE) END AS detour
    FROM {conversion_sql("positive")} d
    JOIN {conversion_sql("positive", _BASE_TO_SOURCE_REQUESTS)} a USING (request_id)
    JOIN {conversion_sql("positive", _BASE_TO_DESTINATION_REQUESTS)} b USING (request_id))
SELECT request_id,
    CASE WHEN direct IS NOT NULL THEN 'direct' WHEN detour IS NOT NULL THEN 'via_base'
        ELSE 'none' END AS route,
    coalesce(direct::DOUBLE, detour) AS rate, amount * rate AS converted_amount
FROM routes
"""

AMOUNTS_CONVERT_AS_KNOWN = f"""
WITH seen AS (
    SELECT request_id, e.conversion_date AS rate_date, {FORWARD_RATE} AS rate, change_id
    FROM {_REQUESTS} q JOIN {EVENTS} e USING ({PAIR})
    WHERE q.conversion_date IS NOT NULL AND coalesce(changed_at <= requested_at, true)
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY request_id, e.conversion_date ORDER BY change_id DESC NULLS LAST) = 1)
SELECT request_id, rate_date, rate, change_id, {times("amount", "rate")} AS converted_amount
FROM {_REQUESTS} LEFT JOIN seen USING (request_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY abs(rate_date - conversion_date), rate_date) = 1
"""

CONVERSION_RESTATEMENT = f"""
SELECT request_id, a.rate_date AS rate_date_before, b.rate_date AS rate_date_after,
    a.converted_amount AS amount_before, b.converted_amount AS amount_after
FROM {conversion_sql()} a JOIN {conversion_sql(RATES_AFTER_CHANGES)} b USING (request_id)
WHERE amount_before IS DISTINCT FROM amount_after
"""


def _mean_rate_sql(period: str) -> str:
    return f"""(
    SELECT avg({FORWARD_RATE}) FROM currency_conversion_f r
    WHERE r.source_currency_key = t.source_currency_key
        AND r.destination_currency_key = t.destination_currency_key
        AND date_trunc('{period}', r.conversion_date) = date_trunc('{period}', t.month_start))"""


CONVERSION_TOTALS_BY_RATE_BASIS = f"""
WITH totals AS (
    SELECT {PAIR}, date_trunc('month', conversion_date)::DATE AS month_start,
        count(*) AS requests, sum(amount)::DECIMAL(27,2) AS total_amount,
        sum(converted_amount) AS at_nearest
    FROM {conversion_sql()}
    WHERE amount IS NOT NULL AND conversion_date IS NOT NULL
        AND source_currency_key IS NOT NULL AND destination_currency_key IS NOT NULL
    GROUP BY ALL)
SELECT *, total_amount * {_mean_rate_sql("month")} AS at_month_mean,
    total_amount * {_mean_rate_sql("year")} AS at_year_mean
FROM totals t
"""

CONVERSION_COVERAGE = f"""
SELECT {PAIR}, count(*) AS requests,
    count(*) FILTER (rate_date = conversion_date) AS same_day,
    count(*) FILTER (rate_date < conversion_date) AS from_past,
    count(*) FILTER (rate_date > conversion_date) AS from_future,
    count(*) FILTER (rate_date IS NULL) AS unmatched,
    count(rate_date) - count(rate) AS null_rate,
    max(abs(rate_date - conversion_date))::INT AS max_distance,
    avg(abs(rate_date - conversion_date)) AS mean_distance
FROM {conversion_sql()}
WHERE conversion_date IS NOT NULL
    AND source_currency_key IS NOT NULL AND destination_currency_key IS NOT NULL
GROUP BY ALL
"""

CONVERSION_AUDIT = f"""
SELECT {RATE_KEY}, {FORWARD_RATE}, {INVERSE_RATE},
    {times("100", FORWARD_RATE)} AS converted_amount, {times("100", FORWARD_RATE)} AS manual_check
FROM currency_conversion_f
"""

RATE_CALENDAR_FILL = f"""
WITH calendar AS (
    SELECT {PAIR},
        first_day + unnest(generate_series(0, last_day - first_day))::INT AS calendar_date
    FROM (SELECT {PAIR}, min(conversion_date) AS first_day, max(conversion_date) AS last_day
        FROM currency_conversion_f GROUP BY ALL))
SELECT {PAIR}, calendar_date, conversion_date AS rate_date, {FORWARD_RATE} AS rate,
    (conversion_date - calendar_date)::INT AS day_offset
FROM calendar JOIN currency_conversion_f USING ({PAIR})
QUALIFY row_number() OVER (
    PARTITION BY {PAIR}, calendar_date ORDER BY abs(day_offset), rate_date) = 1
"""

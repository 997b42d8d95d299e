"""DuckDB reference queries for `ledgerflow.plans.rate_audits`."""

from ledgerflow.plans.sql_fragments import (
    BASE_CURRENCY,
    FORWARD_RATE,
    INVERSE_RATE,
    RATE_KEY,
    PAIR,
    mean,
    to_unscaled,
)

_POSITIVE_RATES = f"(SELECT {RATE_KEY}, {FORWARD_RATE} AS rate FROM currency_conversion_f WHERE {FORWARD_RATE} > 0)"


def _mean_audit_sql(period: str, period_columns: str) -> str:
    unpivoted_sql = " UNION ALL ".join(
        f"""SELECT {PAIR}, year(conversion_date)::INT AS year, month(conversion_date)::INT AS month,
            '{direction}' AS direction, {direction}_{period}_avg AS stored_mean, {direction}_exchrate AS rate
        FROM currency_conversion_f"""
        for direction in ("source_destination", "destination_source")
    )
    group_keys = f"{PAIR}, {period_columns}, direction"
    return f"""
    WITH audited AS ({unpivoted_sql}),
    periods AS (SELECT {group_keys}, {mean("rate")} AS period_mean FROM audited GROUP BY {group_keys})
    SELECT {group_keys}, stored_mean, count(*) AS row_count, {mean("rate")} AS recomputed_mean,
        period_mean, stored_mean IS NOT DISTINCT FROM period_mean AS agrees
    FROM audited JOIN periods USING ({group_keys})
    GROUP BY {group_keys}, stored_mean, period_mean
    """


MONTHLY_MEAN_AUDIT = _mean_audit_sql("month", "year, month")

YEARLY_MEAN_AUDIT = _mean_audit_sql("year", "year")


def _mismatch_count_sql(rate: str, inverse: str) -> str:
    return f"""count(*) FILTER (CASE WHEN abs({rate}::DOUBLE * {inverse}::DOUBLE) > 10 THEN true
        ELSE abs({to_unscaled(rate)} * {to_unscaled(inverse)} - {10**24}) > {10**22} END)"""


REVERSE_RATE_AUDIT = f"""
SELECT r.source_currency_key, r.destination_currency_key, year(r.conversion_date)::INT AS year,
    count(*) AS row_count,
    count(*) FILTER (r.{INVERSE_RATE} IS NULL) AS without_inverse,
    count(*) FILTER (back.conversion_date IS NULL) AS without_reverse,
    {_mismatch_count_sql("r." + FORWARD_RATE, "r." + INVERSE_RATE)} AS inverse_mismatches,
    {_mismatch_count_sql("r." + FORWARD_RATE, "back." + FORWARD_RATE)} AS reverse_mismatches
FROM currency_conversion_f r
LEFT JOIN currency_conversion_f back ON back.conversion_date = r.conversion_date
    AND back.source_currency_key = r.destination_currency_key
    AND back.destination_currency_key = r.source_currency_key
GROUP BY 1, 2, 3
"""

CROSS_RATE_AUDIT = f"""
WITH legs AS (SELECT * FROM {_POSITIVE_RATES} WHERE source_currency_key = {BASE_CURRENCY})
SELECT r.conversion_date, r.source_currency_key, r.destination_currency_key,
    r.rate AS direct_rate, b.rate / a.rate AS implied_rate, r.rate / implied_rate AS ratio
FROM {_POSITIVE_RATES} r
JOIN legs a ON a.conversion_date = r.conversion_date
    AND a.destination_currency_key = r.source_currency_key
JOIN legs b ON b.conversion_date = r.conversion_date
    AND b.destination_currency_key = r.destination_currency_key
WHERE r.source_currency_key <> r.destination_currency_key
    AND {BASE_CURRENCY} NOT IN (r.source_currency_key, r.destination_currency_key)
"""

RATE_GAPS = f"""
WITH neighbours AS (
    SELECT {PAIR}, conversion_date AS last_before,
        lead(conversion_date) OVER (PARTITION BY {PAIR} ORDER BY conversion_date) AS first_after
    FROM currency_conversion_f WHERE {FORWARD_RATE} IS NOT NULL),
missing AS (SELECT *, unnest(range(1, first_after - last_before))::INT AS later FROM neighbours)
SELECT {PAIR}, last_before, first_after, count(*)::INT AS missing_days,
    (count(*) FILTER (isodow(last_before + later) <= 5))::INT AS missing_weekdays
FROM missing GROUP BY ALL HAVING missing_weekdays > 0
"""

RATE_SPIKES = f"""
WITH rated AS (
    SELECT {RATE_KEY}, {FORWARD_RATE} AS rate,
        median(CASE WHEN {FORWARD_RATE} > 0 THEN {FORWARD_RATE}::DECIMAL(24,13) END)
            OVER (PARTITION BY {PAIR}, date_trunc('month', conversion_date)) AS middle
    FROM currency_conversion_f)
SELECT {RATE_KEY}, rate, middle::DOUBLE AS month_median,
    CASE WHEN rate <= 0 THEN 'not_positive' WHEN rate > 1.25 * middle THEN 'high'
        WHEN rate < 0.8 * middle THEN 'low' END AS kind
FROM rated WHERE kind IS NOT NULL
"""

RATE_TREND_FIT = f"""
WITH points AS (
    SELECT *, conversion_date - make_date(year(conversion_date), 7, 1) AS x, ln(rate) AS y
    FROM {_POSITIVE_RATES})
SELECT {PAIR}, year(conversion_date)::INT AS year, count(*) AS quote_count,
    exp(regr_slope(y, x)) AS daily_factor,
    exp(regr_intercept(y, x) + regr_slope(y, x) * min(x)) AS start_rate,
    exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS end_rate
FROM points GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""

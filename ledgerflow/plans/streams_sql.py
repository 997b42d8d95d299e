"""DuckDB reference queries for the final tables of `ledgerflow.plans.streams`, without batching."""

from ledgerflow.plans.billing_sql import (
    ACTIVE_PRODUCTS,
    MONTH_START,
    PURCHASE_LABELS,
    REVENUE_TOTALS,
)
from ledgerflow.plans.conversions_sql import conversion_sql
from ledgerflow.plans.service_sql import INVALID_LOOKUP, build_submission_ctes
from ledgerflow.plans.sql_fragments import (
    RATES_AFTER_CHANGES,
    FORWARD_RATE,
    INVERSE_RATE,
    RATE_KEY,
    PAIR,
    QUOTE_ROWS,
    with_means,
)

_ALL_RATES = (
    "(SELECT * FROM currency_conversion_f UNION ALL BY NAME SELECT * FROM accepted)"
)

RATE_SUBMISSIONS_STREAM = (
    f"WITH {build_submission_ctes('submission_id')} {with_means(_ALL_RATES)}"
)

RATE_CHANGES_STREAM = with_means(RATES_AFTER_CHANGES, ", change_id")

EXTERNAL_QUOTES_STREAM = f"""
SELECT {PAIR}, conversion_date, {FORWARD_RATE}, {INVERSE_RATE}, quote_id,
    count(DISTINCT conversion_date) OVER (PARTITION BY {PAIR}) AS quoted_days
FROM {QUOTE_ROWS}
QUALIFY row_number() OVER (PARTITION BY {PAIR} ORDER BY conversion_date DESC, quote_id) = 1
"""

AMOUNTS_CONVERT_STREAM = f"""
SELECT requested_at::DATE AS request_day, {PAIR}, count(*) AS requests,
    count(*) - count(converted_amount) AS unconverted,
    (sum(amount) FILTER (converted_amount IS NOT NULL))::DECIMAL(27,2) AS total_amount,
    sum(converted_amount) AS total_converted
FROM {conversion_sql()} GROUP BY ALL
"""

RATE_SERVICE_STREAM = f"""
WITH {build_submission_ctes("received_at, submission_id")},
found AS (
    SELECT lookup_id, 'found' AS status, {FORWARD_RATE} AS rate, submission_id
    FROM lookup_requests q JOIN {_ALL_RATES} USING ({RATE_KEY})
    WHERE NOT ({INVALID_LOOKUP}) AND coalesce(received_at <= requested_at, true))
SELECT lookup_id, coalesce(status, if({INVALID_LOOKUP}, 'invalid', 'not_found')) AS status,
    rate, submission_id
FROM lookup_requests q LEFT JOIN found USING (lookup_id)
"""

FIRST_PURCHASES_STREAM = f"""
SELECT userid, relid, max(invoiceid) FILTER (purchase_order = 1) AS new_invoiceid,
    max(duedate) FILTER (purchase_order = 1) AS new_duedate,
    max(amount) FILTER (purchase_order = 1) AS new_amount,
    count(*) FILTER (purchase_order > 1) AS renew_lines,
    (sum(amount) FILTER (purchase_order > 1))::DECIMAL(27,2) AS renew_amount
FROM ({PURCHASE_LABELS}) WHERE userid IS NOT NULL AND relid IS NOT NULL GROUP BY ALL
"""

ACTIVE_REVENUE_STREAM = f"""
SELECT {MONTH_START}, product_type, {REVENUE_TOTALS}
FROM ({ACTIVE_PRODUCTS}) WHERE duedate IS NOT NULL GROUP BY ALL
"""

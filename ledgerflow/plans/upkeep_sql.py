"""DuckDB SQL for the results of `ledgerflow.plans.upkeep`, composed from each stage's SQL."""

from ledgerflow.plans.billing_sql import INVOICE_TABLE_BUILD, PRODUCT_TABLES_BUILD
from ledgerflow.plans.deliveries_sql import (
    INVOICE_CSV_LOAD,
    PRODUCT_RECORDS,
    RATE_CSV_LOAD,
)
from ledgerflow.plans.rates_sql import (
    RATE_CHANGES_MERGE,
    RATE_MEANS_REFRESH,
    RATE_TABLE_BUILD,
    RATES_BACKFILL_INVERSE,
)
from ledgerflow.plans.service_sql import RATE_SUBMISSIONS_INGEST
from ledgerflow.plans.sql_fragments import (
    FORWARD_RATE,
    RATE_KEY,
    PAIR,
    PURCHASE_ORDER,
    RATE_COLUMNS,
)

_INVOICE_LINE_COLUMNS = (
    "invoiceid, userid, type, relid, description, amount, duedate, invoice_label"
)


def _replace_rate_table(table_name: str, sql: str) -> str:
    return sql.replace("currency_conversion_f", table_name)


def _with_submissions(table_name: str) -> str:
    return f"""SELECT {RATE_COLUMNS} FROM {table_name} UNION ALL
        SELECT {RATE_COLUMNS} FROM ({_replace_rate_table(table_name, RATE_SUBMISSIONS_INGEST)})
        WHERE outcome = 'accepted'"""


RATE_STORE_UPKEEP = f"""
WITH after_build AS ({RATE_TABLE_BUILD}),
after_files AS (SELECT {RATE_COLUMNS} FROM after_build UNION ALL
    SELECT {RATE_COLUMNS} FROM ({RATE_CSV_LOAD}) ANTI JOIN after_build USING ({RATE_KEY})),
after_ingest AS ({_with_submissions("after_files")}),
after_merge AS ({_replace_rate_table("after_ingest", RATE_CHANGES_MERGE)}),
after_fill AS (SELECT {RATE_COLUMNS} FROM ({_replace_rate_table("after_merge", RATES_BACKFILL_INVERSE)}))
SELECT * FROM ({_replace_rate_table("after_fill", RATE_MEANS_REFRESH)})
"""

RATE_STORE_ANSWERS = f"""
WITH after_build AS ({RATE_TABLE_BUILD}),
after_ingest AS ({_with_submissions("after_build")}),
asked AS (
    SELECT *, conversion_date IS NULL OR source_currency_key IS NULL
        OR destination_currency_key IS NULL OR request_kind = 'lookup' AND 0 IN ({PAIR}) AS invalid
    FROM (SELECT 'lookup' AS request_kind, lookup_id AS request_id, NULL AS amount, {RATE_KEY}
        FROM lookup_requests
        UNION SELECT 'conversion', request_id, amount, {RATE_KEY} FROM conversion_requests))
SELECT request_kind, request_id,
    CASE WHEN invalid THEN 'invalid' WHEN r.conversion_date IS NULL THEN 'not_found'
        ELSE 'found' END AS status,
    r.conversion_date AS rate_date, {FORWARD_RATE} AS rate, exchgrates_source,
    (amount * {FORWARD_RATE})::DECIMAL(38, 14) AS converted_amount
FROM asked a LEFT JOIN after_ingest r ON NOT invalid
    AND a.source_currency_key = r.source_currency_key
    AND a.destination_currency_key = r.destination_currency_key
    AND (request_kind = 'conversion' OR a.conversion_date = r.conversion_date)
QUALIFY row_number() OVER (PARTITION BY request_kind, request_id
    ORDER BY abs(a.conversion_date - r.conversion_date), r.conversion_date) = 1
"""

BILLING_STORE_UPKEEP = f"""
WITH product_states AS (
    SELECT *, NULL AS file_id FROM ({PRODUCT_TABLES_BUILD}) UNION ALL BY NAME
    SELECT * RENAME (file_kind AS source_table) FROM ({PRODUCT_RECORDS})
    QUALIFY bool_and(id IS NOT NULL) OVER (PARTITION BY file_kind, file_id)),
latest_products AS (SELECT * FROM product_states QUALIFY row_number() OVER (
    PARTITION BY source_table, id, CASE WHEN source_table = 'hosting' THEN userid END
    ORDER BY file_id DESC NULLS LAST, record_no DESC) = 1),
billable AS (SELECT userid, id AS relid, source_table, type AS product_type FROM latest_products
    WHERE status = 'Active'
    QUALIFY row_number() OVER (PARTITION BY userid, id ORDER BY source_table) = 1),
all_lines AS (
    SELECT *, CASE WHEN invoiceid IS NULL OR relid IS NULL OR type IS NULL OR description IS NULL
            THEN NULL
        WHEN row_number() OVER (PARTITION BY userid, relid ORDER BY {PURCHASE_ORDER}) = 1 THEN 'new'
        ELSE 'renew' END AS purchase_type
    FROM (SELECT {_INVOICE_LINE_COLUMNS} FROM ({INVOICE_TABLE_BUILD})
        UNION ALL SELECT {_INVOICE_LINE_COLUMNS} FROM ({INVOICE_CSV_LOAD})))
SELECT date_trunc('month', duedate)::DATE AS month_start,
    coalesce(source_table, 'none') AS source_table, product_type, purchase_type,
    count(*) AS line_count, sum(amount)::DECIMAL(27, 2) AS total_revenue
FROM all_lines LEFT JOIN billable USING (userid, relid)
GROUP BY ALL
"""

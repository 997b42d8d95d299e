"""DuckDB SQL for the expected results of the jobs in `ledgerflow.plans.billing`."""

from ledgerflow.plans.sql_fragments import (
    BASE_CURRENCY,
    FORWARD_RATE,
    INVOICE_LINES,
    PURCHASE_ORDER,
    day_first,
    fits_widths,
    times,
)
from ledgerflow.schemas import DOMAIN, HOSTING, INVOICE, Table

MONTH_START = "date_trunc('month', duedate)::DATE AS month_start"
REVENUE_TOTALS = (
    "sum(amount)::DECIMAL(27,2) AS total_revenue, count(invoiceid) AS total_invoices"
)
_REVENUE_ORDER = "total_revenue DESC NULLS FIRST, product_type NULLS LAST"
_HAS_COMPLETE_KEY = """invoiceid IS NOT NULL AND userid IS NOT NULL AND relid IS NOT NULL
    AND type IS NOT NULL AND description IS NOT NULL"""


def _loaded_table_sql(table: Table) -> str:
    predicates = [f"{name} IS NOT NULL" for name in table.required] + [
        fits_widths(**table.widths)
    ]
    predicates += [
        f"(s.{c} IS NULL OR {day_first('s.' + c)} IS NOT NULL)"
        for c in table.date_columns
    ]
    if table.key:
        key_condition = " AND ".join(f"other.{name} = s.{name}" for name in table.key)
        predicates.append(
            f"(SELECT count(*) FROM stg_{table.name} other WHERE {key_condition}) = 1"
        )
    date_exprs = ", ".join(
        f"{day_first(name)} AS {name}" for name in table.date_columns
    )
    return f"(SELECT * REPLACE ({date_exprs}) FROM stg_{table.name} s WHERE {' AND '.join(predicates)})"


def _purchase_labels_sql(lines_sql: str) -> str:
    return f"""
    SELECT *,
        row_number() OVER (PARTITION BY userid, relid ORDER BY {PURCHASE_ORDER}) AS purchase_order,
        CASE WHEN {_HAS_COMPLETE_KEY} THEN if(purchase_order = 1, 'new', 'renew') END AS purchase_type
    FROM {lines_sql}"""


BILLING_REPORT_RUN = f"""
SELECT d.type AS product_type, {REVENUE_TOTALS}
FROM {_loaded_table_sql(INVOICE)} JOIN {_loaded_table_sql(DOMAIN)} d USING (userid)
WHERE status = 'Active' AND duedate = DATE '2019-10-01'
GROUP BY ALL ORDER BY {_REVENUE_ORDER} LIMIT 10
"""

INVOICE_TABLE_BUILD = f"SELECT * EXCLUDE (purchase_order) FROM ({_purchase_labels_sql(_loaded_table_sql(INVOICE))})"

PRODUCT_TABLES_BUILD = f"""
SELECT 'domain' AS source_table, id, userid, type, NULL::BIGINT AS packageid,
    registrationdate AS registered, domain, status, nextduedate
FROM {_loaded_table_sql(DOMAIN)}
UNION ALL
SELECT 'hosting', id, userid, NULL, packageid, regdate, domain, domainstatus, nextduedate
FROM {_loaded_table_sql(HOSTING)}
"""

PURCHASE_LABELS = _purchase_labels_sql(INVOICE_LINES)

PRODUCT_INVOICES_NEWEST_FIRST = f"""
SELECT userid, relid, row_number() OVER backwards AS recency, invoiceid, type, amount, duedate,
    if(purchase_order = 1, 'new', 'renew') AS purchase_type,
    lead(duedate) OVER backwards AS previous_duedate, lead(amount) OVER backwards AS previous_amount
FROM ({PURCHASE_LABELS}) WHERE userid IS NOT NULL AND relid IS NOT NULL
WINDOW backwards AS (PARTITION BY userid, relid ORDER BY purchase_order DESC)
"""

USER_INVOICE_HISTORY = f"""
SELECT (row_number() OVER (
        PARTITION BY userid ORDER BY {PURCHASE_ORDER}, relid NULLS LAST, purchase_order
    ))::INT AS history_no,
    * EXCLUDE (purchase_order)
FROM ({PURCHASE_LABELS}) WHERE userid IS NOT NULL QUALIFY history_no <= 10
"""

INVOICES_IN_PERIOD = (
    f"SELECT * FROM {INVOICE_LINES} WHERE year(duedate) = 2018 AND month(duedate) = 8"
)

AMBIGUOUS_INVOICE_LINES = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM {INVOICE_LINES} line
    WHERE {_HAS_COMPLETE_KEY})
SELECT invoiceid, userid, relid, type, description, count(*) AS line_count,
    count(*) FILTER (copy_no = 1) AS version_count,
    coalesce(sum(amount), 0)::DECIMAL(27,2) AS total_amount,
    coalesce(sum(amount) FILTER (copy_no > 1), 0)::DECIMAL(27,2) AS repeated_amount
FROM copies GROUP BY ALL HAVING count(*) > 1
"""

NEW_AND_RENEW_REVENUE = f"""
SELECT {MONTH_START}, type, purchase_type, count(*) AS line_count, count(DISTINCT userid) AS user_count,
    sum(amount)::DECIMAL(27,2) AS total_revenue
FROM ({PURCHASE_LABELS}) GROUP BY ALL
"""

RENEWAL_COHORTS = f"""
WITH billed AS (
    SELECT *, year(min(duedate) OVER (PARTITION BY userid, relid))::INT AS cohort_year
    FROM {INVOICE_LINES} WHERE duedate IS NOT NULL AND userid IS NOT NULL AND relid <> 0),
sizes AS (SELECT cohort_year, count(DISTINCT (userid, relid)) AS cohort_size FROM billed GROUP BY 1)
SELECT cohort_year, (year(duedate) - cohort_year)::INT AS years_since, cohort_size,
    count(DISTINCT (userid, relid)) AS billed_products, billed_products / cohort_size AS retention,
    sum(amount)::DECIMAL(27,2) AS total_revenue
FROM billed JOIN sizes USING (cohort_year) GROUP BY 1, 2, 3
"""

ACTIVE_PRODUCTS = f"""
SELECT invoiceid, userid, product_type, product_name, duedate, amount, 'domain' AS source_table
FROM {INVOICE_LINES}
JOIN (SELECT userid, type, domain FROM stg_domain WHERE status = 'Active')
    AS held(userid, product_type, product_name) USING (userid)
"""

REVENUE_BY_PRODUCT_TYPE = f"""
SELECT *, (row_number() OVER (PARTITION BY duedate ORDER BY {_REVENUE_ORDER}))::INT AS revenue_rank
FROM (SELECT duedate, product_type, {REVENUE_TOTALS} FROM ({ACTIVE_PRODUCTS}) GROUP BY ALL)
WHERE duedate IS NOT NULL QUALIFY revenue_rank <= 10
"""

REVENUE_BY_BILLED_PRODUCT = f"""
WITH due AS (SELECT *, row_number() OVER () AS line FROM {INVOICE_LINES} WHERE duedate = DATE '2019-10-01'),
active AS (
    SELECT userid, id AS relid, type AS product_type, 1 AS preference
    FROM stg_domain WHERE status = 'Active'
    UNION ALL SELECT userid, id, 'Hosting', 2 FROM stg_hosting WHERE domainstatus = 'Active')
SELECT product_type, {REVENUE_TOTALS}
FROM (SELECT * FROM due JOIN active USING (userid, relid)
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY preference, product_type NULLS LAST) = 1)
GROUP BY ALL
"""

REVENUE_OVERCOUNT_AUDIT = f"""
WITH counted AS (
    SELECT duedate, coalesce(amount, 0) AS billed,
        (SELECT count(*) FROM stg_domain d WHERE d.userid = i.userid AND status = 'Active') AS n
    FROM {INVOICE_LINES} i WHERE duedate IS NOT NULL)
SELECT {MONTH_START}, count(*) AS line_count, sum(billed)::DECIMAL(27,2) AS billed_amount,
    sum(billed * n)::DECIMAL(27,2) AS reported_amount,
    sum(if(n = 0, billed, 0))::DECIMAL(27,2) AS omitted_amount,
    sum(if(n = 0, 0, billed * (n - 1)))::DECIMAL(27,2) AS overcounted_amount
FROM counted GROUP BY ALL
"""

REVENUE_IN_OTHER_CURRENCIES = f"""
WITH billed AS (SELECT * FROM {INVOICE_LINES} WHERE duedate IS NOT NULL AND amount IS NOT NULL),
nearest AS (
    SELECT duedate, destination_currency_key, {FORWARD_RATE} AS rate
    FROM (SELECT DISTINCT duedate, {BASE_CURRENCY} AS source_currency_key FROM billed)
    JOIN currency_conversion_f USING (source_currency_key)
    QUALIFY row_number() OVER (PARTITION BY duedate, destination_currency_key
        ORDER BY abs(conversion_date - duedate), conversion_date) = 1)
SELECT {MONTH_START}, destination_currency_key, count(*) AS line_count,
    sum(amount)::DECIMAL(27,2) AS billed_amount, count(*) - count(rate) AS unconverted_lines,
    sum({times("amount", "rate")}) AS converted_amount
FROM billed JOIN nearest USING (duedate) GROUP BY ALL
"""

TOP_INVOICED_USERS = f"""
SELECT userid, count(*) AS line_count,
    (row_number() OVER (ORDER BY count(*) DESC, userid))::INT AS user_rank
FROM {INVOICE_LINES} WHERE strftime(duedate, '%Y-%m') = '2018-08' AND userid IS NOT NULL
GROUP BY userid QUALIFY user_rank <= 10
"""

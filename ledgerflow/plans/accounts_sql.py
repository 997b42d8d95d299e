"""Reference DuckDB SQL for the reports in `ledgerflow.plans.accounts`."""

from ledgerflow.plans.sql_fragments import DOMAINS, HOSTINGS, INVOICE_LINES

_NORMALIZED_DOMAIN_NAME = "nullif(lower(trim(domain, ' ')), '')"
_PRODUCTS = f"""(
    SELECT 'domain' AS source_table, id, userid, domain, status, nextduedate FROM {DOMAINS}
    UNION ALL SELECT 'hosting', id, userid, domain, domainstatus, nextduedate FROM {HOSTINGS})"""
_PREFIXED_DOMAINS = rf"""(
    SELECT COLUMNS(*) AS "domain_\0" FROM (
        SELECT id, userid, type, domain AS name, registrationdate, status, nextduedate
        FROM {DOMAINS}))"""
_LINE_SUMMARY = """sum(amount)::DECIMAL(27,2) AS total_amount,
    min(duedate) AS first_duedate, max(duedate) AS last_duedate"""

DOMAINS_WITH_HOSTING = rf"""
SELECT * EXCLUDE (hosting_userid) FROM {_PREFIXED_DOMAINS}
JOIN (SELECT COLUMNS(*) AS "hosting_\0" FROM {HOSTINGS}) ON hosting_userid = domain_userid
"""

DOMAINS_WITH_INVOICES = rf"""
SELECT * EXCLUDE (userid) FROM {_PREFIXED_DOMAINS}
JOIN (
    SELECT userid, invoiceid AS invoice_id,
        COLUMNS(* EXCLUDE (userid, invoiceid, invoice_label)) AS "invoice_\0", invoice_label
    FROM {INVOICE_LINES}) ON userid = domain_userid
"""

HOSTING_DOMAIN_NAME_MATCH = f"""
WITH owned AS (
    SELECT {_NORMALIZED_DOMAIN_NAME} AS domain_name, list(DISTINCT userid) AS owners
    FROM stg_domain WHERE userid IS NOT NULL GROUP BY 1)
SELECT id AS hosting_id, userid, domain_name, coalesce(len(owners), 0) AS owner_count,
    CASE WHEN domain_name IS NULL THEN 'no_name' WHEN list_contains(owners, userid) THEN 'own'
        WHEN owner_count > 0 THEN 'other_user' ELSE 'unregistered' END AS match_kind
FROM (SELECT *, {_NORMALIZED_DOMAIN_NAME} AS domain_name FROM stg_hosting) LEFT JOIN owned USING (domain_name)
"""

ORPHAN_INVOICE_LINES = f"""
SELECT userid, relid,
    if(relid IN (SELECT id FROM {_PRODUCTS}), 'other_user', 'no_product') AS problem,
    count(*) AS line_count, {_LINE_SUMMARY}
FROM {INVOICE_LINES} i ANTI JOIN {_PRODUCTS} p ON p.userid = i.userid AND p.id = i.relid
WHERE userid IS NOT NULL AND relid <> 0
GROUP BY 1, 2
"""

RENEWALS_DUE = f"""
SELECT p.*, duedate AS last_duedate, sum(amount)::DECIMAL(27,2) AS last_amount
FROM (
    SELECT DISTINCT source_table, id, userid, nextduedate FROM {_PRODUCTS}
    WHERE status = 'Active' AND strftime(nextduedate, '%Y-%m') = '2022-01'
        AND id IS NOT NULL AND userid IS NOT NULL) p
LEFT JOIN {INVOICE_LINES} i ON i.userid = p.userid AND relid = id AND duedate < nextduedate
GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (
    PARTITION BY source_table, id, p.userid, nextduedate ORDER BY duedate DESC) = 1
"""

USER_ACCOUNT_SUMMARY = f"""
WITH held AS (
    SELECT userid,
        count(DISTINCT id) FILTER (source_table = 'domain') AS domain_count,
        count(DISTINCT id) FILTER (source_table = 'domain' AND status = 'Active') AS active_domains,
        count(DISTINCT id) FILTER (source_table = 'hosting') AS hosting_count,
        count(DISTINCT id) FILTER (source_table = 'hosting' AND status = 'Active')
            AS active_hostings
    FROM {_PRODUCTS} GROUP BY 1),
billed AS (
    SELECT userid, count(*) AS line_count, count(DISTINCT invoiceid) AS invoice_count,
        {_LINE_SUMMARY}
    FROM {INVOICE_LINES} GROUP BY 1)
SELECT userid, coalesce(COLUMNS('_count$|^active_'), 0), total_amount, first_duedate, last_duedate
FROM held FULL JOIN billed USING (userid) WHERE userid IS NOT NULL
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT userid, {_NORMALIZED_DOMAIN_NAME} AS name FROM {_PRODUCTS} WHERE userid IS NOT NULL),
links AS (
    SELECT DISTINCT a.userid AS here, b.userid AS there FROM holders a JOIN holders b USING (name)),
reached(userid, here) AS (
    SELECT DISTINCT userid, userid FROM holders
    UNION SELECT userid, there FROM reached JOIN links USING (here))
SELECT userid, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""

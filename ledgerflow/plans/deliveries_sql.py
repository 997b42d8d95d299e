"""DuckDB SQL for the expected results of the jobs in `ledgerflow.plans.deliveries`."""

from ledgerflow.plans.sql_fragments import (
    DOMAINS,
    RATE_KEY,
    KNOWN_CURRENCIES,
    INVOICE_LINES,
    NUMBER_PATTERN,
    RATE_COLUMNS,
    day_first,
    fits_widths,
    parse_iso_date,
)
from ledgerflow.schemas import DOMAIN, HOSTING, INVOICE, RATES, Table

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _cast_field_sql(raw_expr: str, sql_type: str, table: Table) -> str:
    if sql_type == "date":
        return (
            day_first(raw_expr)
            if table.day_first
            else parse_iso_date(f"trim({raw_expr}, ' ')")
        )
    if sql_type == "string":
        return raw_expr
    pattern = r" *[+-]?\d+ *" if sql_type == "bigint" else NUMBER_PATTERN
    return f"if(regexp_full_match({raw_expr}, '{pattern}'), TRY_CAST({raw_expr} AS {sql_type}), NULL)"


def _parsed_records_sql(kind: str, table: Table) -> str:
    """Build a subquery that parses a file kind's records into typed columns and a ``readable`` flag."""
    field_exprs = {
        column.name: (
            f"texts[{n}]",
            _cast_field_sql(f"texts[{n}]", column.dataType.simpleString(), table),
        )
        for n, column in enumerate(table.schema, start=1)
    }
    select_list = ", ".join(
        f"{cast_expr} AS {name}" for name, (_, cast_expr) in field_exprs.items()
    )
    all_fields_parsed = " AND ".join(
        f"({raw_expr} IS NULL OR {name} IS NOT NULL)"
        for name, (raw_expr, _) in field_exprs.items()
    )
    return f"""(
    SELECT file_id, record_no, {select_list},
        regexp_full_match(record_text || ',', '({_CSV_FIELD_PATTERN}){{{len(field_exprs)}}}') AND {all_fields_parsed}
            AS readable
    FROM (
        SELECT *, [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS texts
        FROM csv_records WHERE file_kind = '{kind}' AND record_no <> 1))"""


def _accepted_records_sql(
    kind: str, table: Table, predicate: str = "userid IS NOT NULL"
) -> str:
    return f"""(
    SELECT * FROM {_parsed_records_sql(kind, table)}
    QUALIFY bool_and((readable AND {fits_widths(**table.widths)} AND {predicate}) IS TRUE)
        OVER (PARTITION BY file_id))"""


_RECORD_READABILITY = " UNION ALL ".join(
    f"SELECT file_id, record_no, readable FROM {_parsed_records_sql(kind, table)}"
    for kind, table in (
        ("rates", RATES),
        *[(t.name, t) for t in (DOMAIN, HOSTING, INVOICE)],
    )
)

CSV_DELIVERY_CHECK = f"""
SELECT file_id, file_kind, count(*) FILTER (record_no <> 1) AS data_records,
    count(*) FILTER (record_no <> 1 AND readable IS NOT TRUE) AS bad_records,
    min(record_no) FILTER (record_no <> 1 AND readable IS NOT TRUE) AS first_bad_record_no
FROM csv_records LEFT JOIN ({_RECORD_READABILITY}) USING (file_id, record_no)
GROUP BY ALL
"""

RATE_CSV_LOAD = f"""
WITH good AS {_accepted_records_sql("rates", RATES, "conversion_date IS NOT NULL AND " + KNOWN_CURRENCIES)}
SELECT {RATE_COLUMNS}, file_id FROM good
WHERE file_id NOT IN (SELECT file_id FROM good GROUP BY file_id, {RATE_KEY} HAVING count(*) > 1)
QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY file_id) = 1
"""

INVOICE_CSV_LOAD = f"SELECT * EXCLUDE (record_no, readable) FROM {_accepted_records_sql('invoice', INVOICE)}"

PRODUCT_RECORDS = f"""
SELECT 'domain' AS file_kind, file_id, id, userid, type, NULL::BIGINT AS packageid,
    registrationdate AS registered, domain, status, nextduedate, record_no
FROM {_accepted_records_sql("domain", DOMAIN)}
UNION ALL
SELECT 'hosting', file_id, id, userid, NULL, packageid, regdate, domain, domainstatus, nextduedate,
    record_no
FROM {_accepted_records_sql("hosting", HOSTING)}
"""

PRODUCT_CSV_LOAD = f"SELECT * EXCLUDE (record_no) FROM ({PRODUCT_RECORDS})"

DOMAIN_DELIVERY_UPSERT = f"""
SELECT id, userid, type, registrationdate, domain, status, nextduedate, file_id
FROM (
    SELECT * FROM {DOMAINS}
    QUALIFY count(id) OVER (PARTITION BY id) = 1 AND userid IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM {_accepted_records_sql("domain", DOMAIN, "id IS NOT NULL AND userid IS NOT NULL")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC NULLS LAST, record_no DESC) = 1
"""

_FIRST_PURCHASE_ORDER = "ORDER BY duedate NULLS LAST, invoiceid NULLS LAST, added"

INVOICE_DELIVERY_MERGE = f"""
SELECT userid, relid,
    count(*) FILTER (NOT added) AS stored_lines, count(*) FILTER (added) AS added_lines,
    first(duedate {_FIRST_PURCHASE_ORDER}) AS first_duedate, first(invoiceid {_FIRST_PURCHASE_ORDER}) AS first_invoiceid,
    CASE WHEN stored_lines = 0 THEN 'new_product' WHEN first(added {_FIRST_PURCHASE_ORDER}) THEN 'backdated'
        ELSE 'renewed' END AS effect
FROM (SELECT *, false AS added FROM {INVOICE_LINES}
    UNION ALL BY NAME SELECT *, true AS added FROM {_accepted_records_sql("invoice", INVOICE)})
WHERE userid IS NOT NULL AND relid IS NOT NULL
GROUP BY 1, 2 HAVING added_lines > 0
"""

"""DuckDB reference queries for `ledgerflow.plans.service`.

DuckDB parses fractional JSON numbers as doubles, so results match only up to 15 significant digits.
"""

from ledgerflow.plans.sql_fragments import (
    FORWARD_RATE,
    INVERSE_RATE,
    RATE_KEY,
    KNOWN_CURRENCIES,
    NUMBER_PATTERN,
    NUMERIC_RATE_COLUMNS,
    RATE_COLUMNS,
    fits_widths,
    parse_iso_date,
    reciprocal,
)

INVALID_LOOKUP = """q.conversion_date IS NULL
    OR coalesce(q.source_currency_key, 0) = 0 OR coalesce(q.destination_currency_key, 0) = 0"""

_VALIDATION_CTES = f"""
objects AS MATERIALIZED (
    SELECT * FROM rate_submissions WHERE CASE WHEN json_valid(body)
        THEN json_type(body) = 'OBJECT' END),
sent AS (
    SELECT submission_id, member.key AS field_name, member.type AS kind,
        member.value ->> '$' AS content
    FROM objects, json_each(body) member
    QUALIFY row_number() OVER (PARTITION BY submission_id, member.key ORDER BY member.id DESC) = 1),
fields AS (
    SELECT *, CASE WHEN regexp_full_match(content, '{NUMBER_PATTERN}') THEN content END AS number
    FROM (SELECT submission_id, unnest(string_split('{RATE_COLUMNS}', ', ')) AS field_name
        FROM objects)
    LEFT JOIN sent USING (submission_id, field_name)),
errors AS (
    SELECT submission_id, field_name, CASE
        WHEN kind IS NULL THEN if(contains('{RATE_KEY}', field_name), 'missing', NULL)
        WHEN kind = 'NULL' THEN
            if(contains('{RATE_KEY}, {INVERSE_RATE}, exchgrates_source', field_name), 'null', NULL)
        WHEN CASE
            WHEN field_name = 'conversion_date' THEN {parse_iso_date("content")} IS NOT NULL
            WHEN field_name = 'exchgrates_source' THEN kind = 'VARCHAR' AND {fits_widths(content=255)}
            WHEN field_name LIKE '%key' THEN
                TRY_CAST(number AS BIGINT) = TRY_CAST(number AS DECIMAL(38,18))
            ELSE TRY_CAST(number AS DECIMAL(20,12)) IS NOT NULL END IS NOT TRUE THEN 'bad_value'
        END AS problem
    FROM fields WHERE problem IS NOT NULL
    UNION ALL
    SELECT submission_id, 'body', 'malformed'
    FROM rate_submissions ANTI JOIN objects USING (submission_id))
"""


def _submitted_field_sql(field_name: str, sql_type: str) -> str:
    return f"TRY_CAST(max(content) FILTER (field_name = '{field_name}') AS {sql_type})"


def build_submission_ctes(arrival_order: str) -> str:
    """Build the submission validation CTEs, including ``valid`` and ``accepted``."""
    return f"""{_VALIDATION_CTES},
    valid AS (
        SELECT submission_id, received_at, {_submitted_field_sql("conversion_date", "DATE")} AS conversion_date,
            {_submitted_field_sql("source_currency_key", "BIGINT")} AS source_currency_key,
            {_submitted_field_sql("destination_currency_key", "BIGINT")} AS destination_currency_key,
            {", ".join(_submitted_field_sql(name, "DECIMAL(20,12)") + " AS " + name for name in NUMERIC_RATE_COLUMNS)},
            coalesce({_submitted_field_sql("exchgrates_source", "VARCHAR")}, 'EXTERNAL_API') AS exchgrates_source
        FROM fields JOIN objects USING (submission_id) ANTI JOIN errors USING (submission_id)
        GROUP BY 1, 2),
    accepted AS (
        SELECT * REPLACE (coalesce({reciprocal(FORWARD_RATE)}, {INVERSE_RATE}) AS {INVERSE_RATE})
        FROM valid ANTI JOIN currency_conversion_f USING ({RATE_KEY})
        WHERE {KNOWN_CURRENCIES}
        QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY {arrival_order}) = 1)"""


SUBMISSION_ERRORS = f"WITH {_VALIDATION_CTES} SELECT * FROM errors"

RATE_SUBMISSIONS_INGEST = f"""
WITH {build_submission_ctes("submission_id")}
SELECT submission_id, CASE
    WHEN conversion_date IS NOT NULL THEN 'accepted'
    WHEN submission_id IN (SELECT submission_id FROM errors) THEN 'invalid'
    WHEN submission_id IN (SELECT submission_id FROM valid WHERE {KNOWN_CURRENCIES})
        THEN 'duplicate'
    ELSE 'unknown_currency' END AS outcome, {RATE_COLUMNS}
FROM rate_submissions LEFT JOIN accepted USING (submission_id)
"""

RATE_LOOKUPS_ANSWER = f"""
SELECT lookup_id,
    CASE WHEN invalid THEN 'invalid' WHEN r.conversion_date IS NULL THEN 'not_found'
        ELSE 'found' END AS status,
    {", ".join(f"if(invalid, NULL, {name}::DOUBLE) AS {name}" for name in NUMERIC_RATE_COLUMNS)},
    if(invalid, NULL, exchgrates_source) AS exchgrates_source
FROM (SELECT *, {INVALID_LOOKUP} AS invalid FROM lookup_requests q)
LEFT JOIN currency_conversion_f r USING ({RATE_KEY})
"""

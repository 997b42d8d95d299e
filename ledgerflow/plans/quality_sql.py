"""DuckDB reference queries for `ledgerflow.plans.quality`."""

from ledgerflow.plans.sql_fragments import RATE_KEY, day_first

STAGED_DATES_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS date_text,
        {day_first(column)} AS parsed_date, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in {
        "stg_domain": ("registrationdate", "nextduedate"),
        "stg_hosting": ("regdate", "nextduedate"),
        "stg_invoice": ("duedate",),
    }.items()
    for column in columns
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key_expr} AS key_value,
        count(*) AS row_count, count(DISTINCT whole_row) AS version_count
    FROM {table} whole_row WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for table, key_expr in {
        "stg_domain": "id::VARCHAR",
        "stg_hosting": "id || '|' || userid",
        "external_quotes": RATE_KEY.replace(",", " || '|' ||"),
        "currency_d": "currency_code",
    }.items()
)

ORPHAN_CURRENCY_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id, {RATE_KEY}
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT currency_key FROM currency_d)"""
    for table, row_id in {
        "currency_conversion_f": "NULL::BIGINT",
        "external_quotes": "quote_id",
        "rate_changes": "change_id",
    }.items()
    for column in ("source_currency_key", "destination_currency_key")
)

NULL_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id,
        {user_id} AS userid
    FROM {table} WHERE {column} IS NULL"""
    for table, row_id, user_id, required_columns in (
        ("stg_domain", "id", "userid", "id, userid"),
        ("stg_hosting", "id", "userid", "id, userid"),
        ("stg_invoice", "invoiceid", "userid", "userid"),
        ("external_quotes", "quote_id", "NULL", RATE_KEY),
    )
    for column in required_columns.split(", ")
)

LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id}::VARCHAR AS row_id,
        {column} AS text_value, length(rtrim({column}, ' '))::INT AS text_length,
        {max_length} AS max_length
    FROM {table} WHERE text_length > {max_length}"""
    for table, row_id, max_lengths in (
        ("stg_domain", "id", {"type": 25, "domain": 250, "status": 20}),
        ("stg_hosting", "id", {"domain": 250, "domainstatus": 50}),
        (
            "stg_invoice",
            "invoiceid",
            {"type": 50, "description": 500, "invoice_label": 50},
        ),
        ("currency_d", "currency_key", {"currency_code": 3, "currency_name": 200}),
        ("currency_d", "currency_key", {"currency_symbol": 4}),
        ("currency_conversion_f", "conversion_date", {"exchgrates_source": 255}),
    )
    for column, max_length in max_lengths.items()
)

"""DuckDB reference queries for `ledgerflow.plans.rates`."""

from ledgerflow.plans.sql_fragments import (
    RATES_AFTER_CHANGES,
    EVENTS,
    FORWARD_RATE,
    INVERSE_RATE,
    RATE_KEY,
    KNOWN_CURRENCIES,
    MEAN_COLUMNS,
    PAIR,
    QUOTE_ROWS,
    VALUE_COLUMNS,
    fits_widths,
    mean,
    reciprocal,
    with_means,
)


def _mirror_rates_sql(rates_table: str) -> str:
    return f"""(
    SELECT r.* REPLACE (
        r.destination_currency_key AS source_currency_key,
        r.source_currency_key AS destination_currency_key,
        {reciprocal("r." + FORWARD_RATE)} AS {FORWARD_RATE}, {reciprocal("r." + INVERSE_RATE)} AS {INVERSE_RATE})
    FROM {rates_table} r
    WHERE (r.{FORWARD_RATE} IS NULL OR {reciprocal("r." + FORWARD_RATE)} IS NOT NULL)
        AND (r.{INVERSE_RATE} IS NULL OR {reciprocal("r." + INVERSE_RATE)} IS NOT NULL))"""


RATE_TABLE_BUILD = f"""
WITH feed AS (
    SELECT {RATE_KEY}, {VALUE_COLUMNS} FROM currency_conversion_f
    WHERE {KNOWN_CURRENCIES} AND {fits_widths(exchgrates_source=255)}),
candidates AS (
    SELECT *, NULL AS quote_id, 1 AS origin FROM feed
    UNION ALL SELECT *, NULL, 2 FROM {_mirror_rates_sql("feed")}
    UNION ALL SELECT *, 3 FROM {QUOTE_ROWS}),
chosen AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY origin, quote_id) = 1)
{with_means("chosen")}
"""

RATE_MEANS_REFRESH = with_means("currency_conversion_f")

RATE_MEAN_UPDATE_ONE = f"""
SELECT * REPLACE ({mean(FORWARD_RATE, "OVER pair_year")} AS source_destination_year_avg)
FROM currency_conversion_f
WINDOW pair_year AS (PARTITION BY {PAIR}, year(conversion_date))
"""

RATE_CHANGES_MERGE = with_means(RATES_AFTER_CHANGES)

RATES_KEYED_UPDATE = f"""
WITH corrections AS (
    SELECT * FROM rate_changes WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY change_id DESC) = 1)
SELECT r.* REPLACE (c.{FORWARD_RATE} AS {FORWARD_RATE}, c.{INVERSE_RATE} AS {INVERSE_RATE},
    c.exchgrates_source AS exchgrates_source), c.change_id
FROM currency_conversion_f r JOIN corrections c USING ({RATE_KEY})
UNION ALL
SELECT *, NULL FROM currency_conversion_f ANTI JOIN corrections USING ({RATE_KEY})
"""

RATE_VERSION_HISTORY = f"""
WITH ended AS (
    SELECT *, lead(changed_at) OVER log AS valid_to, lead(op) OVER log AS ended_by FROM {EVENTS}
    WINDOW log AS (PARTITION BY {RATE_KEY} ORDER BY change_id NULLS FIRST))
SELECT {RATE_KEY},
    (row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY change_id NULLS FIRST))::INT AS version,
    {VALUE_COLUMNS}, changed_at AS valid_from, valid_to, ended_by
FROM ended WHERE op <> 'delete'
"""

EXTERNAL_QUOTES_APPEND = f"""
SELECT {RATE_KEY}, {FORWARD_RATE}, {INVERSE_RATE}, {", ".join(f"NULL::DECIMAL(20,12) AS {column}" for column in MEAN_COLUMNS)},
    exchgrates_source, quote_id
FROM {QUOTE_ROWS} q
WHERE quote_id NOT IN (SELECT quote_id FROM {QUOTE_ROWS} JOIN currency_conversion_f USING ({RATE_KEY}))
QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY quote_id) = 1
"""

RATES_MIRROR = f"""
SELECT *, false AS is_mirror FROM currency_conversion_f
UNION ALL
SELECT *, true FROM {_mirror_rates_sql("currency_conversion_f")}
ANTI JOIN currency_conversion_f USING ({RATE_KEY})
"""

RATES_BACKFILL_INVERSE = f"""
SELECT * REPLACE (coalesce({INVERSE_RATE}, {reciprocal(FORWARD_RATE)}) AS {INVERSE_RATE}),
    r.{INVERSE_RATE} IS NULL AND {reciprocal(FORWARD_RATE)} IS NOT NULL AS backfilled
FROM currency_conversion_f r
"""

RATES_BY_SOURCE = (
    "SELECT * FROM currency_conversion_f WHERE exchgrates_source = 'EXTERNAL_APP'"
)

RATES_IN_PERIOD = """
SELECT * FROM currency_conversion_f
WHERE year(conversion_date) = 2019 AND month(conversion_date) = 12
"""

RATES_ON_DATE = (
    "SELECT * FROM currency_conversion_f WHERE conversion_date = DATE '2019-12-02'"
)

RATES_PREVIEW = f"SELECT * FROM currency_conversion_f ORDER BY {RATE_KEY} LIMIT 100"

RATES_WITH_CURRENCIES = """
SELECT r.*, s.currency_code AS source_code, s.currency_name AS source_name,
    s.currency_symbol AS source_symbol, d.currency_code AS destination_code,
    d.currency_name AS destination_name, d.currency_symbol AS destination_symbol
FROM currency_conversion_f r
LEFT JOIN currency_d s ON s.currency_key = source_currency_key
LEFT JOIN currency_d d ON d.currency_key = destination_currency_key
"""


def _rate_list_sql(match_key: str, other_key: str) -> str:
    rate_struct = (
        f"struct_pack(other_currency_key := {other_key}, rate := {FORWARD_RATE})"
    )
    return f"coalesce(list({rate_struct} ORDER BY {other_key}) FILTER ({match_key} = currency_key), [])"


RATES_BY_CURRENCY = f"""
SELECT currency_key, conversion_date, currency_code,
    {_rate_list_sql("source_currency_key", "destination_currency_key")} AS outgoing,
    {_rate_list_sql("destination_currency_key", "source_currency_key")} AS incoming
FROM currency_d LEFT JOIN currency_conversion_f ON currency_key IN ({PAIR})
GROUP BY 1, 2, 3
"""

CURRENCY_TABLE_BUILD = """
SELECT *,
    CASE WHEN length(rtrim(currency_code, ' ')) > 3 OR length(rtrim(currency_name, ' ')) > 200
            OR length(rtrim(currency_symbol, ' ')) > 4 THEN 'too_long'
        WHEN count(*) OVER (PARTITION BY currency_code) > 1 THEN 'duplicate_code'
        ELSE 'loaded' END AS outcome,
    (SELECT count(*) FROM currency_conversion_f
        WHERE currency_key IN (source_currency_key, destination_currency_key)) AS dependent_rates
FROM currency_d
"""

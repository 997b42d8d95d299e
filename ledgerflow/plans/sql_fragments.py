"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference queries are deliberately naive, using full joins and ranking, so that they verify the
Spark plans independently. Each input table must be registered as a view of the same name.
"""

PAIR = "source_currency_key, destination_currency_key"
RATE_KEY = f"conversion_date, {PAIR}"
FORWARD_RATE = "source_destination_exchrate"
INVERSE_RATE = "destination_source_exchrate"
MEAN_COLUMNS = (
    "source_destination_month_avg",
    "destination_source_month_avg",
    "source_destination_year_avg",
    "destination_source_year_avg",
)
NUMERIC_RATE_COLUMNS = (FORWARD_RATE, INVERSE_RATE, *MEAN_COLUMNS)
VALUE_COLUMNS = f"{FORWARD_RATE}, {INVERSE_RATE}, exchgrates_source"
RATE_COLUMNS = f"{RATE_KEY}, {', '.join(NUMERIC_RATE_COLUMNS)}, exchgrates_source"
BASE_CURRENCY = "(SELECT min(currency_key) FROM currency_d)"
KNOWN_CURRENCIES = """(source_currency_key IN (SELECT currency_key FROM currency_d)
    AND destination_currency_key IN (SELECT currency_key FROM currency_d))"""
NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def day_first(column: str) -> str:
    """Return SQL that parses a day-first date string, yielding null if it is invalid."""
    pattern = r" *\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)? *"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '%/0000%'
        THEN try_strptime(split_part(trim({column}), ' ', 1), '%d/%m/%Y')::DATE END"""


def parse_iso_date(column: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d')
        AND {column} NOT LIKE '0000%' THEN TRY_CAST({column} AS DATE) END"""


def fits_widths(**widths: int) -> str:
    """Return a SQL predicate that checks that no column exceeds its maximum length."""
    return " AND ".join(
        f"coalesce(length(rtrim({column}, ' ')), 0) <= {width}"
        for column, width in widths.items()
    )


def to_unscaled(value: str, scale: int = 12) -> str:
    """Return SQL for a decimal's unscaled integer value, since DuckDB divides decimals as doubles."""
    return f"replace(({value})::DECIMAL(38,{scale})::VARCHAR, '.', '')::HUGEINT"


def _rate_from_ratio(numerator: str, denominator: str) -> str:
    rounded_half_up = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    scaled_rate = f"(sign({numerator}) * sign({denominator}) * ({rounded_half_up}))::DECIMAL(26,0) * 0.000000000001"
    return f"TRY_CAST({scaled_rate} AS DECIMAL(20,12))"


def reciprocal(rate: str) -> str:
    """Return SQL for 1 / rate to 12 decimal places, yielding null for zero or on overflow."""
    return _rate_from_ratio(f"{10**24}::HUGEINT", f"nullif({to_unscaled(rate)}, 0)")


def mean(rate: str, over_clause: str = "") -> str:
    """Return SQL for the mean to 12 decimal places, as an aggregate or window expression."""
    return _rate_from_ratio(
        f"sum({to_unscaled(rate)}) {over_clause}",
        f"nullif(count({rate}) {over_clause}, 0)",
    )


def times(amount: str, rate: str) -> str:
    """Return SQL for the exact product of an amount and a rate."""
    return f"(({amount})::DECIMAL(26,2) * {rate})"


def with_means(rates_table: str, extra_columns: str = "") -> str:
    """Return a query that selects a rate table with its four mean columns recomputed."""
    mean_exprs = ", ".join(
        mean(
            f"{direction}_exchrate",
            f"OVER (PARTITION BY {PAIR}, date_trunc('{period}', conversion_date))",
        )
        + f" AS {direction}_{period}_avg"
        for period in ("month", "year")
        for direction in ("source_destination", "destination_source")
    )
    return f"SELECT {RATE_KEY}, {FORWARD_RATE}, {INVERSE_RATE}, {mean_exprs}, exchgrates_source {extra_columns} FROM {rates_table}"


CHANGES = (
    "(SELECT DISTINCT * FROM rate_changes WHERE op IN ('insert', 'update', 'delete'))"
)
EVENTS = f"""(
    SELECT {RATE_KEY}, {VALUE_COLUMNS}, 'insert' AS op FROM currency_conversion_f
    UNION ALL BY NAME SELECT * FROM {CHANGES})"""
RATES_AFTER_CHANGES = f"""(
    SELECT * FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete')"""
QUOTE_ROWS = f"""(
    WITH usable AS (
        SELECT *, {reciprocal("rate")} AS back FROM external_quotes
        WHERE conversion_date IS NOT NULL AND back IS NOT NULL AND {KNOWN_CURRENCIES}
            AND source_currency_key <> destination_currency_key)
    SELECT {RATE_KEY}, rate AS {FORWARD_RATE}, back AS {INVERSE_RATE},
        'EXTERNAL_APP' AS exchgrates_source, quote_id
    FROM usable
    UNION ALL
    SELECT conversion_date, destination_currency_key, source_currency_key, back, rate,
        'EXTERNAL_APP', quote_id
    FROM usable)"""


def _parsed_dates_sql(table: str, *columns: str) -> str:
    date_exprs = ", ".join(f"{day_first(name)} AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({date_exprs}) FROM {table})"


INVOICE_LINES = _parsed_dates_sql("stg_invoice", "duedate")
DOMAINS = _parsed_dates_sql("stg_domain", "registrationdate", "nextduedate")
HOSTINGS = _parsed_dates_sql("stg_hosting", "regdate", "nextduedate")
PURCHASE_ORDER = """duedate NULLS LAST, invoiceid NULLS LAST, type NULLS LAST,
    description NULLS LAST, amount NULLS LAST, invoice_label NULLS LAST"""

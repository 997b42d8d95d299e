"""Explicit schemas and constraints for all tables; schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# An amount times a rate fits CONVERTED_AMOUNT_TYPE exactly: precision 17 + 20 + 1, scale 2 + 12.
RATE_TYPE = DecimalType(20, 12)
MONEY_TYPE = DecimalType(17, 2)
TOTAL_TYPE = DecimalType(27, 2)
CONVERTED_AMOUNT_TYPE = DecimalType(38, 14)

# Column names of the rate table.
DATE = "conversion_date"
SOURCE = "source_currency_key"
DESTINATION = "destination_currency_key"
FORWARD_RATE = "source_destination_exchrate"
INVERSE_RATE = "destination_source_exchrate"
MEAN_COLUMNS = [
    "source_destination_month_avg",
    "destination_source_month_avg",
    "source_destination_year_avg",
    "destination_source_year_avg",
]
PROVENANCE_TAG = "exchgrates_source"

PAIR = [SOURCE, DESTINATION]
RATE_KEY = [DATE, SOURCE, DESTINATION]
NUMERIC_RATE_COLUMNS = [FORWARD_RATE, INVERSE_RATE, *MEAN_COLUMNS]

_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_RATE_KEY_TYPES = {DATE: _DAY, SOURCE: _ID, DESTINATION: _ID}


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Attributes:
        name: File name, without extension, in an input folder or a table store.
        schema: The columns, in CSV field order.
        key: Primary key columns; empty if the table has no key.
        required: Columns that must not be null.
        widths: Maximum length in characters per string column, ignoring trailing spaces.
        day_first: Whether input dates are formatted as D/M/YYYY rather than YYYY-MM-DD.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    day_first: bool = False

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return self.schema.fieldNames()

    @property
    def date_columns(self) -> list[str]:
        """The names of the date columns."""
        return [column.name for column in self.schema if column.dataType == _DAY]

    def as_extract(self) -> "Table":
        """Return the staging version of this table, with date columns typed as strings."""
        column_types = {column.name: column.dataType for column in self.schema}
        schema = build_schema(**column_types | dict.fromkeys(self.date_columns, _TEXT))
        return replace(self, name=f"stg_{self.name}", schema=schema)


CURRENCIES = Table(
    "currency_d",
    build_schema(
        currency_key=_ID,
        currency_code=_TEXT,
        currency_name=_TEXT,
        currency_symbol=_TEXT,
    ),
    key=("currency_key",),
    required=("currency_key", "currency_code"),
    widths={"currency_code": 3, "currency_name": 200, "currency_symbol": 4},
)
RATES = Table(
    "currency_conversion_f",
    build_schema(
        **_RATE_KEY_TYPES,
        **dict.fromkeys(NUMERIC_RATE_COLUMNS, RATE_TYPE),
        **{PROVENANCE_TAG: _TEXT},
    ),
    key=tuple(RATE_KEY),
    required=tuple(RATE_KEY),
    widths={PROVENANCE_TAG: 255},
)
QUOTES = Table(
    "external_quotes",
    build_schema(quote_id=_ID, received_at=_TIME, **_RATE_KEY_TYPES, rate=RATE_TYPE),
    key=tuple(RATE_KEY),
    required=tuple(RATE_KEY),
)
SUBMISSIONS = Table(
    "rate_submissions", build_schema(submission_id=_ID, received_at=_TIME, body=_TEXT)
)
CHANGES = Table(
    "rate_changes",
    build_schema(
        change_id=_ID,
        changed_at=_TIME,
        op=_TEXT,
        **_RATE_KEY_TYPES,
        **{FORWARD_RATE: RATE_TYPE, INVERSE_RATE: RATE_TYPE, PROVENANCE_TAG: _TEXT},
    ),
)
REQUESTS = Table(
    "conversion_requests",
    build_schema(
        request_id=_ID, requested_at=_TIME, amount=MONEY_TYPE, **_RATE_KEY_TYPES
    ),
)
LOOKUPS = Table(
    "lookup_requests",
    build_schema(lookup_id=_ID, requested_at=_TIME, **_RATE_KEY_TYPES),
)

DOMAIN = Table(
    "domain",
    build_schema(
        id=_ID,
        userid=_ID,
        type=_TEXT,
        registrationdate=_DAY,
        domain=_TEXT,
        status=_TEXT,
        nextduedate=_DAY,
    ),
    key=("id",),
    required=("id", "userid"),
    widths={"type": 25, "domain": 250, "status": 20},
    day_first=True,
)
HOSTING = Table(
    "hosting",
    build_schema(
        id=_ID,
        userid=_ID,
        packageid=_ID,
        regdate=_DAY,
        domain=_TEXT,
        domainstatus=_TEXT,
        nextduedate=_DAY,
    ),
    key=("id", "userid"),
    required=("id", "userid"),
    widths={"domain": 250, "domainstatus": 50},
    day_first=True,
)
INVOICE = Table(
    "invoice",
    build_schema(
        invoiceid=_ID,
        userid=_ID,
        type=_TEXT,
        relid=_ID,
        description=_TEXT,
        amount=MONEY_TYPE,
        duedate=_DAY,
        invoice_label=_TEXT,
    ),
    required=("userid",),
    widths={"type": 50, "description": 500, "invoice_label": 50},
    day_first=True,
)
DOMAIN_EXTRACT = DOMAIN.as_extract()
HOSTING_EXTRACT = HOSTING.as_extract()
INVOICE_EXTRACT = INVOICE.as_extract()
EXTRACTS = (DOMAIN_EXTRACT, HOSTING_EXTRACT, INVOICE_EXTRACT)

CSV_RECORDS = Table(
    "csv_records",
    build_schema(file_id=_ID, file_kind=_TEXT, record_no=_ID, record_text=_TEXT),
)

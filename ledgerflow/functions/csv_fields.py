"""Column expressions for splitting a CSV record into fields.

``from_csv`` silently repairs stray quotes and cannot distinguish a quoted empty field from a
missing one. Rejecting malformed records requires detecting both, so fields are parsed by regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    prefixed_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(
        line.contains('"'), prefixed_line.rlike(_ENDS_IN_QUOTES_PATTERN)
    ).otherwise(starts_in_quotes)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def is_well_formed(record: Column, fields: Column) -> Column:
    """Check whether the fields from `split_raw_fields` cover the entire record."""
    return F.array_join(fields, ",") == record


def unquote_field(raw_field: Column) -> Column:
    """Unquote and unescape a raw field, returning null for an unquoted empty field."""
    content = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    return F.when(
        raw_field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(raw_field != "", raw_field)

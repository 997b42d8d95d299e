"""String length checks and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a domain name with an alphabetic TLD, such as "my-shop.example", in free text.
DOMAIN_NAME_PATTERN = (
    r"(?<![^ (])(?=[^ .]++\.)(?:[\p{L}\p{M}\d-]++\.(?=[\p{L}\d]))++\p{L}{2,}+"
)


def text_length(text: Column | str) -> Column:
    """Return the length used for column width checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def exceeds_length(text: Column | str, max_length: int) -> Column:
    """Check whether `text_length` exceeds the limit. A cheap byte-length check short-circuits most rows."""
    return (F.octet_length(text) > max_length) & (text_length(text) > max_length)


def plain_name(text: Column | str) -> Column:
    """Trim and lowercase a name; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))

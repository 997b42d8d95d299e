"""Helpers for sorting in ascending order with nulls last (Spark defaults to nulls first)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy``."""
    return [F.asc_nulls_last(name) for name in columns]


def sort_key(columns: Sequence[str]) -> Column:
    """Build an ascending, nulls-last struct sort key for ``min``, ``max``, ``min_by`` and ``max_by``.

    Each column is available as a struct field under its original name.
    """
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)

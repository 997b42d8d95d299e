"""Helpers for adding columns, casting types and aligning schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.dates import day_first_date


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    the same string three times. A single-row generator acts as an optimization barrier. Filters
    on the other columns are still pushed down to the scan.
    """
    computed = F.struct(
        *[value.alias(f"_once_{name}") for name, value in columns.items()]
    )
    names = [*df.columns, *[name for name in columns if name not in df.columns]]
    return df.select("*", F.inline(F.array(computed))).select(
        *[
            F.col(f"_once_{name}").alias(name) if name in columns else name
            for name in names
        ]
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse day-first string columns as dates; unparseable values become null."""
    return compute_once(df, {name: day_first_date(F.col(name)) for name in columns})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling missing columns with nulls."""
    existing = set(df.columns)
    exprs = {
        name: F.col(name) if name in existing else F.lit(None) for name in schema.names
    }
    return df.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in schema])


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

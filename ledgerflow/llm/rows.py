"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it; also works inside lambdas."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of that name."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    field_names = df.schema[temp_column].dataType.names
    return df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Join ``lookup`` (unique on ``key``) and add its ``value`` as a column, salting hot keys."""
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    joined = lookup_join(packed, lookup.select("key", "value"), ["key"])
    return joined.select("row.*", F.col("value").alias(output_column))


def get_consistent_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one ``id`` and ``label`` row per document whose valid (0 or 1) labels all agree."""
    return (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("given")
        )
        .filter(F.col("id").isNotNull() & F.col("given").isin(0, 1))
        .groupBy("id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )

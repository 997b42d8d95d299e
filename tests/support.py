"""Helpers for writing input tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.operators.skew import HOT_KEY_ROWS_SETTING

# Force the large-table code paths: disable auto-broadcast joins and lower the hot-key threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "6",
}

INPUT_TABLES = {
    table.name: table
    for table in (
        schemas.CURRENCIES,
        schemas.RATES,
        schemas.QUOTES,
        schemas.SUBMISSIONS,
        schemas.CHANGES,
        schemas.REQUESTS,
        schemas.LOOKUPS,
        schemas.CSV_RECORDS,
        *schemas.EXTRACTS,
    )
}


def to_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(directory, tables):
    """Write each named list of tuples as a Parquet input table and return the directory."""
    Path(directory).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_TABLES[name].schema),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def run_sql(input_dir, sql):
    """Run a DuckDB query with the Parquet tables in `input_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, using a relative tolerance for floats only."""

    def sort_rows(rows):
        rows = rows if isinstance(rows, list) else collect_tuples(rows)
        return sorted(
            rows, key=lambda row: [_rank(v) for v in row if not isinstance(v, float)]
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _rank(value):
    return (
        value is None,
        repr(value) if isinstance(value, list | dict | None) else value,
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def assert_matches_sql(df, input_dir, sql):
    """Assert that column names, non-nested types and rows match the result of a SQL query."""
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert actual.column_names == expected.column_names, expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def lose_shuffle_output(spark):
    """Simulate executor loss by unregistering every other map output so those tasks rerun."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for index, status in list(enumerate(shuffle._2().mapStatuses()))[::2]:
            if status is not None:
                shuffle._2().removeMapOutput(index, status.location())
    tracker.incrementEpoch()

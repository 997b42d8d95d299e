"""Readers that load input tables with their declared schemas from folders and table stores."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.columns import conform_to_schema, parse_dates, union_by_name
from ledgerflow.operators.joins import lookup_join
from ledgerflow.schemas import CSV_RECORDS, Table
from ledgerflow.session import materialise
from ledgerflow.sources.csv import data_records, parse_records, read_csv_records
from ledgerflow.sources.files import HadoopFileSystem
from ledgerflow.sources.store import TableStore

# One or more input folders or stores. Each table is read from the first one that contains it.
Folders = str | Sequence[str]

_DELIVERY_PATH = r".*/deliveries/(?:([^/]+)/)?(.+)"
_DELIVERY_NAME = r"\A(\d+)\.csv(?:\.gz|\.bz2)?\z"


def normalise_folders(folders: Folders) -> list[str]:
    """Return the input folders as a list, in order of precedence."""
    return (
        [str(f) for f in folders]
        if isinstance(folders, list | tuple)
        else [str(folders)]
    )


def with_store_fallback(folders: Folders, store: TableStore) -> list[str]:
    """Return the input folders with the job's output store appended as a fallback."""
    return [*normalise_folders(folders), store.root]


def get_table_path(folder: str, table: Table) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{folder}/{table.name}.parquet"


def _find(
    spark: SparkSession,
    folders: Folders,
    table: Table,
    *fallback_names: str,
    stored_as: str = "",
) -> str | TableStore:
    """Return the first match for a table: its Parquet path, a fallback path, or a store with it."""
    for folder in normalise_folders(folders):
        fs = HadoopFileSystem(spark, folder)
        for path in (
            get_table_path(folder, table),
            *[f"{folder}/{name}" for name in fallback_names],
        ):
            if fs.exists(path):
                return path
        if stored_as and (store := TableStore(spark, folder)).has(stored_as):
            return store
    raise FileNotFoundError(
        f"There is no table {table.name} in {', '.join(normalise_folders(folders))}."
    )


def read_table(spark: SparkSession, folders: Folders, table: Table) -> DataFrame:
    """Read a raw input table. In a store, a billing table is read in place of its extract."""
    name = table.name.removeprefix("stg_")
    source = _find(spark, folders, table, stored_as=name)
    if isinstance(source, str):
        return spark.read.schema(table.schema).parquet(source)
    stored_df = source.read(name)
    cols_to_format = [
        c
        for c, dtype in stored_df.dtypes
        if dtype == "date" and c not in table.date_columns
    ]
    formatted_df = stored_df.withColumns(
        {c: F.date_format(c, "d/M/yyyy") for c in cols_to_format}
    )
    return conform_to_schema(formatted_df, table.schema)


def read_billing_table(
    spark: SparkSession, folders: Folders, table: Table, due_year: int | None = None
) -> DataFrame:
    """Read a stored billing table, or all rows of its extract with unparseable dates as null.

    Args:
        due_year: Keep only invoice lines due in this year; other years are skipped before parsing.
    """
    extract = table.as_extract()
    source = _find(spark, folders, extract, stored_as=table.name)
    if isinstance(source, str):
        df = spark.read.schema(extract.schema).parquet(source)
        if due_year is not None:
            df = df.filter(F.col("duedate").contains(f"/{due_year:04d}"))
        df = parse_dates(df, table.date_columns)
    else:
        df = source.read(
            table.name, None if due_year is None else [due_year], table.schema
        )
    return df if due_year is None else df.filter(F.year("duedate") == due_year)


def read_stream(
    spark: SparkSession, folders: Folders, table: Table, batch_bytes: int
) -> DataFrame:
    """Stream a table's existing and newly arriving files in place, oldest first.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    # By default, Spark silently skips files more than a week older than the newest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "100000d"}
    # The file source only accepts a single file, as well as a folder, if the path is a glob.
    glob_pattern = _find(spark, folders, table).removesuffix(".parquet") + "{.parquet}"
    return (
        spark.readStream.schema(table.schema).options(**options).parquet(glob_pattern)
    )


def run_report_per_table(
    spark: SparkSession,
    folders: Folders,
    tables: Sequence[Table],
    report_fn: Callable[[DataFrame, Table], DataFrame],
) -> DataFrame:
    """Run a report on each table and union the results with a leading ``table_name`` column."""
    reports = {
        table.name: report_fn(read_table(spark, folders, table), table)
        for table in tables
    }
    return union_by_name(
        [
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in reports.items()
        ]
    )


def read_parquet_or_csv(
    spark: SparkSession, folders: Folders, table: Table, optional: bool = False
) -> DataFrame:
    """Read a table from Parquet, falling back to a CSV file with a header.

    An extract's CSV file may be named with or without ``stg_``. CSV rows include their position,
    raw text and a ``reason`` if parsing failed, which load validation preserves. They are
    materialised so that parsing runs only once. An ``optional`` table is empty if neither exists.
    """
    csv_names = f"{table.name}.csv", f"{table.name.removeprefix('stg_')}.csv"
    try:
        path = _find(spark, folders, table, *csv_names)
    except FileNotFoundError:
        if not optional:
            raise
        return conform_to_schema(spark.range(0).drop("id"), table.schema)
    if path.endswith(".parquet"):
        return spark.read.schema(table.schema).parquet(path)
    return materialise(
        parse_records(data_records(read_csv_records(spark, [path])), table)
    )


def read_deliveries(spark: SparkSession, folders: Folders) -> DataFrame:
    """Read delivered CSV files as the columns of `CSV_RECORDS`, ``file_name`` and ``file_fault``.

    Files are read from ``deliveries/<kind>/<number>.csv``, numbered in delivery order, falling back
    to records already landed in the ``csv_records`` table. A file with an invalid name, or with a
    duplicate number within its kind, has a null ``file_id`` and the reason in ``file_fault``.
    """
    paths = [f"{folder}/deliveries" for folder in normalise_folders(folders)]
    path = next(
        (path for path in paths if HadoopFileSystem(spark, path).exists(path)), None
    )
    if path is None:
        null_file_cols = dict.fromkeys(
            ["file_name", "file_fault"], F.lit(None).cast("string")
        )
        return read_table(spark, folders, CSV_RECORDS).withColumns(null_file_cols)

    records = materialise(read_csv_records(spark, [path]))
    kind, name = (
        F.regexp_extract("file_path", _DELIVERY_PATH, group) for group in (1, 2)
    )
    file_number = F.regexp_extract(name, _DELIVERY_NAME, 1).try_cast("bigint")
    is_duplicate = F.count("*").over(Window.partitionBy(kind, file_number)) > 1
    file_error = F.when(file_number.isNull(), "bad_file_name").when(
        is_duplicate, "repeated_file_number"
    )
    file_metadata = materialise(
        records.filter("record_no = 1")
        .select("file_path")
        .withColumns({"file_kind": kind, "file_name": name, "file_fault": file_error})
        .withColumn("file_id", F.when(F.isnull("file_fault"), file_number))
    )
    joined_df = lookup_join(records, file_metadata, ["file_path"], "inner")
    return joined_df.select(*CSV_RECORDS.columns, "file_name", "file_fault")

"""Strict CSV ingestion: each record is parsed or flagged as invalid, with its file and position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from ledgerflow.functions.csv_fields import (
    ends_in_quotes,
    unquote_field,
    is_well_formed,
    split_raw_fields,
)
from ledgerflow.functions.dates import day_first_date, iso_date
from ledgerflow.functions.numbers import parse_decimal, parse_integer
from ledgerflow.operators.columns import compute_once
from ledgerflow.operators.integrity import first_violation
from ledgerflow.operators.sizes import ensure_parallelism
from ledgerflow.schemas import Table
from ledgerflow.session import materialise

_SPLIT_KEY = ["file_path", "split"]


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files or folders (recursively) as ``file_path``, ``record_no`` and ``record_text``.

    A record is numbered by the line on which it starts, and line 1 is the header. Quoted fields
    may contain any number of line breaks and, unlike with Spark's ``multiLine`` option, large files
    are still read in parallel. A quote only opens a quoted field at the start of that field. If it
    is never closed, its line becomes one malformed record and each later line a separate record.
    """
    lines = materialise(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.array(*[ends_in_quotes(F.col("value"), s) for s in (False, True)]).alias(
                "ends_open"
            ),
            "value",
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    text = F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "")
    return (
        _assign_record_numbers(lines)
        .groupBy("file_path", "record_no")
        .agg(text.alias("record_text"))
    )


def _select_by_quote_state(array_col: str, starts_open: Column) -> Column:
    """Return element 0 of the array when starting outside quotes, and element 1 when inside."""
    return F.get(array_col, starts_open.cast("int"))


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Derive ``starts_open`` from the ``ends_open`` of preceding rows, for both initial states.

    Each row (a line or a split) preserves the quote state, toggles it, or resets it to a fixed
    value. The current state is therefore the last reset value, inverted once per subsequent toggle.
    """
    from_closed = F.col("ends_open")[0]
    from_open = F.col("ends_open")[1]
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggled = F.col("swapped")
    last_reset = F.last(
        F.when(from_closed == from_open, from_closed != toggled), ignorenulls=True
    )
    states = [
        F.coalesce("last_set", F.lit(initial)) != toggled for initial in (False, True)
    ]
    return (
        df.withColumn(
            "swapped",
            F.count_if(from_closed & ~from_open).over(preceding_rows) % 2 == 1,
        )
        .withColumn("last_set", last_reset.over(preceding_rows))
        .select(*df.columns, F.array(*states).alias("starts_open"))
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``line_no`` and the ``record_no`` of the record that it belongs to.

    Each split is evaluated for both possible initial quote states. One summary row per split
    then determines which state applies.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    # The header is never validated, so an unclosed quote in it must not consume subsequent lines.
    is_header = (F.col("split") == 0) & (F.col("line") == 1)
    ends_open = F.when(is_header, F.lit([False, False])).otherwise(F.col("ends_open"))
    lines = lines.withColumn("line", F.row_number().over(split_window))
    lines = _propagate_quote_state(
        lines.withColumn("ends_open", ends_open), split_window
    )

    line_no = F.col("lines_before") + F.col("line")
    starts_record = ~_select_by_quote_state("starts_open", F.col("split_starts_open"))
    record_no = F.coalesce(
        F.max(F.when(starts_record, line_no)).over(split_window), "open_record"
    )
    resolved_record_no = F.coalesce(F.nullif("record_no", "unclosed_record"), "line_no")
    return (
        lines.join(_summarise_splits(lines), _SPLIT_KEY)
        .withColumns({"line_no": line_no, "record_no": record_no})
        .withColumn("record_no", resolved_record_no)
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    start_states = [F.col("starts_open")[i] for i in (0, 1)]
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.array(
            *[
                F.max_by(_select_by_quote_state("ends_open", s), "line")
                for s in start_states
            ]
        ).alias("ends_open"),
        F.array(*[F.max(F.when(~s, F.col("line"))) for s in start_states]).alias(
            "last_start"
        ),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_splits = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_open = F.col("starts_open")[0]
    last_start = F.col("lines_before") + _select_by_quote_state(
        "last_start", starts_open
    )
    has_unclosed_quote = F.last(_select_by_quote_state("ends_open", starts_open)).over(
        all_splits
    )
    return (
        _propagate_quote_state(splits, file_window)
        .withColumn(
            "lines_before", F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
        )
        .select(
            *_SPLIT_KEY,
            "lines_before",
            starts_open.alias("split_starts_open"),
            F.max(last_start).over(preceding_splits).alias("open_record"),
            F.when(has_unclosed_quote, F.max(last_start).over(all_splits)).alias(
                "unclosed_record"
            ),
        )
    )


def data_records(records: DataFrame) -> DataFrame:
    """Drop the header of every file."""
    return records.filter(F.col("record_no") != 1)


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse ``record_text`` into the table's columns, mapping fields by position.

    Adds those columns and ``reason``: ``malformed``, ``field_count`` or ``unreadable:<column>``,
    or null for a valid record. Constraints are not checked here.
    """
    record = F.col("record_text")
    fields = F.col("_fields")
    text_cols = {name: F.col(f"_text_{name}") for name in table.columns}
    fields_df = compute_once(
        ensure_parallelism(records), {"_fields": split_raw_fields(record)}
    ).withColumns(
        {
            f"_text_{name}": unquote_field(F.get(fields, i))
            for i, name in enumerate(table.columns)
        }
    )
    typed_df = compute_once(
        fields_df,
        {
            f.name: _cast_field(text_cols[f.name], f.dataType, table.day_first)
            for f in table.schema
        },
    )
    violations = {
        "malformed": ~is_well_formed(record, fields),
        "field_count": F.size(fields) != len(table.columns),
        **{
            f"unreadable:{name}": text.isNotNull() & F.isnull(name)
            for name, text in text_cols.items()
        },
    }
    return typed_df.select(
        *records.columns, *table.columns, first_violation(violations).alias("reason")
    )


def _cast_field(text: Column, data_type: DataType, day_first: bool) -> Column:
    if isinstance(data_type, LongType):
        return parse_integer(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, DateType):
        return day_first_date(text) if day_first else iso_date(F.trim(text))
    return text

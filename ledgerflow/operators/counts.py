"""Exact value counts for high-cardinality, skewed data.

With a plain ``groupBy``, each task holds every distinct value of its file split in memory.
Shuffling first would instead send all rows of a hot key to one task. This module pre-aggregates
identical rows in small blocks, then shuffles them into a partition count based on the input size.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sizes import get_memory_bound_partition_count
from ledgerflow.operators.skew import is_small_input

BLOCK_BYTES = 16 * 2**20


def partial_counts(
    df: DataFrame, by: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Pre-aggregate identical rows into a partial ``count``, ready for grouping on ``by``.

    A row may still appear several times, so callers must sum its counts. Pre-aggregation is
    skipped for small inputs and for inputs with nested columns, which Arrow cannot group by.
    """
    if is_small_input(df) or any("<" in dtype for _, dtype in df.dtypes):
        return df.withColumn("count", F.lit(1).cast("bigint"))
    columns = df.columns

    # Nested functions are serialised with the task, so executors do not need this package.
    def count_block(block: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(block).group_by(columns, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select([*columns, "count_all"])
        return counts.rename_columns([*columns, "count"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, buffered_bytes = [], 0
        for batch in batches:
            block.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from count_block(block)
                block, buffered_bytes = [], 0
        if block:
            yield from count_block(block)

    counts_df = df.mapInArrow(
        count_partition, df.schema.toNullable().add("count", "long")
    )
    return counts_df.repartition(get_memory_bound_partition_count(df), *by)

"""Size estimates from Spark's plan statistics. They trigger no jobs and only affect plan choice."""

import re

from pyspark.sql import DataFrame

_MIN_REPARTITION_BYTES = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to ``df``; very large if Spark has no statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size shown by ``explain("cost")`` fits the auto-broadcast threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) <= _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few file splits for the cores before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimate_input_bytes(df)
        < cores * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(cores)


def get_partition_count(df: DataFrame) -> int:
    """Return a partition count for expensive work: one per input split, at least one per core.

    Adaptive query execution sizes partitions for cheap work, and would leave most cores idle.
    """
    spark = df.sparkSession
    if (size := estimate_input_bytes(df)) >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_splits = size // _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes") + 1
    return max(num_splits, spark.sparkContext.defaultParallelism)


def get_memory_bound_partition_count(df: DataFrame) -> int:
    """Return a partition count for work that holds rows in memory: one per few megabytes of input.

    The count scales with the input size, so data per task stays bounded under any session config.
    """
    size = estimate_input_bytes(df)
    return max(
        get_partition_count(df), size // _MIN_SPLIT_BYTES if size < _UNKNOWN_SIZE else 0
    )


def _get_conf_bytes(df: DataFrame, name: str) -> int:
    setting = df.sparkSession.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)

"""Hot key detection and salting for skewed data.

Hot keys are detected by sampling the key columns. The sample only affects how rows are distributed
across tasks: every row contributes to the result whether or not its key was detected as hot.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.sizes import estimate_input_bytes

HOT_KEY_ROWS_SETTING = "spark.ledgerflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_BYTES_PER_ROW = 32
# Salt buckets are hash-partitioned, so the load is balanced only if each task gets several.
_PIECES_PER_TASK = 4
_SALT = "_salt"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is spread across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the maximum useful number of salt buckets: enough to fill all shuffle partitions."""
    return _PIECES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the inputs to ``df`` are known to be small enough for a single task."""
    return estimate_input_bytes(df) <= hot_key_rows(df.sparkSession) * _BYTES_PER_ROW


def repartition_by_salt(df: DataFrame, salted_keys: Sequence[str]) -> DataFrame:
    """Repartition by salted key into a fixed number of partitions.

    This stops adaptive query execution from coalescing salt buckets that compress well.
    """
    return df.repartition(get_max_salt_buckets(df.sparkSession), *salted_keys)


class HotKeys:
    """The hot values of a set of key columns, each with its number of salt buckets.

    Detection runs lazily on first use. If there are no hot keys, the object is falsy and `salt`
    and `replicate` are no-ops.
    """

    def __init__(self, keys: Sequence[str], find: Callable[[], DataFrame | None]):
        self._keys = keys
        self._find = find

    @cached_property
    def _values(self) -> DataFrame | None:
        return self._find()

    def __bool__(self) -> bool:
        return self._values is not None

    @property
    def salt_columns(self) -> list[str]:
        """The extra join columns that `salt` and `replicate` add."""
        return [_SALT] if self else []

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of its salt buckets.

        Hashing the partition ID spreads identical rows across buckets and, unlike a random salt,
        is deterministic when a task is retried.
        """
        if not self:
            return df
        hashable_columns = [
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        ]
        bucket = F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), "_pieces")
        return self._join(df, "left").select(
            *df.columns, F.coalesce(bucket, F.lit(0)).alias(_SALT)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key to all of its salt buckets."""
        if not self:
            return df
        buckets = F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)
        return self._join(df, "left").select(
            *df.columns, F.explode(buckets).alias(_SALT)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows, using null-safe key matching."""
        return self._join(df, "left_semi"), self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        key_conditions = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys
        ]
        return df.join(F.broadcast(self._values), key_conditions, how)


NO_HOT_KEYS = HotKeys((), lambda: None)


def find_hot_keys(df: DataFrame, keys: Sequence[str], at_scan: bool = False) -> HotKeys:
    """Detect keys with more than `hot_key_rows` rows by sampling; small inputs are skipped.

    Args:
        at_scan: Sample by file path and row index, for rows from a single Parquet table. Spark
            applies this filter before computing derived columns, whereas ``sample`` runs after.
    """

    def detect() -> DataFrame | None:
        if is_small_input(df):
            return None
        threshold = hot_key_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        if at_scan:
            position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            sampled = df.filter(
                F.pmod(position_hash, threshold) < _SAMPLED_ROWS_PER_HOT_KEY
            )
        else:
            sampled = df.select(*keys).sample(fraction, seed=0)
        counts = sampled.groupBy(*keys).count()
        return _heaviest(counts, keys, F.col("count") / math.ceil(threshold * fraction))

    return HotKeys(keys, detect)


def find_hot_keys_by_load(
    key_loads: DataFrame, keys: Sequence[str], load: Column
) -> HotKeys:
    """Find the keys whose ``load`` exceeds 1 (one task's capacity), given one row per key."""
    return HotKeys(keys, lambda: _heaviest(key_loads, keys, load))


def _heaviest(counts: DataFrame, keys: Sequence[str], load: Column) -> DataFrame | None:
    """Collect the top hot keys once, so both sides of a join and all retries use the same list."""
    spark = counts.sparkSession
    num_buckets = F.least(
        F.ceil(load * _PIECES_PER_TASK), F.lit(get_max_salt_buckets(spark))
    ).cast("int")
    hot_values = (
        counts.filter(load > 1)
        .orderBy(load.desc())
        .limit(MAX_HOT_KEYS)
        .select(
            *[F.col(key).alias(f"_hot_{key}") for key in keys],
            num_buckets.alias("_pieces"),
        )
        .toArrow()
    )
    return spark.createDataFrame(hot_values) if hot_values.num_rows else None

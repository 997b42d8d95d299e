"""A table store with atomic multi-table commits, so readers never see a partial run.

Every write goes to a new folder. A versioned JSON manifest lists the folders that make up each
table, and creating the next manifest is the only step visible to readers. An interrupted run
therefore leaves the published tables unchanged. Nothing is overwritten or deleted, and a store
supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.keyed import latest_per_key
from ledgerflow.session import discarding_intermediates, new_scratch_path
from ledgerflow.sources.files import HadoopFileSystem

# The number of appends or upserts after which `Commit.compact` merges a partition's folders.
MAX_FOLDERS = 16
CONCURRENT_WRITES = 4

# Above this bucket count, rebalance by partition first, or every task would write a file to each.
_FEW_BUCKETS = 4
_WHOLE_TABLE = "all"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass
class _StoredTable:
    schema: dict
    file_format: str = "parquet"
    by_year_of: str | None = None
    bucket_of: str | None = None
    buckets: int = 1
    upsert_key: list[str] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: str | None = None

    def part(self) -> Column:
        """Return the partition expression: the year (0 for a null date) and the bucket, if any."""
        if self.by_year_of is None:
            return F.lit(_WHOLE_TABLE)
        year = F.coalesce(F.year(self.by_year_of), F.lit(0))
        bucket = (
            F.pmod(F.expr(self.bucket_of), self.buckets)
            if self.buckets > 1
            else F.lit(None)
        )
        return F.concat_ws("_", year, bucket)


@dataclass
class Snapshot:
    """One version of a store: its tables and the last batch applied by each stream."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, _StoredTable] = field(default_factory=dict)
    applied_batches: dict[str, int] = field(default_factory=dict)

    def parts(self, name: str, years: Iterable[int] | None = None) -> list[str]:
        """List a table's partitions, pruned to ``years`` if it is partitioned by year."""
        if name not in self.tables:
            raise FileNotFoundError(f"The store {self.root} has no table {name}.")
        table = self.tables[name]
        if years is None or not table.by_year_of:
            return list(table.folders)
        selected_years = set(map(str, years))
        return [p for p in table.folders if p.partition("_")[0] in selected_years]

    def parts_of(self, name: str, df: DataFrame) -> list[str]:
        """Collect the partitions that ``df`` maps to; the list is bounded by years and buckets."""
        return [
            row[0] for row in df.select(self.tables[name].part()).distinct().collect()
        ]

    def folders(self, name: str, years: Iterable[int] | None = None) -> list[str]:
        """List a table's data folders, pruned to ``years`` if it is partitioned by year."""
        return self._folders(name, self.parts(name, years))

    def _folders(self, name: str, partitions: Iterable[str]) -> list[str]:
        partition_folders = self.tables[name].folders
        return [
            f"{self.root}/{path}"
            for p in partitions
            for path in partition_folders.get(p, [])
        ]

    def read(
        self,
        name: str,
        years: Iterable[int] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table. Columns of ``schema`` that were added after a file was written are null."""
        return self.read_parts(name, self.parts(name, years), schema)

    def read_parts(
        self, name: str, partitions: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions of a table."""
        table = self.tables[name]
        schema = schema or StructType.fromJson(table.schema)
        folders = self._folders(name, partitions)
        df = self.spark.read.load(folders, format=table.file_format, schema=schema)
        if table.upsert_key and len(folders) > 1:
            df = latest_per_key(df, table.upsert_key, ["_version"])
        return df.drop("_version")


class Commit:
    """A transaction whose changes are published atomically; its reads see its own writes.

    Writes to different tables run concurrently, so small writes use the cluster capacity that
    large ones leave idle. A failed write raises when its table is next used or the commit ends.
    """

    def __init__(self, snapshot: Snapshot, fs: HadoopFileSystem, executor: Executor):
        self._snapshot = snapshot
        self._files = fs
        self._writers = executor
        self._running: dict[str, Future[dict[str, str]]] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._snapshot.tables

    def read(self, name: str, years: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given year partitions."""
        self._await(name)
        return self._snapshot.read(name, years)

    def part(self, name: str) -> Column:
        """Return a table's partition expression."""
        return self._snapshot.tables[name].part()

    def parts_of(self, name: str, df: DataFrame) -> list[str]:
        """Collect the table partitions that the rows of ``df`` map to."""
        return self._snapshot.parts_of(name, df)

    def read_parts(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table."""
        self._await(name)
        return self._snapshot.read_parts(name, partitions)

    def last_appended(self, name: str) -> DataFrame:
        """Read the rows written by the latest `append` to an unpartitioned table."""
        self._await(name)
        table = self._snapshot.tables[name]
        folder = f"{self._snapshot.root}/{table.folders[_WHOLE_TABLE][-1]}"
        schema = StructType.fromJson(table.schema)
        return self._snapshot.spark.read.load(
            folder, format=table.file_format, schema=schema
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        by_year_of: str | None = None,
        bucket_of: str | None = None,
        buckets: int = 1,
        file_format: str = "parquet",
    ) -> None:
        """Create or replace a table.

        Args:
            by_year_of: A date column to partition by year; partitions can be replaced individually.
            bucket_of: An integer SQL expression used to split each year into ``buckets``.
        """
        self._await(name)
        self._snapshot.tables[name] = _StoredTable(
            {}, file_format, by_year_of, bucket_of, buckets
        )
        self.append(name, df)

    def replace_parts(
        self, name: str, df: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Drop the given partitions and append ``df``, whose rows may belong to any partition."""
        self._await(name)
        for partition in partitions:
            self._snapshot.tables[name].folders.pop(partition, None)
        self.append(name, df)

    def split_off(self, name: str, partition: str, column: str) -> DataFrame:
        """Detach a partition, drop a column only it populates, and return the partition's rows."""
        df = self.read_parts(name, [partition])
        table = self._snapshot.tables[name]
        table.folders.pop(partition, None)
        table.schema = df.drop(column).schema.jsonValue()
        return df

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed and merging new columns into its schema."""
        self._await(name)
        table = self._snapshot.tables.setdefault(name, _StoredTable({}))
        table.schema, table.note = _merge_schemas(table.schema, df.schema), None
        path = f"{name}/{self._snapshot.version:08d}-{uuid.uuid4().hex[:12]}"
        write_fn = inheritable_thread_target(self._snapshot.spark)(self._write)
        self._running[name] = self._writers.submit(write_fn, df, table, path)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by key (merge-on-read), at a cost proportional to ``df``, not the table.

        A table supports one upsert per commit, with at most one row per key.
        """
        version = F.lit(self._snapshot.version).cast("bigint")
        self.compact(name)
        self.append(name, df.withColumn("_version", version))
        self._snapshot.tables[name].upsert_key = list(key)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if it exists, without deleting its files."""
        self._await(name)
        self._snapshot.tables.pop(name, None)

    def compact(self, name: str) -> None:
        """Compact the partitions that many small writes have made slow to read."""
        self._await(name)
        partition_folders = (
            self._snapshot.tables[name].folders if self.has(name) else {}
        )
        if partitions := [
            p for p, folders in partition_folders.items() if len(folders) >= MAX_FOLDERS
        ]:
            self.replace_parts(name, self.read_parts(name, partitions), partitions)

    def note(self, name: str) -> str | None:
        """Return the note recorded by `set_note` since the table was last written, if any."""
        return self._snapshot.tables[name].note

    def set_note(self, name: str, note: str | None) -> None:
        """Attach a metadata note about a table's rows. The next write to the table clears it."""
        self._snapshot.tables[name].note = note

    def finish_writes(self) -> None:
        """Wait for all pending writes to complete."""
        for name in list(self._running):
            self._await(name)

    def mark_applied(self, stream_name: str, batch_id: int) -> None:
        """Mark a stream's batch as applied, atomically with the table changes."""
        self._snapshot.applied_batches[stream_name] = batch_id

    def _await(self, name: str) -> None:
        if name in self._running:
            for partition, folder in self._running[name].result().items():
                self._snapshot.tables[name].folders.setdefault(partition, []).append(
                    folder
                )
            del self._running[name]

    def _write(self, df: DataFrame, table: _StoredTable, path: str) -> dict[str, str]:
        folder = f"{self._snapshot.root}/{path}"
        options = _JSON_OPTIONS if table.file_format == "json" else {}
        if table.by_year_of is None:
            df.write.save(folder, table.file_format, **options)
            return {_WHOLE_TABLE: path}
        output_df = df.withColumn("stored_part", table.part())
        if table.buckets > _FEW_BUCKETS:
            output_df = output_df.hint("rebalance", "stored_part")
        output_df.write.save(
            folder, table.file_format, partitionBy="stored_part", **options
        )
        return {
            name.partition("=")[2]: f"{path}/{name}"
            for name in self._files.names(folder)
        }


class TableStore:
    """Versioned tables under a root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self._files = HadoopFileSystem(spark, self.root)
        manifests = self._files.names(f"{self.root}/manifests")
        self._version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._snapshot = Snapshot(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, which gives a consistent view across tables."""
        while self._files.exists(self._manifest(self._version + 1)):
            self._version += 1
        if self._snapshot.version != self._version:
            manifest = json.loads(self._files.read_text(self._manifest(self._version)))
            tables = {
                name: _StoredTable(**table)
                for name, table in manifest["tables"].items()
            }
            self._snapshot = Snapshot(
                self.spark,
                self.root,
                self._version,
                tables,
                manifest["applied_batches"],
            )
        return self._snapshot

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return name in self.snapshot().tables

    def note(self, name: str) -> str | None:
        """Return the note recorded by `Commit.set_note` since the table's last write, if any."""
        return self.snapshot().tables[name].note if self.has(name) else None

    def read(
        self,
        name: str,
        years: Iterable[int] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the latest version of a table; see `Snapshot.read`."""
        return self.snapshot().read(name, years, schema)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically publish all writes made in the block, or none if it raises.

        Intermediate results created inside the block are discarded on exit, so afterwards read the
        published tables instead of reusing DataFrames built in the block.
        """
        current = self.snapshot()
        tables = copy.deepcopy(current.tables)
        batches = dict(current.applied_batches)
        pending_snapshot = Snapshot(
            self.spark, self.root, current.version + 1, tables, batches
        )
        with discarding_intermediates(self.spark), ThreadPoolExecutor(
            CONCURRENT_WRITES
        ) as executor:
            commit = Commit(pending_snapshot, self._files, executor)
            yield commit
            commit.finish_writes()
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "applied_batches": batches,
        }
        self._files.publish(
            self._manifest(pending_snapshot.version), json.dumps(manifest).encode()
        )

    def publish(
        self, name: str, df: DataFrame, by_year_of: str | None = None
    ) -> DataFrame:
        """Replace a single table and return the published version."""
        with self.commit() as commit:
            commit.replace(name, df, by_year_of)
        return self.read(name)

    def superseded_folders(self) -> list[str]:
        """List data folders the latest version no longer references, for a retention job to expire.

        Folders of an in-progress commit are excluded.
        """
        snapshot = self.snapshot()
        superseded = []
        for name in snapshot.tables:
            referenced = set(snapshot.folders(name))
            for folder_name in self._files.names(f"{self.root}/{name}"):
                folder = f"{self.root}/{name}/{folder_name}"
                if (
                    folder not in referenced
                    and folder_name[:8] <= f"{snapshot.version:08d}"
                ):
                    partition_paths = [
                        f"{folder}/{n}" for n in self._files.names(folder) if "=" in n
                    ]
                    superseded += [
                        path
                        for path in partition_paths or [folder]
                        if path not in referenced
                    ]
        return superseded

    def _manifest(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"


def _merge_schemas(stored_schema: dict, incoming_schema: StructType) -> dict:
    """Append new incoming columns to the stored schema, raising on a type mismatch."""
    fields = StructType.fromJson(stored_schema).fields if stored_schema else []
    stored_types = {column.name: column.dataType.simpleString() for column in fields}
    for column in incoming_schema:
        if column.name not in stored_types:
            fields.append(column)
        elif column.dataType.simpleString() != stored_types[column.name]:
            raise TypeError(
                f"Column {column.name} is stored as {stored_types[column.name]}."
            )
    return StructType(fields).jsonValue()

"""Helpers for running NumPy code on executors over size-bounded blocks of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import ragged
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.files import HadoopFileSystem

# Bytes of text a task processes at a time, regardless of batch size. A longer text is its own block.
BLOCK_BYTES = 2**20

_ARCHIVE_NAME = "ledgerflow-code.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("ledgerflow"), "ledgerflow"
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        fs = HadoopFileSystem(spark, path)
        fs.publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``block_bytes``, without splitting individual texts."""
    return ragged.split_by_budget(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def iter_with_memory_release[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Release unused memory after each batch; Arrow would retain it, even in an idle worker."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: str,
    result_type: str,
) -> Column:
    """Apply ``func`` to blocks of a text column as an Arrow UDF; it returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            yield pa.concat_arrays([func(texts[block]) for block in blocks(texts)])

    ship_package(spark)
    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitise_text(column)
    )


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

"""Write binary files using Spark's text writer.

This reuses Spark's commit protocol, so failed or retried tasks leave no partial or duplicate files,
and it works on any file system Spark supports. The text writer copies bytes verbatim and appends a
line separator to each row. Every format written here ends in a NUL byte, so NUL is the separator.
"""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.files import HadoopFileSystem

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_MAX_CONCURRENT_CALLS = 32


def write_chunks(
    chunks_df: DataFrame, output_dir: str, chunks_per_file: int = 0
) -> list[str]:
    """Write a single binary column of NUL-terminated chunks to a directory that must not exist yet.

    Returns the part file paths in row order; the caller is responsible for renaming the files.
    An empty DataFrame produces one empty file.
    """
    chunk = F.col(chunks_df.columns[0])
    chunks_df.select(
        F.substr(chunk, F.lit(1), F.length(chunk) - 1).cast("string")
    ).write.options(maxRecordsPerFile=chunks_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    parts = map(
        _PART_FILE_PATTERN.fullmatch,
        HadoopFileSystem(chunks_df.sparkSession, output_dir).names(output_dir),
    )
    return [
        f"{output_dir}/{part[0]}"
        for part in sorted(parts, key=lambda p: (int(p[1]), int(p[2])))
    ]


def map_concurrently(func: Callable, *iterables: Iterable) -> list:
    """Map a function over the inputs in a thread pool. Intended for I/O-bound file system calls."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, *iterables))

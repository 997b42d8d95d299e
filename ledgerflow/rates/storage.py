"""Rate table storage, partitioned by year and currency pair bucket to minimise rewrites.

All of a pair's rates for a year are in one partition, so a mean never spans partitions.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ledgerflow.operators.sizes import estimate_input_bytes
from ledgerflow.rates.changes import apply_changes, merge_changes
from ledgerflow.rates.means import refresh_means
from ledgerflow.schemas import DATE, DESTINATION, RATES, SOURCE
from ledgerflow.session import materialise
from ledgerflow.sources.inputs import Folders, read_table
from ledgerflow.sources.store import Commit, TableStore

BUCKETS_SETTING = "spark.ledgerflow.rateBuckets"

_MEANS_CURRENT_MARKER = "means are current"
_SINGLE_BUCKET_BYTES = 2**16
_MAX_BUCKETS = 4096


def replace_rates(
    commit: Commit, rates: DataFrame, means_current: bool = False
) -> None:
    """Overwrite the rate table within ``commit``.

    Unless `BUCKETS_SETTING` is set, the bucket count and bucket size both scale with the square
    root of the table size.
    """
    default_buckets = min(
        max(math.isqrt(estimate_input_bytes(rates) // _SINGLE_BUCKET_BYTES), 1),
        _MAX_BUCKETS,
    )
    num_buckets = int(
        rates.sparkSession.conf.get(BUCKETS_SETTING, str(default_buckets))
    )
    commit.replace(
        RATES.name, rates, DATE, f"hash({SOURCE}, {DESTINATION})", num_buckets
    )
    if means_current:
        commit.set_note(RATES.name, _MEANS_CURRENT_MARKER)


def publish_rates(
    store: TableStore, rates: DataFrame, means_current: bool = False
) -> DataFrame:
    """Overwrite the stored rate table in a new commit and read it back."""
    with store.commit() as commit:
        replace_rates(commit, rates, means_current)
    return store.read(RATES.name)


def read_current_rates(store: TableStore, folders: Folders) -> DataFrame:
    """Read the stored rate table, falling back to the input rates if it does not exist yet."""
    table_exists = store.has(RATES.name)
    return (
        store.read(RATES.name)
        if table_exists
        else read_table(store.spark, folders, RATES)
    )


def seed_rates(store: TableStore, folders: Folders) -> DataFrame:
    """Return the stored rate table, seeding it from the input if it does not exist yet."""
    rates = read_current_rates(store, folders)
    return rates if store.has(RATES.name) else publish_rates(store, rates)


@contextmanager
def adding_rates(
    store: TableStore, folders: Folders
) -> Iterator[tuple[Commit, DataFrame]]:
    """Open a commit in which the rate table exists, and yield it with the initial rates.

    A missing table is seeded from the input; that write runs concurrently with the ``with`` block.
    """
    rates = read_current_rates(store, folders)
    with store.commit() as commit:
        if not commit.has(RATES.name):
            replace_rates(commit, rates)
        yield commit, rates


def ensure_current_means(store: TableStore, folders: Folders) -> None:
    """Seed the table like `seed_rates`, and recompute all means unless they are marked current."""
    if store.note(RATES.name) != _MEANS_CURRENT_MARKER:
        publish_rates(
            store, refresh_means(read_current_rates(store, folders)), means_current=True
        )


def publish_changes(
    store: TableStore, folders: Folders, resolved_changes: DataFrame
) -> None:
    """Apply one change per key to the table from `read_current_rates`, leaving all means current.

    Stale means require a full table rewrite, in which case the changes are part of the same write.
    """
    if store.note(RATES.name) == _MEANS_CURRENT_MARKER:
        with store.commit() as commit:
            merge_into_store(commit, materialise(resolved_changes))
    else:
        updated_rates = apply_changes(
            read_current_rates(store, folders), resolved_changes
        )
        publish_rates(store, refresh_means(updated_rates), means_current=True)


def merge_into_store(commit: Commit, resolved_changes: DataFrame) -> None:
    """Merge one change per key into a table with current means, rewriting only affected partitions."""
    if partitions := commit.parts_of(RATES.name, resolved_changes):
        merged = merge_changes(
            commit.read_parts(RATES.name, partitions), resolved_changes
        )
        note = commit.note(RATES.name)
        commit.replace_parts(RATES.name, merged, partitions)
        commit.set_note(RATES.name, note)

"""Apply a change log (CDC) of inserts, updates and deletes to the rate table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.joins import materialise_for_broadcast
from ledgerflow.operators.keyed import latest_per_key, update_from
from ledgerflow.operators.ordered import lead_value, aggregate_preceding, scan_groups
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.rates.means import refresh_means
from ledgerflow.schemas import (
    DATE,
    FORWARD_RATE,
    INVERSE_RATE,
    PAIR,
    RATE_KEY,
    PROVENANCE_TAG,
)

OPERATIONS = ("insert", "update", "delete")
VALUE_COLUMNS = [FORWARD_RATE, INVERSE_RATE, PROVENANCE_TAG]


def get_latest_changes(
    changes: DataFrame, operations: Sequence[str] = OPERATIONS
) -> DataFrame:
    """Return the change with the highest ``change_id`` per key, from batch or streaming input."""
    filtered_changes = changes.filter(F.col("op").isin(*operations))
    columns = [*RATE_KEY, *VALUE_COLUMNS, "op", "change_id"]
    return latest_per_key(filtered_changes.select(*columns), RATE_KEY, ["change_id"])


def apply_rate_updates(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite existing rows with their latest ``update``, without inserting or deleting rows."""
    return update_from(
        rates, get_latest_changes(changes, ["update"]).drop("op"), RATE_KEY
    )


def apply_changes(rates: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply one change per key: a delete removes the row and any other operation upserts it."""
    unchanged_rates = rates.join(
        latest_changes.select(*RATE_KEY), RATE_KEY, "left_anti"
    )
    return union_by_name(
        [unchanged_rates, latest_changes.filter(F.col("op") != "delete").drop("op")]
    )


def merge_changes(rates: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Run `apply_changes`, then recompute the means for the affected pairs and years."""
    group_cols = [*PAIR, "_year"]
    affected_groups = materialise_for_broadcast(
        latest_changes.withColumn("_year", F.year(DATE)).select(*group_cols).distinct()
    )
    rates_with_year = rates.withColumn("_year", F.year(DATE))
    affected_rates, unaffected_rates = (
        rates_with_year.join(affected_groups, group_cols, how).select(*rates.columns)
        for how in ("left_semi", "left_anti")
    )
    return union_by_name(
        [unaffected_rates, refresh_means(apply_changes(affected_rates, latest_changes))]
    )


def build_rate_events(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Union deduplicated changes with stored rows as ``insert`` events with a null ID and timestamp."""
    initial_inserts = rates.select(
        *RATE_KEY, *VALUE_COLUMNS, F.lit("insert").alias("op")
    )
    return union_by_name(
        [initial_inserts, changes.filter(F.col("op").isin(*OPERATIONS)).distinct()]
    )


def build_version_history(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each rate, with its validity interval and the operation that ended it."""
    starts_version = F.col("op") != "delete"
    scans = {
        "earlier_versions": aggregate_preceding(F.sum, starts_version.cast("int")),
        "valid_to": lead_value(F.col("changed_at")),
        "ended_by": lead_value(F.col("op")),
    }
    events = build_rate_events(rates, changes).withColumn(
        "is_change", F.isnotnull("change_id")
    )
    hot_keys = find_hot_keys(changes, RATE_KEY)
    return (
        scan_groups(events, RATE_KEY, ["is_change", "change_id"], scans, hot_keys)
        .filter(starts_version)
        .select(
            *RATE_KEY,
            (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int").alias("version"),
            *VALUE_COLUMNS,
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            "ended_by",
        )
    )

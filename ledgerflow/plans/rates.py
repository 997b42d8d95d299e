"""Plans that build, maintain and query the rate table."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.integrity import (
    flag_constraint_violations,
    raise_if_rejected,
    split_valid_and_rejected,
)
from ledgerflow.rates import (
    changes,
    currencies,
    means,
    quotes,
    reverse,
    selection,
    storage,
)
from ledgerflow.rates.assembly import build_rate_candidates
from ledgerflow.schemas import CHANGES, CURRENCIES, QUOTES, RATES
from ledgerflow.session import materialise
from ledgerflow.sources.inputs import (
    Folders,
    with_store_fallback,
    read_parquet_or_csv,
    read_table,
)
from ledgerflow.sources.store import TableStore


def currency_table_build(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and load the currencies, and return each one's outcome and dependent rate count.

    The input may be Parquet or CSV. Column lengths and code uniqueness are enforced: invalid rows,
    including every row with a duplicated code, go to ``currency_quarantine``. With ``strict``, any
    rejected row fails the load and nothing is written.
    """
    store = TableStore(spark, out_dir)
    rates_df = read_table(spark, with_store_fallback(data_dir, store), RATES)
    with store.commit() as commit:
        checked_df = currencies.check_currencies(
            read_parquet_or_csv(spark, data_dir, CURRENCIES)
        )
        valid_df, rejected_df = split_valid_and_rejected(materialise(checked_df))
        if strict:
            raise_if_rejected(rejected_df, CURRENCIES.name)
        commit.replace(CURRENCIES.name, valid_df.select(*CURRENCIES.columns))
        commit.replace("currency_quarantine", rejected_df)
    all_currencies_df = union_by_name(
        [store.read(CURRENCIES.name), store.read("currency_quarantine")]
    )
    outcome = F.coalesce(F.substring_index("reason", ":", 1), F.lit("loaded")).alias(
        "outcome"
    )
    return currencies.with_dependent_rate_count(
        all_currencies_df.select(*CURRENCIES.columns, outcome), rates_df
    )


def rate_table_build(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the rate table and its four means from the feed, its reverse rates and external quotes.

    The inputs may be Parquet or CSV, and the quotes are optional. The currency and rate tables are
    overwritten in one commit with their quarantine tables and the mean audits. With ``strict``,
    any invalid currency or feed row fails the build and nothing is published; this includes length
    violations and duplicate currency codes.
    """
    raw_currencies_df = read_parquet_or_csv(spark, data_dir, CURRENCIES)
    # Skip the length and unique code checks: neither justifies dropping all of a currency's rates.
    currency_split = split_valid_and_rejected(
        flag_constraint_violations(raw_currencies_df, replace(CURRENCIES, widths={}))
    )
    feed_df = read_parquet_or_csv(spark, data_dir, RATES)
    quotes_df = read_parquet_or_csv(spark, data_dir, QUOTES, optional=True)

    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        currencies_df = materialise(currency_split.accepted.select(*CURRENCIES.columns))
        valid_df, rejected_df = split_valid_and_rejected(
            materialise(build_rate_candidates(feed_df, quotes_df, currencies_df))
        )
        if strict:
            invalid_currencies_df = split_valid_and_rejected(
                currencies.check_currencies(raw_currencies_df)
            ).rejected
            raise_if_rejected(invalid_currencies_df, CURRENCIES.name)
            raise_if_rejected(rejected_df.filter("origin = 'feed'"), RATES.name)
        rates_df = means.refresh_means(valid_df[RATES.columns])
        storage.replace_rates(commit, rates_df, means_current=True)
        commit.replace(CURRENCIES.name, currencies_df)
        commit.replace("currency_quarantine", currency_split.rejected)
        commit.replace("rate_quarantine", rejected_df)
        for period in means.PERIODS:
            audit_df = means.audit_means(commit.read(RATES.name), period)
            commit.replace(f"{period}ly_mean_audit", audit_df)
    return store.read(RATES.name)


def rate_means_refresh(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Refresh all four monthly and yearly mean columns of the stored rate table."""
    store = TableStore(spark, out_dir)
    storage.ensure_current_means(store, data_dir)
    return store.read(RATES.name, schema=RATES.schema)


def rate_mean_update_one(
    spark: SparkSession,
    data_dir: Folders,
    period: str = "year",
    direction: str = "source_destination",
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute one mean column of the stored rates, leaving the other three unchanged."""
    rate_column, mean_column = means.get_mean_columns(period, direction)
    store = TableStore(spark, out_dir)
    rates_df = storage.read_current_rates(store, data_dir)
    updated_df = means.with_mean(rates_df, period, rate_column, mean_column)
    return (storage.publish_rates(store, updated_df) if out_dir else updated_df).select(
        *RATES.columns
    )


def rate_changes_merge(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored rate table and refresh its means.

    Unlike `rate_changes_stream`, this assumes each run's log is no older than the previous run's.
    """
    store = TableStore(spark, out_dir)
    latest_changes_df = changes.get_latest_changes(read_table(spark, data_dir, CHANGES))
    storage.publish_changes(store, data_dir, latest_changes_df)
    return store.read(RATES.name, schema=RATES.schema)


def rates_keyed_update(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log's updates to the stored rates without inserting or deleting rows."""
    store = TableStore(spark, out_dir)
    rates_df = storage.read_current_rates(store, data_dir)
    changes_df = read_table(spark, data_dir, CHANGES)
    updated_df = storage.publish_rates(
        store, changes.apply_rate_updates(rates_df, changes_df)
    )
    return updated_df.select(*RATES.columns, "change_id")


def rate_version_history(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write each rate's versions and validity intervals (SCD Type 2) from the change log."""
    rates_df = read_table(spark, data_dir, RATES)
    changes_df = read_table(spark, data_dir, CHANGES)
    return TableStore(spark, out_dir).publish(
        "rate_history", changes.build_version_history(rates_df, changes_df)
    )


def external_quotes_append(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Append external quotes to the stored rates in both directions, and return the new rows.

    Existing rates are never overwritten, so the append is idempotent. Rejected rows are written to
    ``rejected_quotes``.
    """
    store = TableStore(spark, out_dir)
    quotes_df = read_table(spark, data_dir, QUOTES)
    currencies_df = read_table(spark, with_store_fallback(data_dir, store), CURRENCIES)
    with storage.adding_rates(store, data_dir) as (commit, existing_df):
        checked_df = quotes.check_quotes(quotes_df, existing_df, currencies_df)
        valid_df, rejected_df = split_valid_and_rejected(materialise(checked_df))
        commit.append(
            RATES.name, quotes.expand_to_both_directions(valid_df, "quote_id")
        )
        commit.replace("accepted_quotes", valid_df)
        commit.replace("rejected_quotes", rejected_df)
    return quotes.expand_to_both_directions(store.read("accepted_quotes"), "quote_id")


def rates_mirror(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Add the reverse of each stored rate; ``unmirrored_rates`` records why any were skipped."""
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        storage.replace_rates(
            commit, reverse.mirror_rates(storage.read_current_rates(store, data_dir))
        )
        rates_df = commit.read(RATES.name).withColumnRenamed(
            "mirror_obstacle", "reason"
        )
        commit.replace(
            "unmirrored_rates",
            rates_df.dropna(subset="reason")[*RATES.columns, "reason"],
        )
    return store.read(RATES.name).select(*RATES.columns, "is_mirror")


def rates_backfill_inverse(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing inverse rates in the stored rate table from the forward rate."""
    store = TableStore(spark, out_dir)
    backfilled_df = reverse.backfill_inverse(
        storage.read_current_rates(store, data_dir)
    )
    backfilled_df = (
        storage.publish_rates(store, backfilled_df) if out_dir else backfilled_df
    )
    return backfilled_df.select(*RATES.columns, "backfilled")


def rates_by_source(
    spark: SparkSession, data_dir: Folders, tag: str = quotes.QUOTE_TAG
) -> DataFrame:
    """Return the rates with the given source tag."""
    return selection.filter_by_tag(read_table(spark, data_dir, RATES), tag)


def rates_in_period(
    spark: SparkSession,
    data_dir: Folders,
    year: int = 2019,
    month: int | None = 12,
    source: int | None = None,
    destination: int | None = None,
) -> DataFrame:
    """Return the rates for a calendar month or year, optionally filtered by currency pair."""
    rates_df = selection.filter_by_pair(
        read_table(spark, data_dir, RATES), source, destination
    )
    return selection.filter_by_period(rates_df, year, month)


def rates_on_date(
    spark: SparkSession,
    data_dir: Folders,
    date: datetime.date = datetime.date(2019, 12, 2),
    source: int | None = None,
    destination: int | None = None,
) -> DataFrame:
    """Return the rates for an exact date, optionally filtered by currency pair."""
    rates_df = selection.filter_by_pair(
        read_table(spark, data_dir, RATES), source, destination
    )
    return selection.filter_by_date(rates_df, date)


def rates_preview(spark: SparkSession, data_dir: Folders, rows: int = 100) -> DataFrame:
    """Return the first rows of the rate table in key order."""
    return selection.preview_rates(read_table(spark, data_dir, RATES), rows)


def rates_with_currencies(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Enrich each rate with the code, name and symbol of both currencies."""
    rates_df = read_table(spark, data_dir, RATES)
    currencies_df = read_table(spark, data_dir, CURRENCIES)
    return currencies.with_currency_details(rates_df, currencies_df)


def rates_by_currency(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the outgoing and incoming rates, with one row per currency and day."""
    rates_df = read_table(spark, data_dir, RATES)
    currencies_df = read_table(spark, data_dir, CURRENCIES)
    return currencies.list_daily_rates_by_currency(currencies_df, rates_df)

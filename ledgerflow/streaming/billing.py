"""Billing reports updated incrementally from a stream of invoice lines with day-first due dates.

Late data must always be counted, so neither stream has a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.billing.purchases import PRODUCT_KEY, first_purchases
from ledgerflow.billing.revenue import (
    count_active_domains,
    active_revenue,
    merge_revenue_totals,
)
from ledgerflow.functions.dates import month_start
from ledgerflow.operators.columns import parse_dates, union_by_name
from ledgerflow.session import materialise
from ledgerflow.sources.store import Commit, TableStore
from ledgerflow.streaming.sink import store_writer

FIRST_PURCHASES = "first_purchases"
ACTIVE_REVENUE = "active_revenue"


def stream_first_purchases(
    invoice_lines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Upsert into `FIRST_PURCHASES`. State is one row per product, regardless of line count."""

    def apply_batch(commit: Commit, updates_df: DataFrame) -> None:
        commit.upsert(FIRST_PURCHASES, updates_df, PRODUCT_KEY)

    purchases_df = first_purchases(parse_dates(invoice_lines, ["duedate"]))
    return store_writer(purchases_df, store, FIRST_PURCHASES, apply_batch, "update")


def stream_active_revenue(
    invoice_lines: DataFrame, domain: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Incrementally update `ACTIVE_REVENUE`, the monthly revenue of active products by type."""
    domain_counts = materialise(count_active_domains(domain))

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        report = active_revenue(batch_df, domain_counts, "month_start")
        if commit.has(ACTIVE_REVENUE):
            combined_df = union_by_name([report, commit.read(ACTIVE_REVENUE)])
            report = merge_revenue_totals(combined_df, "month_start", "product_type")
        commit.replace(ACTIVE_REVENUE, report)

    lines_with_month = parse_dates(invoice_lines, ["duedate"]).select(
        "invoiceid", "userid", "amount", month_start("duedate")
    )
    return store_writer(lines_with_month, store, ACTIVE_REVENUE, apply_batch)

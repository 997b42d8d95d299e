"""Jobs that load the billing tables and report on purchases and revenue."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.billing import purchases, revenue
from ledgerflow.billing.products import PRODUCT_COLUMNS, union_products
from ledgerflow.billing.storage import load_extracts, read_invoices
from ledgerflow.functions.dates import in_period
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.profiling.candidates import (
    SINGLE_COLUMN_CANDIDATES,
    TWO_COLUMN_CANDIDATES,
)
from ledgerflow.profiling.relations import count_join_matches
from ledgerflow.rates.currencies import get_base_currency
from ledgerflow.schemas import (
    CURRENCIES,
    DOMAIN,
    DOMAIN_EXTRACT,
    HOSTING,
    HOSTING_EXTRACT,
    INVOICE,
    RATES,
    Table,
)
from ledgerflow.sources.inputs import (
    Folders,
    read_billing_table,
    read_parquet_or_csv,
    read_table,
)
from ledgerflow.sources.store import TableStore

DEFAULT_DUE_DATE = datetime.date(2019, 10, 1)


def billing_report_run(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    due_date: datetime.date = DEFAULT_DUE_DATE,
    strict: bool = False,
) -> DataFrame:
    """Load the three extracts, score join keys and report active-product revenue for a due date.

    The extracts may be Parquet or CSV. The tables, their quarantine tables,
    ``relationship_report`` and ``revenue_report`` are published in a single commit.
    With ``strict``, nothing is published if any row is invalid.
    """
    tables = (INVOICE, HOSTING, DOMAIN)
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        load_extracts(commit, _read_extracts(spark, data_dir, *tables), strict)
        loaded_dfs = {table.name: commit.read(table.name) for table in tables}
        commit.replace(
            "relationship_report",
            count_join_matches(
                loaded_dfs, SINGLE_COLUMN_CANDIDATES + TWO_COLUMN_CANDIDATES
            ),
        )
        due_lines = commit.read(INVOICE.name, [due_date.year]).filter(
            F.col("duedate") == due_date
        )
        commit.replace(
            "revenue_report",
            revenue.top_product_types(due_lines, loaded_dfs[DOMAIN.name]),
        )
    return (
        store.read("revenue_report")
        .orderBy("revenue_rank")
        .drop("duedate", "revenue_rank")
    )


def invoice_table_build(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast, validate and store the invoice extract, labelling lines as new or renew.

    Invalid lines go to ``invoice_quarantine``. With ``strict``, any invalid line aborts the write.
    """
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        load_extracts(commit, _read_extracts(spark, data_dir, INVOICE), strict)
    return read_invoices(store)


def product_tables_build(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast, validate and store the domain and hosting extracts, and return their union.

    Invalid rows go to the quarantine tables. With ``strict``, any invalid row aborts the write.
    """
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        load_extracts(commit, _read_extracts(spark, data_dir, DOMAIN, HOSTING), strict)
    products = union_products(store.read(DOMAIN.name), store.read(HOSTING.name))
    return products.select("source_table", *PRODUCT_COLUMNS)


def purchase_labels(
    spark: SparkSession, data_dir: Folders, label_all: bool = False
) -> DataFrame:
    """Number each product's lines by due date, labelling the first as new and the rest as renew."""
    lines = read_billing_table(spark, data_dir, INVOICE)
    hot_keys = find_hot_keys(lines, purchases.PRODUCT_KEY, at_scan=True)
    return purchases.label_purchases(lines, label_all, hot_keys)


def product_invoices_newest_first(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank each product's lines by recency and add the previous due date and amount."""
    return purchases.rank_lines_by_recency(read_billing_table(spark, data_dir, INVOICE))


def user_invoice_history(
    spark: SparkSession,
    data_dir: Folders,
    userid: int | None = None,
    per_user: int = 10,
) -> DataFrame:
    """Return the earliest labelled invoice lines per user, optionally filtered by ``userid``."""
    lines = _filter_by_user(read_billing_table(spark, data_dir, INVOICE), userid)
    return purchases.get_earliest_lines(lines, per_user)


def invoices_in_period(
    spark: SparkSession,
    data_dir: Folders,
    year: int = 2018,
    month: int | None = 8,
    userid: int | None = None,
) -> DataFrame:
    """Return invoice lines due in a calendar month or year, optionally filtered by ``userid``."""
    lines = _filter_by_user(read_billing_table(spark, data_dir, INVOICE, year), userid)
    return lines.filter(in_period(F.col("duedate"), year, month))


def ambiguous_invoice_lines(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Detect double billing: lines with the same invoice, user, product, type and description."""
    return purchases.find_duplicate_line_keys(
        read_billing_table(spark, data_dir, INVOICE)
    )


def new_and_renew_revenue(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Split monthly revenue per line type into new purchases and renewals."""
    return purchases.revenue_by_purchase_type(purchase_labels(spark, data_dir))


def renewal_cohorts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute yearly retention and revenue for product cohorts, grouped by first billing year."""
    return purchases.build_cohorts(read_billing_table(spark, data_dir, INVOICE))


def active_products(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each invoice line to its user's active domains."""
    return revenue.join_lines_to_active_domains(
        *_read_invoices_and_domains(spark, data_dir)
    )


def revenue_by_product_type(
    spark: SparkSession, data_dir: Folders, top: int = 10
) -> DataFrame:
    """Report the top active product types by revenue for each due date."""
    return revenue.top_product_types(*_read_invoices_and_domains(spark, data_dir), top)


def revenue_by_billed_product(
    spark: SparkSession, data_dir: Folders, due_date: datetime.date = DEFAULT_DUE_DATE
) -> DataFrame:
    """Report a due date's revenue by the type of active product billed, without double counting."""
    lines = read_billing_table(spark, data_dir, INVOICE, due_date.year)
    domains = read_table(spark, data_dir, DOMAIN_EXTRACT)
    products = union_products(domains, read_table(spark, data_dir, HOSTING_EXTRACT))
    return revenue.total_by_billed_product(
        lines.filter(F.col("duedate") == due_date), products
    )


def revenue_overcount_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure the monthly revenue that the active-product report overcounts or omits."""
    return revenue.reconcile_monthly_revenue(
        *_read_invoices_and_domains(spark, data_dir)
    )


def revenue_in_other_currencies(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert monthly revenue to every currency quoted against the billing currency."""
    return revenue.convert_monthly_revenue(
        read_billing_table(spark, data_dir, INVOICE),
        read_table(spark, data_dir, RATES),
        get_base_currency(read_table(spark, data_dir, CURRENCIES)),
    )


def top_invoiced_users(
    spark: SparkSession,
    data_dir: Folders,
    year: int = 2018,
    month: int = 8,
    top: int = 10,
) -> DataFrame:
    """Find the users with the most invoice lines due in the given month."""
    return revenue.most_invoiced_users(
        read_billing_table(spark, data_dir, INVOICE, year), year, month, top
    )


def _read_extracts(
    spark: SparkSession, data_dir: Folders, *tables: Table
) -> list[tuple[Table, DataFrame]]:
    return [
        (table, read_parquet_or_csv(spark, data_dir, table.as_extract()))
        for table in tables
    ]


def _filter_by_user(lines: DataFrame, userid: int | None) -> DataFrame:
    return lines if userid is None else lines.filter(F.col("userid") == userid)


def _read_invoices_and_domains(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, DataFrame]:
    return read_billing_table(spark, data_dir, INVOICE), read_table(
        spark, data_dir, DOMAIN_EXTRACT
    )

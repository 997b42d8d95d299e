"""Classification of invoice lines as first purchases or renewals.

A product is keyed by ``(userid, relid)``. Input lines must have ``duedate`` already cast to a date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.ordering import ascending, sort_key
from ledgerflow.operators.ordered import (
    lag_value,
    number_rows,
    aggregate_preceding,
    aggregate_group,
    scan_groups,
)
from ledgerflow.operators.skew import HotKeys
from ledgerflow.schemas import INVOICE, TOTAL_TYPE

PRODUCT_KEY = ["userid", "relid"]
# Sort by due date; the other columns are tie-breakers that make the order deterministic.
PURCHASE_ORDER = [
    "duedate",
    "invoiceid",
    "type",
    "description",
    "amount",
    "invoice_label",
]
# A line is labelled only if all of these columns are non-null.
LINE_KEY = ["invoiceid", "userid", "relid", "type", "description"]


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that bill a product: they have a user and a ``relid`` other than 0."""
    return lines.filter(F.isnotnull("userid") & (F.col("relid") != 0))


def label_purchases(
    lines: DataFrame, label_all: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``purchase_order`` (1-based, per product) and ``purchase_type`` (new or renew).

    A line with a null in `LINE_KEY` is numbered but not labelled, unless ``label_all`` is set.
    """
    numbered = number_rows(lines, PRODUCT_KEY, PURCHASE_ORDER, "purchase_order", hot)
    return numbered.withColumn(
        "purchase_type", _purchase_label(F.col("purchase_order"), label_all)
    )


def _purchase_label(purchase_number: Column, label_all: bool = False) -> Column:
    label = F.when(purchase_number == 1, "new").otherwise("renew")
    has_complete_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LINE_KEY))
    return label if label_all else F.when(has_complete_key, label)


def rank_lines_by_recency(lines: DataFrame) -> DataFrame:
    """Rank each product's lines by ``recency``, adding the label and previous date and amount."""
    scans = {
        "earlier_lines": aggregate_preceding(F.sum, F.lit(1)),
        "all_lines": aggregate_group(F.sum, F.lit(1)),
        "previous_duedate": lag_value(F.col("duedate")),
        "previous_amount": lag_value(F.col("amount")),
    }
    preceding_count = F.coalesce("earlier_lines", F.lit(0))
    return scan_groups(
        lines.dropna(subset=PRODUCT_KEY), PRODUCT_KEY, PURCHASE_ORDER, scans
    ).select(
        *PRODUCT_KEY,
        (F.col("all_lines") - preceding_count).alias("recency"),
        "invoiceid",
        "type",
        "amount",
        "duedate",
        _purchase_label(preceding_count + 1, label_all=True).alias("purchase_type"),
        "previous_duedate",
        "previous_amount",
    )


def get_earliest_lines(lines: DataFrame, per_user: int = 10) -> DataFrame:
    """Return each user's earliest lines, labelled and numbered by ``history_no``.

    A user's earliest lines include all earlier lines of the same products, so they can be labelled
    after the top-N filter, which Spark pushes below the shuffle.
    """
    user_window = Window.partitionBy("userid").orderBy(
        *ascending([*PURCHASE_ORDER, "relid"])
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("history_no")
    return (
        lines.filter("userid IS NOT NULL")
        .select(F.row_number().over(user_window).alias("history_no"), *INVOICE.columns)
        .filter(F.col("history_no") <= per_user)
        .withColumn(
            "purchase_type", _purchase_label(F.row_number().over(product_window))
        )
    )


def first_purchases(lines: DataFrame) -> DataFrame:
    """Return each product's first purchase and renewal totals, for batch or streaming input."""
    first_line = F.min(sort_key(PURCHASE_ORDER))
    renewals_have_amount = F.count("amount") > first_line["amount"].isNotNull().cast(
        "int"
    )
    renew_amount = F.sum("amount") - F.coalesce(first_line["amount"], F.lit(0))
    return (
        lines.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *[
                first_line[name].alias(f"new_{name}")
                for name in ("invoiceid", "duedate", "amount")
            ],
            (F.count("*") - 1).alias("renew_lines"),
            F.when(renewals_have_amount, renew_amount)
            .cast(TOTAL_TYPE)
            .alias("renew_amount"),
        )
    )


def revenue_by_purchase_type(labelled_lines: DataFrame) -> DataFrame:
    """Count lines and users and sum revenue per due month, line type and purchase type."""
    group_cols = ["month_start", "type", "purchase_type"]
    return (
        labelled_lines.withColumn("month_start", month_start("duedate"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("userid").alias("user_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_revenue"),
        )
    )


def build_cohorts(lines: DataFrame) -> DataFrame:
    """Compute yearly retention and revenue for product cohorts, defined by first billing year."""
    product_years = (
        filter_product_lines(lines)
        .filter("duedate IS NOT NULL")
        .groupBy(*PRODUCT_KEY, F.year("duedate").alias("year"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy(*PRODUCT_KEY)))
    )
    # Every product is billed in its first year, so the maximum yearly count is the cohort size.
    cohort_size = F.max("billed_products").over(Window.partitionBy("cohort_year"))
    return (
        product_years.groupBy(
            "cohort_year", F.expr("year - cohort_year AS years_since")
        )
        .agg(F.count("*").alias("billed_products"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_year",
            "years_since",
            cohort_size.alias("cohort_size"),
            "billed_products",
            (F.col("billed_products") / cohort_size).alias("retention"),
            F.col("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        )
    )


def find_duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Return each duplicated `LINE_KEY`, with the excess amount billed by exact duplicate rows."""
    amount = F.coalesce("amount", F.lit(0))
    row_count = F.col("count")
    return (
        lines.dropna(subset=LINE_KEY)
        .groupBy(*INVOICE.columns)
        .count()
        .groupBy(*LINE_KEY)
        .agg(
            F.sum(row_count).alias("line_count"),
            F.count("*").alias("version_count"),
            F.sum(amount * row_count).cast(TOTAL_TYPE).alias("total_amount"),
            F.sum(amount * (row_count - 1)).cast(TOTAL_TYPE).alias("repeated_amount"),
        )
        .filter("line_count > 1")
    )

"""Revenue reports over invoice lines with typed due dates.

The active-product report joins lines to domains on the user only, so a line is counted once for
each active domain of its user. `total_by_billed_product` counts each line once, and
`reconcile_monthly_revenue` measures the difference.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.billing.products import ACTIVE
from ledgerflow.billing.purchases import PRODUCT_KEY
from ledgerflow.functions.dates import in_period, month_start
from ledgerflow.functions.numbers import total_times_rate
from ledgerflow.operators.joins import many_to_many_join
from ledgerflow.operators.nearest import add_nearest_spans
from ledgerflow.rates.conversion import select_rate_series
from ledgerflow.schemas import DESTINATION, PAIR, SOURCE, TOTAL_TYPE
from ledgerflow.session import materialise


def join_lines_to_active_domains(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """Join each line to every active domain of its user."""
    active_domains = domain.filter(F.col("status") == ACTIVE).select(
        "userid",
        F.col("type").alias("product_type"),
        F.col("domain").alias("product_name"),
    )
    billed = lines.select("invoiceid", "userid", "duedate", "amount")
    return many_to_many_join(billed, active_domains, ["userid"]).select(
        "invoiceid",
        *active_domains.columns,
        "duedate",
        "amount",
        F.lit("domain").alias("source_table"),
    )


def count_active_domains(domain: DataFrame) -> DataFrame:
    """Count the active ``domains`` of each user and ``product_type``."""
    return (
        domain.filter((F.col("status") == ACTIVE) & F.isnotnull("userid"))
        .groupBy("userid", F.col("type").alias("product_type"))
        .agg(F.count("*").alias("domains"))
    )


def active_revenue(
    lines: DataFrame, domain_counts: DataFrame, period_col: str
) -> DataFrame:
    """Aggregate `join_lines_to_active_domains` by period and type, without the join fan-out."""
    weighted_totals = {
        c: F.col(c) * F.col("domains") for c in ("total_revenue", "total_invoices")
    }
    user_totals = _aggregate_line_totals(
        lines.dropna(subset=["userid", period_col]), "userid", period_col
    )
    joined = user_totals.join(domain_counts, "userid").withColumns(weighted_totals)
    return merge_revenue_totals(joined, period_col, "product_type")


def merge_revenue_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum partial revenue aggregates by the given columns."""
    return totals.groupBy(*group_cols).agg(
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("total_invoices").alias("total_invoices"),
    )


def _aggregate_line_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.groupBy(*group_cols).agg(
        F.sum("amount").alias("total_revenue"),
        F.count("invoiceid").alias("total_invoices"),
    )


def top_product_types(
    lines: DataFrame, domain: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top active product types per due date by revenue, with null revenue first."""
    rank_window = Window.partitionBy("duedate").orderBy(
        F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_type")
    )
    return (
        active_revenue(lines, count_active_domains(domain), "duedate")
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
    )


def total_by_billed_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines by the type of the active product they bill, preferring domain to hosting."""
    is_domain = F.bool_or(F.col("source_table") == "domain")
    product_types = (
        products.filter(F.col("status") == ACTIVE)
        .groupBy("userid", F.col("id").alias("relid"))
        .agg(
            F.when(is_domain, F.min("type")).otherwise("Hosting").alias("product_type")
        )
    )
    return merge_revenue_totals(
        _aggregate_line_totals(lines, *PRODUCT_KEY).join(product_types, PRODUCT_KEY),
        "product_type",
    )


def total_by_product_and_purchase(
    labelled_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines by due month, purchase type and billed active product, counting each once.

    Domains take precedence over hosting. Lines with no active product get ``source_table`` "none".
    """
    active_products = (
        products.filter(F.col("status") == ACTIVE)
        .groupBy("userid", F.col("id").alias("relid"))
        .agg(F.min(F.struct("source_table", "type")).alias("product"))
    )
    return (
        labelled_lines.groupBy(*PRODUCT_KEY, month_start("duedate"), "purchase_type")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("billed"))
        .join(active_products, PRODUCT_KEY, "left")
        .groupBy(
            "month_start",
            F.coalesce("product.source_table", F.lit("none")).alias("source_table"),
            F.col("product.type").alias("product_type"),
            "purchase_type",
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("billed").cast(TOTAL_TYPE).alias("total_revenue"),
        )
    )


def reconcile_monthly_revenue(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """Reconcile monthly billed amounts against the active-product report."""
    domain_counts = domain.filter(F.col("status") == ACTIVE).groupBy("userid").count()
    fan_out = F.coalesce("count", F.lit(0))
    weights = {
        "billed_amount": F.lit(1),
        "reported_amount": fan_out,
        "omitted_amount": (fan_out == 0).cast("int"),
        "overcounted_amount": F.greatest(fan_out - 1, F.lit(0)),
    }
    return (
        lines.filter("duedate IS NOT NULL")
        .groupBy("userid", month_start("duedate"))
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("billed"),
        )
        .join(domain_counts, "userid", "left")
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            *[
                F.sum(F.col("billed") * w).cast(TOTAL_TYPE).alias(name)
                for name, w in weights.items()
            ],
        )
    )


def most_invoiced_users(
    lines: DataFrame, year: int, month: int, top_n: int = 10
) -> DataFrame:
    """Rank the users with the most lines due in a month, breaking ties by lowest user id."""
    top_users = (
        lines.filter(in_period(F.col("duedate"), year, month) & F.isnotnull("userid"))
        .groupBy("userid")
        .agg(F.count("*").alias("line_count"))
        .orderBy(F.desc("line_count"), "userid")
        .limit(top_n)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("line_count"), "userid", "line_count"))
    )
    return (
        top_users.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking"))
        .select("col.userid", "col.line_count", (F.col("pos") + 1).alias("user_rank"))
    )


def convert_monthly_revenue(
    lines: DataFrame, rates: DataFrame, base_currency: Column
) -> DataFrame:
    """Convert monthly revenue at daily rates into every currency quoted from the base currency."""
    daily_totals = materialise(
        lines.dropna(subset=["duedate", "amount"])
        .groupBy("duedate")
        .agg(
            F.count("*").alias("lines"),
            F.sum("amount").cast(TOTAL_TYPE).alias("billed"),
        )
        .withColumn("month_start", month_start("duedate"))
    )
    # Clip each rate's span to the billed date range and explode it by month, for an equi-join.
    span_start = F.greatest("span_start", daily_totals.agg(F.min("duedate")).scalar())
    span_end = F.least("span_end", daily_totals.agg(F.max("duedate")).scalar())
    months = F.sequence(
        F.trunc("span_start", "month"), "span_end", F.expr("INTERVAL 1 MONTH")
    )
    rate_spans = (
        add_nearest_spans(
            select_rate_series(rates.filter(F.col(SOURCE) == base_currency)),
            PAIR,
            "rate_date",
        )
        .withColumns({"span_start": span_start, "span_end": span_end})
        .filter("span_start <= span_end")
        .withColumn("month_start", F.explode(months))
    )
    return (
        daily_totals.join(rate_spans, "month_start")
        .filter(F.col("duedate").between(F.col("span_start"), F.col("span_end")))
        .groupBy("month_start", DESTINATION)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("billed").cast(TOTAL_TYPE).alias("billed_amount"),
            F.sum(F.when(F.isnull("rate"), F.col("lines")).otherwise(0)).alias(
                "unconverted_lines"
            ),
            F.sum(total_times_rate(F.col("billed"), F.col("rate"))).alias(
                "converted_amount"
            ),
        )
    )

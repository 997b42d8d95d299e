"""Domains and hosting subscriptions, and how they relate to each other and to invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.billing.purchases import PRODUCT_KEY, filter_product_lines
from ledgerflow.functions.dates import in_period
from ledgerflow.functions.text import plain_name
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.joins import (
    lookup_join,
    many_to_many_join,
    materialise_for_broadcast,
)
from ledgerflow.operators.keyed import flag_key_exists
from ledgerflow.operators.skew import NO_HOT_KEYS, find_hot_keys
from ledgerflow.schemas import TOTAL_TYPE

# Status of an active product. Comparisons are case- and whitespace-sensitive.
ACTIVE = "Active"

PRODUCT_COLUMNS = [
    "id",
    "userid",
    "type",
    "packageid",
    "registered",
    "domain",
    "status",
    "nextduedate",
]
_COLUMN_RENAMES = {
    "registrationdate": "registered",
    "regdate": "registered",
    "domainstatus": "status",
}


def union_products(domain: DataFrame, hosting: DataFrame) -> DataFrame:
    """Union both tables using the `PRODUCT_COLUMNS` names, tagging rows with ``source_table``."""
    return union_by_name(
        [
            table.withColumnsRenamed(_COLUMN_RENAMES).withColumn(
                "source_table", F.lit(name)
            )
            for name, table in (("domain", domain), ("hosting", hosting))
        ]
    )


def join_domains_to_hosting(domain: DataFrame, hosting: DataFrame) -> DataFrame:
    """Join every domain to the hosting subscriptions of its user, with prefixed columns."""
    renames = {name: f"hosting_{name}" for name in hosting.columns if name != "userid"}
    return _join_domains_by_user(domain, hosting.withColumnsRenamed(renames))


def join_domains_to_invoices(domain: DataFrame, lines: DataFrame) -> DataFrame:
    """Join every domain to the invoice lines of its user, with prefixed columns."""
    columns_to_prefix = ("type", "relid", "description", "amount", "duedate")
    renames = {"invoiceid": "invoice_id"} | {
        name: f"invoice_{name}" for name in columns_to_prefix
    }
    return _join_domains_by_user(domain, lines.withColumnsRenamed(renames))


def _join_domains_by_user(domain: DataFrame, other: DataFrame) -> DataFrame:
    domain_columns = (
        "id",
        "userid",
        "type",
        "name",
        "registrationdate",
        "status",
        "nextduedate",
    )
    domains = domain.withColumnRenamed("domain", "name").select(
        *[F.col(name).alias(f"domain_{name}") for name in domain_columns]
    )
    join_key = "domain_userid"
    joined = many_to_many_join(
        other.withColumnRenamed("userid", join_key), domains, [join_key]
    )
    return joined.select(*domains.columns, *other.drop("userid").columns)


def match_hosting_by_domain_name(hosting: DataFrame, domain: DataFrame) -> DataFrame:
    """Classify each subscription by who registered its domain: its user, another user or nobody."""
    domain_name = plain_name("domain").alias("domain_name")
    owners = domain.select("userid", domain_name).dropna().distinct()
    owner_counts = owners.groupBy("domain_name").count()
    subscriptions = hosting.select(
        F.col("id").alias("hosting_id"), "userid", domain_name
    )
    match_kind = (
        F.when(F.isnull("domain_name"), "no_name")
        .when(F.col("is_own"), "own")
        .when(F.col("count") > 0, "other_user")
        .otherwise("unregistered")
    )
    flagged = flag_key_exists(subscriptions, owners, "is_own")
    hot = find_hot_keys(subscriptions, ["domain_name"])
    return lookup_join(flagged, owner_counts, ["domain_name"], hot=hot).select(
        *subscriptions.columns,
        F.coalesce("count", F.lit(0)).alias("owner_count"),
        match_kind.alias("match_kind"),
    )


def find_unowned_billed_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise products billed to a user who does not own them, and flag whether anyone does."""
    owned = products.select("userid", F.col("id").alias("relid"))
    billed = (
        filter_product_lines(lines)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.min("duedate").alias("first_duedate"),
            F.max("duedate").alias("last_duedate"),
        )
    )
    # An anti join would be pushed below the aggregation, where the product key can be skewed.
    unowned = flag_key_exists(billed, owned.distinct(), "is_held", NO_HOT_KEYS).filter(
        "NOT is_held"
    )
    problem = F.when(F.col("exists"), "other_user").otherwise("no_product")
    return flag_key_exists(
        materialise_for_broadcast(unowned), owned.select("relid").distinct(), "exists"
    ).select(*PRODUCT_KEY, problem.alias("problem"), *billed.drop(*PRODUCT_KEY).columns)


def get_products_due(
    products: DataFrame, lines: DataFrame, year: int, month: int
) -> DataFrame:
    """Return active products next due in a month, with their previous billing date and total."""
    due_products = materialise_for_broadcast(
        products.filter(
            (F.col("status") == ACTIVE) & in_period(F.col("nextduedate"), year, month)
        )
        .select("source_table", "id", "userid", "nextduedate")
        .dropna()
        .distinct()
    )
    join_keys = ["id", "userid"]
    billed = lines.select(F.col("relid").alias("id"), "userid", "duedate", "amount")
    daily_totals = (
        lookup_join(billed, due_products, join_keys, "inner")
        .filter("duedate < nextduedate")
        .groupBy(*due_products.columns, "duedate")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    )
    return (
        union_by_name([due_products, daily_totals])
        .groupBy(*due_products.columns)
        .agg(
            F.max("duedate").alias("last_duedate"),
            F.max_by("amount", "duedate").alias("last_amount"),
        )
    )

"""User-level aggregations across the three billing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.billing.products import ACTIVE
from ledgerflow.functions.text import plain_name
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.schemas import TOTAL_TYPE
from ledgerflow.session import materialise


def summarise_accounts(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one summary row per user. The tables are unioned to avoid join fan-out."""
    invoices = lines.withColumns(
        {"source_table": F.lit("invoice"), "id": F.col("invoiceid")}
    )
    items = (
        union_by_name([products, invoices])
        .filter("userid IS NOT NULL")
        .groupBy("userid", "source_table", "id")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.col("status") == ACTIVE).alias("active"),
            F.sum("amount").alias("amount"),
            F.min("duedate").alias("first_duedate"),
            F.max("duedate").alias("last_duedate"),
        )
    )

    def is_item_from(table: str) -> Column:
        return (F.col("source_table") == table) & F.isnotnull("id")

    invoice_line_count = F.when(
        F.col("source_table") == "invoice", F.col("rows")
    ).otherwise(0)
    return items.groupBy("userid").agg(
        F.count_if(is_item_from("domain")).alias("domain_count"),
        F.count_if(is_item_from("domain") & F.col("active")).alias("active_domains"),
        F.count_if(is_item_from("hosting")).alias("hosting_count"),
        F.count_if(is_item_from("hosting") & F.col("active")).alias("active_hostings"),
        F.sum(invoice_line_count).alias("line_count"),
        F.count_if(is_item_from("invoice")).alias("invoice_count"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.min("first_duedate").alias("first_duedate"),
        F.max("last_duedate").alias("last_duedate"),
    )


def group_linked_users(products: DataFrame) -> DataFrame:
    """Group users connected by shared domain names, using the lowest user id as the group id.

    Each owner of a name gets one edge, to the owner with the lowest id, instead of one per pair.
    """
    owners = materialise(
        products.filter("userid IS NOT NULL")
        .select("userid", plain_name("domain").alias("name"))
        .distinct()
    )
    shared_names = (
        owners.groupBy("name")
        .agg(F.min("userid").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(owners, shared_names, ["name"], "inner").select(
        "userid", "first_holder"
    )
    members = connected_components(edges).toDF("userid", "component")
    groups = members.groupBy("component").agg(
        F.min("userid").alias("group_id"), F.count("*").alias("group_size")
    )
    singletons = owners.selectExpr("userid", "userid AS group_id", "1 AS group_size")
    return (
        union_by_name(
            [singletons, lookup_join(members, groups, ["component"], "inner")]
        )
        .groupBy("userid")
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )

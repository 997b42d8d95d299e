"""Account reports that join users, their products and their invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.billing import products
from ledgerflow.billing.accounts import group_linked_users, summarise_accounts
from ledgerflow.billing.linkage import link_lines_to_products
from ledgerflow.schemas import DOMAIN, DOMAIN_EXTRACT, HOSTING, HOSTING_EXTRACT, INVOICE
from ledgerflow.sources.inputs import Folders, read_billing_table, read_table


def domains_with_hosting(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each domain to every hosting subscription of the same user."""
    domain = read_billing_table(spark, data_dir, DOMAIN)
    hosting = read_billing_table(spark, data_dir, HOSTING)
    return products.join_domains_to_hosting(domain, hosting)


def domains_with_invoices(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each domain to every invoice line of the same user."""
    domain = read_billing_table(spark, data_dir, DOMAIN)
    lines = read_billing_table(spark, data_dir, INVOICE)
    return products.join_domains_to_invoices(domain, lines)


def hosting_domain_name_match(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Match hosting subscriptions to registered domains by name, since IDs do not link them."""
    hosting = read_table(spark, data_dir, HOSTING_EXTRACT)
    return products.match_hosting_by_domain_name(
        hosting, read_table(spark, data_dir, DOMAIN_EXTRACT)
    )


def orphan_invoice_lines(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find billed products that match none of the user's domains or hosting subscriptions."""
    lines = read_billing_table(spark, data_dir, INVOICE)
    return products.find_unowned_billed_products(
        lines, _read_raw_products(spark, data_dir)
    )


def renewals_due(
    spark: SparkSession, data_dir: Folders, year: int = 2022, month: int = 1
) -> DataFrame:
    """List the active products due in the given month, with their last billed amount."""
    lines = read_billing_table(spark, data_dir, INVOICE)
    return products.get_products_due(
        _read_products_with_dates(spark, data_dir), lines, year, month
    )


def user_account_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise each user's domains, hosting and billing in one row."""
    lines = read_billing_table(spark, data_dir, INVOICE)
    return summarise_accounts(_read_raw_products(spark, data_dir), lines)


def linked_accounts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group users that are linked, directly or transitively, by a shared domain name."""
    return group_linked_users(_read_raw_products(spark, data_dir))


def invoice_product_linkage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Link each invoice line to the domain or subscription that it most likely bills."""
    return link_lines_to_products(
        read_billing_table(spark, data_dir, INVOICE),
        _read_products_with_dates(spark, data_dir),
    )


def _read_products_with_dates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return products.union_products(
        *[read_billing_table(spark, data_dir, t) for t in (DOMAIN, HOSTING)]
    )


def _read_raw_products(spark: SparkSession, data_dir: Folders) -> DataFrame:
    extracts = [
        read_table(spark, data_dir, t) for t in (DOMAIN_EXTRACT, HOSTING_EXTRACT)
    ]
    return products.union_products(*extracts)

"""Loading and maintaining the stored domain, hosting and invoice tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.billing.purchases import PRODUCT_KEY, label_purchases
from ledgerflow.functions.ordering import sort_key
from ledgerflow.operators.columns import conform_to_schema, union_by_name
from ledgerflow.operators.integrity import (
    validate_extract,
    validate_and_split,
    raise_if_rejected,
)
from ledgerflow.operators.joins import (
    lookup_join,
    prune_lookup,
    materialise_for_broadcast,
)
from ledgerflow.operators.keyed import latest_per_key
from ledgerflow.operators.skew import HotKeys, find_hot_keys
from ledgerflow.schemas import INVOICE, Table
from ledgerflow.session import materialise
from ledgerflow.sources.deliveries import (
    reject_invalid_files,
    check_delivery_records,
    exclude_files,
)
from ledgerflow.sources.store import Commit, TableStore

# Schema of the stored invoice table. Files written before the label was added read it as null.
LABELLED_INVOICE = StructType(
    [*INVOICE.schema, StructField("purchase_type", StringType())]
)
# Table that tracks the delivered files already merged into the invoice table.
MERGED_FILES = "merged_invoice_files"

_BUCKET = (
    "CASE WHEN userid IS NULL THEN 2 WHEN purchase_type = 'renew' THEN 0 ELSE 1 END"
)
_PART_WITHOUT_DATE_AND_USER = "0_2"


def add_invoice_label(lines: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add the stored invoice table's ``purchase_type`` label to typed lines."""
    return label_purchases(lines, hot=hot).drop("purchase_order")


def replace_invoices(
    commit: Commit, lines: DataFrame, hot: HotKeys | None = None
) -> None:
    """Label typed lines and overwrite the invoice table with them.

    New lines never change a renewal's label, so each year's renewals get their own partition. Most
    of the table is therefore never rewritten, and Parquet statistics let relabelling skip it.
    """
    commit.replace(
        INVOICE.name, add_invoice_label(lines, hot), "duedate", _BUCKET, buckets=3
    )
    commit.drop(MERGED_FILES)


def read_invoices(store: TableStore) -> DataFrame:
    """Read the stored invoice table, with a null label where none was written."""
    return store.read(INVOICE.name, schema=LABELLED_INVOICE)


def load_extracts(
    commit: Commit, extracts: list[tuple[Table, DataFrame]], strict: bool = False
) -> None:
    """Overwrite each table with its extract's valid rows, and ``<table>_quarantine`` with the rest.

    Raises:
        LoadRejected: In strict mode, before anything is written, if any row is invalid.
    """
    validated = {
        table.name: validate_and_split(extract, table) for table, extract in extracts
    }
    if strict:
        for name, result in validated.items():
            raise_if_rejected(result.rejected, name)
    # The invoice load blocks on its write, so start the other writes first.
    for table, extract in sorted(extracts, key=lambda pair: pair[0] is INVOICE):
        if table is INVOICE:
            _load_invoices(commit, extract)
        else:
            commit.replace(table.name, validated[table.name].accepted)
            commit.replace(f"{table.name}_quarantine", validated[table.name].rejected)


def _load_invoices(commit: Commit, extract: DataFrame) -> None:
    """Validate and load the large extract in one pass, routing rejects to their own partition."""
    # Rejected lines have no user, so salt their product key to avoid skewing a single task.
    salt = F.xxhash64("rejected", F.spark_partition_id())
    relid = F.when(F.isnull("rejected"), F.col("relid")).otherwise(salt)
    lines = validate_extract(extract, INVOICE).withColumn("relid", relid)
    # Sampling the raw extract reads two columns; sampling validated lines would validate them all.
    replace_invoices(commit, lines, find_hot_keys(extract, PRODUCT_KEY))
    rejected = commit.split_off(INVOICE.name, _PART_WITHOUT_DATE_AND_USER, "rejected")
    commit.replace("invoice_quarantine", rejected.select("rejected.*"))


def upsert_products(
    commit: Commit, stored: DataFrame, records: DataFrame, table: Table
) -> None:
    """Upsert each key's row from the latest valid file. Reprocessing a file is idempotent."""
    validated = materialise(check_delivery_records(records, table.name, table))
    accepted = reject_invalid_files(commit, validated, f"rejected_{table.name}_files")
    combined = union_by_name(
        [stored, accepted.select(*table.columns, "file_id", "record_no")]
    )
    latest = latest_per_key(combined, table.key, ["file_id", "record_no"])
    commit.replace(table.name, latest.select(*table.columns, "file_id"))


def merge_invoice_files(commit: Commit, records: DataFrame) -> DataFrame:
    """Run `merge_invoice_lines` on the valid invoice files that are not yet in `MERGED_FILES`."""
    if commit.has(MERGED_FILES):
        records = exclude_files(records, commit.read(MERGED_FILES))
    validated = materialise(check_delivery_records(records, INVOICE.name, INVOICE))
    new_lines = reject_invalid_files(commit, validated, "rejected_invoice_files")
    commit.append(MERGED_FILES, new_lines.select("file_kind", "file_id").distinct())
    return merge_invoice_lines(commit, new_lines)


def merge_invoice_lines(commit: Commit, new_lines: DataFrame) -> DataFrame:
    """Append lines to the stored invoice table, and return the effect on each product.

    A stored renewal always has an earlier line, so its label never changes or affects other labels.
    Only the non-renewal lines of affected products are relabelled, and only partitions in which a
    stored label changes are rewritten. The result can be read until the commit ends.
    """
    affected_keys = materialise_for_broadcast(new_lines.select(*PRODUCT_KEY).distinct())
    renewals, candidates = _split_renewals(commit.read(INVOICE.name))
    # Sample hot keys once and reuse them for both joins and the labelling.
    hot = find_hot_keys(
        union_by_name([candidates[PRODUCT_KEY], new_lines[PRODUCT_KEY]]), PRODUCT_KEY
    )

    existing = lookup_join(candidates, affected_keys, PRODUCT_KEY, "left_semi", hot)
    existing = existing.withColumnRenamed("purchase_type", "former_type")
    combined = union_by_name(
        [
            existing.withColumn("is_added", F.lit(False)),
            new_lines.select(*INVOICE.columns, F.lit(True).alias("is_added")),
        ]
    )
    relabelled = materialise(label_purchases(combined, hot=hot))
    changed = relabelled.filter("NOT is_added AND NOT former_type <=> purchase_type")
    stored_label_cols = {
        "purchase_type": F.col("former_type"),
        "new_type": F.col("purchase_type"),
    }
    changed_partitions = commit.parts_of(
        INVOICE.name, changed.withColumns(stored_label_cols)
    )
    lines_to_write = (
        relabelled.withColumns(stored_label_cols)
        .filter(F.col("is_added") | commit.part(INVOICE.name).isin(changed_partitions))
        .withColumn("purchase_type", F.col("new_type"))
    )
    retained_renewals, non_renewals = _split_renewals(
        commit.read_parts(INVOICE.name, changed_partitions)
    )
    unaffected = lookup_join(non_renewals, affected_keys, PRODUCT_KEY, "left_anti", hot)
    merged = conform_to_schema(
        union_by_name([retained_renewals, unaffected, lines_to_write]), LABELLED_INVOICE
    )
    commit.replace_parts(INVOICE.name, merged, changed_partitions)
    return _summarise_merge_effects(
        relabelled, prune_lookup(renewals, affected_keys, PRODUCT_KEY)
    )


def _split_renewals(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored lines into renewals and first-purchase candidates (new or unlabelled)."""
    lines = conform_to_schema(stored, LABELLED_INVOICE)
    is_renewal = F.col("purchase_type").eqNullSafe("renew")
    return lines.filter(is_renewal), lines.filter(~is_renewal)


def _summarise_merge_effects(lines: DataFrame, renewals: DataFrame) -> DataFrame:
    # Pre-aggregate renewals to one count row per product. Its sort columns are null, so it is last.
    combined = union_by_name([lines, renewals.groupBy(*PRODUCT_KEY).count()])
    first_line = F.min(sort_key(["duedate", "invoiceid", "is_added"]))
    stored_count = F.count_if(~F.col("is_added")) + F.coalesce(F.sum("count"), F.lit(0))
    effect = F.when(stored_count == 0, "new_product").when(
        first_line["is_added"], "backdated"
    )
    return (
        combined.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            stored_count.alias("stored_lines"),
            F.count_if("is_added").alias("added_lines"),
            first_line["duedate"].alias("first_duedate"),
            first_line["invoiceid"].alias("first_invoiceid"),
            effect.otherwise("renewed").alias("effect"),
        )
        .filter("added_lines > 0")
    )

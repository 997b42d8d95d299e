"""Record linkage between invoice lines and the products they most likely bill.

``relid`` can be missing, and domain and hosting ids overlap. Instead of comparing a line with all
of its user's products, blocking keys are derived from the line. An as-of scan over the products
with each key picks one candidate per table for the line's date. The candidates are then scored.

A line only bills products of its own user, so a single shuffle by user co-locates the data for
all of these steps. Only skewed users, too large for one task, are shuffled by blocking key instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import DOMAIN_NAME_PATTERN, plain_name
from ledgerflow.operators.columns import compute_once, union_by_name
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import (
    aggregate_preceding,
    aggregate_group,
    scan_groups,
)
from ledgerflow.operators.sizes import (
    ensure_parallelism,
    get_memory_bound_partition_count,
)
from ledgerflow.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from ledgerflow.session import materialise

# Case-insensitive prefixes of the line types that bill each table's products.
TYPE_PREFIX_PATTERNS = {"domain": "domain", "hosting": "hosting|addon|setup"}
# Score contributed by each matching criterion. The weights sum to 100.
MATCH_WEIGHTS = {"id": 40, "name": 30, "type": 15, "lifetime": 8, "billing_day": 7}

_MATCH_COLUMNS = ["relid", "type", "description", "duedate"]
_MATCH_GROUP_KEY = ["userid", "clues_id"]
_LINK_COLUMNS = ["source_table", "product_id", "product_name", "evidence", "score"]


def link_lines_to_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``source_table``, ``product_id``, ``product_name``, ``evidence`` and ``score``.

    These are null for unmatched lines. A link requires a match on the id or on a domain name in
    the description, and on both if the line's type indicates the other table. Matching falls back
    to type and dates only if the line has no domain name and its ``relid`` is null (not 0).
    """
    rows = union_by_name(
        [
            lines.select("userid", F.struct("*").alias("line")),
            _product_structs(products),
        ]
    )
    num_partitions = get_memory_bound_partition_count(rows)
    linked_dfs = []
    if hot := find_hot_keys(rows, ["userid"]):
        hot_rows, rows = hot.split(rows)
        linked_dfs.append(_link_across_partitions(hot_rows))
    linked_dfs.append(
        _link_within_partitions(rows.repartition(num_partitions, "userid"))
    )
    return union_by_name(linked_dfs).select(
        "line.*", *[f"link.{field}" for field in _LINK_COLUMNS]
    )


def _link_within_partitions(rows: DataFrame) -> DataFrame:
    """Return each ``line`` with its best ``link``. Needs no shuffle if partitioned by user."""
    lookups = _add_best_link(
        _find_candidate_products(_build_key_events(rows), NO_HOT_KEYS)
    )
    best_link = F.max("link").over(Window.partitionBy(*_MATCH_GROUP_KEY))
    return lookups.select("line", best_link.alias("link")).filter(F.isnotnull("line"))


def _link_across_partitions(rows: DataFrame) -> DataFrame:
    """Return each ``line`` with its best ``link``, handling skewed users and blocking keys."""
    events = materialise(_build_key_events(ensure_parallelism(rows)).drop("line"))
    best_links = (
        _add_best_link(_find_candidate_products(events))
        .groupBy(*_MATCH_GROUP_KEY)
        .agg(F.max("link").alias("link"))
    )
    lines = rows.filter(F.isnotnull("line")).select(
        "userid", _match_columns_hash().alias("clues_id"), "line"
    )
    return lookup_join(lines, materialise(best_links), _MATCH_GROUP_KEY).select(
        "line", "link"
    )


def _product_structs(products: DataFrame) -> DataFrame:
    product = F.struct(
        "nextduedate",
        "registered",
        "id",
        plain_name("domain").alias("name"),
        "source_table",
    )
    return products.dropna(subset=["id", "userid"]).select(
        "userid", product.alias("product")
    )


def _build_key_events(rows: DataFrame) -> DataFrame:
    """Explode lines and products into one row per blocking ``key``.

    Only the first lookup row of each line carries the ``line`` struct.
    """
    line, product = F.col("line"), F.col("product")
    description = F.lower(F.coalesce(line["description"], F.lit("")))
    extracted_names = F.regexp_extract_all(description, F.lit(DOMAIN_NAME_PATTERN), 0)
    table_hints = [
        F.when(line["type"].rlike(f"(?i)^ *({p})"), t)
        for t, p in TYPE_PREFIX_PATTERNS.items()
    ]
    match_fields = {
        "clues_id": _match_columns_hash(),
        "relid": line["relid"],
        "names": F.array_distinct(extracted_names),
        "hint": F.coalesce(*table_hints),
        "day": line["duedate"],
    }
    line_names = F.when(_has_no_match_key(), F.array(F.lit(""))).otherwise(
        F.col("names")
    )
    line_keys = _keys(F.col("relid"), F.day("day"), line_names)
    # Also key products by the empty name, as a fallback for lines with no id or domain name.
    product_names = F.array(product["name"], F.lit(""))
    product_keys = _keys(product["id"], F.day(product["nextduedate"]), product_names)
    keys = F.posexplode(
        F.when(F.isnull(product), line_keys).otherwise(product_keys)
    ).alias("pos", "key")
    return (
        compute_once(rows, match_fields)
        .select("*", keys)
        .select(
            "userid",
            "key",
            *match_fields,
            "product",
            F.when(F.col("pos") == 0, line).alias("line"),
        )
    )


def _match_columns_hash() -> Column:
    return F.xxhash64(
        F.to_json(
            F.struct(*[F.col("line")[name].alias(name) for name in _MATCH_COLUMNS])
        )
    )


def _keys(product_id: Column, billing_day: Column, names: Column) -> Column:
    """Build the blocking keys: the id, and each name with and without the day of the month."""

    def build_name_keys(name: Column) -> Column:
        return F.array(
            F.concat(F.lit(":"), name), F.concat(billing_day, F.lit(":"), name)
        )

    keys = F.array_append(
        F.flatten(F.transform(names, build_name_keys)), product_id.cast("string")
    )
    return F.array_compact(keys)


def _has_no_match_key() -> Column:
    return F.isnull("relid") & (F.size("names") == 0)


def _find_candidate_products(
    events: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Select one candidate product per lookup row and source table, as of the line's date.

    Among products registered by that date, the one with the latest next due date is chosen, so it
    covers the date whenever any of them does. If none is registered yet, the earliest is used.
    """
    scans, candidates = {}, {}
    for table in TYPE_PREFIX_PATTERNS:
        table_event = F.when(
            F.col("product.source_table") == table, F.struct("day", "product")
        )
        scans[f"running_{table}"] = aggregate_preceding(F.max, table_event["product"])
        scans[f"first_{table}"] = aggregate_group(F.min, table_event)
        candidates[table] = F.coalesce(f"running_{table}", f"first_{table}.product")
    is_lookup = F.isnull("product")
    valid_from = F.coalesce("product.registered", F.lit("0001-01-01").cast("date"))
    event_date = F.when(is_lookup, F.col("day")).otherwise(valid_from)
    events = events.withColumns({"day": event_date, "is_search": is_lookup})
    scanned = scan_groups(events, ["userid", "key"], ["day", "is_search"], scans, hot)
    return scanned.filter("is_search").withColumns(candidates)


def _add_best_link(lookups: DataFrame) -> DataFrame:
    """Add the highest-scoring candidate of each lookup row as ``link``."""
    return lookups.withColumn(
        "link", F.greatest(*[_score_candidate(F.col(t)) for t in TYPE_PREFIX_PATTERNS])
    )


def _score_candidate(product: Column) -> Column:
    """Return a link struct that sorts by score, or null if the product is not a valid match."""
    due_date = F.col("day")
    matches = {
        "id": F.col("relid") == product["id"],
        "name": F.array_contains("names", product["name"]),
        "type": F.col("hint") == product["source_table"],
        "billing_day": F.day(due_date) == F.day(product["nextduedate"]),
        "lifetime": due_date.between(product["registered"], product["nextduedate"]),
    }
    is_valid_match = F.when(
        ~matches["type"], matches["id"] & matches["name"]
    ).otherwise(
        matches["id"] | matches["name"] | (_has_no_match_key() & matches["type"])
    )
    link = F.struct(
        sum(
            F.when(cond, MATCH_WEIGHTS[criterion]).otherwise(0)
            for criterion, cond in matches.items()
        ).alias("score"),
        (product["registered"] <= due_date).alias("existed"),
        product["registered"].alias("registered"),
        product["source_table"].alias("source_table"),
        product["id"].alias("product_id"),
        product["name"].alias("product_name"),
        F.concat_ws(
            ",", *[F.when(cond, criterion) for criterion, cond in matches.items()]
        ).alias("evidence"),
    )
    return F.when(is_valid_match, link)

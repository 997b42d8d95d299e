"""DuckDB SQL for the expected results of the non-approximate jobs in `ledgerflow.plans.profiles`."""

from itertools import combinations

from ledgerflow.profiling.candidates import (
    BILLED_PRODUCT_CANDIDATES,
    SINGLE_COLUMN_CANDIDATES,
    TWO_COLUMN_CANDIDATES,
)
from ledgerflow.profiling.relations import JoinKey, Relation
from ledgerflow.schemas import EXTRACTS


def _join_condition_sql(relation: Relation) -> str:
    column_pairs = zip(relation.left.columns, relation.right.columns)
    return " AND ".join(f"a.{left} = b.{right}" for left, right in column_pairs)


def _all_not_null_sql(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _non_null_keys_sql(join_key: JoinKey) -> str:
    return f"(SELECT {', '.join(join_key.columns)} FROM stg_{join_key.table} WHERE {_all_not_null_sql(join_key.columns)})"


RELATIONSHIP_REPORT = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, count(*) AS matching_count,
        count(*) / (SELECT nullif(count(*), 0) FROM stg_{relation.left.table}) * 100 AS percentage
    FROM stg_{relation.left.table} a JOIN stg_{relation.right.table} b ON {_join_condition_sql(relation)}"""
    for relation in SINGLE_COLUMN_CANDIDATES + TWO_COLUMN_CANDIDATES
)

FOREIGN_KEY_TRIAL = " UNION ALL ".join(
    f"""SELECT *, parent_unique AND orphan_rows = 0 AS holds FROM (
    SELECT '{relation}' AS relation, count(*) AS checked_rows,
        count(*) FILTER (parents = 0) AS orphan_rows,
        count(DISTINCT child) FILTER (parents = 0) AS orphan_keys,
        count(*) FILTER (parents > 1) AS ambiguous_rows,
        (SELECT count(*) = count(DISTINCT b) FROM {_non_null_keys_sql(relation.right)} b) AS parent_unique
    FROM (
        SELECT a AS child,
            (SELECT count(*) FROM stg_{relation.right.table} b
                WHERE {_join_condition_sql(relation)}) AS parents
        FROM {_non_null_keys_sql(relation.left)} a))"""
    for relation in SINGLE_COLUMN_CANDIDATES + BILLED_PRODUCT_CANDIDATES
)

KEY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count({column}) AS non_null_count, count(DISTINCT {column}) AS distinct_count,
        row_count = non_null_count AND row_count = distinct_count AS is_key
    FROM {table.name}"""
    for table in EXTRACTS
    for column in table.columns
)

INVOICE_KEY_SEARCH = " UNION ALL ".join(
    f"""SELECT '{",".join(key_columns)}' AS key_columns,
        (SELECT count(*) FROM stg_invoice WHERE NOT ({_all_not_null_sql(key_columns)})) AS null_rows,
        count(*) AS distinct_keys, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated_rows,
        coalesce(max(n), 0) AS largest_group
    FROM (
        SELECT count(*) AS n FROM stg_invoice
        WHERE {_all_not_null_sql(key_columns)} GROUP BY {",".join(key_columns)})"""
    for key_size in range(1, 6)
    for key_columns in combinations(
        ("invoiceid", "userid", "relid", "type", "description"), key_size
    )
)

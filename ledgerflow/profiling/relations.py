"""Score candidate join keys without running the joins.

Join cardinality depends only on the frequency of each key value on either side. All keys with the
same data types are therefore counted in one aggregation, however many candidates use them, and a
hot key produces one row instead of the product of its left and right counts.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.counts import partial_counts


class JoinKey(NamedTuple):
    """A table and its join columns, in comparison order."""

    table: str
    columns: tuple[str, ...]

    def __str__(self) -> str:
        return f"{self.table}({','.join(self.columns)})"


class Relation(NamedTuple):
    """A candidate join. As a foreign key, the left table references the right."""

    left: JoinKey
    right: JoinKey

    def __str__(self) -> str:
        return f"{self.left}={self.right}"


def key(table: str, *columns: str) -> JoinKey:
    """Create a `JoinKey` from a table name and column names."""
    return JoinKey(table, columns)


def build_match_histogram(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> DataFrame:
    """Count the ``keys`` per ``relation`` for each combination of ``left_rows`` and ``right_rows``.

    Rows with a null in the key are counted as a single key with ``complete`` set to false. Every
    relation has at least one row, even if its tables are empty. List the largest table first.
    """
    dtypes = {name: dict(df.dtypes) for name, df in tables.items()}
    relations_by_types = defaultdict(dict)
    for relation in relations:
        aligned = _align_key_order(relation, list(tables))
        key_types = tuple(
            dtypes[aligned.left.table][name] for name in aligned.left.columns
        )
        relations_by_types[key_types][str(relation)] = aligned
    return union_by_name(
        [
            _compute_histogram(tables, group, key_types)
            for key_types, group in relations_by_types.items()
        ]
    )


def _align_key_order(relation: Relation, table_order: Sequence[str]) -> Relation:
    """Sort column pairs by the larger table's column names, so it has fewer join keys to count."""
    larger_table_cols = min(
        relation, key=lambda side: table_order.index(side.table)
    ).columns
    order = sorted(range(len(larger_table_cols)), key=larger_table_cols.__getitem__)
    return Relation(
        *[key(side.table, *[side.columns[i] for i in order]) for side in relation]
    )


def _compute_histogram(
    tables: Mapping[str, DataFrame],
    relations: Mapping[str, Relation],
    key_types: Sequence[str],
) -> DataFrame:
    join_keys = sorted(set().union(*relations.values()))
    key_cols = [f"part_{position}" for position in range(len(key_types))]
    count_cols = {side: f"rows_{index}" for index, side in enumerate(join_keys)}

    def build_key_struct(side: JoinKey) -> Column:
        is_complete = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in side.columns)
        )
        values = [
            F.when(is_complete, F.col(name)).alias(alias)
            for name, alias in zip(side.columns, key_cols)
        ]
        return F.struct(F.lit(join_keys.index(side)).alias("side"), *values)

    def count_side_rows(side: JoinKey) -> Column:
        side_count = F.when(
            F.col("side") == join_keys.index(side), F.col("count")
        ).otherwise(0)
        return F.sum(side_count).alias(count_cols[side])

    def build_relation_struct(name: str) -> Column:
        left, right = (count_cols[side] for side in relations[name])
        return F.expr(
            f"struct('{name}' AS relation, {left} AS left_rows, {right} AS right_rows)"
        )

    key_dfs = [
        tables[name].select(
            F.inline(
                F.array(*[build_key_struct(k) for k in join_keys if k.table == name])
            )
        )
        for name in sorted({side.table for side in join_keys})
    ]
    placeholder = key_dfs[0].sparkSession.sql("SELECT -1 AS side")
    return (
        partial_counts(union_by_name([*key_dfs, placeholder]), key_cols)
        .groupBy(*key_cols)
        .agg(*map(count_side_rows, join_keys))
        .groupBy(F.isnotnull(key_cols[0]).alias("complete"), *count_cols.values())
        .agg(F.count("*").alias("keys"))
        .select(
            F.inline(F.array(*map(build_relation_struct, relations))),
            "complete",
            "keys",
        )
    )


def sum_over_keys(expression: str, condition: str = "true") -> Column:
    """Sum a SQL expression over the non-null keys from `build_match_histogram` that meet a condition."""
    return F.expr(
        f"sum(CASE WHEN complete AND ({condition}) THEN keys * ({expression}) ELSE 0 END)"
    )


def count_join_matches(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> DataFrame:
    """Return each join's row count and its percentage of left-table rows, highest percentage first."""
    match_count = sum_over_keys("left_rows * right_rows")
    percentage = F.try_divide(match_count, F.expr("sum(keys * left_rows)")) * 100
    return (
        build_match_histogram(_nullify_out_of_range_keys(tables, relations), relations)
        .groupBy("relation")
        .agg(match_count.alias("matching_count"), percentage.alias("percentage"))
        .orderBy(F.desc("percentage"), "relation")
    )


def _nullify_out_of_range_keys(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> dict[str, DataFrame]:
    """Null out the largest table's key values outside the min/max range of the columns they join to.

    These values cannot match, and as nulls they are counted without being shuffled.
    """
    largest_table = next(iter(tables))
    join_targets = defaultdict(set)
    for side, other_side in (
        sides for relation in relations for sides in permutations(relation)
    ):
        if side.table == largest_table:
            for column, other_column in zip(
                side.columns, other_side.columns, strict=True
            ):
                join_targets[column].add((other_side.table, other_column))

    def nullify_out_of_range(column: str) -> Column:
        values = union_by_name(
            [
                tables[t].select(F.col(c).alias("v"))
                for t, c in sorted(join_targets[column])
            ]
        )
        bounds = values.agg(
            F.struct(F.min("v").alias("low"), F.max("v").alias("high"))
        ).scalar()
        return F.when(
            F.col(column).between(bounds["low"], bounds["high"]), F.col(column)
        )

    return {
        **tables,
        largest_table: tables[largest_table].withColumns(
            {c: nullify_out_of_range(c) for c in join_targets}
        ),
    }


def check_foreign_keys(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> DataFrame:
    """Check whether each relation ``holds`` as a foreign key and count its violations."""
    parent_unique = sum_over_keys("1", "right_rows > 1") == 0
    orphan_count = sum_over_keys("left_rows", "right_rows = 0")
    return (
        build_match_histogram(tables, relations)
        .groupBy("relation")
        .agg(
            sum_over_keys("left_rows").alias("checked_rows"),
            orphan_count.alias("orphan_rows"),
            sum_over_keys("1", "left_rows > 0 AND right_rows = 0").alias("orphan_keys"),
            sum_over_keys("left_rows", "right_rows > 1").alias("ambiguous_rows"),
            parent_unique.alias("parent_unique"),
            (parent_unique & (orphan_count == 0)).alias("holds"),
        )
    )

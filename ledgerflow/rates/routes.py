"""Shortest paths from the base currency through the quote graph, computed for all days at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.schemas import DATE, DESTINATION, FORWARD_RATE, SOURCE
from ledgerflow.session import materialise

_NODE_KEY = [DATE, "currency_key"]


def find_shortest_routes(rates: DataFrame, base_currency: Column) -> DataFrame:
    """Return ``hops``, ``previous_key`` and the cumulative ``rate`` per day and reachable currency.

    Runs a breadth-first search with no depth limit, using one join per hop. Ties between equally
    short routes are broken by the lowest ``previous_key``.
    """
    edges = materialise(
        _build_edges(rates).filter(F.col("currency_key") != base_currency)
    )
    frontier = edges.filter(F.col("previous_key") == base_currency).withColumn(
        "hops", F.lit(1)
    )
    levels = [frontier]
    while True:
        # Every edge has a reverse edge, so only the last two levels can be revisited.
        frontier = materialise(
            _expand_frontier(frontier, edges, visited=levels[-2:], hops=len(levels) + 1)
        )
        if frontier.isEmpty():
            return union_by_name(levels).select(
                *_NODE_KEY, "hops", "previous_key", "rate"
            )
        levels.append(frontier)


def _build_edges(rates: DataFrame) -> DataFrame:
    """Build an edge per positive quote, plus a reciprocal edge if the reverse is not quoted."""

    def build_edge(from_column: str, to_column: str, rate: Column) -> Column:
        return F.struct(
            F.col(from_column).alias("previous_key"),
            F.col(to_column).alias("currency_key"),
            rate.alias("rate"),
            F.lit(from_column == SOURCE).alias("quoted"),
        )

    rate = F.col(FORWARD_RATE).cast("double")
    both_directions = F.array(
        build_edge(SOURCE, DESTINATION, rate), build_edge(DESTINATION, SOURCE, 1 / rate)
    )
    return (
        rates.filter((F.col(FORWARD_RATE) > 0) & (F.col(SOURCE) != F.col(DESTINATION)))
        .select(DATE, F.inline(both_directions))
        .groupBy(*_NODE_KEY, "previous_key")
        .agg(F.max_by("rate", "quoted").alias("rate"))
    )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, visited: list[DataFrame], hops: int
) -> DataFrame:
    candidates = (
        frontier.select(*_NODE_KEY, "rate")
        .toDF(DATE, "previous_key", "rate_so_far")
        .join(edges, [DATE, "previous_key"])
        .withColumns(
            {"rate": F.col("rate_so_far") * F.col("rate"), "hops": F.lit(hops)}
        )
    )
    return (
        union_by_name([candidates, *visited])
        .groupBy(*_NODE_KEY)
        .agg(
            F.min("hops").alias("hops"),
            F.min("previous_key").alias("previous_key"),
            F.min_by("rate", "previous_key").alias("rate"),
        )
        .filter(F.col("hops") == hops)
    )

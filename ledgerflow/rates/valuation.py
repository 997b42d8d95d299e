"""Least-squares fit of one consistent monthly value per currency across all quoted pairs.

Each month's quotes are first aggregated to a count and a sum of log rates per pair. This gives a
linear system with one unknown per currency, whose matrix is the weighted Laplacian of the quote
graph. It is solved by the conjugate gradient method with a diagonal (Jacobi) preconditioner. All
months are solved in parallel, each with its own step sizes and convergence criterion.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.schemas import DATE, DESTINATION, FORWARD_RATE, SOURCE
from ledgerflow.session import materialise

_NODE_KEY = ["month_start", "currency_key"]
_NEIGHBOUR_KEY = ["month_start", "neighbour"]
_SQUARED_RESIDUAL_TOLERANCE = 1e-24
# In exact arithmetic, each month converges in at most one iteration per currency.
_STEPS_PER_CURRENCY = 10


def fit_currency_values(rates: DataFrame, base_currency: Column) -> DataFrame:
    """Fit a monthly ``fitted_rate``, in units per base unit, for currencies connected to the base.

    Raises:
        ArithmeticError: If a month does not converge within its iteration limit.
    """
    edges = materialise(
        _build_edges(rates).withColumn(
            "is_base", base_currency.eqNullSafe(F.col("currency_key"))
        )
    )
    solution = _solve(
        materialise(_filter_connected_to_base(edges).filter("NOT is_base"))
    )
    return solution.select(
        *_NODE_KEY, F.exp("log_value").alias("fitted_rate"), "quote_count"
    )


def _build_edges(rates: DataFrame) -> DataFrame:
    """Count ``quotes`` and sum signed log rates (``pull``) per month, currency and neighbour."""

    def build_edge(currency_column: str, neighbour_column: str, sign: int) -> Column:
        return F.struct(
            F.col(currency_column).alias("currency_key"),
            F.col(neighbour_column).alias("neighbour"),
            (sign * F.ln(FORWARD_RATE)).alias("pull"),
        )

    both_directions = F.array(
        build_edge(DESTINATION, SOURCE, 1), build_edge(SOURCE, DESTINATION, -1)
    )
    return (
        rates.filter((F.col(FORWARD_RATE) > 0) & (F.col(SOURCE) != F.col(DESTINATION)))
        .select(month_start(DATE), F.inline(both_directions))
        .groupBy(*_NODE_KEY, "neighbour")
        .agg(F.count("*").alias("quotes"), F.sum("pull").alias("pull"))
    )


def _solve(edges: DataFrame) -> DataFrame:
    """Iterate until every month converges, with one join, aggregation and write per iteration."""
    residual = F.col("residual")
    direction = F.col("direction")
    quote_count = F.col("quote_count")
    # Each window partition has one row per currency, regardless of the number of quotes and pairs.
    month_window = Window.partitionBy("month_start")
    squared_residual_norm = F.sum(residual * residual / quote_count).over(month_window)
    not_converged = F.col("error") > F.col("goal")
    alpha = F.when(not_converged, F.col("error") / F.col("curvature")).otherwise(0.0)
    beta = F.when(not_converged, F.col("new_error") / F.col("error")).otherwise(0.0)

    state = materialise(
        edges.groupBy(*_NODE_KEY)
        .agg(F.sum("quotes").alias("quote_count"), F.sum("pull").alias("residual"))
        .withColumns(
            {
                "log_value": F.lit(0.0),
                "direction": residual / quote_count,
                "error": squared_residual_norm,
            }
        )
        .withColumn("goal", F.col("error") * _SQUARED_RESIDUAL_TOLERANCE)
        .withColumn("most_steps", F.count("*").over(month_window) * _STEPS_PER_CURRENCY)
    )
    if state.isEmpty():
        return state
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name not in _NODE_KEY
    ]
    hot_keys = find_hot_keys(edges, _NEIGHBOUR_KEY)
    for iteration in count(1):
        neighbour_directions = state.select(*_NODE_KEY, "direction").toDF(
            *_NEIGHBOUR_KEY, "theirs"
        )
        joined = lookup_join(
            edges, neighbour_directions, _NEIGHBOUR_KEY, "inner", hot_keys
        )
        observation = Observation()
        state = materialise(
            union_by_name(
                [
                    state,
                    joined.select(
                        *_NODE_KEY, (F.col("quotes") * F.col("theirs")).alias("drawn")
                    ),
                ]
            )
            .groupBy(*_NODE_KEY)
            .agg(
                *passthrough_aggs, F.coalesce(F.sum("drawn"), F.lit(0.0)).alias("drawn")
            )
            .withColumn("image", quote_count * direction - F.col("drawn"))
            .withColumn(
                "curvature", F.sum(direction * F.col("image")).over(month_window)
            )
            .withColumn("log_value", F.col("log_value") + alpha * direction)
            .withColumn("residual", residual - alpha * F.col("image"))
            .withColumn("new_error", squared_residual_norm)
            .withColumn("direction", residual / quote_count + beta * direction)
            .withColumn("error", F.col("new_error"))
            .select(*state.columns)
            .observe(
                observation,
                F.min(F.when(not_converged, F.col("most_steps"))).alias("allowed"),
            )
        )
        if observation.get["allowed"] is None:
            return state
        if iteration >= observation.get["allowed"]:
            raise ArithmeticError(
                f"The currency values have not settled after {iteration} steps."
            )


def _filter_connected_to_base(edges: DataFrame) -> DataFrame:
    node, neighbour = (
        F.struct("month_start", F.col(c).alias("key"))
        for c in (_NODE_KEY[1], "neighbour")
    )
    components = connected_components(edges.select(node, neighbour))
    labelled_edges = lookup_join(
        edges.withColumn("node", node), components, ["node"], "inner"
    )
    base_components = labelled_edges.filter("is_base").select("component").distinct()
    return lookup_join(
        labelled_edges, base_components, ["component"], "left_semi"
    ).select(*edges.columns)

"""Streaming currency conversion of incoming requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.columns import union_by_name
from ledgerflow.rates.conversion import convert_amounts
from ledgerflow.schemas import PAIR, TOTAL_TYPE
from ledgerflow.sources.store import Commit, TableStore
from ledgerflow.streaming.sink import store_writer

CONVERSIONS = "conversions"
DAILY_TOTALS = "daily_conversion_totals"
_GROUP_KEYS = ["request_day", *PAIR]


def stream_conversions(
    requests: DataFrame, rates: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append deduplicated requests to `CONVERSIONS` and upsert `DAILY_TOTALS` per currency pair.

    Duplicates can arrive arbitrarily late, so there is no watermark and state keeps all request ids.
    """

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(CONVERSIONS, convert_amounts(batch_df, rates))
        totals = _sum_totals(_to_partial_totals(commit.last_appended(CONVERSIONS)))
        if commit.has(DAILY_TOTALS):
            stored_totals = commit.read(DAILY_TOTALS)
            join_condition = [
                stored_totals[name].eqNullSafe(totals[name]) for name in _GROUP_KEYS
            ]
            totals = _sum_totals(
                union_by_name(
                    [totals, stored_totals.join(totals, join_condition, "left_semi")]
                )
            )
        commit.upsert(DAILY_TOTALS, totals, _GROUP_KEYS)

    deduplicated_df = requests.dropDuplicates(["request_id"])
    return store_writer(deduplicated_df, store, CONVERSIONS, apply_batch)


def _to_partial_totals(conversions: DataFrame) -> DataFrame:
    is_unconverted = F.isnull("converted_amount")
    return conversions.select(
        F.col("requested_at").cast("date").alias("request_day"),
        *PAIR,
        F.lit(1).alias("requests"),
        is_unconverted.cast("int").alias("unconverted"),
        F.when(~is_unconverted, F.col("amount")).alias("total_amount"),
        F.col("converted_amount").alias("total_converted"),
    )


def _sum_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*_GROUP_KEYS).agg(
        F.sum("requests").alias("requests"),
        F.sum("unconverted").alias("unconverted"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.sum("total_converted").alias("total_converted"),
    )

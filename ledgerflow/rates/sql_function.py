"""Currency conversion exposed as a Spark SQL function."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import materialise_for_broadcast
from ledgerflow.operators.nearest import add_nearest_spans, split_spans
from ledgerflow.rates.conversion import select_rate_series
from ledgerflow.schemas import PAIR, RATE_KEY

# Stored keys are never null. Comparing with <=> forces Spark to reshuffle each subquery's result,
# which produces a plan in which adaptive query execution can split a hot pair's skewed partition.
_CONVERSION_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    amount DECIMAL(17,2), day DATE, source BIGINT, destination BIGINT)
RETURNS DECIMAL(38,14)
COMMENT 'The amount at the rate of the directed pair that is nearest to the day.'
RETURN amount * coalesce(
    (SELECT max(rate) FROM {name}_calendar
     WHERE source_currency_key <=> source AND destination_currency_key = destination
       AND calendar_date = day),
    {name}_span_rate(
        (SELECT first(spans) FROM {name}_long_spans
         WHERE source_currency_key <=> source AND destination_currency_key = destination),
        day))
"""
_SPAN_RATE_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_span_rate(
    spans ARRAY<STRUCT<span_start: DATE, span_end: DATE, rate: DECIMAL(20,12)>>, day DATE)
RETURNS DECIMAL(20,12)
RETURN get(
    filter(spans, s -> day >= coalesce(s.span_start, day) AND day <= coalesce(s.span_end, day)), 0
).rate
"""


def register_conversion_function(
    rates: DataFrame, name: str = "convert_currency"
) -> None:
    """Register ``name(amount, date, source, destination)`` as a temporary SQL function.

    Spark inlines the function and rewrites it as equi-joins, so no rows are processed in Python.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain function name.")
    rate_series = select_rate_series(rates.dropna(subset=RATE_KEY))
    short_spans, long_spans = split_spans(
        add_nearest_spans(rate_series, PAIR, "rate_date"), "rate_date"
    )
    epoch_days = F.sequence(F.unix_date("span_start"), F.unix_date("span_end"))
    calendar = short_spans.withColumn("number", F.explode(epoch_days)).select(
        *PAIR, F.date_from_unix_date("number").alias("calendar_date"), "rate"
    )
    span_list = F.collect_list(F.struct("span_start", "span_end", "rate")).alias(
        "spans"
    )
    calendar.createOrReplaceTempView(f"{name}_calendar")
    materialise_for_broadcast(
        long_spans.groupBy(*PAIR).agg(span_list)
    ).createOrReplaceTempView(f"{name}_long_spans")
    for ddl in (_SPAN_RATE_FUNCTION_DDL, _CONVERSION_FUNCTION_DDL):
        rates.sparkSession.sql(ddl.format(name=name))

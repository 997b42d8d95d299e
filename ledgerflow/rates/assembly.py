"""Validate and deduplicate candidate rows for a full build of the rate table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.integrity import (
    first_violation,
    flag_duplicates_after_first,
    flag_constraint_violations,
)
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.rates.currencies import flag_unknown_currencies
from ledgerflow.rates.quotes import expand_to_both_directions, flag_invalid_quotes
from ledgerflow.rates.reverse import get_inversion_error_conditions, with_mirrors
from ledgerflow.schemas import FORWARD_RATE, INVERSE_RATE, RATE_KEY, RATES

# Candidate sources, in order of precedence.
ORIGINS = ["feed", "mirror", "quote"]


def build_rate_candidates(
    rates: DataFrame, quotes: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Union feed rates, their reverse-pair mirrors and both quote directions, tagged by ``origin``.

    ``reason`` is null on exactly one candidate per key. Invalid candidates carry their rejection
    reason, and duplicates of a higher-precedence origin or earlier quote are marked ``displaced``.
    """
    validated = flag_unknown_currencies(
        flag_constraint_violations(rates, RATES), currencies
    )
    validated = validated.withColumn(
        "_obstacle",
        first_violation(get_inversion_error_conditions(FORWARD_RATE, INVERSE_RATE)),
    )
    is_mirror = F.col("is_mirror")
    feed_candidates = with_mirrors(validated, F.isnull("reason")).withColumns(
        {
            "reason": F.when(is_mirror, F.col("_obstacle")).otherwise(F.col("reason")),
            "origin": F.when(is_mirror, "mirror").otherwise("feed"),
        }
    )
    quote_candidates = expand_to_both_directions(
        flag_invalid_quotes(quotes, currencies), "quote_id", "reason"
    )
    candidates = union_by_name(
        [
            feed_candidates.drop("is_mirror", "_obstacle"),
            quote_candidates.withColumn("origin", F.lit("quote")),
        ]
    ).withColumn("_rank", F.array_position(F.lit(ORIGINS), F.col("origin")))
    input_keys = union_by_name(
        [rates.select(*RATE_KEY), expand_to_both_directions(quotes).select(*RATE_KEY)]
    )
    hot_keys = find_hot_keys(input_keys, RATE_KEY)
    flagged = flag_duplicates_after_first(
        candidates, RATE_KEY, ["_rank", "quote_id"], "displaced", hot_keys
    )
    return flagged.drop("_rank")

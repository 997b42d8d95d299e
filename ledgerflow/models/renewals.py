"""Predict which products will be billed again in the following year.

Each product-year is described by billing pattern features. The model is the historical renewal
rate of each pattern, shrunk towards the rate of coarser feature groups when examples are sparse.
Training takes a single aggregation and is independent of how the input is partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.billing.purchases import PRODUCT_KEY, filter_product_lines
from ledgerflow.session import materialise

# Ordered from most to least predictive. Each feature has at most 13 distinct values.
FEATURES = ["months_overdue", "cycle_months", "months_billed", "years_billed"]
# Number of examples at which a pattern's observed rate and its parent group's rate weigh equally.
PRIOR_STRENGTH = 20
_SCORE_STEPS = 10_000


def build_product_year_features(lines: DataFrame) -> DataFrame:
    """Return one row per product and billed ``year``, with point-in-time `FEATURES` and ``renewed``."""
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("year")
    # "months" is a bitmask of billed months; "recent" shifts it above the previous year's bitmask.
    month_mask = F.col("months")
    months_until_january = 13 - F.length(F.bin(month_mask))
    billed_previous_year = F.lag("year").over(product_window) == F.col("year") - 1
    previous_year_mask = F.when(
        billed_previous_year, F.lag(month_mask).over(product_window)
    ).otherwise(0)
    # Months between the last two bills; 13 means more than a year, or no earlier bill.
    cycle_months = F.nullif(F.locate("1", F.bin("recent"), 2), F.lit(0)) - 1
    cycle_months = F.least(F.coalesce(cycle_months, F.lit(13)), F.lit(13))
    return (
        filter_product_lines(lines)
        .filter("duedate IS NOT NULL")
        .groupBy(*PRODUCT_KEY, F.year("duedate").alias("year"))
        .agg(F.expr("bit_or(shiftleft(1, month(duedate) - 1))").alias("months"))
        .withColumns(
            {
                "recent": F.shiftleft(month_mask, 12) + previous_year_mask,
                "years_billed": F.least(F.row_number().over(product_window), F.lit(4)),
                "renewed": F.lead("year")
                .over(product_window)
                .eqNullSafe(F.col("year") + 1),
            }
        )
        .withColumns(
            {
                "months_overdue": F.greatest(
                    months_until_january - cycle_months, F.lit(0)
                ),
                "cycle_months": cycle_months,
                "months_billed": F.bit_count(month_mask),
            }
        )
        .select(*PRODUCT_KEY, "year", *FEATURES, "renewed")
    )


def predict_renewals(lines: DataFrame, year: int) -> DataFrame:
    """Predict the ``probability`` that each product billed in ``year`` is billed the next year.

    Predictions use only lines due in or before ``year``; later lines supply just the ``renewed``
    label.
    """
    examples = materialise(
        build_product_year_features(lines).filter(F.col("year") <= year)
    )
    is_training = F.col("year") < year
    pattern_counts = examples.groupBy(*FEATURES).agg(
        F.count_if(is_training).alias("examples"),
        F.count_if(is_training & F.col("renewed")).alias("renewals"),
    )
    probability = pattern_counts.agg(
        (F.sum("renewals") + 1) / (F.sum("examples") + 2)
    ).scalar()
    for depth in range(1, len(FEATURES) + 1):
        group_window = Window.partitionBy(*FEATURES[:depth])
        probability = (
            F.sum("renewals").over(group_window) + PRIOR_STRENGTH * probability
        ) / (F.sum("examples").over(group_window) + PRIOR_STRENGTH)
    # Safe to broadcast: at most 12 * 13 * 12 * 4 rows, regardless of input size.
    model = F.broadcast(
        pattern_counts.select(*FEATURES, probability.alias("probability"))
    )
    return (
        examples.filter(~is_training)
        .join(model, FEATURES)
        .select(*PRODUCT_KEY, "probability", "renewed")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and mean squared errors of the model and a constant baseline."""
    label = F.col("renewed").cast("int")
    score_bins = predictions.groupBy(
        F.floor(F.col("probability") * _SCORE_STEPS).alias("step")
    ).agg(
        F.sum(label).cast("double").alias("kept"),
        F.sum(1 - label).cast("double").alias("lost"),
        F.sum((F.col("probability") - label) ** 2).alias("squared_error"),
    )

    def accumulate_pairs(acc: Column, score_bin: Column) -> Column:
        negatives_below = acc["lost"] + score_bin["lost"] / 2
        return F.struct(
            (acc["lost"] + score_bin["lost"]).alias("lost"),
            (acc["pairs"] + score_bin["kept"] * negatives_below).alias("pairs"),
        )

    # The ROC curve has one point per score bin rather than one per product.
    curve = F.sort_array(F.collect_list(F.struct("step", "kept", "lost")))
    concordant_pairs = F.aggregate(
        curve, F.expr("struct(0D AS lost, 0D AS pairs)"), accumulate_pairs
    )["pairs"]
    positives = F.sum("kept")
    negatives = F.sum("lost")
    return score_bins.agg(
        F.coalesce(positives + negatives, F.lit(0)).cast("bigint").alias("products"),
        F.try_divide(concordant_pairs, positives * negatives).alias("roc_area"),
        (F.sum("squared_error") / (positives + negatives)).alias("mean_squared_error"),
        (positives * negatives / (positives + negatives) ** 2).alias(
            "constant_squared_error"
        ),
    )

"""User segmentation by invoice line count, total billed amount and number of billed products."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import TOTAL_TYPE
from ledgerflow.session import materialise

MEASURES = ["line_count", "total_amount", "product_count"]


def compute_user_measures(lines: DataFrame) -> DataFrame:
    """Aggregate invoice lines into one row per user with the `MEASURES` columns."""
    return (
        lines.filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum("amount"), F.lit(0))
            .cast(TOTAL_TYPE)
            .alias("total_amount"),
            F.count_distinct(F.nullif("relid", F.lit(0))).alias("product_count"),
        )
    )


def segment_users(lines: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Assign each user a ``segment`` using k-means on log-transformed, standardised measures."""
    users = materialise(compute_user_measures(lines))
    log_measures = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in MEASURES]
    stats = [
        F.array(*map(agg_func, log_measures)) for agg_func in (F.avg, F.stddev_pop)
    ]
    means, stddevs = users.agg(*stats).first()
    if not any(stddevs):
        return users.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / std for x, mean, std in zip(log_measures, means, stddevs) if std
    ]
    features_df = users.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")

"""Prediction, forecasting and segmentation jobs trained on invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import plain_name
from ledgerflow.models import line_types, renewals
from ledgerflow.models.forecast import forecast_revenue
from ledgerflow.models.segments import segment_users
from ledgerflow.schemas import INVOICE, INVOICE_EXTRACT
from ledgerflow.sources.inputs import Folders, read_billing_table, read_table
from ledgerflow.sources.store import TableStore


def renewal_prediction(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None, year: int = 2020
) -> DataFrame:
    """Predict which products billed in ``year`` will renew the following year.

    Evaluation metrics against that following year's actuals are written to ``renewal_quality``.
    """
    predictions = renewals.predict_renewals(
        read_billing_table(spark, data_dir, INVOICE), year
    )
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        commit.replace("renewal_predictions", predictions)
        metrics = renewals.evaluate_predictions(commit.read("renewal_predictions"))
        commit.replace("renewal_quality", metrics)
    return store.read("renewal_predictions")


def invoice_type_prediction(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    before_year: int = 2021,
) -> DataFrame:
    """Train on lines due before ``before_year`` and predict the line type of all other lines.

    Accuracy on the held-out lines with a known type is written to ``type_accuracy``.
    """
    lines = read_billing_table(spark, data_dir, INVOICE).withColumn(
        "known_type", plain_name("type")
    )
    predictions = line_types.predict_types(lines, F.year("duedate") < before_year)
    store = TableStore(spark, out_dir)
    with store.commit() as commit:
        commit.replace(
            "type_predictions", predictions.drop("type", "duedate", "invoice_label")
        )
        accuracy = line_types.prediction_accuracy(commit.read("type_predictions"))
        commit.replace("type_accuracy", accuracy)
    return store.read("type_predictions")


def revenue_forecast(
    spark: SparkSession, data_dir: Folders, year: int = 2021
) -> DataFrame:
    """Forecast monthly revenue for ``year`` and compare it with actual billed revenue."""
    return forecast_revenue(read_billing_table(spark, data_dir, INVOICE), year)


def user_segments(
    spark: SparkSession, data_dir: Folders, segments: int = 6
) -> DataFrame:
    """Cluster users by billing frequency, billed amount and product count."""
    return segment_users(read_table(spark, data_dir, INVOICE_EXTRACT), segments)

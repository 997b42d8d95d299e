"""Predict an invoice line's type from its description and amount.

The model is a decision list. Each feature (the ``clue`` column), such as a word, a full normalised
description or an amount band, yields a rule that predicts its most frequent type, and each line
uses its highest-confidence rule. Rules are stored in a DataFrame, so neither the vocabulary nor the
number of types is limited. Features and profiles (description and amount band pairs) use 64-bit
hashes as join keys, which avoids copying a long description for each of its words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialise

_PROFILE = ["wording", "amount_band"]
# Matches a word with a digit or an inner dot, such as a date or domain name, and its leading space.
_VARIABLE_WORD = r" [^ .\d]*+(?:\d|\.[^ ])[^ ]*+"


def with_profile(lines: DataFrame) -> DataFrame:
    """Add ``wording`` (the description minus domain names, dates and numbers) and ``amount_band``."""
    cleaned_description = F.regexp_replace(
        F.concat_ws(" ", F.lit(""), "description"), _VARIABLE_WORD, ""
    )
    band = F.signum("amount") * F.ceil(2 * F.log2(1 + F.abs("amount").cast("double")))
    return lines.withColumns(
        {
            "wording": F.lower(F.trim(cleaned_description)),
            "amount_band": F.coalesce(band.cast("int").cast("string"), F.lit("none")),
        }
    )


def predict_types(lines: DataFrame, is_training: Column) -> DataFrame:
    """Learn ``known_type`` from the training lines and return the rest with ``predicted_type``."""
    is_training = is_training.eqNullSafe(True) & F.isnotnull("known_type")
    training_lines = with_profile(lines.filter(is_training)).withColumn(
        "label", F.col("known_type")
    )
    rules = materialise(
        _learn_rules(training_lines.groupBy(*_PROFILE, "label").count())
    )

    inference_lines = materialise(with_profile(lines.filter(~is_training)))
    features = _explode_features(inference_lines.select(*_PROFILE).distinct())
    # Spark estimates the exploded features at their pre-explode row count, so an inner join could
    # broadcast them.
    profile_predictions = (
        lookup_join(features, rules, ["clue"], "left")
        .groupBy("profile_id")
        .agg(F.max(F.struct("reliability", "label"))["label"].alias("predicted_type"))
    )
    predictions = lookup_join(
        _with_profile_id(inference_lines),
        materialise(profile_predictions),
        ["profile_id"],
    )
    return predictions.select(*lines.columns, "predicted_type")


def _with_profile_id(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("profile_id", F.xxhash64(*_PROFILE))


def _explode_features(profiles: DataFrame) -> DataFrame:
    """Return one row per profile id and feature. A shared empty feature provides a fallback rule."""
    wording = F.concat(F.lit("="), "wording")
    band = F.concat(F.lit("$"), "amount_band")
    profile_features = F.array(F.lit(""), wording, band, F.concat(wording, band))
    feature = F.explode(F.array_union(profile_features, F.split("wording", " ")))
    features = _with_profile_id(profiles).withColumn("clue", feature).drop(*_PROFILE)
    return features.withColumn("clue", F.xxhash64("clue"))


def _learn_rules(label_counts: DataFrame) -> DataFrame:
    # Smooth with a pseudocount of two misses so rare features do not outrank well-supported ones.
    confidence = F.max("lines") / (F.sum("lines") + 2)
    return (
        _explode_features(label_counts)
        .groupBy("clue", "label")
        .agg(F.sum("count").alias("lines"))
        .groupBy("clue")
        .agg(
            F.max(F.struct("lines", "label"))["label"].alias("label"),
            confidence.alias("reliability"),
        )
    )


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the accuracy on held-out lines that have a known type."""
    held_out_count = F.count("known_type")
    correct_count = F.count_if(F.col("known_type") == F.col("predicted_type"))
    return predictions.agg(
        held_out_count.alias("held_out_lines"),
        correct_count.alias("correct_lines"),
        F.try_divide(correct_count, held_out_count).alias("accuracy"),
    )

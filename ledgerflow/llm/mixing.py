"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate ``r``, its expected number of copies. The rates minimise the
relative entropy to a uniform rate of one, subject to every source meeting its target word count
and no rate exceeding a cap. The solution is the exponential tilt
``r = min(cap, exp(multiplier * size))``, with one multiplier per source, found by Newton's method
on the convex dual.

Each document belongs to one source, so the Hessian is diagonal and each step is one aggregation
over counts grouped by source and size. Per-source state stays in DataFrames, so it scales to any
number of sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import number_rows
from ledgerflow.session import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
# Rates are rounded up or down in this many buckets per source, regardless of its document count.
_NUM_ROUNDING_BUCKETS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        budget: The word count of the mix, as a multiple of the corpus word count.
        max_copies: The maximum number of copies of a document; also caps each source's target.
        tilt_by_size: If true, measure entropy over documents, which concentrates the change on as
            few documents as possible, the long ones. Otherwise measure it over words, so all
            documents in a source share one rate.
    """

    budget: float = 1.0
    max_copies: int = 3
    tilt_by_size: bool = True
    seed: int = 0
    id_column: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def key(self) -> Column:
        """Return the source wrapped in a struct, for use as a null-safe join key."""
        return F.struct(F.col(self.source).cast("string").alias("source"))

    def measures(self) -> list[Column]:
        """Return the join ``key``, ``size`` in words and a deterministic ``draw`` in (0, 1)."""
        size = F.coalesce(
            F.regexp_count(self.text, F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("bigint")
        bits = F.shiftrightunsigned(
            F.xxhash64(self.id_column, self.text, F.lit(self.seed)), 12
        )
        return [
            self.key().alias("key"),
            size.alias("size"),
            ((bits + 0.5) / 2**52).alias("draw"),
        ]

    def exposure(self, size: Column) -> Column:
        """Return the coefficient of the multiplier in the tilt's exponent."""
        return size if self.tilt_by_size else F.lit(1)

    def rate(self, size: Column, multiplier: Column) -> Column:
        """Return a document's expected number of copies, or 0 if its source has no multiplier."""
        tilted = F.least(
            F.exp(multiplier * self.exposure(size)), F.lit(float(self.max_copies))
        )
        return F.when(multiplier.isNull(), 0.0).otherwise(tilted)


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.col(source).alias("name"), F.lit("all").alias("corpus")
    ).distinct()
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return number_rows(sources, ["corpus"], ["name"], "place").select(
        F.col("name").alias(source),
        F.get(F.lit(list(weights)), weight_index).alias("weight"),
    )


def plan_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's id, source, ``size``, ``rate``, ``copies`` and total words ``taken``.

    The source's ``source_size`` and ``target`` are included; other columns are dropped. Sizes are
    in words. A null or empty text has size 0 and gets one copy when tilting by size. Null is
    treated as a regular source, and a source without a positive weight gets no copies. Rows with
    the same id, text and source get the same number of copies. Texts are never truncated. Empty
    input returns no rows.

    Args:
        weights: The source column and ``weight``; weights of duplicate sources are summed.
    """
    row = F.struct(config.id_column, config.source).alias("row")
    doc_stats = materialise(docs.select(row, *config.measures()))
    plan = _with_copies(
        doc_stats, _build_source_plan(doc_stats, weights, config), config
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "row.*", "size", "source_size", "target", "rate", "copies", sampled_words
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that `plan_copies` assigns it."""
    doc_stats = materialise(docs.select(*config.measures()))
    rows = docs.select(F.struct("*").alias("row"), *config.measures())
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _with_copies(
        rows, _build_source_plan(doc_stats, weights, config), config
    ).select("row", explode_copies)[["row.*"]]


def _build_source_plan(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Build a per-source lookup table from which each document's copies can be computed."""
    sizes = materialise(
        doc_stats.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = _solve_dual(sizes, _allocate_targets(sizes, weights, config), config)
    return materialise(
        sources.join(
            _select_round_up_buckets(doc_stats, sources, config), "key", "left"
        )
    )


def _with_copies(
    doc_stats: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    rate = F.col("rate")
    bucket = _rounding_bucket(F.col("rate"), F.col("draw"))
    should_round_up = (bucket < F.col("first_left")) | F.array_contains(
        "also_taken", bucket
    )
    return (
        lookup_join(doc_stats, sources, ["key"])
        .withColumn("rate", config.rate(F.col("size"), F.col("multiplier")))
        .withColumn(
            "copies", F.when(should_round_up, F.ceil(rate)).otherwise(F.floor(rate))
        )
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    weights = weights.groupBy(config.key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialise(
        sizes.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    cap = config.max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_estimate


def _solve_dual(sizes: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Solve for each source's ``multiplier`` using Newton's method with a bisection fallback.

    The dual's gradient is the expected word count minus the target, and its Hessian is the
    derivative of the expected word count. Steps are taken on the log of that count, where the tilt
    is nearly linear. If a step would leave the bracket, the bracket is bisected instead.
    """
    target = F.col("target")
    multiplier = F.col("multiplier")
    upper_bound = math.log(config.max_copies) + 1
    initial_guess = (
        F.when((F.col("source_size") == 0) & (F.col("weight") > 0), 0.0)
        .when(target == 0, None)
        .when(target >= config.max_copies * F.col("source_size"), upper_bound)
        .otherwise(0.0)
    )
    lower_bound = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1
    state = sources.withColumns(
        {"multiplier": initial_guess, "low": lower_bound, "high": F.lit(upper_bound)}
    )

    rate = config.rate(F.col("size"), multiplier)
    exposure = config.exposure(F.col("size"))
    slope = F.when(
        multiplier * exposure <= math.log(config.max_copies), rate * exposure
    )
    moments = F.sum(F.col("words") * rate), F.sum(F.col("words") * slope)
    expected = F.col("expected")
    hessian = F.col("hessian")
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = F.when(expected < target, multiplier).otherwise(F.col("low"))
    high = F.when(expected > target, multiplier).otherwise(F.col("high"))
    newton = multiplier - F.log(F.try_divide(expected, target)) * F.try_divide(
        expected, hessian
    )
    next_multiplier = F.when(converged, multiplier).when(
        (low < newton) & (newton < high), newton
    )
    next_multiplier = next_multiplier.otherwise((low + high) / 2)

    for _ in range(_MAX_NEWTON_STEPS):
        state = materialise(
            lookup_join(sizes, state, ["key"], "inner")
            .groupBy("key", "source_size", "target", "multiplier", "low", "high")
            .agg(moments[0].alias("expected"), moments[1].alias("hessian"))
            .withColumns(
                {
                    "multiplier": next_multiplier,
                    "low": low,
                    "high": high,
                    "settled": converged,
                }
            )
        )
        if state.filter("NOT settled").isEmpty():
            return state.select("key", "source_size", "target", "multiplier")
    raise ArithmeticError(
        f"Entropy balancing did not settle in {_MAX_NEWTON_STEPS} steps."
    )


def _rounding_bucket(rate: Column, draw: Column) -> Column:
    """Assign a document to a rounding bucket using Rosén's Pareto sampling order.

    The probability of falling in the lower half of the buckets is the fractional part of its rate.
    """
    fraction = rate - F.floor(rate)
    numerator = draw * (1 - fraction)
    return F.floor(
        _NUM_ROUNDING_BUCKETS * numerator / (numerator + fraction * (1 - draw))
    )


def _select_round_up_buckets(
    doc_stats: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Select the buckets to round up: all before ``first_left``, plus those in ``also_taken``.

    The selected buckets should make up the word deficit left by rounding down. `_greedy_fill` runs
    twice, the second time seeded with the smallest bucket that did not fit, and the result closer
    to the target is used. A source therefore misses its target by at most half a bucket.
    """
    rate = config.rate(F.col("size"), F.col("multiplier"))
    rounding_loss = (rate - F.floor(rate)) * F.col("size")
    source_buckets = (
        lookup_join(doc_stats, sources.select("key", "multiplier"), ["key"], "inner")
        .filter(rounding_loss > 0)
        .groupBy("key", _rounding_bucket(rate, F.col("draw")).alias("lot"))
        .agg(F.sum("size").alias("words"), F.sum(rounding_loss).alias("missing"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("lot", "words"))).alias("lots"),
            F.round(F.sum("missing"), 3).alias("missing"),
        )
    )
    no_buckets = F.array().cast("array<bigint>")
    seed_bucket = F.col("first.smallest_left")
    other_buckets = F.filter("lots", lambda bucket: bucket["lot"] != seed_bucket["lot"])
    second_pass = _greedy_fill(
        other_buckets,
        F.col("missing") - seed_bucket["words"],
        F.array(seed_bucket["lot"]),
    )
    second_if_closer = F.when(
        F.abs("second.missing") < F.abs("first.missing"), F.col("second")
    )
    best_pass = second_if_closer.otherwise(F.col("first"))
    return (
        source_buckets.withColumn(
            "first", _greedy_fill(F.col("lots"), F.col("missing"), no_buckets)
        )
        .withColumn("second", second_pass)
        .select(
            "key",
            F.coalesce(best_pass["first_left"], F.lit(_NUM_ROUNDING_BUCKETS + 1)).alias(
                "first_left"
            ),
            best_pass["also_taken"].alias("also_taken"),
        )
    )


def _greedy_fill(buckets: Column, deficit: Column, preselected: Column) -> Column:
    """Select each bucket that fits, then the smallest skipped one if that reduces the error."""

    def merge(acc: Column, bucket: Column) -> Column:
        extra_buckets = F.when(acc["first_left"].isNull(), acc["also_taken"]).otherwise(
            F.array_append(acc["also_taken"], bucket["lot"])
        )
        if_selected = acc.withField("missing", acc["missing"] - bucket["words"])
        size_key = F.struct(bucket["words"].alias("words"), bucket["lot"].alias("lot"))
        if_skipped = acc.withField(
            "first_left", F.coalesce(acc["first_left"], bucket["lot"])
        )
        return F.when(
            bucket["words"] <= acc["missing"],
            if_selected.withField("also_taken", extra_buckets),
        ).otherwise(
            if_skipped.withField(
                "smallest_left", F.least(acc["smallest_left"], size_key)
            )
        )

    def finish(acc: Column) -> Column:
        smallest = acc["smallest_left"]
        overshoot = acc.withField("missing", acc["missing"] - smallest["words"])
        overshoot = overshoot.withField(
            "also_taken", F.array_append(acc["also_taken"], smallest["lot"])
        )
        return F.when(smallest["words"] < 2 * acc["missing"], overshoot).otherwise(acc)

    initial_value = F.struct(
        deficit.alias("missing"),
        F.lit(None).cast("bigint").alias("first_left"),
        preselected.alias("also_taken"),
        F.lit(None).cast("struct<words: bigint, lot: bigint>").alias("smallest_left"),
    )
    return F.aggregate(buckets, initial_value, merge, finish)

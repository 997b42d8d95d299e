"""Derivation of inverse rates and reverse-direction rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import is_invertible, reciprocal
from ledgerflow.operators.integrity import first_violation
from ledgerflow.schemas import (
    DATE,
    DESTINATION,
    FORWARD_RATE,
    INVERSE_RATE,
    PAIR,
    SOURCE,
)


def backfill_inverse(rates: DataFrame) -> DataFrame:
    """Fill null inverse rates from the forward rate, flagging those rows as ``backfilled``."""
    can_backfill = F.isnull(INVERSE_RATE) & is_invertible(
        F.col(FORWARD_RATE)
    ).eqNullSafe(True)
    inverse_rate = F.coalesce(INVERSE_RATE, reciprocal(F.col(FORWARD_RATE)))
    return rates.withColumns({INVERSE_RATE: inverse_rate, "backfilled": can_backfill})


def with_reverse_rate(rates: DataFrame) -> DataFrame:
    """Add ``has_reverse`` and ``reverse_rate`` from the same day's row in the opposite direction.

    Both directions share a window partition of at most two rows, which avoids a self-join. A row
    with the same source and destination is its own reverse.
    """
    pair_window = Window.partitionBy(DATE, F.least(*PAIR), F.greatest(*PAIR))
    directed_rate = F.struct(SOURCE, FORWARD_RATE)
    first = F.min(directed_rate).over(pair_window)
    last = F.max(directed_rate).over(pair_window)
    reverse = F.coalesce(
        *[F.when(row[SOURCE] == F.col(DESTINATION), row) for row in (first, last)]
    )
    return rates.withColumns(
        {"has_reverse": reverse.isNotNull(), "reverse_rate": reverse[FORWARD_RATE]}
    )


def get_inversion_error_conditions(*rate_columns: str) -> dict[str, Column]:
    """Return conditions, keyed by reason, that detect a non-invertible rate; nulls are ignored."""
    min_abs_rate = F.array_min(F.array(*[F.abs(name) for name in rate_columns]))
    return {
        "zero_rate": min_abs_rate == 0,
        "reciprocal_overflow": ~is_invertible(min_abs_rate),
    }


def with_mirrors(rates: DataFrame, condition: Column) -> DataFrame:
    """Add a mirror row, flagged ``is_mirror``, after each row matching ``condition``, in one pass.

    A mirror row has the currencies swapped and each rate replaced by its own reciprocal. All other
    columns, including the means, are copied unchanged.
    """
    mirror_flags = F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))
    mirror_columns = {SOURCE: F.col(DESTINATION), DESTINATION: F.col(SOURCE)}
    mirror_columns |= {
        name: reciprocal(F.col(name)) for name in _get_rate_columns(rates)
    }
    is_mirror = F.col("is_mirror")
    return rates.withColumn("is_mirror", F.explode(mirror_flags)).withColumns(
        {
            name: F.when(is_mirror, value).otherwise(F.col(name))
            for name, value in mirror_columns.items()
        }
    )


def mirror_rates(rates: DataFrame) -> DataFrame:
    """Return all rates and their mirror rows.

    Rates that already have a stored reverse or cannot be inverted are not mirrored, and
    ``mirror_obstacle`` records the reason.
    """
    mirrored = with_mirrors(
        _flag_unmirrorable_rates(rates.drop("mirror_obstacle")), F.isnull("reason")
    )
    return mirrored.withColumnRenamed("reason", "mirror_obstacle")


def _flag_unmirrorable_rates(rates: DataFrame) -> DataFrame:
    violations = {
        "reverse_stored": F.col("has_reverse"),
        **get_inversion_error_conditions(*_get_rate_columns(rates)),
    }
    return with_reverse_rate(rates).select(
        *rates.columns, first_violation(violations).alias("reason")
    )


def _get_rate_columns(rates: DataFrame) -> list[str]:
    return [name for name in (FORWARD_RATE, INVERSE_RATE) if name in rates.columns]

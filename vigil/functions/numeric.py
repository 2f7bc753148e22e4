"""Rounding and averaging that give the same answer on every run.

Scores and latencies carry at most two decimals. Averaging them as doubles
makes the last bit depend on the order in which partitions are summed, which
can flip a rounded result from run to run. ``exact_mean`` sums them as
decimals (exact, order-free) and divides once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to sum two-decimal values exactly.
_EXACT = "decimal(20,2)"


def round2(col: Column) -> Column:
    """Round to two decimals, halves away from zero on the scaled value."""
    return F.round(col * 100) / 100


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values of a two-decimal column; NULL when none.

    NaN is not a number to average: it turns into NULL on the decimal cast and
    is skipped like a missing value.
    """
    return F.try_divide(exact_sum(col).cast("double"), F.count(col.try_cast(_EXACT)))


def exact_sum(col: Column) -> Column:
    """Sum of a two-decimal column as a decimal, without null and NaN."""
    return F.sum(col.try_cast(_EXACT))


def percentage(part: Column, total: Column, when_empty: float) -> Column:
    """part / total * 100 rounded to two decimals, ``when_empty`` for total 0."""
    return F.when(total == 0, F.lit(when_empty)).otherwise(round2(part / total * 100))

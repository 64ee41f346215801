"""Column helpers for non-finite values, null-safe hashing and expensive expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def null_safe_hash(*columns: str) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in, accounts for which columns are null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def prevent_inlining(value: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters use it.

    Spark inlines a projected expression into every predicate that references it, but cannot inline
    a generator's output. Predicates on other columns are still pushed down to the scan. Use the
    result directly in `select` or `withColumn`.
    """
    return F.explode(F.array(value))

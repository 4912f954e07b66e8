"""Shared column expressions for operators implemented with Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in log2(size) passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v)).cast("int")), v, add_shifted
        ),
    )

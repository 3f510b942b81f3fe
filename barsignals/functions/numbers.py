"""Numeric helpers that convert invalid input to null, so that one bad ticker never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(*col_names: str) -> dict[str, Column]:
    """Return `withColumns` expressions that replace NaN and infinite values with null."""
    return {
        name: F.expr(f"if(abs({name}) < double('infinity'), {name}, NULL)")
        for name in col_names
    }


def nan_as_null(*col_names: str) -> dict[str, Column]:
    """Return `withColumns` expressions that replace NaN with null."""
    return {name: F.expr(f"nanvl({name}, NULL)") for name in col_names}


def round_to_cents(*col_names: str) -> dict[str, Column]:
    """Return `withColumns` expressions that round to two decimal places.

    The screen scales by 100 and rounds half to even. Spark's `round` and `bround` use the decimal representation
    instead and give different results for values such as 1234.565. Adding zero normalizes -0.0 to 0.0.
    """
    return {name: F.expr(f"rint({name} * 100) / 100 + 0") for name in col_names}


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`; null if `base` is 0, and never -0.0."""
    return F.try_divide(100 * (value - base), base) + 0.0

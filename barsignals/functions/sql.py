"""Helpers for writing formulas as Spark SQL strings, which resemble math notation and are cheap to plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to columns for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def double_literal(number: float) -> str:
    """Format a number as a double literal. Without the suffix, Spark SQL parses 0.5 as a decimal."""
    return f"{float(number)!r}D"


def named_struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def evaluate_once(**expressions: str) -> str:
    """Wrap expensive named expressions for `selectExpr` so that each is evaluated only once.

    Catalyst inlines ordinary projections into the filters and lambdas that reference them. Generators act as an
    optimization barrier, so the expressions are wrapped in a single-row generator.
    """
    return f"inline(array({named_struct(**expressions)}))"

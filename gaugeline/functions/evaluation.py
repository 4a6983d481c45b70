"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row, however often it is referenced downstream.

    When the optimiser pushes a predicate through a projection, it inlines the column's expression
    at every reference. Wrapping the value in a generator blocks that pushdown. Use the result only
    as a top-level column in ``select`` or ``withColumn``.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Lambdas get no subexpression elimination."""
    return transform(array(value), func)[0]

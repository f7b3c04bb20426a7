"""Adding expensive computed columns exactly once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row.

    Spark's optimizer inlines a projected expression into every later use
    and pushes filters below the projection with the expression copied in,
    so an expensive column (parsing a payload, testing candidate rules)
    would be evaluated again for each filter and each reference.  Emitting
    the new columns as the single row of a generator keeps them as computed
    values: later filters and projections read them instead of re-deriving
    them.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*df.columns, F.inline(F.array(row)))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))

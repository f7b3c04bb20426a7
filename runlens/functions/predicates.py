"""Search predicates as Spark columns.

Every predicate here returns a ``Column`` that is never null, so negating it
cannot silently drop rows whose field is missing, and each keeps an explicit
``isNotNull()`` guard that the Parquet reader can push down to the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _col(field: str | Column) -> Column:
    return F.col(field) if isinstance(field, str) else field


def match_all() -> Column:
    """Selects every row."""
    return F.lit(True)


def match_none() -> Column:
    """Selects no row."""
    return F.lit(False)


def terms(field: str | Column, values: Iterable) -> Column:
    """Field equals any listed value exactly; an empty list matches nothing.

    A ``None`` among the values is refused: it would turn the negation of
    the test into null for every row that does not match.
    """
    values = list(values)
    if any(v is None for v in values):
        raise ValueError("terms() values may not contain None")
    if not values:
        return match_none()
    c = _col(field)
    return c.isNotNull() & c.isin(values)


def between(field: str | Column, lo=None, hi=None) -> Column:
    """Field lies in ``[lo, hi]``, both bounds inclusive and each optional."""
    c = _col(field)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def null_safe(predicate: Column) -> Column:
    """A hand-written predicate made null-free: null counts as no match."""
    return F.coalesce(predicate, F.lit(False))


def must_not(*predicates: Column) -> Column:
    """Rows matching none of the predicates, including rows lacking the field.

    The predicates must be null-free, as every predicate of this module is
    (wrap others in :func:`null_safe`).  Negating them directly keeps the
    result a plain boolean expression that Parquet accepts as a pushed
    filter, for example ``run_title IS NULL OR NOT run_title IN (...)``.
    """
    keep = match_all()
    for p in predicates:
        keep = keep & ~p
    return keep


def searchable_terms(df: DataFrame, field: str, values: Sequence) -> Column:
    """``terms`` on a field that may not be declared in ``df``.

    A test on an undeclared field matches no row, without error, as a closed
    schema does; a warning names the field so the mistake is visible.
    """
    if field not in df.columns:
        log.warning("field %r is not declared; its test matches nothing", field)
        return match_none()
    return terms(df[field], values)


def include_values(df: DataFrame, field: str, values: DataFrame, values_field: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``field`` equals some value of the table ``values``.

    The table form of :func:`terms`: a left semi join, exact comparison,
    rows with a null field never kept.  The value list is de-duplicated
    first; Spark broadcasts it when its statistics show it is small.
    """
    values_field = values_field or field
    wanted = (
        values.select(F.col(values_field).alias("__wanted"))
        .where(F.col("__wanted").isNotNull())
        .distinct()
    )
    return df.join(wanted, df[field] == wanted["__wanted"], "left_semi")


def exclude_values(df: DataFrame, field: str, excluded: DataFrame, excluded_field: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``field`` equals no value of ``excluded``.

    A left anti join: rows with a null field are kept, values compare
    exactly.  The value list is de-duplicated first so a repeated entry
    cannot multiply work, and Spark broadcasts it when its statistics show
    it is small; otherwise both sides shuffle on the value.
    """
    excluded_field = excluded_field or field
    values = (
        excluded.select(F.col(excluded_field).alias("__excluded"))
        .where(F.col("__excluded").isNotNull())
        .distinct()
    )
    return df.join(values, df[field] == values["__excluded"], "left_anti")

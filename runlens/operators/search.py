"""Newest-first searches over the stored log table.

A search is a filter, a sort with missing values last and ``log_id`` as the
tie-break, and a size.  ``orderBy().limit(n)`` runs as a per-partition top-N
with a final merge of at most ``n`` rows per partition, so no search sorts
the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import with_computed
from runlens.functions.predicates import match_all
from runlens.functions.records import client_ip_from_doc
from runlens.session import checkpoint_root

DEFAULT_SIZE = 10
# A deepening search looks at so many times more candidates each time, up to a bound that one task can sort.
WIDENING = 16
MOST_CANDIDATES = 50_000


def newest_first(field: str, tie_break: str = "log_id") -> list[Column]:
    """Sort order: ``field`` descending with nulls last, then ``tie_break`` ascending."""
    return [F.col(field).desc_nulls_last(), F.col(tie_break).asc()]


def search(df: DataFrame, where: Column | None = None, sort: Sequence[Column] | None = None, size: int = DEFAULT_SIZE) -> DataFrame:
    """Rows matching ``where`` in ``sort`` order, at most ``size`` of them.

    ``size`` 0 returns no rows, as a count-only search does.
    """
    if size < 0:
        raise ValueError("size must be >= 0")
    out = df.where(where if where is not None else match_all())
    if sort:
        out = out.orderBy(*sort)
    return out.limit(size)


def newest(df: DataFrame, field: str, size: int = DEFAULT_SIZE, where: Column | None = None, tie_break: str = "log_id") -> DataFrame:
    """The ``size`` newest rows by ``field`` (nulls last, then ``tie_break``), all columns.

    Two passes so that wide columns are read only near the top: a first
    job finds the ``size``-th largest non-null ``field`` value from the sort
    column alone (one value reaches the driver), and the second keeps rows at
    or above it, a filter Parquet applies to row-group statistics, before
    the final top-N.  When fewer than ``size`` rows have the field, rows
    without it belong to the answer and the plain top-N runs instead.
    """
    base = df.where(where) if where is not None else df
    order = newest_first(field, tie_break)
    if size <= 0:
        return base.limit(0)
    present = base.select(field).where(F.col(field).isNotNull())
    cut = present.orderBy(F.col(field).desc()).limit(size).agg(
        F.count(F.lit(1)).alias("n"), F.min(field).alias("cut")
    ).first()
    if cut is not None and cut["n"] == size:
        base = base.where(F.col(field) >= F.lit(cut["cut"]))
    return base.orderBy(*order).limit(size)


def newest_kept(
    df: DataFrame, field: str, keep: Callable[[DataFrame], DataFrame], size: int = DEFAULT_SIZE, tie_break: str = "log_id"
) -> DataFrame:
    """The ``size`` newest rows by ``field`` among those that an expensive filter keeps.

    ``keep`` takes rows of ``df`` and returns those to keep, such as the logs
    whose documents do not name an excluded client.  It is tried on the newest
    candidates first and on more of them until ``size`` rows are left, so older
    documents are neither read nor parsed.  Only where few rows are kept does it
    see the whole table.
    """
    order = newest_first(field, tie_break)
    checkpoint_root(df.sparkSession)
    present = df.select(field).where(F.col(field).isNotNull())
    candidates = size * WIDENING
    while 0 < candidates <= MOST_CANDIDATES:
        newest_values = present.orderBy(F.col(field).desc()).limit(candidates)
        reached = newest_values.agg(F.count(F.lit(1)).alias("n"), F.min(field).alias("cut")).first()
        if reached["n"] < candidates:
            break
        found = keep(df.where(F.col(field) >= F.lit(reached["cut"]))).orderBy(*order).limit(size).checkpoint()
        if found.count() == size:
            return found
        candidates *= WIDENING
    return keep(df).orderBy(*order).limit(size)


def page(df: DataFrame, sort: Sequence[Column], page_number: int, page_size: int = DEFAULT_SIZE) -> DataFrame:
    """Page ``page_number`` (from 1) of ``df`` in ``sort`` order, with 1-based ``position``.

    Only the first ``page_number * page_size`` rows of the order are kept
    (a bounded top-N), then numbered in one task; consecutive pages never
    overlap when ``sort`` is a total order.  For deep paging use
    :func:`page_after`, which costs one top-N at any depth.
    """
    if page_number < 1 or page_size < 0:
        raise ValueError("page_number must be >= 1 and page_size >= 0")
    end = page_number * page_size
    head = df.orderBy(*sort).limit(end)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*sort)).cast("bigint"))
    return numbered.where(F.col("position") > end - page_size)


def page_after(df: DataFrame, field: str, after: tuple | None, size: int = DEFAULT_SIZE, tie_break: str = "log_id") -> DataFrame:
    """The ``size`` rows following ``after`` in newest-first order (keyset paging).

    ``after`` is the ``(field, tie_break)`` pair of the last row of the
    previous page, or None for the first page.  Rows come in ``field``
    descending order with nulls last, then ``tie_break`` ascending; each page
    is a filter plus a top-N, so its cost does not grow with its depth.
    """
    order = newest_first(field, tie_break)
    if after is None:
        return df.orderBy(*order).limit(size)
    value, key = after
    f, k = F.col(field), F.col(tie_break)
    if value is None:
        later = f.isNull() & (k > F.lit(key))
    else:
        later = (f < F.lit(value)) | ((f == F.lit(value)) & (k > F.lit(key))) | f.isNull()
    return df.where(later).orderBy(*order).limit(size)


def with_client_ip(logs: DataFrame, name: str = "client_ip") -> DataFrame:
    """Adds the undeclared client address of each stored document as a column."""
    return with_computed(logs, {name: client_ip_from_doc(F.col("source_doc"))})


def promote_field(logs: DataFrame, key: str, dtype: str = "string", name: str | None = None) -> DataFrame:
    """Makes an undeclared top-level key of the stored documents searchable.

    The value is read from ``source_doc`` (strings exactly, numbers as their
    JSON text) and cast with ``try_cast`` to ``dtype``; it is null where the
    key is missing or the value does not convert.
    """
    if not key.replace("_", "").isalnum():
        raise ValueError(f"key {key!r} must be letters, digits and '_'")
    raw = F.get_json_object(F.col("source_doc"), f"$.{key}")
    return with_computed(logs, {name or key: raw if dtype == "string" else raw.try_cast(dtype)})

"""Finding the ranges that hold a value, without testing each.

All bounds cut the axis into intervals.  A range is kept at the few nodes of a
binary tree over the intervals that make it up, so what is kept grows in line with
the ranges (times the depth of the tree) however much they overlap.  A value looks
up its interval and reads the ranges at the nodes above it.  Everything is a column
expression over arrays; an index is a struct that one row holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import bound


def _half(number: Column, times: Column) -> Column:
    return F.call_function("shiftright", number, times)


def _power(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)


def _bits(number: Column) -> Column:
    return F.length(F.bin(number))


def count_up_to(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are at most ``value``, by binary search."""

    def step(found: Column, exponent: Column) -> Column:
        further = found + _power(exponent)
        return F.when((further <= F.size(ascending)) & (F.get(ascending, further - 1) <= value), further).otherwise(found)

    return F.reduce(F.sequence(_bits(F.size(ascending)) - 1, F.lit(0), F.lit(-1)), F.lit(0), step)


def range_index(ranges: Column) -> Column:
    """An index of an array of structs ``lo``, ``hi`` (whole numbers, both included, null where open) and ``item``."""
    ends = F.flatten(F.transform(ranges, lambda r: F.array(r["lo"], r["hi"] + 1)))

    def over(cuts: Column) -> Column:
        depth = _bits(F.size(cuts))

        def nodes(r: Column) -> Column:
            first = F.when(r["lo"].isNull(), F.lit(0)).otherwise(count_up_to(cuts, r["lo"]))
            end = F.when(r["hi"].isNull(), F.size(cuts) + 1).otherwise(count_up_to(cuts, r["hi"] + 1))

            def at_level(span: Column, level: Column) -> Column:
                # Nodes of this level that lie in the range whole while their neighbour's parent does not.
                a, b, row = _half(span["first"] + _power(level) - 1, level), _half(span["end"], level), _power(depth - level)
                return F.array(F.when((a < b) & (a % 2 == 1), row + a), F.when((a < b) & (b % 2 == 1), row + b - 1))

            levels = F.sequence(F.lit(0), depth)
            span = F.struct(first.alias("first"), end.alias("end"))
            return bound(span, lambda s: F.array_compact(F.flatten(F.transform(levels, lambda level: at_level(s, level)))))

        kept = F.transform(ranges, lambda r, i: F.transform(nodes(r), lambda n: F.struct(n.alias("node"), i.alias("place"))))

        def listed(entries: Column) -> Column:
            first = bound(
                F.transform(entries, lambda e: e["node"]),
                lambda numbers: F.transform(F.sequence(F.lit(0), _power(depth + 1)), lambda n: count_up_to(numbers, n - 1)),
            )
            return F.struct(
                cuts.alias("cuts"),
                first.alias("first"),
                F.transform(entries, lambda e: e["place"]).alias("places"),
                F.transform(ranges, lambda r: r["item"]).alias("items"),
            )

        return bound(F.array_sort(F.flatten(kept)), listed)

    return bound(F.array_sort(F.array_distinct(F.array_compact(ends))), over)


def holding(index: Column, value: Column) -> Column:
    """The items of all ranges that hold ``value``; none for null."""
    depth = _bits(F.size(index["cuts"]))
    leaf = _power(depth) + count_up_to(index["cuts"], value)

    def at(node: Column) -> Column:
        first = F.get(index["first"], node)
        return F.slice(index["places"], first + 1, F.get(index["first"], node + 1) - first)

    above = bound(leaf, lambda n: F.flatten(F.transform(F.sequence(F.lit(0), depth), lambda level: at(_half(n, level)))))
    found = F.transform(above, lambda place: F.get(index["items"], place))
    return F.when(value.isNotNull() & (F.size(index["items"]) > 0), found).otherwise(F.array())

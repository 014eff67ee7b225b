"""Array expressions over vertex paths (``ARRAY<BIGINT>``); positions start at 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def occurrences(p: Column, v: Column) -> Column:
    """How often vertex ``v`` occurs in path ``p``."""
    return F.size(F.filter(p, lambda x: x == v))


def closing_loop(p: Column) -> Column:
    """From the first occurrence of the last id up to the element before the end.

    ``[2,3,4,5,1,2,3]`` gives ``[3,4,5,1,2]``.
    """
    i = F.array_position(p, F.element_at(p, -1))
    return F.slice(p, i.cast("int"), (F.size(p) - i).cast("int"))


def min_position(p: Column) -> Column:
    """1-based position of the first occurrence of the smallest id."""
    return F.array_position(p, F.array_min(p)).cast("int")


def rotate(p: Column, i: Column) -> Column:
    """Rotate so position ``i`` comes first, keeping direction: ``[3,4,5,1,2]``, 4 -> ``[1,2,3,4,5]``."""
    return F.concat(F.slice(p, i, F.size(p) - i + 1), F.slice(p, F.lit(1), i - 1))


def format_path(p: Column) -> Column:
    """Ids joined with '->'."""
    return F.array_join(p.cast("array<string>"), "->")

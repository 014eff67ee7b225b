"""Joins with a table of counted keys, some of which hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many keys are sent to every worker.
HEAVY_KEYS = 1 << 16


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count_col: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row for each key.

    ``count_col`` tells how many rows a key has at most, out of ``total``. Fewer than
    ``HEAVY_KEYS`` keys can have more than ``total / HEAVY_KEYS`` rows each. Those are
    broadcast, so their rows stay where they are, and only the rows of light keys are shuffled.
    """
    heavy = F.col(count_col) * HEAVY_KEYS > total
    heavy_keys = counted.where(heavy)
    light_rows = rows.join(F.broadcast(heavy_keys.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(heavy_keys), keys).unionByName(light_rows.join(counted.where(~heavy), keys))

"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this share of the rows, so there are fewer hot keys than the share's inverse.
HOT_SHARE = 1 / 10_000


def join_unique(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which holds each ``key`` at most once.

    The lookup rows of hot keys, fewer than 10,000, are sent to all tasks, so
    the rows of such a key stay where they are; only the rest is shuffled. Both
    tables are read more than once and should be stored ones. Null keys match
    nothing.
    """
    total = rows.count()
    hot = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > total * HOT_SHARE).select(key)
    known = F.broadcast(lookup.join(F.broadcast(hot), key, "left_semi"))
    rest = rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key)
    return rows.join(known, key).unionByName(rest)

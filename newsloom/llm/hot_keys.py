"""Telling rows about their group when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` inner-joined with ``groups``, which has one row per ``key`` and the
    number of its rows in ``size``.

    A group with more than ``HOT_SHARE`` of all rows would fill one shuffle
    partition. There are fewer than ``1 / HOT_SHARE`` such groups at any input
    size, so they are broadcast; all others meet their rows in a shuffle join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.filter(F.col(size) > total * HOT_SHARE)
    hot = rows.join(F.broadcast(large), key)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return hot.unionByName(rest.join(groups, key))

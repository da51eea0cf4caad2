"""Joining rows with their groups when a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, most: int = 1000) -> DataFrame:
    """``rows`` joined with ``groups`` by ``key``. ``groups`` has one row for each value of ``key``, which is never NULL,
    and in ``size`` how many rows have it.

    Groups with more than one in ``most`` of all rows number fewer than ``most``: they are sent to every task, so that
    their rows stay where they are. Only the rest is shuffled. Both inputs are read twice: store them first.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = groups.where(F.col(size) > total / most)
    light = groups.where(F.col(size) <= total / most)
    return rows.join(F.broadcast(heavy), key).unionByName(
        rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key))

"""Joins on keys of which a few may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_frequent_keys_apart(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` in which no task gets all rows of a frequent key.

    A key is frequent if it has more than a quarter of an even share of the rows of
    a shuffle partition. So there are at most four times as many as partitions, and
    ``right``'s rows for them can be broadcast; ``right`` has one row per key. All other
    keys are joined as usual. ``left`` is read three times and should be a stored table.
    """
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    least = left.select(F.count(F.lit(1)) / (4 * partitions)).scalar()
    frequent = sizes.where(F.col("_rows") > least).drop("_rows")
    values = F.broadcast(frequent.join(right, keys, "left"))
    rest = left.join(F.broadcast(frequent), keys, "left_anti")
    return left.join(values, keys).unionByName(rest.join(right, keys, "left"))

"""Distributed row ordinals in a total order.

A ``row_number()`` with no partition runs in a single task. Instead the rows
are range-partitioned on the order keys and sorted within each partition; a
row's ordinal is the number of rows in earlier partitions plus its position
in its own. The per-partition counts form a table with one row per partition,
so the broadcast of the offsets is bounded by the partition count, not by the
data. The numbered rows are checkpointed to the shared checkpoint folder so a
lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import shared_dir


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal",
                 start: int = 0, num_partitions: int | None = None,
                 checkpoint: bool = True) -> DataFrame:
    """Add column ``name`` = ``start`` + 0-based position of the row in ``order``.

    ``order`` should be a total order; rows that tie must be interchangeable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if checkpoint:
        shared_dir(spark)
        ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start))
            .drop("_part", "_local", "_offset"))


def running_total(df: DataFrame, order: list[Column | str], value: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly before this one in ``order``.

    Distributed like ``with_ordinal``: rows are range-partitioned and
    checkpointed, each partition's total is offset by the totals of earlier
    partitions (a table with one row per partition), and rows add the running
    sum within their own partition. Meant for compact tables such as one row
    per landing.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_part", "_in", "_off"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row with the same ``keys`` in ``order``.

    Rows are range-partitioned on (keys, order), so a key with many rows is
    split over several partitions instead of being sorted in one task, and
    checkpointed so the layout is fixed. Within a partition ``lag`` finds the
    previous row. A key's rows are contiguous across partitions, so the first
    row of a key in a partition takes the last row of the partition before,
    read from a table of one row per partition, when its keys match.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    within = Window.partitionBy("_part", *keys).orderBy(*order)
    local = (ranged.withColumn(name, F.lag(value).over(within))
             .withColumn("_first", F.row_number().over(within) == 1))
    newest = Window.partitionBy("_part").orderBy(*[F.col(c).desc() for c in [*keys, *order]])
    boundary = (ranged.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
                .select((F.col("_part") + 1).alias("_part"),
                        *[F.col(k).alias(f"_b_{k}") for k in keys], F.col(value).alias("_b_value")))
    joined = local.join(F.broadcast(boundary), "_part", "left")
    same_key = F.col("_first")
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    return (joined.withColumn(name, F.when(same_key, F.col("_b_value")).otherwise(F.col(name)))
            .drop("_part", "_first", "_b_value", *[f"_b_{k}" for k in keys]))

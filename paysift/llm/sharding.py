"""Shards of near equal bytes that keep equal texts together.

Equal texts fall into the same of 65,536 ordered buckets, by a hash of the text.
A shard is a run of neighbouring buckets; those larger than a mean shard come first. A binary search finds the smallest
capacity with which the buckets fit into the wanted number of shards, each try
filling shards greedily; within that capacity, the cuts are then placed so that
shards come out as even as possible. Only the buckets' sums reach the driver, so
its work is the same for any number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ROW_BYTES = 8  #: what a row takes in a shard besides its text
SLICE_ROWS = 20_000  #: rows numbered together, about; a fuller bucket is sliced
RANGES = 1024  #: parts of a given order; the rows that a shard has in one are numbered together


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``sizes``, in order, fill at most ``shards`` shards."""
    ends = np.cumsum(sizes)
    total = int(ends[-1])

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            at = np.searchsorted(ends, filled + capacity, "right")
            if at == len(ends):
                return True
            filled = int(ends[at - 1]) if at else 0
        return False

    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _fair_share(sizes: np.ndarray, shards: int) -> float:
    """Mean size of the shards that are left once sizes above the mean have shards of their own."""
    large = np.sort(sizes)[::-1][:shards]
    rest = float(sizes.sum())
    for size in large:
        if shards == 1 or size <= rest / shards:
            break
        rest, shards = rest - float(size), shards - 1
    return rest / shards


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size: runs in order, none above the smallest capacity."""
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # least[k]: the first cut after which k shards can still take the rest
    least = [len(sizes)]
    for _ in range(shards):
        least.append(int(np.searchsorted(ends, ends[least[-1]] - capacity, "left")))
    out, at = np.zeros(len(sizes), np.int32), 0
    for shard in range(shards):
        left = shards - shard
        most = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        if left > 1 and at < len(sizes):
            goal = ends[at] + _fair_share(sizes[at:], left)
            near = int(np.searchsorted(ends, goal, "left"))
            near -= near > at + 1 and goal - ends[near - 1] < ends[min(near, len(sizes))] - goal
            most = min(most, max(near, least[left - 1]))
        out[at:most] = shard
        at = most
    return out


def _number_in_order(rows: DataFrame, sums: pd.DataFrame) -> DataFrame:
    """``rows`` with the shard of their bucket in ``sums``, and slots by ``_order``."""
    spark = rows.sparkSession
    place = F.least(F.greatest(F.col("_order") * RANGES, F.lit(0.0)), F.lit(RANGES - 1.0)).cast("int")
    rows = (rows.drop("shard", "slot").withColumn("_range", place)
            .join(F.broadcast(spark.createDataFrame(sums[["_bucket", "shard"]], "_bucket int, shard int")), "_bucket"))
    cells = rows.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["shard", "_range"])
    cells["_before"] = cells.groupby("shard").n.cumsum() - cells.n
    cells = spark.createDataFrame(cells[["shard", "_range", "_before"]], "_shard int, _part int, _before long")
    within = Window.partitionBy("shard", "_range").orderBy("_order", "doc_id", "text_crc32")
    return (rows.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(cells), (F.col("shard") == F.col("_shard")) & (F.col("_range") == F.col("_part")))
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_bucket", "_order", "_range", "_shard", "_part", "_before", "_place"))


def assign_shards(docs: DataFrame, shards: int, keep: list[str] | None = None, order: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) with each row's size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has none and
    counts as empty. Shards are numbered from 0, and slots run from 0 in each
    without gaps. Equal texts share a shard, whatever their number, so a text
    that takes more than its share of all bytes makes its shard larger. Rows
    that are equal in all columns may swap slots between runs. ``keep`` names the
    columns of ``docs`` to return, by default all; old columns with the new names
    are replaced. An empty table stays empty.

    ``order`` names a column of numbers from 0 to 1, such as moments of a
    training; the slots of each shard then follow it, and ``doc_id`` where it
    ties. The work is even if the numbers are spread about evenly.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.withColumns({"size": F.octet_length(text).cast("long") + ROW_BYTES,
                             "text_crc32": F.crc32(text.cast("binary")),
                             "_bucket": F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int")})
    extra = ["_bucket"]
    if order is not None:
        rows = rows.withColumn("_order", docs[order].cast("double"))
        extra.append("_order")
    if keep is not None:
        rows = rows.select(*dict.fromkeys([*keep, "doc_id", "size", "text_crc32", *extra]))
    sums = (rows.groupBy("_bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
            .toPandas())
    # Buckets that need a shard of their own go first, so they leave no gaps between the others.
    sums = sums.assign(_fits=sums["size"] * shards <= sums["size"].sum()).sort_values(["_fits", "_bucket"])
    if sums.empty:
        return rows.drop(*extra).withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    sums["shard"] = cut(sums["size"].to_numpy(np.int64), shards)
    if order is not None:
        return _number_in_order(rows, sums)
    # At most one slice more than a full one per SLICE_ROWS rows, and at most BUCKETS fuller ones.
    slice_rows = max(SLICE_ROWS, int(sums.n.sum()) // BUCKETS)
    sums["slices"] = -(-sums.n // slice_rows)
    full = sums[sums.slices > 1]
    number = F.lit(0)
    if len(full):
        slices = F.broadcast(spark.createDataFrame(full[["_bucket", "slices"]].rename(columns={"slices": "_slices"}),
                                                   "_bucket int, _slices long"))
        number = F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.coalesce("_slices", F.lit(1)))
        rows = rows.join(slices, "_bucket", "left").withColumn("_slice", number.cast("int")).drop("_slices")
        counts = (rows.join(slices.select("_bucket"), "_bucket", "left_semi")
                  .groupBy("_bucket", "_slice").agg(F.count(F.lit(1)).alias("n")).toPandas())
        cells = pd.concat([sums[sums.slices == 1].assign(_slice=0), counts.merge(sums[["_bucket", "shard"]], on="_bucket")])
    else:
        rows, cells = rows.withColumn("_slice", number), sums.assign(_slice=0)
    cells = cells.sort_values(["_bucket", "_slice"])
    cells["_before"] = cells.groupby("shard").n.cumsum() - cells.n
    places = spark.createDataFrame(cells[["_bucket", "_slice", "shard", "_before"]],
                                   "_bucket int, _slice int, shard int, _before long")
    within = Window.partitionBy("_bucket", "_slice").orderBy("text_crc32", "doc_id")
    return (rows.drop("shard", "slot").withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(places), ["_bucket", "_slice"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_bucket", "_slice", "_before", "_place"))

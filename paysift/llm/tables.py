"""Helpers that several corpus operators share: Arrow columns, stored tables, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from paysift.session import new_run_dir, shared_dir


def add_columns(df: DataFrame, schema: pa.Schema,
                compute: Callable[[Iterator[pa.RecordBatch]], Iterator[list[pa.Array]]],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) with the columns of ``schema`` at its end.

    ``compute`` turns an iterator of Arrow batches into an iterator of the new
    columns of each. A column of ``df`` whose name differs from a new one by
    case at most gives way to it, but ``compute`` still sees the old column.
    """
    new = {name.lower() for name in schema.names}
    kept = [i for i, name in enumerate(df.columns)
            if name.lower() not in new and (keep is None or name in keep)]
    fields = [T.StructField(df.schema[i].name, df.schema[i].dataType, True) for i in kept]
    out = T.StructType([*fields, *from_arrow_schema(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.RecordBatch] = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen.append(batch)
                yield batch

        for columns in compute(noted()):
            batch = seen.pop(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *columns],
                                             names=[*(f.name for f in fields), *schema.names])

    return df.mapInArrow(run, out)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared one, and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and later
    readers load only the columns they use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(edges: DataFrame) -> DataFrame:
    """(node, root) for each node in ``edges`` (a, b): root is the smallest node it can reach.

    Alternates two steps until the edges stand still: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest chain. Each round
    is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        edges = (upward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

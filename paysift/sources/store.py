"""Append-only Parquet tables made of numbered part folders.

A table at ``path`` holds folders ``part=00000``, ``part=00001``, ... Each
write goes to a new folder, so a plan that reads the table never reads a
folder being written, and an interrupted write is redone by writing the same
folder again. Readers see the union of all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.session import list_subfolders, new_run_dir, path_exists

PART = "part"


def part_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete parts of a table.

    A part is begun only when the one before is complete, so success markers
    are looked up from the newest part back to the first that has one, however
    many parts there are.
    """
    numbers = sorted(int(name.split("=", 1)[1]) for name in list_subfolders(spark, path)
                     if name.startswith(f"{PART}="))
    while numbers and not path_exists(spark, f"{part_path(path, numbers[-1])}/_SUCCESS"):
        numbers.pop()
    return numbers


def part_path(path: str, number: int) -> str:
    return f"{path}/{PART}={number:05d}"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows with the columns of ``schema``; Spark leaves out joins with it when it plans a query."""
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               below: int | None = None) -> DataFrame:
    """All complete parts (or those numbered below ``below``) as one DataFrame; empty if none."""
    parts = [n for n in part_numbers(spark, path) if below is None or n < below]
    if not parts:
        return empty_table(spark, schema)
    paths = [part_path(path, n) for n in parts]
    return spark.read.schema(schema).parquet(*paths)


def write_part(df: DataFrame, path: str, number: int) -> str:
    """Write ``df`` as part ``number`` (replacing an unfinished earlier attempt)."""
    target = part_path(path, number)
    df.write.mode("overwrite").parquet(target)
    return target


def next_part(spark: SparkSession, path: str) -> int:
    parts = part_numbers(spark, path)
    return parts[-1] + 1 if parts else 0


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written to a new folder under the shared one."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

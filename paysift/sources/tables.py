"""Reading the feed tables of a data folder.

Every reader selects its columns by name and fails on a missing one, so a
changed upstream layout is an error instead of a silent default. Selecting a
subset lets the Parquet scan prune the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift import schemas


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` and keep ``columns``, which must all exist."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    require_columns(df, columns, name)
    return df.select(*columns)


def payment_feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Landed feed lines: the eight source fields as text plus the landing columns."""
    cols = columns or (schemas.FEED_SOURCE_COLUMNS + schemas.FEED_LANDING_COLUMNS)
    return read_table(spark, data_dir, "payment_feed", cols)


def importance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the weight files, with their load and line numbers."""
    return read_table(spark, data_dir, "importance_feed", schemas.IMPORTANCE_COLUMNS)


def finding_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings recorded by earlier runs."""
    return read_table(spark, data_dir, "finding_log", schemas.FINDING_LOG_COLUMNS)


def progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's saved offsets."""
    return read_table(spark, data_dir, "progress_log", schemas.PROGRESS_COLUMNS)

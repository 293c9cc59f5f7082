"""Checks over the raw feed lines: normalization, repeats and per-chunk quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import ingest as I
from paysift.plans import inputs
from paysift.plans.inputs import NORMALIZED_COLUMNS_SQL
from paysift.session import new_run_dir
from paysift.sources import tables


def normalize_transactions(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Every feed line as typed transaction columns, stamped with ``now`` (default: the feed clock)."""
    feed = tables.payment_feed(spark, data_dir)
    now = inputs.feed_clock(spark, data_dir) if now is None else now
    return I.normalize_transactions(feed, now).drop("landed_at")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that arrived on more than one distinct feed line."""
    return I.duplicate_ids(tables.payment_feed(spark, data_dir,
                                               ["transaction_id", "chunk_id", "line_no"]))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sent again with different content, and the chunk whose version was stored."""
    return I.duplicate_conflicts(tables.payment_feed(spark, data_dir))


def chunk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed chunk: lines and flagged-line counts."""
    return I.chunk_quality(tables.payment_feed(spark, data_dir))


def input_chunk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed chunks that hold rows."""
    return tables.payment_feed(spark, data_dir, ["chunk_id"]).agg(
        F.count_distinct("chunk_id").alias("chunks"))


def write_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Write the flagged feed lines to a quarantine table at ``path`` and return it."""
    I.flagged_lines(feed).write.mode("overwrite").parquet(path)
    return feed.sparkSession.read.parquet(path)


def feed_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate landed lines and quarantine those missing a key or with an unreadable amount or date."""
    path = quarantine_path or new_run_dir(spark, "quarantine")
    return write_quarantine(tables.payment_feed(spark, data_dir), path)


NORMALIZE_TRANSACTIONS_SQL = f"""
SELECT chunk_id, line_no, coalesce(transaction_id, '') AS transaction_id, {NORMALIZED_COLUMNS_SQL},
       (SELECT max(landed_at) FROM payment_feed) AS processed_at
FROM payment_feed"""

DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*) AS duplicate_count
FROM (SELECT DISTINCT transaction_id, chunk_id, line_no FROM payment_feed)
GROUP BY transaction_id HAVING count(*) > 1"""

DUPLICATE_CONFLICTS_SQL = """
WITH lines AS (
  SELECT DISTINCT transaction_id, chunk_id, line_no, landed_at, customer_id, customer_name, gender,
         merchant_id, transaction_type, transaction_amount, transaction_date
  FROM payment_feed
)
SELECT transaction_id, count(*) AS lines,
       count(DISTINCT (customer_id, customer_name, gender, merchant_id, transaction_type,
                       transaction_amount, transaction_date)) AS versions,
       arg_min(chunk_id, (landed_at, chunk_id, line_no)) AS first_chunk_id
FROM lines GROUP BY transaction_id
HAVING count(DISTINCT (customer_id, customer_name, gender, merchant_id, transaction_type,
                       transaction_amount, transaction_date)) > 1"""

FLAGS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT chunk_id, line_no, landed_at, transaction_id, customer_id, customer_name, gender,
         merchant_id, transaction_type, transaction_amount, transaction_date
  FROM payment_feed
),
flags AS (
  SELECT chunk_id, line_no, landed_at, transaction_id,
         customer_id = '' AS missing_customer, merchant_id = '' AS missing_merchant,
         transaction_amount IS NULL AS bad_amount, transaction_date IS NULL AS bad_date
  FROM (SELECT chunk_id, line_no, landed_at, transaction_id, {NORMALIZED_COLUMNS_SQL} FROM lines)
)"""

CHUNK_QUALITY_SQL = FLAGS_SQL + """
SELECT chunk_id, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE missing_customer) AS missing_customer,
       count(*) FILTER (WHERE missing_merchant) AS missing_merchant,
       count(*) FILTER (WHERE bad_amount) AS bad_amount,
       count(*) FILTER (WHERE bad_date) AS bad_date
FROM flags GROUP BY chunk_id"""

FEED_VALIDATION_SQL = FLAGS_SQL + """
SELECT chunk_id, line_no, transaction_id, missing_customer, missing_merchant, bad_amount, bad_date
FROM flags WHERE missing_customer OR missing_merchant OR bad_amount OR bad_date"""

INPUT_CHUNK_COUNT_SQL = "SELECT count(DISTINCT chunk_id) AS chunks FROM payment_feed"

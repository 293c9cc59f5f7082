"""Reports over the finding log and the producer's progress log, and the dashboard row.

Reports over the finding log take the ``work_dir`` of detection and export jobs
and then include what those have appended and exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import findings as D
from paysift.operators.ingest import time_value
from paysift.plans import inputs
from paysift.plans.inputs import STORED_SQL
from paysift.sources import tables


def detection_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per rule: findings, distinct names and merchants, first and last detection."""
    return D.detection_summary(inputs.log(spark, data_dir, work_dir))


def detection_timeline(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Findings per detection hour and rule."""
    return D.detection_timeline(inputs.log(spark, data_dir, work_dir))


def multi_pattern_customers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Names reported by more than one rule."""
    return D.multi_pattern_customers(inputs.log(spark, data_dir, work_dir))


def detection_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Logged findings per rule and action."""
    return D.detection_counts(inputs.log(spark, data_dir, work_dir))


def pending_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Findings not yet exported."""
    return D.pending_count(inputs.log(spark, data_dir, work_dir))


def recent_detections(spark: SparkSession, data_dir: str, k: int = 10, work_dir: str | None = None) -> DataFrame:
    """The newest findings."""
    return D.recent_detections(inputs.log(spark, data_dir, work_dir), k)


def pending_batch(spark: SparkSession, data_dir: str, limit: int = 50, work_dir: str | None = None) -> DataFrame:
    """The next export batch: the oldest unexported findings."""
    return D.pending_batch(inputs.log(spark, data_dir, work_dir), limit)


def format_detections(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every logged finding as the six export text fields."""
    return D.format_detections(inputs.log(spark, data_dir, work_dir))


def repeated_findings(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Log rows that record an already reported finding again."""
    return D.repeated_findings(inputs.log(spark, data_dir, work_dir))


def latest_progress(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The producer's newest offset and seconds since it was saved (``now`` defaults to the feed clock)."""
    now = inputs.feed_clock(spark, data_dir) if now is None else now
    return D.latest_progress(tables.progress_log(spark, data_dir), now)


def monitor_snapshot(spark: SparkSession, data_dir: str, now=None, work_dir: str | None = None) -> DataFrame:
    """One dashboard row: stored totals, findings per rule, pending exports, progress, chunks.

    Each figure is an aggregate of its own table; they are combined as scalar
    subqueries of one row, with no join.
    """
    now = inputs.feed_clock(spark, data_dir) if now is None else now
    tx = inputs.stored(spark, data_dir)
    log = inputs.log(spark, data_dir, work_dir)
    progress = D.latest_progress(tables.progress_log(spark, data_dir), now)
    chunks = tables.payment_feed(spark, data_dir, ["chunk_id"]).select(F.count_distinct("chunk_id"))

    def log_count(cond):
        return log.select(F.count_if(cond)).scalar()
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
    ).select(
        "*",
        log_count(F.col("pattern_id") == "PatId1").alias("upgrade_count"),
        log_count(F.col("pattern_id") == "PatId2").alias("child_count"),
        log_count(F.col("pattern_id") == "PatId3").alias("dei_count"),
        log_count(~F.col("uploaded_to_s3")).alias("pending_detections"),
        progress.select("last_processed_row").scalar().alias("last_processed_row"),
        progress.select("updated_at").scalar().alias("updated_at"),
        progress.select(F.timestamp_diff("SECOND", F.col("updated_at"), time_value(now)))
        .scalar().alias("seconds_since_update"),
        chunks.scalar().alias("input_chunks"),
    )


DETECTION_SUMMARY_SQL = """
SELECT pattern_id, action_type, count(*) AS total_detections,
       count(DISTINCT customer_name) AS unique_customers,
       count(DISTINCT merchant_id) AS unique_merchants,
       min(detection_time) AS first_detection, max(detection_time) AS last_detection
FROM finding_log GROUP BY pattern_id, action_type"""

DETECTION_TIMELINE_SQL = """
SELECT date_trunc('hour', detection_time) AS hour, pattern_id, count(*) AS detections
FROM finding_log GROUP BY 1, 2"""

MULTI_PATTERN_CUSTOMERS_SQL = """
SELECT customer_name, count(DISTINCT pattern_id) AS patterns_detected,
       string_agg(DISTINCT pattern_id || '(' || action_type || ')', ', '
                  ORDER BY pattern_id || '(' || action_type || ')') AS patterns
FROM finding_log WHERE customer_name IS NOT NULL AND customer_name <> ''
GROUP BY customer_name HAVING count(DISTINCT pattern_id) > 1"""

DETECTION_COUNTS_SQL = """
SELECT pattern_id, action_type, count(*) AS count FROM finding_log GROUP BY 1, 2"""

PENDING_COUNT_SQL = "SELECT count(*) FILTER (WHERE NOT uploaded_to_s3) AS pending FROM finding_log"

RECENT_DETECTIONS_SQL = """
SELECT id, detection_time, pattern_id, action_type, customer_name, merchant_id
FROM finding_log ORDER BY detection_time DESC, id DESC LIMIT 10"""

PENDING_BATCH_SQL = """
SELECT id, y_start_time, detection_time, pattern_id, action_type, customer_name, merchant_id
FROM finding_log WHERE NOT uploaded_to_s3 ORDER BY created_at, id LIMIT 50"""

FORMAT_DETECTIONS_SQL = """
SELECT id, coalesce(strftime(y_start_time, '%Y-%m-%d %H:%M:%S'), '') AS y_start_time,
       coalesce(strftime(detection_time, '%Y-%m-%d %H:%M:%S'), '') AS detection_time,
       coalesce(pattern_id, '') AS pattern_id, coalesce(action_type, '') AS action_type,
       coalesce(customer_name, '') AS customer_name, coalesce(merchant_id, '') AS merchant_id
FROM finding_log"""

REPEATED_FINDINGS_SQL = """
SELECT r.id, r.pattern_id, r.customer_name, r.merchant_id, min(e.id) AS first_id
FROM finding_log r JOIN finding_log e
  ON e.id < r.id AND e.pattern_id = r.pattern_id AND e.merchant_id = r.merchant_id
 AND (r.pattern_id = 'PatId3' OR e.customer_name = r.customer_name)
GROUP BY r.id, r.pattern_id, r.customer_name, r.merchant_id"""

_LATEST = """
WITH latest AS (SELECT last_processed_row, updated_at FROM progress_log ORDER BY id DESC LIMIT 1),
clock AS (SELECT max(landed_at) AS now FROM payment_feed)"""

LATEST_PROGRESS_SQL = _LATEST + """
SELECT coalesce((SELECT last_processed_row FROM latest), 0) AS last_processed_row,
       (SELECT updated_at FROM latest) AS updated_at,
       CAST(epoch_us((SELECT now FROM clock)) - epoch_us((SELECT updated_at FROM latest)) AS DOUBLE)
         / 1e6 AS seconds_since_update"""

MONITOR_SNAPSHOT_SQL = STORED_SQL + """,
latest AS (SELECT last_processed_row, updated_at FROM progress_log ORDER BY id DESC LIMIT 1),
clock AS (SELECT max(landed_at) AS now FROM payment_feed)
SELECT count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT merchant_id) AS unique_merchants,
       (SELECT count(*) FROM finding_log WHERE pattern_id = 'PatId1') AS upgrade_count,
       (SELECT count(*) FROM finding_log WHERE pattern_id = 'PatId2') AS child_count,
       (SELECT count(*) FROM finding_log WHERE pattern_id = 'PatId3') AS dei_count,
       (SELECT count(*) FROM finding_log WHERE NOT uploaded_to_s3) AS pending_detections,
       (SELECT last_processed_row FROM latest) AS last_processed_row,
       (SELECT updated_at FROM latest) AS updated_at,
       CAST(trunc((epoch_us((SELECT now FROM clock)) - epoch_us((SELECT updated_at FROM latest)))
                  / 1000000) AS BIGINT) AS seconds_since_update,
       (SELECT count(DISTINCT chunk_id) FROM payment_feed) AS input_chunks
FROM stored"""

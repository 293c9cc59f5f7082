"""The finding log: stamping new findings, export formatting and log reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.ordinals import with_ordinal
from paysift.operators.ingest import time_value

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ist_now(now_utc) -> Column:
    """India wall-clock time, without zone, of a UTC instant given as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit("Asia/Kolkata"), time_value(now_utc))


def next_id(log: DataFrame) -> Column:
    """The largest id of the log (0 when empty), as a scalar subquery."""
    return log.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def stamp_findings(findings: DataFrame, log: DataFrame, start, now, now_utc) -> DataFrame:
    """Finding-log rows for new findings.

    ids continue from the largest logged id in order of (pattern_id,
    customer_name, merchant_id), compared by code point; ``start`` and ``now``
    are India wall-clock times and ``now_utc`` is the recording clock.
    """
    numbered = with_ordinal(findings.select(*schemas.FINDING_COLUMNS),
                            [F.col(c) for c in schemas.FINDING_KEY], "_ord", start=1)
    return numbered.select(
        (F.col("_ord") + next_id(log)).alias("id"),
        time_value(start).alias("y_start_time"),
        time_value(now).alias("detection_time"),
        "pattern_id", "action_type", "customer_name", "merchant_id",
        F.lit(False).alias("uploaded_to_s3"),
        time_value(now_utc).alias("created_at"))


def format_detections(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six export text fields of each finding, with its id (and ``keep``); nulls become ''."""
    def fmt(c: str) -> Column:
        return F.coalesce(F.date_format(c, TIME_FORMAT), F.lit(""))

    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))
    return log.select("id", *keep, fmt("y_start_time").alias("y_start_time"),
                      fmt("detection_time").alias("detection_time"),
                      *[txt(c).alias(c) for c in ["pattern_id", "action_type", "customer_name",
                                                   "merchant_id"]])


def export_batches(log: DataFrame, size: int = 50) -> DataFrame:
    """Pending findings, oldest first by (created_at, id), cut into files of ``size``.

    ``_rank`` is the 0-based export position, kept for ordering rows in files.
    """
    pending = log.where(~F.col("uploaded_to_s3"))
    ranked = with_ordinal(pending, [F.col("created_at"), F.col("id")], "_rank", start=0)
    files = ranked.withColumn("file_no", (F.floor(F.col("_rank") / size) + 1).cast("int"))
    return format_detections(files, keep=("file_no", "_rank"))


def detection_summary(log: DataFrame) -> DataFrame:
    """Per rule and action: findings, distinct names and merchants, first and last detection."""
    return log.groupBy("pattern_id", "action_type").agg(
        F.count(F.lit(1)).alias("total_detections"),
        F.count_distinct("customer_name").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.min("detection_time").alias("first_detection"),
        F.max("detection_time").alias("last_detection"))


def detection_timeline(log: DataFrame) -> DataFrame:
    """Findings per hour of detection time and rule; empty hours are absent."""
    hour = F.date_trunc("hour", F.col("detection_time")).cast("timestamp_ntz")
    return log.groupBy(hour.alias("hour"), "pattern_id").agg(F.count(F.lit(1)).alias("detections"))


def multi_pattern_customers(log: DataFrame) -> DataFrame:
    """Names reported by more than one rule, with the sorted list of 'rule(action)' labels."""
    named = log.where(F.col("customer_name").isNotNull() & (F.col("customer_name") != ""))
    labels = named.select("customer_name", "pattern_id", "action_type").distinct()
    return (labels.groupBy("customer_name").agg(
        F.count_distinct("pattern_id").alias("patterns_detected"),
        F.array_join(F.array_sort(F.collect_set(
            F.concat("pattern_id", F.lit("("), "action_type", F.lit(")")))), ", ").alias("patterns"))
        .where(F.col("patterns_detected") > 1))


def detection_counts(log: DataFrame) -> DataFrame:
    """Logged findings per rule and action."""
    return log.groupBy("pattern_id", "action_type").agg(F.count(F.lit(1)).alias("count"))


def pending_count(log: DataFrame) -> DataFrame:
    """One row: findings not yet exported."""
    return log.agg(F.count_if(~F.col("uploaded_to_s3")).alias("pending"))


def recent_detections(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest findings, ties by larger id first."""
    return (log.orderBy(F.col("detection_time").desc(), F.col("id").desc()).limit(k)
            .select("id", "detection_time", "pattern_id", "action_type", "customer_name",
                    "merchant_id"))


def pending_batch(log: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` oldest unexported findings by (created_at, id): one export batch."""
    return (log.where(~F.col("uploaded_to_s3"))
            .orderBy(F.col("created_at").asc_nulls_last(), F.col("id")).limit(limit)
            .select("id", "y_start_time", "detection_time", "pattern_id", "action_type",
                    "customer_name", "merchant_id"))


def repeated_findings(log: DataFrame) -> DataFrame:
    """Log rows that repeat an earlier row's finding, with the smallest id they repeat.

    DEI-NEEDED findings repeat on the merchant alone; the others on name and
    merchant, where a null name never matches.
    """
    name_key = F.when(F.col("pattern_id") == schemas.DEI_NEEDED[0], F.lit("")) \
        .otherwise(F.col("customer_name"))
    keyed = log.select("id", "pattern_id", "customer_name", "merchant_id",
                       name_key.alias("_name")).where(F.col("_name").isNotNull())
    first = keyed.groupBy("pattern_id", "_name", "merchant_id").agg(F.min("id").alias("first_id"))
    return (keyed.join(first, ["pattern_id", "_name", "merchant_id"])
            .where(F.col("id") > F.col("first_id"))
            .select("id", "pattern_id", "customer_name", "merchant_id", "first_id"))


def latest_progress(progress: DataFrame, now) -> DataFrame:
    """The saved offset with the largest id, its time and seconds since then.

    An empty log gives offset 0 and nulls, so callers can resume from 0.
    """
    latest = progress.agg(F.max_by(F.struct("last_processed_row", "updated_at"), "id").alias("p"))
    return latest.select(
        F.coalesce(F.col("p.last_processed_row"), F.lit(0)).cast("long").alias("last_processed_row"),
        F.col("p.updated_at").alias("updated_at"),
        (F.timestamp_diff("MICROSECOND", F.col("p.updated_at"), time_value(now)).cast("double")
         / 1e6).alias("seconds_since_update"))

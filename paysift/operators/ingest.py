"""Ingest: normalize feed lines, store each transaction id once, keep a weight snapshot.

Arrival order is (landed_at, chunk_id, line_no). Lines listed twice share
chunk_id and line_no and are identical, so any copy stands for the line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.ordinals import with_previous
from paysift.functions.parsing import parse_amount, parse_event_time, parse_weight, text_or_empty
from paysift.sources.tables import require_columns

ARRIVAL = ["landed_at", "chunk_id", "line_no"]
TEXT_FIELDS = ["transaction_id", "customer_id", "customer_name", "gender", "merchant_id",
               "transaction_type"]


def time_value(now: dt.datetime | str | Column | None) -> Column:
    """A zone-less timestamp column from a datetime, ISO text, a Column or None (query time)."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    if isinstance(now, dt.datetime):
        now = now.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(now)).cast("timestamp_ntz")


def normalize_transactions(feed: DataFrame, now=None) -> DataFrame:
    """Typed transaction columns for every feed line, repeats kept.

    Text fields are kept exactly as they arrived (null becomes ''), amount and
    date are parsed, and ``processed_at`` is ``now``. Extra columns such as
    ``terminal_ref`` are dropped; a missing source column is an error.
    """
    require_columns(feed, schemas.FEED_SOURCE_COLUMNS, "feed")
    keep = [c for c in schemas.FEED_LANDING_COLUMNS if c in feed.columns]
    return feed.select(
        *keep,
        *[text_or_empty(c).alias(c) for c in TEXT_FIELDS],
        parse_amount("transaction_amount").alias("transaction_amount"),
        parse_event_time("transaction_date").alias("transaction_date"),
        time_value(now).alias("processed_at"),
    )


def first_arrivals(feed: DataFrame) -> DataFrame:
    """The earliest line of each transaction_id in arrival order, raw columns kept.

    A ``row_number() = 1`` filter lets Spark cut each id to one row per map
    partition before the shuffle, so a heavily repeated id stays cheap.
    """
    w = Window.partitionBy("transaction_id").orderBy(*ARRIVAL)
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def stored_transactions(feed: DataFrame, now=None) -> DataFrame:
    """Batch ingest: one normalized row per transaction_id, the first arrival winning."""
    require_columns(feed, schemas.FEED_SOURCE_COLUMNS + ARRIVAL, "feed")
    raw = feed.select(*schemas.FEED_SOURCE_COLUMNS, *ARRIVAL)
    return normalize_transactions(first_arrivals(raw), now).select(*schemas.TRANSACTION_COLUMNS)


def new_transactions(existing: DataFrame, incoming_feed: DataFrame, now=None) -> DataFrame:
    """Incoming first arrivals whose transaction_id is not stored yet.

    Only the incoming ids are matched against the stored id column (a semi
    join whose small side is the incoming batch), so history is scanned but
    never shuffled.
    """
    incoming = stored_transactions(incoming_feed, now)
    # The raw id column is enough for the lookup; no second deduplication.
    already = existing.select("transaction_id").join(
        incoming_feed.select("transaction_id"), "transaction_id", "left_semi")
    return incoming.join(already, "transaction_id", "left_anti")


def weight_snapshot(importance: DataFrame) -> DataFrame:
    """One weight per (customer_id, transaction_type): the last valid line wins.

    Lines are ordered by load_no, then line_no. A weight is valid when it is a
    plain decimal number that rounds into -999.99..999.99; invalid lines are
    ignored, and keys with no valid line are absent.
    """
    require_columns(importance, ["customer_id", "transaction_type", "weightage", "load_no", "line_no"],
                    "importance feed")
    valid = valid_weight_lines(importance)
    w = Window.partitionBy("customer_id", "transaction_type").orderBy(
        F.col("load_no").desc(), F.col("line_no").desc())
    return (valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("customer_id", "transaction_type", "weightage"))


def valid_weight_lines(importance: DataFrame) -> DataFrame:
    """Weight lines with a valid weight, keyed by exact customer id and type ('' for null)."""
    return (importance
            .select(F.col("customer_id"),
                    text_or_empty("transaction_type").alias("transaction_type"),
                    parse_weight("weightage").alias("weightage"),
                    "load_no", "line_no")
            .where(F.col("weightage").isNotNull()))


def weight_changes(importance: DataFrame) -> DataFrame:
    """Per weight key: valid lines, loads sending it, changes between consecutive lines,
    first and current weight and the net change.

    A change is a valid line whose weight differs from the key's previous
    valid line in (load_no, line_no) order. The previous line comes from a
    distributed lag, so a key sent very often is not sorted in one task.
    """
    keys = ["customer_id", "transaction_type"]
    lines = with_previous(valid_weight_lines(importance), keys, ["load_no", "line_no"],
                          "weightage", "previous")
    per_key = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_distinct("load_no").alias("loads"),
        F.count_if(F.col("previous").isNotNull() & (F.col("weightage") != F.col("previous")))
        .alias("changes"),
        F.max(F.when(F.col("previous").isNull(), F.col("weightage"))).alias("first_weight"))
    current = weight_snapshot(importance).withColumnRenamed("weightage", "current_weight")
    return per_key.join(current, keys).select(
        *keys, "valid_lines", "loads", "changes", "first_weight", "current_weight",
        (F.col("current_weight") - F.col("first_weight")).cast("decimal(6,2)").alias("net_change"))


def line_flags(feed: DataFrame) -> DataFrame:
    """The four validation flags of each feed line (copies not yet removed)."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")
    return feed.select(
        "chunk_id", "line_no", "transaction_id", "landed_at",
        missing("customer_id").alias("missing_customer"),
        missing("merchant_id").alias("missing_merchant"),
        parse_amount("transaction_amount").isNull().alias("bad_amount"),
        parse_event_time("transaction_date").isNull().alias("bad_date"),
    )


def flagged_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines with at least one flag set: the quarantine.

    Lines are filtered before copies are removed, so only flagged lines are
    shuffled.
    """
    f = line_flags(feed)
    bad = f.where(F.col("missing_customer") | F.col("missing_merchant")
                  | F.col("bad_amount") | F.col("bad_date"))
    return (bad.dropDuplicates(["chunk_id", "line_no"])
            .select("chunk_id", "line_no", "transaction_id", "missing_customer",
                    "missing_merchant", "bad_amount", "bad_date"))


def chunk_quality(feed: DataFrame) -> DataFrame:
    """Per chunk: landing time, distinct lines and flagged-line counts."""
    per_line = (line_flags(feed)
                .groupBy("chunk_id", "line_no")
                .agg(F.min("landed_at").alias("landed_at"),
                     *[F.max(F.col(c).cast("int")).alias(c) for c in
                       ["missing_customer", "missing_merchant", "bad_amount", "bad_date"]]))
    return per_line.groupBy("chunk_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).cast("long").alias(c) for c in
          ["missing_customer", "missing_merchant", "bad_amount", "bad_date"]])


def duplicate_ids(feed: DataFrame) -> DataFrame:
    """Transaction ids seen on more than one distinct line (chunk_id, line_no).

    Lines are made distinct first (spread over all three keys), then counted
    per id with map-side combining, so a hot id never lands in one task whole.
    """
    lines = feed.select("transaction_id", "chunk_id", "line_no").distinct()
    return (lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Ids sent on several lines whose raw content differs, with the chunk of the first line.

    The content is compared only for ids on several lines, which are found from the keys alone.
    """
    content = F.struct(*[F.col(c) for c in schemas.FEED_SOURCE_COLUMNS]).alias("content")
    repeated = duplicate_ids(feed).select(F.col("transaction_id").alias("_repeated"))
    several = feed.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_repeated")), "left_semi")
    lines = several.groupBy("transaction_id", "chunk_id", "line_no").agg(
        F.min("landed_at").alias("landed_at"), F.first(content).alias("content"))
    versions = lines.groupBy("transaction_id", "content").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("landed_at", "chunk_id", "line_no")).alias("first"))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("versions"),
                 F.min("first").alias("first"))
            .where(F.col("versions") > 1)
            .select("transaction_id", "lines", "versions",
                    F.col("first.chunk_id").alias("first_chunk_id")))

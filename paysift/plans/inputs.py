"""The derived inputs every plan starts from, read from a folder of feed tables.

* the stored transactions: the feed deduplicated by transaction_id, first arrival winning;
* the weight snapshot: the last valid weight per (customer_id, transaction_type);
* the summary: the additive per customer-merchant measures the rules read;
* the feed clock: the newest landing time, used as "now" so that reruns of a
  report over the same tables give the same rows.

``STORED_SQL`` and ``WEIGHTS_SQL`` state the same inputs in SQL over tables
named ``payment_feed`` and ``importance_feed``; they open the reference
queries of the plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators.ingest import stored_transactions, weight_snapshot
from paysift.operators.summary import customer_merchant_summary
from paysift.session import new_run_dir
from paysift.sources import store, tables

#: Folders under a jobs' working folder: appended findings, and ids marked as exported.
FINDINGS, EXPORTED = "findings", "state/exported"


def feed_clock(spark: SparkSession, data_dir: str) -> Column:
    """The newest landing time of the feed, as a scalar subquery."""
    return tables.payment_feed(spark, data_dir, ["landed_at"]).select(F.max("landed_at")).scalar()


def stored(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The stored transactions; ``processed_at`` is ``now``, by default the feed clock."""
    feed = tables.payment_feed(spark, data_dir)
    return stored_transactions(feed, feed_clock(spark, data_dir) if now is None else now)


def stored_once(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The stored transactions (or ``columns`` of them) as a table under the shared folder.

    For plans that read them more than once: the feed is deduplicated once, and each
    reader loads only its own columns.
    """
    rows = stored(spark, data_dir).select(*(columns or schemas.TRANSACTION_COLUMNS))
    path = new_run_dir(spark, "stored")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table under the shared folder.

    Used for the derived tables that several parts of one plan read, so the feed is
    deduplicated once per plan rather than once per reader. As columns they take less
    room than rows do, and each reader loads only its own.
    """
    return store.keep(df, "derived")


def weights(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The weight snapshot over all weight loads."""
    snapshot = weight_snapshot(tables.importance_feed(spark, data_dir))
    return materialized(snapshot) if materialize else snapshot


def summary(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The customer-merchant summary of the stored transactions."""
    s = customer_merchant_summary(stored(spark, data_dir))
    return materialized(s) if materialize else s


def log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The finding log; with ``work_dir``, as the jobs that ran there left it.

    That adds the findings that detection appended and flags those that an
    export has marked, so detection, export and reports see one log.
    """
    base = tables.finding_log(spark, data_dir)
    if work_dir is None:
        return base
    appended = store.read_table(spark, f"{work_dir}/{FINDINGS}", schemas.FINDING_LOG_SCHEMA)
    marked = (store.read_table(spark, f"{work_dir}/{EXPORTED}", schemas.IDS_SCHEMA)
              .distinct().withColumn("_marked", F.lit(True)))
    return (base.unionByName(appended).join(marked, "id", "left")
            .withColumn("uploaded_to_s3", F.col("uploaded_to_s3") | F.col("_marked").isNotNull())
            .select(*schemas.FINDING_LOG_COLUMNS))


NUMBER_RE = r"^\s*(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"

# Normalized columns of a raw feed line (alias-free expressions over payment_feed columns).
NORMALIZED_COLUMNS_SQL = rf"""
    coalesce(customer_id, '') AS customer_id,
    coalesce(customer_name, '') AS customer_name,
    coalesce(gender, '') AS gender,
    coalesce(merchant_id, '') AS merchant_id,
    coalesce(transaction_type, '') AS transaction_type,
    CASE WHEN regexp_matches(transaction_amount, '{NUMBER_RE}')
         THEN TRY_CAST(regexp_extract(transaction_amount, '{NUMBER_RE}', 1) AS DECIMAL(15,2))
    END AS transaction_amount,
    CASE
      WHEN regexp_full_match(transaction_date,
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?')
        THEN try_strptime(replace(transaction_date, 'T', ' '),
                          ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
      WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime(transaction_date, '%Y-%m-%d')
      WHEN regexp_full_match(transaction_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]')
        THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M')
    END AS transaction_date"""

# The stored transactions (CTE "stored") and the feed clock.
STORED_SQL = f"""
WITH first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY landed_at, chunk_id, line_no) AS rn
    FROM payment_feed) WHERE rn = 1
),
stored AS (
  SELECT transaction_id, {NORMALIZED_COLUMNS_SQL},
         (SELECT max(landed_at) FROM payment_feed) AS processed_at
  FROM first_lines
)"""

# The weight snapshot (CTE "weights"); append to a WITH list.
WEIGHTS_SQL = f"""
weight_lines AS (
  SELECT customer_id, coalesce(transaction_type, '') AS transaction_type,
         CASE WHEN regexp_matches(weightage, '{NUMBER_RE}')
              THEN TRY_CAST(regexp_extract(weightage, '{NUMBER_RE}', 1) AS DECIMAL(5,2)) END AS weightage,
         load_no, line_no
  FROM importance_feed
),
weights AS (
  SELECT customer_id, transaction_type, weightage FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, transaction_type
                                 ORDER BY load_no DESC, line_no DESC) AS rn
    FROM weight_lines WHERE weightage IS NOT NULL) WHERE rn = 1
)"""

# The customer-merchant summary (CTE "summary"); append to a WITH list after STORED_SQL.
SUMMARY_SQL = """
summary AS (
  SELECT merchant_id, customer_id, customer_name, gender, transaction_type,
         count(*) AS rows, count(transaction_amount) AS amount_count,
         CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(25,2)) AS amount_sum
  FROM stored GROUP BY ALL
)"""

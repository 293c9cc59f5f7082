"""What became of the landed lines: an account per chunk, and a monthly archive of the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift import schemas
from paysift.functions.joins import join_frequent_keys_apart
from paysift.operators.ingest import normalize_transactions
from paysift.plans import inputs, jobs
from paysift.plans.inputs import NORMALIZED_COLUMNS_SQL
from paysift.session import new_run_dir
from paysift.sources import store, tables

ARCHIVE_SCHEMA = T.StructType([*schemas.TRANSACTIONS_SCHEMA, T.StructField("month", T.StringType()),
                               T.StructField(store.PART, T.IntegerType())])


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed chunk: lines stored, sent again unchanged, sent again with other content, or listed twice.

    Contents are compared as they would be stored, so '5.0' equals '5.00'. An id that is
    sent very often is joined with its stored line apart from the others.
    """
    lines = normalize_transactions(tables.payment_feed(spark, data_dir))
    values = F.struct(*[c for c in schemas.TRANSACTION_COLUMNS if c not in ("transaction_id", "processed_at")])
    read = inputs.materialized(lines.groupBy("transaction_id", "landed_at", "chunk_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first(values).alias("sent")))
    at = F.struct("landed_at", "chunk_id", "line_no")
    kept = read.groupBy("transaction_id").agg(F.min(F.struct(at.alias("at"), "sent")).alias("kept"))
    is_kept, same = at == F.col("kept.at"), F.col("sent").eqNullSafe(F.col("kept.sent"))
    return join_frequent_keys_apart(read, kept, ["transaction_id"]).groupBy("chunk_id").agg(
        F.sum("copies").alias("rows_read"), F.sum(F.col("copies") - 1).alias("relisted"),
        F.count_if(is_kept).alias("stored"), F.count_if(~is_kept & same).alias("resent"),
        F.count_if(~is_kept & ~same).alias("changed"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived transactions with their month ('' without a date) and the part that brought them.

    A filter on month reads only that month's folders.
    """
    parts = [store.part_path(path, n) for n in store.part_numbers(spark, path)]
    if not parts:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    rows = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(*parts)
    return rows.withColumn("month", F.coalesce("month", F.lit("")))


def archive_refresh(spark: SparkSession, data_dir: str, cut: str = "2024-07-01 00:00:00",
                    work_dir: str | None = None) -> DataFrame:
    """Add newly arrived transactions to the monthly archive; per month, rows before and added.

    Lines landed before ``cut`` are the history that a new archive starts from. The archive
    follows the stored transactions part by part, and a part has folders only for the months
    that gain rows. A part that a stopped run left unfinished is written again, so a
    transaction is archived once; another run with the same ``work_dir`` adds nothing.
    """
    work = work_dir or new_run_dir(spark, "archive")
    transactions, archive = f"{work}/transactions", f"{work}/months"
    jobs.transactions_insert_ignore(spark, data_dir, cut, store_path=transactions)
    stored, done = store.part_numbers(spark, transactions), set(store.part_numbers(spark, archive))
    for number in stored:
        if number not in done:
            rows = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(store.part_path(transactions, number))
            by_month = rows.withColumn("month", F.date_format("transaction_date", "yyyy-MM")).hint("rebalance", "month")
            by_month.write.mode("overwrite").partitionBy("month").parquet(store.part_path(archive, number))
    added = F.col(store.PART).isin([n for n in stored[1:] if n not in done])
    return read_archive(spark, archive).groupBy("month").agg(
        F.count_if(~added).alias("rows_before"), F.count_if(added).alias("rows_added"),
        F.sum("transaction_amount").cast(schemas.SUM_TYPE).alias("total_amount"))


INGEST_RECONCILIATION_SQL = f"""
WITH lines AS (
  SELECT transaction_id, chunk_id, line_no, landed_at, count(*) AS copies, {NORMALIZED_COLUMNS_SQL}
  FROM payment_feed GROUP BY ALL
),
compared AS (
  SELECT *, row_number() OVER arrival AS place,
         row(customer_id, customer_name, gender, merchant_id, transaction_type, transaction_amount, transaction_date)::VARCHAR AS sent,
         first_value(sent) OVER arrival AS kept
  FROM lines WINDOW arrival AS (PARTITION BY transaction_id ORDER BY landed_at, chunk_id, line_no)
)
SELECT chunk_id, CAST(sum(copies) AS BIGINT) AS rows_read,
       CAST(sum(copies - 1) AS BIGINT) AS relisted, count(*) FILTER (place = 1) AS stored,
       count(*) FILTER (place > 1 AND sent = kept) AS resent, count(*) FILTER (place > 1 AND sent <> kept) AS changed
FROM compared GROUP BY chunk_id"""

ARCHIVE_REFRESH_SQL = f"""
WITH placed AS (
  SELECT *, landed_at >= TIMESTAMP '2024-07-01' AS late,
         row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, chunk_id, line_no) AS place
  FROM payment_feed
),
stored AS (SELECT late, {NORMALIZED_COLUMNS_SQL} FROM placed WHERE place = 1)
SELECT coalesce(strftime(transaction_date, '%Y-%m'), '') AS month, count(*) FILTER (NOT late) AS rows_before,
       count(*) FILTER (late) AS rows_added, sum(transaction_amount) AS total_amount
FROM stored GROUP BY 1"""

"""Queries that follow findings up: how close groups are, whether findings still hold, what a threshold costs.

Each query stands beside a reference SQL statement that the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.ordinals import running_total
from paysift.functions.parsing import parse_amount
from paysift.functions.stats import exact_mean
from paysift.operators import findings as D
from paysift.operators import reports as P
from paysift.operators import rules as R
from paysift.operators.summary import customer_merchant_summary
from paysift.plans import inputs, jobs, reports, rules
from paysift.plans.inputs import NORMALIZED_COLUMNS_SQL, STORED_SQL
from paysift.session import new_run_dir
from paysift.sources import tables


def child_margins(spark: SparkSession, data_dir: str, min_tx: int = R.MIN_TX, max_avg=R.MAX_AVG) -> DataFrame:
    """Per customer name and merchant, how far the group is from a CHILD finding."""
    groups = inputs.stored(spark, data_dir).groupBy("customer_name", "merchant_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_mean(F.sum("transaction_amount"), F.count("transaction_amount")).alias("avg_amount"))
    return groups.select("customer_name", "merchant_id", "transaction_count",
                         F.greatest(F.lit(0), min_tx - F.col("transaction_count")).cast("long").alias("tx_short"),
                         "avg_amount", (F.col("avg_amount") - float(max_avg)).alias("avg_above"))


def merchant_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and calendar day: volume, customers, spend and spend to date.

    Customers are made distinct before they are counted, so a large merchant's
    day is combined where its rows are.
    """
    dated = inputs.stored(spark, data_dir).where("transaction_date is not null")
    per_customer = (dated.groupBy("merchant_id", F.to_date("transaction_date").alias("day"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount")))
    days = per_customer.groupBy("merchant_id", "day").agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("unique_customers"),
        F.sum("amount").cast(schemas.SUM_TYPE).alias("total_amount"))
    so_far = Window.partitionBy("merchant_id").orderBy("day")
    return days.withColumn("amount_to_date", F.sum("total_amount").over(so_far).cast(schemas.SUM_TYPE))


def amount_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the money by which stored amounts differ from amounts sent later.

    A line corrects an id if it is not the id's first and brings an amount that
    no earlier line of the id has. So it is enough to know where each amount of
    an id arrived first, and lines sent twice change nothing.
    """
    arrival = ["landed_at", "chunk_id", "line_no"]
    lines = tables.payment_feed(spark, data_dir).select(
        "transaction_id", F.coalesce("merchant_id", F.lit("")).alias("merchant_id"),
        parse_amount("transaction_amount").alias("amount"), F.struct(*arrival).alias("at"))
    amounts = lines.groupBy("transaction_id", "amount").agg(F.min(F.struct("at", "merchant_id")).alias("first"))
    ids = amounts.groupBy("transaction_id").agg(
        F.min(F.struct("first", "amount")).alias("stored"),
        F.max(F.when(F.col("amount").isNotNull(), F.struct("first.at", "amount"))).alias("latest"))
    money = lambda c: F.sum(F.coalesce(c, F.lit(0))).cast(schemas.SUM_TYPE)
    return (ids.where(F.col("latest.at") > F.col("stored.first.at"))
            .groupBy(F.col("stored.first.merchant_id").alias("merchant_id"))
            .agg(F.count(F.lit(1)).alias("corrected"), money(F.col("stored.amount")).alias("stored_amount"),
                 money(F.col("latest.amount")).alias("latest_amount"))
            .withColumn("difference", (F.col("latest_amount") - F.col("stored_amount")).cast(schemas.SUM_TYPE)))


def stored_reports_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the feed and the weights once, then publish every report from the stored tables.

    Each report is written under ``work_dir``/reports; returned are the rows of each.
    """
    work = work_dir or new_run_dir(spark, "reports")
    tx = jobs.transactions_backfill(spark, data_dir, f"{work}/transactions")
    jobs.importance_upsert(spark, data_dir, f"{work}/weights")
    summary, log = inputs.materialized(customer_merchant_summary(tx)), inputs.log(spark, data_dir)
    published = {
        "merchant_summary": P.merchant_summary(tx),
        "customer_summary": P.customer_summary(tx),
        "eligible_merchants": R.eligible_merchants(summary),
        "customer_percent_rank": P.customer_percent_rank(summary),
        "customer_weightage": P.customer_weightage(tx, jobs.latest_weights(spark, f"{work}/weights")),
        "low_ticket_customers": P.low_ticket_customers(tx),
        "amount_histogram": P.amount_histogram(tx),
        "gender_by_merchant": P.gender_by_merchant(tx),
        "gender_gap": P.gender_gap(summary),
        "detection_summary": D.detection_summary(log),
        "detection_timeline": D.detection_timeline(log),
        "multi_pattern_customers": D.multi_pattern_customers(log),
        "latest_progress": D.latest_progress(tables.progress_log(spark, data_dir), tx.select(F.max("processed_at")).scalar()),
        "missing_data": P.missing_data(tx),
        "gender_share": P.gender_share(tx),
        "amount_outliers": P.amount_outliers(tx),
    }
    counts = []
    for name, report in published.items():
        path = f"{work}/reports/{name}"
        report.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.schema(report.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "report string, row_count long")


def upgrade_threshold_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many UPGRADE findings each merchant size would give as the threshold."""
    summary = inputs.summary(spark, data_dir, materialize=True)
    profile = inputs.materialized(R.customer_profile(summary, inputs.weights(spark, data_dir), 0))
    names = (R.upgrade_evidence(profile, R.merchant_percentiles(profile)).select("merchant_id", "customer_name")
             .distinct().groupBy("merchant_id").agg(F.count(F.lit(1)).alias("upgrade_names")))
    sizes = inputs.materialized(
        summary.groupBy("merchant_id").agg(F.sum("rows").alias("total_transactions"))
        .join(names, "merchant_id", "left").withColumn("upgrade_names", F.coalesce("upgrade_names", F.lit(0))))
    # Merchants of one size pass together, so only the sizes are put in order.
    per_size = sizes.groupBy("total_transactions").agg(F.sum("upgrade_names").alias("of_size"))
    larger = running_total(per_size, [F.desc("total_transactions")], "of_size", "of_larger")
    return sizes.join(larger, "total_transactions").select(
        "merchant_id", "total_transactions", "upgrade_names",
        (F.col("of_larger") + F.col("of_size")).alias("findings_at_threshold"))


def finding_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged findings still hold on the current data."""
    summary = inputs.summary(spark, data_dir, materialize=True)
    group = ["customer_name", "merchant_id"]
    by_name = summary.groupBy(*group).agg(F.sum("rows").alias("_of_name"))
    by_merchant = summary.groupBy("merchant_id").agg(F.sum("rows").alias("_of_merchant"))
    upgrade, child, dei = schemas.UPGRADE[0], schemas.CHILD[0], schemas.DEI_NEEDED[0]
    named = (R.detect_upgrade(summary, inputs.weights(spark, data_dir)).unionByName(R.detect_child(summary))
             .select("pattern_id", *group, F.lit(True).alias("_named")))
    merchants = P.gender_gap(summary).select("merchant_id", F.lit(dei).alias("pattern_id"), F.lit(True).alias("_skewed"))
    of_merchant = F.col("pattern_id") == dei
    return (inputs.log(spark, data_dir).join(by_name, group, "left").join(by_merchant, "merchant_id", "left")
            .join(named, ["pattern_id", *group], "left").join(merchants, ["pattern_id", "merchant_id"], "left")
            .select("id", "pattern_id", *group,
                    F.coalesce(F.when(of_merchant, F.col("_of_merchant")).otherwise(F.col("_of_name")), F.lit(0))
                    .alias("transactions"),
                    F.coalesce("_named", "_skewed", F.lit(False)).alias("still_holds")))


def detect_export_cycle(spark: SparkSession, data_dir: str, size: int = 50, work_dir: str | None = None) -> DataFrame:
    """Detect, append, export everything pending and mark it; the finding log as it then stands.

    file_no is the file that a finding went into in this run. Run again with
    the same ``work_dir``, it adds no finding and writes no file.
    """
    work = work_dir or new_run_dir(spark, "cycle")
    jobs.batch_detect_run(spark, data_dir, work_dir=work)
    exported = jobs.detection_export_run(spark, data_dir, size, work).select("id", "file_no")
    return inputs.log(spark, data_dir, work).join(exported, "id", "left").select(
        "id", *schemas.FINDING_COLUMNS, "uploaded_to_s3", F.col("file_no").cast("int").alias("file_no"))


CHILD_MARGINS_SQL = STORED_SQL + """
SELECT customer_name, merchant_id, count(*) AS transaction_count, greatest(0, 80 - count(*)) AS tx_short,
       CAST(sum(transaction_amount) AS DOUBLE) / count(transaction_amount) AS avg_amount,
       CAST(sum(transaction_amount) AS DOUBLE) / count(transaction_amount) - 23 AS avg_above
FROM stored GROUP BY ALL"""

MERCHANT_DAILY_ACTIVITY_SQL = STORED_SQL + """,
days AS (
  SELECT merchant_id, CAST(transaction_date AS DATE) AS day, count(*) AS transactions,
         count(DISTINCT customer_id) AS unique_customers, sum(transaction_amount) AS total_amount
  FROM stored WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(total_amount) OVER (PARTITION BY merchant_id ORDER BY day) AS amount_to_date FROM days"""

UPGRADE_THRESHOLD_EFFECT_SQL = STORED_SQL + f""",
evidence AS ({rules.UPGRADE_EVIDENCE_SQL.replace("50000", "0")}),
sizes AS (SELECT merchant_id, count(*) AS total_transactions FROM stored GROUP BY ALL),
names AS (SELECT merchant_id, count(DISTINCT customer_name) AS n FROM evidence GROUP BY ALL)
SELECT merchant_id, total_transactions, coalesce(n, 0) AS upgrade_names,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY total_transactions DESC) AS BIGINT) AS findings_at_threshold
FROM sizes LEFT JOIN names USING (merchant_id)"""

FINDING_RECHECK_SQL = STORED_SQL + f""",
upgrade AS ({rules.UPGRADE_EVIDENCE_SQL}),
child AS ({reports.LOW_TICKET_CUSTOMERS_SQL}),
gap AS ({reports.GENDER_GAP_SQL})
SELECT id, pattern_id, customer_name, merchant_id,
       (SELECT count(*) FROM stored s WHERE s.merchant_id = f.merchant_id
        AND (f.pattern_id = 'PatId3' OR s.customer_name = f.customer_name)) AS transactions,
       CASE pattern_id
         WHEN 'PatId1' THEN EXISTS (SELECT 1 FROM upgrade u WHERE u.merchant_id = f.merchant_id AND u.customer_name = f.customer_name)
         WHEN 'PatId2' THEN EXISTS (SELECT 1 FROM child c WHERE c.merchant_id = f.merchant_id AND c.customer_name = f.customer_name)
         WHEN 'PatId3' THEN EXISTS (SELECT 1 FROM gap g WHERE g.merchant_id = f.merchant_id)
         ELSE false END AS still_holds
FROM finding_log f"""

AMOUNT_CORRECTIONS_SQL = STORED_SQL + f""",
lines AS (
  SELECT transaction_id, chunk_id, line_no, landed_at, {NORMALIZED_COLUMNS_SQL}
  FROM (SELECT DISTINCT * FROM payment_feed)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, chunk_id, line_no) AS place,
         row_number() OVER (PARTITION BY transaction_id, transaction_amount ORDER BY landed_at, chunk_id, line_no) AS turn
  FROM lines
),
latest AS (
  SELECT transaction_id, arg_max(transaction_amount, place) AS amount
  FROM placed WHERE place > 1 AND turn = 1 AND transaction_amount IS NOT NULL GROUP BY ALL
)
SELECT merchant_id, count(*) AS corrected, sum(coalesce(transaction_amount, 0)) AS stored_amount,
       sum(amount) AS latest_amount, sum(amount) - sum(coalesce(transaction_amount, 0)) AS difference
FROM latest JOIN stored USING (transaction_id) GROUP BY merchant_id"""

"""How customers move between months and merchants: who comes back, and which merchants share them.

Each query stands beside a reference SQL statement that the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.plans import inputs
from paysift.plans.inputs import STORED_SQL

#: Merchants of one customer that are paired in one row's work.
BLOCK = 256


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and month of first purchase, how many of those customers buy in each later month.

    Rows without a date or a customer id are left out. Purchases are reduced to one row
    per merchant, customer and month before anything else is compared.
    """
    month = F.trunc(F.to_date("transaction_date"), "month")
    active = (inputs.stored(spark, data_dir).where("transaction_date is not null and customer_id <> ''")
              .select("merchant_id", "customer_id", month.alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("merchant_id", "customer_id"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    cohorts = (active.withColumn("first_month", first)
               .groupBy("merchant_id", "first_month", (number("month") - number("first_month")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("customers")))
    cohort = Window.partitionBy("merchant_id", "first_month")
    at_start = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(cohort)
    return cohorts.withColumn("share", F.col("customers") / at_start)


def shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of merchants with customers in common, and the share of the smaller one's customers.

    Each customer's merchants are cut into blocks, and customers with equal blocks are
    counted before merchants are paired. So a customer who buys almost everywhere is
    spread over many tasks, and pairs are summed where they arise.
    """
    pairs = inputs.materialized(inputs.stored(spark, data_dir).where("merchant_id <> '' and customer_id <> ''")
                                .select("merchant_id", "customer_id").distinct())
    blocks = pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("merchant_id")).alias("m")).where("size(m) > 1").select(
        F.transform(F.sequence(F.lit(0), F.floor((F.size("m") - 1) / BLOCK).cast("int")),
                    lambda i: F.slice("m", i * BLOCK + 1, BLOCK)).alias("blocks"))
    both = (blocks.select("blocks", F.posexplode("blocks").alias("i", "left"))
            .select("left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
            .groupBy("left", "right").agg(F.count(F.lit(1)).alias("customers")))
    shared = (both.select("right", "customers", F.explode("left").alias("merchant_a"))
              .select("customers", "merchant_a", F.explode("right").alias("merchant_b")).where("merchant_a < merchant_b")
              .groupBy("merchant_a", "merchant_b").agg(F.sum("customers").alias("shared")))
    sizes = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: sizes.select(F.col("merchant_id").alias(f"merchant_{side}"), F.col("n").alias(f"n_{side}"))
    return shared.join(of("a"), "merchant_a").join(of("b"), "merchant_b").select(
        "merchant_a", "merchant_b", "shared", (F.col("shared") / F.least("n_a", "n_b")).alias("overlap"))


CUSTOMER_RETENTION_SQL = STORED_SQL + """,
active AS (
  SELECT DISTINCT merchant_id, customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM stored WHERE transaction_date IS NOT NULL AND customer_id <> ''
),
firsts AS (SELECT merchant_id, customer_id, min(month) AS first_month FROM active GROUP BY ALL),
cohorts AS (
  SELECT merchant_id, first_month, datediff('month', first_month, month) AS months_later, count(*) AS customers
  FROM active JOIN firsts USING (merchant_id, customer_id) GROUP BY ALL
)
SELECT c.*, c.customers / s.customers AS share
FROM cohorts c JOIN cohorts s USING (merchant_id, first_month) WHERE s.months_later = 0"""

SHARED_CUSTOMERS_SQL = STORED_SQL + """,
pairs AS (SELECT DISTINCT merchant_id, customer_id FROM stored WHERE merchant_id <> '' AND customer_id <> ''),
sizes AS (SELECT merchant_id, count(*) AS n FROM pairs GROUP BY ALL),
shared AS (
  SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.merchant_id < b.merchant_id GROUP BY ALL
)
SELECT merchant_a, merchant_b, shared, shared / least(a.n, b.n) AS overlap
FROM shared JOIN sizes a ON merchant_a = a.merchant_id JOIN sizes b ON merchant_b = b.merchant_id"""

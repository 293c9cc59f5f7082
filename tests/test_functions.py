"""Joins with frequent keys and mergeable distinct counts, against plain Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators.rules import join_importance


def test_frequent_keys_are_spread_and_keep_their_weights(spark):
    rows = spark.range(0, 4000, 1, 8).select(
        F.concat(F.lit("TX"), "id").alias("transaction_id"), F.lit("M1").alias("merchant_id"),
        F.when(F.col("id") % 2 == 0, "").otherwise(F.concat(F.lit("C"), F.col("id") % 700)).alias("customer_id"),
        F.when(F.col("id") % 4 < 3, "POS").otherwise("ATM").alias("transaction_type"))
    weights = spark.createDataFrame([("", "POS", 3), ("C1", "POS", 2), ("C3", "ATM", 1), ("C9", "ATM", 5)],
                                    "customer_id string, transaction_type string, w int").select(
        "customer_id", "transaction_type", F.col("w").cast(schemas.WEIGHT_TYPE).alias("weightage"))
    got = join_importance(rows, weights)
    want = rows.join(weights, ["customer_id", "transaction_type"], "left").select(
        "transaction_id", "customer_id", "merchant_id", "transaction_type",
        F.coalesce("weightage", F.lit(0)).cast(schemas.WEIGHT_TYPE).alias("weightage"))
    assert sorted(got.collect()) == sorted(want.collect())
    blank = got.where("customer_id = ''").groupBy(F.spark_partition_id()).count()
    assert blank.agg(F.max("count")).first()[0] < 1000 < blank.agg(F.sum("count")).first()[0]

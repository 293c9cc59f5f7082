"""Approximate dashboard figures with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's quantile summaries (``percentile_approx``). Both merge partial
states map-side, so a merchant holding a large share of the rows costs a
fixed-size state, not a set of its customers. The sketches hash values, so
the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: about 1%, well
# inside a 5% error allowance.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_unique_customers(transactions: DataFrame) -> DataFrame:
    """Per merchant: exact row count and estimated distinct customer ids."""
    return transactions.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"))


def approx_overall_counts(transactions: DataFrame) -> DataFrame:
    """One row: exact rows and estimated distinct customers and merchants."""
    return transactions.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.approx_count_distinct("merchant_id", DISTINCT_RSD).cast("double").alias("approx_merchants"))


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Per merchant with amounts: exact count and approximate quartiles and 99th percentile."""
    q = F.percentile_approx("transaction_amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (transactions.where(F.col("transaction_amount").isNotNull())
            .groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("merchant_id", "n", *[F.col("q")[i].alias(name) for i, name in
                                          enumerate(["q25", "q50", "q75", "q99"])]))


def approx_merchant_percentiles(profile: DataFrame, hi: float = 0.9, lo: float = 0.1) -> DataFrame:
    """Per merchant: exact profile count and approximate count and weight cutoffs, for monitoring."""
    return profile.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.percentile_approx("total_transactions", hi, QUANTILE_ACCURACY).cast("long")
        .alias("approx_tx_90th"),
        F.percentile_approx("avg_weightage", lo, QUANTILE_ACCURACY).alias("approx_weight_10th"))

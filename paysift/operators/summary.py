"""The additive customer-merchant summary that all three rules read.

One row per (merchant_id, customer_id, customer_name, gender,
transaction_type) with the row count, the count of non-null amounts and their
sum. The measures add up, so the summary of a union is the sum of the
summaries: a stream keeps it current by merging each chunk's new rows instead
of rescanning history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import schemas


def customer_merchant_summary(transactions: DataFrame) -> DataFrame:
    """Summarize stored transactions (hash aggregation with map-side combining)."""
    return transactions.groupBy(*schemas.SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_amount").alias("amount_count"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast(schemas.SUM_TYPE).alias("amount_sum"),
    )


def merge_summaries(*parts: DataFrame) -> DataFrame:
    """Add summaries of disjoint sets of transactions."""
    union = parts[0].select(*schemas.SUMMARY_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*schemas.SUMMARY_COLUMNS))
    return union.groupBy(*schemas.SUMMARY_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("amount_count").alias("amount_count"),
        F.sum("amount_sum").cast(schemas.SUM_TYPE).alias("amount_sum"),
    )

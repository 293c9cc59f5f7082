"""Approximate dashboard queries over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import approx as A
from paysift.operators import rules as R
from paysift.plans import inputs


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per merchant, with exact row counts."""
    return A.approx_unique_customers(inputs.stored(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per merchant."""
    return A.approx_amount_quantiles(inputs.stored(spark, data_dir))


def approx_overall_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows with estimated distinct customers and merchants."""
    return A.approx_overall_counts(inputs.stored(spark, data_dir))


def approx_merchant_percentiles(spark: SparkSession, data_dir: str,
                                min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Approximate per-merchant cutoffs for monitoring; the rules use the exact ones."""
    profile = R.customer_profile(inputs.summary(spark, data_dir, True),
                                 inputs.weights(spark, data_dir, True), min_merchant_tx)
    return A.approx_merchant_percentiles(profile)

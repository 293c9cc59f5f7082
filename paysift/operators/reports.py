"""Reports over the stored transactions.

Exact distinct counts per key are computed in two steps: first the distinct
(key, value) pairs, then a count per key. Both steps combine map-side, so a
merchant or customer holding a large share of the rows is never gathered
into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.stats import exact_mean, rank_below, rounded_percent
from paysift.operators.rules import MAX_AVG, MIN_FEMALE, MIN_MERCHANT_TX, MIN_TX, child_groups, \
    dei_merchants, eligible_merchants, weight_cents


def merchant_totals(transactions: DataFrame) -> DataFrame:
    """Per merchant: rows, distinct customer ids, total and exact mean of non-null amounts."""
    per_customer = transactions.groupBy("merchant_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("transaction_amount").alias("na"),
        F.sum("transaction_amount").alias("s"))
    return per_customer.groupBy("merchant_id").agg(
        F.sum("n").alias("total_transactions"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("s").cast(schemas.SUM_TYPE).alias("total_amount"),
        exact_mean(F.sum("s"), F.sum("na")).alias("avg_amount"))


def merchant_summary(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most transactions, ties by merchant_id."""
    return merchant_totals(transactions).orderBy(
        F.col("total_transactions").desc(), F.col("merchant_id").asc()).limit(k)


def customer_summary(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active (name, id) pairs with merchants used, total and mean spend."""
    per_merchant = transactions.groupBy("customer_name", "customer_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("transaction_amount").alias("na"),
        F.sum("transaction_amount").alias("s"))
    totals = per_merchant.groupBy("customer_name", "customer_id").agg(
        F.sum("n").alias("total_transactions"),
        F.count(F.lit(1)).alias("merchants_used"),
        F.sum("s").cast(schemas.SUM_TYPE).alias("total_spent"),
        exact_mean(F.sum("s"), F.sum("na")).alias("avg_transaction"))
    return totals.orderBy(F.col("total_transactions").desc(), "customer_name",
                          "customer_id").limit(k)


def customer_weightage(transactions: DataFrame, weights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (id, name, merchant) groups with the lowest mean weight per transaction.

    Rows are counted per (id, name, merchant, type) before the weight join, so
    the join sees one row per key instead of one per transaction.
    """
    per_type = transactions.groupBy("customer_id", "customer_name", "merchant_id",
                                    "transaction_type").agg(F.count(F.lit(1)).alias("n"))
    weighted = per_type.join(weights, ["customer_id", "transaction_type"], "left")
    grouped = weighted.groupBy("customer_id", "customer_name", "merchant_id").agg(
        F.sum("n").alias("total_tx"),
        (F.sum(F.col("n") * weight_cents()).cast("double")
         / (F.sum("n") * 100).cast("double")).alias("avg_weightage"))
    return grouped.orderBy("avg_weightage", "customer_id", "customer_name", "merchant_id").limit(k)


def low_ticket_customers(transactions: DataFrame, min_tx: int = MIN_TX, max_avg=MAX_AVG) -> DataFrame:
    """CHILD groups before suppression, with count, mean, min and max amount."""
    groups = transactions.groupBy("customer_name", "merchant_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count("transaction_amount").alias("na"),
        F.sum("transaction_amount").alias("s"), F.min("transaction_amount").alias("min_amount"),
        F.max("transaction_amount").alias("max_amount"))
    return (groups.where((F.col("transaction_count") >= min_tx) & (F.col("na") > 0)
                         & (F.col("s") < F.lit(Decimal(str(max_avg))) * F.col("na")))
            .select("customer_name", "merchant_id", "transaction_count",
                    exact_mean(F.col("s"), F.col("na")).alias("avg_amount"), "min_amount", "max_amount"))


# Band labels and their exclusive upper bounds; a null amount falls in the last band.
AMOUNT_BANDS = [("0-10", 10), ("10-23", 23), ("23-50", 50), ("50-100", 100)]
TOP_BAND = "100+"


def amount_band(col: str = "transaction_amount"):
    expr = None
    for label, upper in AMOUNT_BANDS:
        cond = F.col(col) < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TOP_BAND)


def amount_histogram(transactions: DataFrame) -> DataFrame:
    """Rows per amount band."""
    return transactions.groupBy(amount_band().alias("amount_range")).agg(
        F.count(F.lit(1)).alias("count"))


def gender_by_merchant(transactions: DataFrame) -> DataFrame:
    """Per merchant: transactions spelled male, female and other, and distinct customers."""
    g = F.upper("gender")
    per_customer = transactions.groupBy("merchant_id", "customer_id").agg(
        F.count_if(g == "MALE").alias("m"), F.count_if(g == "FEMALE").alias("f"),
        F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("merchant_id").agg(
        F.sum("m").alias("male_count"), F.sum("f").alias("female_count"),
        (F.sum("n") - F.sum("m") - F.sum("f")).alias("other_count"),
        F.count(F.lit(1)).alias("total_unique_customers"))


def gender_gap(summary: DataFrame, min_female: int = MIN_FEMALE) -> DataFrame:
    """DEI-NEEDED merchants before suppression, with the gap and the female-to-male ratio."""
    return dei_merchants(summary, min_female).select(
        "merchant_id", "female_count", "male_count",
        (F.col("male_count") - F.col("female_count")).alias("gender_gap"),
        rounded_percent(F.col("female_count"), F.col("male_count")).alias("female_ratio_pct"))


def customer_percent_rank(summary: DataFrame, min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """Each customer's count at an eligible merchant and its percent rank there.

    Ranks come from the distinct counts of each merchant, so a merchant with
    millions of customers is not sorted in one task.
    """
    eligible = eligible_merchants(summary, min_merchant_tx).select("merchant_id")
    groups = (summary.join(eligible, "merchant_id", "left_semi")
              .groupBy("merchant_id", "customer_id", "customer_name")
              .agg(F.sum("rows").alias("tx_count")))
    ranks = rank_below(groups, ["merchant_id"], "tx_count")
    return groups.join(ranks, ["merchant_id", "tx_count"]).select(
        "merchant_id", "customer_name", "tx_count",
        F.when(F.col("group_size") > 1,
               F.col("smaller").cast("double") / (F.col("group_size") - 1).cast("double"))
        .otherwise(F.lit(0.0)).alias("percentile"))


def gender_share(transactions: DataFrame) -> DataFrame:
    """Rows and share of all rows per upper-cased gender spelling."""
    counts = transactions.groupBy(F.upper("gender").alias("gender_normalized")).agg(
        F.count(F.lit(1)).alias("count"))
    # The total is a scalar subquery bound to a column once, so it is computed once.
    total = counts.select(F.sum("count")).scalar()
    return (counts.withColumn("_total", total)
            .select("gender_normalized", "count",
                    rounded_percent(F.col("count"), F.col("_total"), "decimal(5,2)")
                    .alias("percentage")))


def amount_outliers(transactions: DataFrame, sigmas: float = 3, k: int = 20) -> DataFrame:
    """The ``k`` largest amounts above mean + ``sigmas`` sample standard deviations.

    The threshold is a scalar subquery over all amounts, so the filter runs in
    the scan stage and only candidates reach the top-k.
    """
    amount = F.col("transaction_amount").cast("double")
    threshold = transactions.select(
        (F.avg(amount) + F.lit(float(sigmas)) * F.stddev_samp(amount))).scalar()
    return (transactions.where(amount > threshold)
            .orderBy(F.col("transaction_amount").desc(), "transaction_id").limit(k)
            .select("transaction_id", "customer_name", "merchant_id", "transaction_amount",
                    "transaction_type"))


def missing_data(transactions: DataFrame) -> DataFrame:
    """One row of counts of missing customer, merchant, amount (or zero) and date."""
    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")
    return transactions.agg(
        F.count_if(blank("customer_id")).alias("missing_customer"),
        F.count_if(blank("merchant_id")).alias("missing_merchant"),
        F.count_if(F.col("transaction_amount").isNull() | (F.col("transaction_amount") == 0))
        .alias("missing_amount"),
        F.count_if(F.col("transaction_date").isNull()).alias("missing_date"),
        F.count(F.lit(1)).alias("total_transactions"))


def overall_counts(transactions: DataFrame) -> DataFrame:
    """One row: rows, distinct customer ids and distinct merchant ids.

    Rows are reduced to pairs first, so the distinct counts multiply only those.
    """
    pairs = transactions.groupBy("customer_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"))


def weightless_keys(transactions: DataFrame, weights: DataFrame) -> DataFrame:
    """(customer_id, transaction_type) pairs in use that have no current weight."""
    used = transactions.groupBy("customer_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"))
    return used.join(weights.select("customer_id", "transaction_type"),
                     ["customer_id", "transaction_type"], "left_anti")


def merchant_report(transactions: DataFrame, log: DataFrame,
                    min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """One row per merchant: volume, customers, amounts, gender mix, eligibility, findings.

    All transaction figures come from one pass: per (merchant, customer), then per merchant.
    """
    g = F.upper("gender")
    per_customer = transactions.groupBy("merchant_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("transaction_amount").alias("na"),
        F.sum("transaction_amount").alias("s"),
        F.count_if(g == "MALE").alias("m"), F.count_if(g == "FEMALE").alias("f"))
    totals = per_customer.groupBy("merchant_id").agg(
        F.sum("n").alias("total_transactions"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("s").cast(schemas.SUM_TYPE).alias("total_amount"),
        exact_mean(F.sum("s"), F.sum("na")).alias("avg_amount"),
        F.sum("m").alias("male_count"), F.sum("f").alias("female_count"))
    findings = log.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(~F.col("uploaded_to_s3")).alias("pending"))
    return (totals.join(findings, "merchant_id", "left")
            .select("merchant_id", "total_transactions", "unique_customers", "total_amount",
                    "avg_amount", "male_count", "female_count",
                    (F.col("total_transactions") > min_merchant_tx).alias("eligible"),
                    F.coalesce("findings", F.lit(0)).cast("long").alias("findings"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))


def customer_report(transactions: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per customer id: name spellings, activity, spend, known weights, date range.

    Rows are reduced per name and merchant first, so the distinct counts multiply only those.
    """
    per_name = transactions.groupBy("customer_id", "customer_name", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("s"),
        F.count("transaction_amount").alias("na"), F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))
    per_id = per_name.groupBy("customer_id").agg(
        F.count_distinct("customer_name").alias("name_variants"),
        F.sum("n").alias("total_transactions"),
        F.count_distinct("merchant_id").alias("merchants_used"),
        F.sum("s").alias("s"), F.sum("na").alias("na"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    typed = weights.groupBy("customer_id").agg(F.count(F.lit(1)).alias("weighted_types"))
    return per_id.join(typed, "customer_id", "left").select(
        "customer_id", "name_variants", "total_transactions", "merchants_used",
        F.col("s").cast(schemas.SUM_TYPE).alias("total_spent"),
        exact_mean(F.col("s"), F.col("na")).alias("avg_amount"),
        F.coalesce("weighted_types", F.lit(0)).cast("long").alias("weighted_types"),
        "first_date", "last_date")

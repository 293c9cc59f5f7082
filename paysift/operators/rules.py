"""The three detection rules and their building blocks.

Every rule reads the additive summary (``operators.summary``), never raw
rows, so one pass over the stored transactions feeds all three and a stream
can re-evaluate them cheaply after each chunk.

* UPGRADE (PatId1): at merchants with more than ``min_merchant_tx``
  transactions, customers whose count is at least the merchant's
  ``hi`` percentile and whose mean weight is at most its ``lo`` percentile.
* CHILD (PatId2): a customer name with at least ``min_tx`` transactions at
  one merchant whose mean amount is below ``max_avg``.
* DEI-NEEDED (PatId3): a merchant with more than ``min_female`` female
  customers and more male than female ones.

"Customer" means a different thing in each rule: UPGRADE profiles by id and
name and reports the name, CHILD groups by name so namesakes merge, and
DEI-NEEDED counts (customer id, gender spelling) pairs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.joins import join_frequent_keys_apart
from paysift.functions.stats import interpolated_percentiles
from paysift.session import shared_dir

MIN_MERCHANT_TX = 50000
HI = 0.9
LO = 0.1
MIN_TX = 80
MAX_AVG = 23
MIN_FEMALE = 100


def eligible_merchants(summary: DataFrame, min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """Merchants with strictly more than ``min_merchant_tx`` stored transactions."""
    return (summary.groupBy("merchant_id").agg(F.sum("rows").alias("total_transactions"))
            .where(F.col("total_transactions") > min_merchant_tx))


def eligible_transactions(transactions: DataFrame, summary: DataFrame,
                          min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """Stored transactions at eligible merchants (semi join on the small merchant list)."""
    return transactions.join(eligible_merchants(summary, min_merchant_tx).select("merchant_id"),
                             "merchant_id", "left_semi").select(*schemas.TRANSACTION_COLUMNS)


def join_importance(transactions: DataFrame, weights: DataFrame) -> DataFrame:
    """Each transaction with the current weight of its (customer_id, transaction_type), else 0.00.

    Blank customer ids may hold much of all rows, so frequent keys are joined apart.
    """
    return (join_frequent_keys_apart(transactions.select("transaction_id", "customer_id", "merchant_id", "transaction_type"),
                                     weights, ["customer_id", "transaction_type"])
            .select("transaction_id", "customer_id", "merchant_id", "transaction_type",
                    F.coalesce("weightage", F.lit(0).cast(schemas.WEIGHT_TYPE))
                    .cast(schemas.WEIGHT_TYPE).alias("weightage")))


def weight_cents(weights_col: str = "weightage"):
    """A weight in hundredths as an exact integer; a missing weight is 0."""
    return F.coalesce((F.col(weights_col) * 100).cast("long"), F.lit(0))


def customer_profile(summary: DataFrame, weights: DataFrame,
                     min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """Per (customer_id, customer_name, merchant_id) at eligible merchants:
    row count and the mean weight over the distinct transaction types used.

    Each type counts once however many rows it has; a missing weight counts
    as 0. The mean is a sum of hundredths divided once, so ties compare equal.
    """
    at_eligible = summary.join(eligible_merchants(summary, min_merchant_tx).select("merchant_id"),
                               "merchant_id", "left_semi")
    per_type = at_eligible.groupBy("customer_id", "customer_name", "merchant_id",
                                   "transaction_type").agg(F.sum("rows").alias("rows"))
    weighted = per_type.join(weights, ["customer_id", "transaction_type"], "left")
    return weighted.groupBy("customer_id", "customer_name", "merchant_id").agg(
        F.sum("rows").alias("total_transactions"),
        (F.sum(weight_cents()).cast("double") / (F.count(F.lit(1)) * 100).cast("double"))
        .alias("avg_weightage"),
    )


def merchant_percentiles(profile: DataFrame, hi: float = HI, lo: float = LO) -> DataFrame:
    """Per merchant, the interpolated ``hi`` percentile of counts and ``lo`` percentile of mean weights."""
    counts = interpolated_percentiles(profile, ["merchant_id"], "total_transactions", {"tx_90th": hi})
    weights = interpolated_percentiles(profile, ["merchant_id"], "avg_weightage", {"weight_10th": lo})
    return counts.join(weights, "merchant_id")


def upgrade_evidence(profile: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Profiles at or above the count cutoff and at or below the weight cutoff of their merchant.

    The cutoffs, one row per merchant, go to every task, so the profiles stay where they are.
    """
    return (profile.join(F.broadcast(cutoffs), "merchant_id")
            .where((F.col("total_transactions") >= F.col("tx_90th"))
                   & (F.col("avg_weightage") <= F.col("weight_10th")))
            .select("customer_id", "customer_name", "merchant_id", "total_transactions",
                    "avg_weightage", "tx_90th", "weight_10th"))


def _finding(df: DataFrame, rule: tuple[str, str]) -> DataFrame:
    return df.select(F.lit(rule[0]).alias("pattern_id"), F.lit(rule[1]).alias("action_type"),
                     "customer_name", "merchant_id")


def suppress_reported(hits: DataFrame, log: DataFrame | None, pattern_id: str,
                      by_name: bool = True) -> DataFrame:
    """Drop hits already in the finding log for the same rule.

    Matching is on exact text; a null name in the log matches nothing.
    DEI-NEEDED findings are per merchant, so they match on the merchant alone.
    """
    if log is None:
        return hits
    keys = ["customer_name", "merchant_id"] if by_name else ["merchant_id"]
    reported = log.where(F.col("pattern_id") == pattern_id).select(*keys)
    return hits.join(reported, keys, "left_anti")


def detect_upgrade(summary: DataFrame, weights: DataFrame, log: DataFrame | None = None,
                   min_merchant_tx: int = MIN_MERCHANT_TX, hi: float = HI,
                   lo: float = LO) -> DataFrame:
    """Rule 1 (UPGRADE): distinct (name, merchant) of the upgrade evidence, not yet reported."""
    shared_dir(summary.sparkSession)
    # The cutoffs and the evidence read the profile, so it is computed once.
    profile = customer_profile(summary, weights, min_merchant_tx).checkpoint()
    evidence = upgrade_evidence(profile, merchant_percentiles(profile, hi, lo))
    hits = evidence.select("customer_name", "merchant_id").distinct()
    return _finding(suppress_reported(hits, log, schemas.UPGRADE[0]), schemas.UPGRADE)


def many_small_purchases(min_tx: int = MIN_TX, max_avg=MAX_AVG) -> Column:
    """The CHILD condition over a group's rows, amount_count and amount_sum.

    The mean test is ``sum < max_avg * count`` in exact decimals, so a true
    mean of 22.9999997 is below 23.
    """
    return ((F.col("rows") >= min_tx) & (F.col("amount_count") > 0)
            & (F.col("amount_sum") < F.lit(Decimal(str(max_avg))) * F.col("amount_count")))


def child_groups(summary: DataFrame, min_tx: int = MIN_TX, max_avg=MAX_AVG) -> DataFrame:
    """(name, merchant) groups meeting the CHILD condition, with their measures."""
    return (summary.groupBy("customer_name", "merchant_id").agg(
        F.sum("rows").alias("rows"), F.sum("amount_count").alias("amount_count"),
        F.sum("amount_sum").alias("amount_sum"))
        .where(many_small_purchases(min_tx, max_avg)))


def detect_child(summary: DataFrame, log: DataFrame | None = None, min_tx: int = MIN_TX,
                 max_avg=MAX_AVG) -> DataFrame:
    """Rule 2 (CHILD): (name, merchant) groups with many small purchases, not yet reported."""
    hits = child_groups(summary, min_tx, max_avg).select("customer_name", "merchant_id")
    return _finding(suppress_reported(hits, log, schemas.CHILD[0]), schemas.CHILD)


def gender_counts(summary: DataFrame) -> DataFrame:
    """Per merchant: distinct (customer_id, gender spelling) pairs that read FEMALE and MALE.

    The spelling is kept when counting distinct pairs, so one customer spelled
    'Male' and 'MALE' counts twice. Pairs are made distinct before grouping by
    merchant, so a large merchant is combined map-side, not in one task.
    """
    pairs = summary.select("merchant_id", "customer_id", "gender").distinct()
    g = F.upper("gender")
    return pairs.groupBy("merchant_id").agg(
        F.count_if(g == "FEMALE").alias("female_count"),
        F.count_if(g == "MALE").alias("male_count"))


def dei_merchants(summary: DataFrame, min_female: int = MIN_FEMALE) -> DataFrame:
    """Merchants meeting the DEI-NEEDED condition, with both counts."""
    return gender_counts(summary).where(
        (F.col("female_count") > min_female) & (F.col("male_count") > F.col("female_count")))


def detect_dei(summary: DataFrame, log: DataFrame | None = None,
               min_female: int = MIN_FEMALE) -> DataFrame:
    """Rule 3 (DEI-NEEDED): merchants skewing male, not yet reported; the name is ''."""
    hits = dei_merchants(summary, min_female).select(F.lit("").alias("customer_name"), "merchant_id")
    return _finding(suppress_reported(hits, log, schemas.DEI_NEEDED[0], by_name=False),
                    schemas.DEI_NEEDED)


def detect_all(summary: DataFrame, weights: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """New findings of all three rules at their default thresholds."""
    return (detect_upgrade(summary, weights, log)
            .unionByName(detect_child(summary, log))
            .unionByName(detect_dei(summary, log)))


def merchant_eligibility(first_lines: DataFrame, min_merchant_tx: int = MIN_MERCHANT_TX) -> DataFrame:
    """The chunk after which each merchant first has more than ``min_merchant_tx`` stored rows.

    ``first_lines`` holds one raw line per stored transaction (its first
    arrival) with merchant_id, chunk_id and landed_at. Rows are counted per
    (merchant, chunk) and summed in chunk order within each merchant, so a
    window sorts at most one row per chunk, never a merchant's rows.
    """
    per_chunk = (first_lines.select(F.coalesce("merchant_id", F.lit("")).alias("merchant_id"),
                                    "chunk_id", "landed_at")
                 .groupBy("merchant_id", "landed_at", "chunk_id").agg(F.count(F.lit(1)).alias("n")))
    running = Window.partitionBy("merchant_id").orderBy("landed_at", "chunk_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_chunk.withColumn("total_transactions", F.sum("n").over(running))
    first = Window.partitionBy("merchant_id").orderBy("landed_at", "chunk_id")
    return (totals.where(F.col("total_transactions") > min_merchant_tx)
            .withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
            .select("merchant_id", "chunk_id", "landed_at", "total_transactions"))

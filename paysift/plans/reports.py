"""Reports over the stored transactions of a folder of feed tables.

Each function takes (spark, data_dir) and returns a lazy DataFrame; the
``*_SQL`` constants state the same reports in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import reports as P
from paysift.operators.ingest import weight_changes as weight_audit
from paysift.operators import rules as R
from paysift.plans import inputs
from paysift.plans.inputs import STORED_SQL, WEIGHTS_SQL
from paysift.plans.rules import RULE_CTES
from paysift.sources import tables


def merchant_summary(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The largest merchants by transaction count."""
    return P.merchant_summary(inputs.stored(spark, data_dir), k)


def customer_summary(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most active customers by transaction count."""
    return P.customer_summary(inputs.stored(spark, data_dir), k)


def customer_weightage(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Customer-merchant pairs with the lowest mean weight per transaction."""
    return P.customer_weightage(inputs.stored(spark, data_dir), inputs.weights(spark, data_dir), k)


def low_ticket_customers(spark: SparkSession, data_dir: str, min_tx: int = R.MIN_TX,
                         max_avg=R.MAX_AVG) -> DataFrame:
    """CHILD groups with their amount statistics, before suppression."""
    return P.low_ticket_customers(inputs.stored(spark, data_dir), min_tx, max_avg)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per amount band."""
    return P.amount_histogram(inputs.stored(spark, data_dir))


def gender_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant gender spellings of transactions and distinct customers."""
    return P.gender_by_merchant(inputs.stored(spark, data_dir))


def gender_gap(spark: SparkSession, data_dir: str, min_female: int = R.MIN_FEMALE) -> DataFrame:
    """DEI-NEEDED merchants with gap and ratio, before suppression."""
    return P.gender_gap(inputs.summary(spark, data_dir), min_female)


def customer_percent_rank(spark: SparkSession, data_dir: str,
                          min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Customer counts and percent ranks at eligible merchants."""
    return P.customer_percent_rank(inputs.summary(spark, data_dir), min_merchant_tx)


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions per upper-cased gender spelling."""
    return P.gender_share(inputs.stored(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str, sigmas: float = 3, k: int = 20) -> DataFrame:
    """The largest amounts beyond mean + sigmas sample deviations."""
    columns = ["transaction_id", "customer_name", "merchant_id", "transaction_amount", "transaction_type"]
    return P.amount_outliers(inputs.stored_once(spark, data_dir, columns), sigmas, k)


def missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of stored transactions lacking customer, merchant, amount or date."""
    return P.missing_data(inputs.stored(spark, data_dir))


def overall_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions with distinct customers and merchants."""
    return P.overall_counts(inputs.stored(spark, data_dir))


def weightless_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-type pairs in use with no current weight."""
    return P.weightless_keys(inputs.stored(spark, data_dir), inputs.weights(spark, data_dir))


def merchant_report(spark: SparkSession, data_dir: str,
                    min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """One row per merchant with volume, gender mix, eligibility and findings."""
    return P.merchant_report(inputs.stored(spark, data_dir), inputs.log(spark, data_dir),
                             min_merchant_tx)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer id with names, activity, spend, weights and dates."""
    return P.customer_report(inputs.stored(spark, data_dir), inputs.weights(spark, data_dir))


def weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the weight loads per customer and transaction type."""
    return weight_audit(tables.importance_feed(spark, data_dir))


MEAN = "CAST(sum(transaction_amount) * 100 AS DOUBLE) / CAST(count(transaction_amount) * 100 AS DOUBLE)"

MERCHANT_SUMMARY_SQL = STORED_SQL + f"""
SELECT merchant_id, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS total_amount,
       {MEAN} AS avg_amount
FROM stored GROUP BY merchant_id
ORDER BY total_transactions DESC, merchant_id LIMIT 20"""

CUSTOMER_SUMMARY_SQL = STORED_SQL + f"""
SELECT customer_name, customer_id, count(*) AS total_transactions,
       count(DISTINCT merchant_id) AS merchants_used,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS total_spent,
       {MEAN} AS avg_transaction
FROM stored GROUP BY customer_name, customer_id
ORDER BY total_transactions DESC, customer_name, customer_id LIMIT 20"""

CUSTOMER_WEIGHTAGE_SQL = STORED_SQL + ",\n" + WEIGHTS_SQL + """
SELECT t.customer_id, t.customer_name, t.merchant_id, count(*) AS total_tx,
       CAST(sum(CAST(coalesce(w.weightage, 0) * 100 AS BIGINT)) AS DOUBLE)
         / CAST(count(*) * 100 AS DOUBLE) AS avg_weightage
FROM stored t LEFT JOIN weights w
  ON t.customer_id = w.customer_id AND t.transaction_type = w.transaction_type
GROUP BY t.customer_id, t.customer_name, t.merchant_id
ORDER BY avg_weightage, t.customer_id, t.customer_name, t.merchant_id LIMIT 20"""

LOW_TICKET_CUSTOMERS_SQL = STORED_SQL + f"""
SELECT customer_name, merchant_id, count(*) AS transaction_count, {MEAN} AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
FROM stored GROUP BY customer_name, merchant_id
HAVING count(*) >= 80 AND count(transaction_amount) > 0
   AND sum(transaction_amount) < 23 * count(transaction_amount)"""

AMOUNT_HISTOGRAM_SQL = STORED_SQL + """
SELECT CASE WHEN transaction_amount < 10 THEN '0-10'
            WHEN transaction_amount < 23 THEN '10-23'
            WHEN transaction_amount < 50 THEN '23-50'
            WHEN transaction_amount < 100 THEN '50-100'
            ELSE '100+' END AS amount_range,
       count(*) AS count
FROM stored GROUP BY 1"""

GENDER_BY_MERCHANT_SQL = STORED_SQL + """
SELECT merchant_id,
       count(*) FILTER (WHERE upper(gender) = 'MALE') AS male_count,
       count(*) FILTER (WHERE upper(gender) = 'FEMALE') AS female_count,
       count(*) FILTER (WHERE upper(gender) NOT IN ('MALE', 'FEMALE')) AS other_count,
       count(DISTINCT customer_id) AS total_unique_customers
FROM stored GROUP BY merchant_id"""

GENDER_GAP_SQL = RULE_CTES + """
SELECT merchant_id, female_count, male_count, male_count - female_count AS gender_gap,
       CAST(CAST((20000 * female_count + male_count) // (2 * male_count) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS female_ratio_pct
FROM gender_counts WHERE female_count > 100 AND male_count > female_count"""

CUSTOMER_PERCENT_RANK_SQL = RULE_CTES + """
SELECT merchant_id, customer_name, tx_count,
       CASE WHEN n > 1 THEN CAST(r - 1 AS DOUBLE) / CAST(n - 1 AS DOUBLE) ELSE 0.0 END AS percentile
FROM (SELECT merchant_id, customer_name, tx_count,
             rank() OVER (PARTITION BY merchant_id ORDER BY tx_count) AS r,
             count(*) OVER (PARTITION BY merchant_id) AS n
      FROM (SELECT merchant_id, customer_id, customer_name, count(*) AS tx_count
            FROM stored WHERE merchant_id IN (SELECT merchant_id FROM eligible)
            GROUP BY ALL))"""

GENDER_SHARE_SQL = STORED_SQL + """
SELECT upper(gender) AS gender_normalized, count(*) AS count,
       CAST(CAST((20000 * count(*) + (SELECT count(*) FROM stored))
                 // (2 * (SELECT count(*) FROM stored)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(5,2)) AS percentage
FROM stored GROUP BY 1"""

AMOUNT_OUTLIERS_SQL = STORED_SQL + """
SELECT transaction_id, customer_name, merchant_id, transaction_amount, transaction_type
FROM stored
WHERE CAST(transaction_amount AS DOUBLE) >
      (SELECT avg(CAST(transaction_amount AS DOUBLE)) + 3 * stddev_samp(CAST(transaction_amount AS DOUBLE))
       FROM stored)
ORDER BY transaction_amount DESC, transaction_id LIMIT 20"""

MISSING_DATA_SQL = STORED_SQL + """
SELECT count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS missing_customer,
       count(*) FILTER (WHERE merchant_id IS NULL OR merchant_id = '') AS missing_merchant,
       count(*) FILTER (WHERE transaction_amount IS NULL OR transaction_amount = 0) AS missing_amount,
       count(*) FILTER (WHERE transaction_date IS NULL) AS missing_date,
       count(*) AS total_transactions
FROM stored"""

OVERALL_COUNTS_SQL = STORED_SQL + """
SELECT count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT merchant_id) AS unique_merchants
FROM stored"""

WEIGHTLESS_KEYS_SQL = STORED_SQL + ",\n" + WEIGHTS_SQL + """
SELECT customer_id, transaction_type, count(*) AS transactions
FROM stored t
WHERE NOT EXISTS (SELECT 1 FROM weights w WHERE w.customer_id = t.customer_id
                  AND w.transaction_type = t.transaction_type)
GROUP BY customer_id, transaction_type"""

MERCHANT_REPORT_SQL = STORED_SQL + f"""
SELECT merchant_id, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS total_amount,
       {MEAN} AS avg_amount,
       count(*) FILTER (WHERE upper(gender) = 'MALE') AS male_count,
       count(*) FILTER (WHERE upper(gender) = 'FEMALE') AS female_count,
       count(*) > 50000 AS eligible,
       coalesce((SELECT count(*) FROM finding_log d WHERE d.merchant_id = s.merchant_id), 0)
         AS findings,
       coalesce((SELECT count(*) FROM finding_log d WHERE d.merchant_id = s.merchant_id
                 AND NOT d.uploaded_to_s3), 0) AS pending
FROM stored s GROUP BY merchant_id"""

CUSTOMER_REPORT_SQL = STORED_SQL + ",\n" + WEIGHTS_SQL + f"""
SELECT customer_id, count(DISTINCT customer_name) AS name_variants, count(*) AS total_transactions,
       count(DISTINCT merchant_id) AS merchants_used,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS total_spent,
       {MEAN} AS avg_amount,
       coalesce((SELECT count(*) FROM weights w WHERE w.customer_id = s.customer_id), 0)
         AS weighted_types,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM stored s GROUP BY customer_id"""

WEIGHT_CHANGES_SQL = "WITH " + WEIGHTS_SQL + """,
ordered AS (
  SELECT *, lag(weightage) OVER (PARTITION BY customer_id, transaction_type
                                 ORDER BY load_no, line_no) AS previous
  FROM weight_lines WHERE weightage IS NOT NULL
)
SELECT o.customer_id, o.transaction_type, count(*) AS valid_lines,
       count(DISTINCT load_no) AS loads,
       count(*) FILTER (WHERE previous IS NOT NULL AND o.weightage <> previous) AS changes,
       max(CASE WHEN previous IS NULL THEN o.weightage END) AS first_weight,
       max(w.weightage) AS current_weight,
       CAST(max(w.weightage) - max(CASE WHEN previous IS NULL THEN o.weightage END) AS DECIMAL(6,2))
         AS net_change
FROM ordered o JOIN weights w
  ON o.customer_id = w.customer_id AND o.transaction_type = w.transaction_type
GROUP BY o.customer_id, o.transaction_type"""

"""Detection rules and their intermediate results over a folder of feed tables.

Each function takes (spark, data_dir) and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in SQL over the raw tables and
serve as reference queries in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import rules as R
from paysift.operators.ingest import ARRIVAL, first_arrivals
from paysift.plans import inputs
from paysift.sources import store, tables
from paysift.plans.inputs import STORED_SQL, SUMMARY_SQL, WEIGHTS_SQL


def customer_merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive summary of the stored transactions that all three rules read."""
    return inputs.summary(spark, data_dir)


def eligible_merchants(spark: SparkSession, data_dir: str,
                       min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Merchants with more than ``min_merchant_tx`` stored transactions."""
    return R.eligible_merchants(inputs.summary(spark, data_dir), min_merchant_tx)


def eligible_transactions(spark: SparkSession, data_dir: str,
                          min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Stored transactions at merchants that pass the UPGRADE size test."""
    tx = inputs.stored_once(spark, data_dir)
    sizes = tx.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("rows"))
    return R.eligible_transactions(tx, sizes, min_merchant_tx)


def join_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored transaction with its current weight, 0.00 when none."""
    columns = ["transaction_id", "customer_id", "merchant_id", "transaction_type"]
    return R.join_importance(inputs.stored_once(spark, data_dir, columns), inputs.weights(spark, data_dir, True))


def customer_profile(spark: SparkSession, data_dir: str,
                     min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Per customer and eligible merchant: count and mean weight over the types used."""
    return R.customer_profile(inputs.summary(spark, data_dir, True),
                              inputs.weights(spark, data_dir, True), min_merchant_tx)


def _kept_profile(spark: SparkSession, data_dir: str, min_merchant_tx: int) -> DataFrame:
    """The customer profile, computed once for the plans that read it several times."""
    return store.keep(customer_profile(spark, data_dir, min_merchant_tx), "profile")


def merchant_percentiles(spark: SparkSession, data_dir: str,
                         min_merchant_tx: int = R.MIN_MERCHANT_TX, hi: float = R.HI,
                         lo: float = R.LO) -> DataFrame:
    """Per eligible merchant: interpolated cutoffs of counts and mean weights."""
    return R.merchant_percentiles(_kept_profile(spark, data_dir, min_merchant_tx), hi, lo)


def upgrade_evidence(spark: SparkSession, data_dir: str,
                     min_merchant_tx: int = R.MIN_MERCHANT_TX, hi: float = R.HI,
                     lo: float = R.LO) -> DataFrame:
    """Profiles passing the UPGRADE screen, with their cutoffs, before suppression."""
    profile = _kept_profile(spark, data_dir, min_merchant_tx)
    return R.upgrade_evidence(profile, R.merchant_percentiles(profile, hi, lo))


def detect_upgrade(spark: SparkSession, data_dir: str,
                   min_merchant_tx: int = R.MIN_MERCHANT_TX, hi: float = R.HI,
                   lo: float = R.LO) -> DataFrame:
    """Rule 1 (UPGRADE) findings not yet in the finding log."""
    return R.detect_upgrade(inputs.summary(spark, data_dir, True),
                            inputs.weights(spark, data_dir, True),
                            inputs.log(spark, data_dir), min_merchant_tx, hi, lo)


def detect_child(spark: SparkSession, data_dir: str, min_tx: int = R.MIN_TX,
                 max_avg=R.MAX_AVG) -> DataFrame:
    """Rule 2 (CHILD) findings not yet in the finding log."""
    return R.detect_child(inputs.summary(spark, data_dir), inputs.log(spark, data_dir),
                          min_tx, max_avg)


def detect_dei(spark: SparkSession, data_dir: str, min_female: int = R.MIN_FEMALE) -> DataFrame:
    """Rule 3 (DEI-NEEDED) findings not yet in the finding log."""
    return R.detect_dei(inputs.summary(spark, data_dir), inputs.log(spark, data_dir), min_female)


def detect_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """New findings of all three rules."""
    return R.detect_all(inputs.summary(spark, data_dir, True), inputs.weights(spark, data_dir, True),
                        inputs.log(spark, data_dir))


def merchant_eligibility(spark: SparkSession, data_dir: str,
                         min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """The chunk after which each merchant first passes the UPGRADE size test."""
    feed = tables.payment_feed(spark, data_dir, ["transaction_id", "merchant_id", *ARRIVAL])
    return R.merchant_eligibility(first_arrivals(feed), min_merchant_tx)


def _percentile_sql(name: str, source: str, value: str, p: float) -> str:
    """A CTE ``name`` with the interpolated percentile of ``value`` per merchant of ``source``."""
    return f"""
{name} AS (
  SELECT merchant_id,
         CASE WHEN max(CASE WHEN r = f + 1 THEN v END) IS NULL THEN max(CASE WHEN r = f THEN v END)
              ELSE max(CASE WHEN r = f THEN v END) + CAST(pos - f AS DOUBLE)
                   * (max(CASE WHEN r = f + 1 THEN v END) - max(CASE WHEN r = f THEN v END))
         END AS {name}
  FROM (SELECT merchant_id, CAST({value} AS DOUBLE) AS v,
               row_number() OVER (PARTITION BY merchant_id ORDER BY {value}) - 1 AS r,
               {p} * (count(*) OVER (PARTITION BY merchant_id) - 1) AS pos,
               floor({p} * (count(*) OVER (PARTITION BY merchant_id) - 1)) AS f
        FROM {source})
  GROUP BY merchant_id, pos, f
)"""


PROFILE_CTES = f""",
{WEIGHTS_SQL},
{SUMMARY_SQL},
eligible AS (
  SELECT merchant_id, CAST(sum(rows) AS BIGINT) AS total_transactions
  FROM summary GROUP BY merchant_id HAVING sum(rows) > 50000
),
per_type AS (
  SELECT customer_id, customer_name, merchant_id, transaction_type, sum(rows) AS rows
  FROM summary WHERE merchant_id IN (SELECT merchant_id FROM eligible) GROUP BY ALL
),
profile AS (
  SELECT p.customer_id, p.customer_name, p.merchant_id,
         CAST(sum(p.rows) AS BIGINT) AS total_transactions,
         CAST(sum(coalesce(CAST(w.weightage * 100 AS BIGINT), 0)) AS DOUBLE)
           / CAST(count(*) * 100 AS DOUBLE) AS avg_weightage
  FROM per_type p LEFT JOIN weights w
    ON p.customer_id = w.customer_id AND p.transaction_type = w.transaction_type
  GROUP BY p.customer_id, p.customer_name, p.merchant_id
),
{_percentile_sql("tx_90th", "profile", "total_transactions", 0.9)},
{_percentile_sql("weight_10th", "profile", "avg_weightage", 0.1)},
cutoffs AS (
  SELECT a.merchant_id, a.tx_90th, b.weight_10th FROM tx_90th a JOIN weight_10th b USING (merchant_id)
),
evidence AS (
  SELECT p.customer_id, p.customer_name, p.merchant_id, p.total_transactions, p.avg_weightage,
         c.tx_90th, c.weight_10th
  FROM profile p JOIN cutoffs c USING (merchant_id)
  WHERE p.total_transactions >= c.tx_90th AND p.avg_weightage <= c.weight_10th
),
upgrade AS (
  SELECT DISTINCT 'PatId1' AS pattern_id, 'UPGRADE' AS action_type, customer_name, merchant_id
  FROM evidence e
  WHERE NOT EXISTS (SELECT 1 FROM finding_log d WHERE d.pattern_id = 'PatId1'
                    AND d.customer_name = e.customer_name AND d.merchant_id = e.merchant_id)
),
child AS (
  SELECT 'PatId2' AS pattern_id, 'CHILD' AS action_type, customer_name, merchant_id
  FROM summary GROUP BY customer_name, merchant_id
  HAVING sum(rows) >= 80 AND sum(amount_count) > 0 AND sum(amount_sum) < 23 * sum(amount_count)
     AND NOT EXISTS (SELECT 1 FROM finding_log d WHERE d.pattern_id = 'PatId2'
                     AND d.customer_name = summary.customer_name
                     AND d.merchant_id = summary.merchant_id)
),
gender_counts AS (
  SELECT merchant_id,
         CAST(count(*) FILTER (WHERE upper(gender) = 'FEMALE') AS BIGINT) AS female_count,
         CAST(count(*) FILTER (WHERE upper(gender) = 'MALE') AS BIGINT) AS male_count
  FROM (SELECT DISTINCT merchant_id, customer_id, gender FROM stored) GROUP BY merchant_id
),
dei AS (
  SELECT 'PatId3' AS pattern_id, 'DEI-NEEDED' AS action_type, '' AS customer_name, merchant_id
  FROM gender_counts g
  WHERE female_count > 100 AND male_count > female_count
    AND NOT EXISTS (SELECT 1 FROM finding_log d WHERE d.pattern_id = 'PatId3'
                    AND d.merchant_id = g.merchant_id)
)"""

RULE_CTES = STORED_SQL + PROFILE_CTES

CUSTOMER_MERCHANT_SUMMARY_SQL = STORED_SQL + "," + SUMMARY_SQL + "\nSELECT * FROM summary"
ELIGIBLE_MERCHANTS_SQL = RULE_CTES + "\nSELECT * FROM eligible"
ELIGIBLE_TRANSACTIONS_SQL = RULE_CTES + \
    "\nSELECT * FROM stored WHERE merchant_id IN (SELECT merchant_id FROM eligible)"
JOIN_IMPORTANCE_SQL = STORED_SQL + ",\n" + WEIGHTS_SQL + """
SELECT t.transaction_id, t.customer_id, t.merchant_id, t.transaction_type,
       CAST(coalesce(w.weightage, 0) AS DECIMAL(5,2)) AS weightage
FROM stored t LEFT JOIN weights w
  ON t.customer_id = w.customer_id AND t.transaction_type = w.transaction_type"""
CUSTOMER_PROFILE_SQL = RULE_CTES + "\nSELECT * FROM profile"
MERCHANT_PERCENTILES_SQL = RULE_CTES + "\nSELECT * FROM cutoffs"
UPGRADE_EVIDENCE_SQL = RULE_CTES + "\nSELECT * FROM evidence"
DETECT_UPGRADE_SQL = RULE_CTES + "\nSELECT * FROM upgrade"
DETECT_CHILD_SQL = RULE_CTES + "\nSELECT * FROM child"
DETECT_DEI_SQL = RULE_CTES + "\nSELECT * FROM dei"
DETECT_ALL_SQL = RULE_CTES + \
    "\nSELECT * FROM upgrade UNION ALL SELECT * FROM child UNION ALL SELECT * FROM dei"

MERCHANT_ELIGIBILITY_SQL = """
WITH first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY landed_at, chunk_id, line_no) AS rn
    FROM payment_feed) WHERE rn = 1
),
per_chunk AS (
  SELECT coalesce(merchant_id, '') AS merchant_id, landed_at, chunk_id, count(*) AS n
  FROM first_lines GROUP BY ALL
),
totals AS (
  SELECT *, sum(n) OVER (PARTITION BY merchant_id ORDER BY landed_at, chunk_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_transactions
  FROM per_chunk
)
SELECT merchant_id, chunk_id, landed_at, CAST(total_transactions AS BIGINT) AS total_transactions
FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at, chunk_id) AS r
      FROM totals WHERE total_transactions > 50000) WHERE r = 1"""

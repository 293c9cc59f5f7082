"""Queries for the people who act on findings: whom to contact, whether it helped, and what inputs decide.

Most stand beside a reference SQL statement that the tests compare them with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.stats import interpolated_percentiles
from paysift.functions.text import standard_text
from paysift.operators import rules as R
from paysift.operators.ingest import valid_weight_lines, weight_snapshot
from paysift.plans import inputs, jobs
from paysift.plans.inputs import STORED_SQL
from paysift.plans.rules import RULE_CTES
from paysift.session import new_run_dir
from paysift.sources import store, tables

GROUP = ["customer_name", "merchant_id"]
UPGRADE, CHILD, DEI = schemas.UPGRADE[0], schemas.CHILD[0], schemas.DEI_NEEDED[0]


def action_effect(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Activity of each finding's customer or merchant in the ``days`` before and after it.

    A transaction enters and leaves the sums of a customer or merchant at fixed times:
    those of the days after a finding are entered ``days`` before the transaction and left at
    it, those of the days before are entered at it and left ``days`` later. A running total of
    these changes, read at each finding's time, gives its figures, so the work grows with
    transactions plus findings, not with their product.
    """
    log = tables.finding_log(spark, data_dir).select(
        "id", "pattern_id", "merchant_id", "created_at",
        F.when(F.col("pattern_id").eqNullSafe(DEI), "").otherwise(F.col("customer_name")).alias("customer_name"),
        F.col("pattern_id").eqNullSafe(DEI).alias("of_merchant"))
    group = ["of_merchant", *GROUP]
    tx = inputs.stored_once(spark, data_dir, ["merchant_id", "customer_name", "customer_id", "gender", "transaction_amount",
                                              "transaction_date"]).where("transaction_date is not null")
    of_merchant = tx.withColumn("customer_name", F.lit("")).join(log.where("of_merchant"), "merchant_id", "left_semi")
    rows = (tx.join(log.where("not of_merchant"), GROUP, "left_semi").withColumn("of_merchant", F.lit(False))
            .unionByName(of_merchant.withColumn("of_merchant", F.lit(True)))
            .select(*group, "customer_id", F.col("transaction_date").alias("at"), F.col("transaction_amount").alias("amount"),
                    F.coalesce(F.upper("gender") == "FEMALE", F.lit(False)).alias("female")))
    measures = ["transactions", "amounts", "amount", "female"]
    changes = _window_changes(rows, group, F.make_dt_interval(F.lit(days)))
    columns = [f"{m}_{period}" for m in measures for period in ("before", "after")]

    # Running totals within a day, then over the days before it, so that no task gets all of a large merchant.
    asked = log.where("created_at is not null").select(*group, F.col("created_at").alias("at")).distinct()
    timeline = (changes.withColumn("asked", F.lit(False))
                .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
                .withColumn("day", F.to_date("at")))
    in_day = Window.partitionBy(*group, "day").orderBy("at", F.col("asked").desc())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = inputs.materialized(timeline.select(
        *group, "day", "at", "asked", F.lead("at").over(in_day).isNull().alias("last"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in columns]).where("asked or last"))
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_start = totals.where("last").select(
        *group, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in columns])
    effect = totals.where("asked").join(day_start, [*group, "day"]).select(
        *group, F.col("at").alias("created_at"), *[(F.col(c) + F.col(f"{c}_earlier")).alias(c) for c in columns])

    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    amount = lambda period: F.when(F.col(f"amounts_{period}") > 0, F.col(f"amount_{period}")).cast(schemas.SUM_TYPE).alias(f"amount_{period}")
    return log.join(effect, [*group, "created_at"], "left").select(
        "id", "pattern_id", count("transactions_before"), count("transactions_after"), amount("before"), amount("after"),
        count("female_before"), count("female_after"))


def _window_changes(rows: DataFrame, group: list[str], span: Column) -> DataFrame:
    """Changes of the sums over the ``span`` before and after a time, which hold for all later times.

    A woman counts once: where her transactions are at most ``span`` apart, she stays from
    one to the next.
    """
    visits = Window.partitionBy(*group, "customer_id").orderBy("at")
    women = (rows.where("female").withColumn("comes", ~F.coalesce(F.lag("at").over(visits) >= F.col("at") - span, F.lit(False)))
             .withColumn("goes", ~F.coalesce(F.lead("at").over(visits) <= F.col("at") + span, F.lit(False))))
    each = women.unionByName(rows.where("not female"), allowMissingColumns=True)
    comes, goes = (F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in ("comes", "goes"))
    has_amount, amount = F.col("amount").isNotNull().cast("int"), F.coalesce("amount", F.lit(0).cast(schemas.AMOUNT_TYPE))

    def change(at: Column, before: int, after: int) -> Column:
        def signed(name: str, value: Column, leaving: Column | None = None) -> list[Column]:
            return [((value if sign >= 0 or leaving is None else leaving) * F.lit(sign)).alias(f"{name}_{period}")
                    for period, sign in (("before", before), ("after", after))]
        return F.struct(at.alias("at"), *signed("transactions", F.lit(1)), *signed("amounts", has_amount),
                        *signed("amount", amount), *signed("female", comes, goes))
    at = F.col("at")
    return each.select(*group, F.explode(F.array(
        change(at - span, 0, 1), change(at, 1, -1), change(at + span, -1, 0))).alias("change")).select(*group, "change.*")


def finding_accounts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Detect, then write the customer accounts behind each named finding as a work list.

    Several customers may share a reported name; fires_alone says whether an account by
    itself meets the rule on the current data. The list is a new version under
    ``work_dir``/accounts, and a second run appends no finding.
    """
    work = work_dir or new_run_dir(spark, "accounts")
    summary, weights = inputs.summary(spark, data_dir, True), inputs.weights(spark, data_dir, True)
    jobs.batch_detect_run(spark, data_dir, work_dir=work, summary=summary)
    findings = (inputs.log(spark, data_dir, work).where(F.col("pattern_id").isin(UPGRADE, CHILD))
                .select("pattern_id", *GROUP).distinct())
    accounts = summary.groupBy("customer_id", *GROUP).agg(
        *[F.sum(c).alias(c) for c in ("rows", "amount_count", "amount_sum")])
    profile = inputs.materialized(R.customer_profile(summary, weights))
    screened = R.upgrade_evidence(profile, R.merchant_percentiles(profile)).select(
        "customer_id", *GROUP, F.lit(True).alias("screened"))
    alone = F.when(F.col("pattern_id") == UPGRADE, F.col("screened").isNotNull()).otherwise(R.many_small_purchases())
    rows = findings.join(accounts, GROUP).join(screened, ["customer_id", *GROUP], "left").select(
        "pattern_id", *GROUP, "customer_id", F.col("rows").alias("transactions"),
        F.when(F.col("amount_count") > 0, F.col("amount_sum")).cast(schemas.SUM_TYPE).alias("total_amount"),
        alone.alias("fires_alone"))
    path = f"{work}/accounts"
    return spark.read.parquet(store.write_part(rows, path, store.next_part(spark, path)))


def weight_load_impact(spark: SparkSession, data_dir: str, hi: float = R.HI, lo: float = R.LO,
                       min_merchant_tx: int = R.MIN_MERCHANT_TX) -> DataFrame:
    """Customers whom each weight file adds to or removes from the UPGRADE screen.

    All loads are screened in one plan: counts don't depend on the weights, and a weight
    holds from its load until the next one that sends its key. The work grows with the
    number of loads times the customers per merchant.
    """
    lines = tables.importance_feed(spark, data_dir)
    # One row per weight file.
    loads = inputs.materialized(lines.select("load_no").distinct().withColumn(
        "turn", F.row_number().over(Window.orderBy("load_no"))))
    turns = loads.select(F.count(F.lit(1)).cast("int")).scalar()
    key = ["customer_id", "transaction_type"]
    until = F.coalesce(F.lead("turn").over(Window.partitionBy(*key).orderBy("turn")) - 1, turns)
    weights = (valid_weight_lines(lines).groupBy(*key, "load_no").agg(F.max_by("weightage", "line_no").alias("weightage"))
               .join(loads, "load_no").withColumn("until", until)
               .select(*key, R.weight_cents().alias("cents"), F.explode(F.sequence("turn", "until")).alias("turn")))

    customer = ["customer_id", *GROUP]
    types = inputs.materialized(inputs.summary(spark, data_dir).groupBy(*customer, "transaction_type").agg(F.sum("rows").alias("rows")))
    counts = types.groupBy(*customer).agg(F.sum("rows").alias("total_transactions"), F.count(F.lit(1)).alias("types"))
    weighed = types.join(weights, key).groupBy(*customer, "turn").agg(F.sum("cents").alias("cents"))
    profile = inputs.materialized(
        counts.withColumn("turn", F.explode(F.sequence(F.lit(1), turns))).join(weighed, [*customer, "turn"], "left")
        .withColumn("avg_weightage", F.coalesce("cents", F.lit(0)).cast("double") / (F.col("types") * 100).cast("double")))
    busy = interpolated_percentiles(counts, ["merchant_id"], "total_transactions", {"tx_90th": hi})
    light = interpolated_percentiles(profile, ["merchant_id", "turn"], "avg_weightage", {"weight_10th": lo})
    screened = (profile.join(busy, "merchant_id").join(light, ["merchant_id", "turn"])
                .where("total_transactions >= tx_90th and avg_weightage <= weight_10th").select("turn", *GROUP).distinct())

    # A pair counts +1 at its load and -1 at the next one, so only changes differ from 0.
    change = (screened.withColumn("sign", F.lit(1))
              .unionByName(screened.select((F.col("turn") + 1).alias("turn"), *GROUP, F.lit(-1).alias("sign")))
              .groupBy("turn", *GROUP).agg(F.sum("sign").alias("sign")).where("sign <> 0 and turn > 1"))
    sizes = types.groupBy("merchant_id").agg((F.sum("rows") > min_merchant_tx).alias("eligible"))
    return change.join(loads, "turn").join(sizes, "merchant_id").select(
        "load_no", *GROUP, (F.col("sign") > 0).alias("added"), "eligible")


def _findings(summary: DataFrame, weights: DataFrame, min_merchant_tx: int, min_tx: int, max_avg, min_female: int) -> DataFrame:
    return (R.detect_upgrade(summary, weights, None, min_merchant_tx)
            .unionByName(R.detect_child(summary, None, min_tx, max_avg))
            .unionByName(R.detect_dei(summary, None, min_female)).select(*schemas.FINDING_KEY))


def standardized_detection(spark: SparkSession, data_dir: str, min_merchant_tx: int = R.MIN_MERCHANT_TX,
                           min_tx: int = R.MIN_TX, max_avg=R.MAX_AVG, min_female: int = R.MIN_FEMALE) -> DataFrame:
    """Findings of the three rules on texts in one spelling, beside those on the texts as they came.

    The rules add up what they read, so it is enough to respell the summary's rows, which
    are far fewer than the transactions.
    """
    params = (min_merchant_tx, min_tx, max_avg, min_female)
    raw, lines = inputs.summary(spark, data_dir, True), tables.importance_feed(spark, data_dir)
    spelled = raw.select(*[standard_text(c).alias(c) for c in schemas.SUMMARY_KEYS], "rows", "amount_count", "amount_sum",
                         F.col("customer_name").alias("old_name"), F.col("merchant_id").alias("old_merchant"))
    gender = F.when(F.col("gender") == "M", "MALE").when(F.col("gender") == "F", "FEMALE").otherwise(F.col("gender"))
    spelled = inputs.materialized(spelled.withColumn("gender", gender))
    weights = weight_snapshot(lines.withColumns({c: standard_text(c) for c in ("customer_id", "transaction_type")}))

    standard = _findings(spelled.drop("old_name", "old_merchant"), inputs.materialized(weights), *params)
    as_sent = _findings(raw, inputs.weights(spark, data_dir, True), *params)
    found = (standard.withColumn("standard", F.lit(True))
             .unionByName(as_sent.select("pattern_id", *[standard_text(c).alias(c) for c in GROUP], F.lit(False).alias("standard")))
             .groupBy(*schemas.FINDING_KEY).agg(F.max("standard").alias("found_standard"),
                                                F.max(~F.col("standard")).alias("found_raw")))

    def sizes(keys: list[str], old: list[str]) -> DataFrame:
        return (spelled.groupBy(*keys, *old).agg(F.sum("rows").alias("rows"))
                .groupBy(*keys).agg(F.sum("rows").alias("transactions"), F.count(F.lit(1)).alias("spellings")))
    of_merchant = F.col("pattern_id") == DEI
    return (found.where(~of_merchant).join(sizes(GROUP, ["old_name", "old_merchant"]), GROUP)
            .unionByName(found.where(of_merchant).join(sizes(["merchant_id"], ["old_merchant"]), "merchant_id"))
            .select(*schemas.FINDING_KEY, "found_standard", "found_raw", "transactions", "spellings"))


def _period_sql(name: str, first: str, last: str) -> str:
    """Transactions, amount and women from ``first`` up to ``last``, as columns over f LEFT JOIN stored s."""
    inside = f"FILTER (s.transaction_date >= {first} AND s.transaction_date < {last}"
    return f"""
       count(s.transaction_id) {inside}) AS transactions_{name}, sum(s.transaction_amount) {inside}) AS amount_{name},
       count(DISTINCT s.customer_id) {inside} AND upper(s.gender) = 'FEMALE') AS female_{name}"""


ACTION_EFFECT_SQL = STORED_SQL + f""",
effect AS (
SELECT id, f.pattern_id, {_period_sql("before", "f.created_at - INTERVAL 30 DAY", "f.created_at")},
       {_period_sql("after", "f.created_at", "f.created_at + INTERVAL 30 DAY")}
FROM finding_log f LEFT JOIN stored s
  ON s.merchant_id = f.merchant_id AND (f.pattern_id = 'PatId3' OR s.customer_name = f.customer_name)
GROUP BY id, f.pattern_id)
SELECT id, pattern_id, transactions_before, transactions_after, amount_before, amount_after, female_before, female_after
FROM effect"""

FINDING_ACCOUNTS_SQL = RULE_CTES + """,
findings AS (
  SELECT pattern_id, customer_name, merchant_id FROM finding_log WHERE pattern_id IN ('PatId1', 'PatId2')
  UNION SELECT pattern_id, customer_name, merchant_id FROM upgrade
  UNION SELECT pattern_id, customer_name, merchant_id FROM child
),
accounts AS (
  SELECT customer_id, customer_name, merchant_id, count(*) AS transactions, sum(transaction_amount) AS total_amount,
         count(*) >= 80 AND coalesce(sum(transaction_amount) < 23 * count(transaction_amount), false) AS small
  FROM stored GROUP BY ALL
)
SELECT pattern_id, customer_name, merchant_id, customer_id, transactions, total_amount,
       CASE pattern_id WHEN 'PatId1' THEN EXISTS (
         SELECT 1 FROM evidence e WHERE e.customer_id = a.customer_id AND e.customer_name = a.customer_name
         AND e.merchant_id = a.merchant_id) ELSE small END AS fires_alone
FROM findings JOIN accounts a USING (customer_name, merchant_id)"""


def screen_after_load_sql(load_no: int) -> str:
    """The UPGRADE screen of all merchants with the weights known after a load."""
    screen = RULE_CTES.replace("FROM importance_feed", f"FROM importance_feed WHERE load_no <= {load_no}").replace("> 50000", "> 0")
    return screen + "\nSELECT DISTINCT customer_name, merchant_id FROM evidence"

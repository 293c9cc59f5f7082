"""Hand-made rows for each threshold, parsing rule and ordering rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions.ordinals import running_total, with_ordinal, with_previous
from paysift.functions.parsing import parse_amount, parse_event_time, parse_weight
from paysift.functions.stats import interpolated_percentiles, rounded_percent
from paysift.operators import findings as D
from paysift.operators import ingest as I
from paysift.operators import reports as P
from paysift.operators import rules as R
from paysift.operators.summary import customer_merchant_summary, merge_summaries
from paysift.plans import rules as plans_rules
from tests.conftest import plan_of

NOW = "2025-01-01 00:00:00"


def tx_rows(spark, rows):
    """Stored transactions from (customer_id, name, gender, merchant, type, amount) tuples."""
    data = [(f"T{i:06d}", c, n, g, m, t, None if a is None else Decimal(str(a)), None, None)
            for i, (c, n, g, m, t, a) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.TRANSACTIONS_SCHEMA)


def weights_df(spark, rows):
    return spark.createDataFrame([(c, t, Decimal(str(w))) for c, t, w in rows],
                                 schemas.WEIGHTS_SCHEMA)


def empty_log(spark):
    return spark.createDataFrame([], schemas.FINDING_LOG_SCHEMA)


@pytest.mark.parametrize("text,want", [
    ("27.19", "27.19"), (" 27.19 ", "27.19"), ("12.345", "12.35"), ("-12.345", "-12.35"),
    ("12", "12.00"), ("8.8", "8.80"), ("5.", "5.00"), (".5", "0.50"), ("-0.004", "0.00"),
    ("1,234.50", None), ("$12.00", None), ("n/a", None), ("NaN", None), ("12..50", None),
    ("", None), (None, None), ("-", None), (".", None), ("1e5", None),
    ("9999999999999.99", "9999999999999.99"), ("9999999999999.995", None),
])
def test_parse_amount(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_amount("s")).first()[0]
    assert (None if got is None else str(got)) == want


@pytest.mark.parametrize("text,want", [
    ("2.8", "2.80"), ("7 ", "7.00"), ("-0.50", "-0.50"), ("999.99", "999.99"),
    ("999.995", None), ("1234.5", None), ("high", None), ("", None),
])
def test_parse_weight(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_weight("s")).first()[0]
    assert (None if got is None else str(got)) == want


@pytest.mark.parametrize("text,want", [
    ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05 10:11:12.5", dt.datetime(2024, 3, 5, 10, 11, 12, 500000)),
    ("2024-03-05 10:11:12.123456", dt.datetime(2024, 3, 5, 10, 11, 12, 123456)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("03/05/2024 10:11", dt.datetime(2024, 3, 5, 10, 11)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2023-02-29 00:00:00", None), ("2024-13-01", None), ("2024-04-31", None),
    ("2024-03-05 24:00:00", None), ("2024-03-05 10:60:00", None),
    ("2024-03-05 10:11:12.1234567", None), ("not a date", None), ("", None), (None, None),
    (" 2024-03-05", None),
])
def test_parse_event_time(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_event_time("s")).first()[0]
    assert got == want


def test_eligible_merchants_is_strict(spark):
    s = spark.createDataFrame(
        [("A", "c", "n", "Male", "POS", 50000, 0, Decimal(0)),
         ("B", "c", "n", "Male", "POS", 50001, 0, Decimal(0))],
        "merchant_id string, customer_id string, customer_name string, gender string, "
        "transaction_type string, rows long, amount_count long, amount_sum decimal(25,2)")
    assert [r[0] for r in R.eligible_merchants(s).collect()] == ["B"]


def test_two_mean_weights(spark):
    rows = [("C1", "Ann", "Female", "M", "POS", 1)] * 9 + [("C1", "Ann", "Female", "M", "ATM", 1)]
    tx = tx_rows(spark, rows)
    w = weights_df(spark, [("C1", "POS", 1), ("C1", "ATM", 3)])
    profile = R.customer_profile(customer_merchant_summary(tx), w, min_merchant_tx=0).first()
    assert profile["avg_weightage"] == 2.0 and profile["total_transactions"] == 10
    per_tx = P.customer_weightage(tx, w).first()
    assert per_tx["avg_weightage"] == pytest.approx(1.2)


def test_percentile_interpolates(spark):
    df = spark.createDataFrame([("M", v) for v in range(1, 11)], "merchant_id string, v long")
    out = interpolated_percentiles(df, ["merchant_id"], "v", {"p90": 0.9, "p10": 0.1}).first()
    assert out["p90"] == 9.1 and out["p10"] == pytest.approx(1.9)
    one = spark.createDataFrame([("M", 7)], "merchant_id string, v long")
    assert interpolated_percentiles(one, ["merchant_id"], "v", {"p": 0.9}).first()["p"] == 7.0


def test_upgrade_with_no_weights_flags_every_top_customer(spark):
    rows = [(f"C{i}", f"N{i}", "Male", "M", "POS", 5) for i in range(4) for _ in range(3)]
    tx = tx_rows(spark, rows)
    found = R.detect_upgrade(customer_merchant_summary(tx), weights_df(spark, []), None,
                             min_merchant_tx=0)
    assert found.count() == 4


def test_child_thresholds(spark):
    rows = ([("a", "A", "Male", "M", "POS", 22.99)] * 79
            + [("b", "B", "Male", "M", "POS", 22.99)] * 80
            + [("c", "C", "Male", "M", "POS", 23.00)] * 80
            + [("d", "D", "Male", "M", "POS", 23.00)] * 299 + [("d", "D", "Male", "M", "POS", 22.99)]
            + [("e1", "E", "Male", "M", "POS", 10)] * 40 + [("e2", "E", "Male", "M", "POS", 10)] * 40
            + [("f", "F", "Male", "M", "POS", None)] * 80)
    found = R.detect_child(customer_merchant_summary(tx_rows(spark, rows)), min_tx=80)
    assert sorted(r["customer_name"] for r in found.collect()) == ["B", "D", "E"]


def test_dei_counts_spellings_and_thresholds(spark):
    def merchant(m, female, male):
        return ([(f"f{i}", "x", "Female", m, "POS", 1) for i in range(female)]
                + [(f"m{i}", "x", "Male", m, "POS", 1) for i in range(male)])
    rows = merchant("A", 100, 200) + merchant("B", 101, 101) + merchant("C", 101, 102)
    # m0 and m1 also appear spelled 'MALE', so each counts twice: 102 male against 101 female.
    rows += merchant("D", 101, 100) + [("m0", "x", "MALE", "D", "POS", 1),
                                       ("m1", "x", "MALE", "D", "POS", 1),
                                       ("z", "x", "M", "D", "POS", 1)]
    found = R.detect_dei(customer_merchant_summary(tx_rows(spark, rows)))
    assert sorted(r["merchant_id"] for r in found.collect()) == ["C", "D"]
    assert all(r["customer_name"] == "" for r in found.collect())


def test_suppression_and_rerun(spark):
    rows = [("c", "A", "Male", "M", "POS", 5)] * 80
    s = customer_merchant_summary(tx_rows(spark, rows))
    found = R.detect_child(s, empty_log(spark))
    assert found.count() == 1
    log = D.stamp_findings(found, empty_log(spark), NOW, NOW, NOW)
    assert R.detect_child(s, log).count() == 0
    null_name = log.withColumn("customer_name", F.lit(None).cast("string"))
    assert R.detect_child(s, null_name).count() == 1


def test_amount_outliers_single_row_is_empty(spark):
    assert P.amount_outliers(tx_rows(spark, [("c", "A", "Male", "M", "POS", 5)])).count() == 0


def test_amount_bands(spark):
    rows = [("c", "A", "Male", "M", "POS", a) for a in (-1, 10, 23, 100, None)]
    got = {r["amount_range"]: r["count"] for r in P.amount_histogram(tx_rows(spark, rows)).collect()}
    assert got == {"0-10": 1, "10-23": 1, "23-50": 1, "100+": 2}


def test_gender_other_count(spark):
    rows = [("c", "A", g, "M", "POS", 1) for g in ("", "M", "male", "FEMALE")]
    got = P.gender_by_merchant(tx_rows(spark, rows)).first()
    assert (got["male_count"], got["female_count"], got["other_count"]) == (1, 1, 2)


def test_rounded_percent_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (1, 3)], "p long, w long")
    got = [r[0] for r in df.select(rounded_percent(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("33.33")]


def feed_rows(spark, rows):
    """Feed lines from (transaction_id, amount, chunk_id, line_no, landed_at) tuples."""
    data = [(t, "C1", "N", "Male", "M", "POS", a, "2024-01-01 00:00:00", None, c, ln,
             dt.datetime.fromisoformat(at)) for t, a, c, ln, at in rows]
    return spark.createDataFrame(data, schemas.FEED_SCHEMA)


def test_first_arrival_wins_and_rerun_adds_nothing(spark):
    feed = feed_rows(spark, [("T1", "2.00", 2, 1, "2024-01-02 00:00:00"),
                             ("T1", "1.00", 1, 5, "2024-01-01 00:00:00"),
                             ("T1", "1.00", 1, 5, "2024-01-01 00:00:00"),
                             ("T2", "3.00", 1, 6, "2024-01-01 00:00:00")])
    stored = I.stored_transactions(feed, NOW)
    got = {r["transaction_id"]: str(r["transaction_amount"]) for r in stored.collect()}
    assert got == {"T1": "1.00", "T2": "3.00"}
    assert I.new_transactions(stored, feed, NOW).count() == 0


def test_last_valid_weight_wins(spark):
    imp = spark.createDataFrame(
        [("C1", "POS", "1.00", 1, 1), ("C1", "POS", "2.00", 2, 1), ("C1", "POS", "high", 3, 1),
         ("C1", "ATM", "n/a", 1, 2), ("C2", None, "4", 1, 3)],
        "customer_id string, transaction_type string, weightage string, load_no int, line_no long")
    got = {(r[0], r[1]): str(r[2]) for r in I.weight_snapshot(imp).collect()}
    assert got == {("C1", "POS"): "2.00", ("C2", ""): "4.00"}


def test_duplicate_ids_count_distinct_lines(spark):
    feed = feed_rows(spark, [("T1", "1", 1, 1, "2024-01-01 00:00:00"),
                             ("T1", "1", 1, 1, "2024-01-01 00:00:00"),
                             ("T2", "1", 1, 2, "2024-01-01 00:00:00"),
                             ("T2", "1", 9, 2, "2024-01-03 00:00:00")])
    got = {r[0]: r[1] for r in I.duplicate_ids(feed).collect()}
    assert got == {"T2": 2}


def test_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = with_ordinal(df, [F.col("k")], "o", num_partitions=7).orderBy("o").collect()
    assert [r["o"] for r in out] == list(range(1000))
    assert [r["k"] for r in out] == list(range(1000))


def test_running_total_matches_prefix_sums(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("k"),
                                    (F.col("id") % 7 + 1).alias("n"))
    out = running_total(df, [F.col("k")], "n", "before", num_partitions=5).orderBy("k").collect()
    acc = 0
    for r in out:
        assert r["before"] == acc
        acc += r["n"]


def test_summary_merge_is_additive(spark):
    a = tx_rows(spark, [("c", "A", "Male", "M", "POS", 1), ("c", "A", "Male", "M", "POS", None)])
    b = tx_rows(spark, [("c", "A", "Male", "M", "POS", 2), ("d", "B", "Male", "M", "ATM", 3)])
    merged = merge_summaries(customer_merchant_summary(a), customer_merchant_summary(b))
    whole = customer_merchant_summary(a.unionByName(b))
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_latest_progress_uses_largest_id(spark):
    p = spark.createDataFrame(
        [(1, 10, dt.datetime(2024, 1, 1, 0, 0, 5)), (2, 20, dt.datetime(2024, 1, 1, 0, 0, 1))],
        schemas.PROGRESS_SCHEMA)
    got = D.latest_progress(p, "2024-01-01 00:00:03.5").first()
    assert got["last_processed_row"] == 20 and got["seconds_since_update"] == 2.5
    empty = D.latest_progress(spark.createDataFrame([], schemas.PROGRESS_SCHEMA), NOW).first()
    assert empty["last_processed_row"] == 0 and empty["updated_at"] is None


def test_repeated_findings(spark):
    log = spark.createDataFrame([
        (1, None, None, "PatId2", "CHILD", "A", "M", False, None),
        (2, None, None, "PatId2", "CHILD", "A", "M", False, None),
        (3, None, None, "PatId3", "DEI-NEEDED", "", "M", False, None),
        (4, None, None, "PatId3", "DEI-NEEDED", None, "M", False, None),
        (5, None, None, "PatId2", "CHILD", None, "M", False, None),
        (6, None, None, "PatId2", "CHILD", None, "M", False, None),
    ], schemas.FINDING_LOG_SCHEMA)
    got = {r["id"]: r["first_id"] for r in D.repeated_findings(log).collect()}
    assert got == {2: 1, 4: 3}


def test_previous_value_across_partitions(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot", i, i % 5) for i in range(300)] + [("cold", i, i) for i in range(20)] \
        + [(None, 1, 7), (None, 2, 8)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    out = with_previous(df, ["k"], ["o"], "v", "prev", num_partitions=6).collect()
    got = {(r["k"], r["o"]): r["prev"] for r in out}
    for k, o, _ in rows:
        earlier = [v for k2, o2, v in rows if k2 == k and o2 == o - 1]
        assert got[(k, o)] == (earlier[0] if earlier else None)


def test_weight_changes_counts_consecutive_differences(spark):
    imp = spark.createDataFrame(
        [("C1", "POS", "1.00", 1, 1), ("C1", "POS", "1.00", 1, 5), ("C1", "POS", "2.00", 2, 1),
         ("C1", "POS", "bad", 2, 2), ("C1", "POS", "1.00", 3, 1), ("C2", "ATM", "4", 1, 2)],
        "customer_id string, transaction_type string, weightage string, load_no int, line_no long")
    got = {r["customer_id"]: r for r in I.weight_changes(imp).collect()}
    c1 = got["C1"]
    assert (c1["valid_lines"], c1["loads"], c1["changes"]) == (4, 3, 2)
    assert (str(c1["first_weight"]), str(c1["current_weight"]), str(c1["net_change"])) == \
        ("1.00", "1.00", "0.00")
    assert got["C2"]["changes"] == 0


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
@pytest.mark.parametrize("text", ["2024-03-05", "2024-03-05 10:11:12", "03/05/2024 10:11"])
def test_date_with_a_line_break_is_unreadable(spark, text, end):
    row = spark.range(1).select(parse_event_time(F.lit(text)).alias("good"), parse_event_time(F.lit(text + end)).alias("bad")).first()
    assert row.good is not None and row.bad is None


def test_content_is_compared_only_for_ids_on_several_lines(spark):
    at = dt.datetime(2024, 1, 1)
    lines = [("A", "1", 1), ("A", "2", 2), ("B", "1", 3), ("C", "1", 4), ("C", "1", 5), (None, "1", 6), (None, "2", 7), ("D", "1", 8),
             ("D", "1", 8)]
    feed = spark.createDataFrame([(i, "C1", "Name", "Male", "M1", "POS", amount, "2024-01-01", None, 1, line, at)
                                  for i, amount, line in lines], schemas.FEED_SCHEMA)
    found = I.duplicate_conflicts(feed)
    assert "LeftSemi" in plan_of(found)
    assert {tuple(r) for r in found.collect()} == {("A", 2, 2, 1), (None, 2, 2, 1)}


def test_upgrade_evidence_reads_a_profile_computed_once(spark, sf0001):
    found = plans_rules.upgrade_evidence(spark, sf0001, min_merchant_tx=20)
    assert found.count() > 0
    plan = plan_of(found)
    assert "ExistingRDD" not in plan  # the summary, from which the profile is computed
    assert "SortMergeJoin" not in plan.split("Initial Plan")[0]


def test_merchant_percentiles_read_a_profile_computed_once(spark, sf0001):
    cutoffs = plans_rules.merchant_percentiles(spark, sf0001, min_merchant_tx=20)
    assert cutoffs.count() > 0
    assert "ExistingRDD" not in plan_of(cutoffs)  # the summary, from which the profile is computed

"""Queries for acting on findings, against reference SQL and against the rules on respelled tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.plans import inputs, review, rules
from tests.conftest import assert_same, duck

LOW = {"min_merchant_tx": 300, "min_tx": 8, "max_avg": 26, "min_female": 5}


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name", ["action_effect", "finding_accounts"])
def test_matches_reference_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert assert_same(getattr(review, name)(spark, data), getattr(review, f"{name.upper()}_SQL"), data) > 0


def test_weight_load_impact_equals_screens_of_each_load(spark, odd):
    con = duck(odd)
    loads = [n for n, in con.execute("SELECT DISTINCT load_no FROM importance_feed ORDER BY 1").fetchall()]
    screens = [set(con.execute(review.screen_after_load_sql(n)).fetchall()) for n in loads]
    large = {m for m, in con.execute(rules.RULE_CTES.replace("> 50000", "> 300") + " SELECT merchant_id FROM eligible").fetchall()}
    want = {(n, *pair, pair in after, pair[1] in large)
            for n, before, after in zip(loads[1:], screens, screens[1:]) for pair in before ^ after}
    got = [tuple(r) for r in review.weight_load_impact(spark, odd, min_merchant_tx=300).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def respell(text: str | None) -> str:
    return unicodedata.normalize("NFC", (text or "").upper()).strip(" ")


def test_standardized_detection_equals_the_rules_on_respelled_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="paysift-respelled-")
    rows = inputs.stored(spark, odd).toPandas()
    names = rows[["customer_name", "merchant_id"]].copy()
    for c in ("customer_id", "customer_name", "gender", "merchant_id", "transaction_type"):
        rows[c] = rows[c].map(respell)
    rows["gender"] = rows.gender.replace({"M": "MALE", "F": "FEMALE"})
    rows["transaction_amount"] = rows.transaction_amount.map(lambda x: None if x is None else str(x))
    rows["transaction_date"] = None
    feed = rows.drop(columns="processed_at").assign(chunk_id=1, line_no=range(len(rows)), landed_at=pd.Timestamp("2024-01-01"))
    feed.astype({"transaction_date": "string"}).to_parquet(f"{folder}/payment_feed.parquet")
    weights = pd.read_parquet(f"{odd}/importance_feed.parquet")
    for c in ("customer_id", "transaction_type"):
        weights[c] = weights[c].map(respell)
    weights.to_parquet(f"{folder}/importance_feed.parquet")
    found = {}
    for data in (folder, odd):
        summary, snapshot = inputs.summary(spark, data, True), inputs.weights(spark, data, True)
        found[data] = {tuple(map(respell, (r.customer_name, r.merchant_id))) + (r.pattern_id,)
                       for r in review._findings(summary, snapshot, *LOW.values()).collect()}
    want = set()
    for name, merchant, pattern in found[folder] | found[odd]:
        own = (rows.merchant_id == merchant) & ((pattern == "PatId3") | (rows.customer_name == name))
        spellings = names[own][["merchant_id"] if pattern == "PatId3" else ["customer_name", "merchant_id"]].drop_duplicates()
        key = (name, merchant, pattern)
        want.add((pattern, name, merchant, key in found[folder], key in found[odd], int(own.sum()), len(spellings)))
    got = [tuple(r) for r in review.standardized_detection(spark, odd, **LOW).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got} == {"PatId1", "PatId2", "PatId3"} and any(r[3] != r[4] for r in got)


def test_window_changes_count_a_woman_once_and_need_no_findings(spark):
    """The days 1, 3, 4 and 20 of one woman, seen over three days, and a man on day 2."""
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = spark.createDataFrame([("M1", "C1", day(n), None, True) for n in (1, 3, 4, 20)] + [("M1", "C2", day(2), None, False)],
                                 "merchant_id string, customer_id string, at timestamp_ntz, amount decimal(15,2), female boolean")
    changes = review._window_changes(rows, ["merchant_id"], F.make_dt_interval(F.lit(3))).collect()
    assert len(changes) == 3 * 5
    for asked in range(-3, 26):
        seen = [c for c in changes if c["at"] < day(asked)]
        before, after = (range(asked - 3, asked), range(asked, asked + 3))
        for period, days in (("before", before), ("after", after)):
            assert sum(c[f"transactions_{period}"] for c in seen) == len({1, 2, 3, 4, 20} & set(days))
            assert sum(c[f"female_{period}"] for c in seen) == bool({1, 3, 4, 20} & set(days))

"""Approximate figures stay inside their stated error against exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paysift.operators import rules as R
from paysift.plans import approx, inputs, reports


def test_unique_customers_within_five_percent(spark, sf001):
    est = {r[0]: (r[1], r[2]) for r in approx.approx_unique_customers(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in reports.merchant_summary(spark, sf001, k=10**6).collect()}
    assert est.keys() == exact.keys()
    for m, (n, guess) in est.items():
        assert n == exact[m][0]
        assert abs(guess - exact[m][1]) <= 0.05 * exact[m][1]


def test_overall_counts_within_five_percent(spark, sf001):
    est = approx.approx_overall_counts(spark, sf001).first()
    exact = reports.overall_counts(spark, sf001).first()
    assert est[0] == exact[0]
    assert abs(est[1] - exact[1]) <= 0.05 * exact[1]
    assert abs(est[2] - exact[2]) <= 0.05 * exact[2]


def _rank_ok(values: list, got, p: float) -> bool:
    n = len(values)
    target = math.ceil(p * n)
    lo = 1 + sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    slack = max(1, 0.01 * n)
    return hi >= lo and lo - slack <= target <= hi + slack


def test_amount_quantiles_rank_error(spark, sf001):
    tx = inputs.stored(spark, sf001).where(F.col("transaction_amount").isNotNull())
    amounts = {}
    for m, a in tx.select("merchant_id", "transaction_amount").collect():
        amounts.setdefault(m, []).append(a)
    for r in approx.approx_amount_quantiles(spark, sf001).collect():
        vals = amounts[r["merchant_id"]]
        assert r["n"] == len(vals)
        for name, p in (("q25", .25), ("q50", .5), ("q75", .75), ("q99", .99)):
            assert _rank_ok(vals, r[name], p)


def test_merchant_percentiles_rank_error(spark, sf001):
    profile = R.customer_profile(inputs.summary(spark, sf001), inputs.weights(spark, sf001), 2000)
    per = {}
    for m, n, w in profile.select("merchant_id", "total_transactions", "avg_weightage").collect():
        per.setdefault(m, ([], []))
        per[m][0].append(n)
        per[m][1].append(w)
    out = approx.approx_merchant_percentiles(spark, sf001, 2000).collect()
    assert out
    for r in out:
        counts, weights = per[r["merchant_id"]]
        assert r["profiles"] == len(counts)
        assert _rank_ok(counts, r["approx_tx_90th"], 0.9)
        assert _rank_ok(weights, r["approx_weight_10th"], 0.1)

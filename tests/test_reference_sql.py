"""Every query with a reference SQL statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from paysift.plans import feed_checks, jobs, log_reports, reports, rules
from paysift.plans.jobs import prefix_findings_sql
from tests.conftest import assert_same

MODULES = [rules, reports, feed_checks, log_reports, jobs]
PAIRS = sorted(
    (name[:-4].lower(), mod)
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and name.isupper() and hasattr(mod, name[:-4].lower()))


@pytest.mark.parametrize("name,mod", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, mod):
    fn = getattr(mod, name)
    assert_same(fn(spark, odd), getattr(mod, f"{name.upper()}_SQL"), odd)


# Lowered thresholds so every rule fires on the small tables; the same
# thresholds are substituted into the reference SQL.
LOW = {"min_merchant_tx": 2000, "min_tx": 40, "max_avg": 26, "min_female": 20}


def low_sql(sql: str) -> str:
    return (sql.replace("HAVING sum(rows) > 50000", "HAVING sum(rows) > 2000")
            .replace("total_transactions > 50000", "total_transactions > 2000")
            .replace("sum(rows) >= 80", "sum(rows) >= 40")
            .replace("sum(amount_sum) < 23 *", "sum(amount_sum) < 26 *")
            .replace("female_count > 100", "female_count > 20"))


@pytest.mark.parametrize("name,kwargs", [
    ("customer_profile", {"min_merchant_tx": 2000}),
    ("merchant_percentiles", {"min_merchant_tx": 2000}),
    ("upgrade_evidence", {"min_merchant_tx": 2000}),
    ("detect_upgrade", {"min_merchant_tx": 2000}),
    ("detect_child", {"min_tx": 40, "max_avg": 26}),
    ("detect_dei", {"min_female": 20}),
    ("merchant_eligibility", {"min_merchant_tx": 2000}),
])
def test_rules_fire_and_match_at_low_thresholds(spark, sf001, name, kwargs):
    fn = getattr(rules, name)
    n = assert_same(fn(spark, sf001, **kwargs), low_sql(getattr(rules, f"{name.upper()}_SQL")), sf001)
    assert n > 0


def test_customer_percent_rank_nonempty(spark, sf001):
    sql = low_sql(reports.CUSTOMER_PERCENT_RANK_SQL)
    assert assert_same(reports.customer_percent_rank(spark, sf001, 2000), sql, sf001) > 0


def test_low_ticket_and_gender_gap_nonempty(spark, sf001):
    assert assert_same(reports.low_ticket_customers(spark, sf001, 40, 26),
                       low_sql(reports.LOW_TICKET_CUSTOMERS_SQL).replace(">= 80", ">= 40")
                       .replace("< 23 *", "< 26 *"), sf001) > 0
    assert assert_same(reports.gender_gap(spark, sf001, 20), low_sql(reports.GENDER_GAP_SQL),
                       sf001) > 0


def test_findings_after_every_chunk_match_sql_when_all_rules_fire(spark, sf0001):
    params = {"min_merchant_tx": 300, "min_tx": 8, "max_avg": 26, "min_female": 5}
    got = jobs.findings_per_chunk(spark, sf0001, rule_params=params)
    sql = prefix_findings_sql(**params) + """
SELECT chunk_id, pattern_id, count(*) AS new_findings FROM emitted GROUP BY ALL"""
    assert assert_same(got, sql, sf0001) > 0
    assert {r[0] for r in got.select("pattern_id").distinct().collect()} == {
        "PatId1", "PatId2", "PatId3"}

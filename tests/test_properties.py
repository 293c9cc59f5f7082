"""Random small tables: queries equal their reference SQL, and ingest laws hold.

The tables are made up for the test: a few ids, names, merchants and
spellings drawn at random, with junk amount and date text, repeated lines
and resent ids.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysift import schemas
from paysift.operators import ingest as I
from paysift.operators.summary import customer_merchant_summary, merge_summaries
from paysift.plans import feed_checks, log_reports, reports, rules
from tests.conftest import assert_same

AMOUNTS = ["1.00", "22.99", "23", "5.5", " 7.25 ", "-3.10", "12.345", "0.00", "1,234.50", "n/a",
           "NaN", "", None, "12..50", "$4.00", "9.999", "1e3", ".5", "5."]
DATES = ["2024-02-29 10:00:00", "2023-02-29 10:00:00", "2024-03-01T01:02:03.5", "2024-03-01",
         "03/04/2024 05:06", "2024-13-01", "not a date", "", None, "2024-03-01 24:00:00"]
GENDERS = ["Male", "MALE", "male", "Female", "FEMALE", "female", "M", "F", "Unknown", "", None]
TYPES = ["Online", "POS", "ATM", "online", " POS", "", None]
WEIGHTS = ["1.00", "2.5", "0", "9.99", "n/a", "", None, "high", "-0.50", "1234.5", " 3 "]

line = st.fixed_dictionaries({
    "tid": st.integers(0, 25), "cust": st.integers(0, 6), "name": st.integers(0, 4),
    "gender": st.sampled_from(GENDERS), "merchant": st.sampled_from(["M1", "M2", "m1", "", None]),
    "type": st.sampled_from(TYPES), "amount": st.sampled_from(AMOUNTS),
    "date": st.sampled_from(DATES), "copy": st.booleans(),
})
weight = st.fixed_dictionaries({
    "cust": st.integers(0, 6), "type": st.sampled_from(TYPES), "w": st.sampled_from(WEIGHTS),
    "load": st.integers(1, 3),
})


TS = pa.timestamp("us")
FEED_ARROW = pa.schema([(c, pa.string()) for c in schemas.FEED_SOURCE_COLUMNS + ["terminal_ref"]]
                       + [("chunk_id", pa.int64()), ("line_no", pa.int32()), ("landed_at", TS)])
IMPORTANCE_ARROW = pa.schema([("customer_id", pa.string()), ("transaction_type", pa.string()),
                              ("weightage", pa.string()), ("segment", pa.string()),
                              ("load_no", pa.int32()), ("line_no", pa.int64()), ("loaded_at", TS)])
LOG_ARROW = pa.schema([("id", pa.int64()), ("y_start_time", TS), ("detection_time", TS),
                       ("pattern_id", pa.string()), ("action_type", pa.string()),
                       ("customer_name", pa.string()), ("merchant_id", pa.string()),
                       ("uploaded_to_s3", pa.bool_()), ("created_at", TS)])
PROGRESS_ARROW = pa.schema([("id", pa.int64()), ("last_processed_row", pa.int64()),
                            ("updated_at", TS)])


def _write(rows: list[dict], schema: pa.Schema, path: str) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


def write_tables(lines, weights) -> str:
    folder = tempfile.mkdtemp(prefix="paysift-prop-")
    rows, base = [], dt.datetime(2024, 5, 1)
    for i, r in enumerate(lines):
        chunk = 1 + i // 6
        row = {"transaction_id": f"TX{r['tid']:04d}", "customer_id": f"C{r['cust']}",
               "customer_name": f"Name {r['name']}", "gender": r["gender"],
               "merchant_id": r["merchant"], "transaction_type": r["type"],
               "transaction_amount": r["amount"], "transaction_date": r["date"],
               "terminal_ref": None, "chunk_id": chunk, "line_no": i % 6 + 1,
               "landed_at": base + dt.timedelta(hours=chunk)}
        rows.append(row)
        if r["copy"]:
            rows.append(dict(row))
    _write(rows, FEED_ARROW, os.path.join(folder, "payment_feed.parquet"))
    imp = [{"customer_id": f"C{w['cust']}", "transaction_type": w["type"], "weightage": w["w"],
            "segment": None, "load_no": w["load"], "line_no": i + 1,
            "loaded_at": dt.datetime(2024, 1, w["load"])} for i, w in enumerate(weights)]
    _write(imp, IMPORTANCE_ARROW, os.path.join(folder, "importance_feed.parquet"))
    _write([{"id": 1, "y_start_time": base, "detection_time": base, "pattern_id": "PatId2",
             "action_type": "CHILD", "customer_name": "Name 1", "merchant_id": "M1",
             "uploaded_to_s3": False, "created_at": base}],
           LOG_ARROW, os.path.join(folder, "finding_log.parquet"))
    _write([{"id": 1, "last_processed_row": 0, "updated_at": base}], PROGRESS_ARROW,
           os.path.join(folder, "progress_log.parquet"))
    return folder


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.lists(weight, max_size=20))
def test_queries_equal_reference_sql(spark, lines, weights):
    folder = write_tables(lines, weights)
    checks = [
        (feed_checks.normalize_transactions(spark, folder), feed_checks.NORMALIZE_TRANSACTIONS_SQL),
        (feed_checks.chunk_quality(spark, folder), feed_checks.CHUNK_QUALITY_SQL),
        (feed_checks.duplicate_conflicts(spark, folder), feed_checks.DUPLICATE_CONFLICTS_SQL),
        (reports.customer_report(spark, folder), reports.CUSTOMER_REPORT_SQL),
        (reports.merchant_report(spark, folder), reports.MERCHANT_REPORT_SQL),
        (reports.gender_share(spark, folder), reports.GENDER_SHARE_SQL),
        (rules.customer_profile(spark, folder, 0),
         rules.CUSTOMER_PROFILE_SQL.replace("> 50000", "> 0")),
        (rules.detect_upgrade(spark, folder, 0), rules.DETECT_UPGRADE_SQL.replace("> 50000", "> 0")),
        (rules.detect_child(spark, folder, 2, 23),
         rules.DETECT_CHILD_SQL.replace("sum(rows) >= 80", "sum(rows) >= 2")),
        (rules.detect_dei(spark, folder, 0),
         rules.DETECT_DEI_SQL.replace("female_count > 100", "female_count > 0")),
        (log_reports.monitor_snapshot(spark, folder), log_reports.MONITOR_SNAPSHOT_SQL),
    ]
    for df, sql in checks:
        assert_same(df, sql, folder)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.integers(1, 39))
def test_ingest_and_summary_laws(spark, lines, cut):
    folder = write_tables(lines, [])
    feed = spark.read.parquet(os.path.join(folder, "payment_feed.parquet"))
    now = "2025-01-01 00:00:00"
    stored = I.stored_transactions(feed, now)
    # Running again over the feed plus its own output (as feed lines) changes nothing.
    again = I.new_transactions(stored, feed, now)
    assert again.count() == 0
    # First-arrival-wins over two parts equals the whole.
    chunks = sorted(r[0] for r in feed.select("chunk_id").distinct().collect())
    split = chunks[min(cut, len(chunks)) - 1]
    early = I.stored_transactions(feed.where(feed.chunk_id <= split), now)
    late = I.new_transactions(early, feed.where(feed.chunk_id > split), now)
    assert sorted(early.unionByName(late).collect()) == sorted(stored.collect())
    # Summaries of the two parts add up to the summary of the whole.
    merged = merge_summaries(customer_merchant_summary(early), customer_merchant_summary(late))
    assert sorted(merged.collect()) == sorted(customer_merchant_summary(stored).collect())
    assert stored.select("transaction_id").distinct().count() == stored.count()
    assert set(schemas.TRANSACTION_COLUMNS) == set(stored.columns)


@pytest.fixture(autouse=True)
def _quiet(spark):
    yield

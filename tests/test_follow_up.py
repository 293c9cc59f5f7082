"""Follow-up queries against their reference SQL, and a whole detection and export cycle."""

from __future__ import annotations

import tempfile

import pytest

from paysift.plans import follow_up, log_reports, reports, rules
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", ["child_margins", "merchant_daily_activity", "upgrade_threshold_effect", "finding_recheck",
                                  "amount_corrections"])
def test_matches_reference_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert assert_same(getattr(follow_up, name)(spark, data), getattr(follow_up, f"{name.upper()}_SQL"), data) > 0


def test_cycle_exports_everything_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="paysift-cycle-")
    before = log_reports.pending_count(spark, sf001).first()[0]
    log = follow_up.detect_export_cycle(spark, sf001, 7, work).toPandas()
    files = log.file_no.dropna().value_counts().sort_index()
    assert log.uploaded_to_s3.all() and log.id.is_unique and log.file_no.notna().sum() > before
    assert files.index.tolist() == list(range(1, len(files) + 1)) and (files.iloc[:-1] == 7).all()
    again = follow_up.detect_export_cycle(spark, sf001, 7, work).toPandas()
    assert len(again) == len(log) and again.file_no.isna().all()


def test_stored_reports_equal_reports_over_the_feed(spark, sf0001):
    work = tempfile.mkdtemp(prefix="paysift-reports-")
    counts = {r.report: r.row_count for r in follow_up.stored_reports_run(spark, sf0001, work).collect()}
    assert len(counts) == 16
    for name in counts:
        module = log_reports if hasattr(log_reports, name) else reports if hasattr(reports, name) else rules
        want = getattr(module, name)(spark, sf0001).toPandas()
        got = spark.read.parquet(f"{work}/reports/{name}").toPandas()
        assert counts[name] == len(got) and rows_of(got) == rows_of(want), name

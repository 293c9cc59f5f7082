"""Retention, shared customers, the account of landed lines and the monthly archive, against reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paysift.plans import archive, customers
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("module,name", [(customers, "customer_retention"), (customers, "shared_customers"),
                                         (archive, "ingest_reconciliation"), (archive, "archive_refresh")])
def test_matches_reference_sql(spark, request, folder, module, name):
    data = request.getfixturevalue(folder)
    assert assert_same(getattr(module, name)(spark, data), getattr(module, f"{name.upper()}_SQL"), data) > 0


def test_merchants_are_paired_across_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(customers, "BLOCK", 2)
    assert assert_same(customers.shared_customers(spark, sf0001), customers.SHARED_CUSTOMERS_SQL, sf0001) > 0


def test_refresh_redoes_an_unfinished_part_and_then_adds_nothing(spark, odd, capsys):
    work = tempfile.mkdtemp(prefix="paysift-archive-")
    first = {r.month: r for r in archive.archive_refresh(spark, odd, work_dir=work).collect()}
    gained = {name.split("=")[1] for name in os.listdir(f"{work}/months/part=00001") if name.startswith("month=")}
    assert gained - {"__HIVE_DEFAULT_PARTITION__"} == {m for m, r in first.items() if r.rows_added and m}
    os.remove(f"{work}/months/part=00001/_SUCCESS")
    assert {r.month: r for r in archive.archive_refresh(spark, odd, work_dir=work).collect()} == first
    again = archive.archive_refresh(spark, odd, work_dir=work).collect()
    assert len(again) == len(first) and all(r.rows_added == 0 for r in again)
    assert all(r.rows_before == first[r.month].rows_before + first[r.month].rows_added for r in again)
    month = max(first)
    rows = archive.read_archive(spark, f"{work}/months").where(F.col("month") == month)
    assert rows.count() == first[month].rows_before + first[month].rows_added
    capsys.readouterr()
    rows.explain()
    assert "PartitionFilters: [(coalesce(month" in capsys.readouterr().out

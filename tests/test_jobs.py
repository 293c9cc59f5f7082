"""Writing jobs: CSV layout, reruns and restarts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paysift import schemas
from paysift.plans import inputs, jobs, log_reports
from paysift.sources import csv_files, store
from tests.conftest import plan_of


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="paysift-job-")


def test_backfill_rerun_adds_nothing(spark, sf0001):
    path = fresh_dir() + "/tx"
    first = jobs.transactions_backfill(spark, sf0001, path).count()
    second = jobs.transactions_backfill(spark, sf0001, path).count()
    assert first == second > 0
    assert len(store.part_numbers(spark, path)) == 2


def test_unfinished_part_is_left_out_and_written_again(spark, monkeypatch):
    path, looked_up = f"{fresh_dir()}/parts", []
    for n in range(4):
        store.write_part(spark.range(n, n + 1), path, n)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store.write_part(spark.range(9, 10), path, 4)  # as if the job had stopped before its end
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    exists = store.path_exists
    monkeypatch.setattr(store, "path_exists", lambda s, p: looked_up.append(p) or exists(s, p))
    assert store.part_numbers(spark, path) == [0, 1, 2, 3] and len(looked_up) == 2
    assert store.next_part(spark, path) == 4
    store.write_part(spark.range(4, 5), path, 4)
    assert sorted(r.id for r in store.read_table(spark, path, spark.range(0).schema).collect()) == [0, 1, 2, 3, 4]


def test_insert_ignore_law(spark, sf0001):
    path = fresh_dir() + "/tx"
    added = jobs.transactions_insert_ignore(spark, sf0001, store_path=path)
    whole = jobs.transactions_backfill(spark, sf0001, fresh_dir() + "/all")
    stored = store.read_table(spark, path, schemas.TRANSACTIONS_SCHEMA)
    cols = [c for c in schemas.TRANSACTION_COLUMNS if c != "processed_at"]
    assert sorted(stored.select(cols).collect()) == sorted(whole.select(cols).collect())
    assert added.count() > 0
    assert jobs.transactions_insert_ignore(spark, sf0001, store_path=path).count() == 0


def test_chunk_files_round_trip(spark, odd):
    out = fresh_dir() + "/chunks"
    lines = jobs.chunk_export(spark, odd, size=10000, out_dir=out)
    folders = sorted(glob.glob(f"{out}/chunk_no=*"))
    assert len(folders) == lines.select("chunk_no").distinct().count()
    for folder in folders:
        files = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert len(files) == 1
    first = open(glob.glob(f"{folders[0]}/*.csv")[0], encoding="utf-8").readline().rstrip("\n")
    assert first == ",".join(schemas.FEED_CSV_HEADER)
    back = jobs.chunk_scan(spark, odd, size=10000, out_dir=fresh_dir() + "/c2")
    src = jobs.numbered_feed(spark, odd).select(
        (F.floor(F.col("ordinal") / 10000) + 1).cast("int").alias("chunk_no"),
        (F.col("ordinal") % 10000 + 1).cast("int").alias("line_in_chunk"),
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
          for c in schemas.FEED_SOURCE_COLUMNS])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_detection_export_files_and_restart(spark, sf001):
    root = fresh_dir()
    out = jobs.detection_export_run(spark, sf001, size=10, work_dir=root)
    n = out.count()
    assert n > 10
    files = sorted(glob.glob(f"{root}/files/run=00000/file_no=*/*.csv"))
    assert len(files) == (n + 9) // 10
    raw = open(files[0], "rb").read()
    assert raw.startswith(",".join(schemas.DETECTION_CSV_HEADER).encode() + b"\r\n")
    assert raw.count(b"\r\n") == 11
    again = jobs.detection_export_run(spark, sf001, size=10, work_dir=root)
    assert again.count() == 0


def test_many_small_detection_files_are_written_by_several_tasks(spark):
    out = f"{fresh_dir()}/files"
    fields = ["y_start_time", "detection_time", "pattern_id", "action_type", "customer_name", "merchant_id"]
    csv_files.write_detection_files(
        spark.range(400).select("id", F.floor(F.col("id") / 10).alias("file_no"), *[F.lit("x").alias(c) for c in fields]), out)
    names = [os.path.basename(path) for path in glob.glob(f"{out}/file_no=*/*.csv")]
    assert len(names) == 40
    assert len({name.split("-")[1] for name in names}) > 1  # the number of the task


def test_export_resumes_an_unfinished_run(spark, sf001):
    root = fresh_dir()
    log = spark.read.parquet(f"{sf001}/finding_log.parquet")
    plans = f"{root}/state/plans"
    from paysift.operators.findings import export_batches
    store.write_part(export_batches(log.where(~F.col("uploaded_to_s3")), 50), plans, 0)
    resumed = jobs.export_pending(spark, log, f"{root}/files", f"{root}/state", 50)
    assert resumed.count() == log.where(~F.col("uploaded_to_s3")).count()
    assert jobs.export_pending(spark, log, f"{root}/files", f"{root}/state", 50).count() == 0


def test_producer_resumes_from_saved_offset(spark, sf0001):
    root = fresh_dir()
    total = spark.read.parquet(f"{sf0001}/payment_feed.parquet").count()
    saved = spark.read.parquet(f"{sf0001}/progress_log.parquet").orderBy(F.desc("id")).first()[1]
    first = jobs.producer_run(spark, sf0001, size=1000, work_dir=root)
    assert first.agg(F.sum("row_count")).first()[0] == max(0, total - saved)
    assert jobs.producer_run(spark, sf0001, size=1000, work_dir=root).count() == 0


def test_producer_reports_its_chunks_from_the_publication_log(spark, sf0001):
    root = fresh_dir()
    chunks = jobs.producer_run(spark, sf0001, size=100, work_dir=root)
    assert "Window" not in plan_of(chunks)  # the lines are not numbered again
    want = jobs.incremental_chunk_export(spark, sf0001, size=100, work_dir=fresh_dir()).groupBy("chunk_no").agg(
        F.min("ordinal").alias("first_row"), F.count("*").alias("row_count"))
    assert chunks.dtypes == want.dtypes
    assert sorted(chunks.collect()) == sorted(want.collect())


def test_batch_detect_rerun_appends_nothing(spark, sf001):
    path = fresh_dir() + "/log"
    first = jobs.batch_detect_run(spark, sf001, work_dir=path)
    assert first.count() > 0
    assert jobs.batch_detect_run(spark, sf001, work_dir=path).count() == 0


def test_missing_weights_file_is_skipped(spark, sf0001):
    folder = fresh_dir()
    feed = spark.read.parquet(f"{sf0001}/payment_feed.parquet")
    feed.select(*[F.col(c).alias(h) for c, h in zip(schemas.FEED_SOURCE_COLUMNS,
                                                      schemas.FEED_CSV_HEADER)]) \
        .write.option("header", "true").csv(f"{folder}/TRANSACTIONS.csv")
    tx, weights = jobs.source_files(spark, folder)
    assert weights is None and tx.count() == feed.count()


def test_export_audit_shows_unfinished_then_reconciled(spark, sf001):
    root = fresh_dir()
    log = spark.read.parquet(f"{sf001}/finding_log.parquet")
    pending = log.where(~F.col("uploaded_to_s3")).count()
    from paysift.operators.findings import export_batches
    # A run stopped after recording its plan: nothing written or marked yet.
    store.write_part(export_batches(log.where(~F.col("uploaded_to_s3")), 10), f"{root}/state/plans", 0)
    before = jobs.audit_export(spark, root).collect()
    assert sum(r["planned"] for r in before) == pending
    assert all(r["in_file"] == 0 and r["marked"] == 0 for r in before)
    jobs.export_pending(spark, log, f"{root}/files", f"{root}/state", 10)
    after = jobs.audit_export(spark, root).collect()
    assert after and all(r["planned"] == r["in_file"] == r["marked"] > 0 for r in after)
    assert sum(r["planned"] for r in after) == pending


def test_detection_export_and_reports_share_one_log(spark, sf001):
    work = fresh_dir()
    before = log_reports.pending_count(spark, sf001, work).first()[0]
    jobs.batch_detect_run(spark, sf001, work_dir=work).count()
    pending = log_reports.pending_count(spark, sf001, work).first()[0]
    assert pending > before
    assert jobs.detection_export_run(spark, sf001, work_dir=work).count() == pending
    assert log_reports.pending_count(spark, sf001, work).first()[0] == 0
    assert jobs.detection_export_run(spark, sf001, work_dir=work).count() == 0


def test_export_after_a_stop_also_takes_newer_findings(spark, sf001):
    root = fresh_dir()
    log = spark.read.parquet(f"{sf001}/finding_log.parquet").select(*schemas.FINDING_LOG_COLUMNS)
    from paysift.operators.findings import export_batches
    store.write_part(export_batches(log.where(~F.col("uploaded_to_s3")), 50), f"{root}/state/plans", 0)
    newer = log.limit(7).withColumn("id", F.col("id") + 1_000_000).withColumn("uploaded_to_s3", F.lit(False))
    grown = log.unionByName(newer)
    ids = [r.id for r in jobs.export_pending(spark, grown, f"{root}/files", f"{root}/state", 50).collect()]
    assert sorted(ids) == sorted(r.id for r in grown.where(~F.col("uploaded_to_s3")).collect())
    assert jobs.export_pending(spark, grown, f"{root}/files", f"{root}/state", 50).count() == 0
    marked = store.read_table(spark, f"{root}/state/exported", schemas.IDS_SCHEMA)
    assert marked.count() == marked.distinct().count() == len(ids)


def test_lines_of_chunk_files_are_not_shuffled_to_number_them(spark, tmp_path):
    lines = spark.createDataFrame([(1 + i // 3, 1 + i % 3, *[f"{c}{i}" for c in schemas.FEED_SOURCE_COLUMNS]) for i in range(7)],
                                  ["chunk_no", "line_in_chunk", *schemas.FEED_SOURCE_COLUMNS])
    csv_files.write_chunk_files(lines, f"{tmp_path}/chunks")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were many
    try:
        read = csv_files.read_chunk_files(spark, f"{tmp_path}/chunks")
        assert "SortMergeJoin" not in plan_of(read)
        assert sorted(map(tuple, read.collect())) == sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("offset, size", [(0, 30), (7, 10), (61, 1)])
def test_lines_are_shuffled_once_to_their_chunks(spark, tmp_path, offset, size):
    """Made-up lines: one landing is larger than a chunk, and copies lie across the borders of chunks."""
    lines = spark.range(180).selectExpr(
        *[f"concat('{c}', id div 2) {c}" for c in schemas.FEED_SOURCE_COLUMNS], "'' terminal_ref",
        "if(id < 130, 5L, 3L) chunk_id", "cast(id div 2 + 1 as int) line_no",
        "if(id < 130, timestamp_ntz'2024-01-01', timestamp_ntz'2024-01-02') landed_at")
    lines.write.parquet(f"{tmp_path}/payment_feed.parquet")
    got, chunks = jobs.arrival_chunks(spark, str(tmp_path), offset, size)
    plan = plan_of(got)
    assert plan.count("hashpartitioning(chunk_no") == 1 and "hashpartitioning(landed_at" not in plan
    want = jobs.chunk_lines(jobs.numbered_feed(spark, str(tmp_path)), F.lit(offset), size)
    assert got.count() == 180 - offset
    assert sorted(got.select(want.columns).collect(), key=lambda r: r.ordinal) == sorted(want.collect(), key=lambda r: r.ordinal)
    per_chunk = want.groupBy("chunk_no").agg(F.count(F.lit(1)), F.max("ordinal") + 1, F.max("landed_at"))
    assert sorted(chunks.collect()) == sorted(per_chunk.collect())


def test_readers_of_a_derived_table_load_only_their_columns(spark):
    table = inputs.materialized(spark.range(5).selectExpr("id", "cast(id as string) name"))
    assert "ReadSchema: struct<id:bigint>" in plan_of(table.select("id"))
    assert sorted(table.collect()) == [(i, str(i)) for i in range(5)]

"""Batch jobs that write: ingest, weight snapshots, detection runs, exports and the producer.

Every job writes its tables under a folder it is given, by default a fresh
folder under the shared working folder (``spark.checkpoint.dir``). Writes are
append-only parts or new versions, never an overwrite of what the same plan
reads, and each job can be rerun after a stop without losing or repeating
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift import schemas
from paysift.functions.ordinals import running_total
from paysift.operators import findings as D
from paysift.operators import rules as R
from paysift.operators.ingest import new_transactions, weight_snapshot
from paysift.plans import inputs
from paysift.plans.rules import RULE_CTES
from paysift.session import new_run_dir, path_exists
from paysift.sources import csv_files, store, tables
from paysift.streaming.consumer import ChunkConsumer, ConsumerState
from paysift.streaming.publications import next_offset, publish

# ---------------------------------------------------------------- ingest


def append_new_transactions(spark: SparkSession, store_path: str, feed: DataFrame, now) -> DataFrame:
    """Store the feed's transaction ids that are not stored yet (first arrival wins).

    Returns the appended rows; a rerun over the same feed appends nothing.
    """
    existing = store.read_table(spark, store_path, schemas.TRANSACTIONS_SCHEMA)
    fresh = new_transactions(existing, feed, now)
    number = store.next_part(spark, store_path)
    return spark.read.parquet(store.write_part(fresh, store_path, number))


def transactions_backfill(spark: SparkSession, data_dir: str, store_path: str | None = None,
                          now=None) -> DataFrame:
    """Batch ingest of every landed line into the stored transactions table.

    ``now`` (default: the feed clock) stamps processed_at. Returns the whole
    stored table.
    """
    path = store_path or new_run_dir(spark, "transactions")
    feed = tables.payment_feed(spark, data_dir)
    append_new_transactions(spark, path, feed, inputs.feed_clock(spark, data_dir) if now is None else now)
    return store.read_table(spark, path, schemas.TRANSACTIONS_SCHEMA)


def transactions_insert_ignore(spark: SparkSession, data_dir: str, cut: str = "2024-07-01 00:00:00",
                               now=None, store_path: str | None = None) -> DataFrame:
    """Store lines landed before ``cut``, then append those landed after it.

    Returns the appended rows: one per id not stored before, carrying its
    earliest line after the cut.
    """
    path = store_path or new_run_dir(spark, "transactions")
    now = inputs.feed_clock(spark, data_dir) if now is None else now
    feed = tables.payment_feed(spark, data_dir)
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    if not store.part_numbers(spark, path):
        append_new_transactions(spark, path, feed.where(F.col("landed_at") < cut_ts), now)
    return append_new_transactions(spark, path, feed.where(F.col("landed_at") >= cut_ts), now)


def importance_upsert(spark: SparkSession, data_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Rebuild the weight snapshot from all weight loads and write it as a new version."""
    root = snapshot_root or new_run_dir(spark, "weights")
    snapshot = weight_snapshot(tables.importance_feed(spark, data_dir))
    number = store.next_part(spark, root)
    return spark.read.parquet(store.write_part(snapshot, root, number))


def latest_weights(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The newest complete weight snapshot version (empty when none)."""
    parts = store.part_numbers(spark, snapshot_root)
    if not parts:
        return spark.createDataFrame([], schemas.WEIGHTS_SCHEMA)
    return spark.read.parquet(store.part_path(snapshot_root, parts[-1]))

# ---------------------------------------------------------------- detection


def batch_detect_run(spark: SparkSession, data_dir: str, start=None, now=None, now_utc=None,
                     work_dir: str | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Evaluate all three rules once and append the new findings to the finding log.

    An export or a report given the same ``work_dir`` sees them.

    ``now_utc`` defaults to the feed clock; ``now`` and ``start`` default to
    its India wall-clock time. The summary is materialized once and read by
    all three rules; a caller that has one passes it as ``summary``. Returns
    the appended log rows; a second run appends none.
    """
    root = work_dir or new_run_dir(spark, "findings")
    path = f"{root}/{inputs.FINDINGS}"
    now_utc = inputs.feed_clock(spark, data_dir) if now_utc is None else now_utc
    now = D.ist_now(now_utc) if now is None else now
    start = now if start is None else start
    if summary is None:
        summary = inputs.summary(spark, data_dir, materialize=True)
    log = inputs.log(spark, data_dir, root)
    fresh = R.detect_all(summary, inputs.weights(spark, data_dir, materialize=True), log)
    rows = D.stamp_findings(fresh, log, start, now, now_utc)
    number = store.next_part(spark, path)
    return spark.read.parquet(store.write_part(rows, path, number))


def export_pending(spark: SparkSession, log: DataFrame, out_dir: str, state_dir: str,
                   size: int = 50) -> DataFrame:
    """Export unexported findings as CSV files of at most ``size`` rows and mark them.

    A run records its plan (ids and file numbers), writes the files, and then
    records the ids as exported. If a run stopped before that last step, its plan
    is carried out first, rewriting the same folder, and then whatever else is
    pending is exported. So nothing is exported twice or left over. Returns the rows
    exported by this call; file numbers count on from those of a finished plan.
    """
    plans, marks = f"{state_dir}/plans", f"{state_dir}/exported"

    def carry_out(number: int) -> DataFrame:
        plan = spark.read.parquet(store.part_path(plans, number))
        csv_files.write_detection_files(plan, f"{out_dir}/run={number:05d}")
        store.write_part(plan.select("id"), marks, number)
        return plan

    done = set(store.part_numbers(spark, marks))
    resumed = [carry_out(n) for n in store.part_numbers(spark, plans) if n not in done]
    exported = store.read_table(spark, marks, schemas.IDS_SCHEMA)
    pending = log.where(~F.col("uploaded_to_s3")).join(exported, "id", "left_anti")
    files = max((plan.agg(F.coalesce(F.max("file_no"), F.lit(0))).first()[0] for plan in resumed), default=0)
    number = store.next_part(spark, plans)
    batches = D.export_batches(pending, size)
    store.write_part(batches.withColumn("file_no", (F.col("file_no") + files).cast("int")), plans, number)
    out = carry_out(number)
    for plan in resumed:
        out = plan.unionByName(out)
    return out.drop("_rank")


def detection_export_run(spark: SparkSession, data_dir: str, size: int = 50,
                         work_dir: str | None = None) -> DataFrame:
    """Export every unexported finding of the log in CSV files of at most ``size``, oldest first.

    That includes findings that ``batch_detect_run`` appended under ``work_dir``.
    """
    root = work_dir or new_run_dir(spark, "export")
    return export_pending(spark, inputs.log(spark, data_dir, root), f"{root}/files", f"{root}/state", size)

# ---------------------------------------------------------------- producer


def numbered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed lines, repeats kept, with their 0-based ordinal in arrival order.

    Arrival order is (landed_at, chunk_id, line_no), so a line's ordinal is the
    number of lines in earlier landings plus its rank within its landing. The
    first part is a running total over one row per landing; the second a
    window per landing. The join and the window share one shuffle of the feed
    by landing, and nothing the size of the feed is checkpointed.
    """
    feed = tables.payment_feed(spark, data_dir)
    landing = ["landed_at", "chunk_id"]
    sizes = feed.groupBy(*landing).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_total(sizes, [F.col(c) for c in landing], "_n", "_first").drop("_n")
    rank = Window.partitionBy(*landing).orderBy("line_no")
    return (feed.join(offsets, landing)
            .withColumn("ordinal", F.col("_first") + F.row_number().over(rank) - 1)
            .drop("_first"))


def chunk_lines(numbered: DataFrame, offset, size: int) -> DataFrame:
    """Lines at or past ``offset`` with their chunk number and line within the chunk."""
    k = F.col("ordinal") - offset
    return numbered.where(k >= 0).select(
        "*", (F.floor(k / size) + 1).cast("int").alias("chunk_no"),
        (k % size + 1).cast("int").alias("line_in_chunk"))


def arrival_chunks(spark: SparkSession, data_dir: str, offset: int, size: int) -> tuple[DataFrame, DataFrame]:
    """The feed past ``offset`` in chunks of ``size`` lines: the lines, dealt by chunk, and one row per chunk.

    The lines have the columns and numbers of ``chunk_lines`` over ``numbered_feed``, but
    whole lines are shuffled once, straight to their chunk. Lines are first counted in
    blocks of consecutive line numbers, a tenth of a chunk each, whose running total says
    which chunk a block belongs to. One that lies across a border goes to both chunks, and
    each keeps its own part. The blocks, one row each, are sent to every task.
    """
    block = ["landed_at", "chunk_id", "_block"]
    number = F.coalesce("line_no", F.lit(-2**31)).cast("long") - 1
    feed = tables.payment_feed(spark, data_dir).withColumn("_block", F.floor(number / max(1, size // 10)))
    sizes = feed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    first, end = F.col("_first"), F.col("_first") + F.col("_n")
    of_chunk = F.sequence(F.greatest(F.floor((first - offset) / size), F.lit(0)), F.floor((end - 1 - offset) / size))
    blocks = (running_total(sizes, [F.col(c) for c in block], "_n", "_first").where(end > offset)
              .select("*", F.explode(of_chunk).alias("_k")).withColumn("chunk_no", (F.col("_k") + 1).cast("int")))

    # Copies of a line are alike; all fields put them in one order, so that two chunks never keep the same one.
    rank = F.row_number().over(Window.partitionBy("chunk_no", *block).orderBy("line_no", *schemas.FEED_SOURCE_COLUMNS))
    k = F.col("ordinal") - offset
    lines = (feed.join(F.broadcast(blocks.select(*block, "_first", "_k", "chunk_no")), block).repartition("chunk_no")
             .withColumn("ordinal", first + rank - 1).where(F.floor(k / size) == F.col("_k"))
             .withColumn("line_in_chunk", (k % size + 1).cast("int")).drop("_block", "_first", "_k"))

    start = F.col("_k") * size + offset
    upto = F.least(end, start + size)
    chunks = blocks.where("landed_at is not null and chunk_id is not null").groupBy("chunk_no").agg(
        F.sum(upto - F.greatest(first, start)).alias("lines"), F.max(upto).alias("next_row"),
        F.max("landed_at").alias("landed_at"))
    return lines, chunks


def chunk_export(spark: SparkSession, data_dir: str, size: int = 10000,
                 out_dir: str | None = None) -> DataFrame:
    """Cut the feed in arrival order into CSV chunks of ``size`` lines, numbered from 1."""
    out = out_dir or new_run_dir(spark, "chunks")
    csv_files.write_chunk_files(arrival_chunks(spark, data_dir, 0, size)[0], out, dealt=True)
    lines = chunk_lines(numbered_feed(spark, data_dir), F.lit(0), size)
    return lines.select("chunk_no", "line_in_chunk", "transaction_id", "chunk_id", "line_no")


def chunk_scan(spark: SparkSession, data_dir: str, size: int = 10000,
               out_dir: str | None = None) -> DataFrame:
    """Write the chunk files of the feed, then read every file back as text rows."""
    out = out_dir or new_run_dir(spark, "chunks")
    csv_files.write_chunk_files(arrival_chunks(spark, data_dir, 0, size)[0], out, dealt=True)
    return csv_files.read_chunk_files(spark, out)


def progress_with(spark: SparkSession, data_dir: str, progress_path: str) -> DataFrame:
    """The producer's progress log plus rows appended under ``progress_path``."""
    return tables.progress_log(spark, data_dir).unionByName(
        store.read_table(spark, progress_path, schemas.PROGRESS_SCHEMA))


def publish_from_offset(spark: SparkSession, data_dir: str, size: int, work_dir: str,
                        now=None) -> tuple[DataFrame, DataFrame]:
    """Publish feed lines past the saved offset as chunks, then save the new offset.

    A run stopped between the publication log and the progress row is finished
    first: the log holds the offset after each chunk. Returns the published lines
    with chunk_no, line_in_chunk and ordinal, and the rows added to the log.
    """
    progress_path = f"{work_dir}/progress"

    def save(offset: int) -> None:
        next_row = progress_with(spark, data_dir, progress_path).select(
            (F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("id"),
            F.lit(offset).cast("long").alias("last_processed_row"),
            (F.localtimestamp() if now is None else F.lit(now).cast("timestamp_ntz"))
            .alias("updated_at"))
        store.write_part(next_row, progress_path, store.next_part(spark, progress_path))

    progress = progress_with(spark, data_dir, progress_path)
    saved = D.latest_progress(progress, F.lit(None)).select("last_processed_row").first()[0]
    logged = next_offset(spark, work_dir)
    if logged > saved:
        save(logged)
        saved = logged
    logged_now = publish(spark, *arrival_chunks(spark, data_dir, saved, size), saved, work_dir)
    end = logged_now.agg(F.max("next_row")).first()[0]
    if end is not None:
        save(end)
    return chunk_lines(numbered_feed(spark, data_dir), F.lit(saved), size), logged_now


def incremental_chunk_export(spark: SparkSession, data_dir: str, size: int = 10000,
                             work_dir: str | None = None) -> DataFrame:
    """Publish only lines past the producer's saved offset, then record the new offset."""
    root = work_dir or new_run_dir(spark, "producer")
    lines, _ = publish_from_offset(spark, data_dir, size, root)
    return lines.select("chunk_no", "line_in_chunk", "ordinal", "transaction_id")


def producer_run(spark: SparkSession, data_dir: str, size: int = 10000,
                 work_dir: str | None = None) -> DataFrame:
    """Producer: write the weight snapshot, publish new chunks, save the offset.

    Returns one row per published chunk: chunk_no, first_row, row_count.
    """
    root = work_dir or new_run_dir(spark, "producer")
    importance_upsert(spark, data_dir, f"{root}/weights")
    _, chunks = publish_from_offset(spark, data_dir, size, root)
    # The log counts chunks on from earlier runs; a chunk's folder has its number in this one.
    return chunks.select(F.substring_index("folder", "=", -1).cast("int").alias("chunk_no"),
                         (F.col("next_row") - F.col("lines")).alias("first_row"), F.col("lines").alias("row_count"))


TRANSACTIONS_BACKFILL_SQL = inputs.STORED_SQL + "\nSELECT * FROM stored"

IMPORTANCE_UPSERT_SQL = "WITH " + inputs.WEIGHTS_SQL + "\nSELECT * FROM weights"

_ARRIVAL_ORDINAL_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, chunk_id, line_no) - 1 AS ordinal
  FROM payment_feed
)"""

CHUNK_EXPORT_SQL = _ARRIVAL_ORDINAL_SQL + """
SELECT CAST(ordinal // 10000 + 1 AS INTEGER) AS chunk_no,
       CAST(ordinal % 10000 + 1 AS INTEGER) AS line_in_chunk,
       transaction_id, chunk_id, line_no
FROM numbered"""

INCREMENTAL_CHUNK_EXPORT_SQL = _ARRIVAL_ORDINAL_SQL + """,
saved AS (SELECT coalesce((SELECT last_processed_row FROM progress_log ORDER BY id DESC LIMIT 1), 0) AS o)
SELECT CAST((ordinal - o) // 10000 + 1 AS INTEGER) AS chunk_no,
       CAST((ordinal - o) % 10000 + 1 AS INTEGER) AS line_in_chunk,
       ordinal, transaction_id
FROM numbered, saved WHERE ordinal >= o"""

PRODUCER_RUN_SQL = _ARRIVAL_ORDINAL_SQL + """,
saved AS (SELECT coalesce((SELECT last_processed_row FROM progress_log ORDER BY id DESC LIMIT 1), 0) AS o)
SELECT CAST((ordinal - o) // 10000 + 1 AS INTEGER) AS chunk_no, min(ordinal) AS first_row,
       count(*) AS row_count
FROM numbered, saved WHERE ordinal >= o GROUP BY 1"""

CHUNK_SCAN_SQL = _ARRIVAL_ORDINAL_SQL + """
SELECT CAST(ordinal // 10000 + 1 AS INTEGER) AS chunk_no,
       CAST(ordinal % 10000 + 1 AS INTEGER) AS line_in_chunk,
       nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
       nullif(customer_name, '') AS customer_name, nullif(gender, '') AS gender,
       nullif(merchant_id, '') AS merchant_id, nullif(transaction_type, '') AS transaction_type,
       nullif(transaction_amount, '') AS transaction_amount,
       nullif(transaction_date, '') AS transaction_date
FROM numbered"""

DETECTION_EXPORT_RUN_SQL = """
SELECT id, CAST((rank - 1) // 50 + 1 AS INTEGER) AS file_no,
       coalesce(strftime(y_start_time, '%Y-%m-%d %H:%M:%S'), '') AS y_start_time,
       coalesce(strftime(detection_time, '%Y-%m-%d %H:%M:%S'), '') AS detection_time,
       coalesce(pattern_id, '') AS pattern_id, coalesce(action_type, '') AS action_type,
       coalesce(customer_name, '') AS customer_name, coalesce(merchant_id, '') AS merchant_id
FROM (SELECT *, row_number() OVER (ORDER BY created_at, id) AS rank
      FROM finding_log WHERE NOT uploaded_to_s3)"""

BATCH_DETECT_RUN_SQL = RULE_CTES + """,
fresh AS (SELECT * FROM upgrade UNION ALL SELECT * FROM child UNION ALL SELECT * FROM dei),
clock AS (SELECT max(landed_at) AS now_utc FROM payment_feed)
SELECT (SELECT coalesce(max(id), 0) FROM finding_log)
         + row_number() OVER (ORDER BY pattern_id, customer_name, merchant_id) AS id,
       now_utc + INTERVAL '5 hours 30 minutes' AS y_start_time,
       now_utc + INTERVAL '5 hours 30 minutes' AS detection_time,
       pattern_id, action_type, customer_name, merchant_id,
       false AS uploaded_to_s3, now_utc AS created_at
FROM fresh, clock"""


def findings_per_chunk(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       rule_params: dict | None = None) -> DataFrame:
    """New findings per chunk and rule when the rules run after every chunk of the feed.

    The whole feed is evaluated as one batch of chunks in arrival order, with
    the same per-chunk evaluation the stream uses, so the counts sum to the
    stream's findings.
    """
    root = work_dir or new_run_dir(spark, "prefix")
    state = ConsumerState(root)
    consumer = ChunkConsumer(state, weights=inputs.weights(spark, data_dir),
                             base_log=tables.finding_log(spark, data_dir),
                             stages=frozenset({"ingest", "summary", "detect"}),
                             rule_params=dict(rule_params or {}))
    consumer(tables.payment_feed(spark, data_dir), 0)
    found = spark.read.parquet(store.part_path(state.findings, 0))
    return found.groupBy("chunk_id", "pattern_id").agg(F.count(F.lit(1)).alias("new_findings"))


def source_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """The transactions and weights CSVs of a source folder, found by name ignoring case.

    The transactions file is required; the weights file may be absent, in
    which case every weight counts as 0 downstream. Columns are renamed from
    the CSV headers to the table names and kept as text.
    """
    tx = csv_files.named_csv(spark, folder, "transactions.csv", required=True)
    tx = tx.select(*[F.col(h).alias(c) for c, h in
                     zip(schemas.FEED_SOURCE_COLUMNS, schemas.FEED_CSV_HEADER) if h in tx.columns])
    weights = csv_files.named_csv(spark, folder, "customerimportance.csv", required=False)
    if weights is not None:
        weights = weights.select(*[F.col(h).alias(c) for c, h in zip(
            ["customer_id", "transaction_type", "weightage"], schemas.IMPORTANCE_CSV_HEADER)])
    return tx, weights


def prefix_findings_sql(min_merchant_tx: int = 50000, min_tx: int = 80, max_avg: int = 23,
                min_female: int = 100) -> str:
    """Findings after every chunk prefix (CTE "emitted": rule, name, merchant, chunk_id)."""
    return f"""
WITH first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY landed_at, chunk_id, line_no) AS rn
    FROM payment_feed) WHERE rn = 1
),
chunk_order AS (
  SELECT chunk_id, row_number() OVER (ORDER BY min(landed_at), chunk_id) AS pos
  FROM payment_feed GROUP BY chunk_id
),
stored AS (
  SELECT transaction_id, {inputs.NORMALIZED_COLUMNS_SQL}, c.pos
  FROM first_lines f JOIN chunk_order c USING (chunk_id)
),
{inputs.WEIGHTS_SQL},
child_delta AS (
  SELECT customer_name, merchant_id, pos, count(*) AS n, count(transaction_amount) AS ac,
         coalesce(sum(transaction_amount), 0) AS s
  FROM stored GROUP BY ALL
),
child_running AS (
  SELECT customer_name, merchant_id, pos,
         sum(n) OVER w AS n, sum(ac) OVER w AS ac, sum(s) OVER w AS s
  FROM child_delta
  WINDOW w AS (PARTITION BY customer_name, merchant_id ORDER BY pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
child_first AS (
  SELECT 'PatId2' AS pattern_id, 'CHILD' AS action_type, customer_name, merchant_id, min(pos) AS pos
  FROM child_running WHERE n >= {min_tx} AND ac > 0 AND s < {max_avg} * ac GROUP BY ALL
),
triples AS (
  SELECT merchant_id, customer_id, gender, min(pos) AS pos FROM stored GROUP BY ALL
),
dei_delta AS (
  SELECT merchant_id, pos, count(*) FILTER (WHERE upper(gender) = 'FEMALE') AS f,
         count(*) FILTER (WHERE upper(gender) = 'MALE') AS m
  FROM triples GROUP BY ALL
),
dei_running AS (
  SELECT merchant_id, pos, sum(f) OVER w AS f, sum(m) OVER w AS m
  FROM dei_delta
  WINDOW w AS (PARTITION BY merchant_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dei_first AS (
  SELECT 'PatId3' AS pattern_id, 'DEI-NEEDED' AS action_type, '' AS customer_name, merchant_id,
         min(pos) AS pos
  FROM dei_running WHERE f > {min_female} AND m > f GROUP BY ALL
),
merchant_running AS (
  SELECT merchant_id, pos, sum(count(*)) OVER (PARTITION BY merchant_id ORDER BY pos
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM stored GROUP BY merchant_id, pos
),
checkpoints AS (
  SELECT merchant_id, pos AS at_pos FROM merchant_running WHERE total > {min_merchant_tx}
),
per_type AS (
  SELECT c.merchant_id, c.at_pos, s.customer_id, s.customer_name, s.transaction_type,
         count(*) AS n
  FROM checkpoints c JOIN stored s ON s.merchant_id = c.merchant_id AND s.pos <= c.at_pos
  GROUP BY ALL
),
profile AS (
  SELECT p.merchant_id, p.at_pos, p.customer_id, p.customer_name, sum(p.n) AS total_transactions,
         CAST(sum(coalesce(CAST(w.weightage * 100 AS BIGINT), 0)) AS DOUBLE)
           / CAST(count(*) * 100 AS DOUBLE) AS avg_weightage
  FROM per_type p LEFT JOIN weights w
    ON p.customer_id = w.customer_id AND p.transaction_type = w.transaction_type
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, at_pos ORDER BY total_transactions) - 1 AS rt,
         row_number() OVER (PARTITION BY merchant_id, at_pos ORDER BY avg_weightage) - 1 AS rw,
         count(*) OVER (PARTITION BY merchant_id, at_pos) AS k
  FROM profile
),
cut AS (
  SELECT merchant_id, at_pos,
         max(CASE WHEN rt = floor(0.9 * (k - 1)) THEN CAST(total_transactions AS DOUBLE) END) AS t0,
         max(CASE WHEN rt = floor(0.9 * (k - 1)) + 1 THEN CAST(total_transactions AS DOUBLE) END) AS t1,
         max(CASE WHEN rw = floor(0.1 * (k - 1)) THEN avg_weightage END) AS w0,
         max(CASE WHEN rw = floor(0.1 * (k - 1)) + 1 THEN avg_weightage END) AS w1,
         max(CAST(0.9 * (k - 1) - floor(0.9 * (k - 1)) AS DOUBLE)) AS ft,
         max(CAST(0.1 * (k - 1) - floor(0.1 * (k - 1)) AS DOUBLE)) AS fw
  FROM ranked GROUP BY ALL
),
upgrade_first AS (
  SELECT 'PatId1' AS pattern_id, 'UPGRADE' AS action_type, p.customer_name, p.merchant_id,
         min(p.at_pos) AS pos
  FROM profile p JOIN cut c USING (merchant_id, at_pos)
  WHERE p.total_transactions >= CASE WHEN c.t1 IS NULL THEN c.t0 ELSE c.t0 + c.ft * (c.t1 - c.t0) END
    AND p.avg_weightage <= CASE WHEN c.w1 IS NULL THEN c.w0 ELSE c.w0 + c.fw * (c.w1 - c.w0) END
  GROUP BY ALL
),
hits AS (
  SELECT * FROM upgrade_first UNION ALL SELECT * FROM child_first UNION ALL SELECT * FROM dei_first
),
emitted AS (
  SELECT h.pattern_id, h.action_type, h.customer_name, h.merchant_id, c.chunk_id
  FROM hits h JOIN chunk_order c USING (pos)
  WHERE NOT EXISTS (
    SELECT 1 FROM finding_log d WHERE d.pattern_id = h.pattern_id AND d.merchant_id = h.merchant_id
      AND (h.pattern_id = 'PatId3' OR d.customer_name = h.customer_name))
)"""


# New findings per chunk and rule when the rules run after every chunk prefix.
FINDINGS_PER_CHUNK_SQL = prefix_findings_sql() + """
SELECT chunk_id, pattern_id, count(*) AS new_findings FROM emitted GROUP BY ALL"""

# Ids first landed at or after the cut, with their earliest line after it.
TRANSACTIONS_INSERT_IGNORE_SQL = f"""
WITH incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY landed_at, chunk_id, line_no) AS rn
    FROM payment_feed WHERE landed_at >= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1
)
SELECT transaction_id, {inputs.NORMALIZED_COLUMNS_SQL},
       (SELECT max(landed_at) FROM payment_feed) AS processed_at
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM payment_feed p
                  WHERE p.landed_at < TIMESTAMP '2024-07-01 00:00:00'
                    AND p.transaction_id = i.transaction_id)"""


def _parts_with_run(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every complete part of a table, with the part number as ``run``."""
    out = spark.createDataFrame([], T.StructType(list(schema.fields)
                                                 + [T.StructField("run", T.IntegerType())]))
    for n in store.part_numbers(spark, path):
        part = spark.read.schema(schema).parquet(store.part_path(path, n))
        out = out.unionByName(part.withColumn("run", F.lit(n)))
    return out


def audit_export(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile an export folder: per run and file, planned, written and marked rows.

    ``root`` is the work folder of ``detection_export_run``. Files are read
    back from storage, so a file lost or cut short after a stop shows as a
    difference between ``planned`` and ``in_file``.
    """
    ids = T.StructType([T.StructField("id", T.LongType())])
    planned = _parts_with_run(spark, f"{root}/state/plans",
                              T.StructType(ids.fields + [T.StructField("file_no", T.IntegerType())]))
    marked = _parts_with_run(spark, f"{root}/state/exported", ids)
    if path_exists(spark, f"{root}/files"):
        files = (spark.read.options(**csv_files.CSV_READ_OPTIONS).csv(f"{root}/files")
                 .groupBy("run", "file_no").agg(F.count(F.lit(1)).alias("in_file")))
    else:
        files = spark.createDataFrame([], "run int, file_no int, in_file long")
    per_file = planned.groupBy("run", "file_no").agg(F.count(F.lit(1)).alias("planned"))
    marks = (planned.join(marked, ["run", "id"], "left_semi")
             .groupBy("run", "file_no").agg(F.count(F.lit(1)).alias("marked")))
    return (per_file.join(files, ["run", "file_no"], "full").join(marks, ["run", "file_no"], "left")
            .select(F.col("run").cast("int").alias("run"), F.col("file_no").cast("int").alias("file_no"),
                    F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
                    F.coalesce("in_file", F.lit(0)).cast("long").alias("in_file"),
                    F.coalesce("marked", F.lit(0)).cast("long").alias("marked")))


def export_audit(spark: SparkSession, data_dir: str, size: int = 50,
                 work_dir: str | None = None) -> DataFrame:
    """Export the unexported findings, then reconcile the export per file."""
    root = work_dir or new_run_dir(spark, "export")
    detection_export_run(spark, data_dir, size, root).count()
    return audit_export(spark, root)


# After one export run: one file per 50 pending findings, all written and marked.
EXPORT_AUDIT_SQL = """
SELECT 0 AS run, CAST((rank - 1) // 50 + 1 AS INTEGER) AS file_no, count(*) AS planned,
       count(*) AS in_file, count(*) AS marked
FROM (SELECT row_number() OVER (ORDER BY created_at, id) AS rank
      FROM finding_log WHERE NOT uploaded_to_s3)
GROUP BY 2"""

"""The streaming consumer: ingest landed chunks, keep the summary current, detect, export.

Landed chunk files are read with Structured Streaming's file source, oldest
first, a bounded number of files per micro-batch. (``streaming.publications``
feeds it the producer's files in the order of their publication.) The stream's
state holds every transaction id seen so far, so which ids of a micro-batch are
new is a look-up per id, however many are stored. Each micro-batch runs one
``foreachBatch`` call that:

1. drops chunks already processed (a chunk read again changes nothing);
2. stores the new transaction ids, the first arrival winning (ingest);
3. writes the summary of the new rows as a delta of the customer-merchant
   summary, and every ``summary_compact_every`` batches a compacted full
   version, so a batch writes in proportion to its own size (summary);
4. finds, for every rule, the first chunk of the batch after which a finding
   holds, drops findings already logged or emitted, numbers and appends
   them to the finding log (detect);
5. exports pending findings per chunk in CSV files of at most ``export_size``
   and records them as exported (export).

Every table is append-only with one part folder per micro-batch, named by
the batch id. A batch reads only parts of earlier batches and overwrites its
own, so a batch replayed after a failure writes the same rows again and a
restart from the checkpoint neither loses nor repeats anything. There is no
watermark: every row counts whenever it arrives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from paysift import schemas
from paysift.functions.distinct import id_bits
from paysift.functions.ordinals import with_ordinal
from paysift.operators import findings as D
from paysift.operators import prefix
from paysift.operators.ingest import chunk_quality, first_arrivals, normalize_transactions
from paysift.operators.reports import amount_band
from paysift.operators.summary import customer_merchant_summary, merge_summaries
from paysift.session import shared_dir
from paysift.sources import csv_files, store

ALL_STAGES = frozenset({"ingest", "summary", "detect", "export", "quality", "lines", "histogram", "totals"})

STORED_SCHEMA = T.StructType(list(schemas.TRANSACTIONS_SCHEMA.fields) + [
    T.StructField("chunk_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("pos", T.LongType())])
CHUNKS_SCHEMA = T.StructType([T.StructField("chunk_id", T.LongType()),
                              T.StructField("landed_at", T.TimestampNTZType()),
                              T.StructField("pos", T.LongType())])
SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in schemas.SUMMARY_KEYS] + [
    T.StructField("rows", T.LongType()), T.StructField("amount_count", T.LongType()),
    T.StructField("amount_sum", schemas.SUM_TYPE)])
FINDINGS_SCHEMA = T.StructType(list(schemas.FINDING_LOG_SCHEMA.fields) + [
    T.StructField("chunk_id", T.LongType())])
EXPORTED_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                                T.StructField("chunk_id", T.LongType()),
                                T.StructField("file_no", T.IntegerType())])
QUALITY_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in
      ["lines", "missing_customer", "missing_merchant", "bad_amount", "bad_date"]]])
LINES_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()),
                             T.StructField("lines", T.LongType())])
TOTALS_SCHEMA = T.StructType([T.StructField("transactions", T.LongType())])
HISTOGRAM_SCHEMA = T.StructType([T.StructField("amount_range", T.StringType()),
                                 T.StructField("count", T.LongType())])


@dataclass
class ConsumerState:
    """Folders of the consumer's tables under one root."""
    root: str

    def __getattr__(self, name: str) -> str:
        if name in {"chunks", "transactions", "summary", "summary_delta", "hits", "findings",
                    "exported", "new_ids", "inbox",
                    "quality", "lines", "histogram", "totals", "ids"}:
            return f"{self.root}/{name}"
        raise AttributeError(name)

    @property
    def export_files(self) -> str:
        return f"{self.root}/export_files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


@dataclass
class ChunkConsumer:
    """The ``foreachBatch`` function of the consumer stream.

    ``weights`` may be a function that gives the weights as they stood at a time; a
    micro-batch then uses those of its last landing.
    """
    state: ConsumerState
    weights: DataFrame | Callable[[dt.datetime], DataFrame] | None = None
    base_log: DataFrame | None = None
    stages: frozenset = field(default_factory=lambda: ALL_STAGES)
    export_size: int = 50
    start_utc: str | None = None
    rule_params: dict = field(default_factory=dict)
    summary_compact_every: int = 8

    def consume_files(self, keys: DataFrame, batch_id: int) -> None:
        """Process the files of a micro-batch, given its keys as ``unseen_keys`` makes them."""
        spark = keys.sparkSession
        shared_dir(spark)
        keys = spark.read.parquet(store.write_part(keys, self.state.new_ids, int(batch_id)))
        files = [unquote(r.key) for r in keys.where("of_file").select("key").collect()]  # one a landed file
        lines = (spark.read.schema(schemas.FEED_SCHEMA).parquet(*sorted(files)) if files
                 else store.empty_table(spark, schemas.FEED_SCHEMA))
        self(lines, batch_id, keys.where("not of_file").select("key"))

    def __call__(self, batch: DataFrame, batch_id: int, new_ids: DataFrame | None = None) -> None:
        """Process the lines of a micro-batch.

        ``new_ids`` (key) are the ids that no earlier batch had. Without them, the
        ids of all stored transactions are read to find out.
        """
        # The batch is read straight from its files each time a step needs it:
        # a columnar re-read is cheaper than caching, and a replay after a
        # failure reads the same files.
        spark = batch.sparkSession
        b = int(batch_id)
        shared_dir(spark)
        s = self.state
        seen = store.read_table(spark, s.chunks, CHUNKS_SCHEMA, below=b)
        # One row per chunk, so the lines stay where they are.
        lines = batch.join(F.broadcast(seen.select("chunk_id")), "chunk_id", "left_anti")
        positions = prefix.chunk_positions(lines)
        store.write_part(positions, s.chunks, b)
        positions = spark.read.parquet(store.part_path(s.chunks, b))
        batch_time = F.localtimestamp()
        if positions.isEmpty():
            return

        if "quality" in self.stages:
            store.write_part(chunk_quality(lines), s.quality, b)
        if "lines" in self.stages:
            counts = (lines.select("transaction_id", "chunk_id", "line_no").distinct()
                      .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("lines")))
            store.write_part(counts, s.lines, b)
        if not self.stages & {"ingest", "summary", "detect", "export", "histogram", "totals"}:
            return

        arrivals = lines.select(*schemas.FEED_SOURCE_COLUMNS, "chunk_id", "line_no", "landed_at")
        if new_ids is None:
            firsts = first_arrivals(arrivals)
            stored = store.read_table(spark, s.transactions, STORED_SCHEMA, below=b)
            known = stored.select("transaction_id").join(lines.select("transaction_id"),
                                                         "transaction_id", "left_semi")
            unseen = firsts.join(known, "transaction_id", "left_anti")
        else:
            # Ids as text that is never null: the lines are then dealt by id once, for both steps.
            firsts = first_arrivals(arrivals.withColumn("transaction_id", _never_null("transaction_id")))
            unseen = (firsts.join(new_ids.select(_never_null("key").alias("transaction_id")), "transaction_id", "left_semi")
                      .withColumn("transaction_id", F.expr("if(transaction_id = '', null, substring(transaction_id, 2))")))
        fresh = (normalize_transactions(unseen, batch_time)
                 .join(positions.select("chunk_id", "pos"), "chunk_id")
                 .select(*schemas.TRANSACTION_COLUMNS, "chunk_id", "line_no", "pos"))
        store.write_part(fresh, s.transactions, b)
        new_rows = spark.read.parquet(store.part_path(s.transactions, b))
        if new_ids is not None and new_rows.count() < new_ids.count():
            raise ValueError("a chunk processed earlier came again with new transactions: "
                             "all lines of a chunk must land in one file")

        if "histogram" in self.stages:
            hist = new_rows.groupBy(amount_band().alias("amount_range")).agg(
                F.count(F.lit(1)).alias("count"))
            store.write_part(hist, s.histogram, b)
        if "totals" in self.stages:
            store.write_part(new_rows.agg(F.count(F.lit(1)).alias("transactions")), s.totals, b)
            store.write_part(id_bits(new_rows, ["customer_id", "merchant_id"]), s.ids, b)
        if not self.stages & {"summary", "detect", "export"}:
            return

        prev, base_no = summary_as_of(spark, s, b)
        store.write_part(customer_merchant_summary(new_rows), s.summary_delta, b)
        if b - (-1 if base_no is None else base_no) >= self.summary_compact_every:
            delta = spark.read.parquet(store.part_path(s.summary_delta, b))
            store.write_part(merge_summaries(prev, delta), s.summary, b)
        if not self.stages & {"detect", "export"}:
            return

        base_log = self.base_log if self.base_log is not None else \
            store.empty_table(spark, schemas.FINDING_LOG_SCHEMA)
        changing = callable(self.weights)
        if changing:
            weights = self.weights(positions.agg(F.max("landed_at")).first()[0])
        else:
            weights = self.weights if self.weights is not None else \
                store.empty_table(spark, schemas.WEIGHTS_SCHEMA)
        emitted = store.read_table(spark, s.findings, FINDINGS_SCHEMA, below=b)
        hits = prefix.unreported(prefix.first_hits(prev, new_rows, weights, new_weights=changing,
                                                   **self.rule_params), base_log, emitted)
        # The hit search reads the whole summary; write its (small) result once.
        store.write_part(hits, s.hits, b)
        hits = spark.read.parquet(store.part_path(s.hits, b))
        numbered = with_ordinal(hits, [F.col("pos"), *[F.col(c) for c in schemas.FINDING_KEY]],
                                "_ord", start=1)
        all_log = base_log.select("id").unionByName(emitted.select("id"))
        start = F.lit(self.start_utc).cast("timestamp_ntz") if self.start_utc else batch_time
        rows = numbered.join(positions.select("chunk_id", "pos"), "pos").select(
            (F.col("_ord") + D.next_id(all_log)).alias("id"),
            D.ist_now(start).alias("y_start_time"),
            D.ist_now(batch_time).alias("detection_time"),
            *schemas.FINDING_COLUMNS,
            F.lit(False).alias("uploaded_to_s3"),
            batch_time.alias("created_at"),
            "chunk_id")
        store.write_part(rows, s.findings, b)
        if "export" not in self.stages:
            return

        cols = schemas.FINDING_LOG_COLUMNS + ["chunk_id"]
        pending = spark.read.parquet(store.part_path(s.findings, b)).select(
            *cols, F.lit(1).alias("_group"))
        # Whatever is logged and not yet exported goes out with the first chunk of the batch.
        exported = store.read_table(spark, s.exported, EXPORTED_SCHEMA, below=b).select("id")
        first_chunk = positions.agg(F.min_by("chunk_id", "pos")).scalar()
        backlog = (base_log.where(~F.col("uploaded_to_s3")).select(*schemas.FINDING_LOG_COLUMNS)
                   .unionByName(emitted.select(*schemas.FINDING_LOG_COLUMNS)).join(exported, "id", "left_anti")
                   .select(*schemas.FINDING_LOG_COLUMNS, first_chunk.alias("chunk_id"), F.lit(0).alias("_group")))
        pending = backlog.unionByName(pending)
        # Export position within each chunk's pending set: a distributed ordinal over
        # (chunk order, backlog first, created_at, id) minus the chunk's first ordinal,
        # so a large backlog is never ranked in one task.
        pending = pending.join(positions.select("chunk_id", "pos"), "chunk_id")
        numbered = with_ordinal(pending, [F.col("pos"), F.col("_group"), F.col("created_at"),
                                          F.col("id")], "_ord")
        starts = numbered.groupBy("chunk_id").agg(F.min("_ord").alias("_start"))
        ranked = (numbered.join(starts, "chunk_id")
                  .withColumn("_rank", F.col("_ord") - F.col("_start"))
                  .withColumn("file_no",
                              (F.floor(F.col("_rank") / self.export_size) + 1).cast("int")))
        files = D.format_detections(ranked, keep=("chunk_id", "file_no", "_rank"))
        csv_files.write_detection_files(
            files.withColumn("file_no", F.concat_ws("_", "chunk_id", "file_no")).drop("chunk_id"),
            f"{s.export_files}/batch={b:05d}")
        store.write_part(ranked.select("id", "chunk_id", "file_no"), s.exported, b)


def _never_null(column: str) -> Column:
    """A text with a mark before it, '' for null."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def summary_parts(spark: SparkSession, state: ConsumerState, below: int | None = None) -> tuple[list[str], int | None]:
    """Folders that together hold the summary as of the batches before ``below`` (all batches when None).

    They are the newest compacted version and the deltas of later batches. Also returns
    the batch number of that version (None when there is none).
    """
    bases = [n for n in store.part_numbers(spark, state.summary) if below is None or n < below]
    base_no = bases[-1] if bases else None
    deltas = [n for n in store.part_numbers(spark, state.summary_delta)
              if (below is None or n < below) and (base_no is None or n > base_no)]
    return ([store.part_path(state.summary, n) for n in bases[-1:]]
            + [store.part_path(state.summary_delta, n) for n in deltas]), base_no


def summary_as_of(spark: SparkSession, state: ConsumerState,
                  below: int | None = None) -> tuple[DataFrame, int | None]:
    """The rows of ``summary_parts`` and the batch number it gives.

    They are left unmerged: every reader sums the measures again, so keys may repeat.
    """
    parts, base_no = summary_parts(spark, state, below)
    if not parts:
        return store.empty_table(spark, SUMMARY_SCHEMA), base_no
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*parts), base_no


def unseen_keys(lines: DataFrame) -> DataFrame:
    """Of a stream of landed lines, the transaction ids that no line had before, and the files read.

    Columns: of_file, key. Spark keeps the keys in its state store, so a
    micro-batch costs in proportion to its own lines.
    """
    of_id = F.struct(F.lit(False).alias("of_file"), F.col("transaction_id").alias("key"))
    of_file = F.struct(F.lit(True).alias("of_file"), F.col("_metadata.file_path").alias("key"))
    first_row = F.col("_metadata.row_index") == 0
    return (lines.select(F.explode(F.when(first_row, F.array(of_id, of_file)).otherwise(F.array(of_id))).alias("k"))
            .select("k.*").dropDuplicates(["of_file", "key"]))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names another store.

    Spark's default store holds every id on the heap of the executors, beside the memory
    that joins and sorts count on. RocksDB holds them in local files, with bounded memory.
    A stream started from a checkpoint goes on with the store that it began with.
    """
    store_conf = "spark.sql.streaming.stateStore"
    wanted = {f"{store_conf}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{store_conf}.rocksdb.boundedMemoryUsage": "true"}
    added = {k: v for k, v in wanted.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def consumer_stream(spark: SparkSession, landing_dir: str, consumer: ChunkConsumer,
                    files_per_batch: int | None = None) -> DataStreamWriter:
    """The consumer over Parquet files with the feed's columns, ready to be started."""
    stream = spark.readStream.schema(schemas.FEED_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return (unseen_keys(stream.parquet(landing_dir)).writeStream.foreachBatch(consumer.consume_files)
            .option("checkpointLocation", consumer.state.checkpoint))


def run_consumer(spark: SparkSession, landing_dir: str, consumer: ChunkConsumer,
                 files_per_batch: int = 256) -> None:
    """Process every chunk file landed so far, then stop (restartable from the checkpoint).

    Files are taken oldest first, ``files_per_batch`` per micro-batch. All lines of
    a chunk must be in one file.
    """
    with state_on_disk(spark):
        query = consumer_stream(spark, landing_dir, consumer, files_per_batch).trigger(availableNow=True).start()
    query.awaitTermination()

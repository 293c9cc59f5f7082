"""CSV files: transaction chunks, detection exports and named input files.

Text goes out exactly as it is: no trimming, empty fields for null and '',
quotes doubled inside quoted fields, CRLF line ends where the export format
asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift import schemas

# Writer options that keep text byte-for-byte and follow the common CSV dialect.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reader options matching the writer; files are read whole so line order is known.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


def write_partitioned_csv(df: DataFrame, path: str, file_key: str, order: list[str],
                          line_sep: str = "\n", mode: str = "overwrite", tasks: int | None = None,
                          dealt: bool = False) -> None:
    """Write one CSV file per value of ``file_key`` (a ``file_key=value`` folder each).

    All rows of one file go to one task, sorted by ``order``; the key column
    and helper columns named with a leading underscore are not written. The files are
    dealt to ``tasks`` tasks, by default to as many as their size in bytes calls for, unless
    ``dealt`` says that ``df`` already has each file's rows in one partition.
    """
    if not dealt:
        df = df.repartition(tasks, file_key) if tasks else df.repartition(file_key)
    ordered = df.sortWithinPartitions(file_key, *order)
    (ordered.drop(*[c for c in ordered.columns if c.startswith("_")])
     .write.mode(mode).options(**CSV_WRITE_OPTIONS).option("lineSep", line_sep)
     .partitionBy(file_key).csv(path))


def write_chunk_files(lines: DataFrame, path: str, dealt: bool = False) -> None:
    """Transaction chunk files: the eight source fields under the CSV header names.

    ``lines`` holds chunk_no, line_in_chunk and the source columns; ``dealt`` as in
    ``write_partitioned_csv``.
    """
    out = lines.select(
        "chunk_no", F.col("line_in_chunk").alias("_line"),
        *[F.col(c).alias(h) for c, h in zip(schemas.FEED_SOURCE_COLUMNS, schemas.FEED_CSV_HEADER)])
    write_partitioned_csv(out, path, "chunk_no", ["_line"], dealt=dealt)


def read_chunk_files(spark: SparkSession, path: str) -> DataFrame:
    """Chunk files back as rows: chunk_no, line_in_chunk and the eight fields as text.

    Each file is read whole by one task, so its rows keep their order and
    consecutive ids; the line number is the id minus the file's smallest id. Those
    smallest ids are one row per file and go to every task, so the lines stay where they are.
    """
    schema = T.StructType([T.StructField(h, T.StringType()) for h in schemas.FEED_CSV_HEADER]
                          + [T.StructField("chunk_no", T.IntegerType())])
    raw = (spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_id")))
    first = raw.groupBy("_file").agg(F.min("_id").alias("_first"))
    return raw.join(F.broadcast(first), "_file").select(
        "chunk_no", (F.col("_id") - F.col("_first") + 1).cast("int").alias("line_in_chunk"),
        *[F.col(h).alias(c) for c, h in zip(schemas.FEED_SOURCE_COLUMNS, schemas.FEED_CSV_HEADER)])


def read_published_chunks(spark: SparkSession, root: str, published: DataFrame) -> DataFrame:
    """Feed lines of the chunk files that ``published`` lists (folder under ``root``, chunk_no, landed_at).

    chunk_id is the chunk's number and line_no the line in its file. Each file is
    read whole by one task, so its lines have rising ids.
    """
    folders = [f"{root}/{r.folder}" for r in published.select("folder").collect()]  # as many as the caller lists
    schema = T.StructType([T.StructField(h, T.StringType()) for h in schemas.FEED_CSV_HEADER])
    lines = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(folders).select(
        "*", F.regexp_extract(F.col("_metadata.file_path"), r"(from=\d+/chunk_no=\d+)/[^/]*$", 1).alias("folder"),
        F.monotonically_increasing_id().alias("_id"))
    before = F.min("_id").over(Window.partitionBy("folder"))
    return lines.withColumn("line_no", (F.col("_id") - before + 1).cast("int")).join(F.broadcast(published), "folder").select(
        *[F.col(h).alias(c) for c, h in zip(schemas.FEED_SOURCE_COLUMNS, schemas.FEED_CSV_HEADER)],
        F.lit(None).cast("string").alias("terminal_ref"), F.col("chunk_no").alias("chunk_id"), "line_no", "landed_at")


def write_detection_files(batches: DataFrame, path: str) -> None:
    """Detection export files, one per file_no, CRLF lines, with the export header.

    ``batches`` holds id, file_no and the six formatted text fields; rows are
    written in id order within the export order given by ``_rank`` when present.
    """
    order = "_rank" if "_rank" in batches.columns else "id"
    out = batches.select(
        "file_no", F.col(order).alias("_order"),
        *[F.col(c).alias(h) for c, h in zip(
            ["y_start_time", "detection_time", "pattern_id", "action_type", "customer_name",
             "merchant_id"], schemas.DETECTION_CSV_HEADER)])
    # Many small files take long to create but hold few bytes, so every core gets a share of them.
    write_partitioned_csv(out, path, "file_no", ["_order"], line_sep="\r\n",
                          tasks=out.sparkSession.sparkContext.defaultParallelism)


def named_csv(spark: SparkSession, folder: str, file_name: str, required: bool) -> DataFrame | None:
    """Read the CSV in ``folder`` whose name equals ``file_name`` ignoring case.

    The entry may be a single file or a folder of part files. All columns are
    read as text with the header. A missing required file is an error; a
    missing optional one gives None.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = [s.getPath().toString() for s in fs.listStatus(hpath)
               if s.getPath().getName().lower() == file_name.lower()] if fs.exists(hpath) else []
    if not matches:
        if required:
            raise FileNotFoundError(f"no {file_name} in {folder}")
        return None
    return spark.read.options(**CSV_READ_OPTIONS).csv(sorted(matches)[0])

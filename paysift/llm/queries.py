"""The corpus operators over a folder of tables, each with the settings used in production.

Every function takes a session and the folder, covers the whole table and
returns one row per document, page or neighbour. Tokenizer files are read from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.decontamination import benchmark_matches, is_contaminated
from paysift.llm.infilling import fill_in_middle, original_text
from paysift.llm.labels import in_fold
from paysift.llm.licenses import scan_licenses
from paysift.llm.mixing import mix_sources
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.nearest import encode_vectors, nearest
from paysift.llm.quality import score_quality, train_quality
from paysift.llm.repetition import collapse_repetition
from paysift.llm.sharding import assign_shards
from paysift.llm.tables import stored
from paysift.llm.token_counts import token_counts
from paysift.llm.token_store import read_token_files, write_token_files
from paysift.llm.toxicity import score_toxicity, train_toxicity
from paysift.llm.url_filter import Rule, judge_urls

SHARDS = 24
TOKEN_LIMIT = 512
END_ID = 2
PREDICTED = 0.3  #: score from which a text counts as labelled 1
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]

LICENSE_PHRASES = ["mit license", "apache license", "general public license"]  #: counted apart from other notices


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and the items it comes from."""
    found = benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document is in, by shingles of two words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids; place, length and checksum of each, as read back."""
    files = write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return read_token_files(files)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a fifth of the labels is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    index = stored(encode_vectors(_table(spark, folder, "embeddings")), "vector-codes")
    return nearest(index, F.col("vec_id") % 20 == 0, 20)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with near equal bytes in all shards."""
    placed = assign_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARDS, keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of each document, in the order in which it first takes them."""
    mixed = mix_sources(_table(spark, folder, "documents"), keep=["doc_id"])
    return (mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                         "copies", "moments")
            .sort(F.array_min("moments").asc_nulls_last(), "doc_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, keep=["page_id"]).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents name the most frequent licences, all licences they name, and how far these restrict reuse."""
    found = scan_licenses(_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("notices", lambda x: x.phrase.isin(LICENSE_PHRASES))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"), "expressions")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in documents: their number, the longest one, and checksums of all runs and of the rest."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (collapse_repetition(docs.select("doc_id", "text"), ["doc_id"]).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the example and of the restored text."""
    made = fill_in_middle(_table(spark, folder, "documents"), keep=["doc_id"])
    restored = original_text(F.col("example"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("example").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))

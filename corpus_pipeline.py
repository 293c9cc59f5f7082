"""From raw documents to a sharded training corpus.

Each stage takes the documents that the one before kept and is written as a
table before the next one starts, so a lost machine costs one stage at most.

A null text counts as empty and an empty table stays empty in every stage. Columns
beside doc_id, text and source pass through under any name, save ``MOMENT`` and those
that the last stage adds (size, text_crc32, shard, slot), which are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.decontamination import benchmark_matches, is_contaminated
from paysift.llm.mixing import mix_sources
from paysift.llm.near_duplicates import drop_near_duplicates
from paysift.llm.quality import score_quality, train_quality
from paysift.llm.sharding import assign_shards
from paysift.llm.tables import stored

SHARDS = 24
LEAST_QUALITY = 0.3
MOMENT = "training_moment"  #: added by the mix: when in the training a document is read, from 0 to 1

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_columns(stage: Stage) -> Stage:
    """A stage whose results keep the documents' other columns, whatever columns the stage itself makes."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = [c for c in docs.columns if c not in ("doc_id", "text", "source", MOMENT)]
        packed = docs.select("doc_id", "text", "source", F.struct(F.lit(0).alias("_"), *own).alias("_own"))
        out = stage(spark, packed, sf_dir)
        return out.select(*[F.col("_own")[c].alias(c) if c in own else F.col(c) for c in docs.columns if c != MOMENT],
                          *[c for c in out.columns if c == MOMENT])
    return run


@with_own_columns
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY)


@with_own_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@with_own_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(~is_contaminated())


@with_own_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with the moment of each; the last stage puts them in order."""
    return mix_sources(docs).withColumn(MOMENT, F.explode("moments"))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard and slot of each; the slots of a shard follow the training order, if there is one."""
    return assign_shards(docs, SHARDS, order=MOMENT if MOMENT in docs.columns else None).drop(MOMENT)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("benchmark text", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)

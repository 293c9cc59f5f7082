"""All pipeline stages in a row over small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(900)]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(240):
        text = " ".join(rng.choices(words, k=60)) if i % 4 else " ".join("$$ %% ## @@".split() * 12) + f" {i}"
        rows.append((i, text, "ab"[i % 2], float(i), f"m{i}", i))
    rows[41] = (41, rows[42][1], "b", 41.0, "m41", 41)
    rows[43] = (43, passage + " and more", "b", 43.0, "m43", 43)
    rows += [(300, None, None, None, None, None), (301, "", "a", 1.0, "m", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, moment string, items int")
    labels = docs.where("doc_id < 240").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).cache()
    assert out.columns == [*docs.columns, "size", "text_crc32", "shard", "slot"]
    kept = {r.doc_id for r in out.where("doc_id < 240").collect()}
    assert not kept & {0, 4, 8, 43} and len(kept & {41, 42}) <= 1 and len(kept) > 150
    assert out.select(*docs.columns).distinct().exceptAll(docs).count() == 0  # own score, moment and items survive
    slots = out.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("d"))
    assert slots.where("n <> last + 1 or n <> d").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0

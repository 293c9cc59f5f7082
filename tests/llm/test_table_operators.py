"""Vectors, shards, mixes and URLs on small made-up rows, against brute force and their promises."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm.mixing import mix_sources, training_order
from paysift.llm.nearest import encode_vectors, nearest
from paysift.llm.sharding import assign_shards, smallest_capacity
from paysift.llm.tables import stored
from paysift.llm.url_filter import Rule, judge_urls, with_rules

ROWS = "doc_id long, text string, source string"


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.2, 3, (600, 1))
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(1000, None), (1020, [0.0] * 24), (1040, [None] + [1.0] * 23), (1060, [float("nan")] * 24), (1080, [1.0]), (None, [1.0] * 24)]
    found = nearest(encode_vectors(spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>")),
                    F.col("vec_id") % 20 == 0, 20).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 600, 20))
    right = 0
    for query, ids in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        right += sum(a == b for a, b in zip(ids, best))
    assert right >= 0.99 * 600


def test_nearest_with_few_or_no_vectors(spark):
    some = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest(encode_vectors(some), F.col("vec_id") == 0).collect()] == [(0, 1, 1, 4.0)]
    assert nearest(encode_vectors(some.where("false")), F.col("vec_id") == 0).count() == 0


def test_smallest_capacity_equals_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert smallest_capacity(np.array(sizes), shards) == best


def test_shards_keep_equal_texts_together(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(200), "a") for i in range(3000)] + [(i, None, None) for i in range(5)]
    rows += [(i, f"text {i} " * rng.randrange(1, 30), "b") for i in range(6000)] + [(i, "copies", "c") for i in range(45_000)]
    placed = assign_shards(spark.createDataFrame(rows, ROWS).withColumn("Slot", F.lit("old")), 6).toPandas()
    assert len(placed) == len(rows)
    assert (placed.groupby(placed.text.fillna("")).shard.nunique() == 1).all()
    assert all(sorted(x.slot) == list(range(len(x))) for _, x in placed.groupby("shard"))
    sizes = placed.groupby("shard")["size"].sum()
    large = placed[placed.text == "copies"].shard.iloc[0]
    assert len(sizes) == 6 and sizes.drop(large).max() < 1.1 * sizes.drop(large).min()
    assert assign_shards(spark.createDataFrame([], ROWS), 6).count() == 0


def test_slots_follow_the_training_order(spark):
    rows = [(i, f"text {i} " * (1 + i % 7), "abc"[i % 3]) for i in range(3000)]
    table = spark.createDataFrame(rows, ROWS)
    training = [r.doc_id for r in training_order(mix_sources(table)).collect()]
    placed = corpus_pipeline.sharded(spark, stored(corpus_pipeline.mixed_sources(spark, table, ""), "mixed"), "").collect()
    shard_of = {r.doc_id: r.shard for r in placed}
    assert len(placed) == len(training) > len(shard_of)
    for shard in range(corpus_pipeline.SHARDS):
        own = sorted((r.slot, r.doc_id) for r in placed if r.shard == shard)
        assert own == list(enumerate(i for i in training if shard_of[i] == shard))


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(1.0) * 20)), rng.choice(["a", "b", "c", "d", "a", "a", None])) for i in range(3000)]
    rows += [(None, None, "a"), (1, "", "e"), (2, "some words", "f"), (3, " ", "f"), (4, None, "f")]
    table = spark.createDataFrame(rows, ROWS)
    mixed = mix_sources(table).cache()
    sources = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                          F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert mixed.count() == len(rows)
    assert abs(sum(s.target for s in sources) - 1.5 * sum(s["size"] for s in sources)) < 1e-3
    assert all(s.target <= 2 * s["size"] and abs(s.taken - s.target) <= 0.01 * s.target for s in sources)
    assert mixed.where("copies > 2 or size(moments) <> copies").count() == 0
    moments = [r.moment for r in training_order(mixed).collect()]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    again = mix_sources(table).groupBy("doc_id", "copies").count()
    assert again.exceptAll(mixed.groupBy("doc_id", "copies").count()).count() == 0
    assert mix_sources(table.where("false")).count() == 0


RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("block", "net", "/fr/")]


@pytest.mark.parametrize("url, expected", [
    ("http://A.Shop.com/en/1?x=/fr/", ("a.shop.com", "/en/1", "shop.com/en/", "block")),
    ("https://myshop.com/en/", ("myshop.com", "/en/", "com/", "allow")),
    ("https://shop.com", ("shop.com", "", None, None)),
    ("ftp://x.net/fr/a#b", ("x.net", "/fr/a", "net/fr/", "block")),
    ("x.net/fr/", ("", "", None, None)),
    ("a\nb://x.net?y://z/fr/", ("x.net", "", None, None)),
    (None, ("", "", None, None))])
def test_url_rules(spark, url, expected):
    row = with_rules(spark.createDataFrame([(url,)], "url string"), RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_urls_without_a_rule_follow_the_labelled_ones(spark):
    """Made-up hosts: those that sell pills are labelled blocked."""
    rng = random.Random(6)
    urls = [(i, f"http://{'pills' if i % 2 else 'news'}{rng.randrange(10_000)}.org/{rng.randrange(99)}") for i in range(400)]
    judged = with_rules(spark.createDataFrame(urls, "page_id long, url string"), [])
    labelled = judged.where("page_id < 200").select("host", "path", (F.col("page_id") % 2).cast("int").alias("blocked"))
    rows = judge_urls(judged.where("page_id >= 200"), [], labelled).collect()
    assert len(rows) == 200 and all((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows)
    assert judge_urls(judged.where("false"), RULES).count() == 0

"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm.decontamination import benchmark_matches, is_contaminated
from paysift.llm.elias_fano import EliasFano, encode
from paysift.llm.near_duplicates import _neighbours, drop_near_duplicates, near_duplicates
from paysift.llm.quality import score_quality, train_quality
from paysift.llm.token_counts import token_counts
from paysift.llm.token_store import TokenFile, read_token_files, write_token_files
from paysift.llm.toxicity import score_toxicity, train_toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: nulls, blanks, repeated rows, control characters, one very long text."""
    rng = random.Random(1)
    parts = ["a", "B", "\u00e9", "e\u0301", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u2003", "'s", "'", ".", "12", "\u0130",
             "\u03a3", "\u4e2d\u6587", "<|endoftext|>", "!!", "\x00", "K"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(800)]
    return rows + [(None, "no id"), (None, None), (5, None), (5, None), (-3, "x"), (9, sentence(rng, 200_000))]


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, n)) for i, n in enumerate([40, 13, 12, 3, 1, 30])] + [(0, "one more"), (7, None), (None, "no id here")]
    docs = odd_texts()[:50] + [(None, None), (1, "")]
    for i in range(200):
        words = sentence(rng, rng.randrange(60), 30_000).split()
        for _ in range(rng.randrange(3)):
            own = (items[rng.randrange(len(items))][1] or "").split()
            at = rng.randrange(len(words) + 1)
            words[at:at] = own[rng.randrange(3):][:rng.choice([5, 12, 13, 20, 60])]
        docs.append((i, ", ".join(words).upper()))
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    passages: dict[tuple, set] = {}
    for name, text in items:
        words = find((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            passages.setdefault(tuple(words[k:k + 13]), set()).update([] if name is None else [str(name)])
    expected = Counter()
    for doc_id, text in docs:
        words, hit, found = find((text or "").translate(LOWER)), set(), set()
        for size in {len(p) for p in passages}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in passages:
                    hit.update(range(k, k + size))
                    found |= passages[tuple(words[k:k + size])]
        expected[doc_id, len(words), len(hit), tuple(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(words)] += 1
    table = spark.createDataFrame([(a, b, "old") for a, b in docs], DOCS + ", Items string")
    for block_bytes in (1 << 20, 60):  # the second splits the benchmark into several searches
        got = benchmark_matches(table, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
        rows = got.withColumn("bad", is_contaminated()).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.bad) for r in rows) == expected
        assert all(sum(s.words for s in r.spans) == r.n_hit for r in rows)


def test_benchmark_or_documents_may_be_empty(spark):
    docs, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_matches(docs, none).collect()] == [0]
    assert benchmark_matches(docs.where("false"), none).count() == 0


@pytest.mark.parametrize("size, near, block", [(2, 2, 512), (5, 2, 512), (2, 0, 7)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, size, near, block):
    """The last case leaves all links to the comparison of whole regions, in many blocks."""
    monkeypatch.setattr("paysift.llm.near_duplicates.BLOCK", block)
    monkeypatch.setattr("paysift.llm.near_duplicates.NEAR", near)
    rng = random.Random(size)
    docs = odd_texts()[:60] + [(None, None), (3, "")]
    for family in range(12):
        base = sentence(rng, rng.randrange(3, 120), 5000).split()
        for _ in range(rng.randrange(1, 25)):
            words = [w if rng.random() > 0.03 else "new" + w for w in base]
            docs += [(1000 + len(docs), " ".join(words))] * rng.choice([1, 1, 2])
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    lowest: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    expected = Counter((d, len(sets[i]), lowest.get(find(i))) for i, (d, _) in enumerate(docs))
    table = spark.createDataFrame(docs, DOCS)
    rows = near_duplicates(table, size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected
    kept = drop_near_duplicates(table, size).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(
        {d for i, (d, _) in enumerate(docs) if d is not None and d == lowest[find(i)]})


def test_near_duplicates_at_both_ends_of_a_region(spark):
    """Made-up words, chosen so that the only regions of the first two texts hold all four, and those two stand outside."""
    docs = []
    for i in (233, 3909, 4229, 4339):
        docs += [(10 * i, f"x{i} y{i} p{i}"), (10 * i + 1, f"x{i} y{i} q{i}"), (10 * i + 2, f"x{i} r{i}"), (10 * i + 3, f"x{i} s{i}")]
    rows = near_duplicates(spark.createDataFrame(docs, DOCS), shingle_words=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: d - 1 if d % 10 == 1 else d for d, _ in docs}


@pytest.mark.parametrize("batches", [[9], [1, 1, 7], [2]])
def test_sets_at_the_edge_of_a_task_are_compared_again(batches):
    """Their region may go on in another task."""
    ends = np.cumsum(batches)
    parts = [pa.RecordBatch.from_pydict({"region": list(range(a, b)), "deeper": [b""] * (b - a), "node": list(range(a, b)),
                                         "sketch": [b"x"] * (b - a)}) for a, b in zip(ends - batches, ends)]
    found = {a for x in _neighbours(iter(parts), 2, 0.5) for a, b in zip(x.column(0).to_pylist(), x.column(1).to_pylist()) if b is None}
    assert found == {*range(min(3, ends[-1])), *range(max(0, ends[-1] - 3), ends[-1])}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("values", [[], [7], [-5, -5, 0, 3, 1 << 62], list(range(0, 9000, 3)), [0] * 1500])
def test_elias_fano_round_trip(values):
    code = EliasFano(encode(np.array(values, np.int64)) + b"rest")
    assert code.all().tolist() == values and len(code) == len(values)
    assert [code[i] for i in range(0, len(values), 97)] == values[::97]


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_texts()
    encoded = Tokenizer.from_file(path).encode_batch([text or "" for _, text in docs], add_special_tokens=False)
    ids = [x.ids + [2] for x in encoded]
    files = write_token_files(spark.createDataFrame(docs, DOCS), path, 2, str(tmp_path / "ids"))
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (d, len(x), zlib.crc32(np.array(x, "<u4"))) for (d, _), x in zip(docs, ids))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == sorted((d for d, _ in docs), key=lambda d: (d is not None, d or 0))
    first = files.orderBy("start").first()
    tokens = TokenFile(open(first.path, "rb").read())
    assert zlib.crc32(tokens[3].astype("<u4")) == rows[3].ids_crc32
    assert read_token_files(write_token_files(spark.createDataFrame([], DOCS), path, 2)).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd_texts()
    encoded = Tokenizer.from_file(path).encode_batch([text or "" for _, text in docs], add_special_tokens=False)
    expected = Counter((d, len((t or "").encode()), len(x.ids)) for (d, t), x in zip(docs, encoded))
    table = spark.createDataFrame(docs, DOCS)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts(table, path).collect()) == expected
    assert token_counts(table.where("false"), path).count() == 0


def test_quality_of_held_out_texts(spark):
    """Made-up texts: good ones, and poor ones that repeat a word or are full of signs."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        text = sentence(rng, rng.randrange(20, 200), 3000)
        if i % 4 == 0:
            text = " ".join(f"w{rng.randrange(3000)} " * 30 for _ in range(3)) if i % 8 else text.replace(" ", "### ")
        docs.append((i, text))
        labels.append((i, int(i % 4 != 0)))
    table = spark.createDataFrame(docs + [(None, None), (600, "")], DOCS)
    known = spark.createDataFrame(labels[:400] + [(None, 1), (7, None)], "doc_id long, quality int")
    rows = score_quality(table, train_quality(table, known)).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in rows if r.doc_id and 400 <= r.doc_id < 600]) > 0.97
    assert score_quality(table, train_quality(table, known.where("false"))).where("score is null").count() == 0


def test_toxicity_needs_two_terms_together(spark):
    """Made-up texts that are toxic only if an insult meets the mention of a group."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(3000):
        words = sentence(rng, rng.randrange(20, 60), 3000).split()
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["insultword"] * insult + ["groupname"] * group
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(insult and group)))
    table = spark.createDataFrame(docs + [(None, None)], DOCS)
    known = spark.createDataFrame(labels[:2000], "doc_id long, toxic int")
    rows = score_toxicity(table, train_toxicity(table, known)).where("doc_id >= 2000").collect()
    assert np.mean([(r.score >= 0.5) == bool(labels[r.doc_id][1]) for r in rows]) > 0.97


def test_new_columns_replace_old_ones(spark):
    table = spark.createDataFrame([(1, "a", "old", 3)], DOCS + ", SCORE string, n_tokens int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(table, train_quality(table, none)).columns == ["doc_id", "text", "n_tokens", "score"]

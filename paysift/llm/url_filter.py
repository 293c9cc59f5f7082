"""Allow or block URLs: by rules, and where none fits by logistic regression.

A rule names a host and the start of a path; it fits the host and its subdomains.
The regression sees hashed character n-grams of the host and of the path, as
indicators, and learns from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import add_columns
from paysift.llm.words import split_words, text_blocks

BUCKETS = 1 << 16
LENGTHS = (3, 4, 5)  #: characters of an n-gram
LABELLED = 5000  #: URLs that the regression learns from at most
STEPS = 300
DECAY = 1e-3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

_SCORE = pa.schema([("block_score", pa.float64())])


@dataclass(frozen=True)
class Rule:
    verdict: str  #: allow or block
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (with a column url) and each URL's host, path, rule and verdict.

    The host follows the first ``://``, in lower case, the path follows the
    host; without ``://``, or without a URL, both are empty. The longest rule
    that fits decides; without one, rule and verdict are null. Old columns with
    the new names are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER)
    pages = pages.withColumns({"host": host, "path": F.regexp_extract(url, PARTS, 2)})
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "verdict": verdict})


def _grams(hosts: pa.Array, paths: pa.Array) -> list[np.ndarray]:
    """Distinct buckets of the n-grams of each URL; those of hosts and paths differ."""
    sides = []
    for seed, texts in enumerate((hosts, paths)):
        # No byte separates words here, so a text with its end marks is one word.
        marked = pa.array([f"^{x}$" if x else "" for x in texts.to_pylist()], pa.large_string())
        words = split_words(marked, b"")
        found = {n: words.hashes(n, every=True) * np.uint64(2 * seed + 3) >> np.uint64(48) for n in LENGTHS}
        at = iter(zip(words.starts.tolist(), words.ends.tolist()))
        rows = []
        for text in marked:
            start, end = next(at) if len(text.as_buffer() or b"") else (0, 0)
            rows.append([found[n][start:max(start, end - n + 1)] for n in LENGTHS])
        sides.append(rows)
    return [np.unique(np.concatenate([*host, *path])).astype(np.int64) for host, path in zip(*sides)]


def fit(labelled: list[tuple[str, str, int]]) -> tuple[np.ndarray, float]:
    """Weights and bias of (host, path, 1 to block) rows, by adaptive gradient steps on all rows."""
    rows = _grams(pa.array([h for h, _, _ in labelled], pa.string()), pa.array([p for _, p, _ in labelled], pa.string()))
    y = np.array([label for *_, label in labelled], np.float64)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    grams = np.concatenate([np.zeros(0, np.int64), *rows])
    value = 1 / np.sqrt(np.array([max(1, len(x)) for x in rows]))[owner]
    weights, steps = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(STEPS if len(rows) else 0):
        margin = bias + np.bincount(owner, weights[grams] * value, len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        slope = np.bincount(grams, error[owner] * value, BUCKETS) / len(rows) + DECAY * weights / len(rows)
        steps += slope * slope
        weights -= 0.5 * slope / np.sqrt(steps)
        bias -= 0.5 * error.mean()
    return weights, bias


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[list[pa.Array]]:
    for batch in batches:
        margins = [np.zeros(0)]
        for first, last in text_blocks(batch.column("path")):
            rows = _grams(*(batch.column(c).slice(first, last - first) for c in ("host", "path")))
            margins.append(np.array([weights[x].sum() / np.sqrt(max(1, len(x))) for x in rows]) + bias)
        yield [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30))))]


def labelled_urls(judged: DataFrame, rows: int = LABELLED) -> DataFrame:
    """A table of at most ``rows`` distinct URLs that rules decide (host, path, blocked)."""
    return (judged.where("rule is not null").select("host", "path", (F.col("verdict") == "block").cast("int").alias("blocked"))
            .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """``pages`` (with a column url) and each URL's host, path, rule, verdict and block_score.

    ``labelled`` (host, path, blocked) trains the regression; by default it is
    drawn from the URLs that the rules decide. At most ``LABELLED`` of its rows
    are used. Where no rule fits, a block_score of 0.5 or more blocks. ``keep``
    names the columns of ``pages`` to return, by default all.
    """
    judged = with_rules(pages.drop("block_score"), rules)
    labelled = labelled_urls(judged) if labelled is None else labelled.limit(LABELLED)
    weights, bias = fit([(r.host, r.path, r.blocked) for r in labelled.collect()])
    if keep is not None:
        judged = judged.select(*dict.fromkeys([*keep, "host", "path", "rule", "verdict"]))
    return add_columns(judged, _SCORE, partial(_score, weights=weights, bias=bias)).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")))

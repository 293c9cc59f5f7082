"""Near-duplicate documents by a MinHash LSH forest.

Every text becomes its set of word shingles and a MinHash signature. The forest
holds each distinct set in several orders; in an order, sets are sorted by
another run of signature values, so that sets with a long common prefix stand
side by side. A set's neighbours that share the shortest allowed prefix are its
candidates. Where many sets share that prefix the sort goes on by further
values, so the neighbours searched there agree to a greater depth.

Candidates are confirmed on the full shingle sets, and documents that links
join, directly or through others, form a group. Equal sets are one node from
the start, so copies cost no comparisons. Groups are found in two passes: first
each set meets its closest neighbours; then, where a larger region still holds
several groups, every set meets all sets of other groups there, block by block.
Sets of one group are not compared again, since more links within it change nothing.
So a large group needs few more links than sets, and no candidate is left out.

A pair of sets with similarity 0.8 shares no region in any order with a chance of
1 in 38,000. The second pass takes time with the product of the sizes of a region's
groups, so it is quick where one large group meets stray sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import linked_groups, stored
from paysift.llm.words import mix, split_words, text_blocks

ORDERS = 20  #: sorted orders of the forest
DEPTH = 4  #: signature values that candidates share at least
DEEPER = 4  #: further values that sort sets within a region
SKETCH = 64  #: signature values kept as one byte each, to rule out poor candidates
DEVIATIONS = 4.0  #: how far below the threshold a sketch may estimate, in standard deviations
NEAR = 2  #: entries apart that are compared before any groups are known
PARITIES = 2048  #: bits that sum up a set; two sets differ in no more bits than shingles
BLOCK = 512  #: sets of a region that one task compares with as many others at a time

_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                   ("shingles", pa.binary()), ("signature", pa.binary())])
_ENTRIES = pa.schema([("region", pa.int64()), ("deeper", pa.binary()), ("node", pa.int64()),
                      ("sketch", pa.binary())])
_PLACES = pa.schema([("place", pa.int32()), ("region", pa.int64()), ("node", pa.int64()), ("root", pa.int64())])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``size`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    for first, last in text_blocks(texts):
        words = split_words(texts.slice(first, last - first))
        hashes = words.hashes()
        for i in range(last - first):
            own = hashes[words.bounds[i]:words.bounds[i + 1]]
            n = max(len(own) - size + 1, min(len(own), 1))
            joined = np.zeros(n, np.uint64)
            for k in range(min(size, len(own))):
                joined = mix(joined + own[k:k + n] + np.uint64(k + 1))
            yield np.unique(joined)


def minhash(shingles: np.ndarray, factors: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of ``len(factors)`` permutations."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, ((values[at:at + 2048, None] ^ masks) * factors).min(axis=0), out=low)
    return low


def _describe(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    n = ORDERS * (DEPTH + DEEPER)
    factors, masks = (random.integers(0, 1 << 32, n, dtype=np.uint32) for _ in range(2))
    factors |= np.uint32(1)
    for batch in batches:
        sizes, nodes, sets, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column(1), shingle_words):
            sizes.append(len(shingles))
            place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
            nodes.append(mix(np.array([mix(shingles * (2 * place + 1)).sum()], np.uint64)).view(np.int64)[0]
                         if len(shingles) else None)
            sets.append(np.sort((shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)).tobytes())
            signatures.append(mix(minhash(shingles, factors, masks).astype(np.uint64)).astype(np.uint16).tobytes()
                              if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())], schema=_SETS)


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signature values by set, order and depth."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), ORDERS, DEPTH + DEEPER)


def _regions(values: np.ndarray, order: int) -> np.ndarray:
    """The region of each set in an order: a hash of the order and the values that its sets share."""
    region = np.full(len(values), order + 1, np.uint64)
    for k in range(DEPTH):
        region = mix(region * np.uint64(3) + values[:, order, k])
    return region.view(np.int64)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per set and order: region (order and shared prefix), deeper values, sketch."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        values = _signatures(batch.column(1))
        sketch = pa.array([row.tobytes() for row in values.reshape(n, -1)[:, :SKETCH].astype(np.uint8)], pa.binary())
        for order in range(ORDERS):
            deeper = values[:, order, DEPTH:].astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [pa.array(_regions(values, order)), pa.array([row.tobytes() for row in deeper], pa.binary()),
                 batch.column(0), sketch], schema=_ENTRIES)


def _neighbours(batches: Iterator[pa.RecordBatch], neighbours: int, least: float) -> Iterator[pa.RecordBatch]:
    """Pairs of sets at most ``neighbours`` entries apart in one region.

    Their sketches must agree by ``least``. A set that has entries of its region
    further away is returned as crowded, without a partner. So are the first and
    last sets of the task, whose region may go on in another one.
    """
    def crowded(nodes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), pa.float64())],
            names=["a", "b", "alike"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        fresh = len(table) - len(batch)
        held = table.slice(max(0, len(table) - neighbours - 1)).combine_chunks()
        region, node = table["region"].to_numpy(), table["node"].to_numpy()
        if fresh <= neighbours:
            yield crowded(node[fresh:neighbours + 1])
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
        for apart in range(1, min(neighbours + 1, len(table) - 1) + 1):
            later = np.arange(max(apart, fresh), len(table))
            later = later[region[later] == region[later - apart]]
            if not len(later):
                break
            if apart > neighbours:
                yield crowded(np.unique(node[np.concatenate([later, later - apart])]))
                break
            alike = (sketch[later] == sketch[later - apart]).mean(axis=1)
            keep = alike >= least
            a, b = node[later[keep]], node[later[keep] - apart]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(alike[keep])],
                names=["a", "b", "alike"])
    if held is not None:
        yield crowded(held["node"].to_numpy())


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The region of each set (node, signature, root) in every order."""
    for batch in batches:
        values = _signatures(batch.column(1))
        for order in range(ORDERS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), order, np.int32)), pa.array(_regions(values, order)),
                 batch.column(0), batch.column(2)], schema=_PLACES)


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set (node, shingles), and for each of its possible ``PARITIES`` remainders whether an odd number has it."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(1)]
        bits = [np.packbits(np.bincount(x % PARITIES, minlength=PARITIES).astype(np.uint8) & 1).tobytes() for x in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(bits, pa.binary())],
            names=["node", "size", "parities"])


def _across(some: pa.Table, others: pa.Table, least: float, percent: int) -> pa.Table:
    """Pairs of ``some`` and ``others`` of one region that are in different groups and may be alike.

    Their signatures agree by ``least``, and their parities allow ``percent``.
    A pair that shares regions in several orders is returned in the first one only.
    """
    def bits(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["parities"].to_pylist()), np.uint64).reshape(len(table), -1)

    pairs = [np.zeros((2, 0), np.int64)]
    if len(some) and len(others):
        place = some["place"][0].as_py()
        values, node, root = _signatures(others["signature"]), others["node"].to_numpy(), others["root"].to_numpy()
        size, parities = others["size"].to_numpy(), bits(others)
        for own, own_node, own_root, own_size, own_parities in zip(
                _signatures(some["signature"]), *(some[c].to_pylist() for c in ("node", "root", "size")), bits(some)):
            other = np.flatnonzero(root != own_root)
            same = values[other] == own
            near = np.flatnonzero(same.mean(axis=(1, 2)) >= least)
            near = near[same[near, :, :DEPTH].all(axis=2).argmax(axis=1) == place]
            near = other[near]
            differ = np.bitwise_count(parities[near] ^ own_parities).sum(axis=1, dtype=np.int64)
            b = node[near[(100 + percent) * differ <= (100 - percent) * (size[near] + own_size)]]
            pairs.append(np.stack([np.maximum(b, own_node), np.minimum(b, own_node)]))
    a, b = np.concatenate(pairs, axis=1)
    return pa.table({"a": a, "b": b})


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            if percent * max(len(x), len(y)) > 100 * min(len(x), len(y)):
                linked.append(False)
                continue
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its shingle count, group and whether it stays.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id of the
    group), kept (doc_id = component_id). Two documents are linked if
    ``percent`` of their joint shingles of ``shingle_words`` words are common
    to both. A null or blank text has no shingles and is linked with nothing.
    A row without doc_id counts as a link between others, has the group's id,
    and is not kept unless no row of its group has an id. Repeated rows give
    repeated results. Other columns are not read.
    """
    sets = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(partial(_describe, shingle_words=shingle_words),
                              "doc_id long, n_shingles long, node long, shingles binary, signature binary"),
                  "shingle-sets")
    nodes = stored(sets.where("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-sets")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def least(values: int) -> float:
        """The share of ``values`` signature values that alike sets have in common at least."""
        return percent / 100 - DEVIATIONS * (percent / 100 * (1 - percent / 100) / values) ** 0.5

    def beside() -> DataFrame:
        """Candidates at most ``NEAR`` entries apart, and the sets of larger regions."""
        order = ["region", "deeper", "node"]
        return stored(nodes.select("node", "signature")
                      .mapInArrow(_forest, "region long, deeper binary, node long, sketch binary")
                      .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                      .mapInArrow(partial(_neighbours, neighbours=NEAR, least=least(SKETCH)),
                                  "a long, b long, alike double").distinct(), "candidate-pairs")

    def full_sets(wanted: DataFrame) -> DataFrame:
        """The shingles of each wanted node, from one of the documents that have them."""
        wanted = nodes.join(wanted, "node")
        return (sets.select("node", F.coalesce("doc_id", F.lit(0)).alias("holder"), "shingles")
                .join(wanted.select("node", F.coalesce("doc_id", F.lit(0)).alias("holder")), ["node", "holder"])
                .select("node", "shingles").dropDuplicates(["node"]))

    def across_groups(some: DataFrame) -> DataFrame:
        """All candidates of different groups that share a region."""
        placed = stored(some.select("node", "signature", "root")
                        .mapInArrow(_places, "place int, region long, node long, root long"), "regions")
        sizes = (placed.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"))
                 .where("n > largest.n")
                 .select("region", F.col("largest.root").alias("largest"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                         F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("parts")))
        mixed = placed.join(sizes, "region")
        parities = (full_sets(mixed.select("node").distinct())
                    .mapInArrow(_parities, "node long, size long, parities binary"))
        mixed = stored(mixed.join(some.select("node", "signature").join(parities, "node"), "node"), "mixed-regions")
        agreeing = least(ORDERS * (DEPTH + DEEPER))

        def dealt(sets: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
            """Each set in one block of its own side, once for every block of the other side."""
            return (sets.withColumn(own, F.pmod(F.xxhash64("node"), F.col(own_count)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
                    .select("place", "region", "part", "block", "node", "root", "signature", "size", "parities")
                    .groupBy("region", "part", "block"))

        return stored(dealt(mixed.where("root <> largest"), "part", "parts", "block", "blocks")
                      .cogroup(dealt(mixed, "block", "blocks", "part", "parts"))
                      .applyInArrow(lambda x, y: _across(x, y, agreeing, percent), "a long, b long").distinct(), "candidate-pairs")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets, read once for each, are alike enough."""
        pairs = pairs.where("b is not null")
        own = stored(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "candidate-sets")
        return stored(pairs.select("a", "b").join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b")
                      .select("a", "b", "x", "y").mapInArrow(partial(_confirm, percent=percent), "a long, b long"), "links")

    def grouped(some: DataFrame, groups: DataFrame) -> DataFrame:
        return some.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))

    near = beside()
    found = links(near)
    groups = linked_groups(found)
    crowded = nodes.join(near.where("b is null").select(F.col("a").alias("node")), "node")
    found = found.union(links(across_groups(grouped(crowded, groups))))
    named = grouped(nodes.select("node", "doc_id"), linked_groups(found))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    group_of = named.join(lowest, "root").select("node", "component_id")
    return (sets.select("doc_id", "n_shingles", "node").join(group_of, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) that stay when each group keeps one document.

    See ``near_duplicates``. Of several rows with one doc_id, one stays. Rows
    without doc_id all stay, since no group can name them.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, percent)
    kept = groups.where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    first = Window.partitionBy("_kept").orderBy("_kept")
    named = (docs.join(kept, F.col("doc_id") == F.col("_kept")).withColumn("_row", F.row_number().over(first))
             .where("_row = 1").select(*docs.columns))
    return named.union(docs.where("doc_id is null"))

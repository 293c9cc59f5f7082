"""A training mix of sources by target weights that change over the training.

Each source gets a target, a number of words, by its weight. Its documents stand
in an order fixed by a hash; the source's stream runs through them, again from
the start if it needs more than it has, until it reaches the target. A schedule
says how densely a source's words lie at each moment of the training. Its
integral is the share of the stream that is due by then, so inverting it gives
every document its moment, and sorting by moments gives the training order.

Everything is a DataFrame expression. Texts are never shuffled for the plan:
where a source's last pass ends is a bound on the hash, found from sums over
1,024 ranges of it and the documents of one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
#: Density of a source's words at the start of the training, by weight; the mean is 1,
#: so it ends at 2 minus this. Heavy sources lead, light ones come to the fore later.
STARTS = (1.5, 1.0, 0.5)
RANGES = 1024
FILLS = 3
BROADCAST_ROWS = 200_000

WORD = r"[^\x20\x09-\x0D]+"


def _hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _range(value: Column) -> Column:
    return (F.shiftright(value, 54) + RANGES // 2).cast("int")


def _beside(big: DataFrame, small: DataFrame, on: Column) -> DataFrame:
    """Join ``small``, by broadcast if a count shows that it is small indeed."""
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if few else small, on)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, target and its place in ``weights``.

    Sources in order of their code points, null last, take the weights in turn.
    Targets share ``share`` times all sizes by weight; none exceeds ``most``
    times its source's size, and what is cut goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sources.withColumn("turn", place % len(weights))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
               .withColumn("limit", F.col("source_size") * F.lit(most)))
    # In order of limit / weight, the sources that reach their limits come first.
    order = [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / F.sum("weight").over(rest)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
            .withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                        .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
            .select("source", "source_size", "target", "turn"))


def _ranges(sizes: DataFrame) -> DataFrame:
    """The words of each source in each range of the hash, and in all ranges before it."""
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.groupBy("source", _range(F.col("hash")).alias("range")).agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))))


def _same_source(one: str, other: str) -> Column:
    return F.col(f"{one}.source").eqNullSafe(F.col(f"{other}.source"))


def _fill(sizes: DataFrame, plan: DataFrame, ranges: DataFrame) -> DataFrame:
    """``plan`` with upto and taken: documents up to that hash take at most ``gap`` words in all."""
    end = (ranges.alias("r").join(plan.alias("p"), _same_source("r", "p")).where("before <= gap")
           .groupBy("p.source", "gap").agg(F.max(F.struct("range", "before")).alias("end"))
           .select("source", "gap", "end.*"))
    last = (_beside(sizes.alias("s"), end.alias("e"),
                    _same_source("s", "e") & (_range(F.col("hash")) == F.col("range")))
            .select("e.*", "hash", "size"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("hash"))
    below = F.when(F.col("range") > 0, F.shiftleft((F.col("range") - RANGES // 2).cast("long"), 54) - 1).otherwise(-(1 << 63))
    reached = (last.withColumn("taken", taken).groupBy("source", "range", "before")
               .agg(F.max(F.when(F.col("taken") <= F.col("gap"), F.struct("hash", "taken"))).alias("upto"))
               .select("source", F.coalesce("upto.hash", below).alias("upto"),
                       F.coalesce("upto.taken", "before").alias("taken")))
    return (plan.alias("p").join(reached.alias("r"), _same_source("p", "r"), "left")
            .select("p.*", F.coalesce("upto", F.lit(-(1 << 63))).alias("upto"), F.coalesce("taken", F.lit(0)).alias("taken")))


def _last_pass(sizes: DataFrame, targets: DataFrame, ranges: DataFrame) -> DataFrame:
    """``targets`` with the full passes, and what the last, partial pass of each source takes.

    It takes documents in order until the next one is too long for what is left
    to the target, then later ones that are short enough, and so on ``FILLS``
    times. ``fills`` lists, for each time, the hash up to which and the longest
    size of which documents are taken.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = (targets.withColumn("passes", passes.cast("int"))
            .withColumn("gap", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
            .withColumn("fills", F.array().cast("array<struct<upto:bigint,gap:double>>")))
    for _ in range(FILLS):
        plan = stored(_fill(sizes, plan, ranges)
                      .withColumn("fills", F.array_append("fills", F.struct("upto", "gap")))
                      .withColumn("gap", F.col("gap") - F.col("taken")), "mix-plan")
        sizes = (_beside(sizes.alias("s"), plan.alias("p"), _same_source("s", "p"))
                 .where((F.col("hash") > F.col("upto")) & (F.col("size") <= F.col("gap"))).select("s.*"))
        ranges = _ranges(sizes)
        plan = plan.drop("upto", "taken")
    return plan


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, starts: tuple[float, ...] = STARTS,
                share: float = 1.5, most: int = 2, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source) and what the mix takes of each row.

    New columns: size, the text's words; source_size; target, the words wanted
    of the row's source; copies, how often the mix takes the row, from 0 to
    ``most``; moments, when in the training it does, from 0 to 1, one value a
    copy. See ``source_targets`` for the targets. A null text has size 0; null
    is a source of its own. Equal rows are taken alike. ``keep`` names the
    columns of ``docs`` to return, by default all; old columns with the new
    names are replaced.
    """
    new = ["size", "source_size", "target", "copies", "moments"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in new])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("source", _hash().alias("hash"), size.alias("size")), "mix-sizes")
    ranges = stored(_ranges(sizes), "mix-ranges")
    plan = _last_pass(sizes, stored(source_targets(sizes, weights, share, most), "mix-targets"), ranges)
    curve = (ranges.alias("r").join(plan.alias("p"), _same_source("r", "p"))
             .select("p.*", "range", "before", "words"))
    columns = [c for c in docs.columns if keep is None or c in keep]
    rows = docs.select(*columns, F.col("source").alias("_source"), _hash().alias("_hash"), size.alias("size"))
    rows = _beside(rows, curve.withColumnsRenamed({"source": "_s"}),
                   F.col("_source").eqNullSafe(F.col("_s")) & (_range(F.col("_hash")) == F.col("range")))
    once_more = F.exists("fills", lambda fill: (F.col("_hash") <= fill["upto"]) & (F.col("size") <= fill["gap"]))
    # Rows without words fit into no gap at all, so even a source that is taken in full would take them again.
    copies = F.least(F.lit(most), F.col("passes") + F.when(once_more, 1).otherwise(0))
    # Words of the source before this row in one pass: those of earlier ranges, and a part of its own.
    inside = F.pmod(F.col("_hash"), F.lit(1 << 54)) / F.lit(float(1 << 54))
    offset = F.col("before") + inside * F.col("words")
    start = F.element_at(F.array(*map(F.lit, starts)), F.col("turn") + 1)

    def moment(k: Column) -> Column:
        due = F.least(F.lit(1.0), (k * F.col("source_size") + offset) / F.greatest(F.col("target"), F.lit(1.0)))
        # The density start + (2 - 2 * start) * t has the integral start * t + (1 - start) * t * t.
        bend = 1 - start
        return F.when(F.abs(bend) < 1e-9, due).otherwise(
            (F.sqrt(start * start + 4 * bend * due) - start) / (2 * F.when(bend == 0, 1.0).otherwise(bend)))

    times = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment)).otherwise(
        F.array().cast("array<double>"))
    return (rows.withColumn("copies", copies.cast("int")).withColumn("moments", times)
            .select(*columns, "size", "source_size", "target", "copies", "moments"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` as the training reads them: one row a copy, by moment."""
    return mixed.withColumn("moment", F.explode("moments")).drop("moments").sort("moment", "doc_id")

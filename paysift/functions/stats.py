"""Exact statistics expressed with built-in aggregates and windows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of 2-place decimals as the correctly rounded double of sum / count.

    The sum is taken in hundredths, an exact integer, and divided once, so
    equal means are equal doubles whatever the engine. Null when count is 0.
    """
    return F.when(count > 0, (total * 100).cast("double") / (count * 100).cast("double"))


def rounded_percent(part: Column, whole: Column, scale: str = "decimal(10,2)") -> Column:
    """100 * part / whole rounded to 2 places half away from zero, in exact integer arithmetic.

    Both arguments are non-negative counts; null when ``whole`` is 0.
    """
    num = part.cast("long") * 20000 + whole.cast("long")
    den = whole.cast("long") * 2
    hundredths = ((num - num % den) / den).cast("long")
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / 100).cast(scale))


def interpolated_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                             probs: dict[str, float], count: Column | None = None) -> DataFrame:
    """Exact continuous percentiles per group; ``count`` says how often a row's value counts (once).

    For n values sorted v0..v(n-1) and p in [0, 1], the percentile is
    v(f) + (p(n-1) - f) * (v(f+1) - v(f)) with f = floor(p(n-1)), and v0 when
    n = 1. Only one row per distinct (group, value) is shuffled and sorted, so
    a group with many rows but few distinct values stays small; a hot group
    never sends its rows to one task.
    """
    vc = df.groupBy(*group_cols, value_col).agg(
        (F.count(F.lit(1)) if count is None else F.sum(count)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    vc = (vc.withColumn("_hi", F.sum("_c").over(running))
          .withColumn("_n", F.sum("_c").over(whole))
          .withColumn("_lo", F.col("_hi") - F.col("_c")))
    aggs = [F.max("_n").alias("_n")]
    v = F.col(value_col).cast("double")

    def position(p: float) -> Column:
        # p(n-1) in exact decimal arithmetic, so a whole position has no fraction.
        return F.lit(Decimal(str(p))) * (F.col("_n") - 1)
    for name, p in probs.items():
        f = F.floor(position(p))
        aggs.append(F.max(F.when((F.col("_lo") <= f) & (f < F.col("_hi")), v)).alias(f"_{name}_a"))
        aggs.append(F.max(F.when((F.col("_lo") <= f + 1) & (f + 1 < F.col("_hi")), v)).alias(f"_{name}_b"))
    out = vc.groupBy(*group_cols).agg(*aggs)
    cols = []
    for name, p in probs.items():
        frac = (position(p) - F.floor(position(p))).cast("double")
        a, b = F.col(f"_{name}_a"), F.col(f"_{name}_b")
        cols.append(F.when(b.isNull(), a).otherwise(a + frac * (b - a)).alias(name))
    return out.select(*group_cols, *cols)


def rank_below(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per (group, value): how many rows of the group have a smaller value, and the group size.

    Used for percent ranks without sorting all of a group's rows in one task:
    only distinct values are ranked.
    """
    vc = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    return vc.select(*group_cols, value_col,
                     (F.sum("_c").over(running) - F.col("_c")).alias("smaller"),
                     F.sum("_c").over(whole).alias("group_size"))

"""Aggregation helpers that stay cheap at scale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dqkit.sources.sinks import workspace

BROADCAST_ROWS = 500_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two aggregates on their grouping keys, a null key matching a null key."""

    def lc(c: str) -> Column:
        return F.col(f"_l.`{c}`")

    def rc(c: str) -> Column:
        return F.col(f"_r.`{c}`")

    cond = reduce(lambda a, b: a & b, [lc(k).eqNullSafe(rc(k)) for k in keys])
    out = left.alias("_l").join(right.alias("_r"), cond, how)
    if how in ("inner", "left", "left_outer"):
        key_cols = [lc(k).alias(k) for k in keys]
    else:
        key_cols = [F.coalesce(lc(k), rc(k)).alias(k) for k in keys]
    return out.select(
        *key_cols,
        *[lc(c).alias(c) for c in left.columns if c not in keys],
        *[rc(c).alias(c) for c in right.columns if c not in keys],
    )


def distinct_counts(df: DataFrame, keys: list[str], counts: dict[str, list[str | Column]], skip_nulls: bool = False) -> DataFrame:
    """Per group of ``keys``, the number of distinct values of each tuple in ``counts``.

    Each count is a two-level aggregation (group by keys and the tuple, then
    count the groups), so partial aggregation on the map side collapses
    repeats before any shuffle. Several ``count_distinct``s in one aggregate
    would instead expand every row once per count. With ``skip_nulls`` a
    tuple holding a null is not counted.
    """
    parts = []
    for name, cols in counts.items():
        cols_ = [F.col(c) if isinstance(c, str) else c for c in cols]
        names = [f"_d{i}" for i in range(len(cols_))]
        sub = df.select(*keys, *[c.alias(n) for c, n in zip(cols_, names)])
        if skip_nulls:
            sub = sub.dropna(subset=names)
        parts.append(sub.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))
    return reduce(lambda a, b: join_on_keys(a, b, keys, "full_outer"), parts)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A frame computed once, marked for broadcast when it has at most ``rows`` rows; for narrow rows."""
    workspace(df.sparkSession)  # sets a checkpoint folder where the session has none
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= rows else kept


def running_total(df: DataFrame, groups: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier in ``order``.

    Rows are dealt over partitions by ranges of group and order, so a group of
    any size is split. Each range is summed up by itself; what the ranges
    before it hold of the same group is added from a table with at most one
    row per partition. ``value`` must not be negative, and ``order`` should
    tell the rows of a group apart: rows alike in it keep no order of their own.
    """
    workspace(df.sparkSession)  # sets a checkpoint folder where the session has none
    dealt = df.repartitionByRange(*[F.col(c) for c in (*groups, *order)]).withColumn("range", F.spark_partition_id()).checkpoint()
    inside = W.partitionBy("range", *groups).orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    totals = dealt.groupBy("range", *groups).agg(F.sum(value).alias("total"))
    earlier = F.sum("total").over(W.partitionBy(*groups).orderBy("range")) - F.col("total")
    # A range goes on with at most one group of an earlier one.
    continued = totals.select("range", earlier.alias("earlier"), *groups).where("earlier > 0").alias("c")
    same = F.col("d.range") == F.col("c.range")
    for name in groups:
        same = same & F.col(f"d.{name}").eqNullSafe(F.col(f"c.{name}"))
    summed = dealt.withColumn("before", F.sum(value).over(inside) - F.col(value)).alias("d")
    before = (F.col("d.before") + F.coalesce("c.earlier", F.lit(0))).cast("long")
    return summed.join(F.broadcast(continued), same, "left").select(*[F.col(f"d.{c}") for c in df.columns], before.alias("before"))


def values_at_ranks(df: DataFrame, groups: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Per group its number of values, ``n``, and the values at given ranks of their ascending order.

    ``ranks`` gives a 0-based rank for every column to add, as an expression of
    ``n``. The order is exact, yet no task orders a whole group: equal values
    are counted, the counts dealt over ranges of group and value, and running
    totals tell which value holds a rank. Null values are left out, as are
    groups without others.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("copies"))
    placed = running_total(counts, groups, [value], "copies")
    total = F.sum("copies").alias("n")
    # Without groups there is one size, which enters the next pass as a number.
    both = join_on_keys(placed, small_side(placed.groupBy(*groups).agg(total)), groups) if groups else placed.withColumn("n", F.lit(placed.agg(total).first()["n"]))
    holds = lambda rank: (F.col("before") <= rank) & (rank < F.col("before") + F.col("copies"))
    return both.groupBy(*groups, "n").agg(*[F.max(F.when(holds(rank), F.col(value))).alias(name) for name, rank in ranks.items()])

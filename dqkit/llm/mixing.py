"""Mixing document sources to target weights by weighted fair queueing.

The documents of a source queue up in shuffled order, once for every time that
the source may be repeated. A document's virtual finish time is the number of
words its source has served with it, divided by the source's target. Sorted by
finish time, the queues interleave so that every stretch of the mix holds the
sources in their target proportions. The mix ends where its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqkit.llm.common import broadcast_if_small, stored
from dqkit.operators.aggregates import running_total

REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: the sources of ``docs`` by code point, null last, given ``weights`` in turn."""
    sources = docs.select("source").distinct().select("source", F.col("source").isNull().alias("missing"), F.lit(1).alias("one"))
    number = F.pmod(F.col("before"), F.lit(len(weights))).cast("int")
    return running_total(sources, [], ["missing", "source"], "one").select("source", F.get(F.array(*map(F.lit, weights)), number).alias("weight"))


def with_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, at most ``repeats`` times its ``source_size``.

    What a source cannot take is shared out again among the others, by weight,
    until no share is above its limit. Only sums over all sources reach the driver.
    """
    limit = F.col("source_size") * repeats
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    level, before = total / weights, None
    while level != before:
        full, heavy = sources.where(limit < F.col("weight") * level).agg(F.coalesce(F.sum(limit), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
        if heavy == weights:
            break
        before, level = level, (total - full) / (weights - heavy)
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def mix(docs: DataFrame, weights: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Mix documents so that every source comes near its target; the whole mix is as long as all documents together.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` gives each
    source, null included, a ``weight`` above 0. One row comes back per copy of
    a document: ``row`` (names the row of ``docs``), ``doc_id, source, size,
    source_size, target, copy, position`` (words of the mix before it) and
    ``taken`` (its words in the mix, fewer than ``size`` where the source's
    target or the budget ends within it). Documents that are left out keep one
    row with ``taken`` 0, and so do null and empty texts. Repeated rows are
    queued each by itself. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    shuffled = sized.withColumn("ticket", F.xxhash64("doc_id", F.lit("mix")))
    queued = stored(running_total(shuffled, ["source"], ["ticket", "doc_id", "size", "row"], "size"))
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = with_targets(stored(weighed), repeats).withColumnRenamed("source", "named")
    served = F.col("copy") * F.col("source_size") + F.col("before")
    wanted = F.round("target").cast("long")
    copies = (
        queued.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("named")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), wanted - served)))
        .where("part > 0 or copy = 0")
        .withColumn("finish", F.when(F.col("target") > 0, F.least(served + F.col("size"), wanted) / F.col("target")).otherwise(0.0))
        .drop("before", "named", "weight")
    )
    budget = queued.agg(F.sum("size")).first()[0] or 0
    lined_up = running_total(copies, [], ["finish", "ticket", "doc_id", "copy", "row"], "part")
    taken = F.greatest(F.lit(0), F.least(F.col("part"), F.lit(budget) - F.col("before"))).cast("long")
    return lined_up.select("row", "doc_id", "source", "size", "source_size", "target", "copy", F.col("before").alias("position"), taken.alias("taken"))

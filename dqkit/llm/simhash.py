"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints that differ in few bits agree, but for one bit at most, in one of
a few segments. Each segment has a table of the values that occur in it. A
fingerprint looks up its own value and those one bit away, and whatever the
tables return is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqkit.llm.common import broadcast_if_small, identity, stored, without

WORDS = 3
MAX_BITS = 3
SEED = 42
# Rows of one table entry, and lookups into it, that are compared at once; larger entries are split into blocks.
ENTRY_ROWS = 8192
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number; 0 for a text without words.

    Words are split at ASCII white space with A to Z lower-cased. A bit is
    set when over half of the shingles' XXH64 values (repeats count) have it.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, key, check, fingerprint`` for every row; the fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", *identity(), of("text").alias("fingerprint"))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links (a, b) connect: each node with the first of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


def _verify(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compare the lookups of each table entry with its fingerprints; yields links that connect all near ones.

    Rows come sorted by entry, table rows first. An entry can span frames, so
    the last one of each frame waits for the next frame.
    """
    waiting: pd.DataFrame | None = None

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        entry = rows[["segment", "value", "part"]].to_numpy()
        prints, lookup = rows["fingerprint"].to_numpy(), rows["lookup"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]).any(axis=1)])
        tables = np.add.reduceat(~lookup, starts)
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
        asks = np.flatnonzero(lookup)
        sizes = tables[group[asks]]
        upto = np.cumsum(sizes)
        begin, a, b = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
        while begin < len(asks):
            end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + PAIRS_AT_ONCE)))
            size = sizes[begin:end]
            who = np.repeat(asks[begin:end], size)
            other = starts[group[who]] + np.arange(len(who)) - np.repeat(np.cumsum(size) - size, size)
            x, y = prints[who], prints[other]
            near = (x != y) & (np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits)
            if near.any():
                a, b = _forest(np.r_[a, x[near]], np.r_[b, y[near]])
            begin = end
        if len(a):
            yield pd.DataFrame({"a": a, "b": b})

    for frame in frames:
        rows = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        if rows.empty:
            continue
        ends = rows.iloc[-1]
        last = (rows["segment"] == ends["segment"]) & (rows["value"] == ends["value"]) & (rows["part"] == ends["part"])
        waiting = rows[last]
        if not last.all():
            yield from links(rows[~last].reset_index(drop=True))
    if waiting is not None:
        yield from links(waiting.reset_index(drop=True))


def block_counts(table: DataFrame, neighbours: Column) -> DataFrame:
    """Into how many blocks the large entries' rows and lookups are split: ``segment, value, tables, lookups``.

    A lookup comes from an entry one bit away or from the entry itself. Small
    entries together bring fewer than ``ENTRY_ROWS`` of them, so only those of
    larger ones are added up.
    """
    sizes = table.groupBy("segment", "bits", "value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") * 65 > ENTRY_ROWS)
    own = F.when(F.col("asked") == F.col("value"), F.col("rows")).otherwise(0)
    asked = sizes.withColumn("asked", F.explode(neighbours)).groupBy("segment", F.col("asked").alias("value")).agg(F.sum("rows").alias("from_large"), F.sum(own).alias("rows"))
    blocks = lambda rows: (F.floor(rows / ENTRY_ROWS) + 1).cast("int")
    return asked.select("segment", "value", blocks(F.col("rows")).alias("tables"), blocks(F.col("from_large")).alias("lookups")).where("tables > 1 OR lookups > 1")


def dealt_rows(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Table rows and lookups by the block in which they meet: ``segment, value, part, lookup, fingerprint``."""
    segments = max_bits // 2 + 1
    bounds = [64 * k // segments for k in range(segments + 1)]
    values = F.array(*[
        F.struct(
            F.lit(k).alias("segment"),
            F.lit(high - low).alias("bits"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(-1 if high - low == 64 else (1 << (high - low)) - 1)).alias("value"),
        )
        for k, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ])
    table = prints.select("fingerprint", F.inline(values))
    neighbours = F.array_append(F.expr("filter(transform(sequence(0, bits - 1), bit -> value | shiftleft(1L, bit)), other -> other != value)"), F.col("value"))
    asks = table.select("fingerprint", "segment", F.explode(neighbours).alias("value"), F.lit(True).alias("lookup"))
    rows = table.select("fingerprint", "segment", "value", F.lit(False).alias("lookup")).unionByName(asks)
    parts = block_counts(table, neighbours)
    count = {side: F.coalesce(side, F.lit(1)) for side in ("tables", "lookups")}
    own = lambda side: F.array(F.pmod(F.xxhash64("fingerprint"), count[side]).cast("int"))
    every = lambda side: F.sequence(F.lit(0), count[side] - 1)
    return (
        rows.join(broadcast_if_small(parts), ["segment", "value"], "left")
        # Each block of table rows meets each block of lookups.
        .withColumn("table_block", F.explode(F.when(F.col("lookup"), every("tables")).otherwise(own("tables"))))
        .withColumn("part", F.explode(F.when(F.col("lookup"), own("lookups")).otherwise(every("lookups"))))
        .select("segment", "value", (F.col("part") * count["tables"] + F.col("table_block")).cast("long").alias("part"), "lookup", "fingerprint")
    )


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all those within ``max_bits`` of each other.

    With one segment more than half of ``max_bits``, two near fingerprints
    differ by at most one bit in some segment. Of two values one bit apart,
    the one with the bit unset does the lookup. Entries with more than
    ``ENTRY_ROWS`` fingerprints or lookups are compared block by block.
    """
    grouped = dealt_rows(prints, max_bits).repartition("segment", "value", "part").sortWithinPartitions("segment", "value", "part", "lookup")
    return grouped.mapInPandas(partial(_verify, max_bits=max_bits), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """The connected components of links ``a, b``: ``node, root``, root being the least node.

    Each round links every node's greater neighbours to the least node next to
    it, then every node's lesser neighbours likewise. Long chains shrink by
    doubling, and a star of any size is summed up before it is joined. Each
    round is stored, so that a lost executor costs one round at most.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # A node that has only greater neighbours is their least one and keeps its links through them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents: one row per row of ``docs``.

    Returns ``doc_id, key, check, fingerprint, component, component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the least ``doc_id`` reachable over
    links. Texts without words (null, empty) share fingerprint zero and are
    linked like others; ``component`` is the group's least fingerprint. Equal fingerprints are merged first, so copies cost one
    row. Rows without a ``doc_id`` take part, but never give a group its id.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = stored(fingerprints(docs, words))
    distinct = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(links(distinct.select("fingerprint"), max_bits))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = member.join(ids, "root").select("fingerprint", F.col("root").alias("component"), "component_id")
    return known.join(found, "fingerprint").select("doc_id", "key", "check", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the row with the least ``doc_id`` stays.

    In a group without ids one row stays. All columns are kept.
    """
    found = stored(near_duplicates(docs, words, max_bits))
    first = found.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "check")).alias("first")).where("rows > 1")
    others = found.join(first, "component").where((F.col("key") != F.col("first.key")) | (F.col("check") != F.col("first.check")))
    kept = without(docs, others.select("key", "check"))
    repeated = found.groupBy("key", "check").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])

"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size. The shards take turns, each claiming the first free slot of its order,
until the table is full. A document's hash names a slot and the slot a shard.
Shares differ by at most one slot per turn, and when a shard joins or leaves
few documents move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its position in ``shards``) of every slot; ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names")
    if slots <= len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above the number of shards")
    digests = [hashlib.sha256(name.encode("utf-8")).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``, one row per row of ``docs``.

    The slot comes from a hash of ``doc_id``, so a repeated id stays on one
    shard; rows without an id are dealt by their text. The lookup table is
    broadcast: its size is fixed by ``slots``, whatever the data. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    table = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    slot_shards = spark.range(1).select(F.posexplode(table).alias("slot", "number")).select("slot", F.get(names, F.col("number").cast("int")).alias("shard"))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return docs.select("doc_id", F.pmod(key, F.lit(slots)).cast("int").alias("slot")).join(F.broadcast(slot_shards), "slot").select("doc_id", "slot", "shard")

import random

import numpy as np

from dqkit.llm import simhash


def linked(prints, found):
    """The least member of every fingerprint's group under links."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in found:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {p: top(p) for p in prints}


def near(prints):
    values = np.array(prints, np.int64).view(np.uint64)
    for k, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(values[k + 1 :] ^ value) <= simhash.MAX_BITS):
            yield prints[k], prints[k + 1 + int(other)]


def test_large_entries_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ENTRY_ROWS", 200)
    rng = random.Random(5)
    # Most share their upper half; a few more have it with one bit unset and look it up there.
    high = 0x5A5A5A5B << 32
    prints = list({high | rng.getrandbits(14) for _ in range(1_500)} | {(high ^ (1 << 40)) | rng.getrandbits(14) for _ in range(300)} | {rng.getrandbits(63) for _ in range(500)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = [tuple(r) for r in simhash.links(df).collect()]
    assert linked(prints, got) == linked(prints, near(prints))


def test_blocks_bound_the_rows_of_a_task(spark):
    high = 0x5A5A5A5B << 32
    prints = spark.range(50_000).selectExpr(f"{high}L | id AS fingerprint")
    dealt = simhash.dealt_rows(prints).groupBy("segment", "value", "part", "lookup").count()
    assert dealt.agg({"count": "max"}).first()[0] < 2 * simhash.ENTRY_ROWS

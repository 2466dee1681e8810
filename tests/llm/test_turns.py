import hashlib
import heapq
import itertools

import pytest
from pyspark.sql import functions as F

from dqkit.llm import turns

FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def cheapest(rows):
    """The least (cost, edits) of all ways to repair, by a search that tries them in that order."""
    waiting, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(rows) and last in (0, 3):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        follow = 3 if last == 2 else 2
        heapq.heappush(waiting, (cost + 2, edits + "I", at, follow))
        if at < len(rows):
            row = rows[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if row != "x":
                cut = cost + row.isupper()
                heapq.heappush(waiting, (cut + 2, edits + "R", at + 1, follow))
                if row.lower() in FOLLOWS[last]:
                    heapq.heappush(waiting, (cut, edits + "K", at + 1, FOLLOWS[last][row.lower()]))


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation(length):
    for rows in map("".join, itertools.product("suaoSUAOx", repeat=length)):
        assert turns.repair_edits(rows) == cheapest(rows), rows


def test_conversations_longer_than_a_block():
    pattern = "uaxuuaAsoaUuauauaxxauo"
    for shift in range(len(pattern)):
        rows = (pattern[shift:] + pattern) * 5
        assert turns.repair_edits(rows) == cheapest(rows)


# Chat turns made up for the test.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, None, "user", "First of all."), (2, 3, "user", "Cut o"), (2, 3, "user", "Cut o"), (2, 7, "assistant", " \t"), (2, 8, "tool", "Done!  \n"),
    (3, 5, None, None),
    (None, 0, "assistant", "Ünïcode 🙂?"), (None, 1, "user", ""),
]


def expected(rows):
    """Report and repaired messages of one conversation, in plain Python."""
    space = " \t\n\x0b\x0c\r"
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or ""))
    seen, faults, letters = set(), [], ""
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        fault = "blank" if not text.strip(space) else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(space)[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    known = [r[1] for r in rows if r[1] is not None]
    initials = [(r[2] or "")[:1] for r in rows]
    cost, edits = cheapest(letters)
    out, at = [], 0
    for edit in edits:
        follow = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((follow, ""))
            continue
        if edit != "D":
            out.append((rows[at][2] if edit == "K" else follow, rows[at][3]))
        at += 1
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "edits": edits,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }


def check(df):
    by_key = lambda r: (r[0] is not None, r[0] or 0)
    groups = itertools.groupby(sorted(map(tuple, df.select("conv_id", "turn", "role", "text").collect()), key=by_key), key=lambda r: r[0])
    want = {key: expected(list(rows)) for key, rows in groups}
    got = {r["conv_id"]: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in turns.repair_report(df).collect()}
    assert got == want
    return got


def test_faults_and_repair(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    got = check(rows.withColumn("edits", F.lit(1)).withColumn("part", F.lit("x")))
    assert got[1]["edits"] == "KKK" and got[3]["edits"] == "D"


def test_long_conversation_and_long_text(spark):
    rows = [(7, k, "user" if k % 3 else "assistant", "word " * (20_000 if k == 5 else k % 4) + ("." if k % 5 else ",") + str(k // 2) + "!") for k in range(3_000)]
    check(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))


def test_no_conversations(spark):
    assert turns.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_given_conversations(spark, small):
    check(spark.read.parquet(f"{small}/conversations.parquet"))

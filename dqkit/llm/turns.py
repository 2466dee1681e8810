"""Repair of conversation structure at least cost, by an auction for the shortest path.

A repaired conversation has an optional system message and then one or more
pairs of a user and an assistant message, or nothing at all. Rows can be kept,
given another role or deleted, and empty messages inserted. Each way to do it is
a path through a lattice: a node says how many rows are done and what the last
message was. Every node has a price. A path grows from the start along arcs that
cost just the difference of two prices; where there is none, the price of its
last node rises and the path draws back. When it reaches the end, every arc of
every cheapest path costs exactly the difference of its prices, so the edits are
read off these tight arcs, first letter first.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from dqkit.llm.common import stored

# What the last message was: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The message that can always come next.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
END = (-1, -1)
# The cost to complete a conversation after its last row.
COMPLETE = (0, 2 * INSERT, INSERT, 0)
BLOCK = 16
SPACES = " \t\n\x0b\x0c\r"


def arcs(node: tuple[int, int], rows: str, ends: tuple[int, ...]) -> list[tuple[str, int, tuple[int, int]]]:
    """The edits possible at a node, least letter first, with their cost and the node they lead to.

    ``rows`` has a letter per row: the initial of its role (``o`` for any other
    than s, u and a), in upper case when its text is cut off, or ``x`` when it
    must be deleted.
    """
    done, last = node
    if done == len(rows):
        return [("", ends[last], END)]
    row, follow = rows[done], NEXT[last]
    found = [("D", DELETE, (done + 1, last)), ("I", INSERT, (done, follow))]
    if row != "x":
        cut = TRUNCATED if row.isupper() else 0
        kept = FOLLOWS[last].get(row.lower())
        if kept:
            found.append(("K", cut, (done + 1, kept)))
        found.append(("R", RELABEL + cut, (done + 1, follow)))
    return found


def auction(start: tuple[int, int], out: dict, price: dict) -> None:
    """Raise prices until a path of tight arcs leads from ``start`` to the end."""
    path = [start]
    while path[-1] != END:
        node = path[-1]
        cost, best = min((cost + price[to], to) for _, cost, to in out[node])
        if price[node] == cost:
            path.append(best)
        else:
            price[node] = cost
            if len(path) > 1:
                path.pop()


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: str, ends: tuple[int, ...] = COMPLETE, starts: tuple[int, ...] = (NONE,)) -> dict[int, tuple[int, str, int]]:
    """For each state to start from: the least cost, its least string of edits and the state that it ends in.

    ``ends`` holds what the rest of the conversation costs after each last state.
    """
    # From the end back, and users twice: an insertion leads to a node of the same row.
    nodes = [(done, last) for done in range(len(rows), -1, -1) for last in (USER, ASSISTANT, USER, SYSTEM, NONE)]
    out = {node: arcs(node, rows, ends) for node in nodes}
    price, found = dict.fromkeys([*nodes, END], 0), {}
    for start in starts:
        auction((0, start), out, price)
        tight = {node: [(edit, to) for edit, cost, to in out[node] if price[node] == cost + price[to]] for node in out}
        leads = {END}
        for node in nodes:
            if any(to in leads for _, to in tight[node]):
                leads.add(node)
        node, edits, last = (0, start), "", start
        while node != END:
            last = node[1]
            edit, node = next((edit, to) for edit, to in tight[node] if to in leads)
            edits += edit
        found[start] = (price[(0, start)], edits, last)
    return found


def repair_edits(rows: str) -> tuple[int, str]:
    """Least cost and edits of a conversation of any length, worked out block by block from its end.

    >>> repair_edits("sua")
    (0, 'KKK')
    >>> repair_edits("ux")
    (5, 'KDI')
    """
    blocks = [rows[at : at + BLOCK] for at in range(0, len(rows), BLOCK)]
    known, ends, total = [], COMPLETE, 0
    for number in range(len(blocks) - 1, -1, -1):
        known.append(cheapest_edits(blocks[number], ends, (NONE, SYSTEM, USER, ASSISTANT) if number else (NONE,)))
        costs = [cost for cost, _, _ in known[-1].values()]
        # Prices climb from 0, so what all states cost in common is kept apart.
        total += min(costs)
        ends = tuple(cost - min(costs) for cost in costs)
    edits, state = [], NONE
    for block in reversed(known):
        _, some, state = block[state]
        edits.append(some)
    return total, "".join(edits) + {SYSTEM: "II", USER: "I"}.get(state, "")


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches one by one, each led by whether it begins a conversation."""
    before = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield (row[:1] != before, *row)
            before = row[:1]


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def _audit(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation: its faults, the cost of its repair and the edits."""
    open_row: list = []

    def finished() -> Iterator[tuple]:
        if open_row:
            conv, turns, faults, illegal, letters = open_row
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            yield (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair_edits(letters.decode()))

    for begins, conv, turn, initial, fault, letter in rows:
        if begins:
            yield from finished()
            open_row, initial_before = [conv, None, Counter(), 0, bytearray()], None
        if turn is not None:
            first, last, distinct = open_row[1] or (turn, None, 0)
            open_row[1] = (first, turn, distinct + (turn != last))
        open_row[2][fault] += 1
        open_row[3] += initial_before is not None and initial_before + initial not in ("su", "ua", "au")
        open_row[4] += letter.encode()
        initial_before = initial
    yield from finished()


def _apply(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired rows of conversations of which each begins with a row that holds its edits."""
    conv, edits, at, position, last = None, "", 0, 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, position, last
        while edits.startswith("I", at):
            last = "assistant" if last.startswith("u") else "user"
            yield conv, position, "insert", last, ""
            at, position = at + 1, position + 1

    for begins, row_conv, row_edits, role, text in rows:
        yield from inserted()
        if begins:
            conv, edits, at, position, last = row_conv, row_edits, 0, 0, ""
            continue
        edit, at = edits[at], at + 1
        if edit != "D":
            last = role if edit == "K" else "assistant" if last.startswith("u") else "user"
            yield conv, position, "keep" if edit == "K" else "relabel", last, text
            position += 1
    yield from inserted()


def _digest(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The SHA-256 of every conversation's ``role:text`` lines, taken in one by one."""
    conv, sha = None, None
    for begins, row_conv, _, _, role, text in rows:
        if begins:
            if sha:
                yield conv, sha.hexdigest()
            conv, sha = row_conv, hashlib.sha256()
        else:
            sha.update(b"\n")
        sha.update(f"{role}:{text}".encode())
    if sha:
        yield conv, sha.hexdigest()


def _stream(df: DataFrame, work: Callable[[Iterable[tuple]], Iterator[tuple]], names: str) -> DataFrame:
    """Run a generator over the rows of each partition; the first column keeps the type it has in ``df``."""
    key = df.schema.fields[0]
    schema = StructType([StructField("conv_id", key.dataType), *StructType.fromDDL(names)])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _in_batches(work(_by_conversation(batches)), arrow), schema)


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def audits(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``, one message per row,
    ordered by turn, nulls first, then by role. Returns ``conv_id``, ``gaps``
    (turns missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (rows by their first fault), ``illegal`` (neighbours that are
    not system-user, user-assistant or assistant-user), ``cost`` and ``edits``
    (one letter each: keep, relabel, delete, insert), the least string of all
    cheapest ones. A null text is blank, and a null role is none of the three.
    Rows without a ``conv_id`` form one conversation; an empty table gives none.

    A task reads its conversations row by row and holds one byte of each row.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    role = F.coalesce("role", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha"), F.right(text, F.lit(1)).alias("ending"))
    copy = F.row_number().over(W.partitionBy("conv_id", "role", "sha").orderBy("turn"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marked = _sorted(rows.withColumn("copy", copy).withColumn("fault", fault), "turn", "role", "sha", "copy")
    letters = marked.select("conv_id", "turn", initial.alias("initial"), "fault", letter.alias("letter"))
    return _stream(letters, _audit, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")


def repaired(conversations: DataFrame, audited: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id, position, edit, role, text``.

    ``audited`` is the result of :func:`audits` for the same rows. The messages
    of a conversation come one after another in one partition.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    texts = conversations.select("conv_id", F.lit(None).cast("string").alias("edits"), "role", "text", "turn", F.coalesce("role", F.lit("")).alias("by"), sha.alias("sha"), F.lit(1).alias("part"))
    heads = audited.select("conv_id", "edits", F.lit(0).alias("part"))
    both = _sorted(texts.unionByName(heads, allowMissingColumns=True), "part", "turn", "by", "sha")
    return _stream(both.select("conv_id", "edits", "role", "text"), _apply, "position long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`audits` with ``repaired_sha256``, the SHA-256 of each repaired conversation's ``role:text`` lines."""
    audited = stored(audits(conversations))
    digests = _stream(repaired(conversations, audited), _digest, "repaired_sha256 string").withColumnRenamed("conv_id", "of")
    found = audited.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))

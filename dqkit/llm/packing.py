"""Packing of documents into training sequences of fixed length.

All documents are laid end to end and cut every ``length`` tokens. The first
pass tokenizes them, stores the ids and sums up the tokens of each partition.
Prefix sums over these totals give every partition, and so every document, its
place in the whole corpus; the second pass cuts each document where a sequence
ends. Only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dqkit.llm.common import stored
from dqkit.llm.subwords import encoder

LENGTH = 4096
END = 2


def tokens(docs: DataFrame, spec: str, end: int = END) -> DataFrame:
    """``doc_id, part, before, ids``: each document's ids and how many tokens precede it in its partition.

    ``ids`` holds unsigned 16-bit numbers, ``end`` last. A null text has that id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    tail = np.array([end], "<u2").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, before = encoder(shared.value).encode, 0
        for frame in frames:
            for start in range(0, len(frame), 500):
                some = frame.iloc[start : start + 500]
                ids = [encode(text) + tail for text in some["text"]]
                sizes = np.array([len(x) // 2 for x in ids])
                yield pd.DataFrame({"doc_id": some["doc_id"], "part": some["part"], "before": before + np.cumsum(sizes) - sizes, "ids": ids})
                before += int(sizes.sum())

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(run, f"doc_id {key}, part int, before long, ids binary")


def pack(docs: DataFrame, spec: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, without padding but in the last one.

    ``spec`` is the text of a tokenizer file. One row comes back per piece of a
    document: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit numbers). Null and
    empty texts have the end token alone; repeated rows are packed each by
    itself. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = stored(tokens(docs, spec, end))
    totals = known.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("total"))
    # One row per partition, so the running sum in a single task stays small.
    bases = totals.select("part", (F.sum("total").over(W.orderBy("part")) - F.col("total")).alias("base"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, first, raw in zip(frame["doc_id"], frame["first"], frame["ids"]):
                ids, start = np.frombuffer(raw, "<u2").astype("<u4"), 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, length)
                    piece = ids[start : start + length - offset]
                    rows.append((doc, start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                    start += len(piece)
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    placed = known.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("first"), "ids")
    return placed.mapInPandas(cut, f"doc_id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

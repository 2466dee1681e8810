"""Scoring of texts with a language model learned from the corpus, next to a plain word-frequency score."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqkit.llm import attention
from dqkit.llm.common import identity, stored
from dqkit.llm.subwords import encoder

# The attention weights start from so many windows of so many texts at most. Then every text of the corpus trains
# them, with steps of this size. All counts and the classes of subwords cover the whole corpus.
SAMPLE_TEXTS, WINDOWS_PER_TEXT = 2_000, 16
PACE = 0.001
# Words whose counts are broadcast; those of the others are joined.
FREQUENT = 100_000
COUNTED_AT_ONCE = 300_000
# How much of a word's probability comes from its frequency in the corpus, the rest being spelled by the attention model.
FREQUENCY_WEIGHT = 0.3
END = b""


def words(text: str | None) -> list[bytes]:
    """White-space-separated words with A to Z lower-cased, then the end of the text."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def subwords(spec: str, text: str | None) -> np.ndarray:
    """The subword ids of a text; the vocabulary's last id marks its end."""
    coder = encoder(spec)
    return np.append(np.frombuffer(coder.encode(text), "<u2").astype(np.int64), coder.tokenizer.get_vocab_size() - 1)


def spelled_words(model: attention.Model, spec: str, texts: list[list[bytes]]) -> np.ndarray:
    """The log10 probability of every word of the texts under the attention model, one text after the other: the product of its subwords' probabilities."""
    coder = encoder(spec)
    end = np.array([coder.tokenizer.get_vocab_size() - 1], "<u2").tobytes()
    parts = [[*map(coder.__getitem__, text[:-1]), end] for text in texts]
    logs = np.concatenate([[0.0], np.cumsum(model.score([np.frombuffer(b"".join(p), "<u2").astype(np.int64) for p in parts]))])
    ends = np.cumsum(np.fromiter((len(x) // 2 for p in parts for x in p), np.int64))
    return np.diff(np.concatenate([[0.0], logs[ends]]))


def mixed(spelled: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """log10 of words' probabilities under the attention model mixed with the words' own shares of the corpus."""
    least = spelled + math.log10(1 - FREQUENCY_WEIGHT)  # for words too unlikely for a float
    return np.maximum(np.log10((1 - FREQUENCY_WEIGHT) * 10.0**spelled + FREQUENCY_WEIGHT * frequencies + 1e-300), least)


def frequency_gain(spelled: Column, frequency: Column) -> Column:
    """What a word's share of the corpus adds to its :func:`mixed` value without one."""
    ratio = F.log10(frequency * (FREQUENCY_WEIGHT / (1 - FREQUENCY_WEIGHT))) - spelled
    return F.greatest(ratio, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(ratio)))


def sample_windows(docs: DataFrame, spec: str) -> np.ndarray:
    """Windows drawn at random from texts chosen by their hash, as rows of subword ids."""
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"]:
                rows = attention.windows(subwords(spec, text))
                chosen = np.random.default_rng(zlib.crc32((text or "").encode("utf-8", "replace"))).permutation(len(rows))[:WINDOWS_PER_TEXT]
                yield pd.DataFrame({"window": [row.astype("<i4").tobytes() for row in rows[chosen]]})

    chosen = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = sorted(bytes(r["window"]) for r in chosen.mapInPandas(draw, "window binary").limit(2 * SAMPLE_TEXTS * WINDOWS_PER_TEXT).collect())
    return np.frombuffer(b"".join(found), "<i4").reshape(-1, attention.LENGTH + 1).astype(np.int64)


def coded(docs: DataFrame, spec: str) -> DataFrame:
    """The subword ids of every text, as ``ids``."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"ids": [subwords(spec, text).astype("<u2").tobytes() for text in frame["text"]]})

    return docs.select("text").mapInPandas(code, "ids binary")


def _some_texts(frames: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
    """The ids of coded texts, some hundred texts at a time."""
    for frame in frames:
        for start in range(0, len(frame), 500):
            yield [np.frombuffer(ids, "<u2").astype(np.int64) for ids in frame["ids"].iloc[start : start + 500]]


def _summed(texts: DataFrame, size: int, add: Callable[[np.ndarray, list[np.ndarray]], None]) -> np.ndarray:
    """Counts in ``size`` places over all coded texts: ``add`` counts some texts, each task sums up its own."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.int64)
        for some in _some_texts(frames):
            add(counts, some)
        there = np.flatnonzero(counts)
        yield pd.DataFrame({"place": there, "n": counts[there]})

    found = texts.mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def subword_classes(texts: DataFrame, size: int) -> np.ndarray:
    """The class of each of ``size`` subword ids, from the subwords' frequencies and neighbours in all coded texts."""

    def frequencies(counts: np.ndarray, some: list[np.ndarray]) -> None:
        counts += np.bincount(np.concatenate(some), minlength=size)

    counts = _summed(texts, size, frequencies)
    single, gap = attention.frequent_places(counts), np.full(attention.LENGTH, -1)

    def near(counts: np.ndarray, some: list[np.ndarray]) -> None:
        row = np.concatenate([part for ids in some for part in (ids, gap)])
        attention.neighbours(row[None], single, counts.reshape(-1, size))

    return attention.grouped(_summed(texts, 3 * attention.SINGLE * size, near).reshape(-1, size), counts)


def followers(texts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each subword id follows each class, and the start of a text, in all coded texts."""
    size = len(classes)

    def pairs(counts: np.ndarray, some: list[np.ndarray]) -> None:
        for ids in some:
            np.add.at(counts, np.concatenate([[attention.PAD], classes[ids[:-1]]]) * size + ids, 1)

    return _summed(texts, (attention.CLASSES + 1) * size, pairs).reshape(-1, size)


def improved(model: attention.Model, docs: DataFrame, spec: str, one_in: int = 1) -> attention.Model:
    """Go on training with all texts, or an even share of them, so that what is learned grows with the corpus.

    ``docs`` has the texts as ``text``, or is what :func:`coded` made of them.

    Every task starts from the same weights and learns from its own texts; the
    tasks' weights are then averaged by the windows they have seen.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = sorted(model.weights)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value
        own = attention.Model(start.classes, start.shares, {name: w.copy() for name, w in start.weights.items()})
        step, waiting, seen = attention.Descent(own), [], 0
        for some in _some_texts(frames):
            rows = np.concatenate(waiting + [attention.windows(ids) for ids in some])
            whole = len(rows) - len(rows) % attention.WINDOWS_AT_ONCE
            for begin in range(0, whole, attention.WINDOWS_AT_ONCE):
                step(rows[begin : begin + attention.WINDOWS_AT_ONCE], PACE)
            waiting, seen = [rows[whole:]], seen + whole
        if waiting and len(waiting[0]):
            step(waiting[0], PACE * len(waiting[0]) / attention.WINDOWS_AT_ONCE)
            seen += len(waiting[0])
        if seen:
            flat = np.concatenate([own.weights[name].ravel() for name in names]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat * seen, "seen": seen})

    texts = docs if docs.columns == ["ids"] else coded(docs, spec)
    chosen = texts.where(F.pmod(F.xxhash64("ids", F.lit("learn")), F.lit(one_in)) == 0) if one_in > 1 else texts
    summed = chosen.mapInPandas(learn, "place int, total double, seen long").groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean"))
    found = summed.orderBy("place").toArrow()["mean"].to_numpy()
    if not len(found):
        return model
    cuts = np.cumsum([model.weights[name].size for name in names])[:-1]
    weights = {name: part.reshape(model.weights[name].shape).astype(np.float32) for name, part in zip(names, np.split(found, cuts))}
    return attention.bounded(attention.Model(model.classes, model.shares, weights))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs, summed up within each task before the rows are shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame({"word": list(seen), "n": list(seen.values())})
            seen.clear()
            return rows

        for frame in frames:
            for text in frame["text"]:
                seen.update(words(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, spec: str) -> DataFrame:
    """The log10 probability of every text under a model learned from ``training``.

    Both frames have ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end of
    the text), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (independent words with add-one smoothing) and ``score`` (the
    attention model, each word mixed with its own share of the corpus). A null text
    counts as empty; with an empty training frame every subword of a class is
    equally likely.
    """
    spark = docs.sparkSession
    sample = sample_windows(training, spec)
    size = encoder(spec).tokenizer.get_vocab_size()
    # Each text is encoded once for all that is learned from it.
    texts = coded(training, spec).persist(StorageLevel.DISK_ONLY)
    classes = subword_classes(texts, size)
    model = improved(attention.train(sample, classes, followers(texts, classes)), texts, spec)
    texts.unpersist()

    known = stored(word_counts(training))
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = known.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((model, frequent))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, frequent = shared.value
        for frame in frames:
            for start in range(0, len(frame), 200):
                some = frame.iloc[start : start + 200]
                texts = [words(text) for text in some["text"]]
                cuts = np.cumsum([len(text) for text in texts])[:-1]
                values = np.fromiter((frequent.get(w, 0.0) for text in texts for w in text), float)
                spelled = spelled_words(model, spec, texts)
                scores = mixed(spelled, np.where(values > 0, 10.0**values - 1, 0) / max(1, total))
                found = [row[row > 0] for row in np.split(values, cuts)]
                yield some[["doc_id", "key", "check"]].assign(
                    n_tokens=[len(text) for text in texts],
                    n_frequent=[len(row) for row in found],
                    frequent=[math.fsum(row) for row in found],
                    score=[math.fsum(row) for row in np.split(scores, cuts)],
                    others=[[w for w in text if w not in frequent] for text in texts],
                    spelled=[part[row == 0] for part, row in zip(np.split(spelled, cuts), np.split(values, cuts))],
                )

    read = docs.select("doc_id", *identity(), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(read.mapInPandas(score, f"doc_id {kind}, key long, check long, n_tokens long, n_frequent long, frequent double, score double, others array<binary>, spelled array<double>"))
    repeated = not scored.groupBy("key", "check").count().where("count > 1").isEmpty()
    # The other words' counts are joined, each occurrence with its own probability under the attention model.
    rare = (scored.dropDuplicates(["key", "check"]) if repeated else scored).select("key", "check", F.inline(F.arrays_zip(F.col("others").alias("word"), F.col("spelled").alias("spelled"))))
    rest = rare.join(known, "word").groupBy("key", "check").agg(
        F.count(F.lit(1)).alias("n_rare"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare"),
        F.sum(frequency_gain(F.col("spelled"), F.col("n") / max(1, total))).alias("gain"),
    )
    return scored.join(rest, ["key", "check"], "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )

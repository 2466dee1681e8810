"""A text quality classifier: a small convolutional network over bytes.

Learned filters slide over overlapping chunks that cover the whole text. Each
filter keeps its strongest response in every chunk; the mean over the chunks
goes into one logistic output.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, FILTERS = 5, 16
CHUNK, OVERLAP = 512, 64
# Texts that the network is trained on at most, and passes over them.
SAMPLE, EPOCHS = 1_500, 6


@dataclass
class Network:
    """``filters[p, b]`` is what byte b adds to each filter at place p of a window."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def untrained(cls, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and where it stands."""
        best, places = [], []
        for start in range(0, max(1, len(data) - OVERLAP), CHUNK - OVERLAP):
            chunk = data[start : start + CHUNK]
            chunk = np.pad(chunk, (0, max(0, WIDTH - len(chunk))))
            size = len(chunk) - WIDTH + 1
            response = self.filters[0][chunk[:size]]
            for p in range(1, WIDTH):
                response += self.filters[p][chunk[p : p + size]]
            at = response.argmax(axis=0)
            best.append(response[at, np.arange(FILTERS)])
            places.append(start + at)
        return np.stack(best), np.stack(places)

    def score(self, text: str | None) -> float:
        best, _ = self.pooled(to_bytes(text))
        return float(1 / (1 + np.exp(-np.clip(np.tanh(best + self.bias).mean(axis=0) @ self.weights + self.offset, -30, 30))))


def to_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 0.01, batch: int = 32) -> Network:
    """Fit a network by gradient descent with Adam; both labels weigh the same in total."""
    net = Network.untrained()
    data, labels = [to_bytes(t) for t in texts], np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the score is the one label there is, or 0.5
        net.weights[:] = 0
        net.offset = 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    values = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    rng, step = np.random.default_rng(5), 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for begin in range(0, len(order), batch):
            slopes = [np.zeros_like(v) for v in values]
            some = order[begin : begin + batch]
            for k in some:
                best, places = net.pooled(data[k])
                active = np.tanh(best + net.bias)
                mean = active.mean(axis=0)
                score = 1 / (1 + np.exp(-np.clip(mean @ net.weights + values[3][0], -30, 30)))
                error = (score - labels[k]) * weight[k] / len(some)
                back = error * net.weights * (1 - active**2) / len(active)
                slopes[1] += back.sum(axis=0)
                slopes[2] += error * mean
                slopes[3] += error
                padded = np.pad(data[k], (0, WIDTH))
                for p in range(WIDTH):
                    np.add.at(slopes[0][p], (padded[places + p], np.arange(FILTERS)), back)
            step += 1
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    net.offset = float(values[3][0])
    return net


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on the texts of at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without a
    label or a text are skipped. The bound keeps training on the driver small;
    scoring covers whole texts of all documents.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(sample)
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "quality").limit(sample).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["text"], r["quality"]))
    return train([r["text"] for r in rows], [r["quality"] for r in rows])


def quality(text: Column, net: Network) -> Column:
    """The network's score of each whole text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype=float)

    return score(text)

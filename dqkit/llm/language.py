"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector by shifting each according to its place and multiplying;
a text is the sum of these vectors, and so is a language. A text gets the
language whose profile has the highest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 512
SYMBOLS = 512
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """The symbol of each code point: 0 for anything but letters, upper and lower case alike."""
    of = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            of[code] = low if low < 384 else 384 + low % (SYMBOLS - 384)
    return of


@cache
def _letters() -> list[np.ndarray]:
    """The letter vectors, shifted for the first, second and third place."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, SIZE))
    return [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]


class _Grams(dict):
    """Rows of ``vectors`` by letter triple; a vector is made when its triple is first met."""

    vectors = np.zeros((16_384, SIZE), np.float32)
    chosen = np.zeros((2_048, SIZE), np.float32)

    def __missing__(self, gram: int) -> int:
        first, second, third = _letters()
        self[gram] = row = len(self)
        self.vectors[row] = first[gram // SYMBOLS**2] * second[gram // SYMBOLS % SYMBOLS] * third[gram % SYMBOLS]
        return row

    def total(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the triples' vectors, each as often as it occurs."""
        vector = np.zeros(SIZE, np.float32)
        for start in range(0, len(grams), len(self.chosen)):
            some = grams[start : start + len(self.chosen)]
            if len(self) + len(some) > len(self.vectors):
                self.clear()
            rows = np.fromiter(map(self.__getitem__, some.tolist()), np.int64, len(some))
            chosen = np.take(self.vectors, rows, axis=0, out=self.chosen[: len(some)], mode="clip")
            vector += counts[start : start + len(some)].astype(np.float32) @ chosen
        return vector


_grams = _Grams()


def profile(text: str | None) -> np.ndarray | None:
    """The vector of a text, scaled to length 1; none for a text without letters."""
    symbols = _symbols()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    if not symbols.any():
        return None
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[1:][(symbols[1:] != 0) | (symbols[:-1] != 0)]  # one gap between words
    symbols = np.concatenate([[0], symbols]) if symbols[0] else symbols
    grams, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    vector = _grams.total(grams, counts)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """Languages and their profiles, one row each, scaled to length 1."""

    languages: list[str]
    vectors: np.ndarray

    def identify(self, text: Column) -> Column:
        """``lang`` and ``score`` of each text: the nearest language and its cosine, no less than 0.

        A null text or one without letters is ``und`` with score 0, and so is
        every text when nothing was learned.
        """
        languages, vectors = self.languages, self.vectors

        @F.pandas_udf("lang string, score double")
        def nearest(texts: pd.Series) -> pd.DataFrame:
            found = []
            for text in texts:
                vector = profile(text) if languages else None
                cosines = None if vector is None else vectors @ vector
                found.append((UNKNOWN, 0.0) if cosines is None else (languages[int(cosines.argmax())], min(1.0, max(0.0, float(cosines.max())))))
            return pd.DataFrame(found, columns=["lang", "score"])

        return nearest(text)


def learn(docs: DataFrame) -> Profiles:
    """Build profiles from the ``text`` and ``lang`` of all labelled rows.

    Rows without a language or without letters are skipped. Every text weighs
    the same, whatever its length.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")

    def sums(frames):
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                if (vector := profile(text)) is not None:
                    total[lang] = total.get(lang, 0.0) + vector.astype(float)
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": list(total.values())})

    parts = labelled.mapInPandas(sums, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("place", "value"))
    rows = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector")).orderBy("lang").collect()
    vectors = np.array([[x["value"] for x in r["vector"]] for r in rows], np.float32).reshape(len(rows), SIZE)
    return Profiles([r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))

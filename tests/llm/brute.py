"""Plain-Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def contamination(docs, items, window=13):
    """{doc row number: (n_words, n_hit, n_items, digest, contaminated)} by comparing every position with every window."""
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add("" if item is None else str(item))
    sizes = {len(w) for w in windows}
    out = []
    for _, text in docs:
        found, hit, seen = words(text), set(), set()
        for size in sizes:
            for k in range(len(found) - size + 1):
                if (names := windows.get(tuple(found[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    seen |= names
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        out.append((len(found), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(found)))
    return out


def fingerprint(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not found:
        return 0
    shingles = [" ".join(found[k : k + size]) for k in range(max(1, len(found) - size + 1))]
    values = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))


def components(ids, prints, bits=3):
    """The least id reachable from each row, comparing all pairs of distinct fingerprints."""
    distinct = np.array(sorted(set(prints)), np.uint64)
    label = np.arange(len(distinct))
    near = np.bitwise_count(distinct[:, None] ^ distinct[None, :]) <= bits
    while True:
        new = np.where(near, label[None, :], len(label)).min(axis=1)
        if (new == label).all():
            break
        label = new
    group = {int(p): int(k) for p, k in zip(distinct, label)}
    least = {}
    for i, p in zip(ids, prints):
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    return [least.get(group[p]) for p in prints]


def checksum(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    """The four main kinds by plain regular expressions: [(kind, start, end)]."""
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def phrases(text):
    """(number of words, sorted [(place, label)]) of the counted license phrases."""
    found = words(text)
    out = []
    for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")):
        parts = phrase.split()
        out += [(k, label) for k in range(len(found) - len(parts) + 1) if found[k : k + len(parts)] == parts]
    return len(found), sorted(out)


def top_k(rows, k=5):
    """{(query, rank): (id, score)} by comparing every query with every row."""
    good = [(i, np.floor(np.asarray(v, float) * 256).astype(np.int64)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = {}
    for i, q in good:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in good if j != i and len(v) == len(q))[:k]
            out |= {(i, r + 1): (j, -s) for r, (s, j) in enumerate(best)}
    return out


def word_scores(docs, remainder=2, divisor=7):
    """{doc: (held out, tokens, known, training tokens, score)} of independent words with add-one smoothing."""
    split = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), ""]
    held = {i: zlib.crc32(str(i).encode()) % divisor == remainder for i, _ in docs}
    counts = {}
    for i, text in docs:
        for w in [] if held[i] else split(text):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    score = lambda w: np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1))
    return {i: (held[i], len(split(text)), sum(w in counts for w in split(text)), total, sum(map(score, split(text)))) for i, text in docs}

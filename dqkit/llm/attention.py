"""A small causal self-attention model over subword classes, in numpy.

The network predicts the class of the next subword from those before it. The
subword then follows from its share of that class in the corpus, counted apart
for every class that can stand before it. Texts are
scored in windows that overlap, so that every subword has context before it
and is scored exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES, SINGLE = 128, 32
CONTEXT, SCORED = 8, 24
LENGTH = CONTEXT + SCORED
WIDTH, HIDDEN = 24, 64
PAD = CLASSES  # stands before a text
WINDOWS_AT_ONCE = 128
COUNTED_AT_ONCE = 300_000


def windows(ids: np.ndarray) -> np.ndarray:
    """The windows of a text: rows of ``LENGTH + 1`` ids, the last ``SCORED`` of which are scored; -1 stands before the text."""
    count = -(-len(ids) // SCORED)
    padded = np.full(CONTEXT + 1 + count * SCORED, -1, np.int64)
    padded[CONTEXT + 1 : CONTEXT + 1 + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, LENGTH + 1)[::SCORED]


def frequent_places(counts: np.ndarray) -> np.ndarray:
    """The rank of the most frequent subwords, by id; -1 for all others."""
    single = np.full(len(counts), -1)
    order = np.argsort(-counts, kind="stable")[:SINGLE]
    single[order] = np.arange(len(order))
    return single


# A counter of one byte for each frequent subword, eight to a number; the last row is for all other subwords.
_COUNTERS = np.eye(SINGLE + 1, SINGLE, dtype=np.uint8).view(np.uint64)


def neighbours(rows: np.ndarray, single: np.ndarray, near: np.ndarray | None = None) -> np.ndarray:
    """Count how often each frequent subword stands near each id; -1 in ``rows`` is no subword. Adds to ``near`` if given.

    A row for each frequent subword and side, a column for each id.
    """
    near = np.zeros((3 * SINGLE, len(single)), np.int64) if near is None else near
    ids = np.pad(rows, ((0, 0), (LENGTH, LENGTH)), constant_values=-1).ravel()
    for start in range(LENGTH, len(ids) - LENGTH, COUNTED_AT_ONCE):
        some = ids[start - LENGTH : start + COUNTED_AT_ONCE + LENGTH]
        here = some[LENGTH:-LENGTH]
        places = np.where(some >= 0, single[some], -1)  # -1 takes the last row of the counters
        frequent = _COUNTERS.take(places, axis=0)
        # The direct neighbours on either side count apart from those farther away.
        for block, there in enumerate((places[LENGTH - 1 : -LENGTH - 1], places[LENGTH + 1 :][: len(here)])):
            both = (there >= 0) & (here >= 0)
            np.add.at(near.reshape(-1), (SINGLE * block + there[both]) * len(single) + here[both], 1)
        # Running totals may wrap around; their differences are right, since no counter passes 255.
        sums = np.cumsum(frequent, axis=0)
        around = sums[2 * LENGTH - 1 : -1] - sums[: len(here)]
        for shift in (-1, 0, 1):
            around -= frequent[LENGTH + shift :][: len(here)]
        for place, times in enumerate(np.ascontiguousarray(around.view(np.uint8).T)):
            near[2 * SINGLE + place] += np.bincount(here + 1, times, len(single) + 1)[1:].astype(np.int64)
    return near


def group_subwords(sample: np.ndarray, counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """The class of every subword id, from its neighbours in rows of ids; see :func:`grouped`."""
    return grouped(neighbours(sample, frequent_places(counts)), counts, seed)


def grouped(near: np.ndarray, counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """The class of every subword id.

    The most frequent subwords have a class of their own. The others are
    grouped by k-means over how often each frequent subword stands near them.
    """
    single = frequent_places(counts)
    near = np.sqrt(near.T).astype(np.float32, order="C")
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    rest = np.flatnonzero((single < 0) & (near.any(axis=1)))
    groups = CLASSES - SINGLE
    classes = np.where(single >= 0, single, CLASSES - 1)
    if len(rest) > groups:
        centres = near[np.random.default_rng(seed).choice(rest, groups, replace=False, p=np.maximum(counts[rest], 1) / np.maximum(counts[rest], 1).sum())]
        weight = np.maximum(counts[rest], 1).astype(np.float32)
        for _ in range(12):
            nearest = (near[rest] @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, near[rest] * weight[:, None])
            centres = np.where(sums.any(axis=1, keepdims=True), sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)
        classes[rest] = SINGLE + nearest
    return classes


@dataclass
class Model:
    classes: np.ndarray  # of every subword id
    shares: np.ndarray  # log10 of every id's share of its class, by the class before it
    weights: dict[str, np.ndarray]

    def attend(self, known: np.ndarray) -> dict[str, np.ndarray]:
        """Attention over windows of classes (without the last one); an output for every class at the scored places."""
        w = self.weights
        x = w["classes"].take(known, axis=0)
        x += w["places"]
        own = np.ascontiguousarray(x[:, CONTEXT:])
        q, k, v = _times(own, w["query"]), _times(x, w["key"]), _times(x, w["value"])
        fit = q @ k.transpose(0, 2, 1)
        fit *= np.float32(WIDTH**-0.5)
        np.exp(np.clip(fit, -60, 60, out=fit), out=fit)
        fit *= _SEEN
        pads = known == PAD
        padded = np.flatnonzero(pads.any(axis=1))
        fit[padded] *= 1 - pads[padded, None] * _OTHERS
        fit /= (fit @ np.ones(LENGTH, fit.dtype))[:, :, None]
        mixed = fit @ v
        hidden = _times(own, w["own"])
        hidden += _times(mixed, w["mixed"])
        hidden += w["bias"]
        np.tanh(hidden, out=hidden)
        logits = _times(hidden, w["out"])
        logits += w["prior"]
        if np.abs(w["out"]).sum(axis=0).max() + np.abs(w["prior"]).max() > 70:  # else every exponential is within a float
            logits -= logits.max(axis=2, keepdims=True)
        return {"x": x, "own": own, "q": q, "k": k, "v": v, "fit": fit, "mixed": mixed, "hidden": hidden, "logits": logits}

    def forward(self, known: np.ndarray) -> dict[str, np.ndarray]:
        """The same with log probabilities, as ``log``."""
        found = self.attend(known)
        return found | {"log": found["logits"] - np.log(np.exp(found["logits"]).sum(axis=2, keepdims=True))}

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of every subword of the texts, given as ids, one text after the other.

        The same network as in :meth:`forward`. What depends on a class and its
        place alone is computed once, and only the sums of the exponentials
        are kept, not a probability for every class.
        """
        w = self.weights
        x = (w["places"][:, None] + w["classes"]).reshape(-1, WIDTH)
        queries, keys, values = x @ w["query"] / np.float32(WIDTH**0.5), x @ w["key"], x @ w["value"] @ w["mixed"]
        own, first = x @ w["own"] + w["bias"], np.arange(LENGTH) * (CLASSES + 1)
        prior, ones = np.exp(w["prior"]), np.ones(LENGTH, np.float32)
        rows = np.concatenate([windows(ids) for ids in texts])
        found = []
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            some = rows[start : start + WINDOWS_AT_ONCE]
            known = np.where(some >= 0, self.classes[some], PAD)
            at = known[:, :-1] + first
            fit = queries.take(at[:, CONTEXT:], axis=0) @ keys.take(at, axis=0).transpose(0, 2, 1)
            np.exp(np.clip(fit, -60, 60, out=fit), out=fit)
            fit *= _SEEN
            pads = known[:, :-1] == PAD
            padded = np.flatnonzero(pads.any(axis=1))
            fit[padded] *= 1 - pads[padded, None] * _OTHERS
            fit /= (fit @ ones)[:, :, None]
            hidden = fit @ values.take(at, axis=0)
            hidden += own.take(at[:, CONTEXT:], axis=0)
            logits = np.tanh(hidden, out=hidden).reshape(-1, HIDDEN) @ w["out"]
            target, ids = known[:, CONTEXT + 1 :].ravel(), some[:, CONTEXT + 1 :].ravel()
            target = np.minimum(target, CLASSES - 1)
            log = logits.ravel().take(np.arange(0, logits.size, CLASSES) + target) + w["prior"][target] - np.log(np.exp(logits, out=logits) @ prior)
            found.append((log / np.log(10) + self.shares[known[:, CONTEXT:-1].ravel(), ids])[ids >= 0])
        return np.concatenate(found).astype(float)


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _times(a: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All windows times a matrix, as one product instead of one for each window."""
    return (_flat(a) @ weights).reshape(*a.shape[:-1], weights.shape[1])


# A place sees itself and those before it; a pad is never seen but by itself.
_AT = np.arange(CONTEXT, LENGTH)[:, None]
_SEEN = (np.arange(LENGTH) <= _AT).astype(np.float32)
_OTHERS = (np.arange(LENGTH) != _AT).astype(np.float32)


def class_shares(classes: np.ndarray, counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """log10 of every id's share of its class after each class; ``weight`` draws rare cases towards the share over all."""
    smooth = counts.sum(axis=0) + 0.5
    overall = smooth / np.bincount(classes, smooth, CLASSES)[classes]
    shares = np.empty(counts.shape, np.float32)
    for before, row in enumerate(counts):
        shares[before] = np.log10((row + weight * overall) / (np.bincount(classes, row, CLASSES)[classes] + weight))
    return shares


def train(sample: np.ndarray, classes: np.ndarray, counts: np.ndarray, epochs: int = 4, rate: float = 0.01, batch: int = 128, seed: int = 1) -> Model:
    """Fit the model to sampled windows.

    ``counts`` has, for every class and the start of a text, how often each
    subword id follows it in the whole corpus.
    """
    shares = class_shares(classes, counts)
    rng = np.random.default_rng(seed)
    shape = {"classes": (CLASSES + 1, WIDTH), "places": (LENGTH, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "own": (WIDTH, HIDDEN), "mixed": (WIDTH, HIDDEN), "out": (HIDDEN, CLASSES)}
    weights = {name: rng.normal(0, size[0] ** -0.5 if name not in ("classes", "places") else 0.3, size).astype(np.float32) for name, size in shape.items()}
    weights["bias"] = np.zeros(HIDDEN, np.float32)
    mass = np.bincount(classes, counts.sum(axis=0), CLASSES)
    weights["prior"] = np.log((mass + 1) / (mass + 1).sum()).astype(np.float32)
    model = Model(classes, shares, weights)
    improve = Descent(model)
    steps = epochs * -(-len(sample) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for begin in range(0, len(order), batch):
            improve(sample[order[begin : begin + batch]], rate * (1 - (improve.steps + 1) / (steps + 1)))
    return bounded(model)


class Descent:
    """Steps that lower the loss of a model, each scaled by the slopes seen so far."""

    def __init__(self, model: Model):
        self.model, self.steps = model, 0
        # All weights lie in one array, of which the model's are parts, so that a step takes few operations.
        self.all = np.concatenate([v.ravel() for v in model.weights.values()])
        parts = np.split(self.all, np.cumsum([v.size for v in model.weights.values()])[:-1])
        model.weights = {name: part.reshape(v.shape) for part, (name, v) in zip(parts, model.weights.items())}
        self.first, self.second = np.zeros_like(self.all), np.zeros_like(self.all)

    def __call__(self, sample: np.ndarray, pace: float) -> None:
        self.steps += 1
        slopes = _slopes(self.model, np.where(sample >= 0, self.model.classes[sample], PAD))
        slope = np.concatenate([slopes[name].ravel() for name in self.model.weights])
        self.first += 0.1 * (slope - self.first)
        self.second += 0.01 * (slope**2 - self.second)
        self.all -= pace * (self.first / (1 - 0.9**self.steps)) / (np.sqrt(self.second / (1 - 0.99**self.steps)) + 1e-8)


def bounded(model: Model) -> Model:
    """Keep the exponential of every output within a float."""
    out = model.weights["out"]  # the hidden values it meets lie between -1 and 1
    out *= min(1.0, 60 / np.abs(out).sum(axis=0).max())
    return model


def _slopes(model: Model, known: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean loss over the scored places changes with every weight."""
    w, seen, target = model.weights, known[:, :-1], known[:, CONTEXT + 1 :].ravel()
    f = model.attend(seen)
    there = (target < CLASSES) / np.float32(max(1, (target < CLASSES).sum()))
    error = _flat(np.exp(f["logits"], out=f["logits"]))
    error *= (there / (error @ np.ones(CLASSES, error.dtype)))[:, None]
    error.reshape(-1)[np.arange(0, error.size, CLASSES) + np.minimum(target, CLASSES - 1)] -= there
    hidden = error @ w["out"].T
    bend = np.square(_flat(f["hidden"]))
    hidden *= np.subtract(1, bend, out=bend)
    mixed = (hidden @ w["mixed"].T).reshape(f["mixed"].shape)
    fit = mixed @ f["v"].transpose(0, 2, 1)
    fit -= np.einsum("wij,wij->wi", fit, f["fit"])[:, :, None]
    fit *= f["fit"]
    fit *= np.float32(WIDTH**-0.5)
    q, k, v = fit @ f["k"], fit.transpose(0, 2, 1) @ f["q"], f["fit"].transpose(0, 2, 1) @ mixed
    x = _times(k, w["key"].T) + _times(v, w["value"].T)
    x[:, CONTEXT:] += _times(q, w["query"].T) + (hidden @ w["own"].T).reshape(q.shape)
    order = np.argsort(seen.astype(np.uint8).ravel(), kind="stable")
    found, starts = np.unique(seen.ravel()[order], return_index=True)
    classes = np.zeros_like(w["classes"])
    classes[found] = np.add.reduceat(_flat(x).take(order, axis=0), starts, axis=0)
    own, before = _flat(f["own"]).T, _flat(f["x"]).T
    return {
        "out": _flat(f["hidden"]).T @ error, "prior": error.sum(axis=0),
        "own": own @ hidden, "mixed": _flat(f["mixed"]).T @ hidden, "bias": hidden.sum(axis=0),
        "query": own @ _flat(q), "key": before @ _flat(k), "value": before @ _flat(v),
        "places": x.sum(axis=0), "classes": classes,
    }

"""Personal data in texts: anchors are searched first, local parsers then settle the boundaries.

One Aho-Corasick pass per text finds at-signs, plus signs, digits, URL schemes
and cues such as ``IBAN``. Each anchor starts a small parser that reads only
the characters around it and checks what it reads.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# In the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "account", "identity", "login"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[\s:#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_IDENTITY = re.compile(r"[\s:#.]{0,3}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])")
# Possessive: a candidate is read once, however long its name and password are.
_LOGIN = re.compile(r"[^\s/@:]++:[^\s/@]++@[A-Za-z0-9.-]+")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": "email", "+": "phone", "://": "login"} | {str(d): "digit" for d in range(10)}
    anchors |= {cue: "account" for cue in ("IBAN", "Iban", "iban")} | {cue: "identity" for cue in ("SSN", "ssn", "Social Security Number", "social security number")}
    for anchor, what in anchors.items():
        found.add_word(anchor, what)
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else (2 * int(d)) % 10 + int(d) // 5 for k, d in enumerate(reversed(digits))) % 10 == 0


def _valid_account(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find(text: str | None) -> list[tuple[str, int, int]]:
    """The personal data of a text as (kind, start, end), by kind in the order of ``KINDS``, then place.

    Spans of one kind never overlap. A candidate that fails its check (a part
    above 255, a wrong check digit, too few digits) is skipped as a whole.
    """
    if not text:
        return []
    found, free = [], dict.fromkeys(KINDS, 0)  # free: where the next span of a kind may start

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((KINDS.index(kind), start, end))

    for at, what in _ANCHORS.iter(text):
        if what == "digit":
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                else:  # neither does one start at a later digit of this number
                    free["ip"] = _DIGITS.match(text, at).end()
        elif what == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif what == "phone":
            if m := _PHONE.match(text, at):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif what == "login":
            if at + 1 >= free["login"] and (m := _LOGIN.match(text, at + 1)):
                take("login", m.start(), m.end(), True)
        elif m := (_ACCOUNT if what == "account" else _IDENTITY).match(text, at + 1):
            take(what, m.start(1), m.end(1), what == "identity" or _valid_account(m[1]))
    return [(KINDS[k], start, end) for k, start, end in sorted(found)]


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    spans = sorted((start, end, kind) for kind, start, end in find(text))
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """The spans of each text: an array of ``kind, start, end`` in code points, empty for null and empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] for t in texts], dtype=object)

    return spans(text)


def redacted(text: Column) -> Column:
    """Each text with its personal data replaced, see :func:`redact`; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return clean(text)

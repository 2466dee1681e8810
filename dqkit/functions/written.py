"""Fields of JSON documents as the text they were written as.

Spark's JSON functions read a value and write it anew, which turns ``12.50``
into ``12.5`` and reorders the keys of objects. Here each field is cut out of
the document's own text instead.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = re.compile(r"[ \t\n\r]*")


def _unique_keys(members: list[tuple[str, object]]) -> None:
    if len(dict(members)) < len(members):
        raise ValueError("repeated key")


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Checks values and finds where they end; numbers are not converted.
_VALUES = json.JSONDecoder(object_pairs_hook=_unique_keys, parse_constant=_refuse, parse_float=str, parse_int=str)


def _read_object(text: str, at: int, path: tuple[str, ...], entered: set[tuple[str, ...]] | _Everywhere, found: dict[tuple[str, ...], str | None]) -> int:
    """Put the members of the object at ``at`` into ``found`` by path, those of ``entered`` objects too; returns its end."""

    def expect(mark: str, at: int) -> int:
        at = _GAP.match(text, at).end()
        if not text.startswith(mark, at):
            raise ValueError(f"expected {mark} at {at}")
        return at

    keys = set()
    at = _GAP.match(text, at + 1).end()
    if text.startswith("}", at):
        return at + 1
    while True:
        key, at = _VALUES.raw_decode(text, expect('"', at))
        if key in keys:
            raise ValueError("repeated key")
        keys.add(key)
        start = _GAP.match(text, expect(":", at) + 1).end()
        here = (*path, key)
        if here in entered and text.startswith("{", start):
            value, end = None, _read_object(text, start, here, entered, found)
        else:
            value, end = _VALUES.raw_decode(text, start)
        written = text[start:end]
        found[here] = value if written[0] == '"' else None if written == "null" else written
        at = _GAP.match(text, end).end()
        if text.startswith("}", at):
            return at + 1
        at = expect(",", at) + 1


def written_values(text: str | None, paths: list[str]) -> list[str | None] | None:
    """The fields of a document at dotted ``paths``; None when the text is not one complete JSON object.

    Strings are decoded, other values stay exactly as written. An absent field
    and a JSON null give None. ``NaN``, repeated keys, text after the object
    and nesting too deep to read make the document invalid.
    """
    steps = [tuple(path.split(".")) for path in paths]
    found = _members(text, {step[:k] for step in steps for k in range(1, len(step))})
    return None if found is None else [_storable(value) for value in map(found.get, steps)]


class _Everywhere:
    """Holds every path, so that all objects are entered."""

    def __contains__(self, path: tuple[str, ...]) -> bool:
        return True


def all_written_values(text: str | None) -> dict[str, str] | None:
    """Every field of a document that has a value, by dotted path, and as :func:`written_values` gives it.

    Fields inside objects come beside the objects; arrays are not entered.
    Names that hold a dot are left out with all they contain.
    """
    found = _members(text, _Everywhere())
    return None if found is None else {_storable(".".join(path)): _storable(value) for path, value in found.items() if value is not None and not any("." in name for name in path)}


def _storable(value: str | None) -> str | None:
    """Half of a surrogate pair has no UTF-8 form and becomes a question mark."""
    return None if value is None else value.encode("utf-8", "replace").decode()


def _members(text: str | None, entered: set[tuple[str, ...]] | _Everywhere) -> dict[tuple[str, ...], str | None] | None:
    """The members of a document by path, those of ``entered`` objects too; None when it is not one complete JSON object."""
    start = _GAP.match(text or "").end()
    if not text or not text.startswith("{", start):
        return None
    found: dict[tuple[str, ...], str | None] = {}
    try:
        end = _read_object(text, start, (), entered, found)
    except (ValueError, RecursionError):
        return None
    return found if _GAP.match(text, end).end() == len(text) else None


def written_fields(doc: Column, paths: list[str]) -> Column:
    """:func:`written_values` of every document: an array with one text per path."""

    @F.pandas_udf("array<string>")
    def fields(docs: pd.Series) -> pd.Series:
        return pd.Series([written_values(text, paths) for text in docs], dtype=object)

    return fields(doc)


def all_fields(doc: Column) -> Column:
    """:func:`all_written_values` of every document, as a map from path to text."""

    @F.pandas_udf("map<string,string>")
    def fields(docs: pd.Series) -> pd.Series:
        return pd.Series([all_written_values(text) for text in docs], dtype=object)

    return fields(doc)

"""Strict JSON parsing of text columns and field access by dotted path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """Parse a text as exactly one strict JSON value, as a variant; null when it is not.

    ``try_parse_json`` already rejects ``NaN`` and repeated object keys but
    ignores trailing text. Wrapping the text as an object member and as an
    array element closes that gap: trailing text can only survive one of the
    two wrappers, never both.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_member.isNotNull() & as_element.isNotNull(), F.try_variant_get(as_member, "$.k", "variant"))


def starts_object(text: Column) -> Column:
    """The text begins, after JSON white space, with an object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def _step(name: str) -> str:
    return "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_path(dotted: str) -> str:
    """A variant path for a dotted field name: ``merchant.id`` -> ``$['merchant']['id']``."""
    return "$" + "".join(map(_step, dotted.split(".")))


def field(v: Column, dotted: str) -> Column:
    """The variant at a dotted path of a parsed document; null when absent."""
    return F.try_variant_get(v, json_path(dotted), "variant")


def member(v: Column, name: str) -> Column:
    """The member of a parsed object with exactly this name, dots included; null when absent."""
    return F.try_variant_get(v, "$" + _step(name), "variant")

"""Rendering values as text and comparing cells the way reconciliation does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value when two cells are compared.
NULL_LIKE = ("nan", "none", "null", "")

# Unicode white space plus the ASCII separators \x1c-\x1f, which Python's
# str.strip() also removes.
_OUTER_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def wall_clock(t) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock fields of a naive datetime.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def strip_outer(c: Column) -> Column:
    """Remove white space at both ends of a text."""
    return F.regexp_replace(c, _OUTER_WS, "")


def normalized(c: Column) -> Column:
    """Lower-cased text without outer white space."""
    return F.lower(strip_outer(c))


def is_null_like(c: Column) -> Column:
    """True for SQL null and for texts that normalise to a null-like token."""
    n = normalized(c)
    return n.isNull() | n.isin(*NULL_LIKE)


def values_equivalent(a: Column, b: Column) -> Column:
    """Cells are equivalent when their normalised texts are equal or both null-like.

    A SQL null is treated as the text ``None``.
    """
    na = F.coalesce(normalized(a), F.lit("none"))
    nb = F.coalesce(normalized(b), F.lit("none"))
    return (na == nb) | (na.isin(*NULL_LIKE) & nb.isin(*NULL_LIKE))


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double, with a fractional part and without an exponent (``5.0``, ``10000000.0``).

    Spark prints large and small doubles in scientific notation; there the
    point is moved within the digits, so none is lost.
    """
    s = c.cast("string")
    digits = F.regexp_replace(F.regexp_replace(s, r"E.*|[-.]", ""), r"(?<=.)0+$", "")
    power = F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    after = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(s.startswith("-"), "-").otherwise("")
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def render_value(c: Column, dtype: T.DataType, null_text: str | None = "None") -> Column:
    """Render a column of any Spark type as comparison text; SQL null becomes ``null_text``."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = double_text(c.cast("double"))
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        out = F.to_json(c)
    elif isinstance(dtype, T.BinaryType):
        out = F.lower(F.hex(c))
    else:
        out = c.cast("string")
    return out if null_text is None else F.coalesce(out, F.lit(null_text))

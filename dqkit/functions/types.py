"""Type families and the type names rules may use."""

from __future__ import annotations

from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Type names a rule may give, and the Spark types each accepts. Spark's own
# simple names (``int``, ``bigint``, ``timestamp_ntz``, ...) are accepted too.
TYPE_ALIASES: dict[str, tuple[type, ...]] = {
    "int64": (T.LongType,),
    "int": (T.LongType, T.IntegerType),
    "long": (T.LongType,),
    "bigint": (T.LongType,),
    "int32": (T.IntegerType,),
    "integer": (T.IntegerType,),
    "float64": (T.DoubleType,),
    "float": (T.DoubleType, T.FloatType),
    "double": (T.DoubleType,),
    "float32": (T.FloatType,),
    "str": (T.StringType,),
    "string": (T.StringType,),
    "object": (T.StringType,),
    "bool": (T.BooleanType,),
    "boolean": (T.BooleanType,),
    "datetime64": (T.TimestampType, T.TimestampNTZType),
    "datetime64[ns]": (T.TimestampType, T.TimestampNTZType),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "date": (T.DateType,),
}


def family(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, NUMERIC):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, DATETIME):
        return "datetime"
    return "other"


def value_family(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "numeric"
    if isinstance(v, str):
        return "string"
    return "other"


def type_matches(dtype: T.DataType, name: str) -> bool:
    """Whether a column type answers to a rule's type name (alias or Spark name)."""
    if not isinstance(name, str):
        return False
    key = name.strip().lower()
    if key in TYPE_ALIASES and isinstance(dtype, TYPE_ALIASES[key]):
        return True
    return key in (dtype.simpleString().lower(), dtype.typeName().lower())

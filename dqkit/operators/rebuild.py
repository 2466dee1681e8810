"""A replica table built anew from its documents, with typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.text import strip_outer
from dqkit.operators.reconcile import q
from dqkit.sources.documents import WRITTEN, with_fields

UNREADABLE, UNREADABLE_VALUES = "unreadable_columns", "unreadable_values"

NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)$"
# Date and time, then nothing, Z or an offset in hours and minutes.
MOMENT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|([-+])([01][0-9]|2[0-3]):?([0-5][0-9]))?$"


def moment(text: Column) -> Column:
    """``2024-05-01T08:00:00.000-03:00`` and the like as a UTC ``timestamp_ntz``; UTC is meant without a zone, and other texts are null."""
    part = lambda i: F.regexp_extract(text, MOMENT, i)
    minutes = F.coalesce(part(3).try_cast("int") * 60 + part(4).try_cast("int"), F.lit(0))
    ahead = F.make_dt_interval(mins=F.when(part(2) == "-", -minutes).otherwise(minutes))
    return part(1).try_cast("timestamp_ntz") - ahead


def read_as(written: Column, dtype: T.DataType) -> Column:
    """The text of a JSON value as a value of ``dtype``; null when it does not read as one.

    Strings stay as they are. For the other types outer white space is ignored;
    numbers must be written as JSON writes them, and fit the type.
    """
    if isinstance(dtype, T.StringType):
        return written
    text = strip_outer(written)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if isinstance(dtype, T.TimestampNTZType):
        return moment(text)
    if isinstance(dtype, T.DoubleType):
        number = F.when(text.rlike(NUMBER), text.try_cast(dtype))
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))
    raise ValueError(f"cannot read values of type {dtype.simpleString()} from documents")


def parsed_lines(docs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Document lines with the fields at the paths ``fields`` names, for :func:`rebuilt`; null fields for a line that does not parse."""
    return with_fields(docs, list(fields.values()))


def rebuilt(lines: DataFrame, fields: dict[str, str], schema: T.StructType) -> DataFrame:
    """One row per document key: ``object_id``, the columns of ``schema``, and what could not be read.

    ``lines`` are :func:`parsed_lines` with the same ``fields``, which map
    columns to document paths; a column without a path is null. Of several
    documents with one key, the one exported last counts, then the one with the
    greatest text. ``unreadable_columns`` lists, sorted, the columns whose value
    does not read as their type, and ``unreadable_values`` those values.
    """
    newest = lines.where(F.col(WRITTEN).isNotNull()).groupBy("doc_key").agg(F.max(F.struct("exported_at", "doc", WRITTEN)).alias("m"))
    place = {column: i for i, column in enumerate(fields)}
    written = {f.name: F.get(F.col(f"m.{WRITTEN}"), F.lit(place[f.name])) if f.name in place else F.lit(None).cast("string") for f in schema}
    typed = newest.select(
        F.col("doc_key").alias("object_id"),
        *[read_as(written[f.name], f.dataType).alias(f.name) for f in schema],
        F.struct(*[written[f.name].alias(f.name) for f in schema]).alias("_text"),
    )
    text = lambda name: F.col("_text")[name]
    lost = F.array_compact(F.array(*[
        F.when(q(name).isNull() & text(name).isNotNull(), F.struct(F.lit(name).alias("column"), text(name).alias("value")))
        for name in sorted(schema.names)
    ]))
    found = typed.withColumn("_lost", lost)
    return found.select("object_id", *map(q, schema.names), F.col("_lost.column").alias(UNREADABLE), F.col("_lost.value").alias(UNREADABLE_VALUES))


def totals(source: DataFrame, target: DataFrame, groups: dict[str, Column], amount: str, tolerance: float) -> DataFrame:
    """Rows and amounts of both sides per group: ``source_rows, target_rows, source_amount, target_amount, balanced``.

    ``groups`` names the grouping columns and how each is made from a row of
    either side; nulls form a group. A null or NaN amount adds nothing. Both
    sides go through one aggregation, so no join is needed and a large group is
    summed up where its rows are.
    """
    value = F.coalesce(F.nanvl(F.col(amount), F.lit(0.0)), F.lit(0.0))
    side = lambda rows, is_source: rows.select(*[c.alias(name) for name, c in groups.items()], value.alias("amount"), F.lit(is_source).alias("is_source"))
    both = side(source, True).unionByName(side(target, False))
    mine = {"source": F.col("is_source"), "target": ~F.col("is_source")}
    sums = both.groupBy(*groups).agg(
        *[F.count_if(which).alias(f"{name}_rows") for name, which in mine.items()],
        *[F.sum(F.when(which, F.col("amount")).otherwise(0.0)).alias(f"{name}_amount") for name, which in mine.items()],
    )
    balanced = (F.col("source_rows") == F.col("target_rows")) & (F.abs(F.col("source_amount") - F.col("target_amount")) < tolerance)
    return sums.withColumn("balanced", balanced)

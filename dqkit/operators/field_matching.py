"""Finding the document field behind each replica column by the values they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.text import NULL_LIKE, normalized, render_value
from dqkit.functions.types import DATETIME
from dqkit.functions.written import all_fields
from dqkit.operators.rebuild import moment
from dqkit.operators.reconcile import crowded_keys, q


def _told(value: Column) -> Column:
    """A value as compared; null for a null-like one."""
    value = normalized(value)
    return F.when(~value.isin(*NULL_LIKE), value)


def _time(column: T.StructField) -> Column:
    return (q(column.name) if isinstance(column.dataType, DATETIME) else F.lit(None)).cast("timestamp_ntz")


def _paired(docs: DataFrame, replica: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """``name, path, agreeing, compared`` over all pairs of a document and a replica row with its key.

    Whole rows are joined, so each side is shuffled once and as stored, which
    also deals the parsing over all cores. Values are compared in place and only
    counts leave the task.
    """
    stored = replica.select("object_id", F.struct(*[q(f.name) for f in columns]).alias("row")).where("object_id IS NOT NULL")
    pairs = docs.select("object_id", "doc").hint("merge").join(stored, "object_id").select("doc", "row.*")
    times = [i for i, f in enumerate(columns) if isinstance(f.dataType, DATETIME)]
    values = [_told(render_value(q(f.name), f.dataType)).alias(f"v{i}") for i, f in enumerate(columns)] + [_time(columns[i]).alias(f"t{i}") for i in times]
    names = [f"v{i}" for i in range(len(columns))] + [f"t{i}" for i in times]
    # The row's own values are made before its pair is repeated for every field. The outer form keeps Spark from
    # parsing each document once more to leave out those without fields.
    fields = pairs.select(all_fields(F.col("doc")).alias("fields"), *values).select(F.explode_outer("fields").alias("path", "value"), *names)
    cells = fields.select("path", _told(F.col("value")).alias("text"), moment(F.col("value")).alias("time"), *names)
    same = lambda i: (F.col("text") == F.col(f"v{i}")) | (F.col("time") == F.col(f"t{i}")) if i in times else F.col("text") == F.col(f"v{i}")
    both = lambda i: F.col("text").isNotNull() & F.col(f"v{i}").isNotNull()
    counts = [c for i in range(len(columns)) for c in (F.count_if(same(i)).alias(f"a{i}"), F.count_if(both(i)).alias(f"c{i}"))]
    each = F.array(*[F.struct(F.lit(f.name).alias("name"), F.col(f"a{i}").alias("agreeing"), F.col(f"c{i}").alias("compared")) for i, f in enumerate(columns)])
    return cells.groupBy("path").agg(*counts).select("path", F.inline(each)).select("name", "path", "agreeing", "compared")


def _counted(docs: DataFrame, replica: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """The same as :func:`_paired` for keys that repeat, whose rows are not multiplied out.

    Values are counted per key and field or column, then joined on key and value.
    """
    def count(cells: DataFrame, name: str, copies: str) -> DataFrame:
        forms = F.array(F.struct(F.lit("text").alias("form"), _told(F.col("value")).alias("value")), F.struct(F.lit("time").alias("form"), F.col("time").cast("string").alias("value")))
        return cells.select("object_id", name, F.inline(forms)).where("value IS NOT NULL").groupBy("object_id", name, "form", "value").agg(F.count(F.lit(1)).alias(copies)).checkpoint()

    source = count(docs.select("object_id", F.explode(all_fields(F.col("doc"))).alias("path", "value")).withColumn("time", moment(F.col("value"))), "path", "n")
    cells = F.array(*[F.struct(F.lit(f.name).alias("name"), render_value(q(f.name), f.dataType).alias("value"), _time(f).alias("time")) for f in columns])
    target = count(replica.select("object_id", F.inline(cells)), "name", "m")
    total = F.sum(F.col("n") * F.col("m"))
    agreeing = source.join(target, ["object_id", "form", "value"]).groupBy("name", "path").agg(total.alias("agreeing"))
    texts = lambda side, name, copies: side.where("form = 'text'").groupBy("object_id", name).agg(F.sum(copies).alias(copies))
    compared = texts(source, "path", "n").join(texts(target, "name", "m"), "object_id").groupBy("name", "path").agg(total.alias("compared"))
    return compared.join(agreeing, ["name", "path"], "left").select("name", "path", F.coalesce("agreeing", F.lit(0)).alias("agreeing"), "compared")


def best_fields(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """For each replica column: ``source_column, target_column, agreeing_pairs, compared_pairs``.

    Documents meet the replica rows with their key, every combination where it
    repeats. ``source_column`` is the field, by dotted path, that agrees with
    the column in most pairs, the least path on ties; ``compared_pairs`` are
    those where neither is null-like. Values agree as in reconciliation, and a
    timestamp also with any text of the same moment. Columns that agree with no
    field are left out, and so is the key.

    Whole rows are joined, except for keys that repeat on both sides or very
    often on one: their values are counted first.
    """
    docs = docs.select(F.col("doc_key").alias("object_id"), "doc").where("object_id IS NOT NULL")
    columns = [f for f in replica.schema if f.name != "object_id"]
    crowded = crowded_keys(docs.select("object_id"), replica.select("object_id"))
    if crowded is None:
        counts = _paired(docs, replica, columns)
    else:
        some = lambda how: (docs.join(crowded, "object_id", how), replica.join(crowded, "object_id", how), columns)
        counts = _paired(*some("left_anti")).unionByName(_counted(*some("left_semi")))
    counts = counts.groupBy("name", "path").agg(F.sum("agreeing").alias("agreeing"), F.sum("compared").alias("compared")).where("agreeing > 0")
    # The greatest count, and of equal ones the least path.
    best = counts.groupBy("name").agg(F.min(F.struct((-F.col("agreeing")).alias("less"), "path", "compared")).alias("b"))
    return best.select(F.col("b.path").alias("source_column"), F.col("name").alias("target_column"), (-F.col("b.less")).alias("agreeing_pairs"), F.col("b.compared").alias("compared_pairs"))

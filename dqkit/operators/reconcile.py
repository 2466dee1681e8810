"""Cell-by-cell reconciliation of a document collection with its warehouse replica.

Both sides are rendered as text, one column per mapped pair, and joined row by
row on their key, so each side is shuffled once. A key that is repeated on both
sides would multiply its rows there, and one with very many rows would fill a
task. The rows of such keys are first reduced to distinct cells ``(object_id, column_difference, value)`` with their copy counts
and joined cell by cell, which gives the same pairs of values and their counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqkit.functions.text import NULL_LIKE, normalized, render_value, strip_outer, values_equivalent, wall_clock
from dqkit.sources.documents import WRITTEN, with_fields
from dqkit.sources.sinks import workspace

DIFF_COLUMNS = ["object_id", "value_source", "value_target", "column_difference", "timestamp_checked", "source"]
DIFF_SCHEMA = (
    "object_id string, value_source string, value_target string, column_difference string, "
    "timestamp_checked timestamp_ntz, source string"
)
# Rows of one key on one side from which on they are compared as distinct cells, and how many keys are broadcast at most.
MANY_ROWS = 1_000
BROADCAST_KEYS = 500_000
MAPPING_SCHEMA = "collection_name string, source_column string, target_column string"


class MappingError(ValueError):
    """The mapping table cannot drive a reconciliation of the collection."""


def q(name: str) -> Column:
    """A column by its exact name, however unusual."""
    return F.col("`" + name.replace("`", "``") + "`")


def mapped_pairs(mappings: DataFrame, collection: str) -> list[tuple[str, str]]:
    """Distinct ``(source_column, target_column)`` pairs of one collection, in table order.

    The collection name compares exactly. A collection without mappings is an
    error rather than a silently clean run. The mapping table is
    configuration, so its rows for one collection are collected.
    """
    rows = (
        mappings.withColumn("_pos", F.monotonically_increasing_id())
        .filter((F.col("collection_name") == collection) & F.col("source_column").isNotNull() & F.col("target_column").isNotNull())
        .groupBy("source_column", "target_column")
        .agg(F.min("_pos").alias("_pos"))
        .orderBy("_pos")
        .collect()
    )
    if not rows:
        raise MappingError(f"no column mappings for collection {collection!r}")
    return [(r.source_column, r.target_column) for r in rows]


def check_targets(replica: DataFrame, pairs: list[tuple[str, str]]) -> None:
    missing = sorted({t for _, t in pairs} - set(replica.columns))
    if missing:
        raise MappingError(f"replica lacks mapped columns {missing}")


def document_rows(docs: DataFrame, pairs: list[tuple[str, str]], key: str = "doc_key", keep: list[str] | None = None) -> DataFrame:
    """Parseable documents as ``object_id`` plus one rendered text column per pair (``_c0`` ...).

    With ``keep``, every line is returned (with ``is_document`` and the
    ``keep`` columns), so one parse can serve both the comparison and the
    quarantine of bad lines.
    """
    rows = with_fields(docs, [s for s, _ in pairs])
    values = [F.coalesce(F.get(WRITTEN, F.lit(i)), F.lit("None")).alias(f"_c{i}") for i in range(len(pairs))]
    is_document = F.col(WRITTEN).isNotNull()
    if keep is None:
        return rows.filter(is_document).select(F.col(key).alias("object_id"), *values)
    return rows.select(F.col(key).alias("object_id"), is_document.alias("is_document"), *keep, F.length("doc").alias("doc_length"), *values)


def document_keys(docs: DataFrame, key: str = "doc_key") -> DataFrame:
    """The keys of all lines, read without their documents."""
    return docs.select(F.col(key).alias("object_id"))


def replica_rows(replica: DataFrame, pairs: list[tuple[str, str]], key: str = "object_id") -> DataFrame:
    """Replica rows as ``object_id`` plus one rendered text column per pair (``_c0`` ...)."""
    check_targets(replica, pairs)
    types = {f.name: f.dataType for f in replica.schema.fields}
    return replica.select(
        q(key).alias("object_id"), *[render_value(q(t), types[t]).alias(f"_c{i}") for i, (_, t) in enumerate(pairs)]
    )


def to_cells(wide: DataFrame, pairs: list[tuple[str, str]], copies: str) -> DataFrame:
    """Wide rendered rows to distinct cells ``(object_id, column_difference, value, <copies>)``.

    Rows with a null key are dropped: a null key never matches. The
    aggregation is partial on the map side, so repeated copies of a hot key
    collapse before the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(t).alias("column_difference"), F.col(f"_c{i}").alias("value")) for i, (_, t) in enumerate(pairs)])
    return (
        wide.filter(F.col("object_id").isNotNull())
        .select("object_id", F.inline(cells))
        .groupBy("object_id", "column_difference", "value")
        .agg(F.count(F.lit(1)).alias(copies))
    )


def crowded_keys(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame | None:
    """Keys with several rows on both sides, or very many on one, computed once; None when there are none.

    Few keys are marked for broadcast, so that the rows of either side can be
    told apart without a shuffle.
    """
    workspace(source_keys.sparkSession)  # sets a checkpoint folder where the session has none
    repeated = [keys.groupBy("object_id").agg(F.count(F.lit(1)).alias("n")).filter("object_id IS NOT NULL AND n > 1") for keys in (source_keys, target_keys)]
    both = repeated[0].join(repeated[1].select("object_id"), "object_id")
    many = [keys.filter(F.col("n") > MANY_ROWS) for keys in repeated]
    found = both.union(many[0]).union(many[1]).select("object_id").distinct().checkpoint()
    n = found.count()
    return None if n == 0 else F.broadcast(found) if n <= BROADCAST_KEYS else found


def cell_pairs(source_wide: DataFrame, target_wide: DataFrame, pairs: list[tuple[str, str]], source_keys: DataFrame | None = None) -> DataFrame:
    """Pair the cells of both sides on exact key text and column.

    Output ``(object_id, column_difference, value_source, value_target,
    source_copies, target_copies)``; each row stands for
    ``source_copies * target_copies`` (document, replica row) pairs, and the
    same values can come in several rows. ``source_keys`` can name the keys of
    the source, and more, where rendering it only to count keys would be dear.
    """
    crowded = crowded_keys(source_wide if source_keys is None else source_keys, target_wide)
    rows = lambda wide, how: wide if crowded is None else wide.join(crowded, "object_id", how)
    s = rows(source_wide, "left_anti").select("object_id", F.struct(*[f"_c{i}" for i in range(len(pairs))]).alias("s"))
    t = rows(target_wide, "left_anti").select("object_id", F.struct(*[f"_c{i}" for i in range(len(pairs))]).alias("t"))
    one = F.lit(1).cast("bigint")
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_difference"), F.col(f"s._c{i}").alias("value_source"), F.col(f"t._c{i}").alias("value_target"),
            one.alias("source_copies"), one.alias("target_copies"),
        )
        for i, (_, name) in enumerate(pairs)
    ])
    paired = s.join(t, "object_id").select("object_id", F.inline(cells))
    if crowded is None:
        return paired
    s = to_cells(rows(source_wide, "left_semi"), pairs, "source_copies").withColumnRenamed("value", "value_source")
    t = to_cells(rows(target_wide, "left_semi"), pairs, "target_copies").withColumnRenamed("value", "value_target")
    return paired.unionByName(s.join(t, ["object_id", "column_difference"]))


def cell_differences(pairs_df: DataFrame) -> DataFrame:
    """Distinct non-equivalent cells, values as rendered (before normalisation)."""
    different = pairs_df.filter(~values_equivalent(F.col("value_source"), F.col("value_target")))
    return different.select("object_id", "value_source", "value_target", "column_difference").distinct()


def union_differences(spark, *diffs: DataFrame) -> DataFrame:
    """Stack difference frames by column name; no input gives an empty frame of the log's columns."""
    if not diffs:
        return spark.createDataFrame([], DIFF_SCHEMA)
    out = diffs[0]
    for d in diffs[1:]:
        out = out.unionByName(d)
    return out


def stamp_run(diffs: DataFrame, source: str, checked_at: dt.datetime) -> DataFrame:
    """Add the collection name and the one check time shared by the whole run."""
    return diffs.select(
        "object_id",
        "value_source",
        "value_target",
        "column_difference",
        wall_clock(checked_at).alias("timestamp_checked"),
        F.lit(source).alias("source"),
    )


def differences(docs: DataFrame, replica: DataFrame, mappings: DataFrame, collection: str) -> DataFrame:
    """The distinct mismatching cells of a collection and its replica (no stamp)."""
    pairs = mapped_pairs(mappings, collection)
    return cell_differences(cell_pairs(document_rows(docs, pairs), replica_rows(replica, pairs), pairs, document_keys(docs)))


def equivalence_classes(docs: DataFrame, replica: DataFrame, mappings: DataFrame, collection: str) -> DataFrame:
    """Per mapped column: joined pairs whose texts are identical, equal after normalisation, or different."""
    pairs = mapped_pairs(mappings, collection)
    cp = cell_pairs(document_rows(docs, pairs), replica_rows(replica, pairs), pairs, document_keys(docs))
    n = F.col("source_copies") * F.col("target_copies")
    same = F.col("value_source") == F.col("value_target")
    equiv = values_equivalent(F.col("value_source"), F.col("value_target"))
    agg = cp.groupBy("column_difference").agg(
        F.sum(F.when(same, n).otherwise(0)).alias("identical"),
        F.sum(F.when(~same & equiv, n).otherwise(0)).alias("normalised"),
        F.sum(F.when(~equiv, n).otherwise(0)).alias("different"),
    )
    targets = docs.sparkSession.createDataFrame([(t,) for t in dict.fromkeys(t for _, t in pairs)], "column_name string")
    return (
        targets.join(agg.withColumnRenamed("column_difference", "column_name"), "column_name", "left")
        .select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("identical", "normalised", "different")])
    )


def key_presence(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Per distinct key: copies on each side (0 when absent). Keys compare as exact text.

    Each side is counted before the join, so a hot key is one row per side.
    Null keys are kept as their own group.
    """
    s = source_keys.groupBy("object_id").agg(F.count(F.lit(1)).alias("source_copies"))
    t = target_keys.groupBy("object_id").agg(F.count(F.lit(1)).alias("target_copies"))
    joined = s.join(t, s["object_id"].eqNullSafe(t["object_id"]), "full_outer").select(
        F.coalesce(s["object_id"], t["object_id"]).alias("object_id"),
        F.coalesce("source_copies", F.lit(0)).alias("source_copies"),
        F.coalesce("target_copies", F.lit(0)).alias("target_copies"),
    )
    return joined


def unmatched_keys(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Keys on one side only, with their copies on that side. A null key never matches."""
    p = key_presence(source_keys, target_keys)
    null_key = F.col("object_id").isNull()
    rows = []
    src_only = p.filter((F.col("target_copies") == 0) | null_key).filter(F.col("source_copies") > 0)
    rows.append(src_only.select("object_id", F.lit("source_only").alias("side"), F.col("source_copies").alias("copies")))
    tgt_only = p.filter((F.col("source_copies") == 0) | null_key).filter(F.col("target_copies") > 0)
    rows.append(tgt_only.select("object_id", F.lit("target_only").alias("side"), F.col("target_copies").alias("copies")))
    return rows[0].unionByName(rows[1])


def key_near_misses(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Keys on one side only that would match a key of the other side after stripping and lower-casing.

    The comparison joins on exact key text, so an upper-cased or padded copy
    of an id shows up as one missing and one extra row. This pairs such keys:
    only unmatched keys are normalised and joined, a small share of all keys.
    """
    p = key_presence(source_keys, target_keys).filter(F.col("object_id").isNotNull())
    norm = normalized(F.col("object_id"))
    src = p.filter(F.col("target_copies") == 0).select(F.col("object_id").alias("source_key"), norm.alias("k"))
    tgt = p.filter(F.col("source_copies") == 0).select(F.col("object_id").alias("target_key"), norm.alias("k"))
    pairs = src.join(tgt, "k")
    issue = (
        F.when((F.col("target_key") != F.col("source_key")) & (strip_outer(F.col("target_key")) == strip_outer(F.col("source_key"))), "padding")
        .when(F.lower(F.col("target_key")) == F.lower(F.col("source_key")), "case")
        .otherwise("case_and_padding")
    )
    return pairs.select("target_key", "source_key", issue.alias("issue"))


def extract_fields(docs: DataFrame, mappings: DataFrame, collection: str) -> DataFrame:
    """Parseable documents as flat text rows: ``object_id`` from ``_id``, one column per mapped target."""
    pairs = mapped_pairs(mappings, collection)
    first_source: dict[str, str] = {}
    for s, t in pairs:
        first_source.setdefault(t, s)
    rows = with_fields(docs.select("doc"), ["_id.$oid", "_id", *first_source.values()]).filter(F.col(WRITTEN).isNotNull())
    value = lambda i: F.get(WRITTEN, F.lit(i))
    return rows.select(
        F.coalesce(value(0), value(1)).alias("object_id"),
        *[F.coalesce(value(i), F.lit("None")).alias(t) for i, t in enumerate(first_source, 2)],
    )


def null_like_text(c: Column) -> Column:
    """Non-null text that normalises to a null-like token."""
    return c.isNotNull() & normalized(c).isin(*NULL_LIKE)


def padded_text(c: Column) -> Column:
    return c.isNotNull() & (strip_outer(c) != c)

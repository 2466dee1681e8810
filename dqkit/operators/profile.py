"""Profiles of replicas and exports: counts, encodings of missing values, schema drift, skew."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.text import NULL_LIKE, double_text, normalized, strip_outer
from dqkit.sources.documents import PARSED, parse_documents
from dqkit.sources.sinks import workspace


def q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


# JSON text of timestamps to the microsecond.
_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _value(c: Column, dtype: T.DataType) -> Column:
    """The column with floating NaN read as null."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def profile_text(c: Column, dtype: T.DataType) -> Column:
    """A value as profile text: decimal integers, shortest doubles, true/false, timestamps without zero fractions."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        frac = F.date_format(c, "SSSSSS")
        return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, non-null values, exact distinct values, least and greatest value as text.

    Counts and extremes come from one aggregate over the table. Distinct
    values are counted in one long-form pass (column name, value text) whose
    map-side aggregation collapses repeats before the shuffle.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        v = _value(q(f.name), f.dataType)
        aggs += [F.count(v).alias(f"nn{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    wide = df.agg(*aggs)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"nn{i}").alias("non_null"),
                        profile_text(F.col(f"mn{i}"), f.dataType).alias("min_text"),
                        profile_text(F.col(f"mx{i}"), f.dataType).alias("max_text"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    # Distinct values keyed by an exact text of each value (JSON keeps types apart).
    cells = F.array(
        *[F.struct(F.lit(f.name).alias("c"), F.to_json(F.struct(_value(q(f.name), f.dataType).alias("v")), _EXACT).alias("t")) for f in fields]
    )
    distinct = (
        df.select(F.inline(cells))
        .filter(F.col("t") != "{}")
        .distinct()
        .groupBy(F.col("c").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = stats.join(distinct, "column_name", "left")
    return out.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("non_null").cast("bigint"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_text",
        "max_text",
    )


def null_like_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL nulls, null-like texts and padded strings, in one aggregate."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = q(f.name)
        text = c.cast("string") if not isinstance(f.dataType, (T.FloatType, T.DoubleType)) else double_text(c)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(c.isNotNull() & normalized(text).isin(*NULL_LIKE)).alias(f"l{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & (strip_outer(c) != c)).alias(f"p{i}"))
        else:
            aggs.append(F.lit(0).alias(f"p{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("rows").cast("bigint").alias("rows"),
                        F.col(f"n{i}").cast("bigint").alias("sql_nulls"),
                        F.col(f"l{i}").cast("bigint").alias("null_like_texts"),
                        F.col(f"p{i}").cast("bigint").alias("padded"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


_KINDS = ["null", "string", "number", "boolean", "array", "object"]


def field_presence(docs: DataFrame) -> DataFrame:
    """Per top-level field of parseable documents: presence, JSON type counts, null-like strings, absence.

    Every document also contributes one entry with a null field name, so
    the same aggregation counts the lines. The small per-field result (one
    row per field name) is cached, so reading the count back and returning
    the rows parse the documents only once.
    """
    parsed = parse_documents(docs.select("doc")).filter("is_document")
    fields = F.try_variant_get(F.col(PARSED), "$", "map<string,variant>")
    entries = F.concat(
        F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("v"))),
        F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("variant").alias("v"))),
    )
    cells = parsed.select(F.inline(entries))
    kind = F.schema_of_variant(F.col("v"))
    kind_name = (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    text = F.try_variant_get(F.col("v"), "$", "string")
    per_field = cells.withColumn("k", kind_name).groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        *[F.count_if(F.col("k") == k).alias(f"{k}_values") for k in _KINDS],
        F.count_if((F.col("k") == "string") & normalized(text).isin(*NULL_LIKE)).alias("null_like_strings"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    sentinel = per_field.filter(F.col("field").isNull()).select("present").collect()
    lines = sentinel[0]["present"] if sentinel else 0
    out = per_field.filter(F.col("field").isNotNull()).select(
        "field",
        F.col("present").cast("bigint"),
        (F.lit(lines) - F.col("present")).cast("bigint").alias("absent"),
        *[F.col(f"{k}_values").cast("bigint") for k in _KINDS],
        F.col("null_like_strings").cast("bigint"),
    )
    return out


def duplicate_keys(df: DataFrame, key: str = "object_id", ignore: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Keys loaded more than once: copies, distinct versions, and the columns whose values disagree.

    Only repeated keys go further than the first (map-side combined) count;
    versions are deduplicated before the per-column comparison, so a hot key
    costs its distinct versions, not its copies.
    """
    compared = [c for c in df.columns if c != key and c not in ignore]
    keyed = df.filter(q(key).isNotNull())
    copies = keyed.groupBy(q(key).alias("k")).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    versions = (
        keyed.select(q(key).alias("k"), *[q(c) for c in compared])
        .join(copies.select("k"), "k", "left_semi")
        .distinct()
    )
    n_versions = versions.groupBy("k").agg(F.count(F.lit(1)).alias("distinct_versions"))
    cells = F.array(*[F.struct(F.lit(c).alias("c"), F.to_json(F.struct(q(c).alias("v")), _EXACT).alias("t")) for c in compared])
    conflicts = (
        versions.select("k", F.inline(cells))
        .distinct()
        .groupBy("k", "c")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("k")
        .agg(F.sort_array(F.collect_list("c")).alias("conflicting_columns"))
    )
    return (
        copies.join(n_versions, "k")
        .join(conflicts, "k", "left")
        .select(
            F.col("k").alias(key),
            F.col("copies").cast("bigint"),
            F.col("distinct_versions").cast("bigint"),
            F.coalesce("conflicting_columns", F.array().cast("array<string>")).alias("conflicting_columns"),
        )
    )


def freshness(df: DataFrame, late_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Per merchant: load lag after issue in seconds (rows, late rows, greatest and mean lag)."""
    lag = (F.timestamp_diff("MICROSECOND", F.col("issued_at"), F.col("loaded_at")) / 1e6).cast("double")
    rows = df.select("merchant_id", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_seconds).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact share.

    A grouped count combines on the map side, so even the hottest key is one
    partial count per task; the row total is a scalar from a count.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, (F.col("n") / F.lit(float(max(total, 1)))).alias("share")).filter(F.col("share") >= min_share)


def approx_distinct_per_group(df: DataFrame, key: str, value: Column, rsd: float = 0.02) -> DataFrame:
    """Per group: an HLL estimate of distinct values (relative error ``rsd``) and the exact row count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).alias("distinct_owners"), F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("_holders"),
    ).filter(F.col("_holders") > 0).drop("_holders")


def approx_quantiles(df: DataFrame, column: str, quantiles: list[float], rank_error: float) -> DataFrame:
    """Approximate quantiles of non-null, non-NaN values with rank error at most ``rank_error * n``."""
    dtype = df.schema[column].dataType
    v = _value(q(column), dtype)
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    got = df.select(v.alias("v")).filter(F.col("v").isNotNull()).agg(
        F.percentile_approx(F.col("v").cast("double"), quantiles, accuracy).alias("p")
    )
    return got.select(
        F.posexplode(F.col("p")).alias("i", "observed")
    ).select(
        F.element_at(F.array(*[F.lit(x) for x in quantiles]), F.col("i") + 1).alias("quantile"), "observed"
    )


def tree_depths(nodes: DataFrame) -> DataFrame:
    """Depth and root of every node of a parent-link forest, by pointer jumping.

    ``nodes`` has ``id`` and ``parent`` (null for a root; a parent that is not
    a node makes a root too). Each round joins the unfinished nodes to their
    current ancestors, doubling the distance covered, so a chain of length d
    finishes in about log2(d) rounds of distributed joins. Finished nodes leave
    the join: all those of a tree share its root as ancestor. Nodes on a cycle,
    or leading into one, never reach a root and keep a null depth and root.
    Every round is checkpointed, so a lost executor costs one round at most.
    """
    # Lineage cuts need a checkpoint folder; the workspace sets one when the
    # session has none.
    workspace(nodes.sparkSession)
    ids = nodes.select(F.col("id").alias("pid"))
    linked = nodes.join(ids, nodes["parent"] == ids["pid"], "left").select(
        "id", F.when(F.col("pid").isNotNull(), F.col("parent")).alias("parent")
    )
    state = linked.select(
        "id",
        F.coalesce("parent", "id").alias("cur"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("hops"),
        F.col("parent").isNull().alias("done"),
    )
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        state = state.checkpoint()
        waiting = state.filter(~F.col("done"))
        if waiting.isEmpty():
            break
        ancestors = state.select(F.col("id").alias("cur"), F.col("cur").alias("next"), F.col("hops").alias("further"), F.col("done").alias("at_root"))
        moved = waiting.join(ancestors, "cur").select(
            "id", F.col("next").alias("cur"), (F.col("hops") + F.col("further")).alias("hops"), F.col("at_root").alias("done")
        )
        state = state.filter("done").unionByName(moved)
    return state.select(
        "id",
        F.when(F.col("done"), F.col("cur")).alias("root_id"),
        F.when(F.col("done"), F.col("hops") + 1).cast("int").alias("depth"),
    )

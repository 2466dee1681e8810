"""What must be written to a replica so that it matches its documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.functions.text import values_equivalent
from dqkit.operators.reconcile import crowded_keys, document_rows, mapped_pairs, replica_rows
from dqkit.sources.sinks import workspace

PLAN_SCHEMA = "object_id string, action string, columns array<string>, replica_rows bigint"


def latest_documents(docs: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per document key: ``object_id`` and its latest document's values in ``latest``, null when no line parses.

    Of several documents, the one exported last counts, then the one with the greatest text.
    """
    values = [f"_c{i}" for i in range(len(pairs))]
    rows = document_rows(docs, pairs, keep=["exported_at", "doc"])
    newest = F.max(F.when(F.col("is_document"), F.struct("exported_at", "doc", *values)))
    found = rows.groupBy("object_id").agg(newest.alias("m"))
    return found.select("object_id", F.when(F.col("m").isNotNull(), F.struct(*[F.col(f"m.{v}").alias(v) for v in values])).alias("latest"))


def repair_plan(docs: DataFrame, replica: DataFrame, mappings: DataFrame, collection: str) -> DataFrame:
    """One row per key whose replica rows must change: ``object_id, action, columns, replica_rows``.

    ``insert``: a document without replica rows. ``delete``: replica rows
    without a document line, those without a key among them. ``merge``: a
    document with several replica rows. ``update``: one replica row with cells
    that differ. ``columns`` lists the mapped columns to write, sorted: all for
    an insert, none for a delete, else those that differ in any of the rows. A
    key whose document lines all fail to parse is left alone.

    Documents are parsed once. Rows are compared where they meet their document and only then counted by
    key. The documents of keys with very many replica rows are sent to the rows
    instead, so that no task holds all rows of a key.
    """
    pairs = mapped_pairs(mappings, collection)
    workspace(docs.sparkSession)  # sets a checkpoint folder where the session has none
    latest, rows = latest_documents(docs, pairs).checkpoint(), replica_rows(replica, pairs)
    columns = sorted({target for _, target in pairs})

    def compared(documents: DataFrame, rows: DataFrame) -> DataFrame:
        differs = {c: [~values_equivalent(F.col(f"latest._c{i}"), F.col(f"_c{i}")) for i, (_, target) in enumerate(pairs) if target == c] for c in columns}
        flags = F.array(*[reduce(lambda a, b: a | b, differs[c]) for c in columns])
        met = rows.join(documents.where("latest IS NOT NULL"), "object_id").select("object_id", flags.alias("flags"))
        return met.groupBy("object_id").agg(*[F.max(F.get("flags", F.lit(i))).alias(f"d{i}") for i in range(len(columns))])

    crowded = crowded_keys(latest.select("object_id"), replica.select("object_id"))
    if crowded is None:
        cells = compared(latest, rows)
    else:
        few = compared(latest.join(crowded, "object_id", "left_anti"), rows.join(crowded, "object_id", "left_anti"))
        cells = few.union(compared(F.broadcast(latest.join(crowded, "object_id", "left_semi")), rows.join(crowded, "object_id", "left_semi")))

    differing = F.array_compact(F.array(*[F.when(F.col(f"d{i}"), c) for i, c in enumerate(columns)]))
    counts = replica.groupBy("object_id").agg(F.count(F.lit(1)).alias("replica_rows"))
    keys = latest.select("object_id", F.lit(True).alias("known"), F.col("latest").isNotNull().alias("parsed"))
    both = keys.join(counts, "object_id", "full_outer").join(cells, "object_id", "left")
    action = (
        F.when(F.col("known").isNull(), "delete")
        .when(~F.col("parsed"), None)
        .when(F.col("replica_rows").isNull(), "insert")
        .when(F.col("replica_rows") > 1, "merge")
        .when(F.size(differing) > 0, "update")
    )
    written = F.when(F.col("action") == "insert", F.array(*map(F.lit, columns))).when(F.col("action") == "delete", F.array().cast("array<string>")).otherwise(differing)
    return both.withColumn("action", action).where("action IS NOT NULL").select("object_id", "action", written.alias("columns"), F.coalesce("replica_rows", F.lit(0)).alias("replica_rows"))

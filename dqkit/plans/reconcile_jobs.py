"""Reconciliation jobs over a folder of the service's tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
file per table (``source_docs``, ``voucher_replica``, ``taxonomy_docs``,
``taxonomy_replica``, ``column_mappings``). Jobs that write use the session's
workspace (see :func:`dqkit.sources.sinks.workspace`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.text import NULL_LIKE, normalized, wall_clock
from dqkit.operators import difflog as D
from dqkit.operators import reconcile as R
from dqkit.operators import field_matching, log_history, rebuild, repair, tree_paths
from dqkit.plans import reconcile as P
from dqkit.sources.documents import WRITTEN, with_fields
from dqkit.sources.sinks import location, read_current, read_runs, replace_table, write_run
from dqkit.sources.tables import name_tables, read_table, spread

# The daily check time of the reconciliation these jobs replay.
CHECKED_AT = dt.datetime(2025, 1, 1, 12, 0, 0)

# Which export and which replica table hold each collection.
CATALOGUE = {
    "vouchers": ("source_docs", "voucher_replica"),
    "taxonomies": ("taxonomy_docs", "taxonomy_replica"),
}


def documents(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    docs_table, _ = CATALOGUE[collection]
    return spread(read_table(spark, tables_dir, docs_table).filter(F.col("collection") == collection))


def replica(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, CATALOGUE[collection][1]))


def mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_mappings")


def _reconcile(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    log = location(spark, "difference_log", tables_dir)
    P.reconcile_collection(
        documents(spark, tables_dir, collection),
        replica(spark, tables_dir, collection),
        mappings(spark, tables_dir),
        collection,
        CHECKED_AT,
        log,
        location(spark, "reconciliation_runs", tables_dir),
        location(spark, "document_quarantine", tables_dir),
    )
    return P.read_run(spark, log, collection, CHECKED_AT)


def reconcile_vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare voucher documents with ``voucher_replica``; log and return the differing cells."""
    return _reconcile(spark, tables_dir, "vouchers")


def reconcile_taxonomies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare taxonomy documents with ``taxonomy_replica``; log and return the differing cells."""
    return _reconcile(spark, tables_dir, "taxonomies")


def reconcile_all_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile every collection of the mapping table; one outcome row per collection."""
    cat = {name: (documents(spark, tables_dir, name), replica(spark, tables_dir, name)) for name in CATALOGUE}
    outcomes = P.reconcile_catalogue(
        spark,
        mappings(spark, tables_dir),
        cat,
        CHECKED_AT,
        location(spark, "difference_log", tables_dir),
        location(spark, "reconciliation_runs", tables_dir),
        location(spark, "document_quarantine", tables_dir),
    )
    return spark.createDataFrame(
        [(o.collection, o.outcome, o.differences) for o in outcomes],
        "collection_name string, outcome string, differences bigint",
    )


# The alerts raised after the reconciliation above.
ALERT_START, ALERT_END = dt.datetime(2024, 12, 31, 12, 30), dt.datetime(2025, 1, 1, 12, 30)
ALERT_SCHEMA = (
    "source string, latest_checked timestamp_ntz, difference_count bigint, objects bigint, first_seen_cells bigint, "
    "subject string, message string"
)


def daily_reconcile_and_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job: reconcile every collection, log the differences, then raise alerts from the grown log.

    All of it works on named tables of one database: mappings, history and
    documents are read from it, and ``difference_log``, ``reconciliation_runs``,
    ``document_quarantine`` and ``alert_outbox`` are written to it. A repeated
    run takes the place of its earlier rows in each.
    """
    tables = [name for pair in CATALOGUE.values() for name in pair] + ["column_mappings", "diff_log"]
    # A session without a lasting catalog knows no tables of earlier ones, so each gets a folder of its own.
    folder = location(spark, f"daily/{spark.sparkContext.applicationId}", tables_dir)
    database = name_tables(spark, tables_dir, tables, "daily_" + folder.split("/")[-3], folder)
    log, runs, bad_lines, outbox = (f"{database}.{name}" for name in ("difference_log", "reconciliation_runs", "document_quarantine", "alert_outbox"))
    collections = {name: (documents(spark, database, name), replica(spark, database, name)) for name in CATALOGUE}
    P.reconcile_catalogue(spark, mappings(spark, database), collections, CHECKED_AT, log, runs, bad_lines)
    grown = R.union_differences(spark, read_table(spark, database, "diff_log", R.DIFF_COLUMNS), P.read_differences(spark, log))
    run = {"evaluation": P.tag(ALERT_END)}
    alerts = D.run_alerts(grown, ALERT_START, ALERT_END, log.removeprefix("catalog:"))
    write_run(alerts.withColumn("evaluation", F.lit(run["evaluation"])), outbox, run, ["evaluation"])
    return read_runs(spark, outbox, ALERT_SCHEMA, run)


def replica_repair_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows to insert, update, merge or delete in ``voucher_replica`` so that it matches the documents; written to a table."""
    plan = repair.repair_plan(documents(spark, tables_dir, "vouchers"), replica(spark, tables_dir, "vouchers"), mappings(spark, tables_dir), "vouchers")
    path, run = location(spark, "voucher_repair_plan", tables_dir), {"run": P.tag(CHECKED_AT)}
    write_run(plan.withColumn("run", F.lit(run["run"])), path, run, ["run"])
    return read_runs(spark, path, repair.PLAN_SCHEMA, run)


# The replica's typed columns, and the document fields of those that no mapping names.
VOUCHER_COLUMNS = (
    T.StructType()
    .add("code", "string").add("status", "string").add("amount", "double").add("currency", "string").add("merchant_id", "long")
    .add("issued_at", "timestamp_ntz").add("expires_at", "timestamp_ntz").add("redeemed", "boolean")
    .add("tags", "string").add("owner_email", "string").add("note", "string")
)
VOUCHER_TIMES = {"issued_at": "issuedAt", "expires_at": "expiresAt"}


def _voucher_fields(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The document path of each replica column; of several mappings the first counts."""
    mapped = {target: path for path, target in reversed(R.mapped_pairs(mappings(spark, tables_dir), "vouchers"))}
    return {name: path for name, path in (mapped | VOUCHER_TIMES).items() if name in VOUCHER_COLUMNS.names}


def rebuild_voucher_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voucher replica built anew from the documents, as a table that is replaced whole.

    Lines that do not parse go to ``rebuild_quarantine``, and values that do not
    read as their column's type to ``unreadable_values``.
    """
    fields, run = _voucher_fields(spark, tables_dir), {"run": P.tag(CHECKED_AT)}
    stamped = lambda rows: rows.withColumn("run", F.lit(run["run"]))
    lines = rebuild.parsed_lines(documents(spark, tables_dir, "vouchers"), fields).persist(StorageLevel.MEMORY_AND_DISK)
    path = location(spark, "rebuilt_vouchers", tables_dir)
    try:
        bad = lines.where(F.col(WRITTEN).isNull()).select("doc_key", "exported_at", F.length("doc").alias("doc_length"))
        write_run(stamped(bad), location(spark, "rebuild_quarantine", tables_dir), run, ["run"])
        rows = rebuild.rebuilt(lines, fields, VOUCHER_COLUMNS).withColumn("loaded_at", wall_clock(CHECKED_AT))
        replace_table(rows, path)
    finally:
        lines.unpersist()
    table = read_current(spark, path)
    lost = table.select(F.col("object_id").alias("doc_key"), F.inline(F.arrays_zip(F.col(rebuild.UNREADABLE).alias("column_name"), F.col(rebuild.UNREADABLE_VALUES).alias("value"))))
    write_run(stamped(lost), location(spark, "unreadable_values", tables_dir), run, ["run"])
    return table.select("object_id", *VOUCHER_COLUMNS.names, "loaded_at", rebuild.UNREADABLE)


def voucher_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as typed replica rows, one per key, without writing them."""
    fields = _voucher_fields(spark, tables_dir)
    rows = rebuild.rebuilt(rebuild.parsed_lines(documents(spark, tables_dir, "vouchers"), fields), fields, VOUCHER_COLUMNS)
    return rows.withColumn("loaded_at", wall_clock(CHECKED_AT))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and amounts of vouchers in documents and replica, per merchant, currency and month of issue."""
    currency = normalized(F.col("currency"))
    groups = {"merchant_id": F.col("merchant_id"), "currency": F.when(~currency.isin(*NULL_LIKE), currency), "issue_month": F.trunc("issued_at", "month")}
    sums = rebuild.totals(voucher_rows(spark, tables_dir), replica(spark, tables_dir, "vouchers"), groups, "amount", 0.005)
    return sums.withColumnsRenamed({"source_rows": "source_vouchers", "target_rows": "target_vouchers"})


def suggest_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each replica column the document field whose values agree with it most; kept in the mapping table's form."""
    found = [
        field_matching.best_fields(documents(spark, tables_dir, name), replica(spark, tables_dir, name)).select(F.lit(name).alias("collection_name"), "*")
        for name in CATALOGUE
    ]
    path = location(spark, "suggested_mappings", tables_dir)
    replace_table(reduce(DataFrame.unionByName, found), path + "_counts")
    counts = read_current(spark, path + "_counts")
    replace_table(counts.select("collection_name", "source_column", "target_column"), path)
    return counts


def recheck_logged_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every voucher cell ever logged as different, with its state in today's data."""
    log = read_table(spark, tables_dir, "diff_log")
    return log_history.rechecked(log, documents(spark, tables_dir, "vouchers"), replica(spark, tables_dir, "vouchers"), mappings(spark, tables_dir), "vouchers")


def taxonomy_path_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxonomy nodes whose parent path differs between the documents and the replica, with the node that moved."""
    # Of a repeated id the first row counts; nulls come last.
    first = lambda rows, order, parent: rows.groupBy("id").agg(F.min(F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))], parent)).alias("m"))
    docs = with_fields(documents(spark, tables_dir, "taxonomies"), ["parent"]).where(F.col(WRITTEN).isNotNull())
    source = first(docs.withColumnRenamed("doc_key", "id"), ["exported_at", "doc"], F.get(WRITTEN, F.lit(0)).alias("parent"))
    rows = replica(spark, tables_dir, "taxonomies").withColumnRenamed("object_id", "id").where("id IS NOT NULL")
    target = first(rows, ["updated_at", "name", "parent_id"], F.col("parent_id").alias("parent"))
    return tree_paths.path_changes(source.select("id", "m.parent"), target.select("id", "m.parent"))


def extract_voucher_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher documents as flat text rows ready for comparison."""
    return R.extract_fields(documents(spark, tables_dir, "vouchers"), mappings(spark, tables_dir), "vouchers")


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher ids present on one side only."""
    src = documents(spark, tables_dir, "vouchers").select(F.col("doc_key").alias("object_id"))
    tgt = replica(spark, tables_dir, "vouchers").select("object_id")
    return R.unmatched_keys(src, tgt)


def key_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched voucher ids that differ from an id of the other side only in case or padding."""
    src = documents(spark, tables_dir, "vouchers").select(F.col("doc_key").alias("object_id"))
    tgt = replica(spark, tables_dir, "vouchers").select("object_id")
    return R.key_near_misses(src, tgt)


def reconcile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of a voucher reconciliation, clean or not.

    The export is parsed and rendered once; the key counts and the
    differences both read that one rendering.
    """
    pairs = R.mapped_pairs(mappings(spark, tables_dir), "vouchers")
    rendered = R.document_rows(documents(spark, tables_dir, "vouchers"), pairs, keep=[]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = rendered.filter("is_document").drop("is_document", "doc_length")
        rep = replica(spark, tables_dir, "vouchers")
        presence = R.key_presence(good.select("object_id"), rep.select("object_id"))
        keys = presence.agg(
            F.count_if(F.col("object_id").isNotNull() & (F.col("source_copies") > 0) & (F.col("target_copies") > 0)).alias("matched_keys"),
            F.count_if(F.col("object_id").isNotNull() & (F.col("target_copies") == 0)).alias("source_only_keys"),
            F.count_if(F.col("object_id").isNotNull() & (F.col("source_copies") == 0)).alias("target_only_keys"),
            F.coalesce(F.sum(F.when(F.col("object_id").isNull(), F.col("target_copies"))), F.lit(0)).alias("null_target_keys"),
            F.sum("source_copies").alias("source_rows"),
            F.sum("target_copies").alias("target_rows"),
        )
        diffs = R.cell_differences(R.cell_pairs(good, R.replica_rows(rep, pairs), pairs)).agg(
            F.count(F.lit(1)).alias("difference_rows"), F.count_distinct("object_id").alias("differing_objects")
        )
        k, d = keys.collect()[0], diffs.collect()[0]
        row = [(
            "vouchers",
            int(k["source_rows"] or 0),
            int(k["target_rows"] or 0),
            int(k["matched_keys"]),
            int(k["source_only_keys"]),
            int(k["target_only_keys"]),
            int(k["null_target_keys"]),
            int(d["difference_rows"]),
            int(d["differing_objects"]),
            "clean" if d["difference_rows"] == 0 else "differences",
        )]
    finally:
        rendered.unpersist()
    return spark.createDataFrame(row, COVERAGE_SCHEMA)


COVERAGE_SCHEMA = (
    "source string, source_rows bigint, target_rows bigint, matched_keys bigint, source_only_keys bigint, "
    "target_only_keys bigint, null_target_keys bigint, difference_rows bigint, differing_objects bigint, outcome string"
)


def cell_equivalence_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped voucher column: identical, normalised-equal and different joined cells."""
    return R.equivalence_classes(
        documents(spark, tables_dir, "vouchers"), replica(spark, tables_dir, "vouchers"), mappings(spark, tables_dir), "vouchers"
    )

"""Streaming jobs: alerts, run sizes, flattening, validation, quarantine and reconciliation as data arrives.

Every job reads its input as a file stream, processes what is available
(``trigger(availableNow=True)``), keeps progress in a checkpoint and writes
through :class:`~dqkit.streaming.sinks.BatchSink`, so a restart neither
loses nor repeats a batch. The final result of each job is read back from
its sinks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import difflog as D
from dqkit.operators import reconcile as R
from dqkit.operators import results as RS
from dqkit.operators.aggregates import join_on_keys
from dqkit.operators.checks import Suite
from dqkit.plans.reconcile_jobs import CHECKED_AT
from dqkit.plans.validate import bind_rule, normalize_temporal, row_rules
from dqkit.sources.documents import parse_documents
from dqkit.sources.sinks import location
from dqkit.sources.tables import read_table, stream_table
from dqkit.streaming.sinks import BatchSink, latest_per_key, run_available

TS = "timestamp_checked"


def stream_home(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Checkpoint and sink folder of one job over one input folder."""
    return location(spark, f"streams/{job}", tables_dir)


def schema_of(spark: SparkSession, tables_dir: str, table: str):
    return read_table(spark, tables_dir, table).schema


# ---------------------------------------------------------------- alerts

ALERT_SCHEMA = "source string, difference_count bigint, subject string, message string"
LATEST_SCHEMA = f"source string, {TS} timestamp_ntz, size bigint"


def alert_batches(log_stream: DataFrame, home: str, log_table: str) -> None:
    """Alert every source with newly arrived rows, sized by its latest run over everything seen.

    The only state is one row per source: its latest run and that run's
    size so far. Each batch commits the whole state as a new version and
    reads back only the version before it, so a batch costs the number of
    sources, not the age of the stream. A batch's rows are reduced to run
    sizes on the map side before they meet that state.
    """
    state = BatchSink(f"{home}/latest_runs")
    outbox = BatchSink(f"{home}/outbox")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = D.run_sizes(batch)
        previous = state.latest_before(spark, LATEST_SCHEMA, batch_id)
        merged = (
            previous.select("source", TS, "size")
            .unionByName(runs)
            .groupBy("source", TS)
            .agg(F.sum("size").alias("size"))
            .groupBy("source")
            .agg(F.max(F.struct(TS, "size")).alias("m"))
            .select("source", F.col(f"m.{TS}").alias(TS), F.col("m.size").alias("size"))
        )
        arrived = runs.select("source").distinct()
        merged = merged.cache()
        state.write(merged, batch_id)
        current = merged.join(arrived, "source", "left_semi")
        alerts = current.select(
            "source",
            F.col("size").alias("difference_count"),
            F.lit(D.ALERT_SUBJECT).alias("subject"),
            D.alert_message(F.col("source"), F.col("size"), log_table).alias("message"),
        )
        outbox.write(alerts, batch_id)
        merged.unpersist()

    run_available(log_stream, f"{home}/checkpoint", process)


def stream_alerts(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Alerts raised as the difference log streams in; the latest alert of each source."""
    home = stream_home(spark, "stream_alerts", tables_dir)
    alert_batches(stream_table(spark, tables_dir, "diff_log", schema_of(spark, tables_dir, "diff_log"), max_files), home, "diff_log")
    return latest_per_key(BatchSink(f"{home}/outbox").read(spark, ALERT_SCHEMA), ["source"]).drop("batch_id")


# ---------------------------------------------------------------- run sizes

def run_size_streams(log_stream: DataFrame, home: str) -> None:
    """Keep run sizes current: rows per run, and distinct objects per run.

    Both are streaming aggregations in update mode, so a late row updates
    its old run; distinct objects come from a streaming de-duplication of
    (run, object) ahead of the count.
    """
    rows = BatchSink(f"{home}/run_rows")
    objects = BatchSink(f"{home}/run_objects")
    counts = log_stream.groupBy("source", TS).agg(F.count(F.lit(1)).alias("difference_count"))
    run_available(counts, f"{home}/checkpoint_rows", lambda b, i: rows.write(b, i), "update")
    distinct = (
        log_stream.filter(F.col("object_id").isNotNull())
        .dropDuplicates(["source", TS, "object_id"])
        .groupBy("source", TS)
        .agg(F.count(F.lit(1)).alias("distinct_objects"))
    )
    run_available(distinct, f"{home}/checkpoint_objects", lambda b, i: objects.write(b, i), "update")


def stream_run_sizes(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Running size of every reconciliation run as log rows stream in."""
    home = stream_home(spark, "stream_run_sizes", tables_dir)
    run_size_streams(stream_table(spark, tables_dir, "diff_log", schema_of(spark, tables_dir, "diff_log"), max_files), home)
    keys = ["source", TS]
    rows = latest_per_key(BatchSink(f"{home}/run_rows").read(spark, f"source string, {TS} timestamp_ntz, difference_count bigint"), keys)
    objs = latest_per_key(BatchSink(f"{home}/run_objects").read(spark, f"source string, {TS} timestamp_ntz, distinct_objects bigint"), keys)
    out = join_on_keys(rows.drop("batch_id"), objs.drop("batch_id"), keys, "left")
    return out.select("source", TS, "difference_count", F.coalesce("distinct_objects", F.lit(0)).cast("bigint").alias("distinct_objects"))


# ---------------------------------------------------------------- flattening

FLAT_SCHEMA = "run_name string, expectation_type string, runtime timestamp_ntz, expectation_config string, observed_value string, success_status boolean"


def flatten_batches(raw_stream: DataFrame, home: str) -> None:
    """Flatten stored runs as they arrive; a run appended again later adds nothing."""
    sink = BatchSink(f"{home}/flat")
    key = F.sha2(F.to_json(F.struct("run_status", "run_id", "run_validation")), 256)
    fresh = raw_stream.withColumn("_row", key).dropDuplicates(["_row"]).drop("_row")

    def process(batch: DataFrame, batch_id: int) -> None:
        sink.write(RS.flatten(RS.parse_runs(batch)).select("run_name", *RS.FLAT_COLUMNS), batch_id)

    run_available(fresh, f"{home}/checkpoint", process)


def stream_flatten_runs(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Flat report rows of every stored run, produced as runs are appended."""
    home = stream_home(spark, "stream_flatten_runs", tables_dir)
    flatten_batches(stream_table(spark, tables_dir, "validation_raw", schema_of(spark, tables_dir, "validation_raw"), max_files), home)
    return BatchSink(f"{home}/flat").read(spark, FLAT_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- validation

BATCH_REPORT_SCHEMA = "expectation string, column_name string, parameters string, element_count bigint, unexpected_count bigint"


def validation_batches(stream: DataFrame, rules: list, home: str) -> None:
    """Run the row checks of ``rules`` on each arriving batch and keep each batch's counts."""
    sink = BatchSink(f"{home}/reports")

    def process(batch: DataFrame, batch_id: int) -> None:
        suite = Suite(normalize_temporal(batch))
        bound = []
        for rule in rules:
            finish, _ = bind_rule(suite, rule)
            bound.append((rule, finish))
        suite.run()
        rows = []
        for rule, finish in bound:
            r = finish()
            rows.append((rule["expectation"], rule["column_name"], rule["parameters"], r.element_count, r.unexpected_count))
        sink.write(batch.sparkSession.createDataFrame(rows, BATCH_REPORT_SCHEMA), batch_id)

    run_available(stream, f"{home}/checkpoint", process)


def stream_validation_replica(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Row-check counts of the voucher replica, accumulated batch by batch."""
    home = stream_home(spark, "stream_validation_replica", tables_dir)
    table = read_table(spark, tables_dir, "voucher_replica")
    rules, unfit = row_rules(read_table(spark, tables_dir, "dq_rules"), "VOUCHER_REPLICA", table)
    validation_batches(stream_table(spark, tables_dir, "voucher_replica", table.schema, max_files), rules, home)
    reports = BatchSink(f"{home}/reports").read(spark, BATCH_REPORT_SCHEMA)
    keys = ["expectation", "column_name", "parameters"]
    counts = reports.groupBy(*keys).agg(
        F.sum("element_count").cast("bigint").alias("element_count"), F.sum("unexpected_count").cast("bigint").alias("unexpected_count")
    )
    if not unfit:
        return counts
    # Every bound rule has counted all rows that arrived.
    arrived = (counts.agg(F.max("element_count")).first()[0] or 0) if rules else table.count()
    schema = "expectation string, column_name string, parameters string"
    rest = spark.createDataFrame([tuple(rule[k] for k in keys) for rule in unfit], schema)
    return counts.unionByName(rest.select(*keys, F.lit(arrived).cast("bigint").alias("element_count"), F.lit(None).cast("bigint").alias("unexpected_count")))


# ---------------------------------------------------------------- document quarantine

QUARANTINE_SCHEMA = "doc_key string, collection string, exported_at timestamp_ntz, doc_length int"


def quarantine_batches(doc_stream: DataFrame, home: str) -> None:
    """Split arriving export lines: parsed documents to one sink, bad lines to the quarantine.

    Each sink reads the batch by itself. Lines take many times the room in
    memory that they take in their files, so none are kept between the two.
    """
    good = BatchSink(f"{home}/documents")
    bad = BatchSink(f"{home}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(batch)
        good.write(parsed.filter("is_document").select("doc_key", "collection", "exported_at", "doc"), batch_id)
        bad.write(parsed.filter(~F.col("is_document")).select("doc_key", "collection", "exported_at", F.length("doc").alias("doc_length")), batch_id)

    run_available(doc_stream, f"{home}/checkpoint", process)


def stream_document_quarantine(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Export lines that are not one complete JSON object, as they stream in."""
    home = stream_home(spark, "stream_document_quarantine", tables_dir)
    quarantine_batches(stream_table(spark, tables_dir, "source_docs", schema_of(spark, tables_dir, "source_docs"), max_files), home)
    return BatchSink(f"{home}/quarantine").read(spark, QUARANTINE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- incremental reconciliation

INCREMENT_SCHEMA = "object_id string, value_source string, value_target string, column_difference string, timestamp_checked timestamp_ntz, source string"


def reconcile_batches(doc_stream: DataFrame, replica: DataFrame, mappings: DataFrame, collection: str, checked_at: dt.datetime, home: str) -> None:
    """Reconcile each arriving batch of documents against the replica rows of its keys."""
    sink = BatchSink(f"{home}/differences")
    pairs = R.mapped_pairs(mappings, collection)

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = batch.filter(F.col("collection") == collection)
        keys = docs.select(F.col("doc_key").alias("object_id")).distinct()
        target = replica.join(keys, "object_id", "left_semi")
        diffs = R.cell_differences(R.cell_pairs(R.document_rows(docs, pairs), R.replica_rows(target, pairs), pairs, R.document_keys(docs)))
        sink.write(R.stamp_run(diffs, collection, checked_at + dt.timedelta(seconds=batch_id)), batch_id)

    run_available(doc_stream, f"{home}/checkpoint", process)


def incremental_reconcile_vouchers(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Differences of voucher documents reconciled batch by batch as the export arrives."""
    home = stream_home(spark, "incremental_reconcile_vouchers", tables_dir)
    reconcile_batches(
        stream_table(spark, tables_dir, "source_docs", schema_of(spark, tables_dir, "source_docs"), max_files),
        read_table(spark, tables_dir, "voucher_replica"),
        read_table(spark, tables_dir, "column_mappings"),
        "vouchers",
        CHECKED_AT,
        home,
    )
    return BatchSink(f"{home}/differences").read(spark, INCREMENT_SCHEMA).select(
        "object_id", "value_source", "value_target", "column_difference"
    ).distinct()

"""The reconciliation job: compare, write the difference log and a run summary.

Writes are keyed by run: the difference log is partitioned by ``source`` and
a run tag derived from the check time, and a repeated run takes the place of
its earlier rows. A retried or repeated run therefore rewrites itself instead
of appending duplicates, and a run with no differences writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import reconcile as R
from dqkit.sources.sinks import read_runs, write_run

RUN_SCHEMA = "source string, timestamp_checked timestamp_ntz, outcome string, differences bigint"


def run_tag(ts) -> F.Column:
    return F.date_format(ts, "yyyyMMdd'T'HHmmssSSSSSS")


@dataclass
class Outcome:
    collection: str
    outcome: str
    differences: int | None
    error: str | None = None


LOG_SCHEMA = R.DIFF_SCHEMA + ", run string"


def tag(checked_at: dt.datetime) -> str:
    return checked_at.strftime("%Y%m%dT%H%M%S%f")


def write_differences(diffs: DataFrame, log_path: str, source: str, checked_at: dt.datetime) -> int:
    """Write one run's stamped differences to the log; a repeated run replaces its own rows."""
    return write_run(
        diffs.select(*R.DIFF_COLUMNS, run_tag(F.col("timestamp_checked")).alias("run")),
        log_path,
        {"source": source, "run": tag(checked_at)},
        ["source", "run"],
    )


def read_differences(spark: SparkSession, log_path: str) -> DataFrame:
    """The difference log with its six columns (empty when nothing was logged yet)."""
    return read_runs(spark, log_path, LOG_SCHEMA).select(*R.DIFF_COLUMNS)


def read_run(spark: SparkSession, log_path: str, source: str, checked_at: dt.datetime) -> DataFrame:
    """One run's rows; only that run's files are read."""
    return read_runs(spark, log_path, LOG_SCHEMA, {"source": source, "run": tag(checked_at)}).select(*R.DIFF_COLUMNS)


def write_summaries(spark: SparkSession, outcomes: list[Outcome], checked_at: dt.datetime, runs_path: str) -> None:
    """One summary row per collection and run, clean runs included."""
    for o in outcomes:
        df = spark.createDataFrame([(o.collection, checked_at, o.outcome, o.differences)], RUN_SCHEMA)
        write_run(df.withColumn("run", F.lit(tag(checked_at))), runs_path, {"source": o.collection, "run": tag(checked_at)}, ["source", "run"])


def reconcile_collection(
    docs: DataFrame,
    replica: DataFrame,
    mappings: DataFrame,
    collection: str,
    checked_at: dt.datetime,
    log_path: str,
    runs_path: str,
    quarantine_path: str | None = None,
) -> Outcome:
    """Reconcile one collection and log its differences; returns the run outcome.

    Mapping problems raise :class:`MappingError` before anything is written.
    """
    pairs = R.mapped_pairs(mappings, collection)
    target = R.replica_rows(replica, pairs)
    # One parse of the export serves the quarantine and the comparison.
    rendered = R.document_rows(docs, pairs, keep=["collection", "exported_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            bad = rendered.filter(~F.col("is_document")).select(
                F.col("object_id").alias("doc_key"), "collection", "exported_at", "doc_length",
                F.lit(collection).alias("source"), F.lit(tag(checked_at)).alias("run"),
            )
            write_run(bad, quarantine_path, {"source": collection, "run": tag(checked_at)}, ["source", "run"])
        good = rendered.filter("is_document").select("object_id", *[f"_c{i}" for i in range(len(pairs))])
        diffs = R.stamp_run(R.cell_differences(R.cell_pairs(good, target, pairs)), collection, checked_at)
        n = write_differences(diffs, log_path, collection, checked_at)
    finally:
        rendered.unpersist()
    out = Outcome(collection, "clean" if n == 0 else "differences", n)
    write_summaries(docs.sparkSession, [out], checked_at, runs_path)
    return out


def reconcile_catalogue(
    spark: SparkSession,
    mappings: DataFrame,
    catalogue: dict[str, tuple[DataFrame, DataFrame]],
    checked_at: dt.datetime,
    log_path: str,
    runs_path: str,
    quarantine_path: str | None = None,
) -> list[Outcome]:
    """Reconcile every collection named in the mapping table, with one check time.

    Each collection is compared and appended on its own, so a collection that
    cannot run (no documents and replica in the catalogue, mapped columns its
    replica lacks, or a failure while comparing) gets outcome ``error`` and
    leaves the others written.
    """
    names = sorted(r.collection_name for r in mappings.select("collection_name").distinct().collect() if r.collection_name is not None)
    outcomes = []
    for name in names:
        if name not in catalogue:
            failed = Outcome(name, "error", None, "no documents and replica for this collection")
        else:
            docs, replica = catalogue[name]
            try:
                outcomes.append(reconcile_collection(docs, replica, mappings, name, checked_at, log_path, runs_path, quarantine_path))
                continue
            except Exception as e:
                failed = Outcome(name, "error", None, str(e) or type(e).__name__)
        write_summaries(spark, [failed], checked_at, runs_path)
        outcomes.append(failed)
    return outcomes

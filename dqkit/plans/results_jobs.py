"""Jobs over the nested validation log (``validation_raw`` in the tables folder)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import results as RS
from dqkit.sources.sinks import location, read_runs, write_run
from dqkit.sources.tables import read_table, spread

log = logging.getLogger("dqkit")


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.parse_runs(spread(read_table(spark, tables_dir, "validation_raw")))


def _store_flat(spark: SparkSession, tables_dir: str, flat: DataFrame, job: str) -> DataFrame:
    """Write a job's flat rows to the report table, in place of what it wrote before; returns them."""
    path = location(spark, f"validation_clean_{job}", tables_dir)
    written = write_run(flat.withColumn("job", F.lit(job)), path, {"job": job}, ["job"])
    log.info("flat report rows written by %s: %s", job, written)
    return read_runs(spark, path, flat.schema, {"job": job})


def reprocess_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the latest stored run into flat report rows (and append them to the report)."""
    flat = RS.flatten(RS.parse_runs(RS.latest_run(read_table(spark, tables_dir, "validation_raw")))).select(*RS.FLAT_COLUMNS)
    return _store_flat(spark, tables_dir, flat, "latest_run")


def reprocess_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the earliest stored run into flat report rows."""
    return RS.flatten(RS.parse_runs(RS.first_run(read_table(spark, tables_dir, "validation_raw")))).select(*RS.FLAT_COLUMNS)


def flatten_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the whole stored history at once (and append it to the report)."""
    flat = RS.flatten(runs(spark, tables_dir)).select("run_name", *RS.FLAT_COLUMNS)
    return _store_flat(spark, tables_dir, flat, "all_runs")


def list_expectation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check types evaluated in the latest run, repeats kept, missing types dropped."""
    flat = RS.flatten(RS.parse_runs(RS.latest_run(read_table(spark, tables_dir, "validation_raw"))))
    return flat.filter(F.col("expectation_type").isNotNull()).select("expectation_type")


def run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run: evaluated, passed, failed and success percentage."""
    return RS.run_statistics(runs(spark, tables_dir))


def results_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened history grouped by check type."""
    return RS.results_by_type(RS.flatten(runs(spark, tables_dir)))


def current_rule_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known outcome of every distinct rule."""
    return RS.current_rule_status(RS.flatten(runs(spark, tables_dir)))


def rule_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flip of a rule's outcome between its consecutive runs."""
    return RS.rule_status_changes(RS.flatten(runs(spark, tables_dir)))


def rule_failure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly failure rate per check type and column."""
    return RS.rule_failure_history(RS.flatten(runs(spark, tables_dir)))


def raw_log_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the stored runs: copies, strict JSON and missing parts."""
    return RS.integrity(spread(read_table(spark, tables_dir, "validation_raw")))

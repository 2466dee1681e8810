"""Validation jobs over the service's tables, driven by the rule table ``dq_rules``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import rules as RU
from dqkit.plans import quarantine as Q
from dqkit.plans import reconcile_jobs
from dqkit.plans import suggest as S
from dqkit.plans import trace
from dqkit.plans import validate as V
from dqkit.sources.sinks import location, read_current, read_runs, replace_table, write_run
from dqkit.sources.tables import DESCRIBE_SCHEMA, read_table, spread
from dqkit.sources.tables import describe_columns as describe_table

# The run time these validation runs are stamped with.
RUN_TIME = dt.datetime(2025, 1, 2, 3, 4, 5)

# Rule-table names of the tables under test, and their tables.
TABLES = {"VOUCHER_REPLICA": "voucher_replica", "TAXONOMY_REPLICA": "taxonomy_replica", "DIFF_LOG": "diff_log"}


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dq_rules")


def _validate(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    base = location(spark, f"validation/{TABLES[table]}", tables_dir)
    _, rows = V.validate_table(
        spread(read_table(spark, tables_dir, TABLES[table])), rules(spark, tables_dir), table, RUN_TIME, base + "_raw", base + "_clean"
    )
    return rows


def validate_voucher_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate voucher_replica against its rules; one result row per rule."""
    return _validate(spark, tables_dir, "VOUCHER_REPLICA")


def validate_taxonomy_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate taxonomy_replica against its rules."""
    return _validate(spark, tables_dir, "TAXONOMY_REPLICA")


def validate_diff_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the difference log itself against its rules."""
    return _validate(spark, tables_dir, "DIFF_LOG")


def validate_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every table the rule table names; one outcome per table.

    The tables are validated concurrently (each a suite of Spark jobs); a
    table that fails to validate gets outcome ``error`` and the others still
    run and write their logs.
    """
    from concurrent.futures import ThreadPoolExecutor

    r = rules(spark, tables_dir)
    counts = {
        row["table_name"]: row["n"]
        for row in r.filter(F.col("table_name").isNotNull()).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }

    def one(name: str) -> tuple:
        if name not in TABLES:
            return (name, counts[name], None, "error")
        try:
            base = location(spark, f"validation/{TABLES[name]}", tables_dir)
            table = spread(read_table(spark, tables_dir, TABLES[name]))
            outcomes, _ = V.validate_table(table, r, name, RUN_TIME, base + "_raw", base + "_clean")
            failed = sum(1 for o in outcomes if not o.result.success)
            return (name, counts[name], failed, "passed" if failed == 0 else "failed")
        except Exception:
            return (name, counts[name], None, "error")

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(counts)))) as pool:
        out = list(pool.map(one, sorted(counts)))
    return spark.createDataFrame(out, "table_name string, rules bigint, failed_rules bigint, outcome string")


OPTION_SCHEMA = (
    "table_name string, column_name string, expectation string, parameters string, success boolean, "
    "considered_count bigint, unexpected_count bigint, error string"
)


def validate_with_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all tables against the rules with keyword options; one row per distinct rule, bad ones included."""
    stored = read_table(spark, tables_dir, "dq_option_rules").distinct()
    rows = []
    for name, table in TABLES.items():
        base = location(spark, f"validation_with_options/{table}", tables_dir)
        outcomes, _ = V.validate_table(spread(read_table(spark, tables_dir, table)), stored, name, RUN_TIME, base + "_raw", base + "_clean")
        for o in outcomes:
            r = o.result
            considered = None if r.unexpected_count is None else r.element_count - r.missing_count
            rows.append((name, o.column_name, o.expectation, o.parameters, r.success, considered, r.unexpected_count, r.error))
    return spark.createDataFrame(rows, OPTION_SCHEMA)


def quarantine_failed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split ``voucher_replica`` into a clean table and a quarantine; returns the quarantined rows with the rules they failed."""
    table = spread(read_table(spark, tables_dir, "voucher_replica"))
    clean, failing = Q.split(table, V.table_rules(rules(spark, tables_dir), "VOUCHER_REPLICA"))
    run = {"run": f"{RUN_TIME:%Y%m%d-%H%M%S}"}
    paths = [location(spark, f"voucher_replica_{part}", tables_dir) for part in ("clean", "quarantine")]
    for rows, path in zip((clean, failing), paths):
        write_run(rows.withColumn("run", F.lit(run["run"])), path, run, ["run"])
    return read_runs(spark, paths[1], failing.schema, run)


def trace_rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row rule of ``voucher_replica``, how many failing rows were wrong in their document already and how many went wrong on the way.

    ``rule_failure_origins`` keeps the keys behind the counts.
    """
    table = spread(read_table(spark, tables_dir, "voucher_replica"))
    bound = list({tuple(rule[k] for k in trace.RULE): rule for rule in V.row_rules(rules(spark, tables_dir), "VOUCHER_REPLICA", table)[0]}.values())
    origins = trace.failure_origins(table, reconcile_jobs.voucher_rows(spark, tables_dir), bound)
    path, run = location(spark, "rule_failure_origins", tables_dir), {"run": f"{RUN_TIME:%Y%m%d-%H%M%S}"}
    write_run(origins.withColumn("run", F.lit(run["run"])), path, run, ["run"])
    return trace.failures_by_rule(read_runs(spark, path, origins.schema, run), bound)


def suggest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules proposed from the data of the tables under test, kept as a rule table that the validation job can read."""
    found = [rule for name, table in TABLES.items() for rule in S.suggest_rules(spread(read_table(spark, tables_dir, table)), name)]
    path = location(spark, "suggested_rules", tables_dir)
    replace_table(spark.createDataFrame(found, "table_name string, column_name string, expectation string, parameters string"), path)
    return read_current(spark, path)


def normalize_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule row with its check name and bound positional arguments."""
    return RU.normalize_rules(rules(spark, tables_dir)).drop("options")


def lint_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that cannot run as written, one row per problem."""
    return RU.lint_rules(rules(spark, tables_dir), {k: read_table(spark, tables_dir, v) for k, v in TABLES.items()})


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the tables under test."""
    rows = [r for name, table in TABLES.items() for r in describe_table(read_table(spark, tables_dir, table), name)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)

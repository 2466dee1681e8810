"""Telling whether failing replica values were wrong in the source already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.operators.checks import Result, Suite
from dqkit.plans.validate import bind_rule, normalize_temporal

SOURCE, REPLICATION, NO_DOCUMENT = "source", "replication", "no_document"
RULE = ["expectation", "column_name", "parameters"]


def _failures(rows: DataFrame, rules: list) -> DataFrame:
    """``object_id`` of each row with the positions of the rules it fails in ``failed``."""
    data = normalize_temporal(rows)
    suite, marks = Suite(data), []
    for number, rule in enumerate(rules):
        bind_rule(suite, rule)
        marks.append(F.when(suite.verdicts[-1].bad(Result(False)), F.lit(number)))
    return data.select("object_id", F.array_compact(F.array(*marks)).alias("failed"))


def failure_origins(replica: DataFrame, source: DataFrame, rules: list) -> DataFrame:
    """Where each failure of a replica row comes from: ``object_id``, the rule, ``origin`` and ``failing_rows``.

    ``source`` holds the replica's columns as the source has them, with one row
    per ``object_id`` (see :func:`dqkit.operators.rebuild.rebuilt`). ``rules``
    are distinct bound row checks on single columns. ``origin`` is ``source``
    when the source row fails the rule too, ``replication`` when it does not,
    and ``no_document`` without a source row. Replica rows with the same key
    and rule are counted before they meet their source row, so a key with very
    many rows fills no task.
    """
    failing = _failures(replica, rules).select("object_id", F.explode("failed").alias("rule")).groupBy("object_id", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
    both = failing.join(_failures(source, rules).withColumnRenamed("failed", "in_source"), "object_id", "left")
    origin = F.when(F.col("in_source").isNull(), NO_DOCUMENT).when(F.array_contains("in_source", F.col("rule")), SOURCE).otherwise(REPLICATION)
    return name_rules(both.withColumn("origin", origin), rules).select("object_id", *RULE, "origin", "failing_rows")


def rule_frame(spark, rules: list) -> DataFrame:
    return spark.createDataFrame([(number, *[rule[k] for k in RULE]) for number, rule in enumerate(rules)], "rule int, expectation string, column_name string, parameters string")


def name_rules(df: DataFrame, rules: list) -> DataFrame:
    """Replace ``rule``, a position in ``rules``, by the rule's own columns."""
    return df.join(F.broadcast(rule_frame(df.sparkSession, rules)), "rule").drop("rule")


def failures_by_rule(origins: DataFrame, rules: list) -> DataFrame:
    """One row per rule, those that nothing fails included, with its failing rows by origin."""
    count = lambda which=None: F.coalesce(F.sum(F.col("failing_rows") if which is None else F.when(F.col("origin") == which, F.col("failing_rows"))), F.lit(0))
    clean = rule_frame(origins.sparkSession, rules).select(*RULE, F.lit(None).cast("string").alias("origin"), F.lit(0).cast("bigint").alias("failing_rows"))
    return origins.select(*clean.columns).union(clean).groupBy(*RULE).agg(
        count().alias("failing_rows"), count(SOURCE).alias("source_faults"), count(REPLICATION).alias("replication_faults"), count(NO_DOCUMENT).alias("no_document")
    )

"""The difference log over time: kept small, and held against today's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqkit.operators import reconcile as R
from dqkit.operators.aggregates import join_on_keys, small_side
from dqkit.sources.sinks import workspace

TS = "timestamp_checked"
DIFFERENCE = ["source", "object_id", "column_difference", "value_source", "value_target"]


def run_times(log: DataFrame) -> DataFrame:
    """The runs that logged differences: distinct ``source`` and ``timestamp_checked``."""
    return log.select("source", TS).distinct()


def compacted(log: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per difference and unbroken series of its source's ``runs`` that all logged it.

    A difference is a cell with both its values. ``first_checked`` and
    ``last_checked`` bound the series and ``runs`` counts it. Repeated log rows
    count once. :func:`restored` gives the log back.
    """
    numbered = runs.withColumn("run", F.row_number().over(Window.partitionBy("source").orderBy(TS)))
    seen = join_on_keys(log.select(*DIFFERENCE, TS).distinct(), small_side(numbered), ["source", TS])
    # Along a series the run's number and the row's number grow alike.
    series = F.col("run") - F.row_number().over(Window.partitionBy(*DIFFERENCE).orderBy("run"))
    return seen.withColumn("series", series).groupBy(*DIFFERENCE, "series").agg(
        F.min(TS).alias("first_checked"), F.max(TS).alias("last_checked"), F.count(F.lit(1)).alias("runs")
    ).drop("series")


def restored(compact: DataFrame, runs: DataFrame) -> DataFrame:
    """The distinct rows of the log that :func:`compacted` was given, from its result and the same ``runs``."""
    times = runs.groupBy("source").agg(F.array_sort(F.collect_set(TS)).alias("times"))
    both = join_on_keys(compact, times, ["source"])
    mine = F.slice("times", F.array_position("times", F.col("first_checked")).cast("int"), F.col("runs").cast("int"))
    return both.select(*DIFFERENCE, F.explode(mine).alias(TS)).select(*R.DIFF_COLUMNS)


def rechecked(log: DataFrame, docs: DataFrame, replica: DataFrame, mappings: DataFrame, source: str) -> DataFrame:
    """Every cell that ``source`` ever logged, with its state in today's documents and replica.

    ``state`` is the first that applies: ``unmapped`` (the column is compared
    no more), ``no_document``, ``no_replica_row``, ``different`` and
    ``mended``. ``last_checked`` is the last run that logged the cell, and
    ``in_latest_run`` whether that is the source's latest. Only documents and
    rows with a logged key are parsed and compared.
    """
    pairs = R.mapped_pairs(mappings, source)
    workspace(log.sparkSession)  # sets a checkpoint folder where the session has none
    cells = log.where(F.col("source") == source).groupBy("object_id", "column_difference").agg(F.max(TS).alias("last_checked")).checkpoint()
    latest = F.lit(cells.agg(F.max("last_checked").cast("string")).first()[0]).cast("timestamp_ntz")
    keys = small_side(cells.select("object_id").distinct())
    documents = R.document_rows(docs.join(keys.withColumnRenamed("object_id", "doc_key"), "doc_key", "left_semi"), pairs).checkpoint()
    rows = R.replica_rows(replica.join(keys, "object_id", "left_semi"), pairs)
    different = R.cell_differences(R.cell_pairs(documents, rows, pairs)).select("object_id", "column_difference").distinct().withColumn("differs", F.lit(True))
    there = R.key_presence(documents.select("object_id"), rows.select("object_id"))
    state = (
        F.when(~F.col("column_difference").isin(*{target for _, target in pairs}), "unmapped")
        .when(F.coalesce("source_copies", F.lit(0)) == 0, "no_document")
        .when(F.col("target_copies") == 0, "no_replica_row")
        .when(F.col("differs"), "different")
        .otherwise("mended")
    )
    found = cells.join(there, "object_id", "left").join(different, ["object_id", "column_difference"], "left")
    return found.select("object_id", "column_difference", "last_checked", (F.col("last_checked") == latest).alias("in_latest_run"), state.alias("state"))

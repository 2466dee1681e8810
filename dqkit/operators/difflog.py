"""Analytics and alerting over the difference log.

The log holds one row per mismatching cell per reconciliation run:
``object_id, value_source, value_target, column_difference,
timestamp_checked, source``. A run is a ``(source, timestamp_checked)`` pair.
Every operator here works on the whole log with aggregations that combine on
the map side; runs, not rows, are the unit that windows and joins see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqkit.functions.text import is_null_like, normalized, wall_clock
from dqkit.operators.aggregates import distinct_counts, join_on_keys, small_side, values_at_ranks
from dqkit.sources.sinks import workspace

TS = "timestamp_checked"
ALERT_SUBJECT = "DQ issues"


def _ts(x) -> Column:
    return wall_clock(x)


def in_window(start: dt.datetime, end: dt.datetime) -> Column:
    """``timestamp_checked BETWEEN start AND end``, both ends inclusive."""
    return F.col(TS).between(_ts(start), _ts(end))


def difference_runs(log: DataFrame, source: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct runs ``(timestamp_checked, source)`` of one source inside a window."""
    return log.filter((F.col("source") == source) & in_window(start, end)).select(TS, "source").distinct()


def run_sizes(log: DataFrame, keep_null_source: bool = False) -> DataFrame:
    """Rows per run ``(source, timestamp_checked, size)``, repeats included."""
    src = log if keep_null_source else log.filter(F.col("source").isNotNull())
    return src.groupBy("source", TS).agg(F.count(F.lit(1)).alias("size"))


def latest_check_time(log: DataFrame) -> DataFrame:
    """Per non-null source, its latest logged run over the whole log."""
    return log.filter(F.col("source").isNotNull()).groupBy("source").agg(F.max(TS).alias("latest_checked"))


def latest_difference_count(log: DataFrame) -> DataFrame:
    """Per non-null source, its latest run and that run's row count (cells, not documents)."""
    latest = run_sizes(log).groupBy("source").agg(F.max(F.struct(TS, "size")).alias("m"))
    return latest.select("source", F.col(f"m.{TS}").alias("latest_checked"), F.col("m.size").alias("difference_count"))


def latest_differences(log: DataFrame, source: str | None = None) -> DataFrame:
    """The log rows of each source's latest run (of one source when given).

    The latest run per source is an aggregate of one row per source, which
    Spark broadcasts into the semi-join when it is small.
    """
    rows = log.filter(F.col("source").isNotNull() if source is None else F.col("source") == source)
    latest = latest_check_time(rows).withColumnRenamed("latest_checked", TS)
    return rows.join(latest, ["source", TS], "left_semi")


def has_new_differences(log: DataFrame, source: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row: whether the source logged any difference inside the window.

    Only existence matters, so each task stops at its first matching row.
    """
    hits = log.filter((F.col("source") == source) & in_window(start, end)).limit(1).agg(F.count(F.lit(1)).alias("n"))
    return hits.select(F.lit(source).alias("source"), (F.col("n") > 0).alias("has_new"))


def alert_message(source: Column, count: Column, log_table: str) -> Column:
    """The alert body: the collection, the size of its latest run and where to look."""
    return F.format_string(
        "Collection %s: %d differing cells in the last run, listed in %s.",
        source,
        count,
        F.lit(log_table),
    )


def alerts(alerting_sources: DataFrame, log: DataFrame, log_table: str) -> DataFrame:
    """Alert rows for the given sources, each with the size of its latest run over the whole log."""
    counts = latest_difference_count(log)
    return alerting_sources.join(counts, "source", "inner").select(
        "source",
        "difference_count",
        F.lit(ALERT_SUBJECT).alias("subject"),
        alert_message(F.col("source"), F.col("difference_count"), log_table).alias("message"),
    )


def evaluate_alerts(log: DataFrame, start: dt.datetime, end: dt.datetime, log_table: str) -> DataFrame:
    """One alert per source with differences inside the window; the count is of its latest run ever."""
    alerting = log.filter(F.col("source").isNotNull() & in_window(start, end)).select("source").distinct()
    return alerts(alerting, log, log_table)


def run_alerts(log: DataFrame, start: dt.datetime, end: dt.datetime, log_table: str) -> DataFrame:
    """One alert per source with differences inside the window, telling how much of its latest run is new.

    Besides the size of the source's latest run: ``objects`` that differ in it
    and ``first_seen_cells``, those that the log has at no earlier time. The
    log is read for the cells of the latest runs alone, and stays where it is
    unless these runs are very large.
    """
    runs = log.filter(F.col("source").isNotNull()).groupBy("source").agg(F.max(TS).alias("latest_checked"), F.max(in_window(start, end)).alias("alerting"))
    latest = small_side(runs.filter("alerting").select("source", "latest_checked"))
    cell = ["source", "object_id", "column_difference"]
    rows = log.select(*cell, TS).join(latest, "source")
    newest = rows.filter(F.col(TS) == F.col("latest_checked"))
    cells = small_side(newest.groupBy(*cell, "latest_checked").agg(F.count(F.lit(1)).alias("copies")))
    earlier = join_on_keys(rows.filter(F.col(TS) < F.col("latest_checked")).select(*cell), cells.select(*cell), cell).distinct()
    known = join_on_keys(cells, earlier.withColumn("known", F.lit(True)), cell, "left")
    sizes = known.groupBy("source", "latest_checked").agg(F.sum("copies").alias("difference_count"), F.count_if(F.col("known").isNull()).alias("first_seen_cells"))
    objects = cells.select("source", "object_id").distinct().groupBy("source").agg(F.count("object_id").alias("objects"))
    return sizes.join(objects, "source").select(
        "source",
        "latest_checked",
        "difference_count",
        "objects",
        "first_seen_cells",
        F.lit(ALERT_SUBJECT).alias("subject"),
        alert_message(F.col("source"), F.col("difference_count"), log_table).alias("message"),
    )


def backfill_daily_alerts(log: DataFrame, first_day: dt.date, last_day: dt.date, hour: int = 12, minute: int = 30) -> DataFrame:
    """Replay a daily schedule: the alerts each day's evaluation would have raised.

    The window of day ``d`` is ``[d-1 hh:mm, d hh:mm]``, both inclusive. A run
    at ``ts`` falls in the window of day ``date(ts - hh:mm) + 1``, and also in
    that of ``date(ts - hh:mm)`` when it lies exactly on the edge. The count is
    the size of the source's latest run not after the window end, which is
    the latest run inside the window.
    """
    runs = run_sizes(log)
    shifted = F.col(TS) - F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(minute), F.lit(0))
    base = F.to_date(shifted)
    on_edge = shifted == F.to_timestamp_ntz(base)
    days = F.when(on_edge, F.array(base, F.date_add(base, 1))).otherwise(F.array(F.date_add(base, 1)))
    per_day = runs.select("source", TS, "size", F.explode(days).alias("evaluation_day")).filter(
        F.col("evaluation_day").between(F.lit(first_day), F.lit(last_day))
    )
    best = per_day.groupBy("evaluation_day", "source").agg(F.max(F.struct(TS, "size")).alias("m"))
    return best.select("evaluation_day", "source", F.col("m.size").alias("difference_count"))


def recurring_differences(log: DataFrame, min_runs: int = 3) -> DataFrame:
    """Cells ``(source, object_id, column_difference)`` logged in at least ``min_runs`` runs."""
    cell = ["source", "object_id", "column_difference"]
    rows = log.dropna(subset=cell)
    # Per cell and run: the least (value_source, value_target), nulls last.
    per_run = rows.groupBy(*cell, TS).agg(
        F.min(
            F.struct(
                F.col("value_source").isNull().alias("sn"),
                F.col("value_source").alias("vs"),
                F.col("value_target").isNull().alias("tn"),
                F.col("value_target").alias("vt"),
            )
        ).alias("v")
    )
    per_cell = per_run.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("runs"), F.min(TS).alias("first_checked"), F.max(F.struct(TS, "v")).alias("last")
    )
    return per_cell.filter(F.col("runs") >= min_runs).select(
        *cell,
        "runs",
        "first_checked",
        F.col(f"last.{TS}").alias("last_checked"),
        F.col("last.v.vs").alias("last_value_source"),
        F.col("last.v.vt").alias("last_value_target"),
    )


def run_to_run_changes(log: DataFrame) -> DataFrame:
    """Each run against the previous run of its source: cells new and resolved.

    Every cell looks up the run it was last seen in, so cells are dealt by
    source, object and column, never by run. Only counts per run are joined.
    """
    cells = log.filter(F.col("source").isNotNull()).select("source", TS, "object_id", "column_difference").distinct()
    seen = Window.partitionBy("source", "object_id", "column_difference").orderBy(TS)
    since = cells.withColumn("seen_before", F.lag(TS).over(seen)).groupBy("source", TS, "seen_before").agg(F.count(F.lit(1)).alias("cells"))
    w = Window.partitionBy("source").orderBy(TS)
    runs = since.groupBy("source", TS).agg(F.sum("cells").alias("cells"))
    runs = runs.withColumn("previous_checked", F.lag(TS).over(w)).withColumn("previous_cells", F.lag("cells").over(w))
    kept = since.select("source", TS, F.col("seen_before").alias("previous_checked"), F.col("cells").alias("kept")).join(
        runs.select("source", TS, "previous_checked"), ["source", TS, "previous_checked"], "left_semi"
    ).select("source", TS, "kept")
    out = runs.join(kept, ["source", TS], "left").fillna(0, subset=["kept"])
    return out.select(
        "source",
        TS,
        "previous_checked",
        F.col("cells").cast("bigint"),
        (F.col("cells") - F.col("kept")).cast("bigint").alias("new_cells"),
        F.coalesce(F.col("previous_cells") - F.col("kept"), F.lit(0)).cast("bigint").alias("resolved_cells"),
    )


def dedupe(log: DataFrame) -> DataFrame:
    """Distinct rows of the log over all six columns, nulls equal to nulls."""
    return log.distinct()


def daily_trend(log: DataFrame) -> DataFrame:
    """Per (source, day): rows, distinct cells, runs, and rows over the 7 days ending that day."""
    day = log.withColumn("day", F.to_date(TS))
    keys = ["source", "day"]
    rows = day.groupBy(*keys).agg(F.count(F.lit(1)).alias("difference_rows"))
    d = distinct_counts(day, keys, {"distinct_cells": ["object_id", "column_difference"], "runs": [TS]})
    out = join_on_keys(rows, d, keys)
    w = Window.partitionBy("source").orderBy(F.unix_date(F.col("day"))).rangeBetween(-6, 0)
    return out.select(
        "source",
        "day",
        F.col("difference_rows").cast("bigint"),
        F.col("distinct_cells").cast("bigint"),
        F.col("runs").cast("bigint"),
        F.sum("difference_rows").over(w).cast("bigint").alias("rolling_7_rows"),
    )


def volume_anomalies(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Runs whose size lies more than ``threshold`` sample deviations from the source's mean."""
    sizes = run_sizes(log)
    stats = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean"), F.stddev_samp("size").alias("stddev")
    )
    z = (F.col("size") - F.col("mean")) / F.col("stddev")
    return (
        sizes.join(stats.filter((F.col("n") >= 2) & (F.col("stddev") > 0)), "source")
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("source", TS, F.col("size").cast("bigint"), "mean", "stddev", "z")
    )


def breakdown(log: DataFrame) -> DataFrame:
    """Per (source, column_difference), nulls as groups: rows, objects, runs, first and last, null-like rows."""
    keys = ["source", "column_difference"]
    base = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("difference_rows"),
        F.min(TS).alias("first_checked"),
        F.max(TS).alias("last_checked"),
        F.count_if(is_null_like(F.col("value_source")) | is_null_like(F.col("value_target"))).alias("null_like_rows"),
    )
    objs = distinct_counts(log.filter(F.col("object_id").isNotNull()), keys, {"distinct_objects": ["object_id"]})
    runs = distinct_counts(log, keys, {"runs": [TS]})
    out = join_on_keys(join_on_keys(base, objs, keys, "left"), runs, keys, "left")
    return out.select(
        *keys,
        F.col("difference_rows").cast("bigint"),
        F.coalesce("distinct_objects", F.lit(0)).cast("bigint").alias("distinct_objects"),
        F.col("runs").cast("bigint"),
        "first_checked",
        "last_checked",
        F.col("null_like_rows").cast("bigint"),
    )


def mismatch_by_merchant(log: DataFrame, replica: DataFrame, source: str = "vouchers") -> DataFrame:
    """Logged differences attributed to the merchants whose replica rows carry the object.

    The log side is first reduced to one row per object with its count of
    distinct (column, run) cells, and the replica to distinct (object,
    merchant) pairs, so the join sees each object once per merchant.
    """
    diffs = (
        log.filter(F.col("source") == source)
        .select("object_id", "column_difference", TS)
        .distinct()
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    owners = replica.filter(F.col("object_id").isNotNull()).select("object_id", "merchant_id").distinct()
    hit = diffs.join(owners, "object_id").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("differing_objects"), F.sum("cells").alias("difference_rows")
    )
    vouchers = owners.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("vouchers"))
    return join_on_keys(hit, vouchers, ["merchant_id"], "left").select(
        "merchant_id",
        F.col("differing_objects").cast("bigint"),
        F.col("difference_rows").cast("bigint"),
        F.col("vouchers").cast("bigint"),
        (F.col("differing_objects") / F.col("vouchers")).cast("double").alias("share"),
    )


def difference_kind(source: Column, target: Column) -> Column:
    """What kind of mismatch a logged cell is, from its two texts.

    ``both_missing`` and ``missing_on_one_side`` (null or null-like texts),
    ``case_or_padding`` (equal once lower-cased and stripped),
    ``numeric_change`` (both read as numbers), ``truncated`` (the replica
    text is a proper prefix of the source text) and ``changed``.
    """
    ns, nt = is_null_like(source), is_null_like(target)
    return (
        F.when(ns & nt, "both_missing")
        .when(ns | nt, "missing_on_one_side")
        .when(normalized(source) == normalized(target), "case_or_padding")
        .when(source.try_cast("double").isNotNull() & target.try_cast("double").isNotNull(), "numeric_change")
        .when((F.length(target) < F.length(source)) & source.startswith(target), "truncated")
        .otherwise("changed")
    )


def difference_kinds(log: DataFrame) -> DataFrame:
    """Logged differences per source, column and kind: rows, distinct objects, first and last run."""
    kinds = log.withColumn("kind", difference_kind(F.col("value_source"), F.col("value_target")))
    keys = ["source", "column_difference", "kind"]
    base = kinds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("difference_rows"), F.min(TS).alias("first_checked"), F.max(TS).alias("last_checked")
    )
    objs = distinct_counts(kinds.filter(F.col("object_id").isNotNull()), keys, {"distinct_objects": ["object_id"]})
    return join_on_keys(base, objs, keys, "left").select(
        *keys,
        F.col("difference_rows").cast("bigint"),
        F.coalesce("distinct_objects", F.lit(0)).cast("bigint").alias("distinct_objects"),
        "first_checked",
        "last_checked",
    )


def resolution_time(log: DataFrame) -> DataFrame:
    """Cells per source and column, and how long those kept differing that the source's latest run no longer has.

    A cell's duration runs from its first to its last logged run, gaps
    included; the figures are null where no cell is resolved.
    """
    workspace(log.sparkSession)  # sets a checkpoint folder where the session has none
    keys = ["source", "column_difference"]
    cells = log.groupBy("source", "object_id", "column_difference").agg(F.min(TS).alias("first"), F.max(TS).alias("last"))
    seconds = F.when(F.col("last") < F.col("latest_checked"), F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / 1e6)
    timed = cells.join(latest_check_time(log), "source").select(*keys, seconds.alias("seconds")).checkpoint()
    figures = timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"), F.count("seconds").alias("resolved_cells"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds")
    )
    middle = values_at_ranks(timed, keys, "seconds", {"low": F.floor((F.col("n") - 1) / 2), "high": F.floor(F.col("n") / 2)})
    medians = middle.select(*keys, ((F.col("low") + F.col("high")) / 2).alias("median_seconds"))
    return join_on_keys(figures, medians, keys, "left").select(*keys, "cells", "resolved_cells", "mean_seconds", "median_seconds", "max_seconds")


def run_history(runs: DataFrame, log: DataFrame) -> DataFrame:
    """One row per reconciliation run from its slices' summaries, with its logged rows and the days missed before it."""
    has = lambda outcome: F.max(F.col("outcome") == outcome)
    summed = runs.distinct().groupBy("source", TS).agg(
        F.count_distinct("slice").alias("slices"),
        F.when(has("failed"), "failed").when(has("differences"), "differences").otherwise("clean").alias("outcome"),
        F.coalesce(F.sum("difference_count"), F.lit(0)).alias("difference_count"),
    )
    logged = log.distinct().groupBy("source", TS).agg(F.count(F.lit(1)).alias("logged_rows"))
    days = F.datediff(F.col(TS).cast("date"), F.col("previous_checked").cast("date"))
    return (
        summed.join(logged, ["source", TS], "left")
        .withColumn("previous_checked", F.lag(TS).over(Window.partitionBy("source").orderBy(TS)))
        .select(
            "source", TS, "slices", "outcome", "difference_count",
            F.coalesce("logged_rows", F.lit(0)).cast("long").alias("logged_rows"),
            "previous_checked",
            F.when(F.col("previous_checked").isNotNull(), F.greatest(days - 1, F.lit(0))).cast("long").alias("missed_days"),
        )
    )

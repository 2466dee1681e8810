"""Jobs over the difference log (``diff_log`` in the tables folder).

Each function takes ``(spark, tables_dir)`` and uses the schedule parameters
below. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import difflog as D
from dqkit.operators import log_history
from dqkit.sources.sinks import location, read_current, read_runs, replace_table, write_run
from dqkit.sources.tables import read_table

LOG_TABLE = "diff_log"

# Windows and parameters of the scheduled evaluations replayed here.
RUNS_SOURCE, RUNS_START, RUNS_END = "vouchers", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 30, 23, 59, 59, 999999)
TRIGGER_SOURCE, TRIGGER_START, TRIGGER_END = "taxonomies", dt.datetime(2024, 3, 1, 12, 30), dt.datetime(2024, 3, 2, 12, 30)
ALERT_START, ALERT_END = dt.datetime(2024, 6, 1, 12, 30), dt.datetime(2024, 6, 2, 12, 30)
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 1, 2), dt.date(2025, 1, 1)


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def difference_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the vouchers source with differences in June 2024."""
    return D.difference_runs(log(spark, tables_dir), RUNS_SOURCE, RUNS_START, RUNS_END)


DIFFERENCE_RUNS_SQL = """
SELECT DISTINCT timestamp_checked, source FROM diff_log
WHERE source = 'vouchers'
  AND timestamp_checked BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59.999999'
"""


def latest_check_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest logged run of every source."""
    return D.latest_check_time(log(spark, tables_dir))


LATEST_CHECK_TIME_SQL = """
SELECT source, max(timestamp_checked) AS latest_checked FROM diff_log WHERE source IS NOT NULL GROUP BY source
"""


def latest_difference_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in cells of every source's latest logged run."""
    return D.latest_difference_count(log(spark, tables_dir))


LATEST_DIFFERENCE_COUNT_SQL = """
SELECT l.source, l.latest_checked, count(*) AS difference_count
FROM diff_log d JOIN (SELECT source, max(timestamp_checked) AS latest_checked FROM diff_log
                      WHERE source IS NOT NULL GROUP BY source) l
  ON d.source = l.source AND d.timestamp_checked = l.latest_checked
GROUP BY l.source, l.latest_checked
"""


def has_new_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the taxonomies source logged differences in the 2024-03-02 schedule window."""
    return D.has_new_differences(log(spark, tables_dir), TRIGGER_SOURCE, TRIGGER_START, TRIGGER_END)


HAS_NEW_DIFFERENCES_SQL = """
SELECT 'taxonomies' AS source, EXISTS (
  SELECT 1 FROM diff_log WHERE source = 'taxonomies'
    AND timestamp_checked BETWEEN TIMESTAMP '2024-03-01 12:30:00' AND TIMESTAMP '2024-03-02 12:30:00') AS has_new
"""


def evaluate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the 2024-06-02 evaluation, written to the outbox and returned."""
    alerts = D.evaluate_alerts(log(spark, tables_dir), ALERT_START, ALERT_END, LOG_TABLE)
    outbox = location(spark, "alert_outbox", tables_dir)
    tag = ALERT_END.strftime("%Y%m%dT%H%M%S")
    write_run(alerts.withColumn("evaluation", F.lit(tag)), outbox, {"evaluation": tag}, ["evaluation"])
    schema = "source string, difference_count bigint, subject string, message string, evaluation string"
    return read_runs(spark, outbox, schema, {"evaluation": tag}).drop("evaluation")


EVALUATE_ALERTS_SQL = """
WITH alerting AS (
  SELECT DISTINCT source FROM diff_log WHERE source IS NOT NULL
    AND timestamp_checked BETWEEN TIMESTAMP '2024-06-01 12:30:00' AND TIMESTAMP '2024-06-02 12:30:00'),
latest AS (SELECT source, max(timestamp_checked) AS m FROM diff_log WHERE source IS NOT NULL GROUP BY source)
SELECT a.source, count(*) AS difference_count, 'DQ issues' AS subject
FROM alerting a JOIN latest l ON a.source = l.source
JOIN diff_log d ON d.source = l.source AND d.timestamp_checked = l.m
GROUP BY a.source
"""


def backfill_daily_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts each daily evaluation from 2024-01-02 to 2025-01-01 would have raised."""
    return D.backfill_daily_alerts(log(spark, tables_dir), BACKFILL_FIRST, BACKFILL_LAST)


BACKFILL_DAILY_ALERTS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS evaluation_day,
                     CAST(d AS TIMESTAMP) - INTERVAL 1 DAY + INTERVAL 750 MINUTE AS ws,
                     CAST(d AS TIMESTAMP) + INTERVAL 750 MINUTE AS we
              FROM generate_series(DATE '2024-01-02', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
runs AS (SELECT source, timestamp_checked AS ts, count(*) AS size FROM diff_log
         WHERE source IS NOT NULL GROUP BY source, timestamp_checked),
hit AS (SELECT d.evaluation_day, r.source, max(r.ts) AS m FROM days d JOIN runs r
        ON r.ts BETWEEN d.ws AND d.we GROUP BY d.evaluation_day, r.source)
SELECT h.evaluation_day, h.source, r.size AS difference_count
FROM hit h JOIN runs r ON r.source = h.source AND r.ts = h.m
"""


def recurring_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that differ in three or more runs."""
    return D.recurring_differences(log(spark, tables_dir))


RECURRING_DIFFERENCES_SQL = """
WITH c AS (SELECT * FROM diff_log WHERE source IS NOT NULL AND object_id IS NOT NULL AND column_difference IS NOT NULL),
g AS (SELECT source, object_id, column_difference, count(DISTINCT timestamp_checked) AS runs,
             min(timestamp_checked) AS first_checked, max(timestamp_checked) AS last_checked
      FROM c GROUP BY ALL HAVING count(DISTINCT timestamp_checked) >= 3),
v AS (SELECT c.source, c.object_id, c.column_difference, c.value_source, c.value_target,
             row_number() OVER (PARTITION BY c.source, c.object_id, c.column_difference
                                ORDER BY c.value_source ASC NULLS LAST, c.value_target ASC NULLS LAST) AS rn
      FROM c JOIN g USING (source, object_id, column_difference) WHERE c.timestamp_checked = g.last_checked)
SELECT g.*, v.value_source AS last_value_source, v.value_target AS last_value_target
FROM g JOIN v USING (source, object_id, column_difference) WHERE v.rn = 1
"""


def run_to_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and resolved cells of each run against its source's previous run."""
    return D.run_to_run_changes(log(spark, tables_dir))


RUN_TO_RUN_CHANGES_SQL = """
WITH cells AS (SELECT DISTINCT source, timestamp_checked, object_id, column_difference FROM diff_log WHERE source IS NOT NULL),
runs AS (SELECT source, timestamp_checked, count(*) AS cells FROM cells GROUP BY ALL),
r AS (SELECT *, lag(timestamp_checked) OVER (PARTITION BY source ORDER BY timestamp_checked) AS previous_checked,
             lag(cells) OVER (PARTITION BY source ORDER BY timestamp_checked) AS previous_cells FROM runs),
kept AS (SELECT r.source, r.timestamp_checked, count(*) AS kept FROM r
         JOIN cells c ON c.source = r.source AND c.timestamp_checked = r.timestamp_checked
         JOIN cells p ON p.source = r.source AND p.timestamp_checked = r.previous_checked
              AND p.object_id IS NOT DISTINCT FROM c.object_id AND p.column_difference IS NOT DISTINCT FROM c.column_difference
         GROUP BY ALL)
SELECT r.source, r.timestamp_checked, r.previous_checked, r.cells,
       r.cells - coalesce(k.kept, 0) AS new_cells, coalesce(r.previous_cells - coalesce(k.kept, 0), 0) AS resolved_cells
FROM r LEFT JOIN kept k USING (source, timestamp_checked)
"""


def dedupe_difference_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log without repeated rows, replacing the table atomically, partitioned by source."""
    target = location(spark, "difference_log_deduplicated", tables_dir)
    rows = D.dedupe(log(spark, tables_dir))
    # Folders hold a copy of the source: a partition column itself would come back retyped, and empty text as null.
    replace_table(rows.withColumn("source_folder", F.col("source")), target, ["source_folder"])
    return read_current(spark, target).select(*rows.columns)


DEDUPE_DIFFERENCE_LOG_SQL = "SELECT DISTINCT * FROM diff_log"


def daily_difference_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily differences per source with a 7-day rolling sum."""
    return D.daily_trend(log(spark, tables_dir))


DAILY_DIFFERENCE_TREND_SQL = """
WITH d AS (SELECT source, CAST(timestamp_checked AS DATE) AS day, count(*) AS difference_rows,
                  count(DISTINCT (object_id, column_difference)) AS distinct_cells,
                  count(DISTINCT timestamp_checked) AS runs
           FROM diff_log GROUP BY ALL)
SELECT a.source, a.day, a.difference_rows, a.distinct_cells, a.runs,
       (SELECT sum(b.difference_rows) FROM d b WHERE b.source IS NOT DISTINCT FROM a.source
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS rolling_7_rows
FROM d a
"""


def difference_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose size is more than three deviations from the source's mean run size."""
    return D.volume_anomalies(log(spark, tables_dir))


DIFFERENCE_VOLUME_ANOMALIES_SQL = """
WITH s AS (SELECT source, timestamp_checked, count(*) AS size FROM diff_log WHERE source IS NOT NULL GROUP BY ALL),
st AS (SELECT source, count(*) AS n, avg(size) AS mean, stddev_samp(size) AS stddev FROM s GROUP BY source)
SELECT s.source, s.timestamp_checked, s.size, st.mean, st.stddev, (s.size - st.mean) / st.stddev AS z
FROM s JOIN st USING (source)
WHERE st.n >= 2 AND st.stddev > 0 AND abs((s.size - st.mean) / st.stddev) > 3
"""


def difference_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences per source and column: volume, objects, runs, span and null-like share."""
    return D.breakdown(log(spark, tables_dir))


def difference_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged differences by kind of mismatch, per source and column."""
    return D.difference_kinds(log(spark, tables_dir))


def mismatch_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher differences attributed to merchants through the replica."""
    return D.mismatch_by_merchant(log(spark, tables_dir), read_table(spark, tables_dir, "voucher_replica"))


MISMATCH_BY_MERCHANT_SQL = """
WITH d AS (SELECT DISTINCT object_id, column_difference, timestamp_checked FROM diff_log WHERE source = 'vouchers'),
o AS (SELECT DISTINCT object_id, merchant_id FROM voucher_replica WHERE object_id IS NOT NULL),
h AS (SELECT o.merchant_id, count(DISTINCT d.object_id) AS differing_objects,
             count(*) AS difference_rows
      FROM d JOIN o ON d.object_id = o.object_id GROUP BY o.merchant_id),
v AS (SELECT merchant_id, count(DISTINCT object_id) AS vouchers FROM voucher_replica GROUP BY merchant_id)
SELECT h.merchant_id, h.differing_objects, h.difference_rows, v.vouchers,
       h.differing_objects::DOUBLE / v.vouchers AS share
FROM h JOIN v ON h.merchant_id IS NOT DISTINCT FROM v.merchant_id
"""


# Outer white space as Python's str.strip() sees it, for the SQL statements.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NULL_LIKE_SQL = "lower(regexp_replace(COLUMN, '^" + _WS + "+|" + _WS + "+$', '', 'g')) IN ('nan', 'none', 'null', '')"

DIFFERENCE_BREAKDOWN_SQL = (
    """
SELECT source, column_difference, count(*) AS difference_rows, count(DISTINCT object_id) AS distinct_objects,
       count(DISTINCT timestamp_checked) AS runs, min(timestamp_checked) AS first_checked,
       max(timestamp_checked) AS last_checked,
       count(*) FILTER (WHERE value_source IS NULL OR value_target IS NULL OR """
    + _NULL_LIKE_SQL.replace("COLUMN", "value_source")
    + " OR "
    + _NULL_LIKE_SQL.replace("COLUMN", "value_target")
    + """) AS null_like_rows
FROM diff_log GROUP BY ALL
"""
)


def latest_run_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged rows of each source's latest run, which an alert tells its reader to look at."""
    return D.latest_differences(log(spark, tables_dir)).select(*log(spark, tables_dir).columns)


LATEST_RUN_DIFFERENCES_SQL = """
SELECT d.* FROM diff_log d JOIN (SELECT source, max(timestamp_checked) AS m FROM diff_log GROUP BY source) l
  ON d.source = l.source AND d.timestamp_checked = l.m
"""


def difference_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long cells kept differing before they stopped being logged, per source and column."""
    return D.resolution_time(log(spark, tables_dir))


DIFFERENCE_RESOLUTION_TIME_SQL = """
WITH cells AS (SELECT source, object_id, column_difference, min(timestamp_checked) AS f, max(timestamp_checked) AS t FROM diff_log GROUP BY ALL),
latest AS (SELECT source, max(timestamp_checked) AS m FROM diff_log GROUP BY source),
d AS (SELECT c.source, column_difference, CASE WHEN t < m THEN date_diff('microsecond', f, t) / 1e6 END AS s FROM cells c JOIN latest l ON c.source = l.source)
SELECT source, column_difference, count(*) AS cells, count(s) AS resolved_cells, avg(s) AS mean_seconds, median(s) AS median_seconds, max(s) AS max_seconds
FROM d GROUP BY source, column_difference
"""


def reconciliation_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reconciliation run, clean ones included, with the days missed before it."""
    return D.run_history(read_table(spark, tables_dir, "reconcile_runs"), log(spark, tables_dir))


RECONCILIATION_RUN_HISTORY_SQL = """
WITH runs AS (SELECT source, timestamp_checked, count(DISTINCT slice) AS slices,
    CASE WHEN bool_or(outcome = 'failed') THEN 'failed' WHEN bool_or(outcome = 'differences') THEN 'differences' ELSE 'clean' END AS outcome,
    CAST(coalesce(sum(difference_count), 0) AS BIGINT) AS difference_count
  FROM (SELECT DISTINCT * FROM reconcile_runs) GROUP BY source, timestamp_checked),
logged AS (SELECT source, timestamp_checked, count(*) AS n FROM (SELECT DISTINCT * FROM diff_log) GROUP BY source, timestamp_checked),
before AS (SELECT *, lag(timestamp_checked) OVER (PARTITION BY source ORDER BY timestamp_checked) AS previous_checked FROM runs)
SELECT b.source, b.timestamp_checked, slices, outcome, difference_count, coalesce(n, 0) AS logged_rows, previous_checked,
  greatest(date_diff('day', CAST(previous_checked AS DATE), CAST(b.timestamp_checked AS DATE)) - 1, CASE WHEN previous_checked IS NOT NULL THEN 0 END) AS missed_days
FROM before b LEFT JOIN logged l ON b.source = l.source AND b.timestamp_checked = l.timestamp_checked
"""


def compact_difference_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with one row per difference and unbroken series of runs that logged it.

    Written to ``compact_log``, with the run times in ``compact_log_runs``, from
    which :func:`dqkit.operators.log_history.restored` gives the log back.
    """
    path, times = location(spark, "compact_log", tables_dir), location(spark, "compact_log_runs", tables_dir)
    rows = log(spark, tables_dir)
    replace_table(log_history.run_times(rows), times)
    replace_table(log_history.compacted(rows, read_current(spark, times)), path)
    return read_current(spark, path)


COMPACT_DIFFERENCE_LOG_SQL = """
WITH runs AS (SELECT source, timestamp_checked, row_number() OVER (PARTITION BY source ORDER BY timestamp_checked) AS run
  FROM (SELECT DISTINCT source, timestamp_checked FROM diff_log)),
seen AS (SELECT d.*, run - row_number() OVER (PARTITION BY d.source, object_id, column_difference, value_source, value_target ORDER BY run) AS series
  FROM (SELECT DISTINCT * FROM diff_log) d JOIN runs r ON d.source = r.source AND d.timestamp_checked = r.timestamp_checked)
SELECT source, object_id, column_difference, value_source, value_target, min(timestamp_checked) AS first_checked, max(timestamp_checked) AS last_checked, count(*) AS runs
FROM seen GROUP BY source, object_id, column_difference, value_source, value_target, series
"""

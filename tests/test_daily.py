"""The daily job over named tables, from comparison to alerts."""

import datetime as dt

from dqkit.operators import difflog as D
from dqkit.plans import reconcile_jobs as J
from dqkit.sources.tables import read_table, stream_table
from tests import brute


def alerts(log, start, end):
    """Alerts of a log of ``(object_id, column_difference, timestamp_checked, source)`` rows."""
    out = {}
    for source in {r[3] for r in log if r[3] is not None and start <= r[2] <= end}:
        mine = [r for r in log if r[3] == source]
        latest = max(r[2] for r in mine)
        newest, earlier = [r for r in mine if r[2] == latest], {r[:2] for r in mine if r[2] < latest}
        out[source] = (latest, len(newest), len({r[0] for r in newest}), len({r[:2] for r in newest} - earlier))
    return out


def test_daily_job_and_its_repetition(spark, tables):
    known = [(r[0], r[1], r[2], r[3]) for r in brute.table(tables, "diff_log", "object_id, column_difference, timestamp_checked, source")]
    for collection, (docs, replica) in J.CATALOGUE.items():
        known += [(key, column, J.CHECKED_AT, collection) for key, _, _, column in brute.reconcile(tables, collection, docs, replica)]
    for _ in range(2):
        got = J.daily_reconcile_and_alert(spark, tables).collect()
        assert {r.source: tuple(r)[1:5] for r in got} == alerts(known, J.ALERT_START, J.ALERT_END)
    assert all(r.subject == "DQ issues" and r.source in r.message and str(r.difference_count) in r.message for r in got)
    database = got[0].message.split()[-1].split(".")[0]
    runs = spark.table(f"{database}.reconciliation_runs")
    assert {r.source for r in runs.collect()} >= set(J.CATALOGUE)
    assert stream_table(spark, f"catalog:{database}", "diff_log", None).isStreaming


def test_alerts_tell_new_cells_from_known_ones(spark):
    day = lambda d: dt.datetime(2024, 5, d, 12)
    rows = [("1", "a", day(1), "s"), ("1", "a", day(3), "s"), ("1", "a", day(3), "s"), ("1", "b", day(3), "s"), ("2", "a", day(3), "s"), ("1", "b", day(2), "other"), ("9", "a", day(2), "other"), ("9", "a", day(3), None)]
    log = spark.createDataFrame(rows, "object_id string, column_difference string, timestamp_checked timestamp_ntz, source string")
    got = D.run_alerts(log, day(3), day(3), "db.log").collect()
    assert {r.source: tuple(r)[1:5] for r in got} == alerts(rows, day(3), day(3)) == {"s": (day(3), 4, 2, 2)}
    assert D.run_alerts(log, day(5), day(6), "db.log").collect() == []


def test_named_tables_are_kept_as_given(spark, small):
    assert J.name_tables(spark, "catalog:warehouse", ["x"], "unused", "/unused") == "catalog:warehouse"
    assert read_table(spark, small, "column_mappings").count() > 0

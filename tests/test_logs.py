import datetime as dt

import pytest

from dqkit.operators import difflog as D
from dqkit.plans import log_jobs
from tests.oracle import compare, duck

QUERIES = [n[: -len("_SQL")].lower() for n in dir(log_jobs) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, tables, name):
    ok, msg = compare(getattr(log_jobs, name)(spark, tables), duck(tables), getattr(log_jobs, f"{name.upper()}_SQL"))
    assert ok, msg


def _log(spark):
    a1, a2, b1 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 1, 9)
    rows = [("o1", "x", "y", "c", a1, "a")] * 3 + [("o2", "x", "y", "c", a2, "a")] * 2 + [("o3", "x", "y", "c", b1, "b")]
    return spark.createDataFrame(rows, "object_id string, value_source string, value_target string, column_difference string, timestamp_checked timestamp_ntz, source string")


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ((2024, 1, 1, 9, 30), (2024, 1, 2, 9, 30), {("a", 2)}),
        ((2024, 1, 2, 9, 30), (2024, 1, 3, 9, 30), set()),
        ((2024, 1, 2, 9, 0), (2024, 1, 2, 9, 0), {("a", 2)}),
        ((2023, 12, 31, 9, 30), (2024, 1, 1, 9, 30), {("a", 2), ("b", 1)}),
    ],
)
def test_alert_windows(spark, start, end, expected):
    got = D.evaluate_alerts(_log(spark), dt.datetime(*start), dt.datetime(*end), "log")
    assert {(r.source, r.difference_count) for r in got.collect()} == expected
    assert all(r.subject == "DQ issues" and "log" in r.message for r in got.collect())


def test_backfill_edges(spark):
    got = D.backfill_daily_alerts(_log(spark), dt.date(2024, 1, 1), dt.date(2024, 1, 3), 9, 0)
    rows = {(r.evaluation_day.isoformat(), r.source, r.difference_count) for r in got.collect()}
    # A run exactly on a window edge belongs to both windows.
    assert rows == {("2024-01-01", "a", 3), ("2024-01-01", "b", 1), ("2024-01-02", "a", 2), ("2024-01-02", "b", 1), ("2024-01-03", "a", 2)}


def test_dedupe_replaces_atomically(spark, small):
    first = log_jobs.dedupe_difference_log(spark, small)
    again = log_jobs.dedupe_difference_log(spark, small)
    assert first.count() == again.count() == first.distinct().count()


def test_latest_differences(spark):
    rows = D.latest_differences(_log(spark)).collect()
    assert sorted((r.source, r.object_id) for r in rows) == [("a", "o2"), ("a", "o2"), ("b", "o3")]
    assert [r.source for r in D.latest_differences(_log(spark), "b").collect()] == ["b"]


def test_difference_kinds_by_hand(spark, tables):
    from collections import defaultdict

    from tests import brute

    def number(x):
        try:
            float(x)
            return True
        except (TypeError, ValueError):
            return False

    def kind(vs, vt):
        ns = vs is None or brute.norm(vs) in brute.NULL_LIKE
        nt = vt is None or brute.norm(vt) in brute.NULL_LIKE
        if ns and nt:
            return "both_missing"
        if ns or nt:
            return "missing_on_one_side"
        if brute.norm(vs) == brute.norm(vt):
            return "case_or_padding"
        if number(vs) and number(vt):
            return "numeric_change"
        if len(vt) < len(vs) and vs.startswith(vt):
            return "truncated"
        return "changed"

    groups = defaultdict(list)
    for oid, vs, vt, col, ts, src in brute.table(tables, "diff_log"):
        groups[(src, col, kind(vs, vt))].append((oid, ts))
    expected = {k: (len(v), len({o for o, _ in v if o is not None}), min(t for _, t in v), max(t for _, t in v)) for k, v in groups.items()}
    got = {(r.source, r.column_difference, r.kind): (r.difference_rows, r.distinct_objects, r.first_checked, r.last_checked)
           for r in log_jobs.difference_kinds(spark, tables).collect()}
    assert got == expected


def test_results_do_not_depend_on_session_time_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "America/Montevideo")
    try:
        ok, msg = compare(log_jobs.difference_runs(spark, small), duck(small), log_jobs.DIFFERENCE_RUNS_SQL)
        assert ok, msg
        ok, msg = compare(log_jobs.backfill_daily_alerts(spark, small), duck(small), log_jobs.BACKFILL_DAILY_ALERTS_SQL)
        assert ok, msg
        stamped = D.evaluate_alerts(_log(spark), dt.datetime(2024, 1, 1, 9, 30), dt.datetime(2024, 1, 2, 9, 30), "log")
        assert {(r.source, r.difference_count) for r in stamped.collect()} == {("a", 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

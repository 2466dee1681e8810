"""The compacted difference log, and logged cells looked up in today's data."""

import datetime as dt

from dqkit.operators import log_history as H
from dqkit.operators import reconcile as R
from dqkit.plans import log_jobs
from dqkit.plans import reconcile_jobs as J
from dqkit.sources.sinks import location, read_current
from tests import brute


def day(n):
    return dt.datetime(2024, 1, n, 9)


def test_compacted_log_gives_the_log_back(spark, tables):
    compact = log_jobs.compact_difference_log(spark, tables)
    log = log_jobs.log(spark, tables).select(*R.DIFF_COLUMNS).distinct()
    back = H.restored(compact, read_current(spark, location(spark, "compact_log_runs", tables)))
    assert back.count() == log.count() >= compact.count()
    assert back.exceptAll(log).isEmpty()


def test_series_end_where_a_run_lacks_the_difference(spark):
    # Log rows made up for the test: days 1, 2, 5 and 6 have runs; one row is repeated and one value is null.
    cell = lambda value, *days: [("o", value, "t", "c", day(d), "s") for d in days]
    rows = cell("x", 1, 1, 2, 6) + cell("y", 5) + cell(None, 2, 5, 6) + [("o", "x", "t", "c", day(3), "other")]
    log = spark.createDataFrame(rows, R.DIFF_SCHEMA)
    got = {(r.source, r.value_source, r.first_checked.day, r.last_checked.day, r.runs) for r in H.compacted(log, H.run_times(log)).collect()}
    assert got == {("s", "x", 1, 2, 2), ("s", "x", 6, 6, 1), ("s", "y", 5, 5, 1), ("s", None, 2, 6, 3), ("other", "x", 3, 3, 1)}


def states(tables):
    """Each logged voucher cell's last run and state, in plain Python."""
    last = {}
    for key, column, at in brute.table(tables, "diff_log", "object_id, column_difference, timestamp_checked", "source = 'vouchers'"):
        last[key, column] = max(at, last.get((key, column), at))
    lines = brute.table(tables, "source_docs", "doc_key, doc", "collection = 'vouchers'")
    documents = {key for key, text in lines if isinstance(brute.strict_loads(text), dict)}
    rows = {key for (key,) in brute.table(tables, "voucher_replica", "object_id")}
    differ = {(d[0], d[3]) for d in brute.reconcile(tables, "vouchers", "source_docs", "voucher_replica")}
    mapped = {t for _, t in brute.mapping(tables, "vouchers")}
    state = lambda key, column: (
        "unmapped" if column not in mapped else "no_document" if key not in documents else "no_replica_row" if key not in rows
        else "different" if (key, column) in differ else "mended"
    )
    return {cell: (at, at == max(last.values()), state(*cell)) for cell, at in last.items()}


def test_rechecked_cells_of_the_given_tables(spark, tables):
    got = J.recheck_logged_differences(spark, tables).collect()
    assert len({(r.object_id, r.column_difference) for r in got}) == len(got)
    assert {(r.object_id, r.column_difference): (r.last_checked, r.in_latest_run, r.state) for r in got} == states(tables)


def test_every_state(spark):
    make = spark.createDataFrame
    # Rows made up for the test, with a repeated replica key.
    log = make([(k, "", "", c, day(d), "s") for k, c, d in [("k", "a", 1), ("k", "a", 3), ("k", "b", 2), ("k", "old", 3), ("gone", "a", 1), ("new", "a", 1)]], R.DIFF_SCHEMA)
    docs = make([("k", '{"a": 1, "b": 2}'), ("new", '{"a": 1}'), ("gone", "{")], "doc_key string, doc string")
    replica = make([("k", "1", "2"), ("k", "9", "2"), ("gone", "1", "2")], "object_id string, a string, b string")
    mappings = make([("s", "a", "a"), ("s", "b", "b")], R.MAPPING_SCHEMA)
    got = {(r.object_id, r.column_difference): (r.state, r.in_latest_run) for r in H.rechecked(log, docs, replica, mappings, "s").collect()}
    assert got == {
        ("k", "a"): ("different", True), ("k", "b"): ("mended", False), ("k", "old"): ("unmapped", True),
        ("gone", "a"): ("no_document", False), ("new", "a"): ("no_replica_row", False),
    }
    assert H.rechecked(log.limit(0), docs, replica, mappings, "s").collect() == []

import json
from collections import defaultdict

import pytest

from dqkit.operators import results as RS
from dqkit.plans import results_jobs as J
from tests import brute
from tests.oracle import same_rows

# A stored run document with every path the flattening reads, and an item without results.
DOCUMENT = [
    {"meta": {"run_id": {"run_name": "20240102-030405", "run_time": "2024-01-02T03:04:05+00:00"}},
     "statistics": {"evaluated_expectations": 3},
     "results": [
         {"success": True, "result": {"observed_value": 4},
          "expectation_config": {"expectation_type": "expect_table_row_count_to_equal", "kwargs": {"value": 4, "batch_id": "b1"}}},
         {"success": True, "result": {"unexpected_count": 0},
          "expectation_config": {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "C", "batch_id": "b1"}}},
         {}]},
    {"statistics": {"evaluated_expectations": 0}},
]


def test_document_flattens(spark):
    raw = spark.createDataFrame([(True, json.dumps({"run_name": "r", "run_time": "2024-01-02T00:04:05-03:00"}), json.dumps(DOCUMENT))],
                                "run_status boolean, run_id string, run_validation string")
    rows = [tuple(r) for r in RS.flatten(RS.parse_runs(raw)).select(*RS.FLAT_COLUMNS).collect()]
    import datetime as dt

    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[0] == ("expect_table_row_count_to_equal", t, '{"value":4}', "4", True)
    assert rows[1] == ("expect_column_values_to_not_be_null", t, '{"column":"C"}', "null", True)
    assert rows[2] == (None, t, "{}", "null", False)
    assert len(rows) == 3
    stats = RS.run_statistics(RS.parse_runs(raw)).collect()[0]
    assert stats.run_time == t
    assert (stats.evaluated, stats.passed, stats.failed, stats.all_passed) == (3, 2, 1, False)


def test_nan_observed_values(spark):
    doc = '[{"results": [{"success": false, "result": {"observed_value": NaN}}]}]'
    raw = spark.createDataFrame([(False, '{"run_name": "r", "run_time": "2024-01-01T00:00:00+00:00"}', doc)], "run_status boolean, run_id string, run_validation string")
    assert RS.flatten(RS.parse_runs(raw)).select("observed_value").collect()[0][0] == "NaN"
    integrity = RS.integrity(raw).collect()[0]
    assert integrity.strict_json is False and integrity.results == 1


def _flat(tables):
    return [x for run in brute.runs(tables) for x in brute.flatten(run)]


def test_flatten_all_runs(spark, tables):
    got = [tuple(r) for r in J.flatten_all_runs(spark, tables).collect()]
    ok, msg = same_rows(brute.canonical(got, 3, 4), brute.canonical(_flat(tables), 3, 4))
    assert ok, msg


@pytest.mark.parametrize("which", ["latest", "first"])
def test_single_run(spark, tables, which):
    runs = brute.runs(tables)
    if which == "latest":
        run = max(runs, key=lambda r: (r[4] is not None, r[4], r[3]))
        got = [tuple(r) for r in J.reprocess_latest_run(spark, tables).collect()]
        types = [r[0] for r in J.list_expectation_types(spark, tables).collect()]
        assert sorted(types) == sorted(x[1] for x in brute.flatten(run) if x[1] is not None)
    else:
        run = min(runs, key=lambda r: (r[4] is None, r[4], r[3]))
        got = [tuple(r) for r in J.reprocess_first_run(spark, tables).collect()]
    ok, msg = same_rows(brute.canonical(got, 2, 3), brute.canonical([x[1:] for x in brute.flatten(run)], 2, 3))
    assert ok, msg


def test_history_views(spark, tables):
    flat = _flat(tables)
    by_type = defaultdict(list)
    for x in flat:
        by_type[x[1]].append(x)
    expected = [(k, len(v), sum(not x[5] for x in v), min((x[2] for x in v if x[2]), default=None),
                 max((x[2] for x in v if x[2]), default=None), sum(x[4] != "null" for x in v)) for k, v in by_type.items()]
    ok, msg = same_rows([tuple(r) for r in J.results_by_type(spark, tables).collect()], expected)
    assert ok, msg

    rules = defaultdict(list)
    for x in flat:
        if x[1] is not None and x[2] is not None:
            rules[(x[1], json.dumps(json.loads(x[3]), sort_keys=True))].append(x)
    expected = []
    for (t, c), v in rules.items():
        last = max(x[2] for x in v)
        expected.append((t, c, last, all(x[5] for x in v if x[2] == last), len({x[2] for x in v}), sum(not x[5] for x in v)))
    got = [(r[0], json.dumps(json.loads(r[1]), sort_keys=True), *r[2:]) for r in J.current_rule_status(spark, tables).collect()]
    ok, msg = same_rows(got, expected)
    assert ok, msg

    monthly = defaultdict(list)
    for x in flat:
        if x[1] is not None and x[2] is not None:
            col = json.loads(x[3]).get("column")
            monthly[(x[1], None if col is None else str(col), x[2].date().replace(day=1))].append(x)
    expected = [(*k, len(v), sum(not x[5] for x in v), sum(not x[5] for x in v) / len(v)) for k, v in monthly.items()]
    ok, msg = same_rows([tuple(r) for r in J.rule_failure_history(spark, tables).collect()], expected)
    assert ok, msg


def test_statistics_and_integrity(spark, tables):
    expected = []
    for status, rid, rv, name, rt, doc in brute.runs(tables):
        res = [r for it in (doc if isinstance(doc, list) else []) if isinstance(it, dict) and isinstance(it.get("results"), list) for r in it["results"]]
        passed = sum(1 for r in res if isinstance(r, dict) and r.get("success") is True)
        expected.append((name, rt, status, passed == len(res), len(res), passed, len(res) - passed, 100.0 * passed / len(res) if res else None))
    ok, msg = same_rows([tuple(r) for r in J.run_statistics(spark, tables).collect()], expected)
    assert ok, msg

    expected = []
    for rid, status, rv, copies in brute.table(tables, "validation_raw", "run_id, run_status, run_validation, count(*)", "true GROUP BY ALL"):
        doc = json.loads(rv)
        items = doc if isinstance(doc, list) else []
        res = [r for it in items if isinstance(it, dict) and isinstance(it.get("results"), list) for r in it["results"]]
        expected.append((rid, status, rv, copies, brute.strict_ok(rv), len(items),
                         sum(1 for it in items if not (isinstance(it, dict) and isinstance(it.get("results"), list))),
                         len(res), sum(1 for r in res if r == {}), sum(1 for r in res if not (isinstance(r, dict) and "success" in r))))
    ok, msg = same_rows([tuple(r) for r in J.raw_log_integrity(spark, tables).collect()], expected)
    assert ok, msg


def test_rule_status_changes(spark, tables):
    rules = defaultdict(lambda: defaultdict(list))
    for x in _flat(tables):
        if x[1] is not None and x[2] is not None:
            rules[(x[1], json.dumps(json.loads(x[3]), sort_keys=True))][x[2]].append(x[5])
    expected = []
    for (t, c), times in rules.items():
        seq = sorted((ts, all(v)) for ts, v in times.items())
        for (pt, ps), (ts, s) in zip(seq, seq[1:]):
            if ps != s:
                expected.append((t, c, ts, pt, ps, s))
    got = [(r[0], json.dumps(json.loads(r[1]), sort_keys=True), *r[2:]) for r in J.rule_status_changes(spark, tables).collect()]
    ok, msg = same_rows(got, expected)
    assert ok, msg

import json

from dqkit.plans import validate_jobs as J
from dqkit.plans.validate import RAW_SCHEMA
from dqkit.sources.sinks import location, read_runs
from tests import brute


def test_validate_tables(spark, tables):
    rules = brute.table(tables, "dq_rules")
    for table, fn in [("VOUCHER_REPLICA", J.validate_voucher_replica), ("TAXONOMY_REPLICA", J.validate_taxonomy_replica), ("DIFF_LOG", J.validate_diff_log)]:
        rows = fn(spark, tables).collect()
        mine = [r for r in rules if r[0] == table]
        assert len(rows) == len(mine)
        for r in rows:
            if r.error:
                assert r.success is False and r.unexpected_count is None
        raw = read_runs(spark, location(spark, f"validation/{J.TABLES[table]}_raw", tables), RAW_SCHEMA).collect()
        assert len(raw) == 1
        doc = json.loads(raw[0].run_validation)
        assert len(doc[0]["results"]) == len(rows)
        clean = read_runs(spark, location(spark, f"validation/{J.TABLES[table]}_clean", tables), "expectation_type string, run string")
        assert clean.count() == len(rows)


def test_voucher_rules_agree_with_check_suites(spark, small):
    rows = {(r.expectation, r.column_name): r for r in J.validate_voucher_replica(spark, small).collect()}
    con = brute.table
    nulls = con(small, "voucher_replica", "count(*) FILTER (WHERE object_id IS NULL)")[0][0]
    assert rows[("expect_column_values_to_not_be_null", "object_id")].unexpected_count == nulls
    unique = brute.table(small, "voucher_replica", "object_id, count(*) AS n", "object_id IS NOT NULL GROUP BY object_id HAVING count(*) > 1")
    assert rows[("expect_column_values_to_be_unique", "object_id")].unexpected_count == sum(n for _, n in unique)
    assert rows[("expect_column_values_to_be_increasing", "loaded_at")].error
    assert rows[("expect_nothing", "amount")].error
    assert rows[("expect_column_to_exist", "legacy_code")].error is None


def test_validate_all_tables(spark, tables):
    names = {r[0]: r[1] for r in brute.table(tables, "dq_rules", "table_name, count(*)", "table_name IS NOT NULL GROUP BY ALL")}
    rows = {r.table_name: r for r in J.validate_all_tables(spark, tables).collect()}
    assert {k: r.rules for k, r in rows.items()} == names
    for name, r in rows.items():
        if name not in J.TABLES:
            assert r.outcome == "error" and r.failed_rules is None
        else:
            assert r.outcome == ("passed" if r.failed_rules == 0 else "failed")


def test_normalize_rules(spark):
    rows = [
        ("T", "c", "x", '{"expectedValues": {"value": [1, 2]}}', ["c", 1, 2]),
        ("T", "c", "x", '{"expectedValues": {"value": {"a": 1}}}', ["c", {"a": 1}]),
        ("T", "c", "x", '{"expectedValues": {"value": null}}', ["c", None]),
        ("T", "NONE", "x", '{"expectedValues": {"between": [1, null]}}', [1, None]),
        ("T", "c", "x", '{"expectedValues": {"list": ["a"], "value": 3}}', ["c", 3]),
        ("T", "c", "x", '{"expectedValues": {"list": []}}', ["c"]),
        ("T", "c", "x", '{"expectedValues": {"list": ["a", "b"]}}', ["c", ["a", "b"]]),
        ("T", "c", "x", "{}", ["c"]),
        ("T", "c", "x", '{"expectedValues": ', None),
        ("T", "c", "x", "[1]", None),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "table_name string, column_name string, expectation string, parameters string")
    from dqkit.operators.rules import normalize_rules

    got = normalize_rules(df).collect()
    for r, (_, _, _, _, expected) in zip(got, rows):
        assert (json.loads(r.arguments) if r.arguments else None) == expected
        assert r.parameters_ok is (expected is not None)


def test_lint_rules(spark, small):
    got = {(r.column_name, r.expectation, r.problem) for r in J.lint_rules(spark, small).collect()}
    assert ("loaded_at", "expect_column_values_to_be_increasing", "bad_arguments") in got
    assert ("redeemed", "expect_column_values_to_be_in_set", "bad_arguments") in got
    assert ("amount", "expect_nothing", "unknown_check") in got
    assert ("code", "expect_column_values_to_be_unique", "unknown_table") in got
    assert ("legacy_code", "expect_column_to_exist", "missing_column") not in got


def test_describe_columns(spark, small):
    rows = J.describe_columns(spark, small).collect()
    assert [r.column_name for r in rows if r.table_name == "TAXONOMY_REPLICA"] == ["object_id", "name", "parent_id", "level", "active", "updated_at"]
    assert {r.data_type for r in rows if r.column_name == "timestamp_checked"} == {"timestamp_ntz"}


def test_rule_keyword_options(spark):
    from dqkit.operators.rules import normalize_rules
    from dqkit.plans.validate import run_suite

    df = spark.createDataFrame([(1, 10), (2, 20), (3, 15), (4, None), (5, 30)], "t int, v int")
    rules = spark.createDataFrame(
        [
            ("T", "v", "expect_column_values_to_be_increasing", '{"kwargs": {"order_by": "t"}}'),
            ("T", "v", "expect_column_values_to_be_between", '{"expectedValues": {"between": [0, 20]}, "kwargs": {"mostly": 0.7}}'),
            ("T", "v", "expect_column_values_to_be_between", '{"expectedValues": {"between": [0, 20]}}'),
            ("T", "v", "expect_column_values_to_be_decreasing", "{}"),
        ],
        "table_name string, column_name string, expectation string, parameters string",
    )
    out = run_suite(df, normalize_rules(rules).collect())
    assert (out[0].result.success, out[0].result.unexpected_count) == (False, 1)
    assert (out[1].result.success, out[1].result.unexpected_count) == (True, 1)
    assert (out[2].result.success, out[2].result.unexpected_count) == (False, 1)
    assert out[3].result.error and not out[3].result.success


def test_no_rules_gives_no_rows_and_a_passing_run(spark, tmp_path):
    import datetime as dt

    from dqkit.operators import results as RS
    from dqkit.plans.validate import validate_table

    df = spark.createDataFrame([(1,)], "x int")
    rules = spark.createDataFrame([("OTHER", "x", "expect_column_values_to_not_be_null", "{}")],
                                  "table_name string, column_name string, expectation string, parameters string")
    raw = str(tmp_path / "raw")
    outcomes, rows = validate_table(df, rules, "EMPTY", dt.datetime(2025, 1, 2, 3, 4, 5), raw, str(tmp_path / "clean"))
    assert outcomes == [] and rows.count() == 0
    stored = read_runs(spark, raw, RAW_SCHEMA)
    assert stored.count() == 1 and stored.first().run_status is True
    stats = RS.run_statistics(RS.parse_runs(stored)).first()
    assert (stats.evaluated, stats.all_passed, stats.success_percent) == (0, True, None)
    assert stats.run_time == dt.datetime(2025, 1, 2, 3, 4, 5)


def test_approximate_options_stay_in_the_shared_scan(spark):
    from dqkit.operators.checks import Suite
    from dqkit.operators.rules import normalize_rules
    from dqkit.plans.validate import run_suite

    df = spark.createDataFrame([(float(i), i % 7) for i in range(1, 2001)], "x double, g int")
    rules = spark.createDataFrame(
        [
            ("T", "x", "expect_column_median_to_be_between", '{"expectedValues": {"between": [990, 1010]}, "kwargs": {"approx": true}}'),
            ("T", "x", "expect_column_quantile_values_to_be_between",
             '{"expectedValues": {"value": {"quantiles": [0.1, 0.9], "value_ranges": [[190, 210], [1790, 1810]]}}, "kwargs": {"approx": true}}'),
            ("T", "g", "expect_column_unique_value_count_to_be_between", '{"expectedValues": {"between": [7, 7]}, "kwargs": {"approx": true}}'),
        ],
        "table_name string, column_name string, expectation string, parameters string",
    )
    out = run_suite(df, normalize_rules(rules).collect())
    assert [o.result.success for o in out] == [True, True, True], [o.result for o in out]
    assert out[2].result.observed == 7

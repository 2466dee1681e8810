"""Splitting tables by their rules."""

from collections import Counter

from pyspark.sql import functions as F

from dqkit.plans import validate_jobs as J
from dqkit.plans.quarantine import split, with_failed_rules
from dqkit.plans.validate import run_suite, table_rules
from dqkit.sources.sinks import location, read_runs
from dqkit.sources.tables import read_table

RULES = "table_name string, column_name string, expectation string, parameters string"


def texts(df, columns):
    return Counter(map(str, df.select(*columns).collect()))


def test_clean_and_failing_rows_are_the_table(spark, tables):
    failing = J.quarantine_failed_rows(spark, tables)
    table = read_table(spark, tables, "voucher_replica")
    clean = read_runs(spark, location(spark, "voucher_replica_clean", tables), table.schema)
    assert texts(clean, table.columns) + texts(failing, table.columns) == texts(table, table.columns)
    assert clean.count() and failing.count()


def test_rows_of_each_rule_match_its_count(spark, tables):
    named = Counter(rule for row in J.quarantine_failed_rows(spark, tables).select("failed_rules").collect() for rule in row[0])
    report = {(r.expectation, r.column_name, r.parameters): r.unexpected_count for r in J.validate_voucher_replica(spark, tables).collect()}
    names = Counter(f"{e}:{c}" for e, c, _ in report)
    counted = {f"{e}:{c}": n for (e, c, _), n in report.items() if n is not None and names[f"{e}:{c}"] == 1}
    assert {name: named[name] for name in counted} == counted
    assert any(counted.values())


def rules_of(spark, *rules):
    return table_rules(spark.createDataFrame([("T", *r) for r in rules], RULES), "T")


def test_every_kind_of_row_rule(spark):
    # Readings made up for the test; the columns' names could clash with those of the work.
    rows = [(1, "a", 1.0, None), (1, "b", 2.0, "x"), (2, "a", 900.0, "x"), (None, None, float("nan"), "y"), (None, None, 1.5, None), *[(10 + k, f"c{k}", 1.0, "z") for k in range(20)]]
    df = spark.createDataFrame(rows, "row int, failed string, v double, `o.d` string")
    rules = rules_of(
        spark,
        ("row", "expect_column_values_to_be_unique", "{}"),
        ("NONE", "expect_compound_columns_to_be_unique", '{"expectedValues": {"list": ["failed", "o.d"]}}'),
        ("v", "expect_column_value_z_scores_to_be_less_than", '{"expectedValues": {"value": 3}}'),
        ("v", "expect_column_values_to_not_be_null", "{}"),
        ("v", "expect_column_values_to_be_between", '{"expectedValues": {"between": [null, 100]}}'),
        ("v", "expect_column_values_to_be_between", '{"expectedValues": {"between": [null, 200]}}'),
        ("v", "expect_column_max_to_be_between", '{"expectedValues": {"between": [0, 1]}}'),
        ("absent", "expect_column_values_to_not_be_null", "{}"),
    )
    found = {(r.row, r.failed, str(r.v)): r.failed_rules for r in with_failed_rules(df, rules).where("row is null or row < 10").collect()}
    unique, outlier = "expect_column_values_to_be_unique:row", "expect_column_value_z_scores_to_be_less_than:v"
    assert found == {
        (1, "a", "1.0"): [unique],
        (1, "b", "2.0"): [unique],
        (2, "a", "900.0"): [outlier, "expect_column_values_to_be_between:v"],
        (None, None, "nan"): ["expect_column_values_to_not_be_null:v"],
        (None, None, "1.5"): [],
    }
    counts = {o.expectation: o.result.unexpected_count for o in run_suite(df, rules)}
    assert counts["expect_compound_columns_to_be_unique"] == 0


def test_compound_keys_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None), (None, None), ("b", "c")], "x string, y string")
    rules = rules_of(spark, ("NONE", "expect_compound_columns_to_be_unique", '{"expectedValues": {"list": ["x", "y"]}}'))
    clean, failing = split(df, rules)
    assert [tuple(r)[:2] for r in failing.collect()] == [("a", None)] * 2
    assert clean.columns == ["x", "y"] and clean.count() == 3


def test_no_rules_and_no_rows(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert split(df, [])[0].collect() == df.collect()
    rules = rules_of(spark, ("x", "expect_column_values_to_be_unique", "{}"))
    assert [part.count() for part in split(df.where(F.lit(False)), rules)] == [0, 0]

"""Rules proposed from data."""

import datetime as dt
import json
import math

from dqkit.plans import validate_jobs as J
from dqkit.plans.suggest import suggest_rules
from dqkit.plans.validate import normalize_temporal, run_suite, table_rules
from dqkit.sources.tables import read_table
from tests import brute

RULES = "table_name string, column_name string, expectation string, parameters string"


def expected(names, types, rows):
    """The rules of a table in plain Python, parameters parsed."""
    out = set()
    text = lambda v: v.strftime("%Y-%m-%d") if isinstance(v, dt.date) else None if isinstance(v, float) and math.isnan(v) else v
    for name, kind, column in zip(names, types, zip(*rows)):
        values = [v for v in map(text, column) if v is not None]
        if not values:
            continue
        if len(values) == len(rows):
            out.add((name, "not_be_null", "{}"))
        if len(set(values)) == len(values):
            out.add((name, "be_unique", "{}"))
        if kind in ("text", "flag"):
            if len(set(values)) <= 20:
                out.add((name, "be_in_set", str({"expectedValues": {"list": sorted(set(values))}})))
        else:
            out.add((name, "be_between", str({"expectedValues": {"between": [min(values), max(values)]}})))
    return out


def found(rules):
    return {(column, check.removeprefix("expect_column_values_to_"), str(json.loads(parameters))) for _, column, check, parameters in rules}


def test_given_tables(spark, tables):
    rules = J.suggest_rules(spark, tables)
    kinds = {"string": "text", "boolean": "flag"}
    for name, table in J.TABLES.items():
        df = read_table(spark, tables, table)
        want = expected(df.columns, [kinds.get(t, "range") for _, t in df.dtypes], brute.table(tables, table))
        assert found(rules.where(f"table_name = '{name}'").collect()) == want


def test_data_passes_its_own_rules(spark, tables):
    rules = J.suggest_rules(spark, tables)
    for name, table in J.TABLES.items():
        outcomes = run_suite(normalize_temporal(read_table(spark, tables, table)), table_rules(rules, name))
        assert outcomes and all(o.result.success for o in outcomes), [(o.expectation, o.column_name, o.result.error) for o in outcomes if not o.result.success]


def test_odd_columns(spark):
    rows = [(k, None, float("nan") if k else -0.5, float("inf") if k else 1.0, f"v{k % 20}", f"w{k % 21}", k < 3 or None, "" if k else "é\n\"") for k in range(500)]
    df = spark.createDataFrame(rows, "id long, empty string, one double, endless double, `t.20` string, t21 string, flag boolean, quoted string")
    rules = suggest_rules(df, "T")
    assert found(rules) == {
        ("id", "not_be_null", "{}"), ("id", "be_unique", "{}"), ("id", "be_between", str({"expectedValues": {"between": [0, 499]}})),
        ("one", "be_unique", "{}"), ("one", "be_between", str({"expectedValues": {"between": [-0.5, -0.5]}})),
        ("endless", "not_be_null", "{}"), ("endless", "be_between", str({"expectedValues": {"between": [1.0, None]}})),
        ("t.20", "not_be_null", "{}"), ("t.20", "be_in_set", str({"expectedValues": {"list": sorted(f"v{k}" for k in range(20))}})),
        ("t21", "not_be_null", "{}"), ("flag", "be_in_set", str({"expectedValues": {"list": [True]}})),
        ("quoted", "not_be_null", "{}"), ("quoted", "be_in_set", str({"expectedValues": {"list": ["", "é\n\""]}})),
    }
    outcomes = run_suite(df, table_rules(spark.createDataFrame(rules, RULES), "T"))
    assert all(o.result.success for o in outcomes), [(o.expectation, o.column_name, o.result) for o in outcomes if not o.result.success]


def test_no_rows(spark):
    assert suggest_rules(spark.createDataFrame([], "a int, b string"), "T") == []

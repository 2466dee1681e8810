import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from dqkit.operators import checks as C
from dqkit.operators.catalogue import CATALOGUE
from dqkit.plans import check_jobs
from dqkit.plans.validate import normalize_rules, normalize_temporal, run_suite
from tests.oracle import compare, duck

QUERIES = [n[: -len("_SQL")].lower() for n in dir(check_jobs) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, tables, name):
    ok, msg = compare(getattr(check_jobs, name)(spark, tables), duck(tables), getattr(check_jobs, f"{name.upper()}_SQL"))
    assert ok, msg


def test_schema_only_checks(spark, small):
    shape = {r.check_name: r for r in check_jobs.check_table_shape(spark, small).collect()}
    assert shape["columns_equal"].success and shape["columns_equal"].observed_value == "13"
    assert not shape["match_set"].success and not shape["exists_legacy_code"].success
    assert shape["exists_status_at_2"].success and shape["ordered_list"].success
    types = {r.check_name: r.success for r in check_jobs.check_types(spark, small).collect()}
    assert types == {"amount_float64": True, "merchant_id_int64": True, "redeemed_bool_list": True, "code_int": False, "loaded_at_types": True}


def test_json_values_by_hand(spark, small):
    from tests import brute

    rows = {r.check_name: r for r in check_jobs.check_json_values(spark, small).collect()}
    docs = brute.table(small, "source_docs", "doc, collection")
    assert rows["doc_parseable"].element_count == len(docs)
    assert rows["doc_parseable"].unexpected_count == sum(1 for d, _ in docs if not brute.strict_ok(d))
    allowed = set(check_jobs.STATUSES)

    def conforms(text):
        d = brute.strict_loads(text)
        if not isinstance(d, dict) or "_id" not in d or "code" not in d:
            return False
        if "status" in d and d["status"] not in allowed:
            return False
        a = d.get("amount", 0)
        if "amount" in d and not (isinstance(a, (int, float)) and not isinstance(a, bool) and a >= 0):
            return False
        return True

    vouchers = [d for d, c in docs if c == "vouchers"]
    assert rows["doc_schema"].unexpected_count == sum(1 for d in vouchers if not conforms(d))


# A made-up parcel table: weight, price, note and dispatch day.
SAMPLE = [
    (2.5, 7.0, "fragile", dt.datetime(2021, 3, 4)),
    (0.5, 9.5, "", dt.datetime(1999, 6, 7)),
    (8.0, 8.0, "  ", dt.datetime(2031, 8, 9)),
    (4.0, 6.0, "gift", dt.datetime(2011, 2, 3)),
]
RULES = [
    ("C", "expect_column_values_to_not_be_null", "{}", True, None),
    ("NONE", "expect_table_row_count_to_equal", '{"expectedValues":{"value":4}}', True, None),
    ("A", "expect_column_max_to_be_between", '{"expectedValues":{"value":[0,5]}}', False, None),
    ("D", "expect_column_values_to_be_between", '{"expectedValues":{"between":["2000-01-01","2025-01-01"]}}', False, 2),
    ("C", "expect_column_values_to_be_in_set", '{"expectedValues":{"list":["fragile","gift"]}}', False, 2),
    ("C", "expect_column_value_lengths_to_equal", '{"expectedValues":{"value":4}}', False, 3),
    ("B", "expect_column_values_to_be_in_set", '{"expectedValues":{"list":[]}}', False, "error"),
    ("A", "expect_nothing", "{}", False, "error"),
    ("A", "expect_column_to_exist", "{bad", False, "error"),
    ("A", "expect_column_values_to_be_in_set", '{"expectedValues":{"list":["red","blue"]}}', False, 4),
    ("C", "expect_column_value_lengths_to_be_between", '{"expectedValues":{"between":[1,7]}}', False, 1),
    ("B", "expect_column_pair_values_a_to_be_greater_than_b", '{"expectedValues":{"value":["A"]}}', False, 1),
    ("B", "expect_column_pair_values_a_to_be_greater_than_b", '{"expectedValues":{"value":["A", true]}}', True, 0),
]


def test_rule_table_walkthrough(spark):
    df = spark.createDataFrame(SAMPLE, "A double, B double, C string, D timestamp_ntz")
    rules = spark.createDataFrame([("SAMPLE", c, e, p) for c, e, p, _, _ in RULES], "table_name string, column_name string, expectation string, parameters string")
    outcomes = run_suite(normalize_temporal(df), normalize_rules(rules).collect())
    assert len(outcomes) == len(RULES)
    for o, (_, _, _, success, unexpected) in zip(outcomes, RULES):
        assert o.result.success is success, (o.expectation, o.result)
        if unexpected == "error":
            assert o.result.error
        elif unexpected is not None:
            assert o.result.unexpected_count == unexpected, (o.expectation, o.result)
    assert outcomes[1].result.observed == 4
    assert outcomes[2].result.observed == pytest.approx(8.0)


def test_a_broken_pattern_fails_only_its_rule(spark):
    df = spark.createDataFrame([("a",), ("b",)], "C string")
    rules = spark.createDataFrame(
        [("T", "C", "expect_column_values_to_match_regex", '{"expectedValues":{"value":"(unclosed"}}'),
         ("T", "C", "expect_column_values_to_not_be_null", "{}")],
        "table_name string, column_name string, expectation string, parameters string",
    )
    outcomes = run_suite(df, normalize_rules(rules).collect())
    assert outcomes[0].result.error and not outcomes[0].result.success
    assert outcomes[1].result.success and outcomes[1].result.error is None


def test_ranks_against_sorting(spark):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(5, 1.5), 2) for _ in range(3000)] + [42.0] * 1000 + [1e6, -5.0]
    suite = C.Suite(spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "`x.y` double"))
    ordered, ranks = sorted(values), [0, 1, 999, 1500, 2999, len(values) - 1]
    assert C.ranked_values(suite, "x.y", {str(r): F.lit(r) for r in ranks}) == {str(r): ordered[r] for r in ranks}
    assert C.median_of(C.ranked_values(suite, "x.y", C.middle_ranks())) == (ordered[2000] + ordered[2001]) / 2


def test_scans_do_not_grow_with_the_checks(spark, tmp_path):
    # However many checks of however many columns: one shared scan, one for what needs its results, one for all value counts.
    spark.range(200).selectExpr("id as a", "id % 7 as b", "id % 3 as c").write.parquet(f"{tmp_path}/t")
    checks = {
        "expect_column_values_to_be_unique": [], "expect_column_unique_value_count_to_be_between": [1, 9], "expect_column_value_z_scores_to_be_less_than": [3],
        "expect_column_most_common_value_to_be_in_set": [[1]], "expect_column_distinct_values_to_be_in_set": [[*range(7)]],
    }
    suite = C.Suite(spark.read.parquet(f"{tmp_path}/t"))
    finish = [CATALOGUE[check].build(suite, name, args, {}) for name in "abc" for check, args in checks.items()]
    compound = CATALOGUE["expect_compound_columns_to_be_unique"].build(suite, None, [["b", "c"]], {})
    whole, shares = suite._value_counts()
    assert whole._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1 and len(shares) == 4
    suite.run()
    assert [f().success for f in finish] == [True, False, True, False, False] + [False, True, True, False, True] * 2
    assert compound().unexpected_count == 200


@pytest.mark.parametrize("increasing", [True, False])
def test_adjacent_breaks_against_sorting(spark, increasing):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 50), rnd.choice([None, rnd.randint(0, 20)])) for _ in range(2000)] + [(None, 3), (7, None)]
    df = spark.createDataFrame(rows, "o int, v int")
    kept = [r for r in rows if r[1] is not None]
    kept.sort(key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1] if increasing else -r[1]))
    vals = [r[1] for r in kept]
    expected = sum(1 for a, b in zip(vals, vals[1:]) if (b < a if increasing else b > a))
    assert C.adjacent_breaks(df, "o", F.col("v"), increasing, partitions=7) == expected


def test_catalogue_covers_rule_vocabulary():
    assert len(CATALOGUE) == 48
    assert all(s.required <= len(s.params) for s in CATALOGUE.values())


def outcome(spark, rows, schema, name, column, args, opts=None):
    from dqkit.operators.checks import Suite

    suite = Suite(spark.createDataFrame(rows, schema))
    finish = CATALOGUE[name].build(suite, column, args, opts or {})
    suite.run()
    return finish()


def test_sum_of_columns(spark):
    rows = [(1.0, -1.0), (2.0, 3.0), (None, 1.0), (None, None)]
    r = outcome(spark, rows, "a double, b double", "expect_multicolumn_sum_to_equal", None, [["a", "b"], 0])
    assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (4, 1, 2, False)


def test_equal_pairs(spark):
    r = outcome(spark, [(1, 1), (1, 2), (None, None)], "a int, b int", "expect_column_pair_values_to_be_equal", "a", ["b"])
    assert (r.unexpected_count, r.success) == (1, False)


@pytest.mark.parametrize("strictly,expected", [(False, 0), (True, 3)])
def test_strict_order_counts_equal_neighbours(spark, strictly, expected):
    rows = [(1, 5), (1, 5), (2, 5), (3, 6), (4, 6), (5, 7)]
    r = outcome(spark, rows, "o int, v int", "expect_column_values_to_be_increasing", "v", [], {"order_by": "o", "strictly": strictly})
    assert (r.unexpected_count, r.success) == (expected, expected == 0)


def test_mostly_holds_for_uniqueness(spark):
    rows = [(v,) for v in (1, 1, 2, 3, 4, 5, 6, 7, 8, 9)]
    name = "expect_column_values_to_be_unique"
    assert outcome(spark, rows, "v int", name, "v", [], {"mostly": 0.8}).success
    assert not outcome(spark, rows, "v int", name, "v", [], {"mostly": 0.9}).success


def test_sets_of_booleans_and_doubles(spark):
    name = "expect_column_distinct_values_to_equal_set"
    assert outcome(spark, [(True,), (False,)], "v boolean", name, "v", [[True, False]]).success
    r = outcome(spark, [(1.0,), (2.5,)], "v double", name, "v", [[1, 3]])
    assert (r.details["extra"], r.details["missing"], r.success) == (["2.5"], ["3.0"], False)
    partition = {"values": [1, 2], "weights": [0.5, 0.5]}
    assert outcome(spark, [(1.0,), (2.0,)], "v double", "expect_column_kl_divergence_to_be_less_than", "v", [partition, 0.1]).success


def test_all_modes_and_unexpected_values_are_listed(spark):
    rows = [(v,) for v in range(1500)]
    assert len(outcome(spark, rows, "v int", "expect_column_most_common_value_to_be_in_set", "v", [[1]]).observed) == 1500
    assert len(outcome(spark, rows, "v int", "expect_column_distinct_values_to_be_in_set", "v", [[1]]).details["extra"]) == 1499


def test_row_check_samples_are_the_most_frequent(spark):
    from dqkit.operators.checks import Suite

    values = ["x"] * 5 + ["y"] * 3 + ["z"] * 3 + ["ok"] * 4 + [None] * 2 + [f"u{i}" for i in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    suite = Suite(df, samples=3)
    finish = CATALOGUE["expect_column_values_to_be_in_set"].build(suite, "c", [["ok"]], {})
    suite.run()
    r = finish()
    assert r.unexpected_count == 61
    assert r.details["partial_unexpected_list"] == ["x", "y", "z"]
    assert [d["count"] for d in r.details["partial_unexpected_counts"]] == [5, 3, 3]

"""Column mappings proposed from the data."""

import datetime as dt
import re
from collections import Counter, defaultdict

from dqkit.functions.written import all_written_values
from dqkit.operators.field_matching import best_fields
from dqkit.plans import reconcile_jobs as J
from dqkit.sources.sinks import location, read_current
from tests import brute


def fields(doc, path=""):
    """Every field of a parsed document by dotted path."""
    for name, value in doc.items():
        if "." not in name:
            yield path + name, value
            if isinstance(value, dict):
                yield from fields(value, f"{path}{name}.")


def told(text):
    return brute.norm(text) not in brute.NULL_LIKE


def suggested(docs, rows, columns):
    """Best field, agreeing and compared pairs of each column, pair by pair."""
    agreeing, compared, by_key = Counter(), Counter(), defaultdict(list)
    for key, *values in rows:
        by_key[key].append(dict(zip(columns, values)))
    for key, text in docs:
        doc = brute.strict_loads(text)
        for row in by_key.get(key, []) if isinstance(doc, dict) else []:
            for path, value in fields(doc):
                want = brute.render_json(value, True)
                for column, cell in row.items():
                    have = brute.render_replica(cell)
                    if told(want) and told(have):
                        compared[column, path] += 1
                        same_time = isinstance(cell, dt.datetime) and isinstance(value, str) and "T" in value and brute.parse_time(value) == cell
                        agreeing[column, path] += same_time or brute.norm(want) == brute.norm(have)
    best = {}
    for (column, path), n in agreeing.items():
        if n and (column not in best or (-n, path) < (-best[column][1], best[column][0])):
            best[column] = path, n, compared[column, path]
    return best


def test_suggested_mappings_of_the_given_tables(spark, tables):
    got = {(r.collection_name, r.target_column): (r.source_column, r.agreeing_pairs, r.compared_pairs) for r in J.suggest_mappings(spark, tables).collect()}
    expected = {}
    for name, (docs, replica) in J.CATALOGUE.items():
        columns = [c for c in J.replica(spark, tables, name).columns if c != "object_id"]
        lines = brute.table(tables, docs, "doc_key, doc", f"collection = '{name}'")
        found = suggested(lines, brute.table(tables, replica, ", ".join(["object_id", *columns])), columns)
        expected |= {(name, column): best for column, best in found.items()}
    assert got == expected
    assert got["vouchers", "issued_at"][0] == "issuedAt" and got["vouchers", "merchant_id"][0] == "merchant.id"
    assert set(read_current(spark, location(spark, "suggested_mappings", tables)).columns) == {"collection_name", "source_column", "target_column"}


def test_repeated_keys_and_ties(spark):
    # Documents and rows made up for the test.
    docs = [("k", '{"b": "x", "a": "X ", "in": {"c": 5}}'), ("k", '{"b": "y", "a": "x"}'), ("l", '{"a": null, "b": "none"}'), ("m", "{"), (None, '{"a": "x"}')]
    rows = [("k", "x", 5), ("k", "x", 6), ("k", "None", None), ("l", "x", 5), (None, "x", 5)]
    docs = spark.createDataFrame(docs, "doc_key string, doc string")
    replica = spark.createDataFrame(rows, "object_id string, name string, size int")
    found = lambda *sides: {r.target_column: (r.source_column, r.agreeing_pairs, r.compared_pairs) for r in best_fields(*sides).collect()}
    assert found(docs, replica) == {"name": ("a", 4, 4), "size": ("in.c", 1, 2)}
    assert found(docs.limit(0), replica) == found(docs, replica.limit(0)) == {}


def test_each_side_is_shuffled_once_by_key(spark):
    # Documents and rows made up for the test.
    docs = spark.createDataFrame([("k", '{"a": "x", "b": "2024-05-01T08:00:00Z"}'), ("l", "{}"), ("m", '{"a": "y"}')], "doc_key string, doc string")
    rows = spark.createDataFrame([("k", "x", dt.datetime(2024, 5, 1, 8)), ("l", "x", None), ("m", "z", None)], "object_id string, name string, at timestamp_ntz")
    found = best_fields(docs, rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(object_id", plan)) == 2
    assert plan.count("ArrowEvalPython") == 1
    assert {tuple(r) for r in found.collect()} == {("a", "name", 1, 2), ("b", "at", 1, 1)}


def test_all_fields_of_a_document():
    assert all_written_values('{"a": {"b": 1.50, "x.y": {"c": 1}}, "l": [{"d": 1}], "n": null, "x.z": 2}') == {"a": '{"b": 1.50, "x.y": {"c": 1}}', "a.b": "1.50", "l": '[{"d": 1}]'}
    assert all_written_values('{"a": 1, "a": 2}') is all_written_values("[1]") is all_written_values(None) is None

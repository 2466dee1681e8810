import pytest
from pyspark.sql import functions as F

from dqkit.functions.jsonpath import json_path, member, strict_json
from dqkit.functions.text import double_text, values_equivalent
from dqkit.operators.catalogue import schema_predicate
from dqkit.functions.written import written_fields, written_values

# Pairs of cell texts as a source and its replica might hold them, with whether
# reconciliation must treat them as the same value.
EQUIVALENCE_CASES = [
    ("Abc", " aBC\t", True),
    (None, "", True),
    ("NaN", " NULL ", True),
    ("None", "  ", True),
    ("true", "TRUE", True),
    ("true", "1", False),
    ("5", "5.0", False),
    (None, "0", False),
    (None, "N/A", False),
    ("a b", "a  b", False),
    ("x ", "X", True),
    (" null", "none\x1f", True),
]


def test_values_equivalent(spark):
    df = spark.createDataFrame(EQUIVALENCE_CASES, "a string, b string, expected boolean")
    rows = df.select("expected", values_equivalent(F.col("a"), F.col("b")).alias("got"), values_equivalent(F.col("b"), F.col("a")).alias("sym")).collect()
    for r in rows:
        assert r.got == r.expected
        assert r.sym == r.expected


def test_strict_json(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": NaN}', '{"a": 1, "a": 2}', "[1,2]", '{"a": 5', "{}]", '{"a":1}}', "  {}  ", "", "null"]
    expected = [True, False, False, False, True, False, False, False, True, False, True]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_json(F.col("t")).isNotNull()).collect()]
    assert got == expected


def test_written_values_keep_their_spelling(spark):
    # Values as made-up writers might spell them, each compared with its own text.
    spellings = ["12.50", "[1,2]", '{"b":1,"a":2}', "1E3", '["\\u00e9"]', "1.0", "12345678901234567890123456789012345678901", "-0", "true", '{ "k" : [ 1 , "x, y" ] }']
    docs = [(f' {{"first": "}}", "nested": {{"value" : {text} }}, "value": {text}}}\n', text) for text in spellings]
    df = spark.createDataFrame(docs, "doc string, text string")
    for row in df.select("text", written_fields(F.col("doc"), ["value", "nested.value", "absent", "first", "first.value"]).alias("found")).collect():
        assert row.found == [row.text, row.text, None, "}", None]


def test_written_values_of_texts_and_nulls():
    doc = '{"s": "h\\u00e9", "n": null, "half": "\\ud800", "a.b": 1, "a": {"b": 2}}'
    assert written_values(doc, ["s", "n", "half", "a.b", "a"]) == ["hé", None, "?", "2", '{"b": 2}']


@pytest.mark.parametrize("text", [None, "", "[1]", '{"a": 1} x', '{"a": NaN}', '{"a": 1, "a": 2}', '{"b": {"a": 1, "a": 2}}', '{"a": 5', '{"a": 1,}', '{"a" 1}', "{,}", '{"a": 01}', '{"a": "\t"}', '{"a":' + "[" * 200_000])
def test_written_values_refuse_what_is_not_one_object(text):
    # Deliberately broken documents, made up for this test.
    assert written_values(text, ["a", "b.a"]) is None


def test_double_text(spark):
    texts = {1e7: "10000000.0", 12345678.9: "12345678.9", 5.0: "5.0", 0.25: "0.25", 1e-13: "0.0000000000001", -1.25e30: "-125" + "0" * 28 + ".0", 0.000123456789012345: "0.000123456789012345"}
    numbers = [*texts, *[sign * 1.2345678901234 * 10.0**k for k in range(-300, 301, 7) for sign in (1, -1)], 0.0, float("inf"), float("nan")]
    found = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", double_text(F.col("x")).alias("t")).collect()
    assert all("E" not in r.t and (float(r.t.replace("Infinity", "inf")) == r.x or r.x != r.x) for r in found)
    assert [r.t for r in found[: len(texts)]] == list(texts.values())


def test_member_names_may_hold_dots(spark):
    parsed = strict_json(F.lit('{"a.b": 1, "a": {"c": 2}}'))
    row = spark.range(1).select(member(parsed, "a.b").isNotNull().alias("x"), member(parsed, "a.c").isNotNull().alias("y"), schema_predicate(parsed, {"required": ["a.b"]}).alias("z")).first()
    assert tuple(row) == (True, False, True)


@pytest.mark.parametrize("dotted,path", [("merchant.id", "$['merchant']['id']"), ("it's", "$['it\\'s']")])
def test_json_path(dotted, path):
    assert json_path(dotted) == path

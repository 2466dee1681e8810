"""The replica built anew from its documents, and the totals held against it."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.operators import rebuild
from dqkit.plans import reconcile_jobs as J
from dqkit.sources.sinks import location, read_runs
from tests import brute

TYPES = {f.name: f.dataType.simpleString() for f in J.VOUCHER_COLUMNS}


def read(value, kind):
    """A decoded JSON value as ``kind``; None when it does not read so."""
    if kind == "string" or value is None:
        return value if value is None or isinstance(value, str) else json.dumps(value)
    text = value.strip() if isinstance(value, str) else json.dumps(value)
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind == "timestamp_ntz":
        return brute.parse_time(text) if "T" in text else None
    number = brute.strict_loads(text)
    return None if isinstance(number, (bool, str, list, dict, type(None))) else float(number) if kind == "double" else number if isinstance(number, int) else None


def rebuilt(tables):
    """The rebuilt rows of a folder's tables by key, in plain Python, with the unreadable columns last."""
    paths = {t: s for s, t in brute.mapping(tables, "vouchers")} | {"issued_at": "issuedAt", "expires_at": "expiresAt"}
    latest = {}
    for key, text, at in brute.table(tables, "source_docs", "doc_key, doc, exported_at", "collection = 'vouchers'"):
        doc = brute.strict_loads(text)
        if isinstance(doc, dict) and (key not in latest or (at, text) > latest[key][:2]):
            latest[key] = at, text, doc
    rows = {}
    for key, (_, _, doc) in latest.items():
        values = {c: brute.get_path(doc, paths[c])[0] if c in paths else None for c in TYPES}
        typed = {c: read(v, TYPES[c]) for c, v in values.items()}
        rows[key] = *typed.values(), sorted(c for c in TYPES if values[c] is not None and typed[c] is None)
    return rows


def test_rebuilt_replica_of_the_given_tables(spark, tables):
    found = J.rebuild_voucher_replica(spark, tables)
    expected = rebuilt(tables)
    got = found.collect()
    assert len(got) == len(expected)
    assert {r.object_id: (*[r[c] for c in TYPES], r.unreadable_columns) for r in got} == expected
    assert {r.loaded_at for r in got} == {J.CHECKED_AT}
    lost = read_runs(spark, location(spark, "unreadable_values", tables), "doc_key string, column_name string, value string").collect()
    assert sorted((r.doc_key, r.column_name) for r in lost) == sorted((key, c) for key, row in expected.items() for c in row[-1])
    assert all(r.value is not None for r in lost)
    bad = read_runs(spark, location(spark, "rebuild_quarantine", tables), "doc_key string").count()
    lines = brute.table(tables, "source_docs", "doc", "collection = 'vouchers'")
    assert bad == sum(not isinstance(brute.strict_loads(text), dict) for (text,) in lines)


def test_totals_of_the_given_tables(spark, tables):
    groups = defaultdict(lambda: [0, 0, 0.0, 0.0])
    names = list(TYPES)
    sides = rebuilt(tables).values(), brute.table(tables, "voucher_replica", ", ".join(names))
    for side, rows in enumerate(sides):
        for row in rows:
            row = dict(zip(names, row))
            currency = None if row["currency"] is None or brute.norm(row["currency"]) in brute.NULL_LIKE else brute.norm(row["currency"])
            group = groups[row["merchant_id"], currency, row["issued_at"] and row["issued_at"].date().replace(day=1)]
            group[side] += 1
            group[2 + side] += 0.0 if row["amount"] is None or math.isnan(row["amount"]) else row["amount"]
    got = J.reconcile_totals(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        n, m, a, b = groups[r.merchant_id, r.currency, r.issue_month]
        assert (r.source_vouchers, r.target_vouchers) == (n, m)
        assert r.source_amount == pytest.approx(a) and r.target_amount == pytest.approx(b)
        assert r.balanced == (n == m and abs(a - b) < 0.005)
    assert {r.balanced for r in got} == {True, False}


@pytest.mark.parametrize(
    "kind,texts",
    [
        (T.DoubleType(), {"12.50": 12.5, " -3e2\n": -300.0, "NaN": None, "1.": None, "+1": None, "01": None, "1e999": None, "": None, "12d": None, "true": None}),
        (T.LongType(), {"42": 42, " 7 ": 7, "-0": 0, "4.5": None, "9223372036854775808": None, "1_000": None}),
        (T.BooleanType(), {"TRUE": True, " false": False, "1": None, "yes": None}),
        (T.StringType(), {" kept ": " kept ", "": ""}),
        (
            T.TimestampNTZType(),
            {
                "2024-05-01T08:00:00": dt.datetime(2024, 5, 1, 8), "2024-05-01T08:00:00.123456789Z": dt.datetime(2024, 5, 1, 8, 0, 0, 123456),
                "2024-05-01T23:30:00-03:00": dt.datetime(2024, 5, 2, 2, 30), "2024-05-01T00:10:00.5+0530": dt.datetime(2024, 4, 30, 18, 40, 0, 500000),
                "2024-02-30T08:00:00Z": None, "2024-05-01": None, "2024-05-01 08:00:00": None, "2024-05-01T08:00:00+99:00": None, "2024-05-01T25:00:00": None,
            },
        ),
    ],
)
def test_reading_values(spark, kind, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", rebuild.read_as(F.col("t"), kind).alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts


def test_repeated_keys_and_missing_fields(spark):
    day = "2024-01-0{} 00:00:00".format
    # Documents made up for the test; one line is broken on purpose.
    docs = [
        ("a", '{"n": 1}', day(1)), ("a", '{"n": "x"}', day(2)), ("a", '{"n": ', day(3)), ("b", '{"n": 2}', day(1)), ("b", '{"n": 3}', day(1)),
        ("c", '{"n": null}', day(1)), ("d", "{}", day(1)), ("e", "[]", day(1)),
    ]
    frame = spark.createDataFrame(docs, "doc_key string, doc string, exported_at string")
    schema, fields = T.StructType.fromDDL("n bigint, other string"), {"n": "n"}
    build = lambda rows: {r.object_id: (r.n, r.other, r.unreadable_columns, r.unreadable_values) for r in rebuild.rebuilt(rebuild.parsed_lines(rows, fields), fields, schema).collect()}
    assert build(frame) == {"a": (None, None, ["n"], ["x"]), "b": (3, None, [], []), "c": (None, None, [], []), "d": (None, None, [], [])}
    assert build(frame.limit(0)) == {}

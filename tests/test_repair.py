"""The plan that brings a replica back in line with its documents."""

import json

from pyspark.sql import functions as F

from dqkit.operators import reconcile as R
from dqkit.operators import repair
from dqkit.plans import reconcile_jobs as J
from tests import brute

DOCS, MAPPINGS = "doc_key string, doc string, exported_at timestamp_ntz", R.MAPPING_SCHEMA


def plan(docs, replica, pairs):
    """The plan of ``(key, doc, exported_at)`` lines and ``(key, values...)`` rows, in plain Python."""
    latest, keys, rows, out = {}, set(), {}, {}
    for key, text, at in docs:
        keys.add(key)
        doc = brute.strict_loads(text)
        if isinstance(doc, dict) and (key not in latest or (at, text.encode()) > latest[key][0]):
            latest[key] = (at, text.encode()), doc
    for key, *values in replica:
        rows.setdefault(key, []).append(values)
    for key in keys | set(rows):
        mine, columns = rows.get(key, []), set()
        if key in latest:
            for i, (source, target) in enumerate(pairs):
                want = brute.render_json(*brute.get_path(latest[key][1], source))
                columns |= {target} if not mine or any(not brute.equivalent(want, brute.render_replica(r[i])) for r in mine) else set()
            action = "insert" if not mine else "merge" if len(mine) > 1 else "update" if columns else None
        else:
            action = None if key in keys else "delete"
        if action:
            out[key] = action, sorted(columns), len(mine)
    return out


def found(df):
    rows = df.collect()
    assert len({r.object_id for r in rows}) == len(rows)
    return {r.object_id: (r.action, r.columns, r.replica_rows) for r in rows}


def test_plan_of_the_given_tables(spark, tables):
    pairs = brute.mapping(tables, "vouchers")
    docs = brute.table(tables, "source_docs", "doc_key, doc, exported_at", "collection = 'vouchers'")
    replica = brute.table(tables, "voucher_replica", "object_id, " + ", ".join(t for _, t in pairs))
    got = found(J.replica_repair_plan(spark, tables))
    assert got == plan(docs, replica, pairs)
    assert {action for action, _, _ in got.values()} == {"insert", "update", "merge", "delete"}


def cases(spark, many=0):
    """Documents and replica rows made up for the test: repeated, missing, unreadable and null keys."""
    day = "2024-01-0{} 00:00:00".format
    doc = lambda **values: json.dumps(values)
    docs = [
        ("new", doc(a="x"), day(1)), ("same", doc(a="X ", b=1), day(1)), ("old", doc(a="old"), day(1)), ("old", doc(a="new", b=2), day(2)),
        ("tie", doc(a="p"), day(1)), ("tie", doc(a="q"), day(1)), ("tie", "{broken", day(3)), ("broken", '{"a": ', day(1)), ("gone-bad", "[1]", day(1)),
        ("twice", doc(a="k"), day(1)), ("hot", doc(a="h", b=3), day(1)),
    ]
    rows = [("same", "x", "1"), ("old", "old", "2"), ("tie", "p", None), ("broken", "z", None), ("twice", "k", None), ("twice", "k", ""), ("extra", "e", None), (None, "n", None), (None, "m", None)]
    rows += [("hot", "h", str(3 + (k == 7)))  for k in range(many)]
    mapped = [("c", "a", "a"), ("c", "b", "b")]
    make = lambda values, schema: spark.createDataFrame(values, schema)
    return make([(k, d, t) for k, d, t in docs], "doc_key string, doc string, exported_at string"), make(rows, "object_id string, a string, b string"), make(mapped, MAPPINGS)


def test_every_action(spark):
    docs, replica, mappings = cases(spark)
    assert found(repair.repair_plan(docs, replica, mappings, "c")) == {
        "new": ("insert", ["a", "b"], 0), "hot": ("insert", ["a", "b"], 0), "old": ("update", ["a"], 1), "tie": ("update", ["a"], 1),
        "twice": ("merge", [], 2), "extra": ("delete", [], 1), None: ("delete", [], 2),
    }


def test_key_with_very_many_rows(spark):
    docs, replica, mappings = cases(spark, many=3_000)
    assert found(repair.repair_plan(docs, replica, mappings, "c"))["hot"] == ("merge", ["b"], 3_000)


def test_applied_plan_leaves_no_difference(spark):
    docs, replica, mappings = cases(spark)
    steps = repair.repair_plan(docs, replica, mappings, "c").checkpoint()
    pairs = R.mapped_pairs(mappings, "c")
    latest = repair.latest_documents(docs, pairs).where("latest IS NOT NULL").select("object_id", *[F.col(f"latest._c{i}").alias(t) for i, (_, t) in enumerate(pairs)])
    untouched = replica.join(steps, replica["object_id"].eqNullSafe(steps["object_id"]), "left_anti")
    repaired = untouched.union(latest.join(steps.where("action != 'delete'"), "object_id", "left_semi"))
    assert repaired.count() == 7
    assert repair.repair_plan(docs, repaired, mappings, "c").collect() == []


def test_empty_sides(spark):
    docs, replica, mappings = cases(spark)
    assert {a for a, _, _ in found(repair.repair_plan(docs, replica.limit(0), mappings, "c")).values()} == {"insert"}
    assert {a for a, _, _ in found(repair.repair_plan(docs.limit(0), replica, mappings, "c")).values()} == {"delete"}

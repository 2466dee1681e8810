import json
from collections import Counter, defaultdict

import pytest

from dqkit.operators import profile as PR
from dqkit.plans import profile_jobs as J
from tests import brute
from tests.oracle import compare, duck

QUERIES = [n[: -len("_SQL")].lower() for n in dir(J) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, tables, name):
    ok, msg = compare(getattr(J, name)(spark, tables), duck(tables), getattr(J, f"{name.upper()}_SQL"))
    assert ok, msg


def test_column_profile_counts(spark, tables):
    rows = {r.column_name: r for r in J.column_profile(spark, tables).collect()}
    import math

    data = brute.table(tables, "voucher_replica")
    import duckdb

    cols = [d[0] for d in duckdb.connect().execute(f"DESCRIBE SELECT * FROM read_parquet('{tables}/voucher_replica.parquet')").fetchall()]
    for i, c in enumerate(cols):
        vals = [r[i] for r in data if r[i] is not None and not (isinstance(r[i], float) and math.isnan(r[i]))]
        assert rows[c].rows == len(data)
        assert rows[c].non_null == len(vals)
        assert rows[c].distinct_values == len(set(vals))
    assert rows["merchant_id"].min_text == str(min(r[5] for r in data if r[5] is not None))


def test_document_field_presence(spark, tables):
    docs = [brute.strict_loads(d) for (d,) in brute.table(tables, "source_docs", "doc", "collection = 'vouchers'")]
    docs = [d for d in docs if isinstance(d, dict)]
    counts = defaultdict(Counter)
    for d in docs:
        for k, v in d.items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                    else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
            counts[k][kind] += 1
            if kind == "string" and brute.norm(v) in brute.NULL_LIKE:
                counts[k]["null_like"] += 1
    rows = {r.field: r for r in J.document_field_presence(spark, tables).collect()}
    assert set(rows) == set(counts)
    for k, c in counts.items():
        r = rows[k]
        present = sum(v for kk, v in c.items() if kk != "null_like")
        assert (r.present, r.absent) == (present, len(docs) - present)
        assert (r.null_values, r.string_values, r.number_values, r.boolean_values, r.array_values, r.object_values) == tuple(
            c[x] for x in ["null", "string", "number", "boolean", "array", "object"])
        assert r.null_like_strings == c["null_like"]


def test_duplicate_keys(spark, tables):
    data = brute.table(tables, "voucher_replica")
    by = defaultdict(list)
    for r in data:
        if r[0] is not None:
            by[r[0]].append(r)
    cols = ["object_id", "code", "status", "amount", "currency", "merchant_id", "issued_at", "expires_at", "redeemed", "tags", "owner_email", "note", "loaded_at"]
    expected = {}
    for k, rows in by.items():
        if len(rows) < 2:
            continue
        versions = {tuple(json.dumps(v, default=str) for v in r[:12]) for r in rows}
        conflicting = sorted(c for i, c in enumerate(cols[1:12], start=1) if len({json.dumps(r[i], default=str) for r in rows}) > 1)
        expected[k] = (len(rows), len(versions), conflicting)
    got = {r.object_id: (r.copies, r.distinct_versions, list(r.conflicting_columns)) for r in J.replica_duplicate_keys(spark, tables).collect()}
    assert got == expected


def test_approximations_within_bounds(spark, tables):
    data = brute.table(tables, "voucher_replica", "merchant_id, owner_email, amount")
    owners = defaultdict(set)
    rows = Counter(r[0] for r in data)
    for m, e, _ in data:
        if e is not None:
            owners[m].add(e.strip().lower())
    for r in J.approx_distinct_owners(spark, tables).collect():
        exact = len(owners[r.merchant_id])
        assert abs(r.distinct_owners - exact) <= max(1, 0.05 * exact)
        assert r.rows == rows[r.merchant_id]
    import math

    vals = sorted(a for _, _, a in data if a is not None and not math.isnan(a))
    n = len(vals)
    for r in J.approx_amount_quantiles(spark, tables).collect():
        target = r.quantile * (n - 1)
        ranks = [i for i, v in enumerate(vals) if v == r.observed]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.001 * n + 1


def test_tree_depths_with_cycle(spark):
    nodes = spark.createDataFrame(
        [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), ("z", "x"), ("lonely", "missing")], "id string, parent string"
    )
    got = {r.id: (r.root_id, r.depth) for r in PR.tree_depths(nodes).collect()}
    assert got == {"r": ("r", 1), "a": ("r", 2), "b": ("r", 3), "c": ("r", 4), "x": (None, None), "y": (None, None), "z": (None, None), "lonely": ("lonely", 1)}


def test_register_mappings(spark, tables):
    rows = brute.table(tables, "column_mappings")
    sources = defaultdict(set)
    for c, s, t in rows:
        if s is not None:
            sources[(c, t)].add(s)
    expected = {r for r in rows if None not in r and len(sources[(r[0], r[2])]) <= 1}
    got = J.register_mappings(spark, tables).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected

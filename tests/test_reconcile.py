import datetime as dt

from pyspark.sql import functions as F

from dqkit.operators import reconcile as R
from dqkit.plans import reconcile as P
from dqkit.plans import reconcile_jobs as J
from tests import brute

MAP_SCHEMA = "collection_name string, source_column string, target_column string"


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_key string, collection string, doc string, exported_at timestamp_ntz")


def test_join_cases(spark):
    """Keys on one side only, case-different keys, repeated replica rows with equal and different values."""
    t0 = dt.datetime(2024, 1, 1)
    docs = _docs(spark, [
        ("A", "c", '{"_id": "A", "v": "x"}', t0),
        ("B", "c", '{"_id": "B", "v": "x"}', t0),
        ("only_source", "c", '{"_id": "only_source", "v": "x"}', t0),
        ("D", "c", '{"_id": "D", "v": "x"}', t0),
        ("bad", "c", '{"_id": "bad", "v": ', t0),
    ])
    replica = spark.createDataFrame(
        [("a", "y"), ("B", "wrong"), ("B", "wrong"), ("D", "one"), ("D", "two"), ("only_target", "x"), (None, "z"), ("bad", "q")],
        "object_id string, V string",
    )
    maps = spark.createDataFrame([("c", "v", "V"), ("c", "v", "V")], MAP_SCHEMA)
    got = sorted(tuple(r) for r in R.differences(docs, replica, maps, "c").collect())
    assert got == [("B", "x", "wrong", "V"), ("D", "x", "one", "V"), ("D", "x", "two", "V")]


def test_nested_paths_and_missing_fields(spark):
    t0 = dt.datetime(2024, 1, 1)
    docs = _docs(spark, [("k", "c", '{"_id": {"$oid": "k"}, "m": {"id": 7}, "tags": ["a", "b"]}', t0)])
    replica = spark.createDataFrame([("k", 7, '["a", "b"]', "None")], "object_id string, m_id bigint, tags string, gone string")
    maps = spark.createDataFrame([("c", "m.id", "m_id"), ("c", "tags", "tags"), ("c", "absent", "gone")], MAP_SCHEMA)
    assert R.differences(docs, replica, maps, "c").count() == 0


def test_mapping_errors(spark):
    docs = _docs(spark, [])
    replica = spark.createDataFrame([], "object_id string, V string")
    maps = spark.createDataFrame([("c", "v", "W")], MAP_SCHEMA)
    import pytest

    with pytest.raises(R.MappingError):
        R.differences(docs, replica, maps, "other")
    with pytest.raises(R.MappingError):
        R.differences(docs, replica, maps, "c")


def test_reconcile_matches_plain_python(spark, tables):
    for collection, docs_t, rep_t, fn in [
        ("vouchers", "source_docs", "voucher_replica", J.reconcile_vouchers),
        ("taxonomies", "taxonomy_docs", "taxonomy_replica", J.reconcile_taxonomies),
    ]:
        df = fn(spark, tables)
        assert df.columns == R.DIFF_COLUMNS
        got = {tuple(r[:4]) for r in df.collect()}
        assert df.count() == len(got)
        assert got == brute.reconcile(tables, collection, docs_t, rep_t)
        stamps = df.select("timestamp_checked", "source").distinct().collect()
        assert all(r.source == collection and r.timestamp_checked == J.CHECKED_AT for r in stamps)


def test_rerun_does_not_duplicate(spark, small):
    first = J.reconcile_vouchers(spark, small).count()
    assert J.reconcile_vouchers(spark, small).count() == first


def test_run_summary_written(spark, small):
    J.reconcile_taxonomies(spark, small)
    from dqkit.plans.reconcile import RUN_SCHEMA
    from dqkit.sources.sinks import location, read_runs

    runs = read_runs(spark, location(spark, "reconciliation_runs", small), RUN_SCHEMA).filter(F.col("source") == "taxonomies").collect()
    assert runs and runs[0].outcome in ("clean", "differences")


def test_all_collections(spark, tables):
    rows = {r.collection_name: r for r in J.reconcile_all_collections(spark, tables).collect()}
    names = {r[0] for r in brute.table(tables, "column_mappings", "DISTINCT collection_name") if r[0] is not None}
    assert set(rows) == names
    assert rows["vouchers"].differences == len(brute.reconcile(tables, "vouchers", "source_docs", "voucher_replica"))
    for name, r in rows.items():
        if name not in ("vouchers", "taxonomies"):
            assert r.outcome == "error" and r.differences is None


def test_extract_fields(spark, tables):
    df = J.extract_voucher_fields(spark, tables)
    assert df.columns[0] == "object_id"
    pairs = brute.mapping(tables, "vouchers")
    expected = []
    for (text,) in brute.table(tables, "source_docs", "doc", "collection = 'vouchers'"):
        doc = brute.strict_loads(text)
        if not isinstance(doc, dict):
            continue
        _id = doc.get("_id")
        oid = _id.get("$oid") if isinstance(_id, dict) else (str(_id) if _id is not None else None)
        firsts = {}
        for s, t in pairs:
            firsts.setdefault(t, s)
        expected.append((oid, *[brute.render_json(*brute.get_path(doc, firsts[c])) for c in df.columns[1:]]))
    assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)


def test_unmatched_and_coverage(spark, tables):
    src = [r[0] for r in brute.table(tables, "source_docs", "doc_key", "collection = 'vouchers'")]
    tgt = [r[0] for r in brute.table(tables, "voucher_replica", "object_id")]
    from collections import Counter

    cs, ct = Counter(src), Counter(tgt)
    expected = {(k, "source_only", n) for k, n in cs.items() if k is not None and k not in ct}
    expected |= {(k, "target_only", n) for k, n in ct.items() if k is not None and k not in cs}
    if ct.get(None):
        expected.add((None, "target_only", ct[None]))
    assert {tuple(r) for r in J.unmatched_keys(spark, tables).collect()} == expected

    cov = J.reconcile_coverage(spark, tables).collect()[0]
    parsed = [k for k, d in brute.table(tables, "source_docs", "doc_key, doc", "collection = 'vouchers'") if isinstance(brute.strict_loads(d), dict)]
    diffs = brute.reconcile(tables, "vouchers", "source_docs", "voucher_replica")
    assert cov.source_rows == len(parsed)
    assert cov.target_rows == len(tgt)
    assert cov.matched_keys == len({k for k in parsed if k is not None} & {k for k in tgt if k is not None})
    assert cov.null_target_keys == ct.get(None, 0)
    assert cov.difference_rows == len(diffs)
    assert cov.differing_objects == len({d[0] for d in diffs})


def test_equivalence_classes_add_up(spark, small):
    rows = J.cell_equivalence_classes(spark, small).collect()
    pairs = brute.mapping(small, "vouchers")
    parsed = [k for k, d in brute.table(small, "source_docs", "doc_key, doc", "collection = 'vouchers'") if isinstance(brute.strict_loads(d), dict)]
    from collections import Counter

    ct = Counter(r[0] for r in brute.table(small, "voucher_replica", "object_id") if r[0] is not None)
    joined = sum(ct.get(k, 0) for k in parsed)
    per_target = Counter(t for _, t in pairs)
    for r in rows:
        assert r.identical + r.normalised + r.different == joined * per_target[r.column_name]
    diffs = brute.reconcile(small, "vouchers", "source_docs", "voucher_replica")
    assert all(r.different >= len({d for d in diffs if d[3] == r.column_name}) for r in rows)


def test_catalogue_outcomes(spark):
    t0 = dt.datetime(2024, 1, 1)
    docs = _docs(spark, [("k", "c", '{"_id": "k", "v": "x"}', t0)])
    replica = spark.createDataFrame([("k", "x")], "object_id string, V string")
    maps = spark.createDataFrame([("c", "v", "V"), ("d", "v", "missing"), ("e", "v", "V")], MAP_SCHEMA)
    import tempfile

    base = tempfile.mkdtemp(prefix="dqkit-catalogue-")
    out = P.reconcile_catalogue(spark, maps, {"c": (docs, replica), "d": (docs, replica)}, t0, base + "/log", base + "/runs")
    assert [(o.collection, o.outcome, o.differences) for o in out] == [("c", "clean", 0), ("d", "error", None), ("e", "error", None)]


def test_key_near_misses(spark, tables):
    from collections import Counter

    src = Counter(r[0] for r in brute.table(tables, "source_docs", "doc_key", "collection = 'vouchers'") if r[0] is not None)
    tgt = Counter(r[0] for r in brute.table(tables, "voucher_replica", "object_id") if r[0] is not None)
    only_s = [k for k in src if k not in tgt]
    only_t = [k for k in tgt if k not in src]
    by_norm = {}
    for k in only_s:
        by_norm.setdefault(brute.norm(k), []).append(k)
    expected = set()
    for t in only_t:
        for s in by_norm.get(brute.norm(t), []):
            issue = "padding" if t.strip() == s.strip() else "case" if t.lower() == s.lower() else "case_and_padding"
            expected.add((t, s, issue))
    got = {tuple(r) for r in J.key_near_misses(spark, tables).collect()}
    assert got == expected


def test_document_lines_and_union(spark, tmp_path):
    from dqkit.sources.documents import read_document_lines

    # Made-up export lines: two documents and one truncated line.
    path = tmp_path / "vouchers.jsonl"
    path.write_text('{"_id": {"$oid": "a1"}, "v": "x"}\n{"_id": 7, "v": "y"}\n{"_id": "bad", "v": \n')
    docs = read_document_lines(spark, str(path), "c")
    assert sorted((r.doc_key or "") for r in docs.collect()) == ["", "7", "a1"]
    replica = spark.createDataFrame([("a1", "z"), ("7", "y")], "object_id string, V string")
    maps = spark.createDataFrame([("c", "v", "V")], MAP_SCHEMA)
    diffs = R.differences(docs, replica, maps, "c")
    assert [tuple(r) for r in diffs.collect()] == [("a1", "x", "z", "V")]
    stamped = R.stamp_run(diffs, "c", dt.datetime(2024, 1, 1))
    assert R.union_differences(spark).columns == R.DIFF_COLUMNS
    assert R.union_differences(spark, stamped, stamped).count() == 2


def test_equivalence_classes_by_hand(spark, small):
    from collections import Counter

    pairs = brute.mapping(small, "vouchers")
    cols = ", ".join(t for _, t in pairs)
    by_key = {}
    for r in brute.table(small, "voucher_replica", f"object_id, {cols}"):
        by_key.setdefault(r[0], []).append(r)
    counts = {t: Counter() for _, t in pairs}
    for key, text in brute.table(small, "source_docs", "doc_key, doc", "collection = 'vouchers'"):
        doc = brute.strict_loads(text)
        if not isinstance(doc, dict) or key is None:
            continue
        for rep in by_key.get(key, []):
            for i, (s, t) in enumerate(pairs):
                vs, vt = brute.render_json(*brute.get_path(doc, s)), brute.render_replica(rep[1 + i])
                counts[t]["identical" if vs == vt else "normalised" if brute.equivalent(vs, vt) else "different"] += 1
    got = {r.column_name: (r.identical, r.normalised, r.different) for r in J.cell_equivalence_classes(spark, small).collect()}
    assert got == {t: (c["identical"], c["normalised"], c["different"]) for t, c in counts.items()}


def test_keys_with_many_rows_give_the_same_differences(spark, tables, monkeypatch):
    docs, replica = J.documents(spark, tables, "vouchers"), J.replica(spark, tables, "vouchers")
    found = []
    for many in (0, 1_000):  # with 0, every repeated key is compared as cells
        monkeypatch.setattr(R, "MANY_ROWS", many)
        found.append(sorted(map(tuple, R.differences(docs, replica, J.mappings(spark, tables), "vouchers").collect())))
    assert found[0] and found[0] == found[1]

"""Paths that changed between two versions of a tree."""

from dqkit.operators.tree_paths import path_changes
from dqkit.plans import reconcile_jobs as J
from tests import brute


def changes(source, target):
    """Walk up every node on both sides; ``source`` and ``target`` map ids to parents."""

    def path(tree, node):
        out = [node]
        while tree.get(out[-1]) in tree:
            out.append(tree[out[-1]])
            if len(out) > len(tree):
                return None
        return out[::-1]

    found = {}
    parent = lambda tree, node: tree[node] if tree[node] in tree else None
    for node in source.keys() & target.keys():
        a, b = path(source, node), path(target, node)
        if a != b:
            moved = node
            while parent(source, moved) == parent(target, moved):
                moved = source[moved]
            found[node] = a, b, moved
    return found


def compared(spark, source, target):
    make = lambda tree: spark.createDataFrame(list(tree.items()), "id string, parent string")
    rows = path_changes(make(source), make(target)).collect()
    return {r.object_id: (r.source_path, r.target_path, r.moved_node) for r in rows}


def test_given_taxonomies(spark, tables):
    last = lambda *values: [x for v in values for x in (v is None, v or 0 if not isinstance(v, str) else v.encode())]
    source, target = {}, {}
    for key, text, at in sorted(brute.table(tables, "taxonomy_docs", "doc_key, doc, exported_at", "collection = 'taxonomies'"), key=lambda r: (r[2], r[1].encode())):
        doc = brute.strict_loads(text)
        if isinstance(doc, dict):
            value, present = brute.get_path(doc, "parent")
            source.setdefault(key, value if present else None)
    rows = brute.table(tables, "taxonomy_replica", "object_id, parent_id, updated_at, name")
    for key, parent, *_ in sorted(rows, key=lambda r: str(last(r[2].isoformat(), r[3], r[1]))):
        target.setdefault(key, parent)
    got = {r.object_id: (r.source_path, r.target_path, r.moved_node) for r in J.taxonomy_path_changes(spark, tables).collect()}
    assert got == changes(source, target)
    assert got


def test_moves_loops_and_unknown_parents(spark):
    source = {"r": None, "a": "r", "b": "a", "c": "b", "d": "r", "x": "y", "y": "x", "z": "x", "p": "p", "q": "nowhere", "only": "r", "k": "c"}
    target = {"r": "None", "a": "d", "b": "a", "c": "b", "d": "r", "x": "y", "y": "r", "z": "x", "p": "p", "q": None, "other": "r", "k": "other"}
    got = compared(spark, source, target)
    assert got == changes(source, target)
    assert got["z"] == (None, ["r", "y", "x", "z"], "y") and got["c"][2] == "a" and "p" not in got and "q" not in got


def test_long_chain(spark):
    chain = {f"n{k}": f"n{k - 1}" for k in range(5_000)}
    got = compared(spark, chain, chain | {"n4900": "n3"})
    assert len(got) == 100 and all(r[2] == "n4900" for r in got.values())
    assert got["n4999"][0] == [f"n{k}" for k in range(5_000)] and len(got["n4999"][1]) == 104


def test_empty_side(spark):
    make = lambda rows: spark.createDataFrame(rows, "id string, parent string")
    assert path_changes(make([]), make([("a", None)])).collect() == []

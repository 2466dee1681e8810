"""Plain-Python statements of what the jobs compute, for comparison on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

NULL_LIKE = {"nan", "none", "null", ""}


def table(tables_dir: str, name: str, columns: str = "*", where: str = "") -> list[tuple]:
    con = duckdb.connect()
    sql = f"SELECT {columns} FROM read_parquet('{tables_dir}/{name}.parquet')" + (f" WHERE {where}" if where else "")
    return con.execute(sql).fetchall()


def norm(s: str) -> str:
    return s.lower().strip()


def equivalent(a: str, b: str) -> bool:
    a, b = norm(a), norm(b)
    return a == b or (a in NULL_LIKE and b in NULL_LIKE)


def _reject(_):
    raise ValueError("not strict JSON")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def strict_loads(text):
    try:
        return json.loads(text, parse_constant=_reject, object_pairs_hook=_no_repeats)
    except (ValueError, TypeError):
        return None


def strict_ok(text) -> bool:
    if text is None:
        return False
    try:
        json.loads(text, parse_constant=_reject, object_pairs_hook=_no_repeats)
        return True
    except (ValueError, TypeError):
        return False


def render_json(value, present: bool) -> str:
    if not present or value is None:
        return "None"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def render_replica(value) -> str:
    if value is None:
        return "None"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else repr(value)
    return str(value)


def get_path(doc: dict, dotted: str):
    cur = doc
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None, False
        cur = cur[part]
    return cur, True


def mapping(tables_dir: str, collection: str) -> list[tuple[str, str]]:
    rows = table(tables_dir, "column_mappings", "source_column, target_column",
                 f"collection_name = '{collection}' AND source_column IS NOT NULL AND target_column IS NOT NULL")
    return sorted(set(rows))


def reconcile(tables_dir: str, collection: str, docs_table: str, replica_table: str) -> set[tuple]:
    pairs = mapping(tables_dir, collection)
    docs = table(tables_dir, docs_table, "doc_key, doc", f"collection = '{collection}'")
    cols = ", ".join(t for _, t in pairs)
    by_key: dict = {}
    for r in table(tables_dir, replica_table, f"object_id, {cols}"):
        by_key.setdefault(r[0], []).append(r)
    out = set()
    for key, text in docs:
        doc = strict_loads(text)
        if not isinstance(doc, dict):
            continue
        for rep in by_key.get(key, []):
            for i, (s, t) in enumerate(pairs):
                v, present = get_path(doc, s)
                vs, vt = render_json(v, present), render_replica(rep[1 + i])
                if not equivalent(vs, vt):
                    out.add((key, vs, vt, t))
    return out


def parse_time(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def runs(tables_dir: str) -> list[tuple]:
    out = []
    for status, rid, rv in set(table(tables_dir, "validation_raw", "run_status, run_id, run_validation")):
        r = json.loads(rid)
        out.append((status, rid, rv, r.get("run_name"), parse_time(r.get("run_time")), json.loads(rv)))
    return out


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), sort_keys=True, allow_nan=True)


def flatten(run) -> list[tuple]:
    _, _, _, name, _, doc = run
    out = []
    for item in doc if isinstance(doc, list) else []:
        if not isinstance(item, dict) or not isinstance(item.get("results"), list):
            continue
        runtime = parse_time(((item.get("meta") or {}).get("run_id") or {}).get("run_time"))
        for r in item["results"]:
            ec = r.get("expectation_config") if isinstance(r, dict) else None
            etype = ec.get("expectation_type") if isinstance(ec, dict) else None
            kw = ec.get("kwargs") if isinstance(ec, dict) else None
            config = compact({k: v for k, v in kw.items() if k != "batch_id"}) if isinstance(kw, dict) else "{}"
            res = r.get("result") if isinstance(r, dict) else None
            has = isinstance(res, dict) and res.get("observed_value") is not None
            observed = compact(res["observed_value"]) if has else "null"
            success = r.get("success") if isinstance(r, dict) else None
            out.append((name, etype, runtime, config, observed, bool(success) if success is not None else False))
    return out


def canonical(rows, config_at: int, observed_at: int):
    out = []
    for r in rows:
        r = list(r)
        r[config_at] = json.dumps(json.loads(r[config_at]), sort_keys=True)
        if r[observed_at] not in ("null", "NaN"):
            r[observed_at] = json.dumps(json.loads(r[observed_at]), sort_keys=True)
        out.append(tuple(r))
    return out

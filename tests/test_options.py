"""Rules with keyword options, against a plain-Python evaluation of the stored ones."""

import json
import math
import re

from dqkit.plans import validate_jobs as J
from tests import brute


def day(v):
    return v.strftime("%Y-%m-%d") if hasattr(v, "strftime") else None if isinstance(v, float) and math.isnan(v) else v


def breaks(pairs, increasing, strictly):
    """Values below (or above) the one before them, in the order of ``(order, value)`` pairs."""
    pairs = sorted((p for p in pairs if None not in p), key=lambda p: p[1], reverse=not increasing)
    values = [v for _, v in sorted(pairs, key=lambda p: p[0])]
    wrong = lambda a, b: (b < a if increasing else b > a) or (strictly and a == b)
    return len(values), sum(wrong(a, b) for a, b in zip(values, values[1:]))


def test_stored_rules(spark, tables):
    rows = J.validate_with_options(spark, tables).collect()
    stored = {r for r in brute.table(tables, "dq_option_rules") if r[0] in J.TABLES}
    assert {tuple(r)[:4] for r in rows} == stored and len(rows) == len(stored)
    checked = 0
    for r in rows:
        options = json.loads(r.parameters).get("kwargs", {}) if brute.strict_ok(r.parameters) else None
        wrong = not isinstance(options, dict) or set(options) - {"mostly", "order_by", "strictly"} or isinstance(options.get("mostly"), str) or options.get("mostly", 1) > 1
        if wrong or "mean" in r.expectation and options or options.get("order_by") == "legacy_code" or re.search("creasing", r.expectation) and "order_by" not in options:
            assert r.error and not r.success and r.considered_count is None and r.unexpected_count is None
            continue
        assert r.error is None
        if "creasing" in r.expectation:
            pairs = [tuple(map(day, p)) for p in brute.table(tables, J.TABLES[r.table_name], f"{options['order_by']}, {r.column_name}")]
            assert (r.considered_count, r.unexpected_count) == breaks(pairs, "increasing" in r.expectation, options.get("strictly", False))
            checked += 1
        if r.unexpected_count is not None:
            assert r.success == (r.considered_count - r.unexpected_count >= options.get("mostly", 1) * r.considered_count)
    assert checked >= 5

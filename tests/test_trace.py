"""Failing replica values traced to the source or to replication."""

import json
from collections import Counter

from dqkit.plans import trace
from dqkit.plans import validate as V
from dqkit.plans import validate_jobs as J
from dqkit.plans.reconcile_jobs import voucher_rows
from dqkit.streaming import jobs as streams


def test_counts_add_up_to_those_of_validation(spark, tables):
    got = {(r.expectation, r.column_name, r.parameters): r for r in J.trace_rule_failures(spark, tables).collect()}
    counted = {(r.expectation, r.column_name, r.parameters): r.unexpected_count for r in streams.stream_validation_replica(spark, tables).collect() if r.unexpected_count is not None}
    assert {rule: r.failing_rows for rule, r in got.items()} == counted
    assert all(r.source_faults + r.replication_faults + r.no_document == r.failing_rows for r in got.values())
    # Only keys whose document fails the rule as well can hold source faults.
    source = voucher_rows(spark, tables)
    rules = V.row_rules(J.rules(spark, tables), "VOUCHER_REPLICA", source)[0]
    in_source = {(o.expectation, o.column_name, o.parameters): o.result.unexpected_count for o in V.run_suite(V.normalize_temporal(source), rules)}
    assert all(in_source[rule] > 0 for rule, r in got.items() if r.source_faults)


def test_origins(spark):
    rule = lambda check, *args: {"expectation": check, "column_name": "a", "parameters": "{}", "parameters_ok": True, "arguments": json.dumps(["a", *args]), "options": None}
    rules = [rule("expect_column_values_to_not_be_null"), rule("expect_column_values_to_be_in_set", ["x"])]
    # Rows made up for the test, with a repeated key and a null one.
    replica = spark.createDataFrame([("k", None), ("k", "bad"), ("k", "bad"), ("both", "bad"), ("none", "bad"), (None, None), ("fine", "x"), ("null", "bad")], "object_id string, a string")
    source = spark.createDataFrame([("k", "x"), ("both", "worse"), ("fine", None), ("null", None)], "object_id string, a string")
    origins = trace.failure_origins(replica, source, rules)
    short = {"expect_column_values_to_not_be_null": "present", "expect_column_values_to_be_in_set": "member"}
    got = Counter({(r.object_id, short[r.expectation], r.origin): r.failing_rows for r in origins.collect()})
    assert got == {
        ("k", "present", "replication"): 1, ("k", "member", "replication"): 2, ("both", "member", "source"): 1,
        ("none", "member", "no_document"): 1, (None, "present", "no_document"): 1, ("null", "member", "replication"): 1,
    }
    total = {short[r.expectation]: (r.failing_rows, r.source_faults, r.replication_faults, r.no_document) for r in trace.failures_by_rule(origins, rules).collect()}
    assert total == {"present": (2, 0, 1, 1), "member": (5, 1, 3, 1)}
    nothing = trace.failures_by_rule(trace.failure_origins(replica.limit(0), source, rules), rules).collect()
    assert [(r.failing_rows, r.no_document) for r in nothing] == [(0, 0)] * 2

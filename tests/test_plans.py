"""The physical plans keep the work distributed, pruned and inside the JVM."""

import os


from dqkit.operators import reconcile as R
from dqkit.operators.checks import Suite
from dqkit.operators.catalogue import CATALOGUE
from dqkit.plans import log_jobs, reconcile_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()



def test_reconciliation_is_one_join_and_reads_documents_once(spark, small):
    docs = reconcile_jobs.documents(spark, small, "vouchers").dropDuplicates(["doc_key"]).checkpoint()
    replica = reconcile_jobs.replica(spark, small, "vouchers")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(R.differences(docs, replica, reconcile_jobs.mappings(spark, small), "vouchers"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert p.count("SortMergeJoin") == 1 and "BroadcastHashJoin" not in p and "ShuffledHashJoin" not in p, p
    assert p.count("Exchange hashpartitioning(object_id") == p.count("Exchange ") == 2, p
    assert p.count("ArrowEvalPython") == 1, p


def test_replica_scan_reads_only_mapped_columns(spark, small):
    replica = reconcile_jobs.replica(spark, small, "vouchers")
    pairs = [("code", "code"), ("status", "status")]
    p = plan(R.to_cells(R.replica_rows(replica, pairs), pairs, "n"))
    read = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("note" not in line and "loaded_at" not in line for line in read), read


def test_window_filters_reach_the_scan(spark, small):
    p = plan(log_jobs.difference_runs(spark, small))
    assert "PushedFilters" in p and "EqualTo(source,vouchers)" in p, p


def test_row_checks_share_one_scan(spark, small):
    df = spark.read.parquet(os.path.join(small, "voucher_replica.parquet"))
    suite = Suite(df)
    for name, col, args in [
        ("expect_column_values_to_not_be_null", "object_id", []),
        ("expect_column_values_to_be_in_set", "status", [["active"]]),
        ("expect_column_values_to_be_between", "amount", [0, 10]),
        ("expect_column_value_lengths_to_equal", "code", [11]),
        ("expect_column_values_to_match_regex", "owner_email", ["@"]),
        ("expect_column_mean_to_be_between", "amount", [0, 1000]),
    ]:
        CATALOGUE[name].build(suite, col, args, {})
    shared = df.agg(*[e.alias(f"m{i}") for i, e in enumerate(suite._aggs)])
    p = plan(shared)
    assert p.count("FileScan") == 1 and "EvalPython" not in p


def test_log_and_profile_queries_stay_in_the_jvm(spark, small):
    from dqkit.plans import profile_jobs, results_jobs

    for fn in [
        log_jobs.latest_difference_count, log_jobs.backfill_daily_alerts, log_jobs.recurring_differences,
        log_jobs.run_to_run_changes, log_jobs.daily_difference_trend, log_jobs.difference_breakdown,
        log_jobs.mismatch_by_merchant, log_jobs.difference_kinds, results_jobs.run_statistics,
        results_jobs.current_rule_status, profile_jobs.column_profile, profile_jobs.replica_duplicate_keys,
        profile_jobs.document_field_presence, profile_jobs.replica_freshness,
    ]:
        p = plan(fn(spark, small))
        assert "EvalPython" not in p and "PythonUDF" not in p, fn.__name__


def test_scans_read_only_needed_columns(spark, small):
    p = plan(log_jobs.latest_check_time(spark, small))
    schemas = [line for line in p.splitlines() if "ReadSchema" in line]
    assert schemas and all("value_source" not in line and "object_id" not in line for line in schemas), schemas


def test_only_the_chosen_run_is_parsed(spark, small):
    from dqkit.plans import results_jobs

    p = plan(results_jobs.list_expectation_types(spark, small))
    chosen = p.index("TakeOrderedAndProject")
    assert "run_validation" in p[chosen:] and "parseJson(concat({\"k\":, run_validation" not in p[chosen:], p
    assert "parseJson(concat({\"k\":, run_validation" in p[:chosen], p

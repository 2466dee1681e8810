"""Stream jobs over a table split into several files, one file per micro-batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dqkit.plans import log_jobs, reconcile_jobs, results_jobs
from dqkit.streaming import jobs as S
from tests.oracle import rows_of, same_rows


def split_tables(spark, src: str, parts: int, names: list[str], hold_back: str | None = None) -> str:
    """Copy tables into a scratch folder, each as several files; optionally keep the last file of one table back."""
    out = tempfile.mkdtemp(prefix="dqkit-stream-")
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
        for p in range(parts):
            if hold_back == name and p == parts - 1:
                continue
            df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet", f"part{p}"))
    return out


def _flatten_folder(folder: str) -> None:
    """Move each written part file up one level so the table folder holds plain files."""
    for d in sorted(os.listdir(folder)):
        sub = os.path.join(folder, d)
        if os.path.isdir(sub):
            for f in os.listdir(sub):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(sub, f), os.path.join(folder, f"{d}-{f}"))


@pytest.fixture(scope="module")
def streamed(spark, small):
    names = ["diff_log", "validation_raw", "voucher_replica", "source_docs", "dq_rules", "column_mappings"]
    folder = split_tables(spark, small, 4, names, hold_back="diff_log")
    for n in names:
        _flatten_folder(os.path.join(folder, f"{n}.parquet"))
    return folder


def _add_late_file(spark, small, folder):
    df = spark.read.parquet(os.path.join(small, "diff_log.parquet"))
    df = df.withColumn("_part", (F.monotonically_increasing_id() % 4).cast("int")).filter("_part = 3").drop("_part")
    tmp = tempfile.mkdtemp(prefix="dqkit-late-")
    df.coalesce(1).write.parquet(tmp + "/x")
    f = [x for x in os.listdir(tmp + "/x") if x.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, "x", f), os.path.join(folder, "diff_log.parquet", "late.parquet"))


def test_alerts_and_run_sizes_survive_restart_and_late_files(spark, small, streamed):
    S.stream_alerts(spark, streamed, max_files=1)
    S.stream_run_sizes(spark, streamed, max_files=1)
    _add_late_file(spark, small, streamed)
    alerts = S.stream_alerts(spark, streamed, max_files=1)
    again = S.stream_alerts(spark, streamed, max_files=1)
    expected = log_jobs.latest_difference_count(spark, small)
    ok, msg = same_rows(rows_of(alerts, ["source", "difference_count"]), rows_of(expected, ["source", "difference_count"]))
    assert ok, msg
    assert alerts.count() == again.count() == expected.count()
    sizes = S.stream_run_sizes(spark, streamed, max_files=1)
    from dqkit.operators import difflog as D

    log = spark.read.parquet(os.path.join(small, "diff_log.parquet"))
    exact = D.run_sizes(log, keep_null_source=True).withColumnRenamed("size", "difference_count")
    ok, msg = same_rows(rows_of(sizes, ["source", "timestamp_checked", "difference_count"]), rows_of(exact, ["source", "timestamp_checked", "difference_count"]))
    assert ok, msg
    objs = log.filter("object_id is not null").groupBy("source", "timestamp_checked").agg(F.countDistinct("object_id").alias("n"))
    got = {(r.source, r.timestamp_checked): r.distinct_objects for r in sizes.collect()}
    for r in objs.collect():
        assert got[(r.source, r.timestamp_checked)] == r.n


def test_flatten_runs_match_batch(spark, small, streamed):
    got = S.stream_flatten_runs(spark, streamed, max_files=1)
    again = S.stream_flatten_runs(spark, streamed, max_files=1)
    want = results_jobs.flatten_all_runs(spark, small)
    ok, msg = same_rows(rows_of(got), rows_of(want))
    assert ok, msg
    assert again.count() == got.count()


def test_validation_counts_match_whole_table(spark, small, streamed):
    got = {(r.expectation, r.column_name, r.parameters): (r.element_count, r.unexpected_count) for r in S.stream_validation_replica(spark, streamed, max_files=1).collect()}
    from dqkit.plans import validate_jobs

    whole = {(r.expectation, r.column_name, r.parameters): r.unexpected_count for r in validate_jobs.validate_voucher_replica(spark, small).collect()}
    rows = spark.read.parquet(os.path.join(small, "voucher_replica.parquet")).count()
    assert got
    for k, (n, u) in got.items():
        assert n == rows and u == whole[k]


def test_quarantine_and_incremental_reconcile(spark, small, streamed):
    bad = S.stream_document_quarantine(spark, streamed, max_files=1)
    from tests import brute

    docs = brute.table(small, "source_docs", "doc_key, doc")
    assert bad.count() == sum(1 for _, d in docs if not isinstance(brute.strict_loads(d), dict))
    inc = S.incremental_reconcile_vouchers(spark, streamed, max_files=1)
    full = reconcile_jobs.reconcile_vouchers(spark, small).select("object_id", "value_source", "value_target", "column_difference")
    ok, msg = same_rows(rows_of(inc), rows_of(full))
    assert ok, msg


def test_quarantine_keeps_no_lines_in_memory(spark, streamed, monkeypatch):
    plans, write = [], S.BatchSink.write

    def noted(sink, df, batch_id):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        return write(sink, df, batch_id)

    monkeypatch.setattr(S.BatchSink, "write", noted)
    docs = S.stream_table(spark, streamed, "source_docs", S.schema_of(spark, streamed, "source_docs"))
    S.quarantine_batches(docs, tempfile.mkdtemp(prefix="dqkit-quarantine-"))
    assert len(plans) == 2 and not any("InMemoryRelation" in plan for plan in plans)

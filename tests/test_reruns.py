"""Jobs that write, run again after their tables grew at the same path."""

import os

import pytest

from dqkit.operators import results as RS
from dqkit.plans import log_jobs, reconcile_jobs, results_jobs

JOBS = {
    "reconcile_vouchers": (reconcile_jobs.reconcile_vouchers, "source_docs"),
    "reprocess_latest_run": (results_jobs.reprocess_latest_run, "validation_raw"),
    "flatten_all_runs": (results_jobs.flatten_all_runs, "validation_raw"),
    "evaluate_alerts": (log_jobs.evaluate_alerts, "diff_log"),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_follows_the_tables(spark, small, tmp_path, name):
    job, growing = JOBS[name]
    grown, whole = str(tmp_path / "grown"), spark.read.parquet(f"{small}/{growing}.parquet")
    os.makedirs(grown)
    for table in ("voucher_replica", "column_mappings"):
        os.symlink(f"{small}/{table}.parquet", f"{grown}/{table}.parquet")
    part = whole.columns.index("doc_key") if "doc_key" in whole.columns else 0
    key = whole.columns[part]
    early = whole.where(f"pmod(xxhash64({key}), 2) = 0")
    early.write.parquet(f"{grown}/{growing}.parquet")
    first = job(spark, grown).count()
    whole.where(f"pmod(xxhash64({key}), 2) != 0 or {key} is null").write.mode("append").parquet(f"{grown}/{growing}.parquet")
    again = sorted(map(str, job(spark, grown).collect()))
    assert again == sorted(map(str, job(spark, small).collect()))
    assert name != "reconcile_vouchers" or len(again) > first


def test_non_finite_numbers_are_read_outside_strings_only(spark):
    text = r'[{"success": true, "results": [{"result": {"observed_value": NaN}, "note": "a, NaN, \" b"}], "more": [-Infinity, "NaN", Infinity]}]'
    row = spark.createDataFrame([(text,)], "t string").select(RS.json_text(RS.tolerant_json("t")).alias("t")).first()
    assert '"observed_value":NaN' in row.t and r'"a, NaN, \" b"' in row.t and '[-Infinity,"NaN",Infinity]' in row.t

"""Running totals and ranks of many groups at once."""

from pyspark.sql import functions as F

from dqkit.operators.aggregates import running_total, values_at_ranks
from dqkit.plans import log_jobs, profile_jobs
from tests.oracle import compare, duck


def test_running_total_over_split_groups(spark):
    rows = [(None if k % 5 == 0 else "hot", k, k % 4) for k in range(5_000)]
    want, before = [], {}
    for group, k, value in rows:
        want.append((k, before.get(group, 0)))
        before[group] = before.get(group, 0) + value
    got = running_total(spark.createDataFrame(rows, "g string, k long, v long"), ["g"], ["k"], "v")
    assert sorted(tuple(r) for r in got.select("k", "before").collect()) == want


def test_values_at_ranks(spark):
    rows = [("hot" if k % 3 else None, k % 2, float(k * 7919 % 1_000)) for k in range(6_000)] + [("one", 0, 5.0), ("none", 0, None)]
    ranks = {"low": F.lit(0), "middle": F.rint((F.col("n") - 1) / 2), "high": F.col("n") - 1}
    got = values_at_ranks(spark.createDataFrame(rows, "g string, h int, v double"), ["g", "h"], "v", ranks).collect()
    groups = {}
    for g, h, v in rows:
        if v is not None:
            groups.setdefault((g, h), []).append(v)
    want = {key: (len(v), min(v), sorted(v)[round((len(v) - 1) / 2)], max(v)) for key, v in groups.items()}
    assert {(r.g, r.h): tuple(r)[2:] for r in got} == want


def test_no_task_orders_a_whole_group(spark):
    df = spark.createDataFrame([("g", k) for k in range(20_000)], "g string, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = running_total(df.withColumn("one", F.lit(1)), ["g"], ["v"], "one")
        largest = placed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert largest < 15_000


def test_lag_percentiles_and_resolution_times(spark, tables):
    for job, sql in ((profile_jobs.replica_lag_percentiles, profile_jobs.REPLICA_LAG_PERCENTILES_SQL), (log_jobs.difference_resolution_time, log_jobs.DIFFERENCE_RESOLUTION_TIME_SQL)):
        ok, message = compare(job(spark, tables), duck(tables), sql)
        assert ok, message

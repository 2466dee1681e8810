"""Write helpers: repeatable runs, versioned replacement, exactly-once batches, spreading."""

import os

from pyspark.sql import functions as F

from dqkit.plans import log_jobs
from dqkit.sources import sinks
from dqkit.sources.tables import read_table, spread
from dqkit.streaming.sinks import BatchSink, latest_per_key


def test_a_repeated_run_replaces_its_rows(spark, tmp_path):
    path, schema, by = str(tmp_path / "log"), "v int, source string, run string", ["source", "run"]
    first, second = {"source": "a", "run": "r1"}, {"source": "a", "run": "r:2"}
    make = lambda run, *values: spark.createDataFrame([(v, "a", run) for v in values], schema)
    assert sinks.read_runs(spark, path, schema).count() == 0
    assert sinks.write_run(make("r1", 1, 2), path, first, by) == 2
    assert sinks.write_run(make("r:2", 3), path, second, by) == 1
    assert sinks.write_run(make("r1", 4), path, first, by) == 1
    assert sorted(r.v for r in sinks.read_runs(spark, path, schema).collect()) == [3, 4]
    assert [r.v for r in sinks.read_runs(spark, path, schema, first).collect()] == [4]
    assert sinks.write_run(make("r1"), path, first, by) == 0
    assert [r.v for r in sinks.read_runs(spark, path, schema).collect()] == [3]


def test_a_write_without_its_commit_is_not_read(spark, tmp_path):
    path, schema = str(tmp_path / "log"), "v int, run string"
    sinks.write_run(spark.createDataFrame([(1, "r")], schema), path, {"run": "r"}, ["run"])
    sinks.append(spark.createDataFrame([(2, "r", "half-written")], schema + ", attempt string"), path, ["run", "attempt"])
    assert [r.v for r in sinks.read_runs(spark, path, schema).collect()] == [1]


def test_replace_table_keeps_old_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = sinks.replace_table(spark.createDataFrame([(1,)], "x int"), path)
    second = sinks.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert sorted(r.x for r in sinks.read_current(spark, path).collect()) == [2, 3]


def test_batch_sink_skips_replayed_batches(spark, tmp_path):
    sink = BatchSink(str(tmp_path / "s"))
    df = spark.createDataFrame([("k", 1)], "key string, v int")
    assert sink.write(df, 0) is True
    assert sink.write(df, 0) is False
    assert sink.write(df.withColumn("v", F.lit(5)), 1) is True
    rows = sink.read(spark, "key string, v int")
    assert rows.count() == 2
    assert [tuple(r) for r in latest_per_key(rows, ["key"]).select("key", "v").collect()] == [("k", 5)]
    assert BatchSink(str(tmp_path / "empty")).read(spark, "key string, v int").count() == 0


def test_rows_are_spread_only_when_asked(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == 1
    spark.conf.set("spark.dqkit.partitions", "6")
    try:
        assert spread(one).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset("spark.dqkit.partitions")


def test_catalog_tables_are_read_and_appended_to(spark, small, tmp_path):
    spark.sql(f"CREATE DATABASE warehouse LOCATION '{tmp_path}'")
    try:
        log = read_table(spark, small, "diff_log")
        rows = log.count()
        assert [sinks.append(log, "catalog:warehouse.diff_log") for _ in range(2)] == [rows, rows]
        assert read_table(spark, "catalog:warehouse", "diff_log", ["source"]).count() == 2 * rows
        found, expected = (log_jobs.difference_runs(spark, base).collect() for base in ("catalog:warehouse", small))
        assert [r[0] for r in found] == [r[0] for r in expected]
    finally:
        spark.sql("DROP DATABASE warehouse CASCADE")


def test_locations_kept_apart_per_input(spark):
    a = sinks.location(spark, "difference_log", "/data/one")
    b = sinks.location(spark, "difference_log", "/data/two")
    assert a != b and a.endswith("/difference_log") and b.endswith("/difference_log")
    assert sinks.location(spark, "x", "s3://bucket/path") == sinks.location(spark, "x", "s3://bucket/path/")

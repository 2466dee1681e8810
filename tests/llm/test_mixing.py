import pytest
from pyspark.sql import functions as F

from dqkit.llm import jobs
from dqkit.llm.mixing import cycled_weights, mix

SCHEMA = "doc_id long, text string, source string"


def targets(sizes, repeats=3):
    """Shares by weight, handing on what is above a source's limit until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, found = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}, {}
    while True:
        rest = sum(sizes.values()) - sum(found.values())
        left = {s: rest * weight[s] / sum(weight[o] for o in order if o not in found) for s in order if s not in found}
        over = {s: float(repeats * sizes[s]) for s in left if left[s] > repeats * sizes[s]}
        if not over:
            return found | left
        found |= over


def check(rows, got):
    """Sizes and targets as stated, every source's words within one of its target, no document taken too often."""
    space = " \t\n\x0b\x0c\r"
    count = lambda text: len((text or "").translate({ord(c): " " for c in space}).split(" ")) - (text or "").translate({ord(c): " " for c in space}).split(" ").count("")
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    source_of, want = {i: s for i, _, s in rows}, targets(sizes)
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, count(text)) for i, text, _ in rows)
    for r in got:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(want[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), abs=len(sizes))
    assert all(abs(taken[s] - want[s]) <= len(sizes) for s in sizes)


def test_given_documents(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    got = jobs.source_mixture(spark, tables).collect()
    check(rows, got)
    assert sorted(got) == sorted(jobs.source_mixture(spark, tables).collect())


def test_small_hot_null_and_empty_sources(spark):
    rows = [(k, "word " * (k % 7), "hot") for k in range(300)] + [(400, "one two", "é"), (401, None, "é"), (402, "a b c", None), (403, "", "empty"), (404, "x " * 50_000, "long")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("x")).withColumn("range", F.lit(1))
    got = mix(df, cycled_weights(df)).groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
    check(rows, got.collect())


def test_sources_interleave(spark):
    df = spark.createDataFrame([(k, "w " * 10, "ab"[k % 2]) for k in range(2_000)], SCHEMA)
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    first = mix(df, weights).where("position < 2000 and taken > 0").groupBy("source").agg(F.sum("taken")).collect()
    assert dict(map(tuple, first)) == pytest.approx({"a": 1_500, "b": 500}, abs=20)


def test_no_documents_and_no_words(spark):
    df = spark.createDataFrame([(1, None, None), (2, " ", "a"), (2, " ", "a")], SCHEMA)
    assert [(r["doc_id"], r["target"], r["taken"]) for r in mix(df, cycled_weights(df)).orderBy("doc_id").collect()] == [(1, 0.0, 0), (2, 0.0, 0), (2, 0.0, 0)]
    assert mix(df.limit(0), cycled_weights(df.limit(0))).collect() == []

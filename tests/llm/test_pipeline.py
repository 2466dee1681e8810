import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Sentences made up for the test.
GERMAN, ENGLISH = "Der kleine Hund läuft über die grüne Wiese und bellt", "The small dog runs over the green meadow and barks at"


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(k, f"{text} {k} {'abcdefghij'[k % 10] * 5}.", lang, "s", 1) for k, (text, lang) in enumerate([(GERMAN, "de"), (ENGLISH, "en")] * 20)]
    rows += [(100, f"{GERMAN} noch einmal.", None, None, None), (101, "12 34 !", "en", "s", 7), (102, None, None, None, None), (103, "Write to ann@example.org today about the meeting", "en", "s", 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("_dropped_key", "dropped_key", "found", "key", "check", "word"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", "the meeting")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_language_fills_what_is_missing(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.identified_language(spark, docs, folder)
    assert kept.columns == docs.columns
    langs = {r.doc_id: r.lang for r in kept.collect()}
    assert langs[100] == "de" and set(docs.select("doc_id").toPandas().doc_id) - set(langs) == {101, 102}
    assert all(langs[k] == ("en" if k % 2 else "de") for k in range(40))


def test_stages_keep_columns_and_the_run_packs_every_document_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    kept = {r.doc_id for r in docs.collect()}
    assert 103 not in kept and 100 in kept
    assert {r.doc_id for r in pipeline.run(spark, folder).collect()} == kept


def test_empty_documents(spark, folder, tmp_path):
    empty = tmp_path / "empty"
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").limit(0).write.parquet(f"{empty}/benchmark.parquet")
    assert pipeline.run(spark, str(empty)).collect() == []

from pyspark.sql import functions as F

import corpus_pipeline
from dqkit.llm.language import learn

GREEK = "Η θάλασσα είναι ήρεμη σήμερα"


def test_languages_with_few_texts_have_profiles(spark):
    # Made-up labels: many texts in one language, one text in each of twenty others.
    many = spark.range(40_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the sea "), F.col("id")).alias("text"))
    few = spark.createDataFrame([(f"l{k:02d}", f"{GREEK} {k}") for k in range(20)], "lang string, text string")
    assert learn(many.union(few)).languages == ["en", *(f"l{k:02d}" for k in range(20))]


def test_texts_in_other_scripts_stay(spark):
    rows = [(1, "The sea is calm today", "en"), (2, GREEK, None), (3, "Avec.", None), (4, "12 + 30", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]

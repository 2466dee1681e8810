"""Preparation of a training corpus: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before has kept, and ``tables_dir`` for further tables; all but the last return
documents with the columns they came with. ``run`` applies them to a folder of
tables and stores what each step returns, so a lost executor never costs more
than the current step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.llm.common import free_name, shared_folder, table, without
from dqkit.llm.decontamination import contamination
from dqkit.llm.language import UNKNOWN, learn
from dqkit.llm.packing import pack
from dqkit.llm.personal import redacted
from dqkit.llm.simhash import keep_one_of_each
from dqkit.llm.subwords import tokenizer_spec


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents whose ``lang`` is missing, and drop those in no language, which have no letter.

    Languages are learned from the documents that name theirs; when none does, all documents stay as they are.
    """
    profiles = learn(docs)
    if not profiles.languages:
        return docs
    name = free_name(docs, "found")
    # A generator, so that the filter does not identify each language once more.
    found = docs.select("*", F.explode(F.array(profiles.identify(F.col("text"))["lang"])).alias(name))
    return found.where(F.col(name) != UNKNOWN).withColumn("lang", F.coalesce("lang", name)).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows are one, and texts without words form a group."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more also stands in the benchmark; null and empty texts stay."""
    return without(docs, contamination(docs, table(spark, tables_dir, "benchmark")).where("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters anew; null texts stay null."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences; a null or empty text is its end token alone."""
    return pack(docs, tokenizer_spec())


STAGES = [
    ("language", identified_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

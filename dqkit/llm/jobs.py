"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.llm.centroids import cluster_vectors
from dqkit.llm.common import remainder, table
from dqkit.llm.decontamination import contamination
from dqkit.llm.language import learn as learn_languages
from dqkit.llm.licenses import license_report
from dqkit.llm.mixing import cycled_weights, mix
from dqkit.llm.packing import pack
from dqkit.llm.personal import personal_data
from dqkit.llm.quality import learn as learn_quality
from dqkit.llm.quality import quality
from dqkit.llm.scoring import score_texts
from dqkit.llm.sharding import assign_shards
from dqkit.llm.simhash import near_duplicates
from dqkit.llm.subwords import tokenizer_spec
from dqkit.llm.topk import top_k

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, with a digest of the items found."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group and fingerprint of each document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    found = pack(table(spark, tables_dir, "documents"), tokenizer_spec())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that each document is written to."""
    return assign_shards(table(spark, tables_dir, "documents"), SHARDS)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the four main kinds, and all spans."""
    spans = table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("spans"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    main = ("email", "ip", "card", "phone")
    return spans.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in main],
        F.sha2(listed(of_kind(*main)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones; the others are held out."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 3) == 1)
    found = learn_languages(docs.where("not held_out")).identify(F.col("text"))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from two thirds of the labels; the others are held out."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 3) == 1)
    net = learn_quality(docs.where("not held_out"), table(spark, tables_dir, "labels").where(remainder(F.col("doc_id"), 3) != 1))
    return docs.select("doc_id", "held_out", quality(F.col("text"), net).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth vector."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document: counted phrases and their places, all labels, and a score."""
    starts = F.transform("phrases", lambda p: p["phrase_first"])
    return license_report(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("phrases"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"]))), ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"),
        "score",
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of each document, learned from six sevenths of them; the others are held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    found = score_texts(docs, docs.where(~held_out), tokenizer_spec())
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The centroid nearest to each vector, with its distance and a digest of the centroid."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = table(spark, tables_dir, "documents")
    one = ["row", "doc_id", "size", "source_size", "target"]
    return mix(docs, cycled_weights(docs)).groupBy(*one).agg(F.sum("taken").alias("taken")).drop("row")

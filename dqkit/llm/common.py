"""What the corpus operators share: reading tables, words, lineage cuts, checked broadcasts."""

from __future__ import annotations

import string
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Separators between words: every ASCII character but digits and letters (of lower-cased text).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Taken from ``spark.checkpoint.dir`` or set at run time. Only a local
    session with neither gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared folder, which also cuts its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a frame for broadcast when it has at most ``rows`` rows; beyond that Spark shuffles it.

    For narrow rows only: the bound on rows is meant as a bound on bytes.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words of a text in order, A to Z lower-cased; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def identity() -> list[Column]:
    """Two hashes, ``key`` and ``check``, that name a document row by its ``doc_id`` and ``text``, nulls included."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text", "doc_id").alias("check")]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to differ from every column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = "_" + name
    return name


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents that ``rows`` does not name by ``key`` and ``check``; all columns stay as they are."""
    key, check = free_name(docs, "dropped_key"), free_name(docs, "dropped_check")
    named = broadcast_if_small(rows.select(F.col("key").alias(key), F.col("check").alias(check)).distinct(), 500_000)
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == F.col(key)) & (F.xxhash64(docs["text"], docs["doc_id"]) == F.col(check))
    return docs.join(named, same, "left_anti")


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of a key's text modulo ``divisor``, to split rows the same way everywhere; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor

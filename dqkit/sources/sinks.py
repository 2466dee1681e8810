"""Where jobs write, and how: repeatable runs and atomic table replacement.

Every job that writes takes its output location from the caller. The helpers
here only resolve a default location inside the session's shared checkpoint
folder, so jobs registered without explicit paths still write somewhere every
executor can reach.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.sources.tables import CATALOG

WORKSPACE_CONF = "spark.dqkit.workspace"


def workspace(spark: SparkSession) -> str:
    """The shared folder jobs write to by default.

    Taken from ``spark.dqkit.workspace`` or else ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh private folder; a
    cluster session must name a shared one.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.getCheckpointDir():
            # Set at run time with setCheckpointDir; that folder ends in a per-application id.
            root = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
        if root:
            root = root.rstrip("/") + "/dqkit"
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir (or spark.dqkit.workspace) to a shared folder")
        root = tempfile.mkdtemp(prefix="dqkit-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def location(spark: SparkSession, name: str, tables_dir: str | None = None) -> str:
    """A folder in the workspace; with ``tables_dir``, one kept apart for jobs over that input.

    Jobs over different input folders (say, two copies of the tables) must
    not share logs: a run already logged for one would be taken as done for
    the other.
    """
    base = workspace(spark).rstrip("/")
    if tables_dir is not None:
        import hashlib

        source = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
        base += "/inputs/" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return base + "/" + name


COMMITS = "run_key string, attempt string, rows bigint"


def _run_key(values: dict[str, str]) -> str:
    return json.dumps(values, sort_keys=True)


def write_run(df: DataFrame, path: str, values: dict[str, str], partition_by: list[str]) -> int:
    """Write ``df`` as the run named by ``values``, in place of an earlier write of that run; returns its rows.

    Each write goes to partitions of its own attempt and counts only once its
    commit row is there. A repeated run thus replaces its rows, and what a
    failed write left behind is never read. Nothing is overwritten or deleted.
    Read the table with :func:`read_runs`.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = append(df.withColumn("attempt", F.lit(attempt)), path, [*partition_by, "attempt"])
    append(df.sparkSession.createDataFrame([(_run_key(values), attempt, rows)], COMMITS).coalesce(1), path.rstrip("/") + "_commits")
    return rows


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.startswith(CATALOG):
        return spark.table(path[len(CATALOG) :]).select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema])
    return spark.read.schema(schema).parquet(path)


def read_runs(spark: SparkSession, path: str, schema: str | T.StructType, values: dict[str, str] | None = None) -> DataFrame:
    """The rows that each run wrote last, or those of the run ``values`` only; empty when nothing was written.

    ``path`` is a folder or a table (``catalog:<database>.<table>``), as for :func:`write_run`.
    """
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not exists(spark, path.rstrip("/") + "_commits"):
        return spark.createDataFrame([], schema)
    last = _read(spark, path.rstrip("/") + "_commits", T.StructType.fromDDL(COMMITS)).groupBy("run_key").agg(F.max(F.struct("attempt", "rows")).alias("last"))
    if values is None:
        last = last.where("last.rows > 0").select("last.attempt")
        if not exists(spark, path):
            return spark.createDataFrame([], schema)
        rows = _read(spark, path, T.StructType([*schema, T.StructField("attempt", T.StringType())]))
        return rows.join(last, "attempt", "left_semi").select(*schema.names)
    found = last.where(F.col("run_key") == _run_key(values)).select("last.*").collect()
    if not found or not found[0]["rows"]:
        return spark.createDataFrame([], schema)
    rows = _read(spark, path, T.StructType([*schema, T.StructField("attempt", T.StringType())]))
    return rows.where(F.col("attempt") == found[0]["attempt"]).select(*schema.names)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append ``df`` in one write to a folder, or to the table that ``catalog:<database>.<table>`` names; returns the rows written."""
    obs = Observation(f"append_{uuid.uuid4().hex}")
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path.startswith(CATALOG):
        w.saveAsTable(path[len(CATALOG) :])
    else:
        w.parquet(path)
    return int(obs.get.get("rows", 0))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder, or a table named ``catalog:<database>.<table>``, is there."""
    if path.startswith(CATALOG):
        return spark.catalog.tableExists(path[len(CATALOG) :])
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def ensure_table(spark: SparkSession, path: str, schema: str, partition_by: list[str] | None = None) -> None:
    """Create an empty, typed Parquet table at ``path`` when nothing is there."""
    if exists(spark, path):
        return
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table behind ``path`` atomically; returns the folder now holding it.

    The new content is written to a fresh version folder. Only after that write
    has fully succeeded is a pointer committed: a small file written under a
    temporary name and renamed into ``<path>/_pointers/`` under a name that
    sorts after every earlier one. Readers use :func:`read_current`, which
    follows the greatest pointer, so they see the old or the new version,
    never a half-written one. Nothing is deleted.
    """
    spark = df.sparkSession
    base = path.rstrip("/")
    stamp = f"{time.time_ns():020d}_{uuid.uuid4().hex}"
    version = f"{base}/v_{stamp}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(version)
    fs, _ = _fs(spark, base)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = hpath(f"{base}/_staging/{stamp}")
    out = fs.create(staged, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    fs.mkdirs(hpath(f"{base}/_pointers"))
    if not fs.rename(staged, hpath(f"{base}/_pointers/{stamp}")):
        raise OSError(f"could not commit new version of {base}")
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The version folder the greatest committed pointer names."""
    fs, _ = _fs(spark, path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath(f"{path.rstrip('/')}/_pointers")))
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath(f"{path.rstrip('/')}/_pointers/{names[-1]}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    version = reader.readLine()
    reader.close()
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the version :func:`replace_table` committed last."""
    return spark.read.parquet(current_version(spark, path))

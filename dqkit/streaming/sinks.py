"""An append-only, exactly-once sink for ``foreachBatch`` output.

``foreachBatch`` may run a micro-batch again after a failure. Each batch's
rows are written to a fresh attempt folder ``<path>/batch_id=<b>/attempt=<id>``
and then committed by renaming a one-line marker into ``<path>/_commits/``.
A batch that already has a marker is skipped, and readers only read the
attempts that markers name, so a replayed batch is counted once and nothing
is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:020d}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        fs, P = self._fs(spark)
        return bool(fs.exists(P(self._marker(batch_id))))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows unless that batch is already committed; returns whether it wrote."""
        spark = df.sparkSession
        if self.committed(spark, batch_id):
            return False
        attempt = uuid.uuid4().hex
        target = f"{self.path}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(target)
        fs, P = self._fs(spark)
        staged = P(f"{self.path}/_staging/{batch_id:020d}.{attempt}")
        out = fs.create(staged, False)
        out.write(bytearray(target.encode("utf-8")))
        out.close()
        fs.mkdirs(P(f"{self.path}/_commits"))
        # Rename does not replace: if another attempt committed first, ours stays unread.
        return bool(fs.rename(staged, P(self._marker(batch_id))))

    def latest_before(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame:
        """The rows of the greatest committed batch before ``batch_id`` (empty when there is none)."""
        fs, P = self._fs(spark)
        commits = P(f"{self.path}/_commits")
        earlier = []
        if fs.exists(commits):
            earlier = [int(st.getPath().getName()) for st in fs.listStatus(commits) if st.getPath().getName().isdigit()]
            earlier = [b for b in earlier if b < batch_id]
        if not earlier:
            return spark.createDataFrame([], schema)
        jvm = spark.sparkContext._jvm
        stream = fs.open(P(self._marker(max(earlier))))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        target = reader.readLine()
        reader.close()
        return spark.read.schema(schema).parquet(target)

    def attempts(self, spark: SparkSession) -> list[str]:
        fs, P = self._fs(spark)
        commits = P(f"{self.path}/_commits")
        if not fs.exists(commits):
            return []
        jvm = spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(commits):
            stream = fs.open(st.getPath())
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out.append(reader.readLine())
            reader.close()
        return sorted(out)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All committed rows, with their ``batch_id``."""
        paths = self.attempts(spark)
        if not paths:
            return spark.createDataFrame([], schema + ", batch_id int")
        df = spark.read.option("basePath", self.path).schema(schema + ", batch_id int, attempt string").parquet(*paths)
        return df.drop("attempt")


def run_available(stream: DataFrame, checkpoint: str, fn, output_mode: str = "append") -> None:
    """Process everything available now through ``fn(batch_df, batch_id)``, then stop.

    Progress is kept in ``checkpoint``; a rerun resumes after the last
    committed micro-batch.
    """
    q = (
        stream.writeStream.outputMode(output_mode)
        .trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .start()
    )
    q.awaitTermination()


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """For each key, the row of the greatest ``order`` value (null keys are a key too)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *[c for c in others if c != order])).alias("_m"))
    return best.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in others])

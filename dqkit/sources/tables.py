"""Named Parquet tables under one folder, and schema description."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Marks a place that names tables of the session's catalog instead of a path.
CATALOG = "catalog:"
PARTITIONS_CONF = "spark.dqkit.partitions"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``; with ``columns`` only those are scanned.

    With ``catalog:<database>`` as ``base``, the table of that name in the
    database is read instead.
    """
    df = spark.table(f"{base[len(CATALOG):]}.{name}") if base.startswith(CATALOG) else spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def name_tables(spark: SparkSession, base: str, names: list[str], database: str, location: str) -> str:
    """Make the tables of a folder readable by name, in a database of its own; returns the place ``catalog:<database>``.

    The tables stay where they are. ``location`` is the folder for tables that
    jobs create in the database. A place that is a database already is returned as it is.
    """
    if base.startswith(CATALOG):
        return base
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(location)}")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION {quoted(table_path(base, name))}")
    return CATALOG + database


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over the number of partitions that ``spark.dqkit.partitions`` sets; without it they stay as read.

    A Parquet file with one row group is read by a single task however many
    cores there are, and CPU-heavy row work (JSON parsing, patterns) then runs
    on one core. The setting costs a shuffle of whole rows, so it is for such
    inputs only.
    """
    partitions = df.sparkSession.conf.get(PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream; with ``catalog:<database>`` as ``base``, the table of that name there.

    A folder streams its files as they appear. A single file is named through
    a one-match glob, since the file source needs a directory or a pattern.
    """
    if base.startswith(CATALOG):
        return spark.readStream.table(f"{base[len(CATALOG):]}.{name}")
    path = table_path(base, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def describe_columns(df: DataFrame, table_name: str) -> list[tuple[str, int, str, str]]:
    """Columns of a frame as ``(TABLE, position, name, type)``; reads no rows."""
    return [
        (table_name.upper(), i, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
    ]


DESCRIBE_SCHEMA = "table_name string, position int, column_name string, data_type string"

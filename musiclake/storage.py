"""Where published tables live, and how they are written.

Jobs that publish tables write under a lake root. A caller can name it with
the session setting `musiclake.lake.dir`; otherwise it is a folder named after
the source inside the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor and a restarted driver see the same
files. Writes go through Spark's writers only; nothing here deletes files.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_SETTING = "musiclake.lake.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """The lake root for tables derived from `source_dir`."""
    configured = spark.conf.get(LAKE_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    source = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/musiclake/{digest}"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root}/{layer}/{name}"


def overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a whole table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace only the partitions present in `df`; other dates stay untouched.

    Dynamic partition overwrite makes a rerun of a day idempotent: the day's
    files are swapped, never appended to.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        .format("parquet")
        .save(path)
    )


def replace_partition(df: DataFrame, path: str, partition: dict[str, str]) -> None:
    """Replace one named partition, whose columns `df` may carry; without rows it becomes empty."""
    folders = "/".join(f"{column}={value}" for column, value in partition.items())
    df.drop(*partition).write.mode("overwrite").format("parquet").save(f"{path}/{folders}")


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def saved(df: DataFrame) -> DataFrame:
    """The frame written to the shared folder and read back, for rows that are read more than once.

    Parquet takes a small part of the bytes of a checkpoint, later reads take
    only the columns they need, and Spark knows the size when it plans a join.
    """
    path = f"{shared_dir(df.sparkSession)}/musiclake/saved/{uuid.uuid4().hex}"
    overwrite(df, path)
    return read(df.sparkSession, path, df.schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, checked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

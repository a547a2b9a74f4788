"""Reading and writing landing collections and lake tables in any Spark format.

A landing collection is a table of documents; it may be stored as Parquet,
JSON lines, CSV or through any connector the session has (a document store's
Spark connector, JDBC, ...). These helpers take the format and its options
from the caller and never change session settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan(
    spark: SparkSession,
    location: str | None,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a collection or lake table with a declared or inferred schema."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location) if location is not None else reader.load()


def query(df: DataFrame, equals: Mapping[str, object] | None = None) -> DataFrame:
    """Rows whose columns equal all given values (ANDed); nothing given keeps every row.

    A missing column raises, as a query against an absent field should. The
    filter is a plain predicate, so it reaches the source when it can.
    """
    condition = F.lit(True)
    for column, value in dict(equals or {}).items():
        if column not in df.columns:
            raise ValueError(f"no column {column!r} in the collection")
        condition = condition & (F.col(column) == F.lit(value))
    return df.where(condition)


def write(
    df: DataFrame,
    location: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: str | list[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a table; with `partition_by` and mode overwrite only the partitions present are replaced."""
    writer = df.write.format(fmt).mode(mode).options(**dict(options or {}))
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(location)


def append(df: DataFrame, location: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Append a batch to a collection, creating it when absent."""
    write(df, location, fmt, mode="append", options=options)

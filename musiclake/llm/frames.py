"""Steps that several operators share: reading, sized joins and cut lineage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of two or three numbers that a join may copy to every executor.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, so that lost executors cost no recomputation.

    Uses the session's `spark.checkpoint.dir`; without one the checkpoint fails
    with Spark's own message.
    """
    context = frame.sparkSession.sparkContext
    folder = frame.sparkSession.conf.get("spark.checkpoint.dir", None)
    if folder and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def sized(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A saved frame of slim rows, marked for broadcast if it has at most `limit` rows."""
    return F.broadcast(frame) if frame.count() <= limit else frame


def keep_rows(docs: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Rows of docs whose key is in ids (`left_semi`) or isn't (`left_anti`), with docs' own columns."""
    listed = sized(ids.select(F.col(key).alias("_listed")))
    return docs.join(listed, docs[key] == listed["_listed"], how)


#: Keys of rows without an id of their own start here.
STRAY_KEYS = 1 << 62


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """docs with one more column, and its name: a key for each document of docs (doc_id, text).

    The key is doc_id where no other row has it. Rows with a null or shared
    doc_id get one of their id and text, so that only equal rows share a key.
    """
    name = next(name for name in (f"row_key{'_' * length}" for length in range(len(docs.columns) + 1)) if name not in docs.columns)
    shared = saved(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select(F.col("doc_id").alias("_shared")))
    stray = F.xxhash64(docs["doc_id"], docs["text"]).bitwiseAND(F.lit(STRAY_KEYS - 1)) + F.lit(STRAY_KEYS)
    listed = sized(shared)
    rows = docs.join(listed, docs["doc_id"] == listed["_shared"], "left")
    own = F.when(docs["doc_id"].isNotNull() & listed["_shared"].isNull(), docs["doc_id"].cast("long")).otherwise(stray)
    return rows.select(*[docs[column] for column in docs.columns], own.alias(name)), name


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keyed rows whose key isn't in ids (id), without the key."""
    return keep_rows(rows, saved(ids.select(F.col("id").alias(key)).distinct()), key, "left_anti").drop(key)


def summed_vectors(parts: DataFrame) -> dict[str, np.ndarray]:
    """Sum of the vectors of each key over parts (key, vector), added up on the executors."""
    cells = parts.select("key", F.posexplode("vector").alias("place", "value"))
    sums = cells.groupBy("key", "place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return {key: rows["value"].to_numpy() for key, rows in sums.groupby("key")}

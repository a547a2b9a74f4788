"""Prepare a table of documents as training data, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; the folder
holds the tables that stages consult (labels, benchmark). Every result is
written as Parquet before the next stage reads it, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from musiclake.llm import decontamination, jaccard, pieces, quality, secret_scan

STAGES = [
    ("quality classifier", quality.drop_poor),
    ("n-gram Jaccard join", jaccard.drop_near_copies),
    ("benchmark decontamination", decontamination.drop_leaks),
    ("secret scans", secret_scan.drop_secrets),
    ("SentencePiece encoding and decoding", pieces.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; results lie in a new folder below `spark.checkpoint.dir`."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

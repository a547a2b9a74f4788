"""Tables that readers get as they were released, never half written.

Each table of a release is written to a folder of its own. The release itself is
one small file that names the folder of every table, added to a list of
releases when all tables are complete. Readers take the newest entry: they see
the whole previous release until that file appears, and the whole new one from
then on. A build that fails leaves folders that nothing names.

Folders of earlier releases stay, for readers that still use them. Nothing here
deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake import storage

_SCHEMA = "number long, name string, path string"


class Releases:
    """Releases of tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.listing = f"{root}/releases"

    def _entries(self) -> list:
        if not storage.exists(self.spark, self.listing):
            return []
        entries = storage.read(self.spark, self.listing, _SCHEMA).withColumn("file", F.input_file_name())
        newest = entries.agg(F.max(F.struct("number", "file"))).first()[0]
        if newest is None:
            return []
        return entries.where((F.col("number") == newest["number"]) & (F.col("file") == newest["file"])).collect()

    def tables(self) -> dict[str, str]:
        """Folder of each table in the newest release."""
        return {row["name"]: row["path"] for row in self._entries()}

    def read(self, name: str) -> DataFrame | None:
        """A table of the newest release, None if no release has it."""
        path = self.tables().get(name)
        return None if path is None else storage.read(self.spark, path)

    def publish(self, frames: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write all frames, then release them together; tables not among them stay as released before."""
        written = {}
        for name, frame in frames.items():
            written[name] = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
            storage.overwrite(frame, written[name])
        entries = self._entries()
        number = max((row["number"] for row in entries), default=0) + 1
        tables = {row["name"]: row["path"] for row in entries} | written
        release = self.spark.createDataFrame([(number, *item) for item in tables.items()], _SCHEMA)
        release.coalesce(1).write.mode("append").parquet(self.listing)
        return written

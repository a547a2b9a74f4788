"""The crawl's backlog: ids and names that landed data mentions but no crawl has fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import iso_date


def _mentions(kind: str, rows: DataFrame, key: str, date: str, *checks: Column) -> DataFrame:
    """Rows and earliest ISO date per key; counted before any join, so a popular key travels as one row."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("mentions"), F.min(iso_date(date)).alias("first_seen"), *checks
    ).withColumn("kind", F.lit(kind))


def crawl_backlog(
    artists: DataFrame, albums: DataFrame, tracks: DataFrame, features: DataFrame, searches: DataFrame
) -> DataFrame:
    """What a catch-up crawl should fetch, with the number of mentions and the earliest dated one.

    Artists named by albums, albums named by tracks and tracks without an
    audio-feature answer, plus artist searches that never got a body. Landed
    rows count whatever their run date, and an answer without features is
    still an answer.
    """

    def missing(kind: str, rows: DataFrame, key: str, fetched: DataFrame) -> DataFrame:
        known = fetched.select(F.col(key).alias("id")).distinct()
        return _mentions(kind, rows, key, "execution_date").join(known, "id", "left_anti")

    unanswered = _mentions("artist_name", searches, "query", "run_date", F.every(F.col("body").isNull()).alias("_silent"))
    parts = [
        missing("artist", albums, "artist_id", artists),
        missing("album", tracks, "album_id", albums),
        missing("track_feature", tracks, "track_id", features),
        unanswered.where("_silent"),
    ]
    columns = ("kind", "id", "mentions", "first_seen")
    backlog = parts[0].select(*columns)
    for part in parts[1:]:
        backlog = backlog.unionByName(part.select(*columns))
    return backlog

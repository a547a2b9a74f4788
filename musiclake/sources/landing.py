"""Readers for the raw landing collections and fetched payload tables.

A source directory holds one Parquet table per collection, named after it.
Only column selection and filters are applied here, so Catalyst can push both
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("landing_artist", "landing_album", "landing_track", "landing_track_feature")
PAYLOAD_TABLES = (
    "ranking_pages",
    "artist_search_responses",
    "album_listing_responses",
    "album_batch_responses",
    "feature_batch_responses",
)

# Id column of each landing collection.
LANDING_KEYS = {
    "landing_artist": "artist_id",
    "landing_album": "album_id",
    "landing_track": "track_id",
    "landing_track_feature": "track_id",
}

# Short names used in reports and in the landing store.
COLLECTION_NAMES = {
    "landing_artist": "artist",
    "landing_album": "album",
    "landing_track": "track",
    "landing_track_feature": "track_feature",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

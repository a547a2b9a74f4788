"""Silver layer: one clean, current row per id (one per artist genre for artists).

Every build drops null ids, fills defaults, keeps the latest record per id
(later run date first, then the smallest kept values in output order, nulls
last) and renames to the warehouse's snake_case names. The dedup is an
aggregate with a partial step before the shuffle, so a heavily repeated id
does not land on one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.operators.cleaning import CleanSpec, Dedup, clean_table
from musiclake.operators.dedup import latest_per_key
from musiclake.plans.layers_sql import layered
from musiclake.plans.bronze import FEATURE_COLUMNS

SILVER_TABLES = ("silver_artist", "silver_album", "silver_track", "silver_track_feature")

SILVER_ARTIST_COLUMNS = ("id", "name", "genres", "followers", "popularity", "link_image", "url")
SILVER_ALBUM_COLUMNS = (
    "artist",
    "artist_id",
    "id",
    "name",
    "type",
    "label",
    "popularity",
    "release_date",
    "release_date_precision",
    "total_tracks",
    "copyrights",
    "url",
    "link_image",
)
SILVER_TRACK_COLUMNS = (
    "album_id",
    "album_name",
    "id",
    "name",
    "track_number",
    "disc_number",
    "duration_ms",
    "explicit",
    "url",
    "restriction",
    "preview",
)
SILVER_TRACK_FEATURE_COLUMNS = ("id", *FEATURE_COLUMNS)


def silver_artist(bronze_artist: DataFrame) -> DataFrame:
    renamed = bronze_artist.select(
        F.col("artist_id").alias("id"),
        F.col("artist_name").alias("name"),
        "genres",
        "followers",
        "popularity",
        F.col("artist_image").alias("link_image"),
        F.col("external_url").alias("url"),
        "execution_date",
    )
    spec = CleanSpec(
        drop_null_columns=["id"],
        fill_nulls={"followers": 0, "popularity": 0},
        dedup=Dedup("id", "execution_date", SILVER_ARTIST_COLUMNS),
        nested_columns=["genres"],
    )
    return clean_table(renamed, spec)


def album_records(bronze_album: DataFrame) -> DataFrame:
    """Typed album documents under their silver names, missing counts 0, with their run date."""
    return bronze_album.select(
        "artist",
        "artist_id",
        F.col("album_id").alias("id"),
        "name",
        "type",
        "label",
        "popularity",
        "release_date",
        "release_date_precision",
        "total_tracks",
        "copyrights",
        F.col("external_url").alias("url"),
        F.col("image").alias("link_image"),
        "execution_date",
    ).fillna({"popularity": 0, "total_tracks": 0})


def silver_album(bronze_album: DataFrame) -> DataFrame:
    return latest_per_key(album_records(bronze_album), "id", "execution_date", SILVER_ALBUM_COLUMNS)


def silver_track(bronze_track: DataFrame) -> DataFrame:
    renamed = bronze_track.select(
        "album_id",
        "album_name",
        F.col("track_id").alias("id"),
        "name",
        "track_number",
        "disc_number",
        "duration_ms",
        "explicit",
        F.col("external_urls").alias("url"),
        F.col("restrictions").alias("restriction"),
        F.col("preview_url").alias("preview"),
        "execution_date",
    )
    spec = CleanSpec(
        drop_null_columns=["id"],
        fill_nulls={"restriction": "None"},
        dedup=Dedup("id", "execution_date", SILVER_TRACK_COLUMNS),
    )
    return clean_table(renamed, spec)


def silver_track_feature(bronze_track_feature: DataFrame) -> DataFrame:
    renamed = bronze_track_feature.select(
        F.col("track_id").alias("id"), *FEATURE_COLUMNS, "execution_date"
    )
    spec = CleanSpec(
        drop_null_columns=["id"],
        dedup=Dedup("id", "execution_date", SILVER_TRACK_FEATURE_COLUMNS),
    )
    return clean_table(renamed, spec)


# The same tables stated in SQL over the landing tables (DuckDB dialect).
SILVER_ARTIST_SQL = layered("SELECT * FROM silver_artist")
SILVER_ALBUM_SQL = layered("SELECT * FROM silver_album")
SILVER_TRACK_SQL = layered("SELECT * FROM silver_track")
SILVER_TRACK_FEATURE_SQL = layered("SELECT * FROM silver_track_feature")

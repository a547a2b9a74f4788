"""The recommender's track summary and its model input.

The summary keeps the track-and-artist-genre grain on purpose: statistics,
the token vocabulary and the mood clusters are all computed over it, so a
track of a three-genre artist counts three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import is_nan_or_null
from musiclake.plans.bronze import FEATURE_COLUMNS
from musiclake.plans.layers_sql import layered

# The ten audio features the models use, in scaling order.
MODEL_FEATURES = (
    "key",
    "loudness",
    "speechiness",
    "liveness",
    "instrumentalness",
    "valence",
    "energy",
    "danceability",
    "acousticness",
    "tempo",
)

SUMMARY_FEATURES = tuple(c for c in FEATURE_COLUMNS if c != "time_signature")

TRACK_SUMMARY_COLUMNS = (
    "album_id",
    "artist_id",
    "artist_name",
    "genres",
    "followers",
    "popularity",
    "link_image",
    "total_tracks",
    "release_date",
    "track_id",
    "name",
    "preview",
    "url",
    *SUMMARY_FEATURES,
)

MODEL_INPUT_COLUMNS = tuple(c for c in TRACK_SUMMARY_COLUMNS if c not in ("release_date", "total_tracks", "mode"))


def artist_albums(silver_artist: DataFrame, silver_album: DataFrame) -> DataFrame:
    """Every artist-genre row paired with each album the artist owns."""
    artists = silver_artist.select(
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        "genres",
        "followers",
        "popularity",
        "link_image",
    )
    albums = silver_album.select(
        "artist_id",
        F.col("id").alias("album_id"),
        F.col("name").alias("album_name"),
        F.col("type").alias("album_type"),
        "total_tracks",
        "release_date",
        "release_date_precision",
    )
    return artists.join(albums, on="artist_id", how="inner").select(
        "artist_id",
        "artist_name",
        "album_id",
        "album_name",
        "genres",
        "followers",
        "popularity",
        "link_image",
        "album_type",
        "total_tracks",
        "release_date",
        "release_date_precision",
    )


def track_features(silver_track: DataFrame, silver_track_feature: DataFrame) -> DataFrame:
    """Every silver track with its audio features, or nulls when it has none."""
    tracks = silver_track.select("album_id", F.col("id").alias("track_id"), "name", "preview", "url")
    feats = silver_track_feature.withColumnRenamed("id", "track_id")
    return tracks.join(feats, on="track_id", how="left").select(
        "album_id", "track_id", "name", "preview", "url", *FEATURE_COLUMNS
    )


def track_summary(artist_albums: DataFrame, track_features: DataFrame) -> DataFrame:
    """One row per track and genre row of its album's artist."""
    albums = artist_albums.drop("album_name", "album_type", "release_date_precision")
    tracks = track_features.drop("time_signature")
    return albums.join(tracks, on="album_id", how="inner").select(*TRACK_SUMMARY_COLUMNS)


def model_input(track_summary: DataFrame) -> DataFrame:
    """Drop unused columns and rows lacking a title or any of the ten model features."""
    complete = F.col("name").isNotNull()
    for c in MODEL_FEATURES:
        complete = complete & ~is_nan_or_null(c)
    return track_summary.where(complete).select(*MODEL_INPUT_COLUMNS)


# The same relations stated in SQL over the landing tables (DuckDB dialect).
ARTIST_ALBUMS_SQL = layered("SELECT * FROM artist_albums")
TRACK_FEATURES_SQL = layered("SELECT * FROM track_features")
TRACK_SUMMARY_SQL = layered("SELECT * FROM track_summary")
MODEL_INPUT_SQL = layered("SELECT * FROM model_input")

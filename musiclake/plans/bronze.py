"""Bronze layer: landed documents with typed columns, partitioned by run date.

Each `bronze_*_frame` types a landing frame in a single projection. The
history form keeps every row whose run date is an ISO date; the daily form
keeps one run date, compared as text so the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import iso_date, json_url, lenient_int, parse_release_date, split_genres

BRONZE_TABLES = ("bronze_artist", "bronze_album", "bronze_track", "bronze_track_feature")

FEATURE_COLUMNS = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)

TRACK_COLUMNS = (
    "artists",
    "album_id",
    "album_name",
    "track_id",
    "name",
    "track_number",
    "type",
    "available_markets",
    "disc_number",
    "duration_ms",
    "explicit",
    "external_urls",
    "href",
    "restrictions",
    "preview_url",
    "uri",
    "is_local",
)


def _run_date(df: DataFrame, run_date: str | None) -> tuple[DataFrame, Column]:
    if run_date is None:
        return df.where(iso_date("execution_date").isNotNull()), iso_date("execution_date")
    return df.where(F.col("execution_date") == F.lit(run_date)), F.lit(run_date).cast("date")


def bronze_artist_frame(landing: DataFrame, run_date: str | None = None) -> DataFrame:
    df, day = _run_date(landing, run_date)
    return df.select(
        "artist_id",
        "artist_name",
        split_genres("genres").alias("genres"),
        lenient_int("followers").alias("followers"),
        lenient_int("popularity").alias("popularity"),
        "artist_image",
        "artist_type",
        json_url("external_url").alias("external_url"),
        "href",
        "artist_uri",
        day.alias("execution_date"),
    )


def bronze_album_frame(landing: DataFrame, run_date: str | None = None) -> DataFrame:
    df, day = _run_date(landing, run_date)
    return df.select(
        "artist",
        "artist_id",
        "album_id",
        "name",
        "type",
        split_genres("genres").alias("genres"),
        "label",
        lenient_int("popularity").alias("popularity"),
        "available_markets",
        parse_release_date("release_date").alias("release_date"),
        "release_date_precision",
        lenient_int("total_tracks").alias("total_tracks"),
        "copyrights",
        "restrictions",
        "external_url",
        "href",
        "image",
        "uri",
        day.alias("execution_date"),
    )


def bronze_track_frame(landing: DataFrame, run_date: str | None = None) -> DataFrame:
    df, day = _run_date(landing, run_date)
    return df.select(
        *[
            (F.col(c).try_cast("int") if c in ("track_number", "disc_number", "duration_ms") else F.col(c).cast("string")).alias(c)
            for c in TRACK_COLUMNS
        ],
        day.alias("execution_date"),
    )


def bronze_track_feature_frame(landing: DataFrame, run_date: str | None = None) -> DataFrame:
    df, day = _run_date(landing, run_date)
    ints = {"key", "mode", "time_signature"}
    return df.select(
        "track_id",
        *[F.col(c).try_cast("int" if c in ints else "float").alias(c) for c in FEATURE_COLUMNS],
        "track_href",
        "type_feature",
        "analysis_url",
        day.alias("execution_date"),
    )


BRONZE_BUILDERS = {
    "bronze_artist": ("landing_artist", bronze_artist_frame),
    "bronze_album": ("landing_album", bronze_album_frame),
    "bronze_track": ("landing_track", bronze_track_frame),
    "bronze_track_feature": ("landing_track_feature", bronze_track_feature_frame),
}

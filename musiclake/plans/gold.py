"""Gold layer: the six warehouse-shaped tables built from silver.

Joins carry no strategy hints: the genre dimension is small and adaptive query
execution turns its join into a broadcast from runtime statistics, while the
album join keeps a shuffle because albums grow with the catalogue. The archive
album owns about a tenth of all tracks; AQE's skew-join handling splits that
key's partition instead of giving it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.operators.ranking import with_global_rank
from musiclake.plans.layers_sql import layered

GOLD_TABLES = ("dim_genres", "dim_artist", "dim_artist_genres", "dim_album", "dim_track_feature", "fact_track")

FACT_TRACK_COLUMNS = (
    "track_id",
    "artist_id",
    "album_id",
    "name",
    "track_number",
    "disc_number",
    "duration_ms",
    "explicit",
    "url",
    "restriction",
    "preview",
)


def dim_genres(silver_artist: DataFrame) -> DataFrame:
    """One row per distinct non-null genre; id is 'gns' + its rank in code point order.

    Spark compares strings byte-wise in UTF-8, which is code point order.
    """
    genres = silver_artist.select("genres").where(F.col("genres").isNotNull()).distinct()
    ranked = with_global_rank(genres, [F.col("genres").asc()], name="_rank")
    return ranked.select(F.concat(F.lit("gns"), (F.col("_rank") - 1).cast("string")).alias("id"), "genres")


def dim_artist(silver_artist: DataFrame) -> DataFrame:
    return silver_artist.drop("genres").distinct()


def dim_artist_genres(silver_artist: DataFrame, genres: DataFrame) -> DataFrame:
    """Artist-to-genre bridge; a null genre gives a null genre id."""
    return silver_artist.join(
        genres.select(F.col("id").alias("genres_id"), "genres"), on="genres", how="left"
    ).select(F.col("id").alias("artist_id"), "genres_id")


def dim_album(silver_album: DataFrame) -> DataFrame:
    return silver_album.select(
        "id", "name", "type", "label", "popularity", "release_date", "copyrights", "url", "link_image"
    )


def dim_track_feature(silver_track_feature: DataFrame) -> DataFrame:
    return silver_track_feature


def fact_track(silver_track: DataFrame, silver_album: DataFrame) -> DataFrame:
    """Tracks whose album exists, each with its album's artist id."""
    albums = silver_album.select(F.col("id").alias("album_id"), "artist_id")
    return silver_track.join(albums, on="album_id", how="inner").select(
        F.col("id").alias("track_id"),
        "artist_id",
        "album_id",
        "name",
        "track_number",
        "disc_number",
        "duration_ms",
        "explicit",
        "url",
        "restriction",
        "preview",
    )


# The same tables stated in SQL over the landing tables (DuckDB dialect).
DIM_GENRES_SQL = layered("SELECT * FROM dim_genres")
DIM_ARTIST_SQL = layered("SELECT * FROM dim_artist")
DIM_ARTIST_GENRES_SQL = layered("SELECT * FROM dim_artist_genres")
DIM_ALBUM_SQL = layered("SELECT * FROM dim_album")
FACT_TRACK_SQL = layered("SELECT * FROM fact_track")

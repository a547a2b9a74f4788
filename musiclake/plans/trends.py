"""Catalogue trends: artist growth between crawls and label shares.

Both reduce before they shuffle wide: growth first collapses each artist's
crawls to one row per run date (so a window per artist sees at most one row
per day, however often the artist was re-landed), and label share counts
tracks per album before joining albums, so the archive album's tracks travel
as one partial count instead of a tenth of the track table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musiclake.plans.layers_sql import layered


def artist_growth(bronze_artist: DataFrame) -> DataFrame:
    """Per artist and run date: followers and popularity, and the change since the previous crawl day.

    A day with several records keeps its largest counts; the first crawled day
    has null changes.
    """
    daily = (
        bronze_artist.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "execution_date")
        .agg(F.max("followers").alias("followers"), F.max("popularity").alias("popularity"))
    )
    w = Window.partitionBy("artist_id").orderBy("execution_date")
    return daily.select(
        "artist_id",
        "execution_date",
        "followers",
        "popularity",
        F.lag("execution_date").over(w).alias("previous_date"),
        (F.col("followers") - F.lag("followers").over(w)).alias("followers_change"),
        (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_change"),
    )


def label_share(silver_album: DataFrame, silver_track: DataFrame) -> DataFrame:
    """Per label: albums, tracks on those albums, and the share of explicit tracks."""
    per_album = silver_track.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("_tracks"), F.count_if(F.col("explicit") == "True").alias("_explicit")
    )
    albums = silver_album.select(F.col("id").alias("album_id"), "label")
    joined = albums.join(per_album, "album_id", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("albums"),
        F.coalesce(F.sum("_tracks"), F.lit(0)).cast("long").alias("tracks"),
        F.when(F.sum("_tracks") > 0, F.sum("_explicit") / F.sum("_tracks")).alias("explicit_share"),
    )


def genre_trend(silver_artist: DataFrame, silver_album: DataFrame, silver_track: DataFrame) -> DataFrame:
    """Per artist genre and release year: albums released and tracks on them.

    An album counts once for each non-null, non-empty genre of its artist.
    Tracks are counted per album first, so an album with a tenth of all
    tracks joins as one row.
    """
    per_album = silver_track.groupBy("album_id").agg(F.count(F.lit(1)).alias("_tracks"))
    albums = silver_album.where(F.col("release_date").isNotNull() & F.col("artist_id").isNotNull()).select(
        F.col("id").alias("album_id"), "artist_id", F.year("release_date").alias("year")
    )
    genres = (
        silver_artist.where(F.col("genres").isNotNull() & (F.col("genres") != ""))
        .select(F.col("id").alias("artist_id"), "genres")
        .distinct()
    )
    return (
        albums.join(per_album, "album_id", "left")
        .join(genres, "artist_id")
        .groupBy("genres", "year")
        .agg(
            F.count(F.lit(1)).alias("albums"),
            F.coalesce(F.sum("_tracks"), F.lit(0)).cast("long").alias("tracks"),
        )
    )


# The same analyses stated in SQL over the landing tables (DuckDB dialect).
ARTIST_GROWTH_SQL = layered(
    """
, daily AS (
  SELECT artist_id, execution_date, max(followers) AS followers, max(popularity) AS popularity
  FROM bronze_artist WHERE artist_id IS NOT NULL GROUP BY artist_id, execution_date
)
SELECT artist_id, execution_date, followers, popularity,
       lag(execution_date) OVER w AS previous_date,
       followers - lag(followers) OVER w AS followers_change,
       popularity - lag(popularity) OVER w AS popularity_change
FROM daily WINDOW w AS (PARTITION BY artist_id ORDER BY execution_date)
"""
)

LABEL_SHARE_SQL = layered(
    """
, per_album AS (
  SELECT album_id, count(*) AS tracks, count(*) FILTER (WHERE explicit = 'True') AS explicit_tracks
  FROM silver_track GROUP BY album_id
)
SELECT a.label, count(*) AS albums, CAST(coalesce(sum(p.tracks), 0) AS BIGINT) AS tracks,
       CASE WHEN sum(p.tracks) > 0 THEN sum(p.explicit_tracks) / sum(p.tracks) END AS explicit_share
FROM silver_album a LEFT JOIN per_album p ON p.album_id = a.id
GROUP BY a.label
"""
)

GENRE_TREND_SQL = layered(
    """
, per_album AS (SELECT album_id, count(*) AS tracks FROM silver_track GROUP BY album_id)
, artist_genres AS (SELECT DISTINCT id AS artist_id, genres FROM silver_artist WHERE genres IS NOT NULL AND genres <> '')
SELECT g.genres, CAST(year(a.release_date) AS INTEGER) AS year, count(*) AS albums,
       CAST(coalesce(sum(p.tracks), 0) AS BIGINT) AS tracks
FROM silver_album a LEFT JOIN per_album p ON p.album_id = a.id JOIN artist_genres g ON g.artist_id = a.artist_id
WHERE a.release_date IS NOT NULL AND a.artist_id IS NOT NULL
GROUP BY g.genres, year(a.release_date)
"""
)

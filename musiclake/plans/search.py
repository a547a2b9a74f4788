"""Catalogue search over the star join of track facts and artists.

Result lists end with a title dedup: the first row of each (title, artist
name) pair in result order is kept, then survivors are ranked from 1. Where a
query has a top-k the dedup runs on at most k rows; the unlimited prefix
search dedups with an aggregate and ranks with a range-partitioned rank, so
neither step gathers the result into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import md5_order_key
from musiclake.operators.dedup import first_per_key
from musiclake.operators.ranking import drop_repeats_small, rank_small, top_k, with_global_rank
from musiclake.plans.layers_sql import layered

ARTIST_TRACK_COLUMNS = (
    "artist_name",
    "popularity",
    "followers",
    "link_image",
    "url",
    "track_id",
    "track_name",
    "preview",
    "album_id",
    "artist_id",
)

SEARCH_COLUMNS = ("rank", "artist_name", "url", "followers", "track_id", "track_name", "preview", "link_image", "album_id")


def artist_tracks(fact_track: DataFrame, dim_artist: DataFrame) -> DataFrame:
    """Track facts joined to their artists (inner: facts naming no artist drop out)."""
    artists = dim_artist.select(
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        "popularity",
        "followers",
        "link_image",
    )
    return fact_track.join(artists, on="artist_id", how="inner").select(
        "artist_name",
        "popularity",
        "followers",
        "link_image",
        "url",
        "track_id",
        F.col("name").alias("track_name"),
        "preview",
        "album_id",
        "artist_id",
    )


def first_track_per_artist(artist_tracks: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Per artist id, the row with the smallest track id (binary string order)."""
    keep = keep or ("artist_id", "artist_name", "popularity", "followers", "track_id", "track_name")
    return first_per_key(
        artist_tracks,
        keys=["artist_id"],
        order=[F.col("track_id")],
        ascending_cols=[],
        keep=list(keep),
    )


def top_tracks(artist_tracks: DataFrame, k: int = 10) -> DataFrame:
    """One track from each of the k most popular artists that have tracks."""
    firsts = first_track_per_artist(
        artist_tracks,
        keep=("artist_id", "artist_name", "popularity", "url", "followers", "track_id", "track_name",
              "preview", "link_image", "album_id"),
    )
    order = [F.col("popularity").desc_nulls_last(), F.col("artist_id").asc_nulls_last()]
    best = top_k(firsts, order, k)
    kept = drop_repeats_small(best, ["track_name", "artist_name"], order)
    return rank_small(kept, order).select(
        "rank", "artist_name", "popularity", "url", "followers", "track_id", "track_name", "preview",
        "link_image", "album_id",
    )


def dedup_titles(artist_tracks: DataFrame) -> DataFrame:
    """Keep the first row of each (title, artist name) in followers-descending, track-id order."""
    return first_per_key(
        artist_tracks,
        keys=["track_name", "artist_name"],
        order=[-F.coalesce(F.col("followers").cast("long"), F.lit(-(1 << 40))), F.col("track_id")],
        ascending_cols=[],
        keep=["artist_name", "track_name", "track_id", "followers"],
    )


def like_prefix(c: Column, text: str) -> Column:
    """Case-insensitive prefix match; % and _ in `text` act as wildcards, quotes and backslashes are literal."""
    return c.ilike(text.replace("\\", "\\\\") + "%")


def search_prefix(artist_tracks: DataFrame, title: str | None = None, artist: str | None = None) -> DataFrame:
    """Title prefix search, or artist prefix when no title is given; most-followed first."""
    if title:
        matched = artist_tracks.where(like_prefix(F.col("track_name"), title))
    elif artist:
        matched = artist_tracks.where(like_prefix(F.col("artist_name"), artist))
    else:
        raise ValueError("search_prefix needs a title or an artist")
    cols = ["artist_name", "url", "followers", "track_id", "track_name", "preview", "link_image", "album_id"]
    firsts = first_per_key(
        matched,
        keys=["track_name", "artist_name"],
        order=[-F.coalesce(F.col("followers").cast("long"), F.lit(-(1 << 40))), F.col("track_id")],
        ascending_cols=[],
        keep=cols,
    )
    order = [F.col("followers").desc_nulls_last(), F.col("track_id").asc_nulls_last()]
    return with_global_rank(firsts, order).select(*SEARCH_COLUMNS)


def album_picks(artist_tracks: DataFrame, track_id: str, album_id: str, k: int = 10) -> DataFrame:
    """Up to k other tracks of the album in a repeatable random order (md5 of seed and id)."""
    others = artist_tracks.where((F.col("album_id") == F.lit(album_id)) & (F.col("track_id") != F.lit(track_id)))
    others = others.withColumn("_order", md5_order_key(F.lit(track_id), F.col("track_id")))
    order = [F.col("_order").asc(), F.col("track_id").asc()]
    best = top_k(others, order, k)
    kept = drop_repeats_small(best, ["track_name", "artist_name"], order)
    return rank_small(kept, order).select(
        "rank", "artist_name", "url", "followers", "track_id", "track_name", "preview", "link_image"
    )


def track_lookup(fact_track: DataFrame, column: str, value: str | None) -> DataFrame:
    """Fact rows whose `column` (track_id, album_id or artist_id) equals `value` exactly."""
    if column not in ("track_id", "album_id", "artist_id"):
        raise ValueError(f"cannot look up by {column!r}")
    if value is None:
        return fact_track.where(F.lit(False))
    return fact_track.where(F.col(column) == F.lit(value))


# The same queries stated in SQL over the landing tables (DuckDB dialect).
ARTIST_TRACKS_SQL = layered("SELECT * FROM artist_tracks")

FIRST_TRACK_PER_ARTIST_SQL = layered(
    """
SELECT artist_id, artist_name, popularity, followers, track_id, track_name FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY track_id) AS rn FROM artist_tracks
) WHERE rn = 1
"""
)

_TOP_TRACKS_CTE = """
, top_firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY track_id) AS rn FROM artist_tracks)
  WHERE rn = 1 ORDER BY popularity DESC NULLS LAST, artist_id ASC NULLS LAST LIMIT 10
), top_tracks AS (
  SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, artist_id ASC NULLS LAST) AS rank,
         artist_name, popularity, url, followers, track_id, track_name, preview, link_image, album_id
  FROM (SELECT *, row_number() OVER (PARTITION BY track_name, artist_name
                                     ORDER BY popularity DESC NULLS LAST, artist_id ASC NULLS LAST) AS d
        FROM top_firsts) WHERE d = 1
)
"""

TOP_TRACKS_SQL = layered(_TOP_TRACKS_CTE + "SELECT * FROM top_tracks")

DEDUP_TITLES_SQL = layered(
    """
SELECT artist_name, track_name, track_id, followers FROM (
  SELECT *, row_number() OVER (PARTITION BY track_name, artist_name ORDER BY followers DESC, track_id) AS d
  FROM artist_tracks
) WHERE d = 1
"""
)

SEARCH_PREFIX_SQL = layered(
    """
SELECT row_number() OVER (ORDER BY followers DESC NULLS LAST, track_id) AS rank,
       artist_name, url, followers, track_id, track_name, preview, link_image, album_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY track_name, artist_name ORDER BY followers DESC NULLS LAST, track_id) AS d
  FROM artist_tracks WHERE track_name ILIKE 'a%'
) WHERE d = 1
"""
)

# Default seed: the home page's first track and its album.
_SEED_CTE = _TOP_TRACKS_CTE + """
, seed AS (SELECT track_id AS seed_track, album_id AS seed_album FROM top_tracks WHERE rank = 1)
"""

ALBUM_PICKS_SQL = layered(
    _SEED_CTE
    + """
, picks AS (
  SELECT a.*, md5(s.seed_track || ':' || a.track_id) AS o
  FROM artist_tracks a, seed s WHERE a.album_id = s.seed_album AND a.track_id <> s.seed_track
  ORDER BY o, a.track_id LIMIT 10
)
SELECT row_number() OVER (ORDER BY o, track_id) AS rank, artist_name, url, followers, track_id, track_name,
       preview, link_image
FROM (SELECT *, row_number() OVER (PARTITION BY track_name, artist_name ORDER BY o, track_id) AS d FROM picks)
WHERE d = 1
"""
)

TRACK_LOOKUP_SQL = layered(
    _SEED_CTE + "SELECT f.* FROM fact_track f, seed s WHERE f.album_id = s.seed_album"
)

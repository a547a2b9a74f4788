"""Similar-track recommendation over the feature table.

A seed track is reduced to one bounded row (its smallest-genre tokens and
scaled values, its squared length and its non-empty genres) and fetched once;
scoring the catalogue is then a filter on the seed's genres and a projection
with the seed as literals. Each candidate keeps its smallest shared genre row
through an aggregate, not a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import md5_order_key
from musiclake.operators.dedup import first_per_key
from musiclake.operators.ranking import drop_repeats_small, rank_small, top_k
from musiclake.plans.features import FEATURE_TABLE_CTE, cosine
from musiclake.plans.layers_sql import layered

RESULT_COLUMNS = ("rank", "track_id", "artist_name", "followers", "name", "link_image", "url", "preview", "score")


class Seed:
    """A seed track reduced to one bounded row: its smallest-genre vector and its genres.

    Fetched once to the driver (a handful of tokens and ten numbers), it then
    enters every scoring expression as literals, so scoring the catalogue is a
    filter and a projection with no join against the seed.
    """

    def __init__(self, track_id: str, genre: str, tokens: list[str], scaled: list[float], album_id: str, genres: list[str]):
        self.track_id = track_id
        self.genre = genre
        self.tokens = list(tokens)
        self.scaled = [float(x) for x in scaled]
        self.album_id = album_id
        self.genres = list(genres)

    @property
    def norm2(self) -> float:
        counts = {t: self.tokens.count(t) for t in self.tokens}
        token_part = sum(counts[t] for t in self.tokens)
        scaled_part = 0.0
        for x in self.scaled:
            scaled_part = scaled_part + x * x
        return float(token_part) + scaled_part

    def score(self) -> Column:
        tokens = F.array(*[F.lit(t) for t in self.tokens]).cast("array<string>")
        scaled = F.array(*[F.lit(x) for x in self.scaled])
        return cosine(tokens, scaled, F.lit(self.norm2), F.col("tokens"), F.col("scaled"))


def find_seed(features: DataFrame, track_id: str) -> Seed | None:
    """The seed's smallest-genre row and its non-empty genres; None when the track has no row."""
    rows = features.where(F.col("track_id") == F.lit(track_id))
    row = rows.groupBy("track_id").agg(
        F.min(F.struct("genres", "tokens", "scaled", "album_id")).alias("_s"),
        F.array_sort(F.collect_set(F.when(F.col("genres") != "", F.col("genres")))).alias("_g"),
    ).first()
    if row is None:
        return None
    s = row["_s"]
    return Seed(track_id, s["genres"], s["tokens"], s["scaled"], s["album_id"], row["_g"])


def _empty(features: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    scored = features.where(F.lit(False)).withColumn("score", F.lit(None).cast("double"))
    return scored.withColumn("rank", F.lit(None).cast("int")).select(*columns)


def cosine_scores(features: DataFrame, track_id: str) -> DataFrame:
    """Every feature row scored against the seed; no rows for an unknown seed."""
    seed = find_seed(features, track_id)
    if seed is None:
        return _empty(features, ("track_id", "genres", "score"))
    return features.select("track_id", "genres", seed.score().alias("score"))


def _shared_genre_rows(features: DataFrame, seed: Seed) -> DataFrame:
    """Per candidate track, its row with the smallest genre shared with the seed."""
    shared = features.where(F.col("genres").isin(seed.genres))
    return first_per_key(
        shared,
        keys=["track_id"],
        order=[F.col("genres")],
        ascending_cols=[],
        keep=["track_id", "genres", "album_id", "artist_name", "followers", "name", "link_image", "url",
              "preview", "tokens", "scaled"],
    )


def genre_candidates(features: DataFrame, track_id: str) -> DataFrame:
    """Tracks sharing a whole non-empty genre with the seed, each with its smallest shared genre."""
    seed = find_seed(features, track_id)
    if seed is None or not seed.genres:
        return _empty(features, ("track_id", "genres"))
    return _shared_genre_rows(features, seed).select("track_id", "genres")


def _ranked_result(scored: DataFrame, k: int, dedup: bool) -> DataFrame:
    order = [F.col("score").desc_nulls_last(), F.col("track_id").asc()]
    best = top_k(scored, order, k)
    if dedup:
        best = drop_repeats_small(best, ["name", "artist_name"], order)
    return rank_small(best, order).select(*RESULT_COLUMNS)


def similar_tracks(features: DataFrame, artist_tracks: DataFrame, track_id: str, album_id: str, k: int = 10) -> DataFrame:
    """Up to k similar tracks, title-deduped; the album's other tracks when the seed has no features."""
    seed = find_seed(features, track_id)
    if seed is None:
        from musiclake.plans.search import album_picks

        picks = album_picks(artist_tracks, track_id, album_id, k)
        return picks.select(
            "rank", "track_id", "artist_name", "followers", F.col("track_name").alias("name"), "link_image", "url",
            "preview", F.lit(None).cast("double").alias("score"),
        )
    if not seed.genres:
        return _empty(features, RESULT_COLUMNS)
    candidates = _shared_genre_rows(features, seed).where(F.col("track_id") != F.lit(track_id))
    return _ranked_result(candidates.withColumn("score", F.round(seed.score(), 6)), k, dedup=True)


def similar_tracks_with_seed(features: DataFrame, track_id: str, n: int = 5) -> DataFrame:
    """Top n by cosine, the seed included; five random album rows when the seed has no genre."""
    seed = find_seed(features, track_id)
    if seed is None:
        return _empty(features, RESULT_COLUMNS)
    if seed.genre == "":
        album_rows = features.where(F.col("album_id") == F.lit(seed.album_id)).withColumn(
            "_o", md5_order_key(F.lit(track_id), F.col("track_id"), F.col("genres"))
        )
        order = [F.col("_o").asc(), F.col("track_id").asc()]
        return rank_small(top_k(album_rows, order, 5), order).select(
            "rank", "track_id", "artist_name", "followers", "name", "link_image", "url", "preview",
            F.lit(None).cast("double").alias("score"),
        )
    scored = _shared_genre_rows(features, seed).withColumn("score", F.round(seed.score(), 6))
    return _ranked_result(scored, n, dedup=False)


def default_seed(features: DataFrame) -> tuple[str, str] | None:
    """(track id, album id) of the most popular artist's first track that has a genre."""
    order = [F.col("popularity").desc_nulls_last(), F.col("followers").desc_nulls_last(), F.col("track_id").asc()]
    row = top_k(features.where(F.col("genres") != ""), order, 1).select("track_id", "album_id").first()
    return None if row is None else (row["track_id"], row["album_id"])


def search_contains(features: DataFrame, title: str | None = None, artist: str | None = None, k: int = 5) -> DataFrame:
    """Five distinct rows whose title (or else artist name) contains the text, most-followed first."""
    if title:
        matched = features.where(F.lower("name").contains(F.lower(F.lit(title))))
    elif artist:
        matched = features.where(F.lower("artist_name").contains(F.lower(F.lit(artist))))
    else:
        raise ValueError("search_contains needs a title or an artist")
    rows = matched.select("artist_name", "name", "track_id", "genres", "followers", "popularity")
    firsts = first_per_key(
        rows,
        keys=["artist_name", "name", "track_id", "genres"],
        order=[-F.coalesce(F.col("followers").cast("long"), F.lit(-(1 << 40))),
               -F.coalesce(F.col("popularity").cast("long"), F.lit(-(1 << 40)))],
        ascending_cols=[],
        keep=["artist_name", "name", "track_id", "genres", "followers", "popularity"],
    )
    order = [
        F.col("followers").desc_nulls_last(),
        F.col("popularity").desc_nulls_last(),
        F.col("track_id").asc(),
        F.col("genres").asc(),
    ]
    return rank_small(top_k(firsts, order, k), order).select("rank", "artist_name", "name", "track_id", "genres")


# The same queries stated in SQL over the landing tables (DuckDB dialect), for the default seed.
def _cosine_sql(a_tokens: str, a_scaled: str, b_tokens: str, b_scaled: str) -> str:
    return (
        f"(coalesce(list_sum(list_transform({b_tokens}, lambda t: len(list_filter({a_tokens}, lambda x: x = t)))), 0)"
        f" + coalesce(list_sum(list_transform(list_zip({a_scaled}, {b_scaled}), lambda p: p[1] * p[2])), 0))"
    )


_SEED_CTE = (
    FEATURE_TABLE_CTE
    + f"""
, seed_pick AS (
  SELECT track_id AS s_track FROM feature_table WHERE genres <> ''
  ORDER BY popularity DESC NULLS LAST, followers DESC NULLS LAST, track_id LIMIT 1
), seed AS (
  SELECT f.track_id AS s_track, f.genres AS s_genre, f.album_id AS s_album, f.tokens AS s_tokens, f.scaled AS s_scaled,
         {_cosine_sql('f.tokens', 'f.scaled', 'f.tokens', 'f.scaled')} AS s_norm2
  FROM feature_table f JOIN seed_pick p ON f.track_id = p.s_track ORDER BY f.genres LIMIT 1
), seed_genres AS (
  SELECT DISTINCT f.genres FROM feature_table f JOIN seed_pick p ON f.track_id = p.s_track WHERE f.genres <> ''
), candidates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.track_id ORDER BY f.genres) AS rn
    FROM feature_table f WHERE f.genres IN (SELECT genres FROM seed_genres)
  ) WHERE rn = 1
), scored_candidates AS (
  SELECT c.*, s.s_track, s.s_genre, CASE WHEN s.s_norm2 = 0 OR n2 = 0 THEN NULL ELSE round(dot / (sqrt(s.s_norm2) * sqrt(n2)), 6) END AS score
  FROM (SELECT c.*, {_cosine_sql('s.s_tokens', 's.s_scaled', 'c.tokens', 'c.scaled')} AS dot,
               {_cosine_sql('c.tokens', 'c.scaled', 'c.tokens', 'c.scaled')} AS n2
        FROM candidates c, seed s) c, seed s
)
"""
)

COSINE_SCORES_SQL = layered(
    _SEED_CTE
    + f"""
SELECT track_id, genres, CASE WHEN s_norm2 = 0 OR n2 = 0 THEN NULL ELSE dot / (sqrt(s_norm2) * sqrt(n2)) END AS score
FROM (SELECT f.track_id, f.genres, s.s_norm2, {_cosine_sql('s.s_tokens', 's.s_scaled', 'f.tokens', 'f.scaled')} AS dot,
             {_cosine_sql('f.tokens', 'f.scaled', 'f.tokens', 'f.scaled')} AS n2
      FROM feature_table f, seed s)
"""
)

GENRE_CANDIDATES_SQL = layered(_SEED_CTE + "SELECT track_id, genres FROM candidates")

SIMILAR_TRACKS_SQL = layered(
    _SEED_CTE
    + """
, best AS (
  SELECT * FROM scored_candidates WHERE track_id <> s_track
  ORDER BY score DESC NULLS LAST, track_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, track_id) AS INTEGER) AS rank,
       track_id, artist_name, followers, name, link_image, url, preview, score
FROM (SELECT *, row_number() OVER (PARTITION BY name, artist_name ORDER BY score DESC NULLS LAST, track_id) AS d
      FROM best) WHERE d = 1
"""
)

SIMILAR_TRACKS_WITH_SEED_SQL = layered(
    _SEED_CTE
    + """
, scored_part AS (
  SELECT * FROM scored_candidates WHERE s_genre <> '' ORDER BY score DESC NULLS LAST, track_id LIMIT 5
), album_part AS (
  SELECT f.*, CAST(NULL AS DOUBLE) AS score, md5(s.s_track || ':' || f.track_id || ':' || f.genres) AS o
  FROM feature_table f, seed s WHERE s.s_genre = '' AND f.album_id = s.s_album ORDER BY o, f.track_id LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, track_id) AS INTEGER) AS rank,
       track_id, artist_name, followers, name, link_image, url, preview, score FROM scored_part
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY o, track_id) AS INTEGER), track_id, artist_name, followers, name,
       link_image, url, preview, score FROM album_part
"""
)

SEARCH_CONTAINS_SQL = layered(
    FEATURE_TABLE_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST, track_id, genres)
            AS INTEGER) AS rank, artist_name, name, track_id, genres
FROM (SELECT DISTINCT artist_name, name, track_id, genres, followers, popularity FROM feature_table
      WHERE contains(lower(name), lower('a'))
      ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST, track_id, genres LIMIT 5)
"""
)

"""Catalogue statistics over the track summary, silver and gold tables.

Every ranking here is a grouped aggregate (partial aggregation before the
shuffle) followed by a top-k, so the only single-task step sees k rows.
Ties always end with a key so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.operators.ranking import rank_small, top_k
from musiclake.plans.layers_sql import layered
from musiclake.plans.summary import MODEL_INPUT_COLUMNS, TRACK_SUMMARY_COLUMNS


def most_followed(track_summary: DataFrame) -> DataFrame:
    """Distinct artist names of the summary rows with the largest follower count."""
    top = track_summary.agg(F.max("followers").alias("_max"))
    # One row by construction, so broadcasting it is bounded.
    return (
        track_summary.join(F.broadcast(top), F.col("followers") == F.col("_max"))
        .select("artist_name")
        .distinct()
    )


def _top_groups(df: DataFrame, group: str, value, name: str, k: int) -> DataFrame:
    grouped = df.groupBy(group).agg(value.alias(name))
    order = [F.col(name).desc_nulls_last(), F.col(group).asc_nulls_last()]
    return rank_small(top_k(grouped, order, k), order).select("rank", group, name)


def artist_row_counts(track_summary: DataFrame, k: int = 10) -> DataFrame:
    """Top artist names by summary rows (tracks times genres)."""
    return _top_groups(track_summary, "artist_name", F.count(F.lit(1)), "count", k)


def artist_mean_followers(track_summary: DataFrame, k: int = 10) -> DataFrame:
    """Top artist names by mean followers over their summary rows."""
    return _top_groups(track_summary, "artist_name", F.avg(F.col("followers").cast("double")), "followers", k)


def genre_mean_popularity(track_summary: DataFrame, k: int = 10) -> DataFrame:
    """Top genres by mean artist popularity, weighted by track rows."""
    return _top_groups(track_summary, "genres", F.avg(F.col("popularity").cast("double")), "avg_popularity", k)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column (NaN is not null), one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], list(df.columns), "column", "nulls")


def table_shape(frames: dict[str, DataFrame], widths: dict[str, int]) -> DataFrame:
    """Row count and declared column count of each named frame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(widths[name]).alias("columns")
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_genres(model_input: DataFrame) -> DataFrame:
    """Distinct genre values, counting a missing genre as one more value."""
    return model_input.select("genres").distinct().agg(F.count(F.lit(1)).alias("n"))


def top_genres(track_summary: DataFrame, k: int = 5) -> DataFrame:
    """Genres with the most distinct tracks (non-null, non-empty genres)."""
    named = track_summary.where(F.col("genres").isNotNull() & (F.col("genres") != ""))
    # Dedup (genre, track) pairs first: a partial aggregate, safe for a genre holding most rows.
    pairs = named.select("genres", "track_id").where(F.col("track_id").isNotNull()).distinct()
    return _top_groups(pairs, "genres", F.count(F.lit(1)), "tracks", k)


def albums_by_year(silver_album: DataFrame) -> DataFrame:
    """Albums released per year, in the eras before 2000 and from 2000 on."""
    year = F.year("release_date")
    return (
        silver_album.where(F.col("release_date").isNotNull())
        .groupBy(year.alias("year"))
        .agg(F.count(F.lit(1)).alias("albums"))
        .select(
            "year",
            F.when(F.col("year") < 2000, F.lit("before 2000")).otherwise(F.lit("2000 and after")).alias("era"),
            "albums",
        )
    )


def artist_longevity(silver_album: DataFrame, dim_artist: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the widest span of album release years."""
    spans = (
        silver_album.where(F.col("artist_id").isNotNull() & F.col("release_date").isNotNull())
        .groupBy("artist_id")
        .agg(F.min(F.year("release_date")).alias("first_year"), F.max(F.year("release_date")).alias("last_year"))
        .withColumn("span", F.col("last_year") - F.col("first_year"))
    )
    order = [F.col("span").desc(), F.col("artist_id").asc()]
    best = rank_small(top_k(spans, order, k), order)
    names = dim_artist.select(F.col("id").alias("artist_id"), F.col("name"))
    # At most k rows on the left: broadcast it and stream the artist dimension.
    return F.broadcast(best).join(names, "artist_id", "left").select(
        "rank", "artist_id", "name", "first_year", "last_year", "span"
    )


def top_artists(dim_artist: DataFrame, by: str, k: int) -> DataFrame:
    """The k artists with the largest `by` (popularity or followers); ties by id."""
    order = [F.col(by).desc_nulls_last(), F.col("id").asc_nulls_last()]
    return rank_small(top_k(dim_artist, order, k), order).select("rank", "id", "name", by)


# 1% of the 32-bit hash space.
SAMPLE_THRESHOLD = 42949673


def sample_rows(model_input: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable ~1% sample keyed on md5(seed:track_id:genres); equal rows go together."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("track_id"), F.coalesce(F.col("genres"), F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return model_input.where(bucket < F.lit(SAMPLE_THRESHOLD)).select("track_id", "genres", "artist_name", "name")


def approx_distinct_counts(columns: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one row per named column.

    Each estimate is a fixed-size sketch merged across partitions, so the cost
    does not depend on how many distinct values there are.
    """
    parts = [
        df.agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias("estimate")).select(
            F.lit(item).alias("item"), "estimate"
        )
        for item, (df, col) in columns.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_followers_quantiles(dim_artist: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate follower quantiles (rank error about 1/accuracy of the count)."""
    pct = F.percentile_approx(F.col("followers"), list(qs), accuracy)
    one = dim_artist.where(F.col("followers").isNotNull()).agg(pct.alias("_v"))
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("followers")))
        .alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.followers").cast("int").alias("followers"))


TRACK_SUMMARY_WIDTH = len(TRACK_SUMMARY_COLUMNS)
MODEL_INPUT_WIDTH = len(MODEL_INPUT_COLUMNS)


# The same statistics stated in SQL over the landing tables (DuckDB dialect).
MOST_FOLLOWED_SQL = layered(
    "SELECT DISTINCT artist_name FROM track_summary WHERE followers = (SELECT max(followers) FROM track_summary)"
)


def _top_groups_sql(source: str, group: str, value: str, name: str, k: int) -> str:
    return layered(
        f"""
SELECT CAST(row_number() OVER (ORDER BY {name} DESC NULLS LAST, {group} ASC NULLS LAST) AS INTEGER) AS rank,
       {group}, {name}
FROM (SELECT {group}, {value} AS {name} FROM {source} GROUP BY {group}
      ORDER BY {name} DESC NULLS LAST, {group} ASC NULLS LAST LIMIT {k})
"""
    )


ARTIST_ROW_COUNTS_SQL = _top_groups_sql("track_summary", "artist_name", "count(*)", '"count"', 10)
ARTIST_MEAN_FOLLOWERS_SQL = _top_groups_sql(
    "track_summary", "artist_name", "avg(CAST(followers AS DOUBLE))", "followers", 10
)
GENRE_MEAN_POPULARITY_SQL = _top_groups_sql(
    "track_summary", "genres", "avg(CAST(popularity AS DOUBLE))", "avg_popularity", 10
)
TOP_GENRES_SQL = _top_groups_sql(
    "(SELECT * FROM track_summary WHERE genres IS NOT NULL AND genres <> '' AND track_id IS NOT NULL)",
    "genres",
    "count(DISTINCT track_id)",
    "tracks",
    5,
)
DISTINCT_GENRES_SQL = layered("SELECT count(*) AS n FROM (SELECT DISTINCT genres FROM model_input)")
NULL_PROFILE_SQL = layered(
    "SELECT * FROM (UNPIVOT (SELECT "
    + ", ".join(f'count(*) - count("{c}") AS "{c}"' for c in TRACK_SUMMARY_COLUMNS)
    + ' FROM track_summary) ON COLUMNS(*) INTO NAME "column" VALUE nulls)'
)
TABLE_SHAPE_SQL = layered(
    f"SELECT 'track_summary' AS \"table\", count(*) AS rows, {TRACK_SUMMARY_WIDTH} AS columns FROM track_summary "
    f"UNION ALL SELECT 'model_input', count(*), {MODEL_INPUT_WIDTH} FROM model_input"
)
ALBUMS_BY_YEAR_SQL = layered(
    """
SELECT CAST(year(release_date) AS INTEGER) AS year,
       CASE WHEN year(release_date) < 2000 THEN 'before 2000' ELSE '2000 and after' END AS era,
       count(*) AS albums
FROM silver_album WHERE release_date IS NOT NULL GROUP BY 1, 2
"""
)
ARTIST_LONGEVITY_SQL = layered(
    """
, spans AS (
  SELECT artist_id, CAST(min(year(release_date)) AS INTEGER) AS first_year,
         CAST(max(year(release_date)) AS INTEGER) AS last_year
  FROM silver_album WHERE artist_id IS NOT NULL AND release_date IS NOT NULL GROUP BY artist_id
), best AS (
  SELECT *, last_year - first_year AS span FROM spans ORDER BY span DESC, artist_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY span DESC, artist_id) AS INTEGER) AS rank, b.artist_id, d.name,
       first_year, last_year, span
FROM best b LEFT JOIN dim_artist d ON d.id = b.artist_id
"""
)


def _top_artists_sql(by: str, k: int) -> str:
    return layered(
        f"""
SELECT CAST(row_number() OVER (ORDER BY {by} DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, {by}
FROM (SELECT * FROM dim_artist ORDER BY {by} DESC NULLS LAST, id LIMIT {k})
"""
    )


TOP_ARTISTS_POPULARITY_SQL = _top_artists_sql("popularity", 100)
TOP_ARTISTS_FOLLOWERS_SQL = _top_artists_sql("followers", 10)
SAMPLE_ROWS_SQL = layered(
    """
SELECT track_id, genres, artist_name, name FROM model_input
WHERE ('0x' || substr(md5('42:' || track_id || ':' || coalesce(genres, '')), 1, 8))::BIGINT < 42949673
"""
)

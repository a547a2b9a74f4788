"""Recommender features: genre tokens, vocabulary, scaled audio features, vectors.

The feature table keeps a row's genre tokens and its ten scaled values as two
arrays instead of one dense vector. A cosine between two rows then needs no
vocabulary-wide vector: the token part of the dot product is the number of
equal token pairs, and the rest is a ten-term sum. Both are SQL higher-order
functions, evaluated in the JVM with no Python worker involved.

Column statistics (min, max, mean, deviation) come from one aggregate that
yields exactly one row; its numbers enter the row-wise projection as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musiclake.operators.ranking import with_global_rank
from musiclake.plans.layers_sql import layered
from musiclake.plans.summary import MODEL_FEATURES

FEATURE_TABLE_COLUMNS = (
    "album_id",
    "artist_name",
    "genres",
    "followers",
    "popularity",
    "link_image",
    "url",
    "track_id",
    "name",
    "preview",
    "tokens",
    "scaled",
)


def genre_token_array(genres: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces stay except trailing ones; '' gives [''] and text made only
    of white space gives [].
    """
    lowered = F.lower(genres)
    trimmed = F.regexp_replace(lowered, r"\s+$", "")
    return (
        F.when(genres == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s", -1))
    )


def genre_tokens(model_input: DataFrame) -> DataFrame:
    genres = F.coalesce(F.col("genres"), F.lit(""))
    return model_input.select("track_id", genres.alias("genres"), genre_token_array(genres).alias("tokens"))


def genre_counts(tokens: DataFrame) -> DataFrame:
    """The vocabulary: each token's total count and its index (count desc, token asc)."""
    totals = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    ranked = with_global_rank(totals, [F.col("total").desc(), F.col("token").asc()], name="_pos")
    return ranked.select("token", "total", (F.col("_pos") - 1).alias("index"))


def _stat_values(df: DataFrame, columns: Sequence[str], aggs: dict[str, callable]) -> dict[str, float | None]:
    """One aggregate pass; its single row comes back as plain numbers."""
    row = df.agg(*[fn(F.col(c).cast("double")).alias(f"{name}_{c}") for c in columns for name, fn in aggs.items()]).first()
    return row.asDict() if row is not None else {}


def min_max_scaled(df: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add `_mm_<c>`: (x - min) / (max - min) over all rows, 0 when max equals min.

    The minima and maxima come from one aggregate and enter the projection as
    literals, so scaling is a narrow, code-generated step with no join.
    """
    stats = _stat_values(df, columns, {"min": F.min, "max": F.max})
    out = df
    for c in columns:
        lo, hi = stats.get(f"min_{c}"), stats.get(f"max_{c}")
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(lo)) / (F.lit(hi) - F.lit(lo))
        out = out.withColumn(f"_mm_{c}", scaled)
    return out


def means_and_deviations(df: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each column."""
    stats = _stat_values(df, columns, {"mean": F.avg, "sd": F.stddev_samp})
    return {c: (stats.get(f"mean_{c}"), stats.get(f"sd_{c}")) for c in columns}


def z_scored(df: DataFrame, columns: Sequence[str] = MODEL_FEATURES, stats: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add `_z_<c>`: (x - mean) / sample deviation, 0 when the deviation is 0 or undefined.

    `stats` may pass means and deviations taken from other rows.
    """
    stats = stats or means_and_deviations(df, columns)
    out = df
    for c in columns:
        mean, sd = stats[c]
        x = F.col(c).cast("double")
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"_z_{c}", z)
    return out


def min_max_scale(model_input: DataFrame) -> DataFrame:
    scaled = min_max_scaled(model_input)
    return scaled.select("track_id", "genres", *[F.col(f"_mm_{c}").alias(c) for c in MODEL_FEATURES])


def z_score(model_input: DataFrame) -> DataFrame:
    scored = z_scored(model_input)
    return scored.select("track_id", "genres", *[F.col(f"_z_{c}").alias(c) for c in MODEL_FEATURES])


def feature_table(model_input: DataFrame) -> DataFrame:
    """The similar-track feature table: one row per model-input row."""
    scaled = min_max_scaled(model_input)
    genres = F.coalesce(F.col("genres"), F.lit(""))
    return scaled.select(
        "album_id",
        "artist_name",
        genres.alias("genres"),
        "followers",
        "popularity",
        "link_image",
        "url",
        "track_id",
        "name",
        F.coalesce(F.col("preview"), F.lit("")).alias("preview"),
        genre_token_array(genres).alias("tokens"),
        F.array(*[F.col(f"_mm_{c}") for c in MODEL_FEATURES]).alias("scaled"),
    )


def assemble_features(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Dense vectors: per-token counts at their vocabulary index, then the ten scaled values.

    Each row's tokens are looked up in the vocabulary with an equi-join (the
    vocabulary is small, so AQE broadcasts it from its runtime size) and
    regrouped per row; rows are numbered on a checkpoint so the numbering is
    stable across both uses. The vector width is the vocabulary size.
    """
    width = vocabulary.count()
    numbered = features.select("track_id", "genres", "tokens", "scaled").withColumn(
        "_row", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    indices = (
        numbered.select("_row", F.explode("tokens").alias("token"))
        .join(vocabulary.select("token", "index"), "token")
        .groupBy("_row")
        .agg(F.collect_list("index").alias("_idx"))
    )
    joined = numbered.join(indices, "_row", "left")
    positions = F.sequence(F.lit(0), F.lit(width - 1)) if width > 0 else F.array().cast("array<int>")
    idx = F.coalesce(F.col("_idx"), F.array().cast("array<int>"))
    counts = F.transform(positions, lambda i: F.size(F.filter(idx, lambda x: x == i)).cast("double"))
    return joined.select("track_id", "genres", F.concat(counts, F.col("scaled")).alias("features"))


# Cosine over (tokens, scaled) pairs.
def _token_dot(a: Column, b: Column) -> Column:
    """Dot product of the token-count vectors of two token lists."""
    return F.aggregate(b, F.lit(0).cast("long"), lambda acc, t: acc + F.size(F.filter(a, lambda s: s == t)))


def _scaled_dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(tokens: Column, scaled: Column) -> Column:
    return _token_dot(tokens, tokens).cast("double") + _scaled_dot(scaled, scaled)


def cosine(seed_tokens: Column, seed_scaled: Column, seed_norm2: Column, tokens: Column, scaled: Column) -> Column:
    """Cosine of two rows' vectors; null when either has length 0."""
    dot = _token_dot(seed_tokens, tokens).cast("double") + _scaled_dot(seed_scaled, scaled)
    norm2 = squared_norm(tokens, scaled)
    return F.when((seed_norm2 == 0) | (norm2 == 0), F.lit(None).cast("double")).otherwise(
        dot / (F.sqrt(seed_norm2) * F.sqrt(norm2))
    )


# The same features stated in SQL over the landing tables (DuckDB dialect).
_TOKENS_SQL = """CASE WHEN g = '' THEN [''] WHEN regexp_replace(lower(g), '\\s+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(g), '\\s+$', ''), '\\s') END"""

GENRE_TOKENS_CTE = f"""
, genre_tokens AS (
  SELECT track_id, g AS genres, {_TOKENS_SQL} AS tokens
  FROM (SELECT *, coalesce(genres, '') AS g FROM model_input)
)
"""

GENRE_COUNTS_CTE = """
, genre_counts AS (
  SELECT token, total, CAST(row_number() OVER (ORDER BY total DESC, token) - 1 AS INTEGER) AS index
  FROM (SELECT token, count(*) AS total FROM (SELECT unnest(tokens) AS token FROM genre_tokens) GROUP BY token)
)
"""


MIN_MAX_CTE = f"""
, min_max AS (
  SELECT track_id, genres, {', '.join(f'{c}_s AS {c}' for c in MODEL_FEATURES)}
  FROM (SELECT m.track_id, m.genres,
        {', '.join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE (CAST(m.{c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_s" for c in MODEL_FEATURES)}
        FROM model_input m,
             (SELECT {', '.join(f'min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}' for c in MODEL_FEATURES)}
              FROM model_input))
)
"""

Z_SCORE_CTE = f"""
, z_score AS (
  SELECT track_id, genres, {', '.join(f'{c}_z AS {c}' for c in MODEL_FEATURES)}
  FROM (SELECT m.track_id, m.genres,
        {', '.join(f"CASE WHEN sd_{c} IS NULL OR sd_{c} = 0 OR isnan(sd_{c}) THEN 0.0 ELSE (CAST(m.{c} AS DOUBLE) - mu_{c}) / sd_{c} END AS {c}_z" for c in MODEL_FEATURES)}
        FROM model_input m,
             (SELECT {', '.join(f'avg(CAST({c} AS DOUBLE)) AS mu_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS sd_{c}' for c in MODEL_FEATURES)}
              FROM model_input))
)
"""

FEATURE_TABLE_CTE = f"""
, feature_table AS (
  SELECT m.album_id, m.artist_name, coalesce(m.genres, '') AS genres, m.followers, m.popularity, m.link_image,
         m.url, m.track_id, m.name, coalesce(m.preview, '') AS preview,
         (SELECT {_TOKENS_SQL} FROM (SELECT coalesce(m.genres, '') AS g)) AS tokens,
         [{', '.join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE (CAST(m.{c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END" for c in MODEL_FEATURES)}] AS scaled
  FROM model_input m,
       (SELECT {', '.join(f'min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}' for c in MODEL_FEATURES)}
        FROM model_input)
)
"""

GENRE_TOKENS_SQL = layered(GENRE_TOKENS_CTE + "SELECT * FROM genre_tokens")
GENRE_COUNTS_SQL = layered(GENRE_TOKENS_CTE + GENRE_COUNTS_CTE + "SELECT * FROM genre_counts")
MIN_MAX_SCALE_SQL = layered(MIN_MAX_CTE + "SELECT * FROM min_max")
Z_SCORE_SQL = layered(Z_SCORE_CTE + "SELECT * FROM z_score")
RECOMMENDER_FEATURE_BUILD_SQL = layered(FEATURE_TABLE_CTE + "SELECT * FROM feature_table")

ASSEMBLE_FEATURES_SQL = layered(
    GENRE_TOKENS_CTE
    + GENRE_COUNTS_CTE
    + FEATURE_TABLE_CTE
    + """
, numbered AS (SELECT *, row_number() OVER () AS rid FROM feature_table)
, indexed AS (
  SELECT rid, list(g.index) AS idx
  FROM (SELECT rid, unnest(tokens) AS token FROM numbered) u JOIN genre_counts g ON g.token = u.token
  GROUP BY rid
)
SELECT n.track_id, n.genres,
       list_concat(
         list_transform(range(0, (SELECT count(*) FROM genre_counts)),
                        lambda i: CAST(len(list_filter(coalesce(x.idx, []::INTEGER[]), lambda v: v = i)) AS DOUBLE)),
         n.scaled) AS features
FROM numbered n LEFT JOIN indexed x ON x.rid = n.rid
"""
)

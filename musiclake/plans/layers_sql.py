"""The catalogue's layers restated as plain SQL (DuckDB dialect) over the landing tables.

`LAYERS_SQL` is a WITH clause defining the bronze history, silver, gold and
query-base relations under the same names the Spark builds use. Query modules
append a final SELECT to state what a query returns in a second, independent
form; tests run both and compare. Window-based dedups are used here on
purpose: they state the rule directly, while the Spark plans use aggregates
that scale past hot keys.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_MDY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_YMD = r"([0-9]{4})(-([0-9]{2})(-([0-9]{2}))?)?"


def lenient_int_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    d = f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def iso_date_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def release_date_sql(c: str) -> str:
    mdy_y = f"regexp_extract({c}, '^{_MDY}$', 3)"
    mdy = (
        f"TRY_CAST({mdy_y} || '-' || lpad(regexp_extract({c}, '^{_MDY}$', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({c}, '^{_MDY}$', 2), 2, '0') AS DATE)"
    )
    ymd_y = f"regexp_extract({c}, '^{_YMD}$', 1)"
    ymd = (
        f"TRY_CAST({ymd_y} || '-' || coalesce(nullif(regexp_extract({c}, '^{_YMD}$', 3), ''), '01') || '-' || "
        f"coalesce(nullif(regexp_extract({c}, '^{_YMD}$', 5), ''), '01') AS DATE)"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_MDY}') AND {mdy_y} <> '0000' THEN {mdy} "
        f"WHEN regexp_full_match({c}, '{_YMD}') AND {ymd_y} <> '0000' THEN {ymd} END)"
    )


def json_url_sql(c: str) -> str:
    j = f"(CASE WHEN {c} LIKE '{{''%' THEN replace({c}, '''', '\"') ELSE {c} END)"
    return f"(CASE WHEN json_valid({j}) THEN json_extract_string({j}, '$.spotify') END)"


FEATURES_SQL = (
    "danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, "
    "liveness, valence, tempo, time_signature"
)


def _order(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


_ARTIST_COLS = "id, name, genres, followers, popularity, link_image, url"
_ALBUM_COLS = (
    "artist, artist_id, id, name, type, label, popularity, release_date, release_date_precision, "
    "total_tracks, copyrights, url, link_image"
)
_TRACK_COLS = "album_id, album_name, id, name, track_number, disc_number, duration_ms, explicit, url, restriction, preview"
_FEATURE_COLS = "id, " + FEATURES_SQL

LAYERS_SQL = f"""
WITH
bronze_artist AS (
  SELECT artist_id, artist_name, string_split(genres, ',') AS genres,
         {lenient_int_sql('followers')} AS followers, {lenient_int_sql('popularity')} AS popularity,
         artist_image, artist_type, {json_url_sql('external_url')} AS external_url, href, artist_uri,
         {iso_date_sql('execution_date')} AS execution_date
  FROM landing_artist WHERE {iso_date_sql('execution_date')} IS NOT NULL
),
bronze_album AS (
  SELECT artist, artist_id, album_id, name, type, string_split(genres, ',') AS genres, label,
         {lenient_int_sql('popularity')} AS popularity, available_markets,
         {release_date_sql('release_date')} AS release_date, release_date_precision,
         {lenient_int_sql('total_tracks')} AS total_tracks, copyrights, restrictions, external_url,
         href, image, uri, {iso_date_sql('execution_date')} AS execution_date
  FROM landing_album WHERE {iso_date_sql('execution_date')} IS NOT NULL
),
bronze_track AS (
  SELECT * EXCLUDE (execution_date, landed_at), {iso_date_sql('execution_date')} AS execution_date
  FROM landing_track WHERE {iso_date_sql('execution_date')} IS NOT NULL
),
bronze_track_feature AS (
  SELECT * EXCLUDE (execution_date, landed_at), {iso_date_sql('execution_date')} AS execution_date
  FROM landing_track_feature WHERE {iso_date_sql('execution_date')} IS NOT NULL
),
silver_artist_one AS (
  SELECT {_ARTIST_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, {_order(_ARTIST_COLS)}) AS rn
    FROM (SELECT artist_id AS id, artist_name AS name, genres, coalesce(followers, 0) AS followers,
                 coalesce(popularity, 0) AS popularity, artist_image AS link_image, external_url AS url,
                 execution_date
          FROM bronze_artist WHERE artist_id IS NOT NULL)
  ) WHERE rn = 1
),
silver_artist AS (
  SELECT id, name, regexp_replace(g, '^\\s+', '') AS genres, followers, popularity, link_image, url
  FROM silver_artist_one
  CROSS JOIN unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN [NULL]::VARCHAR[] ELSE genres END) AS t(g)
),
silver_album AS (
  SELECT {_ALBUM_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, {_order(_ALBUM_COLS)}) AS rn
    FROM (SELECT artist, artist_id, album_id AS id, name, type, label, coalesce(popularity, 0) AS popularity,
                 release_date, release_date_precision, coalesce(total_tracks, 0) AS total_tracks, copyrights,
                 external_url AS url, image AS link_image, execution_date
          FROM bronze_album WHERE album_id IS NOT NULL)
  ) WHERE rn = 1
),
silver_track AS (
  SELECT {_TRACK_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, {_order(_TRACK_COLS)}) AS rn
    FROM (SELECT album_id, album_name, track_id AS id, name, track_number, disc_number, duration_ms, explicit,
                 external_urls AS url, coalesce(restrictions, 'None') AS restriction, preview_url AS preview,
                 execution_date
          FROM bronze_track WHERE track_id IS NOT NULL)
  ) WHERE rn = 1
),
silver_track_feature AS (
  SELECT {_FEATURE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, {_order(_FEATURE_COLS)}) AS rn
    FROM (SELECT track_id AS id, {FEATURES_SQL}, execution_date
          FROM bronze_track_feature WHERE track_id IS NOT NULL)
  ) WHERE rn = 1
),
dim_genres AS (
  SELECT 'gns' || CAST(row_number() OVER (ORDER BY genres) - 1 AS VARCHAR) AS id, genres
  FROM (SELECT DISTINCT genres FROM silver_artist WHERE genres IS NOT NULL)
),
dim_artist AS (
  SELECT DISTINCT id, name, followers, popularity, link_image, url FROM silver_artist
),
dim_artist_genres AS (
  SELECT a.id AS artist_id, g.id AS genres_id FROM silver_artist a LEFT JOIN dim_genres g ON a.genres = g.genres
),
dim_album AS (
  SELECT id, name, type, label, popularity, release_date, copyrights, url, link_image FROM silver_album
),
fact_track AS (
  SELECT t.id AS track_id, a.artist_id, t.album_id, t.name, t.track_number, t.disc_number, t.duration_ms,
         t.explicit, t.url, t.restriction, t.preview
  FROM silver_track t JOIN silver_album a ON t.album_id = a.id
),
artist_tracks AS (
  SELECT a.name AS artist_name, a.popularity, a.followers, a.link_image, f.url, f.track_id,
         f.name AS track_name, f.preview, f.album_id, f.artist_id
  FROM fact_track f JOIN dim_artist a ON f.artist_id = a.id
),
artist_albums AS (
  SELECT ar.id AS artist_id, ar.name AS artist_name, al.id AS album_id, al.name AS album_name, ar.genres,
         ar.followers, ar.popularity, ar.link_image, al.type AS album_type, al.total_tracks, al.release_date,
         al.release_date_precision
  FROM silver_artist ar JOIN silver_album al ON al.artist_id = ar.id
),
track_features AS (
  SELECT t.album_id, t.id AS track_id, t.name, t.preview, t.url,
         f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
         f.instrumentalness, f.liveness, f.valence, f.tempo, f.time_signature
  FROM silver_track t LEFT JOIN silver_track_feature f ON f.id = t.id
),
track_summary AS (
  SELECT a.album_id, a.artist_id, a.artist_name, a.genres, a.followers, a.popularity, a.link_image,
         a.total_tracks, a.release_date, t.track_id, t.name, t.preview, t.url,
         t.danceability, t.energy, t.key, t.loudness, t.mode, t.speechiness, t.acousticness,
         t.instrumentalness, t.liveness, t.valence, t.tempo
  FROM artist_albums a JOIN track_features t ON a.album_id = t.album_id
),
model_input AS (
  SELECT album_id, artist_id, artist_name, genres, followers, popularity, link_image, track_id, name, preview,
         url, danceability, energy, key, loudness, speechiness, acousticness, instrumentalness, liveness,
         valence, tempo
  FROM track_summary
  WHERE name IS NOT NULL
    AND NOT (danceability IS NULL OR isnan(danceability)) AND NOT (energy IS NULL OR isnan(energy))
    AND key IS NOT NULL AND NOT (loudness IS NULL OR isnan(loudness))
    AND NOT (speechiness IS NULL OR isnan(speechiness)) AND NOT (acousticness IS NULL OR isnan(acousticness))
    AND NOT (instrumentalness IS NULL OR isnan(instrumentalness))
    AND NOT (liveness IS NULL OR isnan(liveness)) AND NOT (valence IS NULL OR isnan(valence))
    AND NOT (tempo IS NULL OR isnan(tempo))
)
"""


def layered(select: str) -> str:
    """A full statement: the layer definitions followed by `select`."""
    return LAYERS_SQL + select

"""Ingest: turn fetched chart pages and API responses into landing records.

Pages and responses arrive as rows of text. Each transform here parses with
built-in functions (`regexp_extract_all` for chart HTML, `from_json` with a
declared schema for API bodies) and flattens with `explode`/`inline`, so
parsing runs inside the JVM, partitioned like the input. Nothing is fetched
here; fetching stays with the crawler that fills the response tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from musiclake.functions.scalars import HTML_ENTITIES, cell_text, html_text, iso_date
from musiclake.plans.layers_sql import iso_date_sql

_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"

RANKING_COLUMNS = ("page_id", "pos", "artist", "execution_date")


def _cell(cells: Column, index: Column) -> Column:
    return F.when(index > 0, cell_text(F.try_element_at(cells, index.cast("int"))))


def ranking_extract(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's first table, with its Pos and Artist cells.

    Header cells of the table's first row locate the two columns, so their
    order may vary. `row` keeps the row's position for a stable order.
    """
    table = F.regexp_extract("html", _TABLE, 1)
    rows = pages.select(
        "page_id",
        F.col("run_date").alias("execution_date"),
        F.regexp_extract_all(table, F.lit(_ROW), 1).alias("_rows"),
    )
    header = F.transform(F.regexp_extract_all(F.try_element_at("_rows", F.lit(1)), F.lit(_CELL), 1), html_text)
    located = rows.select(
        "page_id",
        "execution_date",
        F.array_position(header, "Pos").alias("_pos_at"),
        F.array_position(header, "Artist").alias("_artist_at"),
        F.posexplode(F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(0)))).alias("row", "_html"),
    )
    cells = F.regexp_extract_all("_html", F.lit(_CELL), 1)
    return located.select(
        "page_id",
        _cell(cells, F.col("_pos_at")).alias("pos"),
        _cell(cells, F.col("_artist_at")).alias("artist"),
        "execution_date",
        "row",
    )


def new_artist_names(
    pages: DataFrame, landing_artist: DataFrame, run_date: str | None = None, limit: int = 3000
) -> DataFrame:
    """Chart names never seen before their page's run date; the first `limit` per day.

    History for a day is every name on pages of earlier run dates and every
    landed artist name with an earlier ISO run date, compared exactly. Instead
    of an anti join per day, each name's first-seen date is one aggregate over
    all history; a row is new when that date is not before its own day. This
    serves one day (`run_date`) or every day at once, as one job. Repeats
    within a day stay. The per-day limit is the crawler's daily budget.
    """
    extracted = ranking_extract(pages).withColumn("_day", iso_date("execution_date"))
    landed = landing_artist.select(F.col("artist_name").alias("artist"), iso_date("execution_date").alias("_day"))
    first_seen = extracted.select("artist", "_day").unionByName(landed).dropna().groupBy("artist").agg(F.min("_day").alias("_first"))
    candidates = extracted.where(F.col("_day").isNotNull())
    if run_date is not None:
        candidates = candidates.where(F.col("execution_date") == F.lit(run_date))
    return first_new_rows(candidates, first_seen, limit)


def first_new_rows(candidates: DataFrame, first_seen: DataFrame, limit: int = 3000) -> DataFrame:
    """Each day's first `limit` chart rows (with `_day`) whose name wasn't seen (artist, _first) before that day.

    A day is ranked in hashed parts first, so the task that ranks the whole day
    gets at most `limit` rows from each part.
    """
    fresh = candidates.join(first_seen, "artist", "left").where(
        F.col("_first").isNull() | (F.col("_first") >= F.col("_day"))
    )
    order = [F.col("page_id").asc(), F.col("pos").try_cast("int").asc_nulls_last(), F.col("row").asc()]
    fresh = fresh.withColumn("_part", F.pmod(F.xxhash64("page_id", "row"), F.lit(64)))
    for keys in (["execution_date", "_part"], ["execution_date"]):
        fresh = fresh.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_n") <= limit)
    return fresh.select(*RANKING_COLUMNS)


# API response schemas: only the fields the landing records use.
_URLS = T.MapType(T.StringType(), T.StringType())
_IMAGES = T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))
_REASON = T.StructType([T.StructField("reason", T.StringType())])

ARTIST_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField(
            "artists",
            T.StructType(
                [
                    T.StructField(
                        "items",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("genres", T.ArrayType(T.StringType())),
                                    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
                                    T.StructField("popularity", T.LongType()),
                                    T.StructField("images", _IMAGES),
                                    T.StructField("type", T.StringType()),
                                    T.StructField("external_urls", _URLS),
                                    T.StructField("href", T.StringType()),
                                    T.StructField("uri", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

ALBUM_LISTING_SCHEMA = T.StructType(
    [T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())])))]
)

TRACK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("track_number", T.IntegerType()),
        T.StructField("disc_number", T.IntegerType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("available_markets", T.ArrayType(T.StringType())),
        T.StructField("external_urls", _URLS),
        T.StructField("href", T.StringType()),
        T.StructField("restrictions", _REASON),
        T.StructField("preview_url", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("is_local", T.BooleanType()),
        T.StructField("type", T.StringType()),
    ]
)

ALBUM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField(
            "artists",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("available_markets", T.ArrayType(T.StringType())),
        T.StructField("release_date", T.StringType()),
        T.StructField("release_date_precision", T.StringType()),
        T.StructField("total_tracks", T.LongType()),
        T.StructField("copyrights", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
        T.StructField("restrictions", _REASON),
        T.StructField("external_urls", _URLS),
        T.StructField("href", T.StringType()),
        T.StructField("images", _IMAGES),
        T.StructField("uri", T.StringType()),
        T.StructField("tracks", T.StructType([T.StructField("items", T.ArrayType(TRACK_SCHEMA))])),
    ]
)

ALBUM_BATCH_SCHEMA = T.StructType([T.StructField("albums", T.ArrayType(ALBUM_SCHEMA))])

FEATURE_FIELDS = (
    ("danceability", T.FloatType()),
    ("energy", T.FloatType()),
    ("key", T.IntegerType()),
    ("loudness", T.FloatType()),
    ("mode", T.IntegerType()),
    ("speechiness", T.FloatType()),
    ("acousticness", T.FloatType()),
    ("instrumentalness", T.FloatType()),
    ("liveness", T.FloatType()),
    ("valence", T.FloatType()),
    ("tempo", T.FloatType()),
    ("time_signature", T.IntegerType()),
)

FEATURE_BATCH_SCHEMA = T.StructType(
    [
        T.StructField(
            "audio_features",
            T.ArrayType(
                T.StructType(
                    [T.StructField(n, t) for n, t in FEATURE_FIELDS]
                    + [
                        T.StructField("id", T.StringType()),
                        T.StructField("track_href", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("analysis_url", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def _first_image(images: Column) -> Column:
    return F.try_element_at(images, F.lit(1)).getField("url")


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def artist_records(responses: DataFrame, run_date: str | None = None) -> DataFrame:
    """Landing artist records: the first search hit of each response (misses drop out)."""
    if run_date is not None:
        responses = responses.where(F.col("run_date") == F.lit(run_date))
    parsed = responses.where(F.col("body").isNotNull()).select(
        "run_date", F.from_json("body", ARTIST_SEARCH_SCHEMA).alias("_b")
    )
    hit = F.try_element_at(F.col("_b.artists.items"), F.lit(1))
    return (
        parsed.where(F.coalesce(F.size("_b.artists.items"), F.lit(0)) > 0)
        .select("run_date", hit.alias("_a"))
        .select(
            F.col("_a.id").alias("artist_id"),
            F.col("_a.name").alias("artist_name"),
            F.coalesce(F.array_join("_a.genres", ", "), F.lit("")).alias("genres"),
            F.col("_a.followers.total").cast("string").alias("followers"),
            F.col("_a.popularity").cast("string").alias("popularity"),
            _first_image(F.col("_a.images")).alias("artist_image"),
            F.col("_a.type").alias("artist_type"),
            F.to_json("_a.external_urls").alias("external_url"),
            F.col("_a.href").alias("href"),
            F.col("_a.uri").alias("artist_uri"),
            F.col("run_date").alias("execution_date"),
        )
    )


def artist_album_ids(listings: DataFrame) -> DataFrame:
    """One row per listed album of each artist listing; repeats stay."""
    parsed = listings.select("request_id", "artist_id", "run_date", F.from_json("body", ALBUM_LISTING_SCHEMA).alias("_b"))
    return parsed.select(
        "request_id", "artist_id", F.explode("_b.items").alias("_i"), "run_date"
    ).select("request_id", "artist_id", F.col("_i.id").alias("album_id"), "run_date")


def _albums(batches: DataFrame, run_date: str | None) -> DataFrame:
    if run_date is not None:
        batches = batches.where(F.col("run_date") == F.lit(run_date))
    parsed = batches.select("run_date", F.from_json("body", ALBUM_BATCH_SCHEMA).alias("_b"))
    return parsed.select("run_date", F.explode("_b.albums").alias("_al")).where(F.col("_al").isNotNull())


def album_records(batches: DataFrame, run_date: str | None = None) -> DataFrame:
    """Landing album records with the crawler's defaults for missing values."""
    def al(field: str) -> Column:
        return F.col(f"_al.{field}")

    copyrights = F.array_join(F.transform(al("copyrights"), lambda c: c.getField("text")), ", ")
    no_copyrights = F.coalesce(F.size(al("copyrights")), F.lit(0)) <= 0
    first_artist = F.try_element_at(al("artists"), F.lit(1))
    return _albums(batches, run_date).select(
        first_artist.getField("name").alias("artist"),
        first_artist.getField("id").alias("artist_id"),
        al("id").alias("album_id"),
        al("name").alias("name"),
        al("album_type").alias("type"),
        F.array_join(al("genres"), ",").alias("genres"),
        F.coalesce(al("label"), F.lit("Unknown")).alias("label"),
        al("popularity").cast("string").alias("popularity"),
        F.array_join(al("available_markets"), ",").alias("available_markets"),
        F.coalesce(al("release_date"), F.lit("Unknow")).alias("release_date"),
        F.coalesce(al("release_date_precision"), F.lit("Unknow")).alias("release_date_precision"),
        al("total_tracks").cast("string").alias("total_tracks"),
        F.when(no_copyrights, F.lit("No copyrights information")).otherwise(copyrights).alias("copyrights"),
        al("restrictions.reason").alias("restrictions"),
        F.element_at(al("external_urls"), F.lit("spotify")).alias("external_url"),
        al("href").alias("href"),
        _first_image(al("images")).alias("image"),
        al("uri").alias("uri"),
        F.col("run_date").alias("execution_date"),
    )


def track_records(batches: DataFrame, run_date: str | None = None) -> DataFrame:
    """Landing track records: one per track nested in each album of each batch."""
    tracks = _albums(batches, run_date).select(
        "run_date",
        F.col("_al.id").alias("_album_id"),
        F.col("_al.name").alias("_album_name"),
        F.explode("_al.tracks.items").alias("_t"),
    )
    def t(field: str) -> Column:
        return F.col(f"_t.{field}")

    return tracks.select(
        F.array_join(F.transform(t("artists"), lambda a: a.getField("name")), ", ").alias("artists"),
        F.col("_album_id").alias("album_id"),
        F.col("_album_name").alias("album_name"),
        t("id").alias("track_id"),
        t("name").alias("name"),
        t("track_number").alias("track_number"),
        t("type").alias("type"),
        F.array_join(t("available_markets"), ",").alias("available_markets"),
        t("disc_number").alias("disc_number"),
        t("duration_ms").alias("duration_ms"),
        _bool_text(t("explicit")).alias("explicit"),
        F.element_at(t("external_urls"), F.lit("spotify")).alias("external_urls"),
        t("href").alias("href"),
        t("restrictions.reason").alias("restrictions"),
        t("preview_url").alias("preview_url"),
        t("uri").alias("uri"),
        _bool_text(t("is_local")).alias("is_local"),
        F.col("run_date").alias("execution_date"),
    )


def feature_records(batches: DataFrame, run_date: str | None = None) -> DataFrame:
    """Feature answers paired with requested ids by position; a short answer list drops the rest."""
    if run_date is not None:
        batches = batches.where(F.col("run_date") == F.lit(run_date))
    parsed = batches.select("run_date", "track_ids", F.from_json("body", FEATURE_BATCH_SCHEMA).alias("_b"))
    answers = F.col("_b.audio_features")
    n = F.least(F.coalesce(F.size("track_ids"), F.lit(0)), F.coalesce(F.size(answers), F.lit(0)))
    pairs = parsed.select(
        "run_date",
        F.explode(
            F.slice(F.arrays_zip(F.col("track_ids").alias("id"), answers.alias("answer")), 1, F.greatest(n, F.lit(0)))
        ).alias("_p"),
    )
    def a(field: str) -> Column:
        return F.col(f"_p.answer.{field}")

    return pairs.select(
        F.col("_p.id").alias("track_id"),
        *[a(name).cast(kind).alias(name) for name, kind in FEATURE_FIELDS],
        a("track_href").alias("track_href"),
        a("type").alias("type_feature"),
        a("analysis_url").alias("analysis_url"),
        F.col("run_date").alias("execution_date"),
    )


def id_batches(track_ids: DataFrame, size: int = 100, buckets: int = 1) -> DataFrame:
    """Sorted request batches of at most `size` distinct ids.

    Ids are spread over `buckets` hash buckets; inside a bucket they are
    numbered in order and cut every `size` ids, so at most one batch per bucket
    is short and no step sorts all ids in one task.
    """
    ids = track_ids.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    bucket = F.pmod(F.xxhash64("track_id"), F.lit(buckets))
    numbered = ids.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy("track_id")) - 1
    )
    grouped = numbered.groupBy("_bucket", F.floor(F.col("_n") / F.lit(size)).alias("_cut")).agg(
        F.sort_array(F.collect_list("track_id")).alias("ids")
    )
    return grouped.select((F.col("_bucket") * F.lit(1 << 32) + F.col("_cut")).cast("long").alias("batch"), "ids")


# The flatteners stated in SQL over the response tables (DuckDB dialect).
ARTIST_ALBUM_IDS_SQL = """
SELECT request_id, artist_id, json_extract_string(item, '$.id') AS album_id, run_date
FROM album_listing_responses, unnest(json_extract(body, '$.items[*]')) AS t(item)
"""

_FEATURE_SQL_TYPES = {"float": "FLOAT", "integer": "INTEGER"}

FEATURE_ALIGN_SQL = (
    "SELECT track_id, "
    + ", ".join(
        f"CAST(json_extract(a, '$.{name}') AS {_FEATURE_SQL_TYPES[kind.typeName()]}) AS {name}"
        for name, kind in FEATURE_FIELDS
    )
    + """,
       json_extract_string(a, '$.track_href') AS track_href, json_extract_string(a, '$.type') AS type_feature,
       json_extract_string(a, '$.analysis_url') AS analysis_url, run_date AS execution_date
FROM (
  SELECT r.run_date, r.track_ids[g.i] AS track_id, json_extract(r.body, '$.audio_features[' || (g.i - 1) || ']') AS a
  FROM feature_batch_responses r,
       range(1, CAST(least(coalesce(len(r.track_ids), 0),
                           coalesce(json_array_length(r.body, '$.audio_features'), 0)) AS BIGINT) + 1) AS g(i)
)
"""
)

ALBUM_FLATTEN_SQL = """
SELECT json_extract_string(al, '$.artists[0].name') AS artist,
       json_extract_string(al, '$.artists[0].id') AS artist_id,
       json_extract_string(al, '$.id') AS album_id,
       json_extract_string(al, '$.name') AS name,
       json_extract_string(al, '$.album_type') AS type,
       CASE WHEN json_type(al, '$.genres') = 'ARRAY' THEN array_to_string(json_extract_string(al, '$.genres[*]'), ',') END AS genres,
       coalesce(json_extract_string(al, '$.label'), 'Unknown') AS label,
       json_extract_string(al, '$.popularity') AS popularity,
       CASE WHEN json_type(al, '$.available_markets') = 'ARRAY' THEN array_to_string(json_extract_string(al, '$.available_markets[*]'), ',') END AS available_markets,
       coalesce(json_extract_string(al, '$.release_date'), 'Unknow') AS release_date,
       coalesce(json_extract_string(al, '$.release_date_precision'), 'Unknow') AS release_date_precision,
       json_extract_string(al, '$.total_tracks') AS total_tracks,
       CASE WHEN coalesce(json_array_length(al, '$.copyrights'), 0) = 0 THEN 'No copyrights information'
            ELSE array_to_string(json_extract_string(al, '$.copyrights[*].text'), ', ') END AS copyrights,
       json_extract_string(al, '$.restrictions.reason') AS restrictions,
       json_extract_string(al, '$.external_urls.spotify') AS external_url,
       json_extract_string(al, '$.href') AS href,
       json_extract_string(al, '$.images[0].url') AS image,
       json_extract_string(al, '$.uri') AS uri,
       run_date AS execution_date
FROM album_batch_responses, unnest(json_extract(body, '$.albums[*]')) AS t(al)
WHERE json_type(al) <> 'NULL'
"""

TRACK_FLATTEN_SQL = """
SELECT CASE WHEN json_type(tr, '$.artists') = 'ARRAY' THEN array_to_string(json_extract_string(tr, '$.artists[*].name'), ', ') END AS artists,
       json_extract_string(al, '$.id') AS album_id,
       json_extract_string(al, '$.name') AS album_name,
       json_extract_string(tr, '$.id') AS track_id,
       json_extract_string(tr, '$.name') AS name,
       CAST(json_extract(tr, '$.track_number') AS INTEGER) AS track_number,
       json_extract_string(tr, '$.type') AS type,
       CASE WHEN json_type(tr, '$.available_markets') = 'ARRAY' THEN array_to_string(json_extract_string(tr, '$.available_markets[*]'), ',') END AS available_markets,
       CAST(json_extract(tr, '$.disc_number') AS INTEGER) AS disc_number,
       CAST(json_extract(tr, '$.duration_ms') AS INTEGER) AS duration_ms,
       CASE json_extract_string(tr, '$.explicit') WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS explicit,
       json_extract_string(tr, '$.external_urls.spotify') AS external_urls,
       json_extract_string(tr, '$.href') AS href,
       json_extract_string(tr, '$.restrictions.reason') AS restrictions,
       json_extract_string(tr, '$.preview_url') AS preview_url,
       json_extract_string(tr, '$.uri') AS uri,
       CASE json_extract_string(tr, '$.is_local') WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS is_local,
       run_date AS execution_date
FROM (SELECT run_date, al FROM album_batch_responses, unnest(json_extract(body, '$.albums[*]')) AS t(al)
      WHERE json_type(al) <> 'NULL'),
     unnest(json_extract(al, '$.tracks.items[*]')) AS u(tr)
"""


def _html_text_sql(c: str) -> str:
    """SQL form of `html_text`: tags removed, the same entities decoded, edges trimmed."""
    text = f"regexp_replace({c}, '<[^>]*>', '', 'g')"
    for entity, char in HTML_ENTITIES:
        text = f"replace({text}, '{entity}', '{char.replace(chr(39), chr(39) * 2)}')"
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


_CELL_SQL = "'(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]>'"
_HEADER_SQL = f"list_transform(regexp_extract_all(rows[1], {_CELL_SQL}, 1), lambda h: {_html_text_sql('h')})"

RANKING_EXTRACT_SQL = f"""
WITH pages AS (
  SELECT page_id, run_date,
         regexp_extract_all(regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table>', 1),
                            '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS rows
  FROM ranking_pages
), located AS (
  SELECT page_id, run_date, rows,
         list_position({_HEADER_SQL}, 'Pos') AS pos_at,
         list_position({_HEADER_SQL}, 'Artist') AS artist_at
  FROM pages
), body AS (
  SELECT page_id, run_date, pos_at, artist_at, regexp_extract_all(rows[g.i], {_CELL_SQL}, 1) AS cells
  FROM located, range(2, CAST(len(rows) + 1 AS BIGINT)) AS g(i)
)
SELECT page_id,
       CASE WHEN coalesce(pos_at, 0) > 0 THEN {_html_text_sql('cells[pos_at]')} END AS pos,
       CASE WHEN coalesce(artist_at, 0) > 0 THEN {_html_text_sql('cells[artist_at]')} END AS artist,
       run_date AS execution_date
FROM body
"""

# New chart names: the extraction with each row's position, then the first-seen rule.
_NEW_NAMES_CTE = f"""
WITH chart_pages AS (
  SELECT page_id, run_date,
         regexp_extract_all(regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table>', 1),
                            '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS rows
  FROM ranking_pages
), located AS (
  SELECT page_id, run_date, rows,
         list_position({_HEADER_SQL}, 'Pos') AS pos_at,
         list_position({_HEADER_SQL}, 'Artist') AS artist_at
  FROM chart_pages
), body AS (
  SELECT page_id, run_date, pos_at, artist_at, g.i AS row_at, regexp_extract_all(rows[g.i], {_CELL_SQL}, 1) AS cells
  FROM located, range(2, CAST(len(rows) + 1 AS BIGINT)) AS g(i)
), extracted AS (
  SELECT page_id,
         CASE WHEN coalesce(pos_at, 0) > 0 THEN {_html_text_sql('cells[pos_at]')} END AS pos,
         CASE WHEN coalesce(artist_at, 0) > 0 THEN {_html_text_sql('cells[artist_at]')} END AS artist,
         run_date AS execution_date, row_at
  FROM body
), history AS (
  SELECT artist, {iso_date_sql('execution_date')} AS d FROM extracted
  UNION ALL
  SELECT artist_name, {iso_date_sql('execution_date')} FROM landing_artist
), first_seen AS (
  SELECT artist, min(d) AS first_d FROM history WHERE artist IS NOT NULL AND d IS NOT NULL GROUP BY artist
), fresh AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.execution_date
                                 ORDER BY e.page_id, TRY_CAST(e.pos AS INTEGER) NULLS LAST, e.row_at) AS n
  FROM extracted e LEFT JOIN first_seen f ON f.artist = e.artist
  WHERE {iso_date_sql('e.execution_date')} IS NOT NULL
    AND (f.first_d IS NULL OR f.first_d >= {iso_date_sql('e.execution_date')})
)
"""

RANKING_STREAM_NEW_ARTISTS_SQL = _NEW_NAMES_CTE + "SELECT page_id, pos, artist, execution_date FROM fresh WHERE n <= 3000\n"

CRAWL_NEW_ARTIST_NAMES_SQL = (
    _NEW_NAMES_CTE
    + "SELECT page_id, pos, artist, execution_date FROM fresh\n"
    + "WHERE n <= 3000 AND execution_date = (SELECT max(run_date) FROM ranking_pages)\n"
)

CRAWL_ARTISTS_SQL = """
SELECT json_extract_string(a, '$.id') AS artist_id, json_extract_string(a, '$.name') AS artist_name,
       CASE WHEN json_type(a, '$.genres') = 'ARRAY' THEN array_to_string(json_extract_string(a, '$.genres[*]'), ', ')
            ELSE '' END AS genres,
       json_extract_string(a, '$.followers.total') AS followers, json_extract_string(a, '$.popularity') AS popularity,
       json_extract_string(a, '$.images[0].url') AS artist_image, json_extract_string(a, '$.type') AS artist_type,
       CAST(json_extract(a, '$.external_urls') AS VARCHAR) AS external_url, json_extract_string(a, '$.href') AS href,
       json_extract_string(a, '$.uri') AS artist_uri, run_date AS execution_date
FROM (SELECT run_date, json_extract(body, '$.artists.items[0]') AS a FROM artist_search_responses
      WHERE body IS NOT NULL AND coalesce(json_array_length(body, '$.artists.items'), 0) > 0
        AND run_date = (SELECT max(run_date) FROM artist_search_responses))
"""

CRAWL_ALBUMS_TRACKS_SQL = (
    "SELECT 'album' AS \"table\", count(*) AS rows FROM ("
    + ALBUM_FLATTEN_SQL
    + ") WHERE execution_date = (SELECT max(run_date) FROM album_batch_responses)\nUNION ALL\n"
    + "SELECT 'track', count(*) FROM ("
    + TRACK_FLATTEN_SQL
    + ") WHERE execution_date = (SELECT max(run_date) FROM album_batch_responses)"
)

CRAWL_TRACK_FEATURES_SQL = (
    "SELECT 'track_feature' AS \"table\", count(*) AS rows FROM ("
    + FEATURE_ALIGN_SQL
    + ") WHERE execution_date = (SELECT max(run_date) FROM feature_batch_responses)"
)

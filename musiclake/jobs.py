"""Named jobs: each takes a SparkSession and a source directory of landing tables.

These are the entry points a scheduler or an interactive session calls. Each builds its
layers lazily through `MusicLake` and returns a DataFrame; jobs that publish
tables write them under the lake root (see `musiclake.storage`) and return a
small report of what they wrote. Optional parameters default to values
derived from the data, documented per job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.lake import MusicLake
from musiclake import storage
from musiclake.plans import (
    audit,
    backlog,
    bronze,
    charts,
    collaboration,
    evaluation,
    features,
    history,
    ingest,
    insights,
    merge,
    mood,
    neighbours,
    refresh,
    search,
    similar,
    similar_artists as artist_neighbours,
    summary,
    trends,
    versions,
)
from musiclake.functions.scalars import iso_date
from musiclake.releases import Releases
from musiclake.sources.landing import COLLECTION_NAMES, LANDING_TABLES
from musiclake.streaming import landing as landing_stream

DEFAULT_SEARCH_TITLE = "a"


# Silver and gold tables, read through from landing.
def silver_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean artists: latest record per id, one row per artist genre."""
    return MusicLake(spark, source_dir).silver_artist


def silver_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean albums: latest record per id, zeroed missing counts."""
    return MusicLake(spark, source_dir).silver_album


def silver_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean tracks: latest record per id, missing restriction marked 'None'."""
    return MusicLake(spark, source_dir).silver_track


def silver_track_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean audio features: latest record per id, nulls kept."""
    return MusicLake(spark, source_dir).silver_track_feature


def dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre dimension keyed 'gns<rank>'."""
    return MusicLake(spark, source_dir).dim_genres


def dim_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist dimension, one row per artist."""
    return MusicLake(spark, source_dir).dim_artist


def dim_artist_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist-to-genre bridge."""
    return MusicLake(spark, source_dir).dim_artist_genres


def dim_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album dimension."""
    return MusicLake(spark, source_dir).dim_album


def fact_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track facts: tracks whose album exists, with the album's artist id."""
    return MusicLake(spark, source_dir).fact_track


# Search.
def artist_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track facts joined to their artists, the base of catalogue search."""
    return MusicLake(spark, source_dir).artist_tracks


def first_track_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """One representative track per artist: the smallest track id."""
    return search.first_track_per_artist(MusicLake(spark, source_dir).artist_tracks)


def _releases(spark: SparkSession, source_dir: str) -> Releases:
    return Releases(spark, f"{storage.lake_root(spark, source_dir)}/app")


def _app(spark: SparkSession, source_dir: str) -> MusicLake:
    """The catalogue as search and recommendation see it: from released tables, before a release from the landing tables."""
    return MusicLake(spark, source_dir, released=_releases(spark, source_dir).tables())


def top_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home page: one track from each of the ten most popular artists with tracks."""
    return search.top_tracks(_app(spark, source_dir).artist_tracks)


def dedup_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search base without repeated (title, artist name) pairs."""
    return search.dedup_titles(MusicLake(spark, source_dir).artist_tracks)


def search_prefix(
    spark: SparkSession, source_dir: str, title: str | None = DEFAULT_SEARCH_TITLE, artist: str | None = None
) -> DataFrame:
    """Catalogue search by title prefix (default 'a'), or artist prefix without a title."""
    return search.search_prefix(_app(spark, source_dir).artist_tracks, title, artist)


def default_seed(lake: MusicLake) -> tuple[str, str]:
    """(track id, album id) of the home page's first track: the default recommendation seed."""
    row = search.top_tracks(lake.artist_tracks, k=10).where(F.col("rank") == 1).select("track_id", "album_id").first()
    if row is None:
        raise ValueError("the catalogue has no tracks to seed from")
    return row["track_id"], row["album_id"]


def album_picks(
    spark: SparkSession, source_dir: str, track_id: str | None = None, album_id: str | None = None
) -> DataFrame:
    """Up to ten other tracks of an album (default: the home page's first track and album)."""
    lake = _app(spark, source_dir)
    if track_id is None or album_id is None:
        track_id, album_id = default_seed(lake)
    return search.album_picks(lake.artist_tracks, track_id, album_id)


def track_lookup(
    spark: SparkSession, source_dir: str, column: str = "album_id", value: str | None = None
) -> DataFrame:
    """Fact rows of one track, album or artist (default: the default seed's album)."""
    lake = _app(spark, source_dir)
    if value is None:
        track_id, album_id = default_seed(lake)
        value = {"track_id": track_id, "album_id": album_id}.get(column)
        if value is None:
            value = lake.fact_track.where(F.col("track_id") == track_id).first()["artist_id"]
    return search.track_lookup(lake.fact_track, column, value)


# Summary.
def artist_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist-genre row paired with each album the artist owns."""
    lake = MusicLake(spark, source_dir)
    return summary.artist_albums(lake.silver_artist, lake.silver_album)


def track_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver track with its audio features (nulls when missing)."""
    lake = MusicLake(spark, source_dir)
    return summary.track_features(lake.silver_track, lake.silver_track_feature)


def track_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recommender's summary at track-and-genre grain."""
    return MusicLake(spark, source_dir).track_summary


def model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary rows with a title and all ten model features."""
    return MusicLake(spark, source_dir).model_input


# Audits.
def _landing(lake: MusicLake) -> dict[str, DataFrame]:
    return {t: lake.table(t) for t in LANDING_TABLES}


def _gold(lake: MusicLake) -> dict[str, DataFrame]:
    return {
        "dim_genres": lake.dim_genres,
        "dim_artist": lake.dim_artist,
        "dim_artist_genres": lake.dim_artist_genres,
        "dim_album": lake.dim_album,
        "dim_track_feature": lake.dim_track_feature,
        "fact_track": lake.fact_track,
    }


def release_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each distinct landed release-date text parses, with its row count."""
    return audit.release_date_parse(MusicLake(spark, source_dir).landing_album)


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the warehouse's declared primary and foreign keys in gold."""
    return audit.key_audit(_gold(MusicLake(spark, source_dir)))


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key repeats in each landing collection."""
    return audit.duplicate_report(_landing(MusicLake(spark, source_dir)))


def late_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents that arrived after their run date ended."""
    return audit.late_landing_report(_landing(MusicLake(spark, source_dir)))


def crawl_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists, albums, track features and searches that were named but never fetched."""
    lake = MusicLake(spark, source_dir)
    return backlog.crawl_backlog(*_landing(lake).values(), lake.table("artist_search_responses"))


# Catalogue statistics.
def chart_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist's chart career: days charted, best position and longest unbroken run."""
    return charts.chart_history(ingest.ranking_extract(MusicLake(spark, source_dir).table("ranking_pages")))


def song_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks grouped into songs, with live, remastered and featured-guest versions together."""
    return versions.song_versions(MusicLake(spark, source_dir).fact_track)


def album_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and release every version of each album with its dates; returns the saved table."""
    paths = _releases(spark, source_dir).publish({"album_history": history.album_history(MusicLake(spark, source_dir).bronze_album)})
    return storage.read(spark, paths["album_history"])


def collaboration_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist names by their PageRank in the network of shared track credits."""
    return collaboration.collaboration_rank(MusicLake(spark, source_dir).landing_track)


def most_followed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist names with the most followers in the track summary."""
    return insights.most_followed(MusicLake(spark, source_dir).track_summary)


def artist_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 artist names by summary rows."""
    return insights.artist_row_counts(MusicLake(spark, source_dir).track_summary)


def artist_mean_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 artist names by mean followers."""
    return insights.artist_mean_followers(MusicLake(spark, source_dir).track_summary)


def genre_mean_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 genres by track-weighted mean artist popularity."""
    return insights.genre_mean_popularity(MusicLake(spark, source_dir).track_summary)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every track-summary column."""
    return insights.null_profile(MusicLake(spark, source_dir).track_summary)


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the track summary and the model input."""
    lake = MusicLake(spark, source_dir)
    return insights.table_shape(
        {"track_summary": lake.track_summary, "model_input": lake.model_input},
        {"track_summary": insights.TRACK_SUMMARY_WIDTH, "model_input": insights.MODEL_INPUT_WIDTH},
    )


def distinct_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct genre values of the model input, null counted once."""
    return insights.distinct_genres(MusicLake(spark, source_dir).model_input)


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five genres with the most tracks."""
    return insights.top_genres(MusicLake(spark, source_dir).track_summary)


def albums_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums released per year, before 2000 and from 2000 on."""
    return insights.albums_by_year(MusicLake(spark, source_dir).silver_album)


def artist_longevity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten artists with the longest careers by album release years."""
    lake = MusicLake(spark, source_dir)
    return insights.artist_longevity(lake.silver_album, lake.dim_artist)


def top_artists_popularity(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The n (default 100) most popular artists."""
    return insights.top_artists(MusicLake(spark, source_dir).dim_artist, "popularity", n)


def top_artists_followers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n (default 10) most followed artists."""
    return insights.top_artists(MusicLake(spark, source_dir).dim_artist, "followers", n)


def sample_rows(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of model-input rows."""
    return insights.sample_rows(MusicLake(spark, source_dir).model_input, seed)


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the landing id columns."""
    lake = MusicLake(spark, source_dir)
    return insights.approx_distinct_counts(
        {
            "landing_artist.artist_id": (lake.landing_artist, "artist_id"),
            "landing_album.album_id": (lake.landing_album, "album_id"),
            "landing_track.track_id": (lake.landing_track, "track_id"),
            "landing_track.album_id": (lake.landing_track, "album_id"),
            "landing_track_feature.track_id": (lake.landing_track_feature, "track_id"),
        }
    )


def approx_followers_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of artist followers."""
    return insights.approx_followers_quantiles(MusicLake(spark, source_dir).dim_artist)


# Recommender features and similar tracks.
def genre_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased, white-space-split genre tokens of each recommender row."""
    return MusicLake(spark, source_dir).genre_tokens


def genre_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre-token vocabulary with totals and vector positions."""
    return MusicLake(spark, source_dir).vocabulary


def min_max_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten audio features of recommender rows scaled to 0..1."""
    return features.min_max_scale(_model_input_once(MusicLake(spark, source_dir)).model_input)


def z_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten audio features standardized by mean and sample deviation."""
    return features.z_score(_model_input_once(MusicLake(spark, source_dir)).model_input)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense vectors: genre-token counts, then the ten scaled features."""
    lake = _model_input_once(MusicLake(spark, source_dir))
    return features.assemble_features(lake.feature_table, lake.vocabulary)


def _model_input_once(lake: MusicLake) -> MusicLake:
    """Materialize the model input once for a job that scans it more than once.

    Column statistics and the rows they scale are two passes over the model
    input; rows saved in the cluster's shared folder make the second pass a
    read instead of a rebuild of the summary joins and dedups.
    """
    if "model_input" not in lake.__dict__:
        lake.__dict__["model_input"] = storage.saved(lake.model_input)
    return lake


def _saved_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The released feature table; `recommender_feature_build` makes it first where there is none."""
    table = _releases(spark, source_dir).read("track_vectors")
    return recommender_feature_build(spark, source_dir) if table is None else table


def _saved_moods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The released mood table; `mood_table_build` makes it first where there is none."""
    table = _releases(spark, source_dir).read("track_moods")
    return mood_table_build(spark, source_dir) if table is None else table


def _feature_seed(lake: MusicLake, track_id: str | None, table: DataFrame | None = None) -> tuple[str, str | None]:
    if track_id is not None:
        return track_id, None
    seed = similar.default_seed(table if table is not None else lake.feature_table)
    if seed is None:
        raise ValueError("the feature table is empty")
    return seed


def cosine_scores(spark: SparkSession, source_dir: str, track_id: str | None = None) -> DataFrame:
    """Cosine of every feature row with a seed (default: the top artist's first track with a genre)."""
    lake = _app(spark, source_dir)
    table = _saved_features(spark, source_dir)
    seed, _ = _feature_seed(lake, track_id, table)
    return similar.cosine_scores(table, seed)


def genre_candidates(spark: SparkSession, source_dir: str, track_id: str | None = None) -> DataFrame:
    """Tracks sharing a whole non-empty genre with the seed."""
    lake = _app(spark, source_dir)
    table = _saved_features(spark, source_dir)
    seed, _ = _feature_seed(lake, track_id, table)
    return similar.genre_candidates(table, seed)


def similar_tracks(
    spark: SparkSession, source_dir: str, track_id: str | None = None, album_id: str | None = None
) -> DataFrame:
    """Up to ten similar tracks for a seed, or its album's tracks when it has no features."""
    lake = _app(spark, source_dir)
    table = _saved_features(spark, source_dir)
    seed, seed_album = _feature_seed(lake, track_id, table)
    album = album_id if album_id is not None else seed_album
    if album is None:
        row = lake.fact_track.where(F.col("track_id") == seed).select("album_id").first()
        album = row["album_id"] if row else ""
    return similar.similar_tracks(table, lake.artist_tracks, seed, album)


def similar_tracks_with_seed(spark: SparkSession, source_dir: str, track_id: str | None = None, n: int = 5) -> DataFrame:
    """Top n by cosine with the seed included and no title dedup."""
    lake = _app(spark, source_dir)
    table = _saved_features(spark, source_dir)
    seed, _ = _feature_seed(lake, track_id, table)
    return similar.similar_tracks_with_seed(table, seed, n)


def search_contains(
    spark: SparkSession, source_dir: str, title: str | None = DEFAULT_SEARCH_TITLE, artist: str | None = None
) -> DataFrame:
    """Five distinct feature rows whose title (else artist) contains the text."""
    return similar.search_contains(_saved_features(spark, source_dir), title, artist)


def search_then_similar(spark: SparkSession, source_dir: str, title: str = DEFAULT_SEARCH_TITLE) -> DataFrame:
    """Search a title prefix, take the first hit, recommend tracks similar to it."""
    lake = _app(spark, source_dir)
    hit = search.search_prefix(lake.artist_tracks, title, None).where(F.col("rank") == 1).first()
    if hit is None:
        return spark.createDataFrame([], similar_tracks(spark, source_dir).schema)
    return similar.similar_tracks(_saved_features(spark, source_dir), lake.artist_tracks, hit["track_id"], hit["album_id"])


# Moods.
def _mood_inputs(lake: MusicLake) -> tuple[DataFrame, DataFrame]:
    """Model-input rows with z-scores, computed once (checkpointed) for the fit and the labels."""
    scored = storage.saved(features.z_scored(_model_input_once(lake).model_input))
    z = scored.select("track_id", "genres", *[F.col(f"_z_{c}").alias(c) for c in summary.MODEL_FEATURES])
    return scored, z


def _mood_model(spark: SparkSession, source_dir: str, lake: MusicLake, name: str = "mood_model") -> mood.MoodModel:
    """A saved mood model; where there is none it is fitted to the lake's model input and saved first.

    The lake then keeps what labelling needs of its model input, so that its
    rows are not built again.
    """
    releases = _releases(spark, source_dir)
    table = releases.read(name)
    if table is None:
        rows = _model_input_once(lake).model_input
        model = mood.fit_moods(rows)
        lake.__dict__["model_input"] = rows.select("track_id", "genres", *mood.MOOD_FEATURES).checkpoint(eager=True)
        releases.publish({name: model.table(spark)})
        return model
    return mood.MoodModel.of(table)


def _standardized(model: mood.MoodModel, lake: MusicLake) -> DataFrame:
    scored = model.standardized(lake.model_input)
    return scored.select("track_id", "genres", *[F.col(f"_z_{c}").alias(c) for c in mood.MOOD_FEATURES])


def mood_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the three mood clusters, save the model for labelling, report centres and sizes."""
    lake = _model_input_once(MusicLake(spark, source_dir))
    model = mood.fit_moods(lake.model_input)
    _releases(spark, source_dir).publish({"mood_model": model.table(spark)})
    return mood.kmeans_summary(spark, _standardized(model, lake), model.centres)


def mood_centroids(spark: SparkSession, source_dir: str, names: dict[int, str] | None = None) -> DataFrame:
    """The saved model's centres named Happy, Sad and Neutral, or as `names` maps cluster numbers."""
    model = _mood_model(spark, source_dir, MusicLake(spark, source_dir))
    return mood.mood_centroids(spark, model.centres, names or mood.name_moods(model.centres))


def mood_labels(spark: SparkSession, source_dir: str, names: dict[int, str] | None = None) -> DataFrame:
    """Every recommender row's nearest cluster of the saved model and its mood name."""
    lake = MusicLake(spark, source_dir)
    model = _mood_model(spark, source_dir, lake)
    return mood.mood_labels(_standardized(model, lake), model.centres, names or mood.name_moods(model.centres))


def mood_daily_labels(
    spark: SparkSession, source_dir: str, run_date: str | None = None, names: dict[int, str] | None = None
) -> DataFrame:
    """Moods of the tracks new on a run date (default: the latest), by the model of the days before.

    The model is fitted and saved on the first call for a date; labelling again
    uses it as it is. `names` maps cluster numbers to moods.
    """
    tracks = MusicLake(spark, source_dir).landing_track
    run_date = run_date or refresh.latest_run_date({"landing_track": tracks})
    before = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    model = _mood_model(spark, source_dir, MusicLake(spark, source_dir, until=before), f"mood_model_{before}")
    known = MusicLake(spark, source_dir, until=before).landing_track
    return mood.new_track_moods(model, MusicLake(spark, source_dir, until=run_date).model_input, known, names or mood.name_moods(model.centres))


def mood_pca(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two principal components of the standardized mood features."""
    _, z = _mood_inputs(MusicLake(spark, source_dir))
    return mood.mood_pca(z, mood.pca_components(z))


def _moods(spark: SparkSession, lake: MusicLake) -> dict[str, DataFrame]:
    """The mood table of a lake whose model input is saved, and the model behind it."""
    model = mood.fit_moods(lake.model_input)
    table = mood.mood_table(lake.model_input, model.centres, mood.name_moods(model.centres), scored=model.standardized(lake.model_input))
    return {"track_moods": table, "mood_model": model.table(spark)}


def mood_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, name and label, release the mood table with its model; returns the released table."""
    paths = _releases(spark, source_dir).publish(_moods(spark, _model_input_once(MusicLake(spark, source_dir))))
    return storage.read(spark, paths["track_moods"])


def app_tables_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table that search and recommendation read, and release them together; rows of each.

    All tables come from one reading of the landing tables. Until the last is
    complete, and if one fails, readers keep the release before.
    """
    lake = MusicLake(spark, source_dir)
    for name in ("silver_artist", "silver_album", "silver_track", "silver_track_feature"):
        lake.__dict__[name] = storage.saved(getattr(lake, name))
    _model_input_once(lake)
    tables = _gold(lake) | {"track_vectors": lake.feature_table}
    paths = _releases(spark, source_dir).publish(tables | _moods(spark, lake) | {"genre_vocabulary": lake.vocabulary})
    return _counts(spark, {name: storage.read(spark, paths[name]) for name in [*tables, "track_moods"]})


def top_two_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each artist's two most popular mood-table rows."""
    moods = _saved_moods(spark, source_dir)
    return mood.top_two_per_artist(moods).select("artist_name", "song_num", "track_id", "genres", "popularity", "mood")


def mood_picks(spark: SparkSession, source_dir: str, mood_name: str = "Happy", genre: str = "pop") -> DataFrame:
    """App mood search: up to ten tracks of a mood whose genre starts with the text."""
    return mood.mood_picks(_saved_moods(spark, source_dir), mood_name, genre)


def mood_picks_fallback(
    spark: SparkSession, source_dir: str, mood_name: str = "Sad", genre: str = "rock", n: int = 5
) -> DataFrame:
    """Mood search with tiers: mood and genre, else mood only, else genre only."""
    return mood.mood_picks_fallback(_saved_moods(spark, source_dir), mood_name, genre, n)


# Ingest: chart pages and API responses into landing records.
def _latest(df: DataFrame, column: str) -> str:
    row = df.agg(F.max(column).alias("_m")).first()
    if row is None or row["_m"] is None:
        raise ValueError(f"no {column} to default to")
    return row["_m"]


def _land(spark: SparkSession, source_dir: str, collection: str, records: DataFrame, run_date: str) -> DataFrame:
    """Replace this job's landed records of `run_date` in a landing collection; return them.

    Landed documents are stored as text, like the seed files, so seeded and
    crawled partitions of a collection share one schema.
    """
    path = storage.table_path(storage.lake_root(spark, source_dir), "landing", collection)
    text = records.select(*[F.col(c).cast("string").alias(c) for c in records.columns if c != "execution_date"])
    tagged = text.withColumns({"execution_date": F.lit(run_date), "origin": F.lit("crawl")})
    storage.replace_partition(tagged, path, {"execution_date": run_date, "origin": "crawl"})
    landed = storage.read(spark, path, schema=tagged.schema)
    mine = landed.where((F.col("execution_date") == F.lit(run_date)) & (F.col("origin") == "crawl"))
    return mine.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in records.schema.fields])


def ranking_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart positions and artist names from the first table of every ranking page."""
    pages = MusicLake(spark, source_dir).table("ranking_pages")
    return ingest.ranking_extract(pages).drop("row")


def crawl_new_artist_names(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Land the day's (default: latest chart day) first 3,000 never-seen chart names."""
    lake = MusicLake(spark, source_dir)
    pages = lake.table("ranking_pages")
    run_date = run_date or _latest(pages, "run_date")
    names = ingest.new_artist_names(pages, lake.landing_artist, run_date)
    return _land(spark, source_dir, "artist_name", names, run_date)


def crawl_artists(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Land the day's (default: latest) artist search hits as landing artist records."""
    responses = MusicLake(spark, source_dir).table("artist_search_responses")
    run_date = run_date or _latest(responses, "run_date")
    return _land(spark, source_dir, "artist", ingest.artist_records(responses, run_date), run_date)


def artist_album_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album ids listed under each artist, one per listed item."""
    return ingest.artist_album_ids(MusicLake(spark, source_dir).table("album_listing_responses"))


def id_batches(spark: SparkSession, source_dir: str, run_date: str | None = None, size: int = 100) -> DataFrame:
    """The day's (default: latest) distinct track ids in request batches of at most `size`."""
    lake = MusicLake(spark, source_dir)
    tracks = lake.landing_track
    run_date = run_date or _latest(tracks.where(F.col("execution_date").rlike(r"^\d{4}-\d{2}-\d{2}$")), "execution_date")
    day = tracks.where(F.col("execution_date") == F.lit(run_date))
    n = day.where(F.col("track_id").isNotNull()).select("track_id").distinct().count()
    buckets = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // size))
    return ingest.id_batches(day, size, buckets)


def album_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing album records from every album batch response."""
    return ingest.album_records(MusicLake(spark, source_dir).table("album_batch_responses"))


def track_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing track records from the tracks nested in album batch responses."""
    return ingest.track_records(MusicLake(spark, source_dir).table("album_batch_responses"))


def feature_align(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature answers paired with their requested track ids by position."""
    return ingest.feature_records(MusicLake(spark, source_dir).table("feature_batch_responses"))


def crawl_albums_tracks(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Land the day's (default: latest) album and track records; report counts."""
    batches = MusicLake(spark, source_dir).table("album_batch_responses")
    run_date = run_date or _latest(batches, "run_date")
    albums = _land(spark, source_dir, "album", ingest.album_records(batches, run_date), run_date)
    tracks = _land(spark, source_dir, "track", ingest.track_records(batches, run_date), run_date)
    return _counts(spark, {"album": albums, "track": tracks})


def crawl_track_features(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Land the day's (default: latest) aligned feature records; report the count."""
    batches = MusicLake(spark, source_dir).table("feature_batch_responses")
    run_date = run_date or _latest(batches, "run_date")
    landed = _land(spark, source_dir, "track_feature", ingest.feature_records(batches, run_date), run_date)
    return _counts(spark, {"track_feature": landed})


def _counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Publishing: bronze per day, silver and gold in full, the warehouse.
def _lakehouse(spark: SparkSession, source_dir: str) -> refresh.Lakehouse:
    return refresh.Lakehouse(spark, storage.lake_root(spark, source_dir))


def _bronze_day(spark: SparkSession, source_dir: str, table: str, run_date: str | None) -> DataFrame:
    lake = MusicLake(spark, source_dir)
    landing = _landing(lake)
    run_date = run_date or refresh.latest_run_date(landing)
    house = _lakehouse(spark, source_dir)
    landing_name, build = bronze.BRONZE_BUILDERS[table]
    frame = build(landing[landing_name], run_date)
    storage.replace_partition(frame, house.path("bronze", table), {"execution_date": run_date})
    return house.read("bronze", table, frame.schema).where(F.col("execution_date") == F.lit(run_date).cast("date"))


def bronze_artist(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Type one run date's (default: latest) artist documents into bronze, replacing that date."""
    return _bronze_day(spark, source_dir, "bronze_artist", run_date)


def bronze_album(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Type one run date's (default: latest) album documents into bronze, replacing that date."""
    return _bronze_day(spark, source_dir, "bronze_album", run_date)


def bronze_track(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Load one run date's (default: latest) track documents into bronze, replacing that date."""
    return _bronze_day(spark, source_dir, "bronze_track", run_date)


def bronze_track_feature(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Load one run date's (default: latest) audio-feature documents into bronze, replacing that date."""
    return _bronze_day(spark, source_dir, "bronze_track_feature", run_date)


def bronze_load(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """The daily bronze job for one run date (default: latest): four tables, rows written each."""
    landing = _landing(MusicLake(spark, source_dir))
    run_date = run_date or refresh.latest_run_date(landing)
    return _lakehouse(spark, source_dir).load_bronze(landing, run_date)


def _publish_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = MusicLake(spark, source_dir)
    landing = _landing(lake)
    house = _lakehouse(spark, source_dir)
    house.backfill_bronze(landing)
    bronze_frames = {
        table: house.bronze_history(table, landing[landing_name])
        for landing_name, table in refresh.BRONZE_OF_LANDING.items()
    }
    return house.publish_silver(house.silver_frames(bronze_frames), refresh.last_date_before(landing, None))


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four silver tables from the full bronze history (bronze is brought up to date first)."""
    return _publish_silver(spark, source_dir)


def gold_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, then build and overwrite the six gold tables."""
    _publish_silver(spark, source_dir).collect()
    return _lakehouse(spark, source_dir).publish_gold()


def warehouse_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Create the warehouse tables if absent and overwrite each from freshly built gold.

    The database is the caller's, or one named after the lake.
    """
    gold_load(spark, source_dir).collect()
    return _lakehouse(spark, source_dir).load_warehouse(database)


def silver_upsert(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Merge one run date's (default: latest) bronze rows into the published silver tables by id.

    Silver is built from the earlier dates first only where it doesn't hold
    exactly those, or those and this date.
    """
    landing = _landing(MusicLake(spark, source_dir))
    run_date = run_date or refresh.latest_run_date(landing)
    before = refresh.last_date_before(landing, run_date)
    house = _lakehouse(spark, source_dir)
    history = lambda: {
        table: house.bronze_history(table, landing[landing_name])
        for landing_name, table in refresh.BRONZE_OF_LANDING.items()
    }
    day = F.lit(run_date).cast("date")
    if house.silver_until() in {run_date, before} - {None}:
        house.load_bronze(landing, run_date)
    else:
        house.backfill_bronze(landing)
        earlier = {t: df.where(F.col("execution_date") < day) for t, df in history().items()}
        house.publish_silver(house.silver_frames(earlier), before)
    todays = {t: df.where(F.col("execution_date") == day) for t, df in history().items()}
    report = merge.merge_silver(house, house.silver_frames(todays))
    house.note_silver(run_date)
    return report


def refresh_catch_up(
    spark: SparkSession, source_dir: str, last_completed: str | None = None, until: str | None = None
) -> DataFrame:
    """Load every missed bronze day after `last_completed` up to `until` in order, then silver and gold once.

    Defaults: `until` is the latest landed run date and `last_completed` three
    days before it. Each completed day is recorded with its number of landed
    rows, so a stopped run resumes after it and a day with late rows is loaded
    again. Landed days before the range that bronze lacks are typed too: silver
    and gold never come from part of the history.
    """
    lake = MusicLake(spark, source_dir)
    landing = _landing(lake)
    until = until or refresh.latest_run_date(landing)
    last_completed = last_completed or (dt.date.fromisoformat(until) - dt.timedelta(days=3)).isoformat()
    house = _lakehouse(spark, source_dir)
    days = refresh.date_range(last_completed, until)
    done, landed = house.completed_days(), refresh.landed_rows(landing, days)
    for day in days:
        if done.get(day) != landed[day]:
            house.load_bronze(landing, day)
            house.record_completed(day, landed[day])
    house.fill_bronze(landing, last_completed)
    bronze_frames = {
        table: house.bronze_history(table, landing[landing_name])
        for landing_name, table in refresh.BRONZE_OF_LANDING.items()
    }
    house.publish_silver(house.silver_frames(bronze_frames), None)
    house.publish_gold()
    reports = [
        house.bronze_rows(table, house.bronze_history(table, landing[landing_name]).schema, days)
        for landing_name, table in refresh.BRONZE_OF_LANDING.items()
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def initial_seed_load(spark: SparkSession, source_dir: str, run_date: str = "2024-10-01") -> DataFrame:
    """Make the first run date's documents the landing store, only when none exists yet; rows of the seed."""
    house = _lakehouse(spark, source_dir)
    seeds = refresh.seed_frames(_landing(MusicLake(spark, source_dir)), run_date)
    if not house.seeded():
        house.replace_landing(seeds, run_date)
    return _counts(spark, seeds)


def seed_csv_load(spark: SparkSession, files: str, root: str, run_date: str = "2024-10-01", **options) -> DataFrame:
    """Make five CSV files the whole landing store of the lake at `root`; rows, filled and distinct values per column.

    `files` is a folder with artist_name, artist, album, track and
    track_feature, each a CSV file or a folder of them, with or without the
    ending .csv. `options` go to Spark's CSV reader.
    """
    house = refresh.Lakehouse(spark, root)
    found = lambda name: f"{files}/{name}.csv" if storage.exists(spark, f"{files}/{name}.csv") else f"{files}/{name}"
    seeds = {name: refresh.read_seed_csv(spark, found(name), run_date, **options) for name in refresh.SEED_FILES}
    house.replace_landing(seeds, run_date)
    held = lambda name, df: house.read("landing", name, df.withColumn("origin", F.lit("seed")).schema).drop("execution_date", "origin")
    parts = [refresh.column_profile(held(name, df)).select(F.lit(name).alias("collection"), "column_name", "rows", "filled", "distinct_values") for name, df in seeds.items()]
    return reduce(DataFrame.unionByName, parts)


def _landing_store(spark: SparkSession, house: refresh.Lakehouse, landing: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The landing store's collections, read as text, keyed like the source landing tables."""
    out = {}
    for name in LANDING_TABLES:
        collection = COLLECTION_NAMES[name]
        cols = [c for c in landing[name].columns if c != "landed_at"]
        schema = ", ".join(f"`{c}` string" for c in cols) + ", origin string"
        if house.has("landing", collection):
            out[name] = house.read("landing", collection, schema).drop("origin")
        else:
            out[name] = spark.createDataFrame([], schema).drop("origin")
    return out


def daily_refresh(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """The scheduled daily run for one run date (default: the latest fetched responses).

    First run: seed the landing store with the earliest landed run date.
    Later runs: land the day's new chart names, artists, albums, tracks and
    features from the fetched responses. Then type the day into bronze from
    the landing store, rebuild silver and gold from all of bronze, and load
    the warehouse. These layers lie apart, under `daily`, from those that the
    other jobs build from the landing tables. Returns one row per stage and
    table with the rows it holds.
    """
    lake = MusicLake(spark, source_dir)
    landing = _landing(lake)
    house = _lakehouse(spark, source_dir)
    responses = lake.table("album_batch_responses")
    run_date = run_date or _latest(responses, "run_date")
    reports = []
    seeded_now = not house.seeded()
    if seeded_now:
        first = landing["landing_artist"].select(iso_date("execution_date").alias("d")).agg(F.min("d")).first()[0]
        seeded = initial_seed_load(spark, source_dir, first.isoformat())
        reports.append(seeded.select(F.lit("seed").alias("stage"), "table", "rows"))
    if run_date != _seed_date(spark, house):
        pages = lake.table("ranking_pages")
        if pages.where(F.col("run_date") == run_date).limit(1).count():
            names = crawl_new_artist_names(spark, source_dir, run_date)
            reports.append(names.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("crawl").alias("stage"), F.lit("artist_name").alias("table"), "rows"))
        artists = crawl_artists(spark, source_dir, run_date)
        reports.append(artists.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("crawl").alias("stage"), F.lit("artist").alias("table"), "rows"))
        for df in (crawl_albums_tracks(spark, source_dir, run_date), crawl_track_features(spark, source_dir, run_date)):
            reports.append(df.select(F.lit("crawl").alias("stage"), "table", "rows"))
    store = _landing_store(spark, house, landing)
    seed_date = _seed_date(spark, house)
    house = refresh.Lakehouse(spark, f"{house.root}/daily")
    if seeded_now:
        seed_day = house.load_bronze(store, seed_date)
        reports.append(seed_day.select(F.lit("bronze").alias("stage"), "table", "rows"))
    day = house.load_bronze(store, run_date)
    reports.append(day.select(F.lit("bronze").alias("stage"), "table", "rows"))
    bronze_frames = {
        table: house.bronze_history(table, store[landing_name])
        for landing_name, table in refresh.BRONZE_OF_LANDING.items()
    }
    reports.append(house.publish("silver", house.silver_frames(bronze_frames)).select(F.lit("silver").alias("stage"), "table", "rows"))
    reports.append(house.publish_gold().select(F.lit("gold").alias("stage"), "table", "rows"))
    warehouse = house.load_warehouse()
    reports.append(warehouse.select(F.lit("warehouse").alias("stage"), "table", "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _seed_date(spark: SparkSession, house: refresh.Lakehouse) -> str | None:
    return house.read("landing", "_seeded").first()["run_date"] if house.has("landing", "_seeded") else None


# Streaming.
def landing_stream_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream newly landed documents of the source folder into bronze; rows held per table and date."""
    schemas = {name: MusicLake(spark, source_dir).table(name).schema for name in LANDING_TABLES}
    root = storage.lake_root(spark, source_dir)
    return landing_stream.stream_landing_to_bronze(spark, source_dir, root, schemas)


def ranking_stream_new_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream chart pages as they arrive; every day's new artist names so far."""
    lake = MusicLake(spark, source_dir)
    pages, artists = (
        landing_stream.read_collection_stream(spark, source_dir, name, lake.table(name).schema) for name in ("ranking_pages", "landing_artist")
    )
    return landing_stream.stream_new_artist_names(spark, pages, artists, storage.lake_root(spark, source_dir))


# Similar tracks for the whole catalogue.
def similar_tracks_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most similar tracks of every track with a genre, exact."""
    return neighbours.similar_tracks_all(_model_input_once(MusicLake(spark, source_dir)).feature_table)


def similar_tracks_all_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximately the ten most similar tracks of every track, in near-linear work per genre."""
    return neighbours.similar_tracks_all_approx(_model_input_once(MusicLake(spark, source_dir)).feature_table)


def similar_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten artists most like each artist in genre and sound."""
    return artist_neighbours.similar_artists(_model_input_once(MusicLake(spark, source_dir)).model_input)


def recommender_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement and coverage of the similar-track lists of the whole catalogue, per rank."""
    lake = _model_input_once(MusicLake(spark, source_dir))
    lists = neighbours.similar_tracks_all(lake.feature_table).checkpoint(eager=True)
    return evaluation.recommender_evaluation(lists, lake.model_input)


def recommender_feature_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and release the similar-track feature table with its genre vocabulary; return the saved table.

    Both are released together, so the table and the vocabulary that indexes
    its tokens always come from the same model input.
    """
    lake = _model_input_once(MusicLake(spark, source_dir))
    paths = _releases(spark, source_dir).publish({"track_vectors": lake.feature_table, "genre_vocabulary": lake.vocabulary})
    return storage.read(spark, paths["track_vectors"])


# Trends.
def artist_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Followers and popularity per artist and crawl day, with the change since the previous crawl."""
    return trends.artist_growth(MusicLake(spark, source_dir).bronze_artist)


def label_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums, tracks and explicit-track share per record label."""
    lake = MusicLake(spark, source_dir)
    return trends.label_share(lake.silver_album, lake.silver_track)


def genre_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums and tracks per artist genre and release year."""
    lake = MusicLake(spark, source_dir)
    return trends.genre_trend(lake.silver_artist, lake.silver_album, lake.silver_track)


def mood_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of Happy, Sad and Neutral tracks within each genre."""
    return mood.mood_mix(_saved_moods(spark, source_dir))

"""A small hand-built catalogue run through every layer, with hand-derived answers.

The rows are made up for the test: odd values (null ids, junk counts, empty
and missing genres, an album whose owner was never crawled, tracks without
features or albums) are there on purpose.
"""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from musiclake.plans import audit, features, gold, search, silver, similar, summary
from musiclake.plans.bronze import (
    bronze_album_frame,
    bronze_artist_frame,
    bronze_track_feature_frame,
    bronze_track_frame,
)

ARTIST = ("artist_id string, artist_name string, genres string, followers string, popularity string, "
          "artist_image string, artist_type string, external_url string, href string, artist_uri string, "
          "execution_date string")
ALBUM = ("artist string, artist_id string, album_id string, name string, type string, genres string, label string, "
         "popularity string, available_markets string, release_date string, release_date_precision string, "
         "total_tracks string, copyrights string, restrictions string, external_url string, href string, "
         "image string, uri string, execution_date string")
TRACK = ("artists string, album_id string, album_name string, track_id string, name string, track_number int, "
         "type string, available_markets string, disc_number int, duration_ms int, explicit string, "
         "external_urls string, href string, restrictions string, preview_url string, uri string, is_local string, "
         "execution_date string")
FEATURE = ("track_id string, danceability float, energy float, key int, loudness float, mode int, speechiness float, "
           "acousticness float, instrumentalness float, liveness float, valence float, tempo float, "
           "time_signature int, track_href string, type_feature string, analysis_url string, execution_date string")

D1 = "2024-12-01"


@pytest.fixture(scope="module")
def example(spark):
    def artist(i, name, genres, followers, popularity, day=D1):
        return (i, name, genres, followers, popularity, None, "artist", None, None, None, day)

    artists = spark.createDataFrame(
        [
            artist("a1", "Alpha", "pop, dance pop", "100", "90"),
            artist("a1", "Alpha", "pop, dance pop", "120", "91", "2024-12-02"),
            artist("a2", "Beta", "pop", None, "50"),
            artist("a3", "Гамма", "", "12.0", None),
            artist("a4", "O'Delta", None, "abc", "10"),
            artist(None, "Ghost", "rock", "5", "5"),
        ],
        ARTIST,
    )

    def album(i, owner):
        return (None, owner, i, f"album {i}", "album", "", "Unknown", "1", "", "1/5/2020", "day", "3",
                "No copyrights information", None, None, None, None, None, D1)

    albums = spark.createDataFrame([album("b1", "a1"), album("b2", "a2"), album("b3", "a3"), album("b4", "a9")], ALBUM)

    def track(i, album_id, name):
        return (None, album_id, None, i, name, 1, "track", "", 1, 1000, "False", None, None, None, None, None,
                "False", D1)

    tracks = spark.createDataFrame(
        [track("t1", "b1", "Sun"), track("t2", "b1", "Sunset"), track("t3", "b2", "Moon"), track("t4", "b3", "Star"),
         track("t5", "b1", "Rain"), track("t6", "b4", "Lost"), track("t7", "b9", "Void")],
        TRACK,
    )

    def feature(i, v):
        return (i, float(v), float(v), v, float(v), 1, float(v), float(v), float(v), float(v), float(v), float(v),
                4, None, None, None, D1)

    feats = spark.createDataFrame([feature("t1", 1), feature("t2", 0), feature("t3", 1), feature("t4", 0)], FEATURE)
    s_artist = silver.silver_artist(bronze_artist_frame(artists))
    s_album = silver.silver_album(bronze_album_frame(albums))
    s_track = silver.silver_track(bronze_track_frame(tracks))
    s_feat = silver.silver_track_feature(bronze_track_feature_frame(feats))
    genres = gold.dim_genres(s_artist)
    dims = {
        "dim_genres": genres,
        "dim_artist": gold.dim_artist(s_artist),
        "dim_artist_genres": gold.dim_artist_genres(s_artist, genres),
        "dim_album": gold.dim_album(s_album),
        "dim_track_feature": s_feat,
        "fact_track": gold.fact_track(s_track, s_album),
    }
    ts = summary.track_summary(summary.artist_albums(s_artist, s_album), summary.track_features(s_track, s_feat))
    mi = summary.model_input(ts)
    table = features.feature_table(mi)
    at = search.artist_tracks(dims["fact_track"], dims["dim_artist"])
    return {"silver_artist": s_artist, "dims": dims, "summary": ts, "model_input": mi, "features": table,
            "artist_tracks": at}


def test_silver_artist(example):
    rows = {(r["id"], r["genres"]): r for r in example["silver_artist"].collect()}
    assert len(example["silver_artist"].collect()) == 5
    assert rows[("a1", "pop")]["followers"] == 120 and rows[("a1", "dance pop")]["followers"] == 120
    assert rows[("a2", "pop")]["followers"] == 0
    assert rows[("a3", "")]["followers"] == 12
    assert rows[("a4", None)]["followers"] == 0


def test_gold(example):
    d = example["dims"]
    assert sorted(map(tuple, d["dim_genres"].collect())) == [("gns0", ""), ("gns1", "dance pop"), ("gns2", "pop")]
    assert (d["dim_artist"].count(), d["dim_artist_genres"].count(), d["fact_track"].count()) == (4, 5, 6)
    assert d["dim_artist_genres"].where("artist_id = 'a4'").first()["genres_id"] is None
    assert "t7" not in {r["track_id"] for r in d["fact_track"].collect()}
    violations = {r["constraint"]: r["violations"] for r in audit.key_audit(d).collect()}
    assert violations["fact_track.artist_id"] == 1
    assert violations["fact_track.track_id"] == 2


def test_summary_and_tokens(example):
    assert example["summary"].count() == 8
    assert example["model_input"].count() == 6
    vocab = {r["token"]: r["total"] for r in features.genre_counts(features.genre_tokens(example["model_input"])).collect()}
    assert vocab == {"pop": 5, "dance": 2, "": 1}


def test_search(example):
    top = search.top_tracks(example["artist_tracks"]).collect()
    assert [r["track_id"] for r in top] == ["t1", "t3", "t4"]
    found = search.search_prefix(example["artist_tracks"], "sun").collect()
    assert sorted(r["track_id"] for r in found) == ["t1", "t2"]
    with pytest.raises(ValueError):
        search.search_prefix(example["artist_tracks"], "", None)


def test_similar(example):
    ft, at = example["features"], example["artist_tracks"]
    got = [(r["track_id"], r["score"]) for r in similar.similar_tracks(ft, at, "t1", "b1").collect()]
    assert got == [("t3", round(11 / math.sqrt(132), 6)), ("t2", round(2 / math.sqrt(24), 6))]
    with_seed = [(r["track_id"], r["score"]) for r in similar.similar_tracks_with_seed(ft, "t1").collect()]
    assert with_seed == [("t1", 1.0)] + got
    assert similar.similar_tracks(ft, at, "t4", "b3").count() == 0
    assert [r["track_id"] for r in similar.similar_tracks_with_seed(ft, "t4").collect()] == ["t4"]
    fallback = similar.similar_tracks(ft, at, "t5", "b1").collect()
    assert sorted(r["track_id"] for r in fallback) == ["t1", "t2"] and all(r["score"] is None for r in fallback)
    assert similar.similar_tracks_with_seed(ft, "nope").count() == 0

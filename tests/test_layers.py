"""Silver, gold, summary and search queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from musiclake import jobs
from musiclake.plans import gold, search, silver, summary
from tests.oracle import assert_same, duck

CASES = [
    ("silver_artist", silver.SILVER_ARTIST_SQL),
    ("silver_album", silver.SILVER_ALBUM_SQL),
    ("silver_track", silver.SILVER_TRACK_SQL),
    ("silver_track_feature", silver.SILVER_TRACK_FEATURE_SQL),
    ("dim_genres", gold.DIM_GENRES_SQL),
    ("dim_artist", gold.DIM_ARTIST_SQL),
    ("dim_artist_genres", gold.DIM_ARTIST_GENRES_SQL),
    ("dim_album", gold.DIM_ALBUM_SQL),
    ("fact_track", gold.FACT_TRACK_SQL),
    ("artist_tracks", search.ARTIST_TRACKS_SQL),
    ("first_track_per_artist", search.FIRST_TRACK_PER_ARTIST_SQL),
    ("top_tracks", search.TOP_TRACKS_SQL),
    ("dedup_titles", search.DEDUP_TITLES_SQL),
    ("search_prefix", search.SEARCH_PREFIX_SQL),
    ("album_picks", search.ALBUM_PICKS_SQL),
    ("track_lookup", search.TRACK_LOOKUP_SQL),
    ("artist_albums", summary.ARTIST_ALBUMS_SQL),
    ("track_features", summary.TRACK_FEATURES_SQL),
    ("track_summary", summary.TRACK_SUMMARY_SQL),
    ("model_input", summary.MODEL_INPUT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, source), sql, duck(source))

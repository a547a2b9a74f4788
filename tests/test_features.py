"""Recommender features and similar-track queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from musiclake import jobs
from musiclake.plans import features, similar
from tests.oracle import assert_same, duck

CASES = [
    ("genre_tokens", features.GENRE_TOKENS_SQL),
    ("genre_counts", features.GENRE_COUNTS_SQL),
    ("min_max_scale", features.MIN_MAX_SCALE_SQL),
    ("z_score", features.Z_SCORE_SQL),
    ("assemble_features", features.ASSEMBLE_FEATURES_SQL),
    ("cosine_scores", similar.COSINE_SCORES_SQL),
    ("genre_candidates", similar.GENRE_CANDIDATES_SQL),
    ("similar_tracks", similar.SIMILAR_TRACKS_SQL),
    ("similar_tracks_with_seed", similar.SIMILAR_TRACKS_WITH_SEED_SQL),
    ("search_contains", similar.SEARCH_CONTAINS_SQL),
    ("recommender_feature_build", features.RECOMMENDER_FEATURE_BUILD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, source), sql, duck(source))

"""Trend analyses agree with their SQL statements."""

from __future__ import annotations

import pytest

from musiclake import jobs
from musiclake.plans import trends
from tests.oracle import assert_same, duck

CASES = [
    ("artist_growth", trends.ARTIST_GROWTH_SQL),
    ("label_share", trends.LABEL_SHARE_SQL),
    ("genre_trend", trends.GENRE_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, source), sql, duck(source))

"""Statistics and audits agree with their SQL statements; sketches stay within their error."""

from __future__ import annotations

import math

import pytest

from musiclake import jobs
from musiclake.plans import audit, insights
from tests.oracle import assert_same, duck

CASES = [
    ("most_followed", insights.MOST_FOLLOWED_SQL),
    ("artist_row_counts", insights.ARTIST_ROW_COUNTS_SQL),
    ("artist_mean_followers", insights.ARTIST_MEAN_FOLLOWERS_SQL),
    ("genre_mean_popularity", insights.GENRE_MEAN_POPULARITY_SQL),
    ("top_genres", insights.TOP_GENRES_SQL),
    ("distinct_genres", insights.DISTINCT_GENRES_SQL),
    ("null_profile", insights.NULL_PROFILE_SQL),
    ("table_shape", insights.TABLE_SHAPE_SQL),
    ("albums_by_year", insights.ALBUMS_BY_YEAR_SQL),
    ("artist_longevity", insights.ARTIST_LONGEVITY_SQL),
    ("top_artists_popularity", insights.TOP_ARTISTS_POPULARITY_SQL),
    ("top_artists_followers", insights.TOP_ARTISTS_FOLLOWERS_SQL),
    ("sample_rows", insights.SAMPLE_ROWS_SQL),
    ("key_audit", audit.KEY_AUDIT_SQL),
    ("duplicate_report", audit.DUPLICATE_REPORT_SQL),
    ("late_landing_report", audit.LATE_LANDING_REPORT_SQL),
    ("release_date_parse", audit.RELEASE_DATE_PARSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, source), sql, duck(source))


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["item"]: r["estimate"] for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    con = duck(sf001)
    for item, est in got.items():
        table, col = item.split(".")
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM {table}").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact, (item, est, exact)


def test_follower_quantiles_rank_error(spark, sf001):
    rows = jobs.approx_followers_quantiles(spark, sf001).collect()
    values = sorted(r["followers"] for r in jobs.dim_artist(spark, sf001).collect() if r["followers"] is not None)
    n = len(values)
    for r in rows:
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["followers"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, target)

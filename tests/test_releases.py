"""Released tables, the saved mood model and what reads them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from musiclake import jobs, storage
from musiclake.lake import MusicLake
from musiclake.releases import Releases


@pytest.fixture(scope="module")
def lake(spark):
    """A lake of its own with one release of the app's tables, and what the release reported."""
    spark.conf.set(storage.LAKE_DIR_SETTING, tempfile.mkdtemp(prefix="musiclake-lake-", dir="/tmp"))
    yield
    spark.conf.unset(storage.LAKE_DIR_SETTING)


@pytest.fixture(scope="module")
def report(spark, sf001, lake):
    fresh = {job: sorted(map(tuple, getattr(jobs, job)(spark, sf001).collect()), key=repr) for job in ("top_tracks", "search_prefix", "album_picks")}
    return fresh, {row["table"]: row["rows"] for row in jobs.app_tables_publish(spark, sf001).collect()}


def test_a_failed_build_keeps_the_release_before(spark):
    releases = Releases(spark, tempfile.mkdtemp(prefix="musiclake-release-", dir="/tmp"))
    assert releases.tables() == {} and releases.read("a") is None
    first = {"a": spark.range(3), "b": spark.range(4)}
    releases.publish(first)
    before = releases.tables()
    broken = spark.range(5).select(F.raise_error(F.lit("broken")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        releases.publish({"a": spark.range(9), "b": broken})
    assert releases.tables() == before and releases.read("a").count() == 3
    releases.publish({"b": spark.range(7)})
    assert releases.tables()["a"] == before["a"] and releases.read("b").count() == 7
    assert spark.read.parquet(before["b"]).count() == 4


def test_app_tables_fit_together(spark, sf001, report):
    _, rows = report
    assert list(rows) == ["dim_genres", "dim_artist", "dim_artist_genres", "dim_album", "dim_track_feature", "fact_track", "track_vectors", "track_moods"]
    assert rows["track_vectors"] == rows["track_moods"] == MusicLake(spark, sf001).model_input.count()
    app = jobs._releases(spark, sf001)
    facts = app.read("fact_track")
    for table in ("track_vectors", "track_moods"):
        assert app.read(table).join(facts, "track_id", "left_anti").count() == 0


def test_searches_read_the_release_and_match_a_rebuild(spark, sf001, report, monkeypatch):
    fresh, _ = report

    def rebuild(*_):
        raise AssertionError("a released table was built again")

    for name in ("_landed", "table"):
        monkeypatch.setattr(MusicLake, name, rebuild)
    assert {job: sorted(map(tuple, getattr(jobs, job)(spark, sf001).collect()), key=repr) for job in fresh} == fresh
    assert jobs.similar_tracks(spark, sf001).count() and jobs.mood_picks(spark, sf001).count()

"""Chart careers, crawl backlog and song versions on small rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from musiclake import jobs
from musiclake.plans import backlog, charts, versions


def day(number: int) -> dt.date:
    return dt.date(2024, 12, number)


def test_chart_history(spark):
    rows = [
        ("A", "3", "2024-12-01"),
        ("A", "2", "2024-12-01"),
        ("A", "2", "2024-12-01"),
        ("A", "2", "2024-12-04"),
        ("B", "1", "2024-12-04"),
        ("B", "1", "2024-12-05"),
        ("A", "9", "2024-12-06"),
        ("", "1", "2024-12-07"),
        (None, "1", "2024-12-07"),
        ("C", "1.5", "2024-12-07"),
        ("C", None, "2024-12-07"),
        ("C", "1", "someday"),
        ("a", "7", "2024-12-06"),
    ]
    found = charts.chart_history(spark.createDataFrame(rows, "artist string, pos string, execution_date string"))
    # No chart came out on the 2nd and 3rd, so the 1st and the 4th follow each other.
    assert sorted(map(tuple, found.collect())) == [
        ("A", 3, day(1), day(6), 2, day(1), 2),
        ("B", 2, day(4), day(5), 1, day(4), 2),
        ("a", 1, day(6), day(6), 7, day(6), 1),
    ]


def test_crawl_backlog(spark):
    frame = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names.split()))
    artists = frame([("a1", "x"), (None, "x")], "artist_id execution_date")
    albums = frame(
        [("a1", "b1", "2024-12-01"), ("a2", "b1", "2024-12-03"), ("a2", "b2", "2024-12-02"), ("a3", None, None), (None, "b3", "x")],
        "artist_id album_id execution_date",
    )
    tracks = frame([("b1", "t1", "x"), ("b9", "t2", "2024-12-05"), (None, "t2", "2024-12-04")], "album_id track_id execution_date")
    features = frame([("t1", None)], "track_id execution_date")
    searches = frame(
        [("q1", None, "2024-12-01"), ("q1", "{}", "2024-12-02"), ("q2", None, "2024-12-02"), ("q2", None, "2024-12-01"), (None, None, "x")],
        "query body run_date",
    )
    found = backlog.crawl_backlog(artists, albums, tracks, features, searches)
    assert sorted(map(tuple, found.collect())) == [
        ("album", "b9", 1, day(5)),
        ("artist", "a2", 2, day(2)),
        ("artist", "a3", 1, None),
        ("artist_name", "q2", 2, day(1)),
        ("track_feature", "t2", 2, day(4)),
    ]


@pytest.mark.parametrize(
    "name,title",
    [
        ("Moon", "moon"),
        ("  Blue\t\n Moon - Live ", "blue moon"),
        ("Moon - Remastered 2011 (feat. B) - LIVE", "moon"),
        ("Moon - Remastered", "moon"),
        ("Moon(feat. (x) y)", "moon(feat. (x) y)"),
        ("Moon (feat. A & B)", "moon"),
        ("Moon (Live)", "moon (live)"),
        ("Moon - Remastered 11", "moon - remastered 11"),
        ("(feat. A) - Live", "(feat. a)"),
        ("- Live", "- live"),
        (" \t", ""),
    ],
)
def test_song_title(spark, name, title):
    row = spark.createDataFrame([(name,)], "name string").select(versions.song_title("name")).first()
    assert row[0] == title


def test_song_versions(spark):
    rows = [("t3", "a", "Moon"), ("t1", "a", "MOON - Live"), ("t2", "b", "Moon"), ("t4", None, "Moon"), ("t5", "a", " "), ("t6", "a", None)]
    found = versions.song_versions(spark.createDataFrame(rows, "track_id string, artist_id string, name string"))
    assert sorted(map(tuple, found.collect())) == [("t1", "t1", 2), ("t2", "t2", 1), ("t3", "t1", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_keep_their_laws(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    careers = jobs.chart_history(spark, source)
    assert careers.count() == careers.select("artist").distinct().count() > 0
    assert careers.where("longest_run < 1 or longest_run > days or best_day < first_day or best_day > last_day").isEmpty()
    todo = jobs.crawl_backlog(spark, source)
    assert todo.count() == todo.select("kind", "id").distinct().count() > 0
    songs = jobs.song_versions(spark, source)
    sizes = songs.groupBy("song_id").count().join(songs, "song_id")
    assert sizes.count() > 0 and sizes.where("count <> versions").isEmpty()

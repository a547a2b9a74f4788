"""Streaming jobs: files arriving in two waves, with a restart between, give the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from musiclake import storage
from musiclake.lake import MusicLake
from musiclake.plans import ingest, refresh
from musiclake.sources.landing import LANDING_TABLES
from musiclake.streaming import landing as landing_stream
from tests.oracle import duck


def _arrivals(source: str, name: str, key: str, folder: str) -> list[str]:
    """Split one table into files by arrival day (test-made arrival files), oldest first."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    days = pc.strftime(table[key], format="%Y-%m-%d")
    paths = []
    for i, day in enumerate(sorted(set(days.to_pylist()))):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(table.filter(pc.equal(days, day)), path)
        paths.append(path)
    return paths


def test_landing_stream_matches_daily_loads_across_restart(spark, sf001):
    incoming = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    files = {t: _arrivals(sf001, t, "landed_at", staged) for t in LANDING_TABLES}
    schemas = {t: MusicLake(spark, sf001).table(t).schema for t in LANDING_TABLES}
    for t, paths in files.items():
        for p in paths[: len(paths) // 2]:
            os.link(p, os.path.join(incoming, os.path.basename(p)))
    landing_stream.stream_landing_to_bronze(spark, incoming, root, schemas).collect()
    for t, paths in files.items():
        for p in paths[len(paths) // 2:]:
            os.link(p, os.path.join(incoming, os.path.basename(p)))
    got = {(r["table"], r["execution_date"].isoformat()): r["rows"]
           for r in landing_stream.stream_landing_to_bronze(spark, incoming, root, schemas).collect()}
    con = duck(sf001)
    expected = {}
    for t in LANDING_TABLES:
        rows = con.execute(
            f"SELECT execution_date, count(*) FROM {t} WHERE regexp_full_match(execution_date, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(execution_date AS DATE) IS NOT NULL GROUP BY 1"
        ).fetchall()
        for d, n in rows:
            expected[("bronze_" + t[len("landing_"):], d)] = n
    assert got == expected
    # Silver reads the same store as after daily loads.
    house = refresh.Lakehouse(spark, root)
    landing = {t: MusicLake(spark, sf001).table(t) for t in LANDING_TABLES}
    frames = house.silver_frames({table: house.bronze_history(table, landing[name]) for name, table in refresh.BRONZE_OF_LANDING.items()})
    fresh = MusicLake(spark, sf001)
    for name, frame in frames.items():
        assert frame.exceptAll(getattr(fresh, name)).count() == 0 and frame.count() == getattr(fresh, name).count()


def test_ranking_stream_judges_history_by_run_date(spark, data_root):
    source = f"{data_root}/sf0.1"
    incoming = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    table = pq.read_table(os.path.join(source, "ranking_pages.parquet"))
    # Made-up arrival order for the test: the newest chart day arrives first.
    order = sorted(range(table.num_rows), key=lambda i: table["run_date"][i].as_py(), reverse=True)
    lake = MusicLake(spark, source)
    stream = lambda folder, name: landing_stream.read_collection_stream(spark, folder, name, lake.table(name).schema, 40)
    follow = lambda: landing_stream.stream_new_artist_names(spark, stream(incoming, "ranking_pages"), stream(source, "landing_artist"), root)
    for n, i in enumerate(order):
        pq.write_table(table.slice(i, 1), os.path.join(incoming, f"ranking_pages-{n:04d}.parquet"))
        if n == 1:
            follow().collect()
    expected = ingest.new_artist_names(lake.table("ranking_pages"), lake.landing_artist)
    assert sorted(map(tuple, follow().collect())) == sorted(map(tuple, expected.collect()))
    assert storage.exists(spark, f"{root}/checkpoints/chart_new_names")


def test_a_late_page_takes_names_from_the_day_they_were_new_on(spark):
    # Made-up chart pages for the test.
    incoming, root = (tempfile.mkdtemp(prefix=name, dir="/tmp") for name in ("pages-", "lake-"))
    page = lambda *names: "<table><tr><th>Pos</th><th>Artist</th></tr>" + "".join(f"<tr><td>{n}</td><td>{x}</td></tr>" for n, x in enumerate(names, 1)) + "</table>"
    arrivals = [("pages", 1, "2024-01-03", page("A", "B")), ("pages", 2, "2024-01-04", page("A", "C")), ("pages", 3, "2024-01-02", page("B", "A")),
                ("artists", "C", "2024-01-01"), ("pages", 4, "never", page("D"))]
    schemas = {"pages": "page_id bigint, run_date string, html string", "artists": "artist_name string, execution_date string"}
    stream = lambda name: landing_stream.read_collection_stream(spark, incoming, name, schemas[name])
    held = []
    for name in schemas:
        spark.createDataFrame([], schemas[name]).write.parquet(f"{incoming}/{name}-none.parquet")
    for number, (name, *row) in enumerate(arrivals):
        spark.createDataFrame([tuple(row)], schemas[name]).write.parquet(f"{incoming}/{name}-{number}.parquet")
        found = landing_stream.stream_new_artist_names(spark, stream("pages"), stream("artists"), root)
        held.append(sorted((row.execution_date[-2:], row.artist) for row in found.collect()))
    late = [("02", "A"), ("02", "B")]
    assert held == [[("03", "A"), ("03", "B")], [("03", "A"), ("03", "B"), ("04", "C")], [*late, ("04", "C")], late, late]

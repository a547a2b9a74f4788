"""Publishing jobs: reports agree with SQL, reruns change nothing, merges equal rebuilds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from musiclake import jobs, storage
from musiclake.operators.dedup import latest_per_key
from musiclake.plans import merge, refresh
from musiclake.plans.silver import SILVER_TABLES
from tests.oracle import assert_same, duck, norm


@pytest.fixture()
def lake_dir(spark):
    path = tempfile.mkdtemp(prefix="musiclake-lake-", dir="/tmp")
    spark.conf.set(storage.LAKE_DIR_SETTING, path)
    yield path
    spark.conf.unset(storage.LAKE_DIR_SETTING)


CASES = [
    ("bronze_artist", refresh.BRONZE_ARTIST_SQL),
    ("bronze_album", refresh.BRONZE_ALBUM_SQL),
    ("bronze_track", refresh.BRONZE_TRACK_SQL),
    ("bronze_track_feature", refresh.BRONZE_TRACK_FEATURE_SQL),
    ("bronze_load", refresh.BRONZE_LOAD_SQL),
    ("silver_load", refresh.SILVER_LOAD_SQL),
    ("gold_load", refresh.GOLD_LOAD_SQL),
    ("warehouse_load", refresh.WAREHOUSE_LOAD_SQL),
    ("silver_upsert", refresh.SILVER_UPSERT_SQL),
    ("refresh_catch_up", refresh.REFRESH_CATCH_UP_SQL),
    ("initial_seed_load", refresh.INITIAL_SEED_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_and_rerun_is_stable(spark, sf001, lake_dir, name, sql):
    first = getattr(jobs, name)(spark, sf001)
    assert_same(first, sql, duck(sf001))
    assert_same(getattr(jobs, name)(spark, sf001), sql, duck(sf001))


def test_bronze_rerun_holds_the_day_once(spark, sf001, lake_dir):
    report = {r["table"]: r["rows"] for r in jobs.bronze_load(spark, sf001, "2024-10-01").collect()}
    jobs.bronze_load(spark, sf001, "2024-10-01").collect()
    jobs.bronze_load(spark, sf001, "2024-10-02").collect()
    house = refresh.Lakehouse(spark, lake_dir)
    held = house.read("bronze", "bronze_artist").where("execution_date = DATE'2024-10-01'").count()
    assert held == report["bronze_artist"] > 0
    landed = jobs.MusicLake(spark, sf001).landing_artist.where("execution_date = '2024-10-02'").count()
    assert house.read("bronze", "bronze_artist").where("execution_date = DATE'2024-10-02'").count() == landed


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_silver_merge_equals_rebuild_and_is_idempotent(spark, sf001, lake_dir):
    merged = {r["table"]: r["rows"] for r in jobs.silver_upsert(spark, sf001, "2024-11-15").collect()}
    house = refresh.Lakehouse(spark, lake_dir)
    after_merge = {t: _rows(house.read("silver", t)) for t in merged}
    landing = jobs._landing(jobs.MusicLake(spark, sf001))
    history = {
        table: house.bronze_history(table, landing[ln]).where("execution_date <= DATE'2024-11-15'")
        for ln, table in refresh.BRONZE_OF_LANDING.items()
    }
    rebuilt = house.silver_frames(history)
    for t, frame in rebuilt.items():
        assert _rows(frame) == after_merge[t], t
    again = {r["table"]: r["rows"] for r in jobs.merge.merge_silver(house, house.silver_frames(
        {t: df.where("execution_date = DATE'2024-11-15'") for t, df in
         {table: house.bronze_history(table, landing[ln]) for ln, table in refresh.BRONZE_OF_LANDING.items()}.items()}
    )).collect()}
    assert again == merged


def test_catch_up_resumes_after_a_stop(spark, sf001, lake_dir):
    clean = sorted(map(tuple, jobs.refresh_catch_up(spark, sf001, "2024-12-20", "2024-12-24").collect()))
    house = refresh.Lakehouse(spark, lake_dir)
    days = {f"2024-12-{day}" for day in range(21, 25)}
    assert set(house.completed_days()) == days
    silver = {t: _rows(house.read("silver", t)) for t in SILVER_TABLES}
    # A run that stopped after the second day has recorded two days only.
    stopped = refresh.Lakehouse(spark, f"{lake_dir}/stopped")
    landing = jobs._landing(jobs.MusicLake(spark, sf001))
    for day in sorted(days)[:2]:
        stopped.load_bronze(landing, day).collect()
        stopped.record_completed(day, refresh.landed_rows(landing, [day])[day])
    spark.conf.set(storage.LAKE_DIR_SETTING, stopped.root)
    resumed = sorted(map(tuple, jobs.refresh_catch_up(spark, sf001, "2024-12-20", "2024-12-24").collect()))
    assert resumed == clean
    assert {t: _rows(stopped.read("silver", t)) for t in SILVER_TABLES} == silver


def test_catch_up_of_an_earlier_range_reports_all_landed_rows(spark, sf001, lake_dir):
    jobs.refresh_catch_up(spark, sf001).collect()
    house = refresh.Lakehouse(spark, lake_dir)
    caught_up = {t: _rows(house.read("silver", t)) for t in SILVER_TABLES}
    report = jobs.refresh_catch_up(spark, sf001, "2024-09-30", "2024-10-02").collect()
    landed = {
        (table, str(day)): jobs.MusicLake(spark, sf001).table(name).where(f"execution_date = '{day}'").count()
        for name, table in refresh.BRONZE_OF_LANDING.items()
        for day in ("2024-10-01", "2024-10-02")
    }
    assert {(r["table"], str(r["execution_date"])): r["rows"] for r in report} == landed
    jobs.silver_load(spark, sf001).collect()
    assert {t: _rows(house.read("silver", t)) for t in SILVER_TABLES} == caught_up


def test_a_day_with_late_rows_is_loaded_again(spark, sf001, lake_dir, monkeypatch):
    whole = jobs._landing
    early = lambda lake: {name: df.where("execution_date <> '2024-12-23' OR landed_at < '2024-12-23 12:00:00'") for name, df in whole(lake).items()}
    monkeypatch.setattr(jobs, "_landing", early)
    first = jobs.refresh_catch_up(spark, sf001, "2024-12-22", "2024-12-24").collect()
    monkeypatch.setattr(jobs, "_landing", whole)
    loads = []
    load = refresh.Lakehouse.load_bronze
    monkeypatch.setattr(refresh.Lakehouse, "load_bronze", lambda house, landing, day: loads.append(day) or load(house, landing, day))
    second = jobs.refresh_catch_up(spark, sf001, "2024-12-22", "2024-12-24").collect()
    assert loads == ["2024-12-23"] and sum(row["rows"] for row in second) > sum(row["rows"] for row in first)


def test_the_next_day_is_merged_without_a_rebuild(spark, sf001, lake_dir, monkeypatch):
    landing = jobs._landing(jobs.MusicLake(spark, sf001))
    last = refresh.latest_run_date(landing)
    jobs.silver_upsert(spark, sf001, refresh.last_date_before(landing, last)).collect()
    monkeypatch.setattr(refresh.Lakehouse, "publish_silver", lambda *_: pytest.fail("silver was rebuilt"))
    jobs.silver_upsert(spark, sf001, last).collect()
    house = refresh.Lakehouse(spark, lake_dir)
    merged = {t: _rows(house.read("silver", t)) for t in SILVER_TABLES}
    jobs.silver_upsert(spark, sf001, last).collect()
    assert {t: _rows(house.read("silver", t)) for t in SILVER_TABLES} == merged
    fresh = jobs.MusicLake(spark, sf001)
    assert {t: _rows(getattr(fresh, t)) for t in SILVER_TABLES} == merged


def test_a_day_that_lost_its_rows_becomes_empty(spark, sf001, lake_dir):
    landing = jobs._landing(jobs.MusicLake(spark, sf001))
    house = refresh.Lakehouse(spark, lake_dir)
    assert sum(r["rows"] for r in house.load_bronze(landing, "2024-10-01").collect()) > 0
    emptied = {name: df.where("execution_date <> '2024-10-01'") for name, df in landing.items()}
    assert sum(r["rows"] for r in house.load_bronze(emptied, "2024-10-01").collect()) == 0


def test_silver_ignores_the_daily_run_and_lakes_keep_their_warehouses(spark, sf001, lake_dir):
    before = sorted(map(tuple, jobs.warehouse_load(spark, sf001).collect()))
    silver = sorted(map(tuple, jobs.silver_load(spark, sf001).collect()))
    jobs.daily_refresh(spark, sf001).collect()
    assert sorted(map(tuple, jobs.silver_load(spark, sf001).collect())) == silver
    assert sorted(map(tuple, jobs.warehouse_load(spark, sf001).collect())) == before
    jobs.warehouse_load(spark, sf001, "shared_name").collect()
    with pytest.raises(ValueError, match="another lake"):
        house = refresh.Lakehouse(spark, lake_dir)
        house.root = f"{lake_dir}/daily"
        house.load_warehouse("shared_name")


def test_searches_read_saved_tables(spark, sf001, lake_dir, monkeypatch):
    serve = lambda: [sorted(map(tuple, job(spark, sf001).collect())) for job in (jobs.mood_picks, jobs.similar_tracks_with_seed)]
    first = serve()

    def refit(*_):
        raise AssertionError("a saved table was built again")

    monkeypatch.setattr(jobs, "mood_table_build", refit)
    monkeypatch.setattr(jobs, "recommender_feature_build", refit)
    assert serve() == first


def test_daily_refresh_seeds_then_repeats_stably(spark, sf001, lake_dir):
    first = {(r["stage"], r["table"]): r["rows"] for r in jobs.daily_refresh(spark, sf001).collect()}
    assert first[("seed", "artist")] > 0 and first[("gold", "fact_track")] > 0
    second = {(r["stage"], r["table"]): r["rows"] for r in jobs.daily_refresh(spark, sf001).collect()}
    assert not any(stage == "seed" for stage, _ in second)
    for key in ("silver", "gold", "warehouse"):
        assert {k: v for k, v in first.items() if k[0] == key} == {k: v for k, v in second.items() if k[0] == key}


def test_queries_read_published_layers(spark, sf001, lake_dir):
    from musiclake.lake import MusicLake
    from musiclake.plans import search

    jobs.gold_load(spark, sf001).collect()
    published = MusicLake(spark, sf001, published=lake_dir)
    fresh = MusicLake(spark, sf001)
    assert sorted(map(tuple, search.top_tracks(published.artist_tracks).collect())) == sorted(
        map(tuple, search.top_tracks(fresh.artist_tracks).collect())
    )
    assert published.silver_track.count() == fresh.silver_track.count()


def test_a_small_day_is_merged_without_shuffling_the_table(spark):
    table = spark.range(3_000_000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("name"))
    day = spark.range(3_000_000).where("id % 1000000 = 7").select(F.col("id").cast("string").alias("id"), F.lit("new").alias("name"))
    merged = merge.merge_by_id(table, day)
    assert "BroadcastHashJoin" in merged._jdf.queryExecution().sparkPlan().toString()
    assert {(r["name"], r["count"]) for r in merged.groupBy("name").count().collect()} == {("old", 2_999_997), ("new", 3)}


def test_latest_rows_of_two_tables_join_by_id_without_another_shuffle(spark):
    rows = spark.createDataFrame([("a", "2024-10-01", 1), ("a", "2024-10-02", 2), ("b", "2024-10-01", None)], "id string, day string, value int")
    latest = lambda name: latest_per_key(rows.withColumn("day", F.to_date("day")).withColumnRenamed("value", name), "id", "day", ["id", name])
    joined = latest("x").hint("merge").join(latest("y"), "id", "left")
    assert str(joined._jdf.queryExecution().executedPlan()).count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, joined.collect())) == [("a", 2, 2), ("b", None, None)]

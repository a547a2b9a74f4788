"""Collections in several formats, equality queries, partition replacement, seed CSV and cleaning specs."""

from __future__ import annotations

import os
import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from musiclake import jobs, storage
from musiclake.operators.cleaning import CleanSpec, Dedup, clean_table
from musiclake.plans import refresh
from musiclake.plans.refresh import read_seed_csv
from musiclake.sources import collections


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="collections-", dir="/tmp")


def _rows(spark):
    return spark.createDataFrame(
        [("a1", "x", "2024-01-01"), ("a2", None, "2024-01-01"), ("a3", "z", "2024-01-02")],
        "artist_id string, artist_name string, execution_date string",
    )


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_round_trip_and_query(spark, folder, fmt):
    path = os.path.join(folder, fmt)
    options = {"header": "true"} if fmt == "csv" else {}
    collections.write(_rows(spark), path, fmt, options=options)
    back = collections.scan(spark, path, fmt, schema="artist_id string, artist_name string, execution_date string",
                            options=options)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, _rows(spark).collect()), key=repr)
    day = collections.query(back, {"execution_date": "2024-01-01"})
    assert sorted(r["artist_id"] for r in day.collect()) == ["a1", "a2"]
    assert collections.query(back).count() == 3
    with pytest.raises(ValueError):
        collections.query(back, {"nope": 1})


def test_append_then_replace_one_partition(spark, folder):
    path = os.path.join(folder, "landing")
    collections.append(_rows(spark), path)
    collections.append(_rows(spark), path)
    assert collections.scan(spark, path).count() == 6
    part = os.path.join(folder, "parted")
    collections.write(_rows(spark), part, partition_by="execution_date")
    redo = spark.createDataFrame([("a9", "n", "2024-01-02")], "artist_id string, artist_name string, execution_date string")
    collections.write(redo, part, partition_by="execution_date")
    got = sorted(r["artist_id"] for r in collections.scan(spark, part).collect())
    assert got == ["a1", "a2", "a9"]


def test_seed_csv_reads_text_and_stamps_date(spark, folder):
    path = os.path.join(folder, "artist.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up seed rows; the second quotes a comma and doubles a quote.
        f.write('Artist_ID,Artist_Name,Followers\n')
        f.write('a1,Alpha,12.0\n')
        f.write('a2,"Beta, ""the"" band",\n')
    df = read_seed_csv(spark, path, "2024-10-01", escape='"')
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("a1", "Alpha", "12.0", "2024-10-01"), ("a2", 'Beta, "the" band', None, "2024-10-01")]
    assert all(t == "string" for _, t in df.dtypes)


def test_seed_files_replace_the_landing_store_without_loss(spark, folder):
    # Made-up texts with everything that CSV files quote.
    odd = ['a, "b"', "back\\slash", "tail\\", "line\nbreak", "\r\n", " outer ", '"', "'", "#x", "Ü🙂", "", None, "NULL"]
    for name in refresh.SEED_FILES:
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow([f"{name}_id", "text"])
            writer.writerows([number, text] for number, text in enumerate(odd))
    root = f"{folder}/lake"
    storage.replace_partition(spark.createDataFrame([("old",)], "text string"), f"{root}/landing/artist", {"execution_date": "2024-10-02", "origin": "crawl"})
    report = {(row["collection"], row["column_name"]): tuple(row)[2:] for row in jobs.seed_csv_load(spark, folder, root).collect()}
    assert report == {(name, column): counts for name in refresh.SEED_FILES for column, counts in ((f"{name}_id", (13, 13, 13)), ("text", (13, 11, 11)))}
    held = spark.read.parquet(f"{root}/landing/artist").orderBy(F.col("artist_id").cast("int")).collect()
    assert [row["text"] for row in held] == [text or None for text in odd]
    assert {(str(row["execution_date"]), row["origin"]) for row in held} == {("2024-10-01", "seed")}


def test_clean_table_order_and_type_checks(spark):
    df = spark.createDataFrame(
        [("k1", "old", 1, ["a", " b"], "2024-01-01"), ("k1", "new", None, [" c"], "2024-01-02"),
         (None, "none", 3, [], "2024-01-02"), ("k2", None, None, None, "2024-01-01")],
        "id string, v string, n int, tags array<string>, d string",
    ).withColumn("d", F.col("d").cast("date"))
    spec = CleanSpec(
        drop_null_columns=["id"],
        fill_nulls={"n": 0},
        dedup=Dedup("id", "d", ["id", "v", "n", "tags"]),
        nested_columns=["tags"],
        rename_columns={"v": "value"},
    )
    got = sorted(map(tuple, clean_table(df, spec).collect()), key=repr)
    assert got == sorted([("k1", "new", 0, "c"), ("k2", None, 0, None)], key=repr)
    with pytest.raises(TypeError):
        CleanSpec(drop_columns="id")
    with pytest.raises(TypeError):
        CleanSpec(fill_nulls=[("n", 0)])

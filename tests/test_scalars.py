"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from musiclake.functions import scalars
from musiclake.operators.ranking import with_global_rank
from musiclake.plans.features import genre_token_array
from musiclake.plans.search import like_prefix


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_lenient_int(spark):
    cases = {
        "12.0": 12, "abc": None, "": None, "1.5e3": 1500, " 7": 7, "NaN": None, "9999999999": None,
        "-1": -1, "-2.7": -2, "2147483647": 2147483647, "2147483648": None, "+5": 5, ".5": 0,
        "1e400": None, "7 ": 7, "0x10": None, None: None,
    }
    assert _one(spark, list(cases), scalars.lenient_int) == list(cases.values())


def test_release_dates(spark):
    cases = {
        "01/05/2020": dt.date(2020, 1, 5), "1/5/2020": dt.date(2020, 1, 5), "2020-01-05": dt.date(2020, 1, 5),
        "2020-03": dt.date(2020, 3, 1), "2020": dt.date(2020, 1, 1), "0000": None, "13/45/2020": None,
        "Unknow": None, "5/1/20": None, "2020/05/01": None, "2024-02-30": None, "2024-2-3": None,
        "0/1/2020": None, "2/29/2024": dt.date(2024, 2, 29), " 2020": None, "2024\n": None, None: None,
    }
    assert _one(spark, list(cases), scalars.parse_release_date) == list(cases.values())


def test_iso_run_dates(spark):
    cases = {"2024-10-01": dt.date(2024, 10, 1), "01-12-2004": None, "2024-13-01": None, "": None, None: None}
    assert _one(spark, list(cases), scalars.iso_date) == list(cases.values())


def test_json_url(spark):
    cases = {
        '{"spotify": "https://x/a"}': "https://x/a",
        "{'spotify': 'https://x/b'}": "https://x/b",
        "https://x/c": None,
        '{"other": "u"}': None,
        None: None,
    }
    assert _one(spark, list(cases), scalars.json_url) == list(cases.values())


def test_split_genres_keeps_spaces(spark):
    assert _one(spark, ["", "a, b", "a,,b", None], scalars.split_genres) == [[""], ["a", " b"], ["a", "", "b"], None]


@pytest.mark.parametrize(
    "genre,tokens",
    [("", [""]), ("Hip  Hop", ["hip", "", "hop"]), (" pop", ["", "pop"]), ("pop ", ["pop"]), ("   ", []),
     ("K-Pop", ["k-pop"]), ("ÉLECTRO Pop", ["électro", "pop"])],
)
def test_genre_tokens(spark, genre, tokens):
    assert _one(spark, [genre], lambda c: genre_token_array(scalars._col(c))) == [tokens]


def test_html_text(spark):
    cells = ["<a href='x'>Tom &amp; Jerry</a>", "  9 ", "&amp;lt;b&amp;gt;", None]
    assert _one(spark, cells, scalars.html_text) == ["Tom & Jerry", "9", "&lt;b&gt;", None]


def test_cells_decode_every_entity(spark):
    cells = {"<b>Caf&eacute; &#233;</b>": "Café é", "It&#8217;s": "It\u2019s", "&amp;lt;": "&lt;", " a&nbsp;b ": "a b", None: None}
    assert _one(spark, list(cells), scalars.cell_text) == list(cells.values())


def test_global_ranks_are_unique_when_columns_are_pruned(spark):
    rows = spark.range(1_000_000).select("id", F.pmod(F.hash("id"), F.lit(50)).alias("key"), F.hash("id").cast("string").alias("extra"))
    ranked = with_global_rank(rows, [F.col("key"), F.col("id")]).select("rank")
    assert ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, 1_000_000, 1_000_000)


def test_prefixes_take_backslashes_literally(spark):
    rows = spark.createDataFrame([("a\\b c",), ("ab",)], "name string")
    assert rows.where(like_prefix(F.col("name"), "A\\b")).count() == 1

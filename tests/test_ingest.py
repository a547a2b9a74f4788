"""Ingest transforms against brute-force parsing of the same payloads in Python."""

from __future__ import annotations

import html
import json
import re

import numpy as np
import pytest

from musiclake import jobs
from musiclake.plans import ingest
from musiclake.streaming import landing as landing_stream
from tests.oracle import assert_same, duck, norm


def _sorted(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _text(cell: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", cell)).strip()


def brute_ranking(pages):
    out = []
    for page_id, run_date, page in pages:
        m = re.search(r"(?is)<table\b[^>]*>(.*?)</table>", page)
        if not m:
            continue
        rows = re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr>", m.group(1))
        if not rows:
            continue
        header = [_text(c) for c in re.findall(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>", rows[0])]
        pi = header.index("Pos") if "Pos" in header else None
        ai = header.index("Artist") if "Artist" in header else None
        for r in rows[1:]:
            cells = re.findall(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>", r)
            pos = _text(cells[pi]) if pi is not None and pi < len(cells) else None
            artist = _text(cells[ai]) if ai is not None and ai < len(cells) else None
            out.append((page_id, pos, artist, run_date))
    return out


def test_ranking_extract(spark, folder):
    pages = duck(folder).execute("SELECT page_id, run_date, html FROM ranking_pages").fetchall()
    got = jobs.ranking_extract(spark, folder).collect()
    assert _sorted(got) == _sorted(brute_ranking(pages))


def test_ranking_extract_odd_pages(spark):
    # Made-up chart pages for the test: reordered headers, links, entities, a second table.
    pages = [
        (1, "2024-01-02", "<table><tr><th>Artist</th><th>x</th><th>Pos</th></tr>"
         "<tr><td><a href='a'>Tom &amp; Jerry</a></td><td>1</td><td> 9 </td></tr>"
         "<tr><td>Zed</td><td>2</td><td>10</td></tr></table><table><tr><th>Pos</th></tr><tr><td>99</td></tr></table>"),
        (2, "2024-01-02", "<p>no table</p>"),
    ]
    df = spark.createDataFrame(pages, "page_id long, run_date string, html string")
    got = ingest.ranking_extract(df).select("page_id", "pos", "artist", "execution_date").collect()
    assert _sorted(got) == _sorted([(1, "9", "Tom & Jerry", "2024-01-02"), (1, "10", "Zed", "2024-01-02")])


def test_new_artist_names_order_history_and_cap(spark):
    # Made-up charts: day 1 lists A, day 2 repeats A and adds B twice and 3,001 fresh names.
    def page(pid, day, names):
        rows = "".join(f"<tr><td>{i + 1}</td><td>{n}</td></tr>" for i, n in enumerate(names))
        return (pid, day, f"<table><tr><th>Pos</th><th>Artist</th></tr>{rows}</table>")

    fresh = [f"n{i}" for i in range(3001)]
    pages = spark.createDataFrame(
        [page(1, "2024-01-01", ["A"]), page(2, "2024-01-02", ["A", "B", "B", "Landed"] + fresh)],
        "page_id long, run_date string, html string",
    )
    landed = spark.createDataFrame([("Landed", "2024-01-01"), ("Later", "2024-01-03")], "artist_name string, execution_date string")
    got = sorted(ingest.new_artist_names(pages, landed, "2024-01-02").collect(), key=lambda r: (r["page_id"], int(r["pos"])))
    assert len(got) == 3000
    assert [r["artist"] for r in got[:3]] == ["B", "B", "n0"]
    assert got[-1]["artist"] == "n2997"


def test_artist_records(spark, folder):
    rows = duck(folder).execute("SELECT run_date, body FROM artist_search_responses").fetchall()
    expected = []
    for run_date, body in rows:
        if body is None:
            continue
        items = (json.loads(body).get("artists") or {}).get("items") or []
        if not items:
            continue
        a = items[0]
        images = a.get("images") or []
        expected.append((
            a.get("id"), a.get("name"), ", ".join(a.get("genres") or []),
            None if (a.get("followers") or {}).get("total") is None else str(a["followers"]["total"]),
            None if a.get("popularity") is None else str(a["popularity"]),
            images[0].get("url") if images else None, a.get("type"),
            None if a.get("external_urls") is None else json.dumps(a["external_urls"], separators=(",", ":")),
            a.get("href"), a.get("uri"), run_date,
        ))
    got = ingest.artist_records(spark.read.parquet(f"{folder}/artist_search_responses.parquet")).collect()
    assert _sorted(got) == _sorted(expected)


def test_album_and_track_records(spark, folder):
    rows = duck(folder).execute("SELECT run_date, body FROM album_batch_responses").fetchall()
    albums, tracks = [], []
    for run_date, body in rows:
        for al in json.loads(body).get("albums") or []:
            if al is None:
                continue
            artists = al.get("artists") or []
            cr = al.get("copyrights") or []
            imgs = al.get("images") or []

            def j(v, sep):
                return None if v is None else sep.join(v)

            albums.append((
                artists[0].get("name") if artists else None, artists[0].get("id") if artists else None,
                al.get("id"), al.get("name"), al.get("album_type"), j(al.get("genres"), ","),
                al.get("label") if al.get("label") is not None else "Unknown",
                None if al.get("popularity") is None else str(al["popularity"]),
                j(al.get("available_markets"), ","),
                al.get("release_date") if al.get("release_date") is not None else "Unknow",
                al.get("release_date_precision") if al.get("release_date_precision") is not None else "Unknow",
                None if al.get("total_tracks") is None else str(al["total_tracks"]),
                ", ".join(c.get("text") for c in cr) if cr else "No copyrights information",
                (al.get("restrictions") or {}).get("reason"), (al.get("external_urls") or {}).get("spotify"),
                al.get("href"), imgs[0].get("url") if imgs else None, al.get("uri"), run_date,
            ))
            for t in (al.get("tracks") or {}).get("items") or []:
                def b(v):
                    return None if v is None else ("True" if v else "False")

                tracks.append((
                    j([a.get("name") for a in t.get("artists") or []], ", "), al.get("id"), al.get("name"),
                    t.get("id"), t.get("name"), t.get("track_number"), t.get("type"),
                    j(t.get("available_markets"), ","), t.get("disc_number"), t.get("duration_ms"),
                    b(t.get("explicit")), (t.get("external_urls") or {}).get("spotify"), t.get("href"),
                    (t.get("restrictions") or {}).get("reason"), t.get("preview_url"), t.get("uri"),
                    b(t.get("is_local")), run_date,
                ))
    src = spark.read.parquet(f"{folder}/album_batch_responses.parquet")
    assert _sorted(ingest.album_records(src).collect()) == _sorted(albums)
    assert _sorted(ingest.track_records(src).collect()) == _sorted(tracks)


def _as(value, kind):
    """A JSON number as the declared column type would hold it."""
    if value is None:
        return None
    return float(np.float32(value)) if kind.typeName() == "float" else int(value)


def test_feature_records_align_by_position(spark, folder):
    rows = duck(folder).execute("SELECT run_date, track_ids, body FROM feature_batch_responses").fetchall()
    names = [n for n, _ in ingest.FEATURE_FIELDS]
    expected = []
    for run_date, ids, body in rows:
        answers = json.loads(body).get("audio_features") or []
        for tid, ans in zip(ids, answers):
            if ans is None:
                expected.append((tid, *([None] * 15), run_date))
            else:
                expected.append((tid, *[_as(ans.get(n), k) for n, k in ingest.FEATURE_FIELDS], ans.get("track_href"), ans.get("type"),
                                 ans.get("analysis_url"), run_date))
    got = ingest.feature_records(spark.read.parquet(f"{folder}/feature_batch_responses.parquet")).collect()
    assert _sorted(got) == _sorted(expected)


def test_artist_album_ids(spark, folder):
    rows = duck(folder).execute("SELECT request_id, artist_id, run_date, body FROM album_listing_responses").fetchall()
    expected = [(rid, aid, item.get("id"), rd) for rid, aid, rd, body in rows for item in json.loads(body).get("items") or []]
    assert _sorted(jobs.artist_album_ids(spark, folder).collect()) == _sorted(expected)


@pytest.mark.parametrize("size,buckets", [(100, 1), (3, 4), (1, 2)])
def test_id_batches_partition_ids(spark, size, buckets):
    # Made-up ids, with a repeat and a null.
    ids = [(f"t{i:03d}",) for i in range(37)] + [("t001",), (None,)]
    df = spark.createDataFrame(ids, "track_id string")
    got = ingest.id_batches(df, size, buckets).collect()
    flat = [x for r in got for x in r["ids"]]
    assert sorted(flat) == sorted({i for (i,) in ids if i is not None})
    assert len(flat) == len(set(flat))
    assert all(1 <= len(r["ids"]) <= size and r["ids"] == sorted(r["ids"]) for r in got)
    assert len({r["batch"] for r in got}) == len(got)


@pytest.mark.parametrize("name,sql", [("feature_align", ingest.FEATURE_ALIGN_SQL),
                                      ("artist_album_ids", ingest.ARTIST_ALBUM_IDS_SQL),
                                      ("album_flatten", ingest.ALBUM_FLATTEN_SQL),
                                      ("track_flatten", ingest.TRACK_FLATTEN_SQL),
                                      ("ranking_extract", ingest.RANKING_EXTRACT_SQL)])
def test_flatteners_match_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), sql, duck(folder))


@pytest.mark.parametrize("name,sql", [("crawl_new_artist_names", ingest.CRAWL_NEW_ARTIST_NAMES_SQL),
                                      ("ranking_stream_new_artists", ingest.RANKING_STREAM_NEW_ARTISTS_SQL),
                                      ("crawl_artists", ingest.CRAWL_ARTISTS_SQL),
                                      ("crawl_albums_tracks", ingest.CRAWL_ALBUMS_TRACKS_SQL),
                                      ("crawl_track_features", ingest.CRAWL_TRACK_FEATURES_SQL),
                                      ("landing_stream_bronze", landing_stream.LANDING_STREAM_BRONZE_SQL)])
def test_new_names_match_sql(spark, folder, name, sql):
    import tempfile

    from musiclake import storage

    spark.conf.set(storage.LAKE_DIR_SETTING, tempfile.mkdtemp(prefix="musiclake-lake-", dir="/tmp"))
    try:
        assert_same(getattr(jobs, name)(spark, folder), sql, duck(folder))
    finally:
        spark.conf.unset(storage.LAKE_DIR_SETTING)

"""Album versions, artist networks and list quality against plain Python and SQL."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from musiclake import jobs
from musiclake.lake import MusicLake
from musiclake.plans import collaboration, features, history, similar_artists
from tests.oracle import assert_same, duck, norm


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_album_history_matches_sql_and_ends_in_the_dimension(spark, request, table):
    folder = request.getfixturevalue(table)
    found = jobs.album_history(spark, folder)
    assert_same(found, history.ALBUM_HISTORY_SQL, duck(folder))
    rows = lambda df: sorted((tuple(map(norm, row)) for row in df.collect()), key=repr)
    assert rows(found.where("valid_to IS NULL").drop("valid_from", "valid_to")) == rows(MusicLake(spark, folder).dim_album)


def plain_ranks(rows: list[tuple]) -> dict[str, tuple]:
    """Collaborators, shared tracks and PageRank by solving the equation."""
    linked, shared = {}, {}
    for track, text in rows:
        names = {name.strip() for name in (text or "").split(", ")} - {""}
        if track is None or len(names) < 2:
            continue
        for a, b in itertools.permutations(names, 2):
            linked.setdefault((a, b), set()).add(track)
        for name in names:
            shared.setdefault(name, set()).add(track)
    order = sorted(shared)
    weights = np.array([[len(linked.get((a, b), ())) for b in order] for a in order], float)
    scores = np.linalg.solve(np.eye(len(order)) - 0.85 * weights / weights.sum(axis=0), np.full(len(order), 0.15 / len(order)))
    return {name: (int((weights[at] > 0).sum()), len(shared[name]), scores[at]) for at, name in enumerate(order)}


def assert_ranks(found: list, expected: dict[str, tuple]) -> None:
    assert {row["artist"]: (row["collaborators"], row["shared_tracks"]) for row in found} == {name: row[:2] for name, row in expected.items()}
    assert all(abs(row["score"] / expected[row["artist"]][2] - 1) < 1e-3 for row in found)
    assert abs(sum(row["score"] for row in found) - 1) < 1e-9


def test_collaboration_rank_solves_its_equation(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landing_track.parquet").select("track_id", "artists")
    assert_ranks(jobs.collaboration_rank(spark, sf001).collect(), plain_ranks(list(map(tuple, landed.collect()))))


def test_collaboration_rank_of_made_up_credits(spark, monkeypatch):
    monkeypatch.setattr(collaboration, "NAMES", 3)
    star = [(f"s{number}", f"Hub, Guest {number}") for number in range(60)]
    rows = [("t1", "A, B"), ("t1", "A, B"), ("t1", "B,  A , C, "), ("t2", "A, B"), ("t3", "Alone"), (None, "A, D"), ("t4", None), ("t5", "E, F"), ("t6", ", ".join(f"N{number}" for number in range(11))), *star]
    found = collaboration.collaboration_rank(spark.createDataFrame(rows, "track_id string, artists string")).collect()
    assert_ranks(found, plain_ranks(rows))
    assert collaboration.collaboration_rank(spark.createDataFrame([], "track_id string, artists string")).count() == 0


def test_similar_artists_match_brute_force(spark, sf001):
    model_input = MusicLake(spark, sf001).model_input.checkpoint()
    rows = features.feature_table(model_input).select("tokens", "scaled", F.col("genres").alias("genre")).toPandas()
    scaled = features.min_max_scaled(model_input).select("artist_id", F.coalesce("genres", F.lit("")).alias("genre"), F.array(*[F.col(f"_mm_{c}") for c in features.MODEL_FEATURES]).alias("scaled")).toPandas()
    tokens = {row.genre: list(row.tokens) for row in rows.itertuples()}
    places = {token: place for place, token in enumerate(sorted({token for found in tokens.values() for token in found}))}
    vectors, genres = {}, {}
    for artist, part in scaled.groupby("artist_id"):
        counts = np.zeros(len(places))
        for genre in part["genre"]:
            for token in tokens[genre]:
                counts[places[token]] += 1 / len(part)
        vectors[artist] = np.concatenate([counts, np.stack(part["scaled"]).mean(axis=0)])
        genres[artist] = set(part["genre"]) - {""}
    order = sorted(vectors)
    units = np.stack([vectors[name] / np.linalg.norm(vectors[name]) for name in order])
    scores = units @ units.T
    found = {}
    for row in similar_artists.similar_artists(model_input, tile=50).collect():
        found.setdefault(row["artist_id"], []).append((row["rank"], row["similar_artist_id"], row["score"]))
    for at, name in enumerate(order):
        near = sorted((-np.floor(scores[at, other] * 1e6 + 0.5), known) for other, known in enumerate(order) if known != name and genres[name] & genres[known])[:10]
        got = sorted(found.get(name, []))
        assert len(got) == len(near) and [rank for rank, _, _ in got] == list(range(1, len(got) + 1))
        assert all(abs(score + best / 1e6) < 2e-6 for (_, _, score), (best, _) in zip(got, near, strict=True))

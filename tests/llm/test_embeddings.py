"""Vector operators against brute force on small rows made for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from musiclake.llm import hard_negatives, vector_copies

SCHEMA = "id long, vector array<double>, label int, row_block string, list string"
NAN, INFINITE = float("nan"), float("inf")
#: Rows that take no part, and a zero and a short vector that do in scores.
ODD = [(900, None, 1, "x", "x"), (901, [NAN, 1.0], 1, "x", "x"), (902, [INFINITE, 1.0], 1, None, "x"), (903, [None, 1.0], 1, "x", "x"), (None, [1.0, 0.0], 1, "x", "x"), (904, [1.0], None, "x", "x")]


def made_rows(count: int, seed: int = 1) -> list[tuple]:
    """Vectors of four components with many equal scores, some of them repeated."""
    chance = np.random.default_rng(seed)
    rows = [(number, (chance.integers(-3, 4, 4) / 8).tolist(), int(chance.integers(0, 3)), "x", None) for number in range(count)]
    return [*rows, (count, [0.0] * 4, 0, "x", None), (count + 1, [0.5], 1, "x", None), *[(count + 2 + number, rows[5][1], 2, "x", None) for number in range(20)]]


def plain_negatives(rows: list[tuple], asked: set[int]) -> set[tuple]:
    whole = {key: [int(np.floor(256 * x)) for x in vector] for key, vector, *_ in rows}
    labels, found = {key: label for key, _, label, *_ in rows}, set()
    for anchor in asked:
        scores = {key: sum(a * b for a, b in zip(whole[anchor], vector, strict=False)) for key, vector in whole.items()}
        order = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in order if labels[key] == labels[anchor] and key != anchor][:5]:
            near = [key for key in order if labels[key] != labels[anchor] and 80 * scores[positive] <= 100 * scores[key] <= 100 * scores[positive]]
            found |= {(anchor, positive, rank, key, scores[positive], scores[key]) for rank, key in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_match_brute_force(spark):
    rows = made_rows(150)
    frame = spark.createDataFrame([*rows, *ODD], SCHEMA)
    asked = {key for key, *_ in rows if key % 10 == 0}
    found = hard_negatives.hard_negatives(frame, frame.filter("id % 10 = 0"))
    assert {tuple(row) for row in found.collect()} == plain_negatives(rows, asked)
    assert hard_negatives.hard_negatives(frame, frame.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("width, largest", [(1, 1 << 26), (3, 40), (64, 256), (700, 5000)])
def test_scores_are_exact_integers(width, largest):
    chance = np.random.default_rng(width)
    left, right = (chance.integers(-largest, largest + 1, (20, width)) for _ in range(2))
    scorer = hard_negatives.Scorer(right, int(max((left**2).sum(axis=1).max(), (right**2).sum(axis=1).max())))
    assert (scorer.scores(left) == left @ right.T).all()


def test_links_match_brute_force(spark):
    chance = np.random.default_rng(3)
    base = chance.normal(size=(300, 20))
    near = base[:150] + chance.normal(size=(150, 20)) * chance.uniform(0.05, 0.5, (150, 1))
    group = base[299] + chance.normal(size=(120, 20)) * 0.1
    vectors = np.concatenate([base, near, group, base[:30], 3 * base[:10]])
    frame = spark.createDataFrame([*[(number, vector.tolist(), 1, "x", None) for number, vector in enumerate(vectors)], *ODD, (905, [0.0] * 20, 1, "x", None)], SCHEMA)
    found = vector_copies.linked_vectors(frame).collect()
    assert len(found) == len(vectors) + len(ODD) + 1
    assert all(row.n_links == 0 and row.component == row.id for row in found if row.id is None or row.id in (900, 901, 902, 903, 905))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.where(linked, group, len(vectors)).min(axis=1)
    own = {row.id: row for row in found}
    # Few lists at this size: every pair is compared.
    assert [own[number].n_links for number in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [own[number].component for number in range(len(vectors))] == group.tolist()
    assert vector_copies.linked_vectors(frame.limit(0)).count() == 0


def test_few_pairs_near_the_threshold_are_missed(spark):
    chance = np.random.default_rng(4)
    base = chance.normal(size=(4000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = chance.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    twins = 0.91 * base + np.sqrt(1 - 0.91**2) * aside
    frame = spark.createDataFrame([(number, vector.tolist()) for number, vector in enumerate(np.concatenate([base, twins]))], "id long, vector array<double>")
    links = vector_copies.linked_vectors(frame).groupBy("n_links").count().collect()
    assert {row.n_links for row in links} <= {0, 1} and sum(row["count"] for row in links if row.n_links) > 0.98 * 8000


def test_labels_join_chains():
    label = vector_copies.joined(np.arange(8), np.array([5, 4, 3, 7]), np.array([4, 3, 2, 6]))
    assert label.tolist() == [0, 1, 2, 2, 2, 2, 6, 6]

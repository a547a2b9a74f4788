"""Ranked search of many texts against a plain search, on small rows made for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from musiclake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")))


def plain_search(docs: list[tuple], text: str, top: int) -> list[tuple[int, int]]:
    counted = [(key, terms(text)) for key, text, *_ in docs]
    whole, length = sum(bool(found) for _, found in counted), sum(found.total() for _, found in counted)
    scores = Counter()
    for term, times in terms(text).items():
        weight = math.floor(1000 * math.log((2 * whole + 2) / (2 * sum(term in found for _, found in counted) + 1)))
        for key, found in counted:
            if term in found and key is not None:
                size = 25 + 75 * found.total() * whole // length
                scores[key] += times * weight * (10**9 * found[term] // (1000 * found[term] + 8 * size))
    return sorted(((key, score) for key, score in scores.items() if score), key=lambda row: (-row[1], row[0]))[:top]


def test_ranking_matches_a_plain_search(spark, monkeypatch):
    chance = random.Random(2)
    words = [*(a + b for a in "abcdef" for b in "xyz"), "É", "naïve", "AB", "ab", "x2"]
    text = lambda size: chance.choice([" ", ", ", "\n", "-"]).join(chance.choices(words, k=size))
    docs = [(number, text(chance.randint(1, 30)), "x") for number in range(120)]
    docs += [(number, docs[3][1], "x") for number in range(200, 240)] + [(300, None, "x"), (301, "", None), (302, " .,! ", "x"), (None, docs[3][1], "x"), (303, text(20000), "x")]
    shared = text(6)
    items = [(number, f"{shared} {text(5)}", "x") for number in range(12)] + [(12, docs[3][1], "x"), (12, docs[3][1], "x"), (13, docs[3][1], "x"), (14, None, "x"), (15, "...", "x"), (16, "unheardof", "x")]
    frame, asked = spark.createDataFrame(docs, "id long, text string, query string"), spark.createDataFrame(items, "item long, text string, score string")
    expected = {(item, rank, key, score) for item, text, _ in items for rank, (key, score) in enumerate(plain_search(docs, text, 7), 1)}
    assert sorted(map(tuple, lexical_search.ranked_search(frame, asked, 7).collect())) == sorted(expected)
    monkeypatch.setattr(lexical_search, "QUERY_LETTERS", 150)
    assert sorted(map(tuple, lexical_search.ranked_search(frame, asked, 7).collect())) == sorted(expected)
    assert lexical_search.ranked_search(frame.limit(0), asked).count() == 0
    assert lexical_search.ranked_search(frame, asked.limit(0)).count() == 0


def test_shared_sums_add_up_to_the_queries():
    chance = random.Random(5)
    common = [chance.choices(range(30), k=8) for _ in range(3)]
    queries = [chance.choice(common) + chance.choices(range(60), k=4) for _ in range(40)]
    plan = lexical_search.shared_sums(queries)
    parts = np.random.default_rng(1).integers(0, 100, (60, 7))
    assert (plan.scores(parts) == np.stack([parts[query].sum(axis=0) for query in queries])).all()
    assert plan.sums and len(plan.nodes) < 0.7 * sum(map(len, queries))

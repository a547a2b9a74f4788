"""Ranked search of many texts at once.

Queries share terms, so their scores share sums. Sets of terms that recur in
several queries are mined first and become nodes of a graph: a node is the sum
of two others. For a block of documents each term's part of the score and each
node is worked out once, and a query adds up the few nodes that make it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musiclake.llm.frames import read_table, saved
from musiclake.llm.text import PUNCTUATION, hash_words, slices

#: Characters of queries that are searched for together; their terms travel to every task.
QUERY_LETTERS = 1 << 20
#: Partial scores that a task holds at a time.
SCORE_CELLS = 1 << 21


@dataclass
class Plan:
    """Sums for a set of queries over numbered terms.

    leaves: the term of each leaf; a second occurrence in a query is a leaf of
    its own. sums: per level the two nodes that each further node adds up.
    nodes: the nodes of all queries, those of query i from starts[i].
    """

    leaves: np.ndarray
    sums: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(len(left) for left, _ in self.sums)

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """(queries, documents) from the terms' parts (terms, documents)."""
        values = np.empty((self.size, parts.shape[1]), np.int64)
        values[: len(self.leaves)] = parts[self.leaves]
        done = len(self.leaves)
        for left, right in self.sums:
            np.add(values[left], values[right], out=values[done : done + len(left)])
            done += len(left)
        return np.add.reduceat(values[self.nodes], self.starts)


def shared_sums(queries: list[list[int]]) -> Plan:
    """Plan for queries of at least one term each.

    Nodes of a query are ordered by how many queries hold them, so queries that
    share several have them side by side. Neighbours that recur become one
    node, level by level, until no two neighbours recur.
    """
    leaves: dict[tuple[int, int], int] = {}
    rows = []
    for terms in queries:
        seen = Counter()
        row = []
        for term in terms:
            row.append(leaves.setdefault((term, seen[term]), len(leaves)))
            seen[term] += 1
        rows.append(row)
    done, sums = len(leaves), []
    while True:
        held = Counter(node for row in rows for node in row)
        rows = [sorted(row, key=lambda node: (-held[node], node)) for row in rows]
        pairs = Counter(pair for row in rows for pair in pairwise(row))
        made: dict[tuple[int, int], int] = {}

        def merge(row: list[int]) -> list[int]:
            out, place = [], 0
            while place < len(row):
                pair, later = tuple(row[place : place + 2]), tuple(row[place + 1 : place + 3])
                if pairs[pair] > 1 and pairs[pair] >= pairs[later]:
                    out.append(made.setdefault(pair, done + len(made)))
                    place += 2
                else:
                    out.append(row[place])
                    place += 1
            return out

        rows = [merge(row) for row in rows]
        if not made:
            break
        sums.append(tuple(np.array(side) for side in zip(*made, strict=True)))
        done += len(made)
    lengths = np.array([len(row) for row in rows])
    return Plan(np.array([term for term, _ in leaves]), sums, np.concatenate(rows), np.cumsum(lengths) - lengths)


def occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, text, term, times): words of each text, and how often it has each of the sorted term hashes it has at all."""
    first, words = hash_words(texts, PUNCTUATION)
    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[known]
    found, times = np.unique(owner * len(terms) + place[known], return_counts=True)
    return np.diff(first), found // len(terms), found % len(terms), times


def term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Number of texts with each term, then of texts with any word and of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches):
            lengths, _, term, _ = occurrences(batch.column("text"), terms)
            total[:-2] += np.bincount(term, minlength=len(terms))
            total[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        places = np.flatnonzero(total)
        yield pa.record_batch({"place": places, "texts": total[places]})

    sums = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    found = np.zeros(len(terms) + 2, np.int64)
    found[sums["place"].to_numpy(np.int64)] = sums["texts"].to_numpy(np.int64)
    return found


def _search(docs: DataFrame, asked: pa.Table, top: int) -> DataFrame | None:
    """(query, id, score): the best documents that each task finds for the texts asked (query, text)."""
    first, words = hash_words(asked["text"].combine_chunks(), PUNCTUATION)
    terms, numbers = np.unique(words, return_inverse=True)
    rows = [numbers[start:end].tolist() for start, end in pairwise(first)]
    if not len(terms):
        return None
    keys = asked["query"].to_numpy()[[bool(row) for row in rows]]
    counts = term_counts(docs, terms)
    whole, length = counts[-2:].tolist()
    weights = np.floor(1000 * np.log((2 * whole + 2) / (2 * counts[:-2] + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, shared_sums([row for row in rows if row])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, plan = shared.value
        step = max(1, SCORE_CELLS // (plan.size + len(plan.nodes)))
        best = np.zeros((3, 0), np.int64)
        edge = np.ones(len(keys), np.int64)
        for batch in slices(batches):
            ids = batch.column("id").to_numpy()
            lengths, text, term, times = occurrences(batch.column("text"), terms)
            size = 25 + 75 * lengths[text] * whole // length
            part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size))
            bounds = np.searchsorted(text, range(0, len(ids) + step, step))
            for number, (start, end) in enumerate(pairwise(bounds)):
                table = np.zeros((len(terms), min(step, len(ids) - number * step)), np.int64)
                table[term[start:end], text[start:end] - number * step] = part[start:end]
                scores = plan.scores(table)
                query, place = np.nonzero(scores >= edge[:, None])
                if len(query):
                    best = np.concatenate([best, [query, scores[query, place], ids[number * step + place]]], axis=1)
                    best = best[:, np.lexsort([best[2], -best[1], best[0]])]
                    rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                    best, rank = best[:, rank < top], rank[rank < top]
                    last = rank == top - 1
                    edge[best[0, last]] = best[1, last]
        yield pa.record_batch({"query": keys[best[0]], "id": best[2], "score": best[1]})

    return docs.filter("id is not null").mapInArrow(search, "query long, id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item, rank, id, score): the `top` documents of docs (id, text) for each of items (item, text).

    Terms are runs of characters without ASCII punctuation, white space and
    control characters; A-Z count as a-z. A term's weight is
    floor(1000 ln((2N + 2) / (2d + 1))) for N documents with any term, d of them
    with this one. A document with t occurrences adds weight * (10^9 t div
    (1000 t + 8 m)) for each time that the item has the term, where m is 25 plus
    75 times the document's length over the mean one. Documents that score 0
    aren't listed; equal scores rank by smaller id.

    Items without terms find nothing. A repeated item counts once; items that
    share an id but not their text get a list each. Documents without an id
    count in N, d and the mean length but aren't listed.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    items = items.select("item", "text").filter("text is not null").distinct().withColumn("query", F.xxhash64("text"))
    texts = items.select("query", "text").distinct()
    blocks = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_LETTERS))
    parts = [_search(docs, texts.filter(F.pmod("query", F.lit(blocks)) == block).toArrow(), top) for block in range(blocks)]
    parts = [part for part in parts if part is not None]
    if not parts:
        none = F.lit(None).cast("long")
        return items.filter("false").select("item", none.cast("int").alias("rank"), none.alias("id"), none.alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return saved(found).join(items.select("item", "query"), "query").select("item", "rank", "id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item by their terms."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text")
    return ranked_search(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

"""Find benchmark items in documents, whole or slightly edited.

Items are grouped by length, and documents are read through windows so short and
close together that one lies within the longest passage that edits leave intact.
Each window has a 64-bit SimHash. Fingerprints are cut into RADIUS + 1 blocks:
two that differ in at most RADIUS bits agree in at least one block, so looking
up every block finds all pairs within the radius. The passage behind each such
pair is then compared with the item exactly, by shingles weighted with their
counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import keyed, read_table, saved, without
from musiclake.llm.text import PUNCTUATION, hash_words, shingle_rows, slices

RADIUS = 3
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_A_PASS = 20_000
#: Items with fewer words are ordinary phrases: they are found, but cost no document its place.
LEAST_WORDS = 5

#: Words of the longest window; its bit counts fit in one byte.
LONGEST_WINDOW = 255

_BITS = 64 // (RADIUS + 1)


def running_bits(words: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit, eight one-byte counters to a number.

    A difference of two rows holds the counts of the words between them, right
    for up to 255 words even though the running counters overflow.
    """
    sums = np.zeros((len(words) + 1, 8), np.uint64)
    np.cumsum(np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8), axis=0, out=sums[1:])
    return sums


def simhashes(sums: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Fingerprints of the windows of `width` words that start at every `step`-th word."""
    ones = (sums[width::step] - sums[: max(0, len(sums) - width) : step]).view(np.uint8)
    return np.packbits(ones > width // 2, axis=1).view(np.uint64).ravel()


def _blocks(prints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, one row for each block."""
    return prints.view(f"u{_BITS // 8}").reshape(-1, RADIUS + 1).T


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Shared part of two bags of shingles: sum of smaller counts over sum of larger ones."""
    names, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = np.bincount(place[: len(left)], minlength=len(names))
    b = np.bincount(place[len(left) :], minlength=len(names))
    return float(np.minimum(a, b).sum() / max(1, np.maximum(a, b).sum()))


def intact_words(count: int, length: int, least: float) -> int:
    """Words in a row that every copy of an item of `count` words keeps if its similarity is at least `least`.

    A break inside the copy costs length - 1 shingles of the item and adds as
    many others. That limits the breaks, and the shingles left between them
    bound the longest run from below.
    """
    runs, cost = max(1, count - length + 1), max(1, length - 1)
    breaks = np.arange(int((1 - least) * runs / ((1 + least) * cost) + 1e-9) + 1)
    left = np.ceil(least * (runs + cost * breaks) / (breaks + 1) - 1e-9).min()
    return min(count, max(1, int(left)) + length - 1)


class ItemIndex:
    """Block tables of the windows of benchmark items, one set for each length class."""

    def __init__(self, ids: list[int], texts: list[str], length: int, least: float, fewest: int = 1) -> None:
        first, words = hash_words(pa.array(texts, pa.string()), PUNCTUATION)
        self.length = length
        self.items = [(item, words[a:b]) for item, a, b in zip(ids, first[:-1], first[1:], strict=True) if b - a >= fewest]
        self.classes = []
        shortest = fewest
        longest = max((len(row) for _, row in self.items), default=0)
        while shortest <= longest:
            limit = max(shortest + 1, shortest * 5 // 4)
            # Width and step together span no more than the intact run: then some window of a document lies within it.
            intact = min(intact_words(count, length, least) for count in range(shortest, limit))
            width = min(LONGEST_WINDOW, intact // 2 + 1)
            rows = [(simhashes(running_bits(row), width), number) for number, (_, row) in enumerate(self.items) if shortest <= len(row) < limit]
            if rows:
                prints = np.concatenate([row for row, _ in rows])
                owner = np.concatenate([np.full(len(row), number) for row, number in rows])
                offset = np.concatenate([np.arange(len(row)) for row, _ in rows])
                blocks = _blocks(prints)
                order = np.argsort(blocks, axis=1, kind="stable")
                until = np.cumsum([np.bincount(row, minlength=1 << _BITS) for row in blocks], axis=1)
                self.classes.append((width, intact - width + 1, prints, owner, offset, np.pad(until, ((0, 0), (1, 0))), order))
            shortest = limit

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item number, first word of the window, word where the item's copy would start) within the radius."""
        sums = running_bits(words)
        for width, step, prints, owner, offset, until, order in self.classes:
            own = simhashes(sums, width, step)
            for keys, ends, entries in zip(_blocks(own), until, order, strict=True):
                low = ends[keys]
                hits = ends[keys.astype(np.int64) + 1] - low
                window = np.repeat(np.arange(len(own)), hits)
                entry = entries[np.arange(len(window)) - np.repeat(np.cumsum(hits) - hits - low, hits)]
                near = np.bitwise_count(prints[entry] ^ own[window]) <= RADIUS
                window, entry = window[near] * step, entry[near]
                yield owner[entry], window, window - offset[entry]

    def matches(self, first: np.ndarray, words: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """{(text, item): best similarity and word} for texts whose words are first[i] to first[i + 1]."""
        found = [np.stack(rows) for rows in self.candidates(words)]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        number, window, start = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        # Several windows of one copy lead to the same passage.
        for number, text, start in np.unique(np.stack([number, np.searchsorted(first, window, "right") - 1, start]), axis=1).T.tolist():
            item, own = self.items[number]
            # A copy that the text's beginning or end cuts off has no other words in their place.
            start, end = max(start, int(first[text])), min(start + len(own), int(first[text + 1]))
            rows = [next(shingle_rows(np.array([0, len(row)]), row, self.length)) for row in (words[start:end], own)]
            score = similarity(*rows)
            if score >= least and score > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = (score, start - int(first[text]))
        return best


def benchmark_matches(docs: DataFrame, items: DataFrame, length: int = 5, least: float = 0.8, fewest: int = 1) -> DataFrame:
    """(id, item, similarity, word) for each item that a text of docs (id, text) contains.

    items has (item, text). Case of A-Z, white space and ASCII punctuation
    don't count. similarity compares shingles of `length` words; word is where
    the best copy starts. Shorter items are one shingle, so only exact copies
    count. Items of fewer than `fewest` words, null and empty texts match
    nothing; repeated items are reported once for each item id, repeated rows of
    docs once each.
    """
    items = saved(items.select(F.col("item").cast("long").alias("item"), "text").dropna().distinct())
    passes = -(-items.count() // ITEMS_A_PASS)
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    schema = "id long, item long, similarity double, word long"

    def search(part: pd.DataFrame) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part["item"].tolist(), part["text"].tolist(), length, least, fewest))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                first, words = hash_words(batch.column("text"), PUNCTUATION)
                rows = [(batch.column("id")[text].as_py(), item, *found) for (text, item), found in index.value.matches(first, words, least).items()]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)], ["id", "item", "similarity", "word"])

        return docs.mapInArrow(look, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        found = found.union(search(items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toPandas()))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "word")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item of LEAST_WORDS or more; each row is judged by its own text, whatever its doc_id."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text")
    rows, key = keyed(docs)
    return without(rows, benchmark_matches(rows.select(F.col(key).alias("id"), "text"), items, fewest=LEAST_WORDS), key)

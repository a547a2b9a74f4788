"""Toxicity from subword vectors.

A passage is the mean of the vectors of its words' letter runs, and a linear
softmax on that mean gives the probability that it is toxic. Vectors and
softmax are trained together. Misspelled and inflected words share most of
their letter runs with known ones. A document is as toxic as its worst passage,
in training as in scoring, so a few words weigh as much in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import read_table
from musiclake.llm.text import LOWER, PUNCTUATION, flat, mix, slices

#: Labelled documents of each class that the model is fitted on, at most.
FIT_ROWS = 1500
#: Vectors that letter runs share, and their length.
BUCKETS, DIMENSIONS = 1 << 17, 16
#: Words of a passage.
PASSAGE_WORDS = 16

RUNS = (3, 4, 5)
_FOLDED = np.where(PUNCTUATION, 32, LOWER).astype(np.uint8)
_CODES = mix(np.arange(max(RUNS) * 256, dtype=np.uint64) + np.uint64(7)).reshape(-1, 256)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, passage, bucket): text of each passage, and passage and bucket of each letter run.

    Every text has at least one passage, which may be without runs.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    space = pa.scalar(" ", pa.large_string())
    offsets, data = flat(pc.binary_join_element_wise(space, texts, space, pa.scalar("", pa.large_string())))
    data = _FOLDED[data]
    letter = data != 32
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    count = np.cumsum(begins)
    before = np.concatenate([[0], count])[offsets]
    parts = np.maximum(1, -(-np.diff(before) // PASSAGE_WORDS))
    base = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(parts)), parts)
    found, buckets = [], []
    for size in RUNS:
        # A run may begin or end with the space around its word, never cross one.
        fits = letter[1 : len(data) - size + 2].copy()
        for place in range(2, size - 1):
            fits &= letter[place : len(data) - size + 1 + place]
        start = np.flatnonzero(fits[: max(0, len(data) - size + 1)])
        codes = np.full(len(start), size, np.uint64)
        for place in range(size):
            codes += _CODES[place][data[start + place]]
        text = np.searchsorted(offsets, start, "right") - 1
        found.append(base[text] + (count[start + 1] - 1 - before[text]) // PASSAGE_WORDS)
        buckets.append((mix(codes) & np.uint64(BUCKETS - 1)).astype(np.int32))
    return owner, np.concatenate(found), np.concatenate(buckets)


def _worst(owner: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Passage of the highest logit in each text."""
    order = np.lexsort([logits, owner])
    return order[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)]


def _logits(values: np.ndarray, constant: float, owner: np.ndarray, passage: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    size = np.maximum(1, np.bincount(passage, minlength=len(owner)))
    return np.bincount(passage, values[buckets], minlength=len(owner)) / size + constant


def train(texts: list[str], labels: np.ndarray, epochs: int = 16, batch: int = 64, rate: float = 4.0, floor: float = 1e-2) -> tuple[np.ndarray, float]:
    """Logit that each bucket adds to a passage's mean, and the constant.

    floor keeps runs that a single text uses from moving as fast as common ones.
    Two softmax outputs differ by one weight vector, so that is what is learned.
    """
    chance = np.random.default_rng(1)
    vectors = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = chance.normal(0, 1, DIMENSIONS)
    constant, seen, moved = 0.0, np.full(BUCKETS, floor), np.full(DIMENSIONS, 1e-8)
    order = chance.permutation(len(texts))
    ready = [(passages(pa.array([texts[i] for i in rows], pa.string())), labels[rows]) for rows in np.array_split(order, max(1, len(order) // batch))]
    for epoch in range(epochs):
        for number in chance.permutation(len(ready)):
            (owner, passage, buckets), wanted = ready[number]
            logits = _logits(vectors @ weights, constant, owner, passage, buckets)
            worst = _worst(owner, logits)
            error = np.zeros(len(owner))
            error[worst] = 1 / (1 + np.exp(-np.clip(logits[worst], -30, 30))) - wanted
            judged = np.zeros(len(owner), bool)
            judged[worst] = True
            judged = judged[passage]
            size = np.maximum(1, np.bincount(passage[judged], minlength=len(owner)))
            touched, place = np.unique(buckets[judged], return_inverse=True)
            pull = np.bincount(place, (error / size)[passage[judged]], minlength=len(touched))
            slope = pull @ vectors[touched]
            seen[touched] += pull**2
            moved += slope**2
            step = rate / (1 + epoch / 4)
            vectors[touched] -= (step * pull / np.sqrt(seen[touched]))[:, None] * (weights / np.linalg.norm(weights))
            weights -= 0.1 * step * slope / np.sqrt(moved)
            constant -= 0.05 * step * error.sum() / np.sqrt(len(wanted))
    return vectors @ weights, constant


def fit_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents that `toxicity_scores` fits its model to.

    They are chosen by the hashes of their texts, so only hashes are joined
    with the labels, and few texts move.
    """
    hashed = docs.select("id", F.xxhash64("text").alias("hash"), "text").filter("text IS NOT NULL")
    keys = hashed.select("id", "hash").join(labels, "id")
    chosen = [keys.filter(F.col("toxic") == label).orderBy("hash").limit(FIT_ROWS).select("id", "hash") for label in (0, 1)]
    few = hashed.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), ["id", "hash"], "left_semi")
    return labels.join(F.broadcast(few), "id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(id, score) per row of docs (id, text), after known (text, toxic 0 or 1).

    Rows of known with a null are left out. Null and empty texts score as texts
    without any word do. Without both labels every text scores 0.
    """
    known = known.dropna()
    classes = [known.filter(F.col("toxic") == label) for label in (0, 1)]
    samples = [part.orderBy(F.xxhash64("text"), "text").limit(FIT_ROWS).toPandas()["text"].tolist() for part in classes]
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    if not all(samples):
        return docs.select("id", F.lit(0.0).alias("score"))
    values, constant = train(sum(samples, []), np.repeat([0, 1], [len(part) for part in samples]))
    model = docs.sparkSession.sparkContext.broadcast(values.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, passage, buckets = passages(batch.column("text"))
            logits = _logits(model.value, constant, owner, passage, buckets)
            yield pa.record_batch({"id": batch.column("id"), "score": 1 / (1 + np.exp(-np.clip(logits[_worst(owner, logits)], -700, 700)))})

    return docs.mapInArrow(score, "id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").filter(~held_out).dropna()
    found = toxicity_scores(docs, fit_rows(docs, labels))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

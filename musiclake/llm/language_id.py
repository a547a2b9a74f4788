"""Language identification with high-dimensional letter vectors.

Every letter has a random vector of signs. A run of three letters is the
product of their vectors, each shifted by its place, so that order counts. The
sum over a text's runs is the text's vector, and the sum over a language's
texts is its prototype. Vectors are compared by cosine after taking away what
all languages share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import read_table, summed_vectors
from musiclake.llm.text import slices

DIMENSIONS = 512
UNDETERMINED = "und"

_SLICE = 1 << 20
_letters: dict[int, np.ndarray] = {}


def letter_vector(code: int) -> np.ndarray:
    """Signs of a letter, the same in every process; 0 stands for whatever is no letter."""
    if code not in _letters:
        _letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return _letters[code]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text; null and letterless texts have zeros."""
    folded = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(folded).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(folded)), [len(text) for text in folded])
    present = np.zeros(0x110000, bool)
    present[codes] = True
    alphabet = np.array([0, *(code for code in np.flatnonzero(present).tolist() if chr(code).isalpha())])
    numbers = np.zeros(0x110000, np.int64)
    numbers[alphabet] = np.arange(len(alphabet))
    marks = numbers[codes]
    middle = marks[1:-1] > 0
    runs = ((marks[:-2] * len(alphabet) + marks[1:-1]) * len(alphabet) + marks[2:])[middle]
    if not len(runs):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(alphabet) ** 3 <= 1 << 24:
        held = np.zeros(len(alphabet) ** 3, bool)
        held[runs] = True
        kinds, place = np.flatnonzero(held), (np.cumsum(held) - 1)[runs]
    else:
        kinds, place = np.unique(runs, return_inverse=True)
    vectors = np.stack([letter_vector(code) for code in alphabet.tolist()])
    first, second, third = kinds // len(alphabet) ** 2, kinds // len(alphabet) % len(alphabet), kinds % len(alphabet)
    bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    width = max(1, (1 << 22) // len(kinds))
    cell = owner[1:-1][middle] * len(kinds) + place
    bound = bound.astype(np.float32)
    edges = np.searchsorted(owner[1:-1][middle], np.arange(0, len(texts) + width, width))
    for number, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        rows = min(width, len(texts) - number * width)
        counts = np.bincount(cell[start:end] - number * width * len(kinds), minlength=rows * len(kinds)).reshape(rows, -1)
        sums[number * width : number * width + rows] = counts.astype(np.float32) @ bound
    return sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Summed vector of each language of docs (text, lang); rows with a null are left out."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, limit=_SLICE):
            vectors = text_vectors(batch.column("text").to_pylist())
            langs, place = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            for number, lang in enumerate(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[place == number].sum(axis=0, dtype=np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["key", "vector"])

    return summed_vectors(docs.select("text", "lang").dropna().mapInArrow(bundle, "key string, vector array<double>"))


def identify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(id, lang, score) per row of docs (id, text), after the languages of known (text, lang).

    score is the cosine with the language's prototype, moved to 0 to 1. Null
    and letterless texts are `und` with score 0, and so is every text when
    nothing is known.
    """
    learned = {lang: vector / max(1e-9, np.linalg.norm(vector)) for lang, vector in sorted(prototypes(known).items())}
    shared = np.mean(list(learned.values()), axis=0) if len(learned) > 1 else np.zeros(DIMENSIONS)
    own = np.array([vector - shared for vector in learned.values()]).reshape(-1, DIMENSIONS)
    own /= np.maximum(1e-9, np.linalg.norm(own, axis=1, keepdims=True))
    names = np.array([*learned, UNDETERMINED], object)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE):
            vectors = text_vectors(batch.column("text").to_pylist())
            blank = ~vectors.any(axis=1) | (len(own) == 0)
            vectors = vectors - shared
            cosines = np.column_stack([vectors @ own.T / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True)), np.full(len(vectors), -1.0)])
            best = np.where(blank, len(own), cosines.argmax(axis=1))
            score = np.clip((1 + cosines[np.arange(len(best)), best]) / 2, 0, 1)
            yield pa.record_batch([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang", "score"])

    return docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(compare, "id long, lang string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.select(F.col("doc_id").alias("id"), "text"), docs.filter(~held_out).select("text", "lang"))
    return found.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")

"""Words of Arrow text columns as NumPy arrays, for operators that run in tasks.

Words are runs of bytes between separators. UTF-8 never uses an ASCII byte
inside a longer character, so splitting and lower-casing A-Z on bytes gives
the same words as splitting on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.arange(256, dtype=np.uint8)

WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: White space, ASCII punctuation and control characters.
PUNCTUATION = (_BYTES < 128) & ~np.isin(LOWER, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LETTER = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, length: int) -> np.ndarray:
    """Powers 0 to length - 1 of base; those that a slice needs are kept, those of a longer text are not."""
    if base in _powers and length <= len(_powers[base]):
        return _powers[base][:length]
    steps = np.full(max(length, SLICE_BYTES + 1), base)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if len(powers) == SLICE_BYTES + 1:
        _powers[base] = powers
    return powers[:length]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text or one row."""
    for batch in batches:
        offsets, _ = flat(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def word_bounds(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, starts, ends): text i has words first[i] to first[i + 1], each at bytes starts to ends."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    finishes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return np.searchsorted(starts, offsets), starts, np.flatnonzero(finishes) + 1


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): text i has the word hashes first[i] to first[i + 1]; A-Z count as a-z."""
    offsets, data = flat(texts)
    first, starts, ends = word_bounds(offsets, data, separators)
    return first, hash_spans(data, starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power(_FACTOR, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def shingle_rows(first: np.ndarray, words: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of `length` words, in order; fewer words make one run."""
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for place, factor in enumerate(factors):
        runs += words[place : place + len(runs)] * factor
    runs = mix(runs)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= length:
            yield runs[start : end - length + 1]
        elif end > start:
            yield mix(np.sum(words[start:end] * factors[: end - start], keepdims=True, dtype=np.uint64))
        else:
            yield runs[:0]


def hash_endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = 3) -> np.ndarray:
    """Hash of the last `size` bytes of each word that word_bounds found; A-Z count as a-z."""
    codes = np.zeros(len(ends), np.uint64)
    for back in range(1, size + 1):
        place = np.maximum(starts, ends - back)
        codes = codes * np.uint64(257) + LOWER[data[place]]
    return mix(codes)

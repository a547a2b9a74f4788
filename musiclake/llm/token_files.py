"""Token ids of documents in bit-packed binary files.

A file holds documents in ascending id order. Each token id takes as few bits
as the largest id of the vocabulary needs. Documents lie in blocks that start
at whole bytes, and the index at the end gives each block's place and each
document's first token, so any document can be read by itself:

    "TOKS" | blocks | index: documents as (id, first token, tokens), then
    blocks as (first document, first token, byte offset), all 8-byte integers |
    number of documents, number of blocks, bits per token as 8-byte integers

All integers and bit orders are little-endian.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musiclake.llm.frames import read_table, saved
from musiclake.llm.text import slices

MARK = b"TOKS"
END = 2
#: Encoded words that a worker remembers before it drops those not seen lately; twice as many are held at most.
KNOWN_WORDS = 1 << 18
#: Bytes of text that a block holds, about; a longer text makes one block.
BLOCK_BYTES = 1 << 23
#: A space beside white space or at an end of the text: not simply between two words.
_BLANK = r"[\x00-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNEVEN = f"{_BLANK} | {_BLANK}|^ | $"

#: The tokenizer's letters for bytes: printable Latin-1 characters stand for themselves, the others from U+0100 on in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LETTERS = dict(zip([*_PRINTABLE, *(byte for byte in range(256) if byte not in _PRINTABLE)], [*_PRINTABLE, *range(0x100, 0x200)], strict=False))

_TAIL = np.dtype("<i8")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of fewer than `bits` bits, one after the other without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, skip: int = 0) -> np.ndarray:
    """`count` ids after the first `skip` bits, which are fewer than 8."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    spread = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[skip : skip + count * bits]
    return np.packbits(np.pad(spread.reshape(count, bits), ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Encodes texts word by word and remembers words; the ids are those of whole texts.

    The tokenizer never joins letters across a single space between two words,
    so texts are cut there. Words are looked up once a batch: Arrow numbers them
    and lays their ids out again.
    """

    shared: dict[str, "WordEncoder"] = {}

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # Words go from recent to older when recent is full, and back when they return.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """The worker's own encoder, which lives on from task to task."""
        if definition not in cls.shared:
            # A task has one core; the library would start a thread for each core of the machine.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls.shared[definition] = cls(definition)
        return cls.shared[definition]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        if not pc.any(uneven).as_py():
            return self._encode(pc.split_pattern(texts, " "))
        plain, rest = pc.indices_nonzero(pc.invert(uneven)), pc.indices_nonzero(uneven)
        found = [self._encode(pc.split_pattern(texts.take(plain), " ")), self._encode(pa.array(map(cut, texts.take(rest).to_pylist()), pa.large_list(pa.large_string())))]
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([plain, rest]))))

    def _encode(self, rows: pa.Array) -> pa.ListArray:
        """Ids of texts that are cut into words; all but a text's first word follow a space."""
        numbered = rows.flatten().dictionary_encode()
        place = numbered.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = [" " + word for word in numbered.dictionary.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))])
        first = bounds[:-1][np.diff(bounds) > 0]
        opening, place[first] = np.unique(place[first], return_inverse=True)
        place[first] += len(words)
        ids = self._ids(words + [words[number][1:] for number in opening])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.frombuffer(b"".join(ids), "<u4"))
        ends = np.concatenate([[0], np.cumsum(sizes[place])])[bounds]
        return pa.ListArray.from_arrays(ends.astype(np.int32), table.take(pa.array(place)).flatten())

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of different words, as little-endian 4-byte integers."""
        recent, older = self.recent.get, self.older.get
        found = [recent(word) or older(word) for word in words]
        merge, rest = self.tokenizer.model.tokenize, []
        for place, word in enumerate(words):
            if found[place] or not word:
                continue
            if word[0] == " " and word[1:].isalpha() and max(word) < "\u0250":
                # A space and Latin letters: the tokenizer would not cut them further, so its merges are all that is left.
                found[place] = np.array([token.id for token in merge(word.encode().decode("latin-1").translate(_LETTERS))], "<u4").tobytes()
            else:
                rest.append(place)
        for place, each in zip(rest, self.tokenizer.encode_batch_fast([words[place] for place in rest], add_special_tokens=False), strict=True):
            found[place] = np.array(each.ids, "<u4").tobytes()
        self.recent.update(zip(words, found, strict=True))
        if len(self.recent) > KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        return [ids or b"" for ids in found]


def cut(text: str) -> list[str]:
    """The text cut at single spaces between words; the space itself is left out."""
    joined: list[str] = []
    for part in text.split(" "):
        if joined and part and joined[-1] and not _blank(part[0]) and not _blank(joined[-1][-1]):
            joined.append(part)
        elif joined:
            joined[-1] += " " + part
        else:
            joined.append(part)
    return joined


def _blank(letter: str) -> bool:
    return letter <= " " or letter.isspace()


def write_files(docs: DataFrame, definition: str, folder: str) -> DataFrame:
    """Write docs (id, text) to new files in a folder; (path, first_id, tokens) of each, saved.

    Every document ends with the token END. Null texts count as empty. Rows
    with a null id come first; rows with the same id keep no particular order.
    Each task writes under a name of its own, so a repeated task spoils nothing:
    files that the result doesn't name are left-overs.
    """
    bits = max(1, (max(Tokenizer.from_str(definition).get_vocab_size(), END + 1) - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        name = f"{base}/{uuid.uuid4().hex}.toks"
        rows, blocks, tokens, place = [], [], 0, len(MARK)
        with target.open_output_stream(name) as file:
            file.write(MARK)
            for batch in slices(batches, limit=BLOCK_BYTES):
                texts = encoder.encode(batch.column("text"))
                sizes = texts.value_lengths().to_numpy() + 1
                ids = np.full(sizes.sum(), END, "<u4")
                own = np.ones(len(ids), bool)
                own[np.cumsum(sizes) - 1] = False
                ids[own] = texts.flatten()
                blocks.append((sum(map(len, rows)), tokens, place))
                firsts = tokens + np.cumsum(sizes) - sizes
                rows.append(np.column_stack([batch.column("id").fill_null(np.iinfo(np.int64).min).to_numpy(), firsts, sizes]))
                place += file.write(pack(ids, bits))
                tokens += int(sizes.sum())
            if rows:
                index = np.concatenate([np.concatenate(rows).ravel(), np.array(blocks).ravel(), [sum(map(len, rows)), len(blocks), bits]])
                file.write(index.astype(_TAIL).tobytes())
        if rows:
            yield pa.record_batch({"path": [name], "first_id": [int(rows[0][0, 0])], "tokens": [tokens]})

    ordered = docs.select(F.col("id").cast("long").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id")
    return saved(ordered.mapInArrow(write, "path string, first_id long, tokens long"))


def read_index(file) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents (id, first token, tokens), blocks (first document, first token, byte offset) and bits."""
    size = file.size()
    file.seek(size - 24)
    documents, blocks, bits = np.frombuffer(file.read(24), _TAIL).tolist()
    file.seek(size - 24 * (documents + blocks + 1))
    rows = np.frombuffer(file.read(24 * (documents + blocks)), _TAIL).reshape(-1, 3)
    return rows[:documents], rows[documents:], bits


def read_document(file, place: int) -> np.ndarray:
    """Ids of the document at a place of the file's index, without reading others."""
    documents, blocks, bits = read_index(file)
    _, first, count = documents[place].tolist()
    _, start, offset = blocks[np.searchsorted(blocks[:, 0], place, "right") - 1].tolist()
    begin = (first - start) * bits
    file.seek(offset + begin // 8)
    return unpack(file.read(-(-(begin % 8 + count * bits) // 8)), bits, count, begin % 8)


def _read(files: DataFrame, folder: str, schema: str, rows: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """What `rows` makes of each block of files: document ids, tokens before each, offsets of each in the block, token ids."""
    listed = sorted(files.select("first_id", "path", "tokens").collect())
    starts = np.cumsum([0, *(row.tokens for row in listed)]).tolist()
    spark = files.sparkSession
    places = spark.createDataFrame([(row.path, start) for row, start in zip(listed, starts, strict=False)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordEncoder.shared.clear()
        source, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with source.open_input_file(path) as file:
                    documents, blocks, bits = read_index(file)
                    until = [*blocks[1:, 0].tolist(), len(documents)]
                    for (first, _, offset), last in zip(blocks.tolist(), until, strict=True):
                        held = documents[first:last]
                        count = int(held[:, 2].sum())
                        file.seek(offset)
                        ids = unpack(file.read(-(-count * bits // 8)), bits, count)
                        own = pa.array(held[:, 0], mask=held[:, 0] == np.iinfo(np.int64).min)
                        yield pa.record_batch(rows(own, start + held[:, 1], np.concatenate([[0], np.cumsum(held[:, 2])]), ids))

    return places.repartition(max(1, len(listed)), "path").mapInArrow(read, schema)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """(id, start, ids) of all documents in files (path, first_id, tokens); start counts the tokens before it."""
    rows = lambda own, start, offsets, ids: {"id": own, "start": start, "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))}
    return _read(files, folder, "id long, start long, ids array<int>", rows)


def read_digests(files: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, crc) of all documents in files; crc is taken over their ids as little-endian 4-byte integers."""
    sums = lambda offsets, ids: [zlib.crc32(ids[start:end].astype("<u4", copy=False).data) for start, end in pairwise(offsets.tolist())]
    rows = lambda own, start, offsets, ids: {"id": own, "start": start, "n_tokens": np.diff(offsets), "crc": pa.array(sums(offsets, ids), pa.int64())}
    return _read(files, folder, "id long, start long, n_tokens long, crc long", rows)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as read back from files written below the shared checkpoint folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    target = f"{shared}/tokens-{uuid.uuid4().hex}"
    files = write_files(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), definition, target)
    return read_digests(files, target).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc").alias("ids_crc32"))

"""SentencePiece encoding and decoding of documents.

Frequent words are encoded once for the whole corpus, as a relation: every
substring of bounded length that is a piece of the model is an edge from its
first to its last character. Edges are grouped by word and folded in order of
score: an edge joins two neighbouring pieces into one, as the model's own
encoder does. Documents look their words up in the resulting table; words
beyond it are encoded where they occur.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from musiclake.llm.frames import read_table
from musiclake.llm.text import slices

#: Words in the table that every task holds.
TABLE_WORDS = 1 << 18
#: Tasks that share the work on the table.
WORD_PARTS = 64
#: Characters of the longest word in the table; boundaries fit in one number.
TABLE_LETTERS = 60
#: Bytes of text that a task cuts into words at a time.
SLICE_BYTES = 1 << 20

SPACE = "▁"
WORD = f"{SPACE}+[^{SPACE}]*"


def model_path(folder: str | None = None) -> str:
    """The model file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """(piece, piece_id, score) of the pieces that text is made of, without control and byte pieces."""
    pieces = load(model)
    other = lambda i: pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) or pieces.is_byte(i)
    rows = [(pieces.id_to_piece(i), i, pieces.get_score(i)) for i in range(pieces.get_piece_size()) if not other(i)]
    return spark.createDataFrame(rows, "piece string, piece_id int, score double")


def frequent_words(docs: DataFrame, limit: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of docs (text), each with the space before it."""
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    words = docs.select(F.explode(F.regexp_extract_all(marked, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().filter(F.length("word") <= TABLE_LETTERS)
    return counts.orderBy(F.desc("count"), "word").limit(limit).select("word")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """(word, path): each distinct word cut into pieces (start, end, piece_id); characters that are no piece leave gaps."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    # Words stay where they are dealt to: their substrings and edges need no further exchange.
    words = words.repartition(WORD_PARTS, "word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    ends = starts.select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, F.length("word")))).alias("end"))
    spans = ends.withColumn("piece", F.col("word").substr(F.col("start") + 1, F.col("end") - F.col("start")))
    edges = spans.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "start", "end", "piece_id"))).alias("edges"))

    one = F.lit(1).cast("long")
    bit = lambda place: F.call_function("shiftleft", one, place)
    between = lambda cuts, edge: cuts.bitwiseAND(bit(edge.end) - bit(edge.start + 1))
    stands = lambda cuts, edge: cuts.bitwiseAND(bit(edge.start) + bit(edge.end)) == bit(edge.start) + bit(edge.end)

    def join(cuts, edge):
        return F.when(stands(cuts, edge) & (F.bit_count(between(cuts, edge)) == 1), cuts - between(cuts, edge)).otherwise(cuts)

    def path(cuts):
        chosen = F.filter("edges", lambda edge: stands(cuts, edge) & (between(cuts, edge) == 0))
        return F.array_sort(F.transform(chosen, lambda edge: F.struct(edge.start, edge.end, edge.piece_id)))

    # The path is made inside the fold's last step, where its inputs are computed once.
    paths = F.aggregate("edges", bit(F.length("word") + 1) - 1, join, path)
    return edges.select("word", paths.alias("path"))


def whole_words(paths: DataFrame) -> dict[str, bytes]:
    """Ids of the words whose pieces leave no gap, as 4-byte integers."""
    covered = F.aggregate("path", F.lit(0), lambda total, step: total + step.end - step.start)
    whole = paths.filter(covered == F.length("word")).select("word", F.col("path.piece_id").alias("ids")).toArrow()
    ids = whole.column("ids").combine_chunks()
    data, bounds = ids.values.to_numpy().astype(np.int32).tobytes(), (ids.offsets.to_numpy() * 4).tolist()
    return {word: data[start:end] for word, start, end in zip(whole.column("word").to_pylist(), bounds[:-1], bounds[1:], strict=True)}


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encoder(docs: DataFrame, model: bytes, table_words: int = TABLE_WORDS) -> Step:
    """What turns batches (id, text) of docs into (id, ids)."""
    spark = docs.sparkSession
    paths = encode_words(frequent_words(docs, table_words), piece_table(spark, model))
    table = spark.sparkContext.broadcast(whole_words(paths))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, rare = load(model), table.value, {}

        def ids_of(word: str) -> bytes:
            found = known.get(word)
            if found is None:
                found = rare.get(word)
            if found is None:
                if len(rare) >= TABLE_WORDS:
                    rare.clear()
                # The encoder puts a space before each text, which the word already has.
                found = rare[word] = np.asarray(encoder.encode(word[1:]), np.int32).tobytes()
            return found

        words = re.compile(WORD)
        for batch in slices(batches, limit=SLICE_BYTES):
            texts = [words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in batch.column("text").to_pylist()]
            parts = list(map(ids_of, chain.from_iterable(texts)))
            sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)])
            offsets = sizes[np.concatenate([[0], np.cumsum([len(text) for text in texts])])]
            ids = np.frombuffer(b"".join(parts), np.int32)
            yield pa.record_batch({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids)})

    return apply


def encode(docs: DataFrame, model: bytes, table_words: int = TABLE_WORDS) -> DataFrame:
    """(id, ids) per row of docs (id, text): the ids that the model's own encoder gives.

    Null and empty texts have no ids. Ids may repeat or be null.
    """
    return docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(encoder(docs, model, table_words), "id long, ids array<int>")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """(id, ids, text) per row of docs (id, text), text as its ids spell it, in one step of each task."""
    encode_batches, decode_batches = encoder(docs, model), decoder(model)
    both = lambda batches: decode_batches(encode_batches(batches))
    return docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(both, "id long, ids array<int>, text string")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """encoded with a column `text`, the text that its column `ids` spells; null ids give null.

    A column `text` that encoded has is replaced.
    """
    encoded = encoded.drop("text")
    return encoded.mapInArrow(decoder(model), StructType([*encoded.schema, StructField("text", StringType())]))


def decoder(model: bytes) -> Step:
    """What adds the column `text` to batches with a column `ids`."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        space = SPACE.encode()
        spelled = [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else pieces.id_to_piece(i).encode().replace(space, b" ")
            for i in range(pieces.get_piece_size())
        ]
        spelled = pa.array(spelled, pa.large_binary())
        nothing = pa.scalar(b"", pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            rows = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])), spelled.take(ids.flatten()))
            texts = pc.binary_join(rows, nothing)
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:
                # Ids that no text was encoded to may spell half a character.
                texts = pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.large_string())
            # The encoder put a space before the text.
            texts = pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(texts, 1), None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return spell


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the number of characters they spell when decoded."""
    model = read_model(model_path())
    spelled = encode_and_decode(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), model)
    return spelled.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): piece ids of each document."""
    return encode(docs.select(F.col("doc_id").alias("id"), "text"), read_model(model_path())).withColumnRenamed("id", "doc_id")

"""Exact n-gram Jaccard join and the groups of near-equal texts it forms.

Two texts can only be similar enough if their shortest common run of ordered
shingles starts early: sorted by one global order, a text of n shingles meets
every partner within its first n - ceil(t * n) + 1. Texts that share such an
early shingle go to the tile of the smallest document among them. Half as many
shingles more make sure that partners share not one early shingle but a third,
which spares texts that only quote the same passage. A tile
compares texts of compatible size by hashed bitmaps first: each bit that one
bitmap has and the other lacks is a shingle not shared, so bit counts bound
the overlap from above. Only pairs that pass are intersected exactly.

Shingles that many texts share come last in the order, which keeps common
passages from filling tiles. The order steers speed alone: any order finds
every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musiclake.llm.frames import STRAY_KEYS, keep_rows, keyed, read_table, saved, sized
from musiclake.llm.graph import components
from musiclake.llm.text import hash_words, mix, shingle_rows, slices

#: Shingles that the order puts last, at most; they travel to every task.
COMMON_SHINGLES = 1 << 16
#: Texts that one tile compares; larger groups are dealt to several tiles.
TILE_ROWS = 2048


def _sets(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    return [np.unique(row) for row in shingle_rows(*hash_words(batch.column("text")), length)]


def common_shingles(docs: DataFrame, length: int, share: float = 0.002) -> np.ndarray:
    """Sorted hashes of the shingles that most texts share, counted over all texts that repeat them nearby."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, times = np.unique(np.concatenate(_sets(batch, length)), return_counts=True)
            often = times >= max(4, share * batch.num_rows)
            yield pa.record_batch({"shingle": found[often].view(np.int64), "times": times[often]})

    counts = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def signatures(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per text: id, n shingles, two sums that name the set, and the early shingles that partners share."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, length))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_last = common.value
        for batch in slices(batches):
            rows = _sets(batch, length)
            sizes = np.array([len(row) for row in rows], np.int64)
            joined = np.concatenate(rows)
            late = np.zeros(len(joined), bool)
            if len(rare_last):
                late = rare_last[np.minimum(np.searchsorted(rare_last, joined), len(rare_last) - 1)] == joined
            ends = np.cumsum(sizes)
            early = []
            for row, start, end in zip(rows, ends - sizes, ends, strict=True):
                size, hidden = len(row), late[start:end]
                ordered = np.concatenate([row[~hidden], row[hidden]]) if hidden.any() else row
                lacking = size * (100 - percent) // 100
                early.append(ordered[: lacking + lacking // 2 + 1])
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in early])]).astype(np.int32)
            names = [np.array([row.sum(dtype=np.uint64) for row in part], np.uint64).view(np.int64) for part in (rows, map(mix, rows))]
            yield pa.record_batch({
                "id": batch.column("id"), "n": sizes, "a": names[0], "b": names[1],
                "early": pa.ListArray.from_arrays(offsets, np.concatenate(early).view(np.int64)),
            })

    return docs.mapInArrow(sign, "id long, n long, a long, b long, early array<long>")


def _bitmaps(rows: list[np.ndarray], bits: int) -> np.ndarray:
    maps = np.empty((len(rows), bits // 64), np.uint64)
    for row, packed in zip(rows, maps, strict=True):
        marks = np.zeros(bits, bool)
        marks[row & np.uint64(bits - 1)] = True
        packed[:] = np.packbits(marks).view(np.uint64)
    return maps


def link_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set, the place of the first set in its group of linked sets."""
    order = np.argsort([len(row) for row in sets], kind="stable")
    rows = [sets[place] for place in order]
    sizes = np.array([len(row) for row in rows])
    group = np.arange(len(rows))
    start = 0
    while start < len(rows):
        last = int(np.searchsorted(sizes, sizes[start] * 100 // percent, "right"))
        bits = max(64, 1 << int(2 * sizes[last - 1]).bit_length())
        end = min(last, start + max(1, (1 << 22) * 64 // (bits * (last - start))))
        last = int(np.searchsorted(sizes, sizes[end - 1] * 100 // percent, "right"))
        maps = _bitmaps(rows[start:last], bits)
        lost = sizes[start:last] - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        for place in range(start, end):
            at, ahead = place - start, slice(place - start + 1, None)
            both = np.bitwise_count(maps[ahead] & maps[at]).sum(axis=1, dtype=np.int64)
            bound = both + np.minimum(lost[ahead], lost[at])
            total = sizes[start:last][ahead] + sizes[place]
            near = np.flatnonzero((100 + percent) * bound >= percent * total) + place + 1
            near = near[group[near] != group[place]]
            while len(near):
                other, near = near[0], near[1:]
                shared = len(np.intersect1d(rows[place], rows[other], assume_unique=True))
                if (100 + percent) * shared >= percent * (sizes[place] + sizes[other]):
                    group[group == group[other]] = group[place]
                    near = near[group[near] != group[place]]
        start = end
    found = np.empty(len(rows), np.int64)
    found[order] = group
    _, first, inverse = np.unique(found, return_index=True, return_inverse=True)
    return first[inverse]


def _tiles(early: DataFrame, percent: int) -> DataFrame:
    """(tile, id): texts to compare with each other; every linked pair shares a tile."""
    postings = early.select("id", "n", F.explode("early").alias("shingle"))
    leaders = postings.groupBy("shingle").agg(F.min("id").alias("leader"), F.count("*").alias("texts")).filter("texts > 1")
    # Sizes of linked texts differ by one band at most; the small surplus keeps rounding from making it two.
    band = F.floor(F.log("n") / (1e-9 - F.log(F.lit(percent / 100)))).cast("int")
    members = saved(postings.join(leaders, "shingle").groupBy("leader", "id", "n", band.alias("size")).agg(F.count("*").alias("shared")))
    # The smallest partner has percent / 100 of n shingles, and its own early ones decide how many are surely shared.
    smallest = F.ceil(F.col("n") * percent / 100)
    surely = F.floor(F.floor(smallest * (100 - percent) / 100) / 2) + 1
    linked = members.groupBy("id", "n").agg(F.sum("shared").alias("all")).filter(F.col("all") >= surely).select("id", "n")
    # A text may leave the tiles where it shares least, up to half of what partners surely share: they still meet in another.
    lightest = Window.partitionBy("id", "n").orderBy("shared", "leader").rowsBetween(Window.unboundedPreceding, 0)
    members = members.join(linked, ["id", "n"]).withColumn("all", F.sum("shared").over(lightest)).filter(2 * F.col("all") >= surely)
    members = saved(members.select("leader", "id", "size"))
    sizes = members.groupBy("leader", "size").count()
    near = sizes.select("leader", F.explode(F.array(*[F.col("size") + step for step in (-1, 0, 1)])).alias("size"), "count")
    near = near.groupBy("leader", "size").agg(F.sum("count").alias("texts")).filter("texts > 1").select("leader", "size")
    members = saved(members.join(near, ["leader", "size"]))
    crowds = members.groupBy("leader").count().select("leader", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    members = members.join(crowds, "leader")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    small = members.filter("parts = 1").select(F.struct("leader", F.lit(0).alias("band"), F.lit(0).alias("low"), F.lit(0).alias("high")).alias("tile"), "id")
    # A large group is cut by size, each band meeting the next, and each band into parts that meet in pairs.
    large = (
        members.filter("parts > 1")
        .select("leader", "id", "parts", part.alias("own"), F.explode(F.array(F.col("size"), F.col("size") - 1)).alias("band"))
        .select("leader", "id", "own", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.struct("leader", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("tile"), "id")
    )
    return small.union(large)


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(id, n, component) per row of docs (id, text).

    Texts link when their sets of `length`-word shingles have a Jaccard
    similarity of `percent` / 100 or more; component is the smallest id that
    links lead to. Null, empty and blank texts have n = 0 and stand alone. A
    text of fewer words is one shingle. Rows that share an id count as one
    document. A null id links with nothing.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    signed = saved(signatures(docs, length, percent))
    names = ["n", "a", "b"]
    copies = saved(signed.filter("n > 0 and id is not null").groupBy(*names).agg(F.min("id").alias("first")))
    early = signed.join(copies.select(*names, F.col("first").alias("id")), [*names, "id"]).dropDuplicates(["id", *names])
    tiles = saved(_tiles(early, percent))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array([row.tobytes() for row in _sets(batch, length)], pa.binary())})

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        first = link_rows([np.frombuffer(row, np.uint64) for row in tile["shingles"]], percent)
        ids = tile["id"].to_numpy()
        return pd.DataFrame({"u": ids, "v": ids[first]})[ids != ids[first]]

    wanted = keep_rows(docs, saved(tiles.select("id").distinct()), "id", "left_semi")
    sets = wanted.mapInArrow(collect_sets, "id long, shingles binary").filter(F.length("shingles") > 0)
    edges = tiles.join(sets, "id").groupBy("tile").applyInPandas(link, "u long, v long")
    groups = components(edges)
    classes = copies.join(groups, copies["first"] == groups["u"], "left").select(*names, F.coalesce("component", "first").alias("component"))
    rows = signed.select("id", *names).join(sized(saved(classes)), names, "left")
    return rows.select("id", "n", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def ngram_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = similar_groups(docs, length=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those near-equal to one of a smaller id (five-word shingles, similarity 0.8).

    Rows without a doc_id of their own come after all others. A repeated row
    stays once.
    """
    rows, key = keyed(docs)
    groups = similar_groups(rows.select(F.col(key).alias("id"), "text"))
    extra = saved(groups.filter("component < id").select(F.col("id").alias(key)).distinct())
    kept = keep_rows(rows, extra, key, "left_anti")
    stray = F.col(key) >= STRAY_KEYS
    if rows.filter(stray).limit(1).count():
        kept = kept.filter(~stray).union(kept.filter(stray).dropDuplicates([key]))
    return kept.drop(key)

"""Near-equal vectors by product quantisation.

Vectors lie in inverted lists around coarse centres. What a centre leaves over
is cut into subspaces and each part named by a one-byte code. A vector searches
the lists whose centres are nearest to it: tables of its products with all codes
add up to an estimate for every member, and how far a member lies from its own
code tells which estimates can't reach the threshold. The rest are compared
exactly.

Members very near to their list's centre are all linked with each other, which
needs no comparison, so a large group of near copies costs no more than others.
Exact copies are compared once for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import read_table, saved
from musiclake.llm.graph import components
from musiclake.llm.vectors import dense, finite

#: Vectors that the centres and codes are fitted on, at most.
FIT_ROWS = 1 << 16
#: Lists that a vector searches.
PROBES = 24
#: Parts that a vector is cut into, and codes for each part.
PARTS, CODES = 16, 256
#: Vector components of members that one task compares at a time, about; of searching vectors four times as many.
TILE_CELLS = 1 << 19
#: Estimates that a task holds at a time.
ESTIMATES = 1 << 20


@dataclass
class Index:
    """Coarse centres (lists, width) and codes (parts, codes, width / parts) of vectors of length 1."""

    centres: np.ndarray
    codes: np.ndarray

    def place(self, units: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray]:
        """Home list of each vector, and the lists it searches, home included."""
        near = units @ self.centres.T - (self.centres**2).sum(axis=1) / 2
        home = near.argmax(axis=1)
        count = min(probes, len(self.centres))
        return home, np.argpartition(-near, count - 1, axis=1)[:, :count] if count < len(self.centres) else np.tile(np.arange(count), (len(units), 1))

    def encode(self, units: np.ndarray, home: np.ndarray) -> np.ndarray:
        rest = (units - self.centres[home]).reshape(len(units), len(self.codes), -1)
        return np.stack([nearest(rest[:, part], words) for part, words in enumerate(self.codes)], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        return self.centres[home] + np.concatenate([words[codes[:, part]] for part, words in enumerate(self.codes)], axis=1)

    def estimate(self, units: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Products of vectors with the decoded members of one list, from tables of their products with all codes."""
        total = np.repeat((units @ self.centres[home])[:, None], len(codes), axis=1)
        for part, (own, words) in enumerate(zip(np.split(units, len(self.codes), axis=1), self.codes, strict=True)):
            total += np.take(own @ words.T, codes[:, part], axis=1)
        return total


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    length = (centres**2).sum(axis=1) / 2
    step = max(1, (1 << 23) // len(centres))
    return np.concatenate([(rows[start : start + step] @ centres.T - length).argmax(axis=1) for start in range(0, len(rows), step)])


def improve(rows: np.ndarray, centres: np.ndarray, times: int) -> np.ndarray:
    """Centres moved to the mean of the rows nearest to them; those without rows stay."""
    for _ in range(times):
        home = nearest(rows, centres)
        order = np.argsort(home, kind="stable")
        found, first = np.unique(home[order], return_index=True)
        centres = centres.copy()
        centres[found] = np.add.reduceat(rows[order], first) / np.diff([*first, len(rows)])[:, None]
    return centres


def fit(units: np.ndarray, lists: int, apart: float) -> Index:
    """An index of about `lists` lists; no two centres start nearer than `apart`, so near copies share a list."""
    chosen, free = [], np.ones(len(units), bool)
    for place in range(len(units)):
        if free[place]:
            chosen.append(place)
            if len(chosen) == lists:
                break
            free &= units @ units[place] < apart
    centres = improve(units, units[chosen], 3)
    rest = (units - centres[nearest(units, centres)]).reshape(len(units), PARTS, -1)
    codes = []
    for part in range(PARTS):
        words = rest[:CODES, part]
        codes.append(improve(rest[:, part], words, 5))
    return Index(centres, np.stack(codes))


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking places a with places b; a label is the first place of its group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def linked_vectors(rows: DataFrame, least: float = 0.9, probes: int = PROBES) -> DataFrame:
    """(id, n_links, component) per row of rows (id, vector).

    Two rows link when the cosine of their vectors is at least `least`, above 0;
    n_links counts the other rows linked with one, component is the smallest id
    that links lead to. No link is wrong; a pair is missed if neither searches
    the other's list, which few pairs near the threshold do.

    Null and zero vectors and those with a null or non-finite component link
    with nothing, nor do rows without an id. Shorter vectors count as ending in
    zeros. Rows that share an id are vectors of their own.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    usable = rows.filter("id is not null").filter(finite("vector") & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = saved(classes.withColumn("key", F.monotonically_increasing_id()))
    size = classes.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    if not size.rows:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))

    width = -(-size.width // PARTS) * PARTS
    lists = min(FIT_ROWS // 4, int(np.ceil(np.sqrt(size.rows * probes))))
    # Vectors this near to one common direction are all linked with each other.
    core = float(np.sqrt((1 + least) / 2)) + 1e-7
    sample = classes.orderBy(F.xxhash64("vector"), "vector").limit(min(FIT_ROWS, 16 * lists)).select("vector").toArrow()
    index = classes.sparkSession.sparkContext.broadcast(fit(units(dense(sample["vector"], width)).astype(np.float32), lists, core))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        step = max(1, (1 << 22) // max(width, len(known.centres)))
        for batch in (batch.slice(start, step) for batch in batches for start in range(0, batch.num_rows, step)):
            own = units(dense(batch.column("vector"), width)).astype(np.float32)
            home, searched = known.place(own, probes)
            codes = known.encode(own, home)
            spelled = known.decode(codes, home).astype(np.float64)
            length = np.linalg.norm(spelled, axis=1)
            off = np.arccos(np.clip((own * spelled).sum(axis=1) / np.maximum(length, 1e-30), -1, 1))
            reach = length * np.cos(np.minimum(np.pi, off + np.arccos(least))) - 1e-4
            centre = known.centres[home] / np.linalg.norm(known.centres[home], axis=1, keepdims=True).clip(1e-30)
            inner = (own.astype(np.float64) * centre).sum(axis=1) >= core
            bounds = np.arange(len(own) + 1, dtype=np.int32) * searched.shape[1]
            added = {
                "home": home.astype(np.int32), "searched": pa.ListArray.from_arrays(bounds, searched.astype(np.int32).ravel()),
                "inner": inner, "codes": pa.array([row.tobytes() for row in codes], pa.binary()), "reach": reach,
            }
            yield pa.record_batch({name: batch.column(name) for name in ("key", "first", "copies", "vector")} | added)

    placed = classes.mapInArrow(place, "key long, first long, copies long, vector array<double>, home int, searched array<int>, inner boolean, codes binary, reach double")
    placed = saved(placed)
    inner = F.col("inner")
    # As many rows as lists, which FIT_ROWS bounds.
    cores = placed.groupBy("home").agg(F.min(F.when(inner, F.col("key"))).alias("hub"), F.sum(F.when(inner, F.col("copies"))).alias("around"), F.count("*").alias("members"))
    # Inner members are one node of the graph of links.
    placed = placed.join(F.broadcast(cores.select("home", "hub", "around")), "home")
    placed = placed.withColumn("node", F.when(inner, F.col("hub")).otherwise(F.col("key")))
    asked = lambda frame: frame.withColumn("list", F.explode("searched")).filter((F.col("list") != F.col("home")) | ~inner)
    tile_rows = max(1, TILE_CELLS // width)
    parts = asked(placed.select("searched", "home", "inner")).groupBy("list").agg(F.count("*").alias("asking"))
    parts = parts.join(cores.select(F.col("home").alias("list"), "members"), "list")
    parts = F.broadcast(saved(parts.select("list", F.ceil(F.col("members") / tile_rows).alias("rows"), F.ceil(F.col("asking") / (4 * tile_rows)).alias("columns"))))
    share = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).alias("own")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias("other")
    names = ["list", "key", "node", "copies", "vector", "home", "searched", "inner", "codes", "reach"]
    members = placed.withColumn("list", F.col("home")).join(parts, "list").select(*names, share("rows"), every("columns"))
    searches = asked(placed).join(parts, "list").select(*[F.col(name).alias(name) for name in names[:8]], share("columns"), every("rows"))

    def compare(asking: pa.Table, member: pa.Table) -> pa.Table:
        key, node, copies = (np.concatenate([asking[name].to_numpy(), member[name].to_numpy()]) for name in ("key", "node", "copies"))
        split, links = asking.num_rows, np.zeros(len(key), np.int64)
        nodes, at = np.unique(node, return_inverse=True)
        label = np.arange(len(nodes))
        if split and member.num_rows:
            place = asking["list"][0].as_py()
            left, right = units(dense(asking["vector"], width)), units(dense(member["vector"], width))
            codes = np.frombuffer(b"".join(member["codes"].to_pylist()), np.uint8).reshape(-1, PARTS)
            reach, central = member["reach"].to_numpy(), member["inner"].to_numpy()
            home = asking["home"].to_numpy()
            lists = member["searched"].combine_chunks()
            lists = lists.flatten().to_numpy().reshape(len(lists), -1)
            step, small = max(1, ESTIMATES // len(right)), left.astype(np.float32)
            for start in range(0, split, step):
                hits = np.flatnonzero(index.value.estimate(small[start : start + step], place, codes) >= reach)
                for near in np.split(hits, range(ESTIMATES // 8, len(hits), ESTIMATES // 8)):
                    a, b = start + near // len(right), near % len(right)
                    close = np.einsum("ij,ij->i", left[a], right[b]) >= least
                    a, b = a[close], b[close]
                    # Where two vectors search each other's lists, one of the two meetings counts.
                    same = home[a] == place
                    once = np.where(same, central[b] | (key[a] < key[split + b]), (place < home[a]) | (lists[b] != home[a][:, None]).all(axis=1))
                    a, b = a[once], split + b[once]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    label = joined(label, at[a], at[b])
        touched = links > 0
        return pa.table({"key": key[touched], "links": links[touched], "u": node[touched], "v": nodes[label[at[touched]]]})

    tile = ["list", "rows", "columns"]
    members = members.withColumnsRenamed({"own": "rows", "other": "columns"}).groupBy(*tile)
    searches = searches.withColumnsRenamed({"own": "columns", "other": "rows"}).groupBy(*tile)
    found = saved(searches.cogroup(members).applyInArrow(compare, "key long, links long, u long, v long"))
    groups = components(found.select("u", "v"))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    nodes = placed.join(counts, "key", "left").join(groups, placed["node"] == groups["u"], "left").withColumn("group", F.coalesce("component", "node"))
    own = F.coalesce("links", F.lit(0)) + F.when(inner, F.col("around") - 1).otherwise(F.col("copies") - 1)
    nodes = saved(nodes.select("vector", "first", "group", own.alias("n_links")))
    smallest = nodes.groupBy("group").agg(F.min("first").alias("component"))
    nodes = nodes.join(smallest, "group").select(F.col("vector").alias("_vector"), "n_links", "component")
    known = rows.join(nodes, F.col("id").isNotNull() & (F.col("vector") == F.col("_vector")), "left")
    return known.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; very small and very large ones first lose their order of magnitude."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = linked_vectors(rows)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))

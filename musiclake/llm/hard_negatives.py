"""Hard negatives: rows of another label that an anchor scores nearly as high as its positives.

Scores are exact integers. Components are rounded down to whole numbers, and
matrices of their remainders modulo small primes are multiplied in 32-bit
floats, which hold these small products exactly at the speed of ordinary
matrix products. The remainders together name one signed score.

Anchors and rows are dealt into blocks and every block of anchors meets every
block of rows, so memory is bounded whatever the size of the tables. Only each
block's best rows leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musiclake.llm.vectors import dense, finite

#: Vector components that a block holds, about.
BLOCK_CELLS = 1 << 22
#: Scores that a task holds at a time.
SCORE_CELLS = 1 << 21
#: Largest squared length of a vector of whole numbers; a hundred times any score then fits in 64 bits.
LONGEST = 1 << 55


def moduli(width: int, bound: int) -> list[int]:
    """Odd primes whose products sum exactly in 32-bit floats over `width` terms and tell apart all numbers up to +-bound."""
    half = int(np.sqrt((1 << 24) / max(1, width)))
    sieve = [n for n in range(3, 2 * half + 2, 2) if all(n % d for d in range(3, int(n**0.5) + 1, 2))]
    chosen, product = [], 1
    for prime in reversed(sieve):
        if product > 2 * bound:
            break
        chosen.append(prime)
        product *= prime
    if product <= 2 * bound:
        raise ValueError(f"vectors of {width} components are too long for exact scores")
    return chosen or [3]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2."""
    return (values + prime // 2) % prime - prime // 2


class Scorer:
    """Exact inner products of whole-number vectors with a fixed set of rows."""

    def __init__(self, rows: np.ndarray, longest: int) -> None:
        """longest: the largest squared length among rows and anchors."""
        self.primes = moduli(rows.shape[1], longest)
        self.rows = [centred(rows, prime).astype(np.float32).T for prime in self.primes]

    def scores(self, anchors: np.ndarray, among: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Scores of each anchor with the rows at `among`, as 64-bit integers."""
        total, weight = None, 1
        for prime, rows in zip(self.primes, self.rows, strict=True):
            digit = (centred(anchors, prime).astype(np.float32) @ rows[:, among]).astype(np.int64)
            if total is None:
                total = centred(digit, prime)
            else:
                total += centred((digit - total) % prime * pow(weight, -1, prime), prime) * weight
            weight *= prime
        return total


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, highest first and equal ones in order of place."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.argsort(-scores[places], kind="stable")][:count]


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows and anchors (id, vector, label).

    A score is the inner product of components times `scale`, rounded down. An
    anchor's positives are the `positives` highest other rows of its label. Each
    gets the `negatives` highest rows of other labels that score at least
    `least` percent of the positive and no more than it. Equal scores rank by
    smaller id. Missing positives or negatives are left out.

    Rows without id, label or vector, with a null or non-finite component, or
    too long for 64-bit scores (see LONGEST) take no part. Shorter vectors count
    as ending in zeros. Repeated rows each take a place; of anchors that share an
    id the one of the smallest label counts.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2)))
    usable = lambda frame: frame.select(F.col("id").cast("long").alias("id"), "vector", F.col("label").cast("long").alias("label")).filter("id is not null and label is not null").filter(finite("vector") & (length <= LONGEST))
    rows, anchors = usable(rows), usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
    own = anchors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
    width = max(size.width or 0, own.width or 0, 1)
    longest = int(max(size.longest or 0, own.longest or 0) * (1 + 1e-9)) + 1
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(spread, -(-size.rows * width // BLOCK_CELLS))
    anchor_blocks = max(1, -(-own.rows * width // BLOCK_CELLS))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return frame.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("row_block", "anchor_block")

    def whole(table: pa.Table) -> np.ndarray:
        return np.floor(scale * dense(table["vector"], width)).astype(np.int64)

    def blocks(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = table.sort_by("id")
        return table, table["id"].to_numpy(), table["label"].to_numpy()

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        (left, anchor_ids, anchor_labels), (right, ids, labels) = blocks(left), blocks(right)
        found = []
        if len(ids) and len(anchor_ids):
            scorer, vectors = Scorer(whole(right), longest), whole(left)
            for label in np.unique(anchor_labels):
                same, asked = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
                step = max(1, SCORE_CELLS // max(1, len(same)))
                for start in range(0, len(asked), step):
                    part = asked[start : start + step]
                    for anchor, scores in zip(anchor_ids[part].tolist(), scorer.scores(vectors[part], same), strict=True):
                        other = np.flatnonzero(ids[same] != anchor)
                        chosen = other[best(scores[other], positives)]
                        found += zip([anchor] * len(chosen), ids[same[chosen]].tolist(), scores[chosen].tolist(), strict=True)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        (left, anchor_ids, anchor_labels), (right, ids, labels) = blocks(left), blocks(right)
        found = []
        if len(ids) and len(anchor_ids):
            scorer, vectors = Scorer(whole(right), longest), whole(left)
            limits = left["positives"].to_pylist()
            step = max(1, SCORE_CELLS // len(ids))
            for start in range(0, len(anchor_ids), step):
                for place, scores in enumerate(scorer.scores(vectors[start : start + step]), start):
                    other = np.flatnonzero(labels != anchor_labels[place])
                    scores = scores[other]
                    for positive in limits[place]:
                        limit = positive["positive_score"]
                        near = np.flatnonzero((scores <= limit) & (100 * scores >= least * limit))
                        chosen = near[best(scores[near], negatives)]
                        found += zip([int(anchor_ids[place])] * len(chosen), [positive["positive_id"]] * len(chosen), ids[other[chosen]].tolist(), [limit] * len(chosen), scores[chosen].tolist(), strict=True)
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 5, names)

    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    pairs = left.cogroup(right).applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    pairs = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score", "place")).alias("positives"))

    left = dealt(anchors.join(pairs, anchors["id"] == pairs["anchor_id"]).drop("anchor_id"), "anchor_block", anchor_blocks, "row_block", row_blocks)
    found = left.cogroup(right).applyInArrow(find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""The artists whose catalogue is most like an artist's own, in genre and sound.

An artist's vector is the mean of its tracks' vectors. It has few genre tokens,
so tokens are kept with their means instead of a vocabulary-wide vector. Artists
of a genre are compared in tiles of bounded size, and a tile gives away only
each artist's best neighbours in it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musiclake.plans.features import genre_token_array, min_max_scaled
from musiclake.plans.summary import MODEL_FEATURES

# Ship the tile scorer to Python workers by value, so executors need no package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def artist_vectors(model_input: DataFrame) -> DataFrame:
    """(artist_id, genres, tokens, sound): non-empty genres, (token, mean) pairs and the means of the scaled features.

    Rows of a track and genre are counted per artist and genre before tokens
    are cut, so the size of a catalogue doesn't matter.
    """
    scaled = min_max_scaled(model_input).withColumn("genre", F.coalesce("genres", F.lit("")))
    parts = scaled.groupBy("artist_id", "genre").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"_mm_{c}").alias(c) for c in MODEL_FEATURES])
    artists = parts.groupBy("artist_id").agg(
        F.sum("rows").alias("rows"),
        F.array(*[F.sum(c) for c in MODEL_FEATURES]).alias("sums"),
        F.array_sort(F.collect_list(F.when(F.col("genre") != "", F.col("genre")))).alias("genres"),
    )
    tokens = parts.select("artist_id", "rows", F.explode(genre_token_array(F.col("genre"))).alias("token"))
    tokens = tokens.groupBy("artist_id", "token").agg(F.sum("rows").alias("times"))
    tokens = tokens.groupBy("artist_id").agg(F.array_sort(F.collect_list(F.struct("token", "times"))).alias("tokens"))
    return artists.join(tokens, "artist_id", "left").select(
        "artist_id",
        "genres",
        F.transform(F.coalesce("tokens", F.array().cast("array<struct<token:string,times:bigint>>")), lambda t: F.struct(t["token"].alias("token"), (t["times"] / F.col("rows")).alias("mean"))).alias("tokens"),
        F.transform("sums", lambda total: total / F.col("rows")).alias("sound"),
    )


def tile_neighbours(k: int):
    """Scores the artists of one side of a tile against the other's; (artist_id, similar_artist_id, score) of the k best."""

    def vectors(table: pa.Table, places: dict[str, int]) -> np.ndarray:
        sound = np.array(table["sound"].to_pylist(), float).reshape(table.num_rows, -1)
        tokens = np.zeros((table.num_rows, len(places)))
        for row, pairs in enumerate(table["tokens"].to_pylist()):
            for pair in pairs:
                tokens[row, places[pair["token"]]] = pair["mean"]
        return np.concatenate([tokens, sound], axis=1)

    def score(asking: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("artist_id")
        names = {pair["token"] for table in (asking, others) for pairs in table["tokens"].to_pylist() for pair in pairs}
        places = {name: place for place, name in enumerate(sorted(names))}
        own, known = asking["artist_id"].to_pylist(), others["artist_id"].to_pylist()
        found = []
        if own and known:
            left, right = vectors(asking, places), vectors(others, places)
            lengths = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)
            scores = np.divide(left @ right.T, lengths, out=np.zeros_like(lengths), where=lengths > 0)
            scores = np.floor(scores * 1e6 + 0.5)
            position = {name: place for place, name in enumerate(known)}
            for name, row in zip(own, scores, strict=True):
                if name in position:
                    row[position[name]] = -1
                best = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
                best = best[np.argsort(-row[best], kind="stable")][:k]
                found += [(name, known[place], row[place] / 1e6) for place in best if row[place] >= 0]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], ["artist_id", "similar_artist_id", "score"])

    return score


def similar_artists(model_input: DataFrame, k: int = 10, tile: int = 1024) -> DataFrame:
    """(artist_id, rank, similar_artist_id, score): the k most similar artists among those sharing a genre."""
    artists = artist_vectors(model_input).checkpoint(eager=True)
    members = artists.select("*", F.explode("genres").alias("genre"))
    sizes = members.groupBy("genre").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    members = members.join(sizes, "genre")
    part = F.pmod(F.xxhash64("artist_id"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["genre", "artist_id", "tokens", "sound"]
    asking = members.select(*columns, part.alias("own"), every.alias("other"))
    others = members.select(*[F.col(c).alias(c) for c in columns], every.alias("own"), part.alias("other"))
    key = ["genre", "own", "other"]
    found = asking.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(tile_neighbours(k), "artist_id string, similar_artist_id string, score double")
    # A pair that shares several genres has the same score in each.
    order = Window.partitionBy("artist_id").orderBy(F.desc("score"), "similar_artist_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("artist_id", "rank", "similar_artist_id", "score")

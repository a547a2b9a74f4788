"""Artists ranked by their weight in the network of shared track credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chance of following a shared credit rather than starting anew.
FOLLOW = 0.85
#: Names of one track that a task pairs with the others at a time.
NAMES = 200


def credits(tracks: DataFrame) -> DataFrame:
    """(track_id, names, part) per different credit list of two or more names; long lists come in several parts."""
    pieces = F.transform(F.split("artists", ", "), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    names = F.array_sort(F.array_distinct(F.filter(pieces, lambda name: name != "")))
    lists = tracks.where("track_id IS NOT NULL").select("track_id", names.alias("names")).where(F.size("names") > 1)
    # The part is in the key, so the shuffle that drops repeats also spreads a long list over tasks.
    part = F.explode(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / NAMES).cast("int")))
    return lists.select("track_id", "names", part.alias("part")).distinct()


def links(credited: DataFrame) -> DataFrame:
    """(a, b, weight) with a < b: the number of tracks with a row that credits both."""
    own = F.slice("names", F.col("part") * NAMES + 1, F.lit(NAMES))
    firsts = credited.select("track_id", "names", F.posexplode(own).alias("place", "a"), "part")
    others = F.slice("names", F.col("part") * NAMES + F.col("place") + 2, F.size("names"))
    pairs = firsts.select("track_id", "a", F.explode(others).alias("b")).distinct()
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def page_rank(edges: DataFrame, tolerance: float = 5e-4, most: int = 200) -> DataFrame:
    """(id, score) of every node of edges (source, target, weight), which hold each link in both directions.

    Each step keeps the two latest rounds and leaps ahead by the rate at which
    such a network settles (Chebyshev's scheme), which takes a third of the plain
    rounds. It ends when every score is surely within `tolerance` of the
    solution: with links weighted alike in both directions, no error is larger
    than the last round's largest difference over 1 - FOLLOW, both measured as
    shares of a node's link weight.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edges = edges.join(totals, "source").select("source", "target", (FOLLOW * F.col("weight") / F.col("total")).alias("share"))
    edges = edges.repartition("source").persist()
    nodes = totals.agg(F.count(F.lit(1)).alias("nodes"), F.sum("total").alias("weight")).first()
    if not nodes["nodes"]:
        return totals.select(F.col("source").alias("id"), F.lit(0.0).alias("score"))
    start = (1 - FOLLOW) / nodes["nodes"]
    scores = totals.select(F.col("source").alias("id"), (F.col("total") / nodes["weight"]).alias("size"))
    scores = scores.withColumns({"score": F.col("size"), "before": F.col("size")}).checkpoint(eager=True)
    leap = 1.0
    for number in range(most):
        reached = edges.join(scores.select(F.col("id").alias("source"), "score"), "source").groupBy("target").agg(F.sum(F.col("score") * F.col("share")).alias("gained"))
        step = scores.join(reached, scores["id"] == reached["target"]).select("id", "size", "score", "before", (F.col("gained") + start).alias("next"))
        ahead = leap * (F.col("next") - F.col("before")) + F.col("before")
        step = step.select("id", "size", ahead.alias("score"), F.col("score").alias("before"), F.abs(F.col("next") - F.col("score")).alias("off")).checkpoint(eager=True)
        worst = step.agg(F.max(F.col("off") / F.col("size")).alias("off"), F.max(F.col("size") / F.col("before")).alias("size")).first()
        scores = step.drop("off")
        if worst["off"] / (1 - FOLLOW) * worst["size"] <= tolerance:
            break
        leap = 2 / (2 - FOLLOW**2) if number == 0 else 1 / (1 - leap * FOLLOW**2 / 4)
    edges.unpersist()
    whole = scores.agg(F.sum("before")).first()[0]
    return scores.select("id", (F.col("before") / whole).alias("score"))


def collaboration_rank(tracks: DataFrame) -> DataFrame:
    """(artist, collaborators, shared_tracks, score) of every name credited together with another."""
    credited = credits(tracks).checkpoint(eager=True)
    shared = credited.where("part = 0").select("track_id", F.explode("names").alias("artist")).distinct()
    artists = shared.groupBy("artist").agg(F.count(F.lit(1)).alias("shared_tracks"))
    # Numbers instead of names keep the repeated rounds small.
    artists = artists.withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    number = lambda name, role: artists.select(F.col("artist").alias(name), F.col("id").alias(role))
    pairs = links(credited).join(number("a", "source"), "a").join(number("b", "target"), "b").select("source", "target", "weight")
    edges = pairs.union(pairs.select("target", "source", "weight")).checkpoint(eager=True)
    known = edges.groupBy("source").agg(F.count(F.lit(1)).alias("collaborators"))
    return (
        artists.join(known, artists["id"] == known["source"]).join(page_rank(edges), "id")
        .select("artist", "collaborators", "shared_tracks", "score")
    )

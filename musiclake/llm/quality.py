"""Document quality from the text and from the site it comes from.

A logistic model judges how a text is written: shares of kinds of characters,
word lengths and repetition. Sites and their sections gather this evidence over
all their documents. A site's mean is drawn towards the mean of the corpus, and
a section's towards its site's, the more the fewer documents it has; how
strongly follows from how much sites differ. A document's odds combine its own
evidence with those of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import keyed, read_table, saved, sized, without
from musiclake.llm.text import WHITE_SPACE, flat, hash_words, mix, slices, word_bounds

#: Labelled documents that the text model is fitted on, at most.
FIT_ROWS = 20_000

#: Kinds of bytes whose shares describe a text.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\t\r", b".,;:?'\"()-", b"!", b"|", b"*#$%&@^~_=+<>/\\[]{}`"]
_KIND = np.full(256, len(_KINDS))
for _number, _kind in enumerate(_KINDS):
    _KIND[np.frombuffer(_kind, np.uint8)] = _number


def traits(texts: pa.Array) -> np.ndarray:
    """One row of numbers between about 0 and 1 for each text."""
    offsets, data = flat(texts)
    rows = len(offsets) - 1
    sizes = np.maximum(1, np.diff(offsets))
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[data], minlength=rows * (len(_KINDS) + 1)).reshape(rows, -1) / sizes[:, None]
    first, words = hash_words(texts)
    _, starts, ends = word_bounds(offsets, data, WHITE_SPACE)
    counts = np.diff(first)
    holder = np.repeat(np.arange(rows), counts)
    most = np.maximum(1, counts)
    length = np.bincount(holder, ends - starts, minlength=rows) / most
    pairs = np.unique(np.stack([holder[:-1], mix(words[:-1] * np.uint64(3) + words[1:]).view(np.int64)]), axis=1)[0] if len(words) > 1 else holder[:0]
    fresh = np.minimum(1, np.bincount(pairs, minlength=rows) / most)
    return np.column_stack([np.sqrt(kinds), np.log1p(length) / 4, np.log1p(counts) / 12, 1 / (1 + counts), fresh, fresh**2])


def fit_logistic(rows: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-5) -> np.ndarray:
    """Weights, the constant last, by Newton steps; without both labels only the constant is fitted."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(rows.shape[1])
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - labels) / len(rows) + ridge * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows / len(rows) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, evidence, site_quality, section_quality, score) per row of docs (id, text, site, section).

    labels has (id, quality 0 or 1); rows with a null are left out. evidence is
    the text's own probability of quality, score the one after weighing in its
    site and section. Null and empty texts are judged as empty ones; null sites
    and sections form groups of their own. Without labels every text scores 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = traits(batch.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("id"), batch.column("site"), batch.column("section"), rows], ["id", "site", "section", "traits"])

    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    docs = docs.select(F.col("id").cast("long").alias("id"), "text", name("site"), name("section"))
    described = saved(docs.mapInArrow(describe, "id long, site string, section string, traits array<double>"))
    known = labels.select(F.col("id").cast("long").alias("id"), F.col("quality").cast("int").alias("quality")).dropna()
    sample = described.join(known, "id").orderBy(F.xxhash64("id"), "quality").limit(FIT_ROWS).select("traits", "quality").toPandas()
    weights = [0.0]
    if len(sample):
        weights = fit_logistic(np.stack(sample["traits"]), sample["quality"].to_numpy()).tolist()

    products = F.zip_with("traits", F.array(*map(F.lit, weights[:-1])).cast("array<double>"), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    logit = F.aggregate(products, F.lit(weights[-1]), lambda total, part: total + part)
    judged = described.select("id", "site", "section", (1 / (1 + F.exp(-F.least(F.greatest(logit, F.lit(-12.0)), F.lit(12.0))))).alias("evidence"))

    sections = saved(judged.groupBy("site", "section").agg(F.sum("evidence").alias("good"), F.count("*").alias("texts")))
    sites = saved(sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("texts").alias("site_texts")))
    good, texts = sites.agg(F.sum("site_good"), F.sum("site_texts")).first()
    mean = ((good or 0) + 0.5) / ((texts or 0) + 1)
    # Spread of sites around the mean, beyond what a few documents would show by chance, sets the prior's weight.
    spread = sites.agg(F.avg((F.col("site_good") / F.col("site_texts") - mean) ** 2 - mean * (1 - mean) / F.col("site_texts"))).first()[0]
    prior = min(1000.0, max(1.0, mean * (1 - mean) / max(spread or 0.0, 1e-9) - 1))
    site = (F.col("site_good") + prior * mean) / (F.col("site_texts") + prior)
    section = (F.col("good") + prior * F.col("site_quality")) / (F.col("texts") + prior)
    groups = sections.join(sites.select("site", site.alias("site_quality")), "site").select("site", "section", "site_quality", section.alias("section_quality"))
    odds = _odds(F.col("evidence")) + _odds(F.col("section_quality")) - float(np.log(mean / (1 - mean)))
    return judged.join(sized(saved(groups)), ["site", "section"]).select("id", "evidence", "site_quality", "section_quality", (1 / (1 + F.exp(-odds))).alias("score"))


def _judged(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Scores of documents, whose source stands for the site and language for its section."""
    docs = docs.select(F.col("doc_id").alias("id"), "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return quality_scores(docs, read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    found = _judged(spark, read_table(spark, folder, "documents"), folder)
    return found.withColumnRenamed("id", "doc_id").withColumn("keep", F.col("score") >= 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than poor.

    Rows without a doc_id of their own are judged by text and site like all
    others; labels are not taken for them.
    """
    rows, key = keyed(docs)
    poor = _judged(spark, rows.withColumn("doc_id", F.col(key)), folder).filter("score < 0.5")
    return without(rows, poor, key)

"""Log-bilinear language model: how likely a text is, word by word.

The words before a word are vectors; weighted and summed they predict the
vector of what comes next. Predictions are first over UNITS outputs: the most
frequent words have one each, all others share one with words of like endings.
These outputs are trained by telling real words from noise, which needs no
normalisation; scoring does normalise, with one matrix product for each block of
words. Below a shared output stands a tree of words, and the context decides at
each fork which way to go, so a prediction takes a few steps however many words
there are. The number of words with a vector and a leaf of their own grows with
the vocabulary; the rarest of each ending share a leaf by their counts.

Counts cover all training texts. Each task trains on its part of them from the
same start, and the results are averaged by the number of words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import read_table, saved
from musiclake.llm.text import WHITE_SPACE, flat, hash_endings, hash_spans, slices, word_bounds

#: Outputs of the model, and how many of them are single words.
UNITS, SINGLE_WORDS = 256, 192
DIMENSIONS = 16
#: Words before a word that its context averages.
REACH = 16
#: Words with a vector and a leaf of their own, for each square root of the number of different words.
#: Every task holds them all, so they grow more slowly than the vocabulary.
WORDS_A_ROOT = 64
#: Words whose counts every task holds; the others' are joined.
TABLE_WORDS = 1 << 18

#: Hash that stands for the end of a text.
END = np.uint64(0x0E2D)

_NOISE = 32
#: Step and first squared slope of the rows of single words and forks, which few texts move.
_ROW_RATE, _FIRST_SLOPE = 0.2, 0.1
_STEP_WORDS = 2048
#: Bytes of text at a time: what is made of them should fit in the processor's cache.
_SLICE = 1 << 19
_FLUSH_WORDS = 8_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, words, endings): text i has END, its words and END again from begin[i] on."""
    offsets, data = flat(texts)
    first, *bounds = word_bounds(offsets, data, WHITE_SPACE)
    counts = np.diff(first)
    begin = np.concatenate([[0], np.cumsum(counts + 2)])
    place = np.arange(first[-1]) + 1 + 2 * np.repeat(np.arange(len(counts)), counts)
    spread, endings = np.full(begin[-1], END), np.zeros(begin[-1], np.int64)
    spread[place] = hash_spans(data, *bounds)
    endings[place] = (hash_endings(data, *bounds) % np.uint64(UNITS - SINGLE_WORDS)).astype(np.int64)
    return begin, spread, endings


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, times) over all texts of docs (text), each text's end counted as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def totals() -> pa.RecordBatch:
            words, place, times = np.unique(np.concatenate([x for x, _ in held]), return_index=True, return_counts=True)
            return pa.record_batch({"word": words.view(np.int64), "ending": np.concatenate([x for _, x in held])[place], "times": times})

        for batch in slices(batches, limit=_SLICE):
            begin, words, endings = tokens(batch.column("text"))
            real = np.ones(len(words), bool)
            real[begin[:-1]] = False
            held.append((words[real], endings[real]))
            if sum(len(x) for x, _ in held) > _FLUSH_WORDS:
                yield totals()
                held.clear()
        if held:
            yield totals()

    found = docs.select("text").mapInArrow(count, "word long, ending long, times long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))


class Forest:
    """A Huffman tree for each ending: its frequent words, and one leaf for all others.

    Leaves are numbered as the words are, then by ending; the last number is for
    words that need no tree. `odds` are the log odds of each fork by counts; the
    forks of an ending have the numbers trees[ending] to trees[ending + 1].
    """

    def __init__(self, endings: np.ndarray, times: np.ndarray, others: np.ndarray) -> None:
        self.words, self.leaves = len(endings), len(endings) + len(others)
        weight = np.concatenate([times, others]).tolist()
        parent, side, odds, trees = [-1] * self.leaves, [0] * self.leaves, [], [0]
        by_ending = np.argsort(endings, kind="stable")
        for ending, members in enumerate(np.split(by_ending, np.searchsorted(endings[by_ending], np.arange(1, len(others))))):
            heap = [(weight[leaf], leaf) for leaf in [*members.tolist(), self.words + ending]]
            heapq.heapify(heap)
            while len(heap) > 1:
                (low, left), (high, right) = heapq.heappop(heap), heapq.heappop(heap)
                parent[left] = parent[right] = len(parent)
                side[right] = 1
                heapq.heappush(heap, (low + high, len(parent)))
                parent.append(-1)
                side.append(0)
                odds.append(np.log(high / low))
            trees.append(len(odds))
        self.odds, self.trees = np.array(odds, np.float32), np.array(trees)
        parent, side = np.array(parent), np.array(side, np.float32)
        at, leaf, steps = np.arange(self.leaves), np.arange(self.leaves), []
        while len(at := at[more := parent[at] >= 0]):
            leaf = leaf[more]
            steps.append((leaf, parent[at] - self.leaves, side[at]))
            at = parent[at]
        owner, fork, way = (np.concatenate(x) for x in zip(*steps, strict=True)) if steps else (np.zeros(0, np.int64),) * 3
        order = np.argsort(owner, kind="stable")
        self.forks, self.ways = fork[order], way[order].astype(np.float32)
        self.first = np.searchsorted(owner[order], np.arange(self.leaves + 2))

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in leaves, fork, way taken) for each fork above each of the leaves."""
        low, count = self.first[leaves], self.first[leaves + 1] - self.first[leaves]
        owner = np.repeat(np.arange(len(leaves)), count)
        step = np.arange(len(owner)) + np.repeat(low - np.cumsum(count) + count, count)
        return owner, self.forks.take(step), self.ways.take(step)


def sums_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of values that have each key below size, which is at most 65,536; running sums are faster here than reduceat."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    sums = np.zeros((len(values) + 1, values.shape[1]), np.float32)
    np.cumsum(values.take(order, axis=0), axis=0, out=sums[1:])
    return np.diff(sums.take(np.searchsorted(keys.take(order), np.arange(size + 1)), axis=0), axis=0)


def with_one(rows: np.ndarray) -> np.ndarray:
    """Rows with a last column of ones, which a bias is multiplied by."""
    wider = np.ones((len(rows), rows.shape[1] + 1), np.float32)
    wider[:, :-1] = rows
    return wider


def sure(logits: np.ndarray) -> np.ndarray:
    """Probabilities of logits, which they replace."""
    np.minimum(np.negative(logits, out=logits), 80, out=logits)
    np.exp(logits, out=logits)
    logits += 1
    return np.reciprocal(logits, out=logits)


class Network:
    """The model's weights, all of one shape with DIMENSIONS columns but the biases.

    `words` and `forks` have a row for each leaf and fork of the forest, the
    forks' biases in a last column. A word's vector is its output's and its own.
    """

    def __init__(self, shares: np.ndarray, forest: Forest) -> None:
        chance = np.random.default_rng(3)
        self.shares, self.forest = shares, forest
        self.words = np.zeros((forest.leaves + 1, DIMENSIONS), np.float32)
        self.forks = np.zeros((len(forest.odds), DIMENSIONS + 1), np.float32)
        self.forks[:, -1] = forest.odds
        # For each row the squared slopes so far, and how often it was moved.
        self.moved = {name: (np.full(len(rows), _FIRST_SLOPE, np.float32), np.zeros(len(rows), np.float32)) for name, rows in (("words", self.words), ("forks", self.forks))}
        weights = {
            "before": chance.normal(0, 0.3, (UNITS, DIMENSIONS)),
            "after": chance.normal(0, 0.3, (UNITS, DIMENSIONS)),
            "bias": np.log(shares),
            "places": np.ones((3, DIMENSIONS)) / 3,
        }
        self.weights = {name: value.astype(np.float32) for name, value in weights.items()}
        self.seen = {name: np.full(value.shape, 1e-3, np.float32) for name, value in weights.items()}

    def contexts(self, units: np.ndarray, leaves: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
        """For each word how many before it count, the vectors that its prediction starts from, and their weighted sum.

        The first word of a text has nothing before it; its vectors mean nothing.
        """
        start, place = np.repeat(begin[:-1], np.diff(begin)), np.arange(len(units))
        low = np.maximum(place - REACH, start)
        reach = np.maximum(place - low, 1).astype(np.float32)[:, None]
        rows = self.weights["before"].take(units, axis=0)
        rows += self.words.take(leaves, axis=0)
        sums = np.zeros((len(rows) + 1, DIMENSIONS), np.float32)
        np.cumsum(rows, axis=0, out=sums[1:])
        mean = sums[:-1] - sums.take(low, axis=0)
        mean /= reach
        parts = rows.take(np.maximum(place - 1, start), axis=0), rows.take(np.maximum(place - 2, start), axis=0), mean
        return reach, parts, sum(part * weight for part, weight in zip(parts, self.weights["places"], strict=True))

    def tables(self) -> dict[str, np.ndarray]:
        """All weights as views with one row for each output, place, leaf or fork."""
        return {name: value.reshape(len(value), -1) for name, value in self.weights.items()} | {"words": self.words, "forks": self.forks}

    def move(self, name: str, keys: np.ndarray, slopes: np.ndarray, times: np.ndarray) -> None:
        """Move the rows of words or forks with the given keys, which differ, by slopes summed over `times` uses."""
        rows, (squares, uses) = getattr(self, name), self.moved[name]
        square = squares.take(keys) + np.einsum("ij,ij->i", slopes, slopes) / (DIMENSIONS + 1)
        squares[keys] = square
        uses[keys] += times
        slopes *= (_ROW_RATE / np.sqrt(square))[:, None]
        whole = np.dtype((np.void, rows.itemsize * rows.shape[1]))
        # A row written as one value takes half the time of its columns.
        rows.view(whole)[keys, 0] = (rows.take(keys, axis=0) - slopes).view(whole)[:, 0]

    def climb(self, given: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(place in leaves, fork, way taken, logit) for each fork above each of the leaves; given are contexts and a one."""
        owner, fork, way = self.forest.paths(leaves)
        return owner, fork, way, np.einsum("ij,ij->i", self.forks.take(fork, axis=0), given.take(owner, axis=0))

    def learn_ways(self, given: np.ndarray, endings: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Move the forks above the leaves, which are in order of their endings, and return the slopes of what was given.

        Words of one ending meet only that ending's forks, so two small matrix
        products for each ending, of forks by words, add up all slopes.
        """
        owner, fork, way, logits = self.climb(given, leaves)
        met, place = np.zeros(len(self.forks), bool), np.empty(len(self.forks), np.int64)
        met[fork] = True
        met = np.flatnonzero(met)
        place[met] = np.arange(len(met))
        place = place.take(fork)
        rows, back = self.forks.take(met, axis=0), np.zeros_like(given)
        slopes = np.empty_like(rows)
        low, top = np.searchsorted(endings, np.arange(UNITS - SINGLE_WORDS + 1)), np.searchsorted(met, self.forest.trees)
        wide, high = np.diff(low), np.diff(top)
        begin = np.concatenate([[0], np.cumsum(wide * high)])
        column = np.arange(len(leaves)) + (begin[:-1] - top[:-1] * wide - low[:-1]).take(endings)
        wrong = np.zeros(begin[-1], np.float32)
        wrong[place * wide.take(endings).take(owner) + column.take(owner)] = sure(logits) - way
        begin, low, top = begin.tolist(), low.tolist(), top.tolist()
        for ending in np.flatnonzero(wide * high).tolist():
            forks, words = slice(top[ending], top[ending + 1]), slice(low[ending], low[ending + 1])
            block = wrong[begin[ending] : begin[ending + 1]].reshape(forks.stop - forks.start, -1)
            np.matmul(block, given[words], out=slopes[forks])
            np.matmul(block.T, rows[forks], out=back[words])
        self.move("forks", met, slopes, np.bincount(place, minlength=len(met)))
        return back

    def step(self, units: np.ndarray, leaves: np.ndarray, begin: np.ndarray, chance: np.random.Generator, rate: float = 0.1) -> None:
        """Move the weights so that real words are told from noise drawn by their shares."""
        _, after, bias, places = self.weights.values()
        reach, parts, hidden = self.contexts(units, leaves, begin)
        noise, first = chance.choice(UNITS, _NOISE, p=self.shares), begin[:-1]
        lift = bias - np.log(_NOISE * self.shares).astype(np.float32)
        wanted, drawn = after.take(units, axis=0), after.take(noise, axis=0)
        real = sure(np.einsum("ij,ij->i", hidden, wanted) + lift.take(units)) - 1
        fake = hidden @ drawn.T
        fake += lift[noise]
        fake = sure(fake)
        real[first], fake[first] = 0, 0
        pull = fake @ drawn
        wanted *= real[:, None]
        pull += wanted
        # The first word of a text is given, not predicted, so its leaf is not learned.
        ahead = leaves.copy()
        ahead[first] = self.forest.leaves
        order = np.argsort(units.astype(np.uint16), kind="stable")
        order = order[ahead.take(order) < self.forest.leaves]
        if len(order) and len(self.forks):
            pull[order] += self.learn_ways(with_one(hidden.take(order, axis=0)), units.take(order) - SINGLE_WORDS, ahead.take(order))[:, :-1]

        # What each word's vector did for the words up to REACH after it, the next one and the one after that.
        sums = np.zeros((len(units) + 1, DIMENSIONS), np.float32)
        np.cumsum(pull * places[2] / reach, axis=0, out=sums[1:])
        end = np.minimum(np.arange(1, len(units) + 1) + REACH, np.repeat(begin[1:], np.diff(begin)))
        spread = sums.take(end, axis=0) - sums[1:]
        spread[:-1] += pull[1:] * places[0]
        far, second = pull * places[1], first[np.diff(begin) > 1] + 1
        spread[second - 1] += far[second]
        far[second] = 0
        spread[:-2] += far[2:]
        shared = np.flatnonzero(leaves < self.forest.leaves)
        keys, place, times = np.unique(leaves[shared], return_inverse=True, return_counts=True)
        self.move("words", keys, sums_by(place, spread.take(shared, axis=0), len(keys)), times)
        both = sums_by(units, np.hstack([spread, real[:, None] * hidden]), UNITS)
        slopes = {
            "before": both[:, :DIMENSIONS],
            "after": both[:, DIMENSIONS:] + sums_by(noise, fake.T @ hidden, UNITS),
            "bias": np.bincount(units, real, minlength=UNITS) + np.bincount(noise, np.ones(len(fake), np.float32) @ fake, minlength=UNITS),
            "places": np.stack([np.einsum("ij,ij->j", pull, part) for part in parts]),
        }
        for name, slope in slopes.items():
            slope = slope / (len(units) - len(first))
            self.seen[name] += slope**2
            self.weights[name] -= (rate * slope / np.sqrt(self.seen[name])).astype(np.float32)

    def log_shares(self, units: np.ndarray, leaves: np.ndarray, begin: np.ndarray, block: int = 256) -> np.ndarray:
        """Normalised log10 probability of every unit and its leaf but the first of each text."""
        given = with_one(self.contexts(units, leaves, begin)[2])
        after, ones = np.hstack([self.weights["after"], self.weights["bias"][:, None]]), np.ones(UNITS, np.float32)
        found = np.einsum("ij,ij->i", given, after.take(units, axis=0)).astype(np.float64)
        logits, whole = np.empty((block, UNITS), np.float32), np.empty(len(units), np.float32)
        for start in range(0, len(units), block):
            part = given[start : start + block]
            rows = np.matmul(part, after.T, out=logits[: len(part)])
            np.matmul(np.exp(rows, out=rows), ones, out=whole[start : start + block])
        found -= np.log(whole)
        for start in range(0, len(units), _STEP_WORDS):
            part = slice(start, start + _STEP_WORDS)
            owner, _, way, logits = self.climb(given[part], leaves[part])
            against = np.where(way > 0, -logits, logits)
            lost = np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
            found[part] -= np.bincount(owner, lost, minlength=len(found[part]))
        return np.delete(found, begin[:-1]) / np.log(10)


class Vocabulary:
    """Ranks, outputs and leaves of words, which are given by falling frequency.

    The first SINGLE_WORDS need no tree, those up to `listed` have a leaf of
    their own. Hashes are spread evenly, so a word is sought from the place where
    the hashes with its first bits begin in the sorted ones.
    """

    def __init__(self, words: np.ndarray, endings: np.ndarray, times: np.ndarray, others: np.ndarray, listed: int) -> None:
        self.ranks, self.listed = np.append(np.argsort(words), -1), listed
        self.words = np.append(words[self.ranks[:-1]], ~np.uint64(0))
        bits = max(1, len(words).bit_length() - 1)
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.forest = Forest(endings[SINGLE_WORDS:listed], times[SINGLE_WORDS:listed] + 0.5, others)

    def places(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Output, leaf and rank of each word; the rank is -1 for words that were not given."""
        place = self.begin.take((words >> self.shift).astype(np.int64))
        left = np.flatnonzero(self.words.take(place) < words)
        while len(left):
            place[left] += 1
            left = left[self.words.take(place[left]) < words[left]]
        ranks = np.where(self.words.take(place) == words, self.ranks.take(place), -1)
        listed = (ranks >= 0) & (ranks < self.listed)
        single = listed & (ranks < SINGLE_WORDS)
        leaves = np.where(listed, ranks - SINGLE_WORDS, self.forest.words + endings)
        return np.where(single, ranks, SINGLE_WORDS + endings), np.where(single, self.forest.leaves, leaves), ranks


def train(docs: DataFrame, vocabulary: Vocabulary, shares: np.ndarray) -> Network:
    """Network trained on all texts of docs (text)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [f"v{number}" for number in range(DIMENSIONS + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        network, chance, seen = Network(shares, vocabulary.forest), np.random.default_rng(5), 0
        for batch in slices(batches, limit=_SLICE):
            begin, words, endings = tokens(batch.column("text"))
            units, leaves, _ = vocabulary.places(words, endings)
            for start in range(0, len(units), _STEP_WORDS):
                # A text that is cut begins anew, as if it ended there.
                part = units[start : start + _STEP_WORDS]
                inner = begin[(begin > start) & (begin < start + len(part))] - start
                if len(part) > len(inner) + 1:
                    network.step(part, leaves[start : start + _STEP_WORDS], np.concatenate([[0], inner, [len(part)]]), chance)
            seen += len(units)
        for number, (name, rows) in enumerate(network.tables().items() if seen else ()):
            times = network.moved[name][1] if name in network.moved else np.full(len(rows), seen)
            place = np.flatnonzero(times)
            values = [pa.array(column) for column in rows[place].T.astype(np.float32)]
            values += [pa.array(np.zeros(len(place), np.float32))] * (len(columns) - len(values))
            yield pa.record_batch([pa.array(np.full(len(place), number)), pa.array(place), pa.array(times[place].astype(np.float64)), *values], ["kind", "place", "times", *columns])

    schema = "kind long, place long, times double, " + ", ".join(f"{column} float" for column in columns)
    means = [(F.sum(F.col(column) * F.col("times")) / F.sum("times")).cast("float").alias(column) for column in columns]
    found = docs.select("text").mapInArrow(learn, schema).groupBy("kind", "place").agg(*means).toArrow()
    network = Network(shares, vocabulary.forest)
    kinds, places = found["kind"].to_numpy(), found["place"].to_numpy()
    for number, rows in enumerate(network.tables().values()):
        own = kinds == number
        for column in range(rows.shape[1]):
            rows[places[own], column] = found[columns[column]].to_numpy()[own]
    return network


def likelihoods(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per row of docs (id, text), after known (text).

    score is the log10 probability of the text and its end by the model,
    base_score the one by word counts alone (half a count added to each, and one
    unseen word). Null and empty texts consist of their end. Repeated and null
    ids do no harm.
    """
    counts = saved(count_words(known))
    trained, kinds = counts.agg(F.sum("times"), F.count("*")).first()
    trained = trained or 0
    listed = SINGLE_WORDS + int(WORDS_A_ROOT * kinds**0.5)
    head = counts.orderBy(F.desc("times"), "word").limit(max(TABLE_WORDS, listed)).toArrow()
    words, endings, times = head["word"].to_numpy().view(np.uint64), head["ending"].to_numpy(), head["times"].to_numpy()
    mass, others = np.zeros(UNITS - SINGLE_WORDS), np.full(UNITS - SINGLE_WORDS, 0.5)
    for ending, total, different in counts.groupBy("ending").agg(F.sum("times"), F.count("*")).collect():
        mass[ending] = total - times[:SINGLE_WORDS][endings[:SINGLE_WORDS] == ending].sum()
        own = times[:listed][endings[:listed] == ending]
        others[ending] += total - own.sum() + 0.5 * (different - len(own))
    shares = np.concatenate([np.pad(times[:SINGLE_WORDS].astype(np.float64), (0, max(0, SINGLE_WORDS - len(times)))), mass]) + 0.5
    vocabulary = Vocabulary(words, endings, times, others, listed)
    network = train(known, vocabulary, shares / shares.sum())

    # Ranks of words without a count of their own here are -1, the last place.
    terms = np.append(np.log10(times + 0.5), 0.0)
    table = docs.sparkSession.sparkContext.broadcast((terms, vocabulary, network))
    whole = float(np.log10(trained + 0.5 * (kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, vocabulary, network = table.value
        for batch in slices(batches, limit=_SLICE):
            begin, words, endings = tokens(batch.column("text"))
            units, leaves, ranks = vocabulary.places(words, endings)
            real = np.ones(len(words), bool)
            real[begin[:-1]] = False
            owner = np.repeat(np.arange(batch.num_rows), np.diff(begin) - 1)
            held, own = ranks[real] >= 0, terms[ranks[real]]
            # Words that share a leaf take their part of its probability by their counts.
            shared = (leaves[real] >= vocabulary.forest.words) & (leaves[real] < vocabulary.forest.leaves)
            within = np.where(shared, own - np.log10(others)[endings[real]], 0.0)
            add = lambda values: np.bincount(owner, values, minlength=batch.num_rows)
            rare = np.concatenate([[0], np.cumsum(add(~held))]).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column("id"), "n_tokens": np.diff(begin) - 1, "held": add(held).astype(np.int64),
                "base": add(own - whole), "score": add(network.log_shares(units, leaves, begin) + within),
                "rare": pa.ListArray.from_arrays(rare, words[real][~held].view(np.int64)),
            })

    schema = "id long, n_tokens long, held long, base double, score double, rare array<long>"
    scored = docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(score, schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    # Words beyond the table add the same term to both scores: the part that their own count decides.
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    rare = rare.join(counts.select("word", "times"), "word", "left")
    terms = rare.groupBy("row").agg(
        F.sum(F.col("count") * F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("term"), F.sum(F.when(F.col("times").isNotNull(), F.col("count"))).alias("found")
    )
    term = F.coalesce("term", F.lit(0.0))
    return scored.join(terms, "row", "left").select(
        "id", "n_tokens", (F.col("held") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("base") + term).alias("base_score"), (F.col("score") + term).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 1
    found = likelihoods(docs, docs.filter(~held_out).select("text"))
    return found.withColumn("held_out", held_out).withColumnRenamed("id", "doc_id").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Document operators on small rows made for these tests, against plain Python or exact round trips."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musiclake.llm import decontamination, fingerprints, jaccard, language_id, language_model, pieces, quality, secret_scan, token_files, toxicity
from musiclake.llm.text import PUNCTUATION, hash_words

SCHEMA = "id long, text string, extra string"
ODD = [(None, "one two three four five six", "x"), (1, None, None), (2, "", "x"), (3, " \n\t ", "x"), (3, " \n\t ", "x"), (4, "a", None), (5, "Ünïcode  wörds\nhere 🙂 " * 3, "x")]


def words(count: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + length]) for i in range(len(found) - length + 1)} or ({tuple(found)} if found else set())


def test_similar_groups_match_brute_force(spark, odd_docs, no_docs):
    rows = []
    for family in range(6):
        base = words(60, family)
        for copy in range(7):
            text = list(base)
            for place in random.Random(family * 10 + copy).sample(range(60), copy // 2):
                text[place] = "edited"
            rows.append((100 + len(rows), " ".join(text[: 60 - copy])))
    found = {row.id: row for row in jaccard.similar_groups(spark.createDataFrame(rows, "id long, text string"), 4, 85).collect()}
    sets = {key: shingles(text, 4) for key, text in rows}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and 100 * shared >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {key: new if value == old else value for key, value in group.items()}
    assert {key: row.component for key, row in found.items()} == group
    assert all(row.n == len(sets[key]) for key, row in found.items())
    odd = jaccard.similar_groups(odd_docs).collect()
    assert len(odd) == len(ODD) and all(row.component == row.id for row in odd)
    assert jaccard.similar_groups(no_docs).count() == 0


def test_large_tiles_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 5)
    base = words(80, 1)
    rows = [(number, " ".join([*base, f"tail{number}"])) for number in range(30)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {row.component for row in found} == {0}


def test_benchmark_items_are_found_whole_or_edited_at_the_edge(spark, odd_docs, no_docs):
    items = [(number, " ".join(words(length, 50 + number))) for number, length in enumerate((6, 15, 31, 60, 90))]
    docs = [(number, " ".join([*words(37 + number, 70 + number), text.upper().replace(" ", ", "), *words(20, 90)])) for number, text in items]
    edited = items[4][1].split()
    docs += [(10, " ".join(["changed", *edited[1:]])), (11, " ".join(words(300, 99)))]
    listed = spark.createDataFrame([*items, (7, None), (8, "")], "item long, text string")
    found = {(row.id, row.item) for row in decontamination.benchmark_matches(spark.createDataFrame(docs, "id long, text string"), listed).collect()}
    assert found == {(number, number) for number in range(5)} | {(10, 4)}
    assert decontamination.benchmark_matches(odd_docs, listed).count() == 0
    assert decontamination.benchmark_matches(no_docs, listed).count() == 0


@pytest.mark.parametrize("length", (49, 52, 59, 70, 90))
def test_benchmark_items_are_found_with_an_edit_at_any_place(length):
    item = words(length, length, "abcdefghijklmnopqrstuvwxyz")
    index = decontamination.ItemIndex([1], [" ".join(item)], 5, 0.8)
    before, after = words(41, 1), words(41, 2)
    copies = [[*before[place % 9 :], *item[:place], *new, *item[place + gone :], *after] for place in range(length) for new, gone in ((["changed"], 1), (["added"], 0), ([], 1))]
    copies += [item[cut:] + after for cut in range(length // 7)] + [before + item[: length - cut] for cut in range(length // 7)]
    found = index.matches(*hash_words(pa.array([" ".join(copy) for copy in copies]), PUNCTUATION), 0.8)
    assert {text for text, _ in found} == set(range(len(copies)))


def test_short_benchmark_items_are_found_where_their_exact_words_stand():
    pool = words(12, 5)
    chance = random.Random(6)
    items = [chance.choices(pool, k=length) for length in (1, 2, 3, 4) for _ in range(5)]
    texts = [chance.choices(pool, k=count) for count in (0, 1, 2, 3, 5, 40, 200)]
    holds = lambda text, item: any(text[at : at + len(item)] == item for at in range(len(text) - len(item) + 1))
    expected = {(number, item) for number, text in enumerate(texts) for item, own in enumerate(items) if holds(text, own)}
    hashed = hash_words(pa.array([" ".join(text) for text in texts]), PUNCTUATION)
    joined = [" ".join(item) for item in items]
    index = decontamination.ItemIndex(list(range(len(items))), joined, 5, 0.8)
    assert set(index.matches(*hashed, 0.8)) == expected
    assert not decontamination.ItemIndex(list(range(len(items))), joined, 5, 0.8, fewest=5).matches(*hashed, 0.8)


def test_secret_spans(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    text = 'é🙂 Token = "abcdefgh12" token=token: abcdefghij ' + "AKIA" + "Q7" * 8 + " " + "0f" * 16 + " ghp_" + "Zk" * 18
    found = secret_scan.secret_spans(spark.createDataFrame([(1, text)], "id long, text string")).first().spans
    spots = {(secret_scan.RULES[span.kind].kind, text[span.start : span.end]) for span in found}
    assert spots == {("assign", 'Token = "abcdefgh12'), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 16), ("github", "ghp_" + "Zk" * 18)}
    assert [row.spans for row in secret_scan.secret_spans(odd_docs).collect()] == [[]] * len(ODD)
    assert secret_scan.secret_spans(no_docs).count() == 0


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # All credentials here are made up for the test.
    access, digits, assign = "AKIA" + "Q7" * 8, "0f" * 16, "token=abcdefgh12"
    rows = [(1, f"{access} {digits} {assign}"), (2, f"{digits} {digits}"), (3, f"{assign} {assign} {access}"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.n_assign, row.n_access, row.n_hex) for row in found} == {1: (1, 1, 1), 2: (0, 0, 2), 3: (2, 1, 0), 4: (0, 0, 0)}


def test_trigram_queries_hold_for_every_match():
    assert secret_scan.trigram_query(r"abc(def|xy)?gh+") == [["abc", "bcd", "cde", "def", "efg", "fgh"], ["abc", "bcg", "cgh"], ["abc", "bcx", "cxy", "xyg", "ygh"]]
    assert secret_scan.trigram_query(r"[0-9a-f]+") == []


def test_pieces_are_the_encoders_own_and_decode_exactly(spark, odd_docs, no_docs):
    model = pieces.read_model(pieces.model_path())
    own = pieces.load(model)
    for table_words in (2, 1000):
        found = pieces.decode(pieces.encode(odd_docs.withColumnRenamed("extra", "n"), model, table_words), model).collect()
        assert sorted((row.text, row.ids) for row in found) == sorted((text or "", own.encode(text or "")) for _, text, _ in ODD)
    assert pieces.encode(no_docs, model).count() == 0
    halves = own.encode("𓀀")[:3]
    spelled = pieces.decode(spark.createDataFrame([(1, halves), (2, None), (3, [])], "id long, ids array<int>"), model).collect()
    assert {row.id: row.text for row in spelled} == {1: "\ufffd", 2: None, 3: ""}
    both = pieces.encode_and_decode(odd_docs, model).collect()
    assert sorted((row.text, row.ids) for row in both) == sorted((text or "", own.encode(text or "")) for _, text, _ in ODD)
    assert pieces.decode(pieces.encode(odd_docs, model).withColumn("text", pieces.F.lit(1)), model).columns == ["id", "ids", "text"]


def test_token_files_restore_every_document(spark, odd_docs, tmp_path):
    with open(token_files.tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    files = token_files.write_files(odd_docs, definition, f"file://{tmp_path}")
    found = token_files.read_files(files, f"file://{tmp_path}").collect()
    expected = [[*plain.encode(text or "", add_special_tokens=False).ids, token_files.END] for _, text, _ in ODD]
    assert sorted(row.ids for row in found) == sorted(expected)
    ordered = sorted(found, key=lambda row: row.start)
    assert [row.start for row in ordered] == [sum(len(row.ids) for row in ordered[:place]) for place in range(len(ordered))]
    assert [row.id for row in ordered] == sorted((row.id for row in found), key=lambda key: -1 if key is None else key)
    path = files.first().path
    with token_files.fs.LocalFileSystem().open_input_file(path) as file:
        documents, _, _ = token_files.read_index(file)
        singles = [token_files.read_document(file, place).tolist() for place in range(len(documents))]
    assert all(row in expected for row in singles)


def test_words_encode_as_whole_texts_do(monkeypatch):
    with open(token_files.tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    plain, encoder = Tokenizer.from_str(definition), token_files.WordEncoder(definition)
    chance = random.Random(8)
    parts = ["a", "It's", "x\u00a0", "\u3000y", "\n", "\t", "", "  ", "é🙂", "12", "...", "\x00", "\x1f", "\u200b", "\x85", "end"]
    texts = [None, "", " ", "a", " a", "a ", "a  b", *[chance.choice([" ", ""]).join(chance.choices(parts, k=chance.randint(1, 9))) for _ in range(800)], *[" ".join(words(50, seed)) for seed in range(20)]]
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        assert encoder.encode(pa.array(part, pa.string())).to_pylist() == [plain.encode(text or "", add_special_tokens=False).ids for text in part]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 20, 32])
def test_packed_ids_come_back(bits):
    ids = token_files.np.random.default_rng(bits).integers(0, 1 << bits, 41).astype("<u4")
    assert token_files.unpack(token_files.pack(ids, bits), bits, 41).tolist() == ids.tolist()


def test_fingerprints_estimate_likeness(spark, odd_docs):
    long = words(4000, 1)
    texts = [(1, " ".join(long)), (2, " ".join(long[:1000])), (3, " ".join(words(4000, 2))), (4, " ".join(long))]
    found = {row.id: row.print for row in spark.createDataFrame(texts, "id long, text string").select("id", fingerprints.fingerprint(fingerprints.F.col("text")).alias("print")).collect()}
    share = lambda part, whole: len(set(part) & set(whole)) / len(part)
    assert found[1] == found[4]
    assert share(found[2], found[1]) > 0.97 and share(found[1], found[3]) == 0
    assert abs(share(found[1], found[2]) - 0.25) < 0.08
    odd = odd_docs.select("text", fingerprints.fingerprint(fingerprints.F.col("text")).alias("print")).collect()
    assert all(bool(row.print) == bool((row.text or "").strip()) for row in odd)


def test_languages_are_told_apart_on_held_out_texts(spark, odd_docs, no_docs):
    tongues = {"aa": "abcdefgaaab", "bb": "efghijkeeei"}
    known = [(" ".join(words(80, seed, letters)), lang) for lang, letters in tongues.items() for seed in range(8)] + [(None, "aa"), ("text", None)]
    known = spark.createDataFrame(known, "text string, lang string")
    asked = spark.createDataFrame([(number, " ".join(words(40, 100 + number, list(tongues.values())[number % 2]))) for number in range(20)], "id long, text string")
    assert {(row.id % 2, row.lang) for row in language_id.identify(asked, known).collect()} == {(0, "aa"), (1, "bb")}
    blank = {row.id: row.lang for row in language_id.identify(odd_docs, known).collect()}
    assert [blank[key] for key in (1, 2, 3)] == ["und"] * 3 and blank[4] != "und"
    assert {row.lang for row in language_id.identify(odd_docs, known.limit(0)).collect()} == {"und"}
    assert language_id.identify(no_docs, known).count() == 0


def test_texts_to_fit_toxicity_to_are_chosen_without_moving_all_texts(spark, monkeypatch, capsys):
    # Texts and labels are made up for the test; some ids and texts occur twice.
    monkeypatch.setattr(toxicity, "FIT_ROWS", 5)
    docs = spark.createDataFrame([(n % 50, f"text {n % 40}" if n % 9 else None) for n in range(60)], "id long, text string")
    labels = spark.createDataFrame([(n % 45, int(n % 4 == 0)) for n in range(55)], "id long, toxic int")
    chosen = toxicity.fit_rows(docs, labels)
    first = lambda rows, label: [row.text for row in rows.dropna().filter(f"toxic = {label}").orderBy(F.xxhash64("text"), "text").limit(5).collect()]
    for label in (0, 1):
        assert first(chosen, label) == first(docs.join(labels, "id"), label)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        chosen.select("*").explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert dealt and not any("text" in columns for columns in dealt)


def test_toxic_words_are_caught_in_unseen_forms(spark, odd_docs):
    # Insults are invented words with a common stem.
    mean = lambda seed, end: " ".join([*words(60, seed), "zuqqov" + end, *words(60, seed + 1), "zuqqov" + end])
    known = [(mean(seed, end), 1) for seed in range(0, 80, 2) for end in ("a", "en")] + [(" ".join(words(120, seed)), 0) for seed in range(200, 300)]
    known = spark.createDataFrame([*known, (None, 1), ("x", None)], "text string, toxic int")
    asked = spark.createDataFrame([(seed, mean(seed, "ist") if seed % 2 else " ".join(words(120, seed))) for seed in range(1000, 1020)], "id long, text string")
    found = {row.id: row.score for row in toxicity.toxicity_scores(asked, known).collect()}
    assert min(score for key, score in found.items() if key % 2) > max(score for key, score in found.items() if key % 2 == 0)
    assert all(0 <= row.score <= 1 for row in toxicity.toxicity_scores(odd_docs, known).collect())
    assert {row.score for row in toxicity.toxicity_scores(odd_docs, known.limit(0)).collect()} == {0.0}


def test_quality_rejects_shouting_and_keeps_prose(spark, odd_docs):
    prose = lambda seed: " ".join(words(80, seed)) + "."
    shout = lambda seed: "!! ".join(words(80, seed)).upper()
    docs = spark.createDataFrame([(n, shout(n) if n % 4 == 0 else prose(n), "s" if n % 3 else None, "p") for n in range(200)], "id long, text string, site string, section string")
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(100)] + [(None, 1), (1, None)], "id long, quality int")
    found = quality.quality_scores(docs, labels).collect()
    assert len(found) == 200 and all((row.score >= 0.5) == (row.id % 4 != 0) for row in found)
    odd = odd_docs.withColumns({"site": quality.F.lit("s"), "section": quality.F.lit(None)})
    assert {row.score for row in quality.quality_scores(odd, labels.limit(0)).collect()} == {0.5}


def test_model_beats_word_counts_and_is_a_distribution(spark, odd_docs, no_docs):
    tongues = ("abcde", "vwxyz")
    text = lambda seed: " ".join(random.Random(seed).choices([x + y for x in tongues[seed % 2] for y in tongues[seed % 2]], k=200))
    known = spark.createDataFrame([(text(seed),) for seed in range(1500)], "text string").coalesce(1)
    found = language_model.likelihoods(spark.createDataFrame([(seed, text(seed)) for seed in range(900, 940)], "id long, text string"), known).collect()
    assert sum(row.score for row in found) > sum(row.base_score for row in found) and {row.n_tokens for row in found} == {201}
    odd = language_model.likelihoods(odd_docs, known).collect()
    assert len(odd) == len(ODD) and all(row.score < 0 and row.n_tokens >= 1 for row in odd)
    assert language_model.likelihoods(no_docs, known.limit(0)).count() == 0


def test_model_learns_what_follows_rare_words(spark):
    # Made-up pairs: all words end alike, and 200 more frequent ones come before them in the counts.
    chance, common = random.Random(6), [f"c{number}ing" for number in range(200)]
    pair = lambda first, second: f"a{first}ing b{second}ing"
    known = [" ".join([pair(number, number), *chance.choices(common, k=2)]) for number in range(60) for _ in range(150)] + [" ".join(common)] * 200
    chance.shuffle(known)
    texts = [(0, " ".join(pair(number, number) for number in range(60))), (1, " ".join(pair(number, (number + 7) % 60) for number in range(60)))]
    found = {row.id: row for row in language_model.likelihoods(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(text,) for text in known], "text string").coalesce(1)).collect()}
    assert abs(found[0].base_score - found[1].base_score) < 1e-6 and found[0].score > found[1].score + 6


def test_forest_shares_add_up_to_one():
    endings, others = np.array([0, 1, 0, 0, 2]), np.array([3.0, 0.5, 2.0, 1.0])
    forest = language_model.Forest(endings, np.array([9.0, 7.0, 5.0, 1.0, 2.0]), others)
    owner, fork, way = forest.paths(np.arange(forest.leaves))
    right = 1 / (1 + np.exp(-forest.odds[fork]))
    shares = np.exp(np.bincount(owner, np.log(np.where(way > 0, right, 1 - right)), minlength=forest.leaves))
    assert np.allclose(shares, [9 / 18, 7 / 7.5, 5 / 18, 1 / 18, 2 / 4, 3 / 18, 0.5 / 7.5, 2 / 4, 1])


def test_model_learns_and_scores_as_word_by_word():
    chance, single, kinds = np.random.default_rng(4), language_model.SINGLE_WORDS, language_model.UNITS - language_model.SINGLE_WORDS
    endings = chance.integers(0, 5, single + 40)
    vocabulary = language_model.Vocabulary(chance.integers(1, 1 << 63, single + 60).astype(np.uint64), np.append(endings, [0] * 20), np.arange(single + 60, 0, -1), np.full(kinds, 0.5), single + 40)
    network = language_model.Network(np.full(language_model.UNITS, 1 / language_model.UNITS), vocabulary.forest)
    network.words[:-1] = chance.normal(0, 0.3, network.words[:-1].shape)
    ranks = chance.integers(single - 20, single + 40, 90)
    units = np.where(ranks < single, ranks, single + endings[ranks])
    leaves, begin = np.where(ranks < single, vocabulary.forest.leaves, ranks - single), np.array([0, 1, 3, 40, 90])
    slopes, expected = np.zeros(network.forks.shape), []
    before, after, bias, places = network.weights.values()
    for low, high in zip(begin[:-1], begin[1:], strict=True):
        rows = before[units[low:high]] + network.words[leaves[low:high]]
        for at in range(1, high - low):
            hidden = rows[at - 1] * places[0] + rows[max(at - 2, 0)] * places[1] + rows[max(at - language_model.REACH, 0) : at].mean(axis=0) * places[2]
            logits = after @ hidden + bias
            share = logits[units[low + at]] - np.log(np.exp(logits).sum())
            for _, fork, way in zip(*vocabulary.forest.paths(leaves[low + at : low + at + 1]), strict=True):
                right = 1 / (1 + np.exp(-network.forks[fork] @ np.append(hidden, 1)))
                share += np.log(right if way else 1 - right)
                slopes[fork] += (right - way) * np.append(hidden, 1)
            expected.append(share / np.log(10))
    assert np.allclose(network.log_shares(units, leaves, begin), expected, atol=1e-5)
    moved = network.forks - language_model._ROW_RATE * slopes / np.sqrt(language_model._FIRST_SLOPE + (slopes**2).mean(axis=1, keepdims=True))
    network.step(units, leaves, begin, chance)
    assert np.abs(slopes).max() > 0.1 and np.allclose(network.forks, moved, atol=1e-5)


def test_vocabulary_finds_each_word_and_no_other():
    for size in (0, 1, 2, 5000):
        hashes = np.random.default_rng(size).permutation(np.unique(np.random.default_rng(size).integers(0, 1 << 63, 2 * size).astype(np.uint64) * np.uint64(2)))
        words, others = hashes[:size], np.append(hashes[size:], ~np.uint64(0))
        vocabulary = language_model.Vocabulary(words, np.zeros(size, np.int64), np.ones(size), np.full(language_model.UNITS - language_model.SINGLE_WORDS, 0.5), 300)
        assert vocabulary.places(words, np.zeros(size, np.int64))[2].tolist() == list(range(size))
        assert set(vocabulary.places(others, np.zeros(len(others), np.int64))[2].tolist()) == {-1}


def test_stages_judge_rows_whatever_their_ids(spark, data_root):
    # The key in the text is made up for the test.
    clean, secret = [" ".join(words(60, seed)) + "." for seed in range(3)], "token = abcdefgh12 " + " ".join(words(60, 9))
    leak = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").first()["text"]
    long = " ".join(words(200_000, 11))
    rows = [(None, clean[0]), (None, secret), (None, leak), (1, clean[1]), (1, secret), (1, leak), (2, clean[2]), (2, clean[2]), (3, None), (3, ""), (4, long), (5, long), (None, long)]
    docs = spark.createDataFrame([(key, text, "en", "site", 0, "x", "y") for key, text in rows], "doc_id long, text string, lang string, source string, row_key int, _listed string, _shared string")
    folder = f"{data_root}/sf0.001"
    held = lambda frame: sorted(((row.doc_id, row.text) for row in frame.collect()), key=repr)
    expect = lambda *gone: sorted((row for row in rows if row[1] not in gone), key=repr)
    assert held(secret_scan.drop_secrets(spark, docs, folder)) == expect(secret)
    assert held(decontamination.drop_leaks(spark, docs, folder)) == expect(leak)
    once = [(None, clean[0]), (None, secret), (None, leak), (1, clean[1]), (2, clean[2]), (3, None), (3, ""), (4, long)]
    found = held(jaccard.drop_near_copies(spark, docs, folder))
    assert sorted(text or "" for _, text in found) == sorted(text or "" for _, text in once) and (4, long) in found
    assert quality.drop_poor(spark, docs, folder).columns == docs.columns
    for stage in (quality.drop_poor, jaccard.drop_near_copies, decontamination.drop_leaks, secret_scan.drop_secrets, pieces.encode_documents):
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    kept = corpus_pipeline.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert kept.columns == ["doc_id", "ids"]
    assert kept.join(labels.filter("quality = 0"), "doc_id").count() == 0
    assert kept.count() > 0.7 * spark.read.parquet(f"{folder}/documents.parquet").count()

"""Corpus jobs against plain Python on small made-up texts, with odd rows among them."""

import collections
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkwrangle.llm import decontaminate, jaccard_join, language_id, ngram_model, piece_tokenizer, substring_dedup, toxicity
from sparkwrangle.sources.workspace import Workspace


def made_up_rows(seed, vocabulary, count=250):
    """Texts put together from shared passages; some null, empty, repeated, or without an id."""
    rng = random.Random(seed)
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 90))] for _ in range(30)]
    rows = []
    for i in range(count):
        a, b = rng.choice(base), rng.choice(base)
        words = list(a) if rng.random() < 0.5 else a[rng.randint(0, len(a)) :] + b[: rng.randint(0, len(b))]
        for _ in range(rng.randint(0, 3)):
            if words:
                words[rng.randrange(len(words))] = "changed"
        rows.append((i, rng.choice([" ".join(words), "\n\t".join(words), " ".join(words).upper(), None if rng.random() < 0.2 else ""])))
    return rows


def frame(spark, rows):
    """The rows with extra columns whose names the jobs also use."""
    return spark.createDataFrame([(*r, *"xxxxx") for r in rows], "doc_id long, text string, score string, block string, key string, text_key string, component string")


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("vocabulary", ["abcd", [f"w{i}" for i in range(400)]])
def test_repeated_passages_go(spark, vocabulary):
    rows = made_up_rows(1, vocabulary) + made_up_rows(1, vocabulary)[:9]
    first = {}
    for i, text in rows:
        w = split(text)
        for s in range(len(w) - 19):
            key = tuple(w[s : s + 20])
            first[key] = min(first.get(key, (i, s)), (i, s))
    want = []
    for i, text in rows:
        w = split(text)
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            if first[tuple(w[s : s + 20])] < (i, s):
                gone[s : s + 20] = [True] * 20
        want.append((i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), block_bytes=4000)
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == sorted(want)
    assert got.select("score", "block", "key").distinct().collect() == [("x", "x", "x")]
    assert got.where("false").count() == 0


@pytest.mark.parametrize("large,heavy,k,percent", [(4000, 400, 4, 85), (6, 10**6, 4, 85), (6, 10**6, 5, 80)])
def test_similar_documents(spark, monkeypatch, large, heavy, k, percent):
    monkeypatch.setattr(jaccard_join, "_HEAVY", heavy)
    monkeypatch.setattr(jaccard_join, "_LARGE", large)
    monkeypatch.setattr(jaccard_join, "_LARGE_PART", large)
    rows = made_up_rows(2, [f"w{i}" for i in range(300)])
    sets = []
    for _, text in rows:
        w = [x.lower() for x in split(text)]
        sets.append({tuple(w[j : j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    near = [{j for j, t in enumerate(sets) if i != j and s and 100 * len(s & t) >= percent * len(s | t)} for i, s in enumerate(sets)]
    component = list(range(len(rows)))
    while (smaller := [min([component[i], *(component[j] for j in near[i])]) for i in range(len(rows))]) != component:
        component = smaller
    got = jaccard_join.join_similar(frame(spark, rows), Workspace(spark, "test"), k, percent)
    want = [(i, len(s), component[i], len(near[i])) for i, s in enumerate(sets)]
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id", "n_links").collect())) == want


def test_long_texts_that_share_a_passage_form_no_group():
    words = lambda a, b: [f"w{i}" for i in range(a, b)]
    texts = [words(0, 9000), words(0, 8990) + ["new"], words(0, 2000) + words(20000, 27000), words(0, 2000) + words(30000, 36500)]
    tokens, first = jaccard_join.shingle_sets([" ".join(t).encode() for t in texts], 4)
    odd = jaccard_join.odd_sketches(tokens, first)
    rows = pa.table({"key": [7] * 4, "doc_id": [0, 1, 2, 3], "n": np.diff(first), "odd": odd})
    assert jaccard_join._meet(rows, 85).to_pylist() == [{"a": 1, "b": 0}]
    pairs = pa.table({"key": [5, 5, 6, 6], "doc_id": [1, 0, 2, 3], "n": np.diff(first)[[1, 0, 2, 3]], "odd": [odd[i] for i in (1, 0, 2, 3)]})
    assert jaccard_join._meet(pairs, 85).to_pylist() == [{"a": 1, "b": 0}]


def test_similar_documents_odd_ids(spark):
    text = "one two three four five six seven"
    rows = [(5, text), (5, text), (5, "other words"), (None, text), (3, text), (9, "other words")]
    got = jaccard_join.join_similar(frame(spark, rows), Workspace(spark, "test"))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got.collect()) == [("3", "3"), ("5", "3"), ("5", "3"), ("5", "3"), ("9", "3"), ("None", "None")]
    assert jaccard_join.join_similar(frame(spark, rows).where("false"), Workspace(spark, "test")).count() == 0


def test_word_pair_scores(spark):
    rows = [(*r, r[0] % 5 != 0) for r in made_up_rows(3, [f"w{i}" for i in range(60)])]
    tokens = lambda text: [w.lower() for w in split(text)] + [None]
    seen, pairs = collections.Counter(), collections.Counter()
    for _, text, train in rows:
        if train:
            seen.update(tokens(text))
            pairs.update(zip(["start", *tokens(text)], tokens(text)))
    kinds = collections.Counter(w for _, w in pairs)
    tally = lambda counts: (lambda c: ngram_model._discounts(*(c[k] for k in (1, 2, 3, 4))))(collections.Counter(counts.values()))
    off, low, after, free = tally(pairs), tally(kinds), collections.Counter(), collections.Counter()
    for (h, _), c in pairs.items():
        after[h] += c
        free[h] += off[min(c, 3)]
    size, total = len(seen) + 1, sum(seen.values())
    want = []
    for i, text, _ in rows:
        score = 0.0
        for h, w in zip(["start", *tokens(text)], tokens(text)):
            alone = (kinds[w] - low[min(kinds[w], 3)] + sum(low[min(c, 3)] for c in kinds.values()) / size) / len(pairs)
            c = pairs[h, w]
            score += np.log10((c - off[min(c, 3)] + free[h] * alone) / after[h] if after[h] else alone)
        want.append((i, len(tokens(text)), sum(seen[w] > 0 for w in tokens(text)), total, sum(np.log10((seen[w] + 1) / (total + size)) for w in tokens(text)), score))
    docs = frame(spark, [r[:2] for r in rows]).withColumn("train", F.lit("y"))
    got = ngram_model.score_texts(docs, F.col("doc_id") % 5 != 0, Workspace(spark, "test"), block_bytes=5000)
    assert got.select("block", "train").distinct().collect() == [("x", "y")]
    np.testing.assert_allclose(sorted(map(tuple, got.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect())), want, rtol=1e-5)


def test_pairs_of_a_common_word_spread():
    docs = pa.table({"text": [" ".join(f"the w{i}" for i in range(8000))], "_train": [True], "_block": [0]})
    pairs = [len(x) for x in ngram_model._ask(docs, 8).column("counts").to_pylist()]
    assert len(pairs) == 8 and max(pairs) < 1.2 * sum(pairs) / 8


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = piece_tokenizer.default_model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    letters = "abcdeinorst.,:;!?(){}=+-_/\\\"'0123456789 ABÉéñß\n\t▁中文и\U0001f642\x00²"
    texts = [None, "", " ", "  a   b ", "</s> <s> <unk> <0x0A>", "word " * 3000] + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    got = piece_tokenizer.encode_texts(frame(spark, enumerate(texts)), piece_tokenizer.Vocabulary.load(path))
    for row in got.collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.token_ids, row.decoded) == (ids, library.decode(ids))


def test_leaks(spark):
    item = [f"q{i}" for i in range(30)]
    other = [f"o{i}" for i in range(400)]
    rows = [
        (1, " ".join(other + item + other)),
        (2, " ".join(item[15:] + other + item[:15]).upper()),  # the halves in another order
        (3, " ".join(other + item[:10])),
        (4, " ".join(other)),
        (5, None),
        (6, ""),
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "o1 o2"), (9, None), (10, "")], "item_id long, text string")
    for block in (8 << 20, 20):
        got = decontaminate.find_leaks(frame(spark, rows), benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words, len(r.tiles)) for r in got) == [(1, 7, 30, 1), (1, 8, 2, 1), (2, 7, 30, 2), (2, 8, 2, 1), (3, 8, 2, 1), (4, 8, 2, 1)]


def test_tiles_against_plain_python():
    rng = random.Random(7)
    for _ in range(300):
        a, b = ([rng.randrange(1, 4) for _ in range(rng.randint(1, 25))] for _ in range(2))
        least, used_a, used_b, want = rng.randint(1, 5), set(), set(), []
        for n in range(min(len(a), len(b)), least - 1, -1):
            for i in range(len(a) - n + 1):
                for j in range(len(b) - n + 1):
                    if a[i : i + n] == b[j : j + n] and used_a.isdisjoint(range(i, i + n)) and used_b.isdisjoint(range(j, j + n)):
                        used_a |= set(range(i, i + n))
                        used_b |= set(range(j, j + n))
                        want.append((i, j, n))
        assert decontaminate.greedy_tiles(np.array(a, np.uint64), np.array(b, np.uint64), least) == want


def test_languages_held_out(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    got = language_id.document_languages_job(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count() > 0


def test_texts_of_no_learned_language(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text", "lang").where("lang in ('de', 'en', 'fr')")
    held_out = docs.where("doc_id % 4 = 2").orderBy("doc_id").collect()
    model = language_id.fit_languages(docs.where("doc_id % 4 != 2"))
    by = {x: [r.text for r in held_out if r.lang == x and r.text] for x in ("de", "en", "fr")}
    mixed = [a[:400] + " " + b[:400] for a, b in [*zip(by["de"], by["en"]), *zip(by["fr"], by["de"])]]
    rng = random.Random(6)
    # Made up for this test: random letters, program code, and a language that was not learned.
    strange = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in range(4, 60)]
    strange += ["for (int i = 0; i < n; i++) { sum += xs[i] * ys[i]; } printf(\"%d\\n\", sum);", "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw."]
    rows = [(x, "known") for x in sum(by.values(), mixed)] + [(x, "strange") for x in strange]
    got = language_id.identify_languages(spark.createDataFrame(rows, "text string, kind string"), model)
    assert {(r.kind, r.foreign) for r in got.collect()} == {("known", False), ("strange", True)}
    assert got.where("lang_pred = 'und'").count() == 0


def test_languages_odd_rows(spark):
    rows = [(1, "der die das und", "de"), (2, "the and of with", "en"), (3, None, "en"), (4, "123 !?", "de"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und"}
    nothing = language_id.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    codes = language_id.codewords(9)
    assert len({c.tobytes() for c in codes}) == 9


def test_fit_holds_the_shares_once(spark):
    # Made up for this test: random words of two alphabets.
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh" if i % 2 else "stuvwxyz", k=5)) for _ in range(30)), "xy"[i % 2]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").localCheckpoint()
    tracemalloc.start()
    try:
        model = language_id.fit_languages(docs, steps=20)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["x", "y"]
    assert most < 1.6 * len(rows) * 4096 * 4


def test_toxicity():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    text = lambda bad: " ".join("vile" if bad and k % 40 == 7 else rng.choice(words) for k in range(rng.randint(30, 200))).encode()
    label = np.arange(400) % 2
    model = toxicity.train([text(x) for x in label], label.astype(float), steps=60)
    score = model.scores([text(x) for x in label] + [b"", b" !"])
    assert ((score[:400] >= 0.7) == (label == 1)).mean() > 0.97
    assert (score[400:] < 0.7).all()

"""Spelling variants, prefix trees and exact search against plain Python on small made-up tables."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.llm import prefix_tree, spelling_variants, top_matches
from sparkwrangle.sources.workspace import Workspace


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def test_spelling_variants(spark):
    rng, letters = random.Random(3), "abcéñ"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 18))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab"]
    words = []
    for w in base:
        words += [w] * rng.choice([1, 3, 40, 700])
        for v in rng.sample(sorted(one_edit(w, letters)), 12):
            words += [v] * rng.choice([1, 2, 2, 30])
            words += [rng.choice(sorted(one_edit(v, letters)))] * rng.choice([1, 2])
    rng.shuffle(words)
    texts = [rng.choice([" ", "\n", ", 7", "ś"]).join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in words[i : i + 50]) for i in range(0, len(words), 50)]
    n = {w: c for w, c in collections.Counter(r for t in texts for r in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode())).items() if len(w) >= 7 and c > 1}
    near = {w: sorted((v for v in one_edit(w, letters) if v in n), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in near.items() if v and n[v[0]] >= 10 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    docs = spark.createDataFrame([(t, 1) for t in texts] + [(None, 2), ("", 3)], "text string, word int")
    got = spelling_variants.group_spellings(docs, Workspace(spark, "test")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}
    assert len(got) == len(n) and any(root(w) != form[w] for w in form)
    assert spelling_variants.group_spellings(docs.where("false"), Workspace(spark, "test")).count() == 0


def tree(conversations):
    """Every node by its turns, the plain way."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = collections.defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = collections.Counter(node[:-1] for node in members if node)
    saved = {node: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0 for node, m in members.items()}
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if conversations[c] == node).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], sum(children[x] == 0 for x in below[node]), sum(saved[x] for x in below[node]), digest(node))
        for node, m in members.items()
    )


@pytest.mark.parametrize("block", [20_000, 7])
def test_prefix_tree(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "_BLOCK", block)
    rng = random.Random(block)  # the turns are made up for this test
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "a b", "a\nb c", "x"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))) for c in range(150)}
    conversations |= {c: (("user", "hello you"),) * rng.choice([1, 4]) for c in range(150, 300)}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids, Workspace(spark, "test")).fillna(-1, "parent_conv_id")
    assert sorted(map(tuple, got.collect())) == tree(conversations)


def test_prefix_tree_of_few(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(5,), (3,), (5,)], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids, Workspace(spark, "test")).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    assert prefix_tree.prefix_tree(turns, ids.where("false"), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("block,size,length", [(4000, 1.0, 6), (40, 1.0, 6), (40, 50_000.0, 64)])
def test_search_top(spark, monkeypatch, block, size, length):
    monkeypatch.setattr(top_matches, "_VECTORS", block)
    monkeypatch.setattr(top_matches, "_QUERIES", block)
    rng = np.random.default_rng(4)
    x = [(i, (row * size).tolist()) for i, row in enumerate(rng.standard_normal((300, length)).astype(np.float32))]
    x += [(i, x[7][1]) for i in range(300, 420)]  # many ties
    x += [(420, x[0][1][:3]), (421, []), (421, [1.0])]
    odd = [(440, None), (460, [float("nan")]), (480, [None]), (500, [float("inf"), 1.0]), (520, [1e30]), (None, [1.0])]
    whole = [(i, [int(np.floor(64 * float(np.float32(v)))) for v in row]) for i, row in x]
    want = []
    for i, q in whole:
        if i % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, row)), j) for j, row in whole if j != i)[:20]
            want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    df = spark.createDataFrame([(*r, 1) for r in x + odd], "vec_id long, embedding array<float>, score int")
    got = top_matches.search_top(df, F.col("vec_id") % 20 == 0, Workspace(spark, "test"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_among_few(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-2.0]), (3, [0.5])], "vec_id long, embedding array<double>")
    search = lambda rows: [tuple(r) for r in top_matches.search_top(rows, F.col("vec_id") == 0, Workspace(spark, "test")).orderBy("rank").collect()]
    assert search(df) == [(0, 1, 3, 2048), (0, 2, 1, -8192)]
    assert search(df.where("vec_id = 0")) == search(df.where("false")) == []

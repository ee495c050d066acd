"""Interpolated modified Kneser-Ney word model, counted over a corpus, and the texts' scores under it.

Documents are dealt into blocks. Each block sends the word pairs that it holds, with their
training counts, to buckets by a hash of the whole pair, so that the pairs of a very common
word spread over all of them. A bucket is a range of the hashes. It adds up what all blocks
sent and answers with the totals, sorted by hash. What the model needs of single words is
summed up per bucket, then per word. A worker so gets the part of the model that its block
needs, as sorted hash arrays, which it maps from an unnamed file instead of holding them in
memory. No task or driver ever sees the whole model.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.language_id import share_of
from sparkwrangle.llm.words import Words, as_bytes, grams, slices
from sparkwrangle.sources.tables import table_path
from sparkwrangle.sources.workspace import Workspace

_U64 = np.uint64
_END, _BEGIN = _U64(1), _U64(2)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values, read from a file without a name, which goes with its last use."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: equal ranges, so that sorted hashes are in the order of their buckets."""
    return ((hashes >> _U64(32)) * _U64(buckets) >> _U64(32)).astype(np.int32)


class _Pairs:
    """The tokens of a block: each text's words and one end, each after the token before it."""

    def __init__(self, docs: pa.Table, buckets: int):
        words = Words(as_bytes(docs.column("text")), lower=True)
        self.sizes = words.sizes + 1
        ends = np.cumsum(self.sizes) - 1
        tokens = np.full(int(self.sizes.sum()) + 1, _END)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = is_word[-1] = False
        tokens[is_word] = words.hashes()
        tokens[-1] = _BEGIN
        self.words, place = np.unique(tokens, return_inverse=True)
        self.word_bucket = _bucket(self.words, buckets)
        self.last = place[:-1]
        first = np.roll(place, 1)[:-1]  # the beginning, then each token's predecessor
        first[ends[:-1] + 1] = place[-1]
        both = np.column_stack([self.words[first], self.words[self.last]]).ravel()
        self.hashes, self.pair = np.unique(grams(both, 2)[::2], return_inverse=True)
        self.firsts, self.lasts = np.empty((2, len(self.hashes)), np.int64)
        self.firsts[self.pair], self.lasts[self.pair] = first, self.last
        self.pair_bucket = _bucket(self.hashes, buckets)
        train = np.repeat(docs.column("_train").to_numpy(), self.sizes)
        self.count = np.bincount(self.pair, train, len(self.hashes)).astype(np.int32)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


_KEY = 6  # bytes of a pair's hash that tell it from the others of its bucket, whose number doesn't grow with the corpus


def _packed(cuts: np.ndarray, values: np.ndarray, width: int | None = None) -> pa.Array:
    """Lists of numbers as binary values: all lowest bytes, then all second ones, up to ``width``.

    Most counts are small, so their higher bytes are zeros in a row, which compress to nearly nothing.
    """
    parts = values.view(np.uint8).reshape(-1, values.itemsize)[:, :width]
    return pa.array([parts[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and where each list starts and the last one ends."""
    width = width or np.dtype(kind).itemsize
    lists = [np.frombuffer(x, np.uint8).reshape(width, -1) for x in column.to_pylist()]
    cuts = np.cumsum([0, *(x.shape[1] for x in lists)])
    parts = np.zeros((cuts[-1], np.dtype(kind).itemsize), np.uint8)
    if lists:
        parts[:, :width] = np.concatenate(lists, axis=1).T
    return parts.view(kind).ravel(), cuts


_SENT = "bucket int, firsts array<long>, lasts array<long>, counts array<int>"
_SUMS = ["tokens", "kinds", "followed", "once", "twice", "more"]
_ASKED = "bucket int, block int, words binary, pairs binary, counts binary"
_MODEL = {"tokens": np.int64, "followed": np.int64, "kinds": np.int32, "free": np.float32, "counts": np.int32}
_ANSWERED = ", ".join(["block int", "bucket int", *(f"{name} binary" for name in _MODEL)])


def _send(docs: pa.Table, buckets: int) -> pa.Table:
    """The pairs seen in training, by bucket."""
    p = _Pairs(docs, buckets)
    seen = p.count > 0
    used, at = np.unique(p.pair_bucket[seen], return_index=True)
    cuts = np.append(at, seen.sum())
    word = lambda index: p.words[index[seen]].view(np.int64)
    return pa.table({"bucket": used, "firsts": _lists(cuts, word(p.firsts)), "lasts": _lists(cuts, word(p.lasts)), "counts": _lists(cuts, p.count[seen])})


def _ask(docs: pa.Table, buckets: int) -> pa.Table:
    """All words and pairs of a block, each in its bucket."""
    p = _Pairs(docs, buckets)
    used = np.union1d(p.word_bucket, p.pair_bucket)
    by_word, by_pair = (np.append(np.searchsorted(x, used), len(x)) for x in (p.word_bucket, p.pair_bucket))
    block = np.full(len(used), docs.column("_block")[0].as_py(), np.int32)
    return pa.table({"bucket": used, "block": block, "words": _packed(by_word, p.words), "pairs": _packed(by_pair, p.hashes, _KEY), "counts": _packed(by_pair, p.count)})


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy()


def _sum_up(sent: pa.Table) -> pa.Table:
    """A bucket's share of what the model needs of each word.

    How often the word was seen and after how many different words; how many words followed
    it, and how many different ones once, twice and more often. Word 0 bears, in the first
    four columns, how many pairs were seen 1 to 4 times.
    """
    firsts, lasts = _flat(sent, "firsts"), _flat(sent, "lasts")
    order = np.lexsort((lasts, firsts))
    firsts, lasts = firsts[order], lasts[order]
    new = np.ones(len(order), bool)
    new[1:] = (firsts[1:] != firsts[:-1]) | (lasts[1:] != lasts[:-1])
    total = np.add.reduceat(_flat(sent, "counts")[order].astype(np.int64), np.flatnonzero(new))
    firsts, lasts = firsts[new], lasts[new]
    words, at = np.unique(np.concatenate([firsts, lasts]), return_inverse=True)
    first, last = at[: len(firsts)], at[len(firsts) :]
    per_word = lambda index, weights=None: np.bincount(index, weights, len(words)).astype(np.int64)
    sums = [per_word(last, total), per_word(last), per_word(first, total), *(per_word(first[np.minimum(total, 3) == k]) for k in (1, 2, 3))]
    often = [*np.bincount(np.minimum(total, 5), minlength=6)[1:5], 0, 0]
    return pa.table({"word": np.append(words, 0)} | {name: np.append(x, n) for name, x, n in zip(_SUMS, sums, often)})


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and of 3 or more."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *np.clip(raw, 0.05, [0.95, 1.95, 2.95])])


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each word and pair asked, in the same order, what all texts say of it."""
    words, by_word = _unpacked(asked.column("words"), np.int64)
    words, at = np.unique(words, return_inverse=True)
    place = np.searchsorted(words, known.column("word").to_numpy())  # every known word is asked for by its own block
    made = {}
    for name in ("tokens", "followed", "kinds", "free"):
        values = np.zeros(len(words), _MODEL[name])
        values[place] = known.column(name).to_numpy()
        made[name] = _packed(by_word, values[at])
    pairs, by_pair = _unpacked(asked.column("pairs"), np.uint64, _KEY)
    pairs, at = np.unique(pairs, return_inverse=True)
    total = np.bincount(at, _unpacked(asked.column("counts"), np.int32)[0], len(pairs)).astype(np.int32)
    return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), **made, "counts": _packed(by_pair, total[at])})


def _score(docs: pa.Table, answers: pa.Table, buckets: int, off: np.ndarray, low: np.ndarray, total: dict[str, int]) -> pa.Table:
    p = _Pairs(docs, buckets)
    answers = answers.sort_by("bucket")
    model = {name: _mapped(_unpacked(answers.column(name), kind)[0]) for name, kind in _MODEL.items()}
    size = total["distinct"] + 1  # one more for all unknown words
    kinds = model["kinds"].astype(float)
    alone = (kinds - low[np.minimum(model["kinds"], 3)] + total["free"] / size) / total["kinds"] if total["kinds"] else np.full(len(kinds), 1 / size)
    followed, count = model["followed"][p.firsts], model["counts"]
    share = np.where(followed > 0, model["free"][p.firsts], 1.0)
    chance = (count - off[np.minimum(count, 3)]) / np.maximum(followed, 1) + share * alone[p.lasts]
    base = np.log10((model["tokens"] + 1) / (total["tokens"] + size))
    starts = np.cumsum(p.sizes) - p.sizes
    per_text = lambda values: np.add.reduceat(values, starts)
    made = {
        "n_tokens": p.sizes,
        "n_known": per_text((model["tokens"] > 0).astype(np.int64)[p.last]),
        "train_tokens": np.full(len(p.sizes), total["tokens"]),
        "base_score": per_text(base[p.last]),
        "score": per_text(np.log10(chance)[p.pair]),
    }
    out = docs.drop_columns(["_block", "_train"])
    for name, values in made.items():
        out = out.append_column(name, pa.array(values))
    return out


def score_texts(docs: DataFrame, train, space: Workspace, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with each whole text's log10 probability under a word-pair model of the rows where ``train`` holds.

    A to Z count in lower case. Tokens are the words and one end for each text, so a null or
    empty text has one token. New columns: ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` under single words with one added to each count, and
    ``score``; such columns of ``docs`` are replaced. Each repeated row counts as a text.
    Without training rows all words are equally likely.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*new)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    blocks = 1 + size // block_bytes
    buckets = int(max(8, blocks))
    dealt = docs.withColumns({"_train": F.coalesce(train, F.lit(False)), "_block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")})

    def send_scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=block_bytes):
            yield from _send(pa.Table.from_batches([batch]), buckets).combine_chunks().to_batches()

    # The sums over all texts need no blocks, so this pass leaves the texts where they are.
    sums = dealt.select("text", "_train").mapInArrow(send_scanned, _SENT).groupBy("bucket").applyInArrow(_sum_up, ", ".join(f"{c} long" for c in ["word", *_SUMS]))
    seen = space.write_and_read(sums.groupBy("word").agg(*(F.sum(c).alias(c) for c in _SUMS)), "words")

    pairs = seen.where("word = 0").first()
    words = seen.where("word != 0")
    row = words.agg(*(F.sum(c).alias(c) for c in ("tokens", "kinds")), *(F.count_if(F.col("kinds") == k).alias(f"k{k}") for k in (1, 2, 3, 4)), F.count_if(F.col("kinds") > 0).alias("distinct")).first()
    total = {k: row[k] or 0 for k in row.asDict()} | {f"n{k}": pairs[k] if pairs else 0 for k in (1, 2, 3, 4)}
    off, low = _discounts(*(total[f"n{k}"] for k in (1, 2, 3, 4))), _discounts(*(total[f"k{k}"] for k in (1, 2, 3, 4)))
    total["free"] = float(low[1] * total["k1"] + low[2] * total["k2"] + low[3] * (total["distinct"] - total["k1"] - total["k2"]))

    bucket = F.shiftright(F.shiftrightunsigned("word", 32) * buckets, 32).cast("int")
    free = sum(F.col(c) * float(off[k]) for k, c in enumerate(_SUMS[3:], 1)) / F.greatest("followed", F.lit(1))
    known = words.select(bucket.alias("bucket"), "word", "tokens", "kinds", "followed", free.alias("free"))
    asked = dealt.groupBy("_block").applyInArrow(lambda t: _ask(t, buckets), _ASKED)
    answers = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(_answer, _ANSWERED)
    shape = docs.withColumns({k: F.lit(0.0) if k.endswith("score") else F.lit(0).cast("long") for k in new}).schema
    return dealt.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(lambda d, a: _score(d, a, buckets, off, low, total), shape)


def document_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of them."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(share_of("doc_id", 7) == 2, F.lit(False))
    found = score_texts(docs, ~held_out, Workspace(spark, "document-scores"))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

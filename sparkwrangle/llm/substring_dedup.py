"""Remove passages that an earlier document, or an earlier place of the same one, already holds.

1. Every run of twenty words picks its lowest-hashed phrase of eight words, so copies of a
   run pick the same phrase wherever they stand. Phrases picked in two places recur.
2. Documents are dealt into blocks. Each block compiles an Aho-Corasick automaton of the
   recurring phrases that it holds and streams all its texts through it, which locates
   every occurrence. Only runs around an occurrence can be copies.
3. Those runs are compared over all blocks: each goes on to its first document, and later
   ones are cut out.

All exchanges carry eight-byte keys, at most one for each run and block, so a passage with
any number of copies neither fills one task nor makes pairs. The texts are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.words import Words, as_bytes, grams, slices, window_minimum
from sparkwrangle.sources.tables import table_path

_NO_ID = np.iinfo(np.int64).min  # a null id counts as the smallest


def _phrases(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """``(block, key)`` of each picked phrase, twice where its documents' block picks it twice in these texts."""
    for batch in slices(batches, limit=8 << 20):
        words = Words(as_bytes(batch.column("text")))
        if len(words) < window:
            continue
        keys = grams(words.hashes(), phrase)
        lowest = window_minimum(keys, window - phrase + 1)
        picks = np.flatnonzero(words.inside(window))
        # Windows follow each other, so the one that picks a phrase lies close behind its start.
        chosen = np.zeros(len(keys), bool)
        for back in range(window - phrase + 1):
            hit = picks[keys[picks + back] == lowest[picks]] + back
            chosen[hit] = True
        at = np.flatnonzero(chosen)
        block = batch.column("block").to_numpy().astype(np.int32)[words.text_of_word()[at]]
        key = keys[at].view(np.int64)
        order = np.lexsort((block, key))
        key, block = key[order], block[order]
        same = np.concatenate([[False], (key[1:] == key[:-1]) & (block[1:] == block[:-1])])
        third = same & np.concatenate([[False], same[:-1]])
        yield pa.RecordBatch.from_arrays([pa.array(block[~third]), pa.array(key[~third])], ["block", "key"])


class _Block:
    """The documents of one block in the order of their ids, and their windows."""

    def __init__(self, docs: pa.Table, window: int):
        ids = docs.column("doc_id").fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.docs, self.ids = docs.take(order), ids[order]
        self.words = Words(as_bytes(self.docs.column("text")))
        self.hashes = self.words.hashes()
        self.at = np.flatnonzero(self.words.inside(window)) if len(self.words) >= window else np.empty(0, np.int64)
        self.keys = grams(self.hashes, window)[self.at].view(np.int64)
        self.doc = self.words.text_of_word()[self.at]


def _candidates(docs: pa.Table, recurring: pa.Table, window: int, phrase: int) -> pa.Table:
    """``(key, doc_id)`` of each window that holds a recurring phrase, with its first document in the block."""
    empty = pa.table({"key": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64())})
    if not docs.num_rows or not recurring.num_rows:
        return empty
    block = _Block(docs, window)
    words = block.words
    if not len(block.at):
        return empty
    keys = grams(block.hashes, phrase).view(np.int64)
    known = np.unique(recurring.column("key").to_numpy())
    at = np.flatnonzero(np.isin(keys, known) & words.inside(phrase))
    at = at[np.unique(keys[at], return_index=True)[1]]
    if not len(at):
        return empty
    automaton = ahocorasick.Automaton()
    text = f" {words.buffer.decode('latin-1')} "  # a character for each byte, so offsets stay those of the bytes
    for a, b in zip(words.starts[at].tolist(), (words.ends[at + phrase - 1] + 2).tolist()):
        automaton.add_word(text[a:b], b - a)
    automaton.make_automaton()
    starts = np.fromiter((end + 1 - size for end, size in automaton.iter(text)), np.int64)
    found = np.searchsorted(words.starts, starts)
    # A window holds a phrase if it starts at most window - phrase words before it.
    count = np.concatenate([[0], np.cumsum(np.bincount(found, minlength=len(words)))])
    holds = count[np.minimum(block.at + window - phrase + 1, len(words))] > count[block.at]
    keys, first = np.unique(block.keys[holds], return_index=True)
    return pa.table({"key": keys, "doc_id": block.ids[block.doc[holds][first]]})


def _without_repeats(docs: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """The documents of a block with the words that stay; ``later`` has the keys that an earlier block's document holds."""
    block = _Block(docs, window)
    words = block.words
    order = np.argsort(block.keys, kind="stable")
    rank = np.arange(len(order))
    if (block.ids[1:] == block.ids[:-1]).any():  # rows with one id count as one document: compare id, then start
        start = block.at - words.first[block.doc]
        by_place = np.lexsort((start, block.ids[block.doc]))
        place = np.stack([block.ids[block.doc], start])[:, by_place]
        rank[by_place] = np.concatenate([[0], np.cumsum((place[:, 1:] != place[:, :-1]).any(0))])[: len(by_place)]
        order = np.lexsort((rank, block.keys))
    keys = block.keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    repeated = np.empty(len(keys), bool)
    repeated[order] = rank[order] > rank[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else []
    # In the block's first document the window goes too if another block has it in an earlier one.
    repeated |= np.isin(block.keys, later.column("key").to_numpy())
    edge = np.bincount(block.at[repeated], minlength=len(words) + window) - np.bincount(block.at[repeated] + window, minlength=len(words) + window)
    gone = np.cumsum(edge)[: len(words)] > 0
    removed = np.concatenate([[0], np.cumsum(gone)])
    texts = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if a == b:
            texts.append(b"")
        elif removed[a] == removed[b]:
            texts.append(words.buffer[words.starts[a] : words.ends[b - 1]])
        else:
            stays = np.concatenate([[False], ~gone[a:b], [False]])
            turns = np.flatnonzero(stays[1:] != stays[:-1]) + a
            texts.append(b" ".join(words.buffer[words.starts[p] : words.ends[q - 1]] for p, q in turns.reshape(-1, 2).tolist()))
    made = {"kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": words.sizes, "n_removed": removed[words.first[1:]] - removed[words.first[:-1]]}
    out = block.docs.drop_columns(["_block"])
    for name, column in made.items():
        out = out.append_column(name, pa.array(column))
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 20, phrase: int = 8, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``; such columns of ``docs`` are replaced.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a
    document with a smaller ``doc_id``, or in the same one further up. Runs are judged on the
    texts as given. The words that stay are joined by single spaces. A null or empty text has
    no words and keeps an empty text. Rows with the same ``doc_id`` count as the same
    document, so exact copies of a row all stay; a null id comes before all others.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(1 + size // block_bytes)
    block_of = lambda doc_id: F.pmod(F.xxhash64(F.coalesce(doc_id, F.lit(_NO_ID))), blocks).cast("int")
    dealt = docs.withColumn("_block", block_of(F.col("doc_id")))

    phrases = dealt.select(F.col("_block").alias("block"), "text").mapInArrow(lambda b: _phrases(b, window, phrase), "block int, key long")
    places = F.count("*").over(Window.partitionBy("key"))
    recurring = phrases.withColumn("places", places).where("places > 1").select("block", "key")

    seen = dealt.groupBy("_block").cogroup(recurring.groupBy("block")).applyInArrow(lambda a, b: _candidates(a, b, window, phrase), "key long, doc_id long")
    first = F.min("doc_id").over(Window.partitionBy("key"))
    later = seen.withColumn("first", first).where("doc_id > first").select(block_of(F.col("doc_id")).alias("block"), "key")

    shape = docs.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return dealt.groupBy("_block").cogroup(later.groupBy("block")).applyInArrow(lambda a, b: _without_repeats(a, b, window), shape)


def deduplicate_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many of them went as repeats, and a digest of the text that stays."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

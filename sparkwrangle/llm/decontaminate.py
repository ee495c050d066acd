"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items that share a run of words are compared by tiling: the
longest run of equal words that touches no marked word is marked in both, again and again,
down to the shortest length that counts. Passages in another order still cover the item.
Runs of each length are found by running Karp-Rabin hashes and then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.words import Words, power_tables, as_bytes, grams, slices
from sparkwrangle.sources.tables import table_path


class _Runs:
    """Karp-Rabin hashes of all runs of any one length in a list of word hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power, self.inverse = power_tables(len(words) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.power[: len(words)], dtype=np.uint64)])
        self.free = np.ones(len(words), np.int64)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the free runs start, and their hashes."""
        taken = np.concatenate([[0], np.cumsum(1 - self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]


def _longest(a: _Runs, b: _Runs, least: int, most: int) -> int:
    """The length of the longest free run that both hold, by bisection; 0 if none has ``least`` words."""
    low, high = least - 1, most
    while low < high:
        middle = (low + high + 1) // 2
        if np.isin(b.of(middle)[1], a.of(middle)[1]).any():
            low = middle
        else:
            high = middle - 1
    return low if low >= least else 0


def greedy_tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(start in item, start in document, words)`` of the tiles, longest first, on ties the earliest."""
    a, b, tiles = _Runs(item), _Runs(doc), []
    length = min(len(item), len(doc)) + 1
    while length := _longest(a, b, least, length - 1):
        at, keys = a.of(length)
        there, other = b.of(length)
        hit = np.isin(other, keys)
        places: dict[int, list[int]] = {}
        for j, key in zip(there[hit].tolist(), other[hit].tolist()):
            places.setdefault(key, []).append(j)
        for i, key in zip(at.tolist(), keys.tolist()):
            if not a.free[i : i + length].all():
                continue
            for j in places.get(key, ()):
                if b.free[j : j + length].all() and (item[i : i + length] == doc[j : j + length]).all():
                    a.free[i : i + length] = b.free[j : j + length] = 0
                    tiles.append((i, j, length))
                    break
    return tiles


_FOUND = "doc_id long, item_id long, item_words int, covered_words int, coverage double, tiles array<struct<item_at:int,doc_at:int,words:int>>"


def _search(docs: DataFrame, items: pd.DataFrame, coverage: float, least: int) -> DataFrame:
    tokens = Words(as_bytes(pa.array(items["text"], pa.string())), lower=True)
    hashes = tokens.hashes()
    need = np.minimum(tokens.sizes, least)  # a shorter item must occur whole
    seeds_of = {}
    for k in np.unique(need[need > 0]).tolist():
        seeds = grams(hashes, k)
        owner = tokens.text_of_word()[: len(seeds)]
        usable = np.flatnonzero(tokens.inside(k) & (need[owner] == k))
        order = usable[np.argsort(seeds[usable], kind="stable")]
        seeds_of[k] = seeds[order], owner[order]
    each = [hashes[a:b] for a, b in zip(tokens.first, tokens.first[1:])]
    ids = items["item_id"].tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int32()), ("covered_words", pa.int32()), ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([("item_at", pa.int32()), ("doc_at", pa.int32()), ("words", pa.int32())])))])
        for batch in slices(batches):
            words = Words(as_bytes(batch.column("text")), lower=True)
            own = words.hashes()
            pairs, out = set(), []
            for k, (seeds, owner) in seeds_of.items():
                here = grams(own, k)
                low, high = np.searchsorted(seeds, here), np.searchsorted(seeds, here, side="right")
                at = np.flatnonzero((high > low) & words.inside(k))
                doc = words.text_of_word()[at]
                pairs |= {(d, o) for d, a, b in zip(doc.tolist(), low[at].tolist(), high[at].tolist()) for o in owner[a:b].tolist()}
            for d, o in sorted(pairs):
                tiles = greedy_tiles(each[o], own[words.first[d] : words.first[d + 1]], int(need[o]))
                covered = sum(t[2] for t in tiles)
                if covered >= coverage * len(each[o]):
                    named = [{"item_at": i, "doc_at": j, "words": n} for i, j, n in tiles]
                    out.append({"doc_id": batch.column("doc_id")[d].as_py(), "item_id": ids[o], "item_words": len(each[o]), "covered_words": covered, "coverage": covered / len(each[o]), "tiles": named})
            yield pa.RecordBatch.from_pylist(out, schema)

    return docs.select("doc_id", "text").mapInArrow(run, _FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5, block_bytes: int = 8 << 20) -> DataFrame:
    """A row for each document and benchmark item of which tiles cover at least ``coverage``.

    Words are compared without regard to the case of A to Z, over whole texts. Items go to
    the workers in blocks of about ``block_bytes``, each block searched in all documents, so
    the memory needed doesn't grow with the benchmark. Tiles have at least ``least`` words;
    an item of fewer words is found where it occurs whole. Null and empty texts match
    nothing. Repeated benchmark rows count once; repeated documents are each reported.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, items.where(block == k).orderBy("item_id", "text").toPandas(), coverage, least) for k in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def leaked_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they cover."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return find_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))

"""Exact search for the vectors with the highest inner products, by histograms of all scores.

Every query is scored against every vector, in blocks. Each block counts its scores in a
histogram per query; added up over all blocks, the counts tell which bin holds the k-th highest
score, and the next round looks into that bin alone, until bins are one score wide. A last round
keeps what lies above the k-th score, and of what ties with it the smallest ids. So the scores
themselves are never stored or sorted, and no list of candidates can be too short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.sources.tables import table_path
from sparkwrangle.sources.workspace import Workspace

_BINS = 256
_QUERIES, _VECTORS = 4000, 8000  # in one block, about
_TILE = 1 << 22  # scores held at once
_LARGEST = 2**24  # of a component, so that a score of up to 2**14 components fits a long


def _matrix(lists: pa.ListArray, exact: bool) -> np.ndarray:
    """One row per vector; a shorter vector ends in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.float64 if exact else np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tiles(asked: pa.Table, found: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``(queries, scores, own)``: integer scores of a few queries with all vectors, and which are the query's own."""
    lists = [t.column("v").combine_chunks() for t in (asked, found)]
    longest = min(int(np.diff(x.offsets.to_numpy()).max(initial=0)) for x in lists)
    largest = max(int(np.abs(x.flatten().to_numpy()).max(initial=0)) for x in lists)
    exact = largest * largest * longest < 2**53  # so doubles hold every sum, and are much faster
    q, x = _matrix(lists[0], exact)[:, :longest], _matrix(lists[1], exact)[:, :longest].T
    query, ids = asked.column("query_id").to_numpy(), found.column("vec_id").to_numpy()
    step = max(1, _TILE // max(len(ids), 1))
    for a in range(0, len(query), step):
        some = slice(a, a + step)
        yield some, q[some] @ x, query[some, None] == ids


def _count(asked: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """``(query_id, bin, n)``, from the highest bin down to the one with this block's own k-th score.

    The k-th score of all blocks is no lower than that of one, so lower bins can't hold it.
    """
    out = []
    if asked.num_rows and found.num_rows:
        low, width, above = (asked.column(c).to_numpy()[:, None] for c in ("low", "width", "above"))
        for some, scores, own in _tiles(asked, found):
            at = np.floor((scores - low[some]) / (width[some] // _BINS)).astype(np.int64)
            used = ~own & (at >= 0) & (at < _BINS)
            row = np.broadcast_to(np.arange(len(at))[:, None], at.shape)
            bins = np.bincount(row[used] * _BINS + at[used], minlength=len(at) * _BINS).reshape(-1, _BINS)
            higher = np.cumsum(bins[:, ::-1], 1)[:, ::-1] - bins
            i, j = np.nonzero((bins > 0) & (higher < k - above[some]))
            out.append((asked.column("query_id").to_numpy()[some][i], j, bins[i, j]))
    query, at, n = (np.concatenate(x) for x in zip(*out)) if out else np.zeros((3, 0), np.int64)
    return pa.table({"query_id": query.astype(np.int64), "bin": at.astype(np.int64), "n": n.astype(np.int64)})


def _keep(asked: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """``(query_id, vec_id, score)``: the scores from the k-th on (``low``), ties only as far as they can be needed."""
    out = []
    if asked.num_rows and found.num_rows:
        ids, low = found.column("vec_id").to_numpy(), asked.column("low").to_numpy()[:, None]
        for some, scores, own in _tiles(asked, found):
            i, j = np.nonzero((scores >= low[some]) & ~own)
            score = scores[i, j].astype(np.int64)
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < k
            out.append((asked.column("query_id").to_numpy()[some][i[first]], ids[j[first]], score[first]))
    query, vec, score = (np.concatenate(x) for x in zip(*out)) if out else np.zeros((3, 0), np.int64)
    return pa.table({"query_id": query.astype(np.int64), "vec_id": vec.astype(np.int64), "score": score.astype(np.int64)})


def search_top(vectors: DataFrame, asks: Column, space: Workspace, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of all ``(vec_id, embedding)`` for each row where ``asks`` holds.

    Components x count as ``floor(scale * x)``, so scores are whole numbers; ties go to the smaller
    ``vec_id``. A query is not compared with rows of its own id; with fewer than ``k`` others, all are
    returned. Vectors that are null, or have a null, non-finite or very large component (over 2**24
    when scaled), and rows without an id take no part. A shorter vector counts as ending in zeros.
    An id on several rows asks once, with the smallest of its vectors, and can be found on each.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= _LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<int>").alias("v"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = space.write_and_read(rows, "vectors")
    length = F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x.cast("long") * x)
    n, asking, most = rows.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    most, rounds = most or 0, 1
    while _BINS**rounds < 2 * most + 1:  # no score lies beyond the longest vector's product with itself
        rounds += 1

    query_blocks, vector_blocks = 1 + asking // _QUERIES, 1 + n // _VECTORS
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    found = rows.select("vec_id", "v", deal("vec_id", vector_blocks).alias("block"), every(query_blocks).alias("part")).groupBy("part", "block")

    def scored(asked: DataFrame, work, shape: str) -> DataFrame:
        sent = asked.withColumns({"part": deal("query_id", query_blocks)}).withColumn("block", every(vector_blocks))
        return sent.groupBy("part", "block").cogroup(found).applyInArrow(lambda a, b: work(a, b, k), shape)

    asked = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))
    asked = asked.select("*", F.lit(-most).alias("low"), F.lit(_BINS**rounds).alias("width"), F.lit(0).cast("long").alias("above"))
    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    for step in range(rounds):
        bins = scored(asked, _count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        bins = bins.withColumn("so_far", F.sum("n").over(down)).join(asked.select("query_id", "above"), "query_id")
        # The bin that holds the k-th score; with fewer scores in all, the lowest.
        reached = F.when(F.col("above") + F.col("so_far") >= k, F.struct("bin", (F.col("so_far") - F.col("n")).alias("over")))
        lowest = F.min(F.struct("bin", (F.col("so_far") - F.col("n")).alias("over")))
        chosen = bins.groupBy("query_id").agg(F.coalesce(F.max(reached), lowest).alias("c"))
        width = F.floor(F.col("width") / _BINS)
        asked = asked.join(chosen, "query_id").select("query_id", "v", (F.col("low") + F.col("c.bin") * width).alias("low"), width.alias("width"), (F.col("above") + F.col("c.over")).alias("above"))
        asked = space.write_and_read(asked, f"bounds-{step}")
    best = scored(asked, _keep, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", "embedding")
    return search_top(vectors, F.col("vec_id") % 20 == 0, Workspace(spark, "nearest-embeddings"))

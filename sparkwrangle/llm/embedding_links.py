"""Near-duplicate embeddings, linked by cosine.

Vectors are turned by a random rotation and stored as one bit per dimension with a
correction factor. From a stored code and an exact vector follows an unbiased estimate of
their inner product with a bound on its error; only pairs whose bound reaches the wanted
cosine are recomputed, in double precision.

Vectors are compared where they agree in a bucket: a few signs of further rotations, in
enough independent bands that a pair at the wanted cosine is missed with a probability of
at most ``miss``. A bucket of many vectors is cut into blocks, and each pair of blocks is a
task of its own, so no vector or partner is left out for the size of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.graph import connected_components
from sparkwrangle.sources.tables import table_path
from sparkwrangle.sources.workspace import Workspace

_TASK = 3000  # vectors compared in one task, about


def rotations(dimensions: int, columns: int, seed: int) -> np.ndarray:
    """Columns of random orthonormal bases, as many as asked for."""
    rng = np.random.default_rng(seed)
    bases = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-columns // dimensions))]
    return np.hstack(bases)[:, :columns]


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def estimates(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, sure: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded unit vectors (rows) with exact turned ones, and the bounds of their errors.

    ``factors`` are the inner products of each vector with its own code. The bound is
    ``sure`` standard deviations.
    """
    d = turned.shape[1]
    estimate = (codes @ turned.T) / (np.sqrt(d) * factors[:, None])
    return estimate, sure * np.sqrt(np.maximum(1 - factors**2, 0) / max(d - 1, 1)) / factors


def _link(group: pa.Table, basis: np.ndarray, cosine: float) -> pa.Table:
    """``(a, b, key, links)``: each vector, a vector of its component here, and the rows it links with."""
    n = group.num_rows
    place = np.lexsort([group.column(c).to_numpy() for c in ("vec_id", "bucket", "band")])
    group = group.take(place)
    ids, band, bucket, part, copies = (group.column(c).to_numpy() for c in ("vec_id", "band", "bucket", "part", "copies"))
    buckets = _matrix(group.column("buckets"), n)
    x = _matrix(group.column("vector"), n).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = (x @ basis).astype(np.float32)
    packed = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(n, -1)
    codes = np.unpackbits(packed, axis=1, count=x.shape[1]).astype(np.float32) * 2 - 1
    factors = group.column("factor").to_numpy()
    root, links = np.arange(n), np.zeros(n, np.int64)
    edges = np.flatnonzero((np.diff(band) != 0) | (np.diff(bucket) != 0)) + 1
    for a, b in zip([0, *edges], [*edges, n]):
        both = len(np.unique(part[a:b])) > 1
        for low in range(a, b if b - a > 1 else a, 512):
            high = min(low + 512, b)
            estimate, error = estimates(codes[low:high], factors[low:high], turned[low:b])
            i, j = np.nonzero(estimate + error[:, None] >= cosine)
            i, j = i + low, j + low
            near = (j > i) & ((part[i] != part[j]) | (not both))
            i, j = i[near], j[near]
            for k in range(0, len(i), 100_000):
                p, q = i[k : k + 100_000], j[k : k + 100_000]
                hit = np.einsum("nd,nd->n", x[p], x[q]) >= cosine
                p, q = p[hit], q[hit]
                # A pair that meets in an earlier band was counted there.
                fresh = ~(buckets[p][:, : band[a]] == buckets[q][:, : band[a]]).any(1)
                p, q = p[fresh], q[fresh]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                while len(p):  # the smallest place spreads over each component
                    lowest = np.minimum(root[p], root[q])
                    if (root[p] == root[q]).all():
                        break
                    top = np.concatenate([root[p], root[q]])
                    np.minimum.at(root, top, np.tile(lowest, 2))
                    while (root[root] != root).any():
                        root = root[root]
    told = (links > 0) | (root != np.arange(n))
    return pa.table({"a": ids[told], "b": ids[root[told]], "key": group.column("key").to_numpy()[told], "links": links[told]})


def _links(same: DataFrame, d: int, total: int, space: Workspace, cosine: float, miss: float, seed: int) -> DataFrame:
    """What ``_link`` finds among different vectors ``(vec_id, embedding, copies)`` of length ``d``; ``total`` is about their number."""
    agree = 1 - np.arccos(cosine) / np.pi
    bits = int(np.clip(np.log2(max(total, 1) / 64), 4, 30))
    bands = int(np.ceil(np.log(miss) / np.log(1 - agree**bits)))
    basis, more = rotations(d, d, seed), rotations(d, bits * bands, seed + 1)
    powers = 1 << np.arange(bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), batch.num_rows).astype(float)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            turned = x @ basis
            codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
            factors = np.abs(turned).sum(1) / np.sqrt(d)
            signs = ((x @ more) > 0).reshape(len(x), bands, bits)
            buckets = (signs * powers).sum(2).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * bands, buckets.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors), lists], [*batch.schema.names, "code", "factor", "buckets"])

    coded = same.select("vec_id", F.xxhash64("embedding").alias("key"), "copies", F.col("embedding").cast("array<float>").alias("vector"))
    coded = space.write_and_read(coded.mapInArrow(encode, "vec_id long, key long, copies long, vector array<float>, code binary, factor double, buckets array<int>"), f"codes-{d}")
    spots = coded.select("vec_id", "key", F.posexplode("buckets").alias("band", "bucket"))
    sizes = spots.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    tasks = F.lit(1 + total * bands // _TASK)
    blocks = F.ceil(F.col("size") / (_TASK // 2)).cast("int")
    large = F.col("size") > _TASK
    dealt = spots.join(sizes, ["band", "bucket"]).withColumn("part", F.when(large, F.pmod(F.xxhash64("vec_id", "key"), blocks)).otherwise(0).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.when(large, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.lit(0)))))
    task = F.when(large, F.concat_ws("-", "band", "bucket", F.least("part", "other"), F.greatest("part", "other"))).otherwise(F.pmod(F.xxhash64("band", "bucket"), tasks).cast("string"))
    rows = dealt.select("vec_id", "key", "band", "bucket", "part", task.alias("task")).join(coded, ["vec_id", "key"])
    found = rows.groupBy("task").applyInArrow(lambda t: _link(t, basis, cosine), "a long, b long, key long, links long")
    return space.write_and_read(found, f"links-{d}")


def link_embeddings(vectors: DataFrame, space: Workspace, cosine: float = 0.9, miss: float = 0.002, seed: int = 11) -> DataFrame:
    """``vectors`` of ``(vec_id, embedding)`` with ``n_links``, ``component_id`` and ``kept``; such columns are replaced.

    Vectors link at a cosine of at least ``cosine``. The component is the smallest ``vec_id``
    reachable by links, and ``kept`` marks the vector that bears it. Null and zero vectors
    and those with null or non-finite components link with nothing. Vectors of each length
    are compared among themselves. Equal vectors are compared once and all link with each
    other. Rows with the same ``vec_id`` share its component; a null id keeps a null component.
    """
    vectors = vectors.drop("n_links", "component_id", "kept")
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False)) & F.col("vec_id").isNotNull()
    sound = vectors.where(usable).select("vec_id", "embedding")
    lengths = sound.groupBy(F.size("embedding").alias("d")).count().orderBy("d").collect()
    if not lengths:
        return vectors.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id"), "kept": F.col("vec_id").isNotNull()})
    key = F.xxhash64("embedding")
    same = sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    each = [_links(same.where(F.size("embedding") == r["d"]), r["d"], r["count"], space, cosine, miss, seed) for r in lengths]
    found = reduce(DataFrame.unionByName, each)

    members = sound.join(same.withColumnRenamed("vec_id", "node"), "embedding").select("vec_id", key.alias("key"), "node", "copies").distinct()
    edges = found.select("a", "b").unionByName(members.select(F.col("vec_id").alias("a"), F.col("node").alias("b")))
    components = connected_components(edges, space, "linked").withColumnRenamed("id", "vec_id")
    counts = found.groupBy(F.col("a").alias("node"), "key").agg(F.sum("links").alias("links"))
    per_row = members.join(counts, ["node", "key"], "left").select("vec_id", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    per_row, components = per_row.withColumnRenamed("key", "_key"), components.withColumnRenamed("component", "_component")
    out = vectors.withColumn("_key", F.when(usable, key)).join(per_row, ["vec_id", "_key"], "left").join(components, "vec_id", "left")
    component = F.coalesce("_component", "vec_id")
    return out.select(*vectors.columns, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def near_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: how many others lie close to it, its component, and whether it stands for it."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", "embedding")
    return link_embeddings(vectors, Workspace(spark, "near-embeddings")).drop("embedding")

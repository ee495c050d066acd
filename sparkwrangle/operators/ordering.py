"""Order-dependent operators: dedup, numbering, head and tail, samples, top-k, merges.

Order always comes from explicit columns; nothing relies on the physical order of
rows. Global numbering never pulls all rows into one task: rows are range
partitioned on the order, numbered inside each partition, and shifted by the
sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.sources.workspace import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order_by, start: int = 1, name: str = "rn", partitions: int | None = None) -> DataFrame:
    """``enumerate(rows, start)`` in a total order over the whole table.

    The table is range partitioned on the order and sorted within partitions; each
    row's id then encodes (partition, position in partition). The result is
    checkpointed so ids stay fixed if a task is retried, and the per-partition
    counts (one row per partition, so small by construction) become broadcast
    offsets.
    """
    order = _cols(order_by)
    shared_root(df.sparkSession)
    n = partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_id = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = with_id.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_off")
    out = with_id.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + local + F.lit(start)).drop("_pid", "_off", "_mid")


def dedup_keep_first(df: DataFrame, keys, order_by, removed: str | None = "removed") -> DataFrame:
    """First row per key in ``order_by``; optionally the number of other rows of the key.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeats are dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    out = df.withColumn("_rn", F.row_number().over(w))
    if removed:
        out = out.withColumn(removed, F.count("*").over(Window.partitionBy(*keys)) - 1)
    return out.filter(F.col("_rn") == 1).drop("_rn")


def head_rows(df: DataFrame, order_by, n: int = 5, pos: str = "pos") -> DataFrame:
    """``head(n)``: the first n rows with their 1-based position (a top-k, no full sort)."""
    order = _cols(order_by)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5, pos: str = "pos") -> DataFrame:
    """``tail(n)``: the last n rows in ascending order (nulls last), positions 1..n.

    Takes column names; the reversed order selects the bottom n as a top-k.
    """
    names = [order_by] if isinstance(order_by, str) else list(order_by)
    flipped = [F.col(c).desc_nulls_first() for c in names]
    bottom = df.orderBy(*flipped).limit(n)
    return bottom.withColumn(pos, F.row_number().over(Window.orderBy(*_cols(names))))


def hash_order(keys, seed: int) -> Column:
    """A reproducible pseudo-random order: a 64-bit hash of the seed and the keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def sample_rows(df: DataFrame, keys, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed.

    Rows are ranked by a hash of (seed, key) and the n smallest kept, a top-k
    with map-side pre-selection. Keys must be unique.
    """
    h = hash_order(keys, seed)
    keys_l = [keys] if isinstance(keys, str) else list(keys)
    return df.withColumn("_h", h).orderBy("_h", *keys_l).limit(n).drop("_h")


def _round_half_even(x: float) -> int:
    return int(round(x))


def sample_fraction(df: DataFrame, keys, frac: float, seed: int, accuracy: int = 100_000) -> DataFrame:
    """Exactly ``round(frac * N)`` rows (half to even), the same for the same seed.

    A first aggregate pass returns N and an approximate hash quantile a little above
    ``frac``; the rank error of ``percentile_approx`` is at most N / accuracy, so the
    margin guarantees the pre-filter keeps at least the wanted rows. Only those
    candidates are then numbered in hash order.
    """
    if not 0 <= frac <= 1:
        raise ValueError("frac must be within [0, 1]")
    keys_l = [keys] if isinstance(keys, str) else list(keys)
    hashed = df.withColumn("_h", hash_order(keys_l, seed))
    q = min(1.0, frac + 4.0 / accuracy)
    row = hashed.agg(F.count("*").alias("n"), F.percentile_approx("_h", q, accuracy).alias("t")).first()
    total, threshold = row["n"], row["t"]
    k = _round_half_even(frac * total)
    if k == 0 or total == 0:
        return df.limit(0)
    order = [F.col("_h").asc(), *[F.col(c).asc_nulls_last() for c in keys_l]]
    candidates = hashed if q >= 1.0 else hashed.filter(F.col("_h") <= F.lit(threshold))
    numbered = number_rows(candidates, order, name="_rn")
    if q < 1.0 and numbered.count() < k:
        # The margin covers the sketch's rank error; should it ever fall short, number all rows.
        numbered = number_rows(hashed, order, name="_rn")
    return numbered.filter(F.col("_rn") <= k).drop("_rn", "_h")


def sort_positions(df: DataFrame, order_by, pos: str = "pos") -> DataFrame:
    """Stable multi-key sort with mixed directions, each row tagged with its 1-based position."""
    return number_rows(df, order_by, start=1, name=pos)


def most_common(df: DataFrame, col: str, n: int, first_seen: str, count: str = "n", rank: str = "rank") -> DataFrame:
    """``Counter.most_common(n)``; ties go to the value seen first, then the smaller value."""
    counts = df.groupBy(col).agg(F.count("*").alias(count), F.min(first_seen).alias("_first"))
    order = [F.col(count).desc(), F.col("_first").asc_nulls_last(), F.col(col).asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order))).drop("_first")


def merge_ordered(a: DataFrame, b: DataFrame, order_by: Sequence, side: str = "side", labels=("a", "b"), pos: str = "pos") -> DataFrame:
    """Merge two sources into one timeline; the left source goes first on ties.

    ``order_by`` names columns both sides share; the side tag sorts between the
    first column (the time) and the rest.
    """
    tagged = a.withColumn(side, F.lit(labels[0])).unionByName(b.withColumn(side, F.lit(labels[1])))
    cols = list(order_by)
    order = [cols[0], side, *cols[1:]]
    return number_rows(tagged, order, start=1, name=pos)

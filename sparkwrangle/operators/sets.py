"""Set and multiset operations over key columns.

Most of them rest on one plan, the membership mask: tag each side's keys with a
bit, union them and OR the bits per key. That takes one keyed shuffle with a
partial aggregate on each side, and it treats NULL as an ordinary key, as a
Python set does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


Side = DataFrame | tuple[DataFrame, Column]


def membership_mask(sides: Sequence[Side], keys, name: str = "mask") -> DataFrame:
    """One row per key present on any side; bit ``i`` of ``mask`` says it is on side ``i``.

    A side is a DataFrame, or one with a condition on its rows. Sides that share a
    DataFrame are told apart in a single scan of it.
    """
    keys = _keys(keys)
    tables: dict[int, tuple[DataFrame, list[tuple[Column, int]]]] = {}
    for i, side in enumerate(sides):
        df, rows = side if isinstance(side, tuple) else (side, F.lit(True))
        tables.setdefault(id(df), (df, []))[1].append((rows, 1 << i))
    tagged = []
    for df, parts in tables.values():
        wanted = reduce(lambda a, b: a | b, [rows for rows, _ in parts])
        bits = reduce(lambda a, b: a.bitwiseOR(b), [F.when(rows, F.lit(bit)).otherwise(F.lit(0)) for rows, bit in parts])
        tagged.append(df.filter(wanted).select(*keys, bits.alias(name)))
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    return union.groupBy(*keys).agg(F.bit_or(name).alias(name))


def distinct_keys(df: DataFrame, keys) -> DataFrame:
    """``set(xs)``."""
    return df.select(*_keys(keys)).distinct()


def union_keys(*sides: Side, keys) -> DataFrame:
    """Keys present on any side."""
    return membership_mask(sides, keys).drop("mask")


def intersect_keys(*sides: Side, keys) -> DataFrame:
    """Keys present on every side."""
    m = membership_mask(sides, keys)
    return m.filter(F.col("mask") == (1 << len(sides)) - 1).drop("mask")


def except_keys(a: Side, b: Side, keys, strict: bool = False) -> DataFrame:
    """Keys of ``a`` absent from ``b`` (NULL keys compare equal, unlike ``left_anti``).

    With ``strict`` a key of ``b`` that ``a`` lacks raises, like ``set.remove``.
    """
    m = membership_mask([a, b], keys)
    left = F.col("mask") == 1
    if strict:
        left = F.when(F.col("mask") == 2, F.raise_error(F.lit("key to remove is absent")).cast("boolean")).otherwise(left)
    return m.filter(left).drop("mask")


def symmetric_difference(a: Side, b: Side, keys, labels=("a", "b"), side: str = "side") -> DataFrame:
    """Keys on exactly one side, labelled with that side."""
    m = membership_mask([a, b], keys)
    return m.filter(F.col("mask") != 3).select(
        *_keys(keys), F.when(F.col("mask") == 1, labels[0]).otherwise(labels[1]).alias(side)
    )


def set_relations(a: DataFrame, b: DataFrame, keys) -> DataFrame:
    """One row: sizes, subset both ways, and disjointness of the two key sets."""
    m = membership_mask([a, b], keys)
    agg = m.agg(
        F.count_if(F.col("mask").bitwiseAND(1) == 1).alias("a_count"),
        F.count_if(F.col("mask").bitwiseAND(2) == 2).alias("b_count"),
        F.count_if(F.col("mask") == 1).alias("_a_only"),
        F.count_if(F.col("mask") == 2).alias("_b_only"),
        F.count_if(F.col("mask") == 3).alias("_both"),
    )
    return agg.select(
        "a_count",
        "b_count",
        (F.col("_a_only") == 0).alias("a_subset_b"),
        (F.col("_b_only") == 0).alias("b_subset_a"),
        (F.col("_both") == 0).alias("disjoint"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys, name: str = "change") -> DataFrame:
    """Per key in either snapshot: 'added', 'removed' or 'unchanged' (values not compared)."""
    m = membership_mask([old, new], keys)
    label = (
        F.when(F.col("mask") == 2, "added").when(F.col("mask") == 1, "removed").otherwise("unchanged")
    )
    return m.select(*_keys(keys), label.alias(name))


def reconcile(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Distinct source and target counts, matched, missing and extra keys, and the match rate."""
    m = membership_mask([source, target], keys)
    agg = m.agg(
        F.count_if(F.col("mask").bitwiseAND(1) == 1).alias("source_count"),
        F.count_if(F.col("mask").bitwiseAND(2) == 2).alias("target_count"),
        F.count_if(F.col("mask") == 3).alias("matched"),
        F.count_if(F.col("mask") == 1).alias("missing"),
        F.count_if(F.col("mask") == 2).alias("extra"),
    )
    rate = F.bround(F.try_divide(F.col("matched") * 100.0, F.col("source_count")), 2)
    return agg.withColumn("match_rate", F.when(F.col("source_count") > 0, rate).cast("double"))


def combine_counts(a: DataFrame, b: DataFrame, keys, count: str = "n", ops=("add", "subtract", "min", "max")) -> DataFrame:
    """Counter arithmetic per key; a missing side counts 0 and results of 0 or less are dropped."""
    keys = _keys(keys)
    sides = a.select(*keys, F.col(count).alias("_a"), F.lit(0).cast("bigint").alias("_b")).unionByName(
        b.select(*keys, F.lit(0).cast("bigint").alias("_a"), F.col(count).alias("_b"))
    )
    both = sides.groupBy(*keys).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return combine_count_columns(both, keys, "_a", "_b", count, ops)


def combine_count_columns(both: DataFrame, keys, a: str, b: str, count: str = "n", ops=("add", "subtract", "min", "max")) -> DataFrame:
    """``combine_counts`` for two counters that one table already holds side by side."""
    keys = _keys(keys)
    exprs = {
        "add": F.col(a) + F.col(b),
        "subtract": F.col(a) - F.col(b),
        "min": F.least(a, b),
        "max": F.greatest(a, b),
    }
    results = F.array(*[F.struct(F.lit(op).alias("op"), exprs[op].alias(count)) for op in ops])
    out = both.select(*keys, F.inline(results))
    return out.filter(F.col(count) > 0).select("op", *keys, count)


def apply_count_deltas(base: DataFrame, delta: DataFrame, keys, count: str = "n", sign: int = -1) -> DataFrame:
    """``Counter.update`` (sign 1) or ``Counter.subtract`` (sign -1); zero and negative counts stay."""
    keys = _keys(keys)
    signed = base.select(*keys, F.col(count)).unionByName(
        delta.select(*keys, (F.col(count) * F.lit(sign)).alias(count))
    )
    return signed.groupBy(*keys).agg(F.sum(count).alias(count))


def expand_counts(df: DataFrame, count: str, unit: str = "unit") -> DataFrame:
    """``Counter.elements()``: repeat each row ``count`` times, numbered 1..count; nothing for
    counts of 0 or less or NULL."""
    kept = df.filter(F.col(count) > 0)
    return kept.withColumn(unit, F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))))


_PAIRS = 100_000  # of partitions, compared in one task, about


def partition_overlap(df: DataFrame, partition: str, key: str, names=("part_a", "part_b"), count: str = "shared") -> DataFrame:
    """Pairs of partitions sharing keys, with the number of distinct shared keys.

    Keys present in the same set of partitions contribute alike to every pair of
    that set, so keys are first grouped by an order-independent hash of their
    partition set. Only one row per distinct set is then paired, which keeps a
    key found in every partition (a header line, say) from multiplying work per key.
    Partitions are dealt into blocks, and each pair of blocks is paired and counted
    in one task, so that a set of very many partitions is spread over tasks too.
    """
    pairs = df.select(key, partition).distinct()
    h = F.xxhash64(partition)
    sig = pairs.groupBy(key).agg(
        F.sum(h.cast("decimal(38,0)")).alias("_s"), F.bit_xor(h).alias("_x"), F.count("*").alias("_c")
    ).filter(F.col("_c") > 1)
    group = ["_s", "_x", "_c"]
    found = sig.select(*group).distinct().agg(F.sum(F.col("_c").cast("double") * F.col("_c") / 2)).first()[0] or 0
    blocks = 1 + int((found / _PAIRS) ** 0.5)
    members = pairs.join(sig, key).groupBy(*group, F.col(partition).alias("_p")).agg(F.count("*").alias("_w"))
    members = members.withColumn("_own", F.pmod(F.xxhash64("_p"), F.lit(blocks)).cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    members = members.withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
    sides = [F.collect_list(F.when(F.col("_own") == F.col(c), F.col("_p"))).alias(side) for c, side in (("_i", "_a"), ("_j", "_b"))]
    met = members.repartition(blocks**2, "_i", "_j").groupBy("_i", "_j", *group, "_w").agg(*sides)
    met = met.select("_i", "_j", "_w", "_b", F.explode("_a").alias("_a")).withColumn("_b", F.explode("_b"))
    met = met.filter((F.col("_i") != F.col("_j")) | (F.col("_a") < F.col("_b")))
    ordered = F.least("_a", "_b").alias(names[0]), F.greatest("_a", "_b").alias(names[1])
    return met.groupBy("_i", "_j", *ordered).agg(F.sum("_w").alias(count)).drop("_i", "_j")

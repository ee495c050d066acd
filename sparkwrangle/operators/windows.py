"""Windows over ordered sequences per group.

A group may hold a large share of all rows (one customer or user dominating a
feed), so trailing frames and running sums are not computed with one window
partition per group. Rows are numbered in (group, order) across the whole table,
which range partitioning spreads evenly, and cut into fixed-size position
blocks. A trailing frame of n rows only needs the n - 1 rows before a block, so
those are copied into the block as context; running sums add a carry from the
earlier blocks of the same group. Each window partition is then one block of one
group, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.operators.ordering import _cols, number_rows

DEFAULT_BLOCK_ROWS = 1 << 20


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    keys = _list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{i}") for i, k in enumerate(keys)], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_r_{i}" for i in range(len(keys))])


def _list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def trailing_frame(
    df: DataFrame,
    by,
    order_by,
    n: int,
    aggs: Callable[[Window], dict[str, Column]],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add columns computed over each row's frame: itself and up to n - 1 earlier rows of its group.

    ``aggs(w)`` returns the new columns as window expressions over ``w``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    by = _list(by)
    if block_rows < n:
        block_rows = n
    pos = number_rows(df, [*_cols(by), *_cols(order_by)], start=0, name="_pos")
    blk = F.floor(F.col("_pos") / F.lit(block_rows)).cast("bigint")
    pos = pos.withColumn("_blk", blk)
    ctx = pos.filter(F.pmod(F.col("_pos"), F.lit(block_rows)) >= F.lit(block_rows - (n - 1))) if n > 1 else None
    rows = pos.withColumn("_ctx", F.lit(False))
    if ctx is not None:
        rows = rows.unionByName(ctx.withColumn("_blk", F.col("_blk") + 1).withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy("_blk", *by).orderBy("_pos").rowsBetween(-(n - 1), 0)
    out = rows.withColumns(aggs(w))
    return out.filter(~F.col("_ctx")).drop("_ctx", "_blk", "_pos")


def rolling_average(df: DataFrame, value: str, n: int, order_by, by, name: str = "avg", scale: int | None = 2, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing mean of the last n values per group (fewer at the start), rounded half-even."""
    def aggs(w):
        m = F.avg(value).over(w)
        return {name: F.bround(m, scale) if scale is not None else m}

    return trailing_frame(df, by, order_by, n, aggs, block_rows)


def trailing_buffer(df: DataFrame, value: str, n: int, order_by, by, name: str = "buffer", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``deque(maxlen=n)`` after each arrival: the last n values, oldest first."""
    return trailing_frame(df, by, order_by, n, lambda w: {name: F.collect_list(value).over(w)}, block_rows)


def running_sum(df: DataFrame, value: str, order_by, by, name: str = "running", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inclusive running total per group in order, without one task per group."""
    by = _list(by)
    pos = number_rows(df, [*_cols(by), *_cols(order_by)], start=0, name="_pos")
    pos = pos.withColumn("_blk", F.floor(F.col("_pos") / F.lit(block_rows)).cast("bigint"))
    w = Window.partitionBy("_blk", *by).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = pos.withColumn("_local", F.sum(value).over(w))
    totals = pos.groupBy("_blk", *by).agg(F.sum(value).alias("_t"))
    carry_w = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # Only the group that runs across a block's start has a carry there: at most one row per block.
    carry = totals.withColumn("_carry", F.sum("_t").over(carry_w)).filter(F.col("_carry").isNotNull()).drop("_t")
    out = null_safe_join(local, F.broadcast(carry), ["_blk", *by], "left")
    return out.withColumn(name, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).drop("_local", "_carry", "_blk", "_pos")


def count_ranges_with_sum(df: DataFrame, value: str, k: int, order_by, by, name: str = "ranges", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``subarray_sum(nums, k)`` per group: contiguous ranges whose values total ``k``.

    With prefix sums P (and P = 0 before the first row), a range (i, j] qualifies
    when P[j] - P[i] = k. For k = 0 that is a pair of equal prefixes, so the count
    is a sum of c * (c - 1) / 2 over equal-prefix groups, where the P before the first
    row is one more zero. Otherwise each prefix p
    at position j is matched against earlier prefixes equal to p - k through one
    running count per (group, prefix value). Values should be integers or decimals.
    """
    by = _list(by)
    pref = running_sum(df, value, order_by, by, name="_p", block_rows=block_rows)
    if k == 0:
        per_value = pref.groupBy(*by, "_p").agg(F.count("*").alias("_n"))
        per_value = per_value.withColumn("_c", F.col("_n") + F.when(F.col("_p") == 0, 1).otherwise(0))
        pairs = F.sum(F.col("_c") * (F.col("_c") - 1) / 2).cast("bigint")
        return per_value.groupBy(*by).agg(F.coalesce(pairs, F.lit(0).cast("bigint")).alias(name))
    groups = df.select(*by).distinct()
    numbered = number_rows(pref, [*_cols(by), *_cols(order_by)], start=1, name="_pos")
    have = numbered.select(*by, F.col("_p").alias("_v"), F.col("_pos"), F.lit(1).alias("_have"))
    zero = groups.select(*by, F.lit(0).cast(pref.schema["_p"].dataType).alias("_v"), F.lit(0).cast("bigint").alias("_pos"), F.lit(1).alias("_have"))
    want = numbered.select(*by, (F.col("_p") - F.lit(k)).alias("_v"), F.col("_pos"), F.lit(0).alias("_have"))
    events = have.unionByName(zero).unionByName(want)
    seen = running_sum(events, "_have", [F.col("_pos").asc(), F.col("_have").asc()], [*by, "_v"], name="_seen", block_rows=block_rows)
    sums = seen.filter(F.col("_have") == 0).groupBy(*by).agg(F.sum("_seen").cast("bigint").alias(name))
    out = null_safe_join(groups, sums, by, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def exact_medians(df: DataFrame, value: str, by, step: float, name: str = "median") -> DataFrame:
    """Exact median of the non-null values per group; groups without any are left out.

    Counts per bin of width ``step`` tell which bins hold the middle ranks, and only their
    rows are ranked, so no task sorts a whole group.
    """
    by = _list(by)
    binned = df.filter(F.col(value).isNotNull()).select(*by, value, F.floor(F.col(value) / step).alias("_bin"))
    sizes = binned.groupBy(*by, "_bin").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    sizes = sizes.withColumns({"_before": F.sum("_n").over(group.orderBy("_bin")) - F.col("_n"), "_all": F.sum("_n").over(group)})
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = sizes.filter((F.col("_before") + F.col("_n") >= low) & (F.col("_before") < high))
    rows = null_safe_join(binned, middle, [*by, "_bin"])
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*by, "_bin").orderBy(value))
    return rows.withColumn("_rank", rank).filter(F.col("_rank").between(low, high)).groupBy(*by).agg(F.avg(value).alias(name))


def longest_run(df: DataFrame, value: str, by, name: str = "longest", count: str = "distinct_values") -> DataFrame:
    """``longest_consecutive``: the longest run of consecutive integers per group, and the
    number of distinct values. Values are de-duplicated first (map-side), so each
    group holds at most its distinct values; islands are ``value - row_number``."""
    by = _list(by)
    d = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy("_v")
    islands = d.withColumn("_island", F.col("_v") - F.row_number().over(w))
    runs = islands.groupBy(*by, "_island").agg(F.count("*").alias("_len"))
    return runs.groupBy(*by).agg(F.max("_len").cast("int").alias(name), F.sum("_len").cast("int").alias(count))


Fold = tuple[Column, Callable[[Column], Column], Callable[[Column, Column], Column]]


def prefix_scan(df: DataFrame, folds: dict[str, Fold], order_by, by, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add, for each fold, what all rows before and after a row in its group come to.

    A fold is a value, an aggregate such as ``F.product`` or ``F.max`` and the operation that joins
    two of its results, which must be associative. ``name_before`` and ``name_after`` skip nulls like
    the aggregate and are null where there is nothing. A large group is folded block by block; one
    row per block then carries the result of the blocks on either side.
    """
    by = _list(by)
    pos = number_rows(df.withColumns({f"_v_{k}": value for k, (value, _, _) in folds.items()}), [*_cols(by), *_cols(order_by)], start=0, name="_pos")
    pos = pos.withColumn("_blk", F.floor(F.col("_pos") / F.lit(block_rows)).cast("bigint"))
    sides = {"before": (Window.unboundedPreceding, -1), "after": (1, Window.unboundedFollowing)}
    near, far = Window.partitionBy("_blk", *by).orderBy("_pos"), Window.partitionBy(*by).orderBy("_blk")
    blocks = pos.groupBy("_blk", *by).agg(*(fold(F.col(f"_v_{k}")).alias(f"_t_{k}") for k, (_, fold, _) in folds.items()))
    blocks = blocks.withColumns({f"_far_{k}_{side}": fold(F.col(f"_t_{k}")).over(far.rowsBetween(*frame)) for k, (_, fold, _) in folds.items() for side, frame in sides.items()})
    local = pos.withColumns({f"_near_{k}_{side}": fold(F.col(f"_v_{k}")).over(near.rowsBetween(*frame)) for k, (_, fold, _) in folds.items() for side, frame in sides.items()})
    out, made = null_safe_join(local, blocks, ["_blk", *by]), {}
    for k, (_, _, join) in folds.items():
        for side in sides:
            far_part, near_part = F.col(f"_far_{k}_{side}"), F.col(f"_near_{k}_{side}")
            both = join(far_part, near_part) if side == "before" else join(near_part, far_part)
            made[f"{k}_{side}"] = F.coalesce(both, far_part, near_part)
    return out.select(*df.columns, *(value.alias(name) for name, value in made.items()))


def product_of_others(df: DataFrame, value: str, order_by, by, name: str = "others", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``product_except_self``: per row the product of the other rows' values in its group, as a
    product of what comes before and after (no division, so zeros are safe). A null among them gives null."""
    folds = {"_product": (F.col(value), F.product, lambda a, b: a * b), "_nulls": (F.col(value).isNull().cast("int"), F.sum, lambda a, b: a + b)}
    out = prefix_scan(df, folds, order_by, by, block_rows)
    one, none = F.lit(1.0), F.lit(0)
    product = F.coalesce("_product_before", one) * F.coalesce("_product_after", one)
    nulls = F.coalesce("_nulls_before", none) + F.coalesce("_nulls_after", none)
    return out.withColumn(name, F.when(nulls == 0, product)).select(*[c for c in df.columns if c != name], name)


def rotate_rows(df: DataFrame, k: int, order_by, by, name: str = "new_pos") -> DataFrame:
    """Cyclic shift right by k within each group (negative k shifts left): 0-based position
    p moves to ``pmod(p + k, n)``."""
    by = _list(by)
    w = Window.partitionBy(*by).orderBy(*_cols(order_by))
    p = F.row_number().over(w) - 1
    n = F.count("*").over(Window.partitionBy(*by))
    return df.withColumn(name, F.pmod(p + F.lit(k), n).cast("int"))

"""Operators on array, map and JSON columns, with Python list and dict semantics.

Per-row work uses Spark's higher-order functions (``transform``, ``filter``,
``aggregate``, ``map_filter``), which run inside generated code. Operators that
build one array or map per group say so; such a group must fit in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transform_arrays(arr, fn: Callable[[Column], Column] | None = None, where: Callable[[Column], Column] | None = None) -> Column:
    """``[fn(x) for x in xs if where(x)]``."""
    a = _c(arr)
    if where is not None:
        a = F.filter(a, where)
    if fn is not None:
        a = F.transform(a, fn)
    return a


def index_range(n: Column, start: int = 1) -> Column:
    """``range(start, start + n)`` as an array; empty when n is 0 (``sequence`` alone is not)."""
    return F.when(n > 0, F.sequence(F.lit(start), F.lit(start) + n - 1)).otherwise(F.array().cast("array<int>"))


def flatten_nested(df: DataFrame, keys, arr: str, order_by, name: str = "items") -> DataFrame:
    """Row-major concatenation of each group's arrays, in ``order_by`` order (one array per group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(arr).alias("_a"))
    g = df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return g.select(*keys, F.flatten(F.transform("_e", lambda e: e["_a"])).alias(name))


def slice_arrays(arr, spec: dict[str, tuple]) -> dict[str, Column]:
    """Columns from index and slice specs: ('get', i) with negative i from the end,
    ('slice', start, stop) half-open with Python bounds, ('middle',)."""
    a = _c(arr)
    n = F.size(a)
    out = {}
    for name, s in spec.items():
        if s[0] == "get":
            i = s[1]
            out[name] = F.try_element_at(a, F.lit(i + 1 if i >= 0 else i))
        elif s[0] == "slice":
            start, stop = s[1], s[2]
            lo = F.least(n, F.lit(start)) if start >= 0 else F.greatest(n + F.lit(start), F.lit(0))
            hi = F.least(n, F.lit(stop)) if stop >= 0 else F.greatest(n + F.lit(stop), F.lit(0))
            out[name] = F.slice(a, lo + 1, F.greatest(hi - lo, F.lit(0)))
        elif s[0] == "middle":
            out[name] = F.when(n > 0, F.get(a, F.floor(n / 2).cast("int")))
        else:
            raise ValueError(f"unknown slice spec {s!r}")
    return out


def array_summary(arr, probe: str) -> dict[str, Column]:
    """Size, first and last, sorted copy, membership of ``probe`` and its 0-based index (-1 if absent)."""
    a = _c(arr)
    n = F.size(a)
    return {
        "n": n,
        "first": F.when(n > 0, F.get(a, 0)),
        "last": F.when(n > 0, F.element_at(a, -1)),
        "sorted": F.array_sort(a),
        "has": F.array_contains(a, F.lit(probe)),
        "pos": (F.array_position(a, F.lit(probe)) - 1).cast("int"),
    }


def edit_arrays(arr, prepend: Sequence[Column] = (), drop_first: int = 0, append: Sequence[Column] = ()) -> Column:
    """Prepend items, drop the first items, append items."""
    a = _c(arr)
    if drop_first:
        a = F.slice(a, drop_first + 1, F.greatest(F.size(a) - drop_first, F.lit(0)))
    return F.concat(F.array(*prepend), a, F.array(*append)) if prepend or append else a


def repeat_array(arr, times: int) -> Column:
    """``xs * times``."""
    return F.flatten(F.array_repeat(_c(arr), times))


def zip_arrays(df: DataFrame, cols: Sequence[str], names: Sequence[str], name: str = "pairs") -> DataFrame:
    """``zip(*lists)`` into an array of structs, stopping at the shortest list."""
    shortest = F.least(*[F.size(c) for c in cols])
    cut = [F.slice(F.col(c), 1, shortest).alias(n) for c, n in zip(cols, names)]
    return df.withColumn(name, F.arrays_zip(*cut))


def transpose_matrix(cells: DataFrame, row: str, col: str, value: str, row_order: str, name: str = "values") -> DataFrame:
    """Long-form (row, col, value) cells to one row per column holding that column's values in
    row order: the transpose of the row-major matrix."""
    entry = F.struct(F.col(row_order).alias("_o"), F.col(row).alias("_r"), F.col(value).alias("_v"))
    g = cells.groupBy(col).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return g.select(col, F.transform("_e", lambda e: e["_v"]).alias(name))


def check_required_items(items, required: Sequence[str]) -> dict[str, Column]:
    """Required items missing from a set (sorted) and whether none are."""
    req = F.array(*[F.lit(x) for x in sorted(required)])
    missing = F.array_sort(F.array_except(req, F.coalesce(_c(items), F.array().cast("array<string>"))))
    return {"missing": missing, "complete": F.size(missing) == 0}


def build_maps(df: DataFrame, keys, key: str, value: str, name: str = "map", order_by=None) -> DataFrame:
    """One map per group from (key, value) rows; the last duplicate key wins (by ``order_by``).

    Keys are de-duplicated before ``map_from_entries``, which rejects duplicates.
    """
    from sparkwrangle.operators.ordering import dedup_keep_first

    keys = [keys] if isinstance(keys, str) else list(keys)
    src = df
    if order_by is not None:
        src = dedup_keep_first(df, [*keys, key], order_by, removed=None)
    g = src.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias(name))
    return g


def explode_maps(df: DataFrame, col: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(col).alias(key, value))


def probe_maps(m, probes: dict[str, str]) -> Column:
    """For each probe key: whether the map holds it, and its value or the default when absent
    (a stored NULL stays NULL). An array of (probe_key, present, value) structs."""
    m = _c(m)
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("probe_key"),
                F.map_contains_key(m, F.lit(k)).alias("present"),
                F.when(F.map_contains_key(m, F.lit(k)), F.try_element_at(m, F.lit(k))).otherwise(F.lit(d)).alias("value"),
            )
            for k, d in probes.items()
        ]
    )


def merge_maps(left, right) -> Column:
    """``left.update(right)``: right wins every shared key, even with NULL."""
    left, right = _c(left), _c(right)
    kept = F.map_filter(left, lambda k, v: ~F.map_contains_key(right, k))
    return F.map_concat(kept, right)


def setdefault_maps(left, right) -> Column:
    """``left.setdefault(k, v)`` for every entry of right: left wins shared keys."""
    return merge_maps(right, left)


def filter_maps(m, predicate: Callable[[Column, Column], Column]) -> Column:
    """Keep the entries for which ``predicate(key, value)`` holds."""
    return F.map_filter(_c(m), predicate)


def invert_mapping(df: DataFrame, key: str, value: str, order_by, by=(), count: str | None = None) -> DataFrame:
    """Swap keys and values: for each value, the key of the last row in ``order_by``."""
    by = list(by)
    order = F.struct(*_order_fields(order_by))
    aggs = [F.max_by(F.col(key), order).alias(key)]
    if count:
        aggs.append(F.count_distinct(key).alias(count))
    return df.groupBy(*by, value).agg(*aggs)


def _order_fields(order_by):
    names = [order_by] if isinstance(order_by, str) else list(order_by)
    return [F.col(n) for n in names]


def resolve_layers(df: DataFrame, entity, key: str, priority: str, fields: Sequence[str]) -> DataFrame:
    """``ChainMap``: per (entity, key), the row of the layer with the smallest priority, even
    when its value is NULL."""
    entity = [entity] if isinstance(entity, str) else list(entity)
    best = F.min_by(F.struct(*[F.col(f) for f in [priority, *fields]]), F.col(priority))
    g = df.groupBy(*entity, key).agg(best.alias("_b"))
    return g.select(*entity, key, *[F.col("_b")[f].alias(f) for f in [priority, *fields]])

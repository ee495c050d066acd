"""Record-level projections and filters: select, derive, classify, filter, rename, edit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    """Pick fields by name or 0-based position."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.select(*names)


def derive_columns(df: DataFrame, exprs: dict[str, Column], where: Column | None = None) -> DataFrame:
    """``[f(x) for x in xs if p(x)]``: filter, then add the derived columns."""
    src = df.filter(where) if where is not None else df
    return src.withColumns(exprs)


def classify_rows(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching case wins; ``default`` when none matches."""
    out = None
    for cond, val in cases:
        v = val if isinstance(val, Column) else F.lit(val)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(d) if out is not None else d


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true; a NULL predicate drops the row."""
    for p in predicates:
        df = df.filter(p)
    return df


def filter_by_affix(c, prefixes: Sequence[str] = (), suffixes: Sequence[str] = ()) -> Column:
    """True when the value starts with any prefix and ends with any suffix (exact, case-sensitive).
    An empty list places no condition on that end."""
    c = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if prefixes:
        p = F.lit(False)
        for x in prefixes:
            p = p | c.startswith(x)
        cond = cond & p
    if suffixes:
        s = F.lit(False)
        for x in suffixes:
            s = s | c.endswith(x)
        cond = cond & s
    return F.coalesce(cond, F.lit(False))


def normalize_column_names(df: DataFrame, remove: str = "", lower: bool = True) -> DataFrame:
    """Delete a token from every column name and lower-case them; a name collision is an error."""
    new = [(c.replace(remove, "") if remove else c) for c in df.columns]
    if lower:
        new = [n.lower() for n in new]
    if len(set(new)) != len(new):
        raise ValueError(f"renamed columns collide: {new}")
    return df.select(*[F.col(f"`{o}`").alias(n) for o, n in zip(df.columns, new)])


def map_string_columns(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every string column, keep the others, keep the column order."""
    return df.select(
        *[fn(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    )


def edit_records(df: DataFrame, assign: dict[str, Column] | None = None, drop: Sequence[str] = (), defaults: dict[str, object] | None = None, layout: Sequence[str] | None = None) -> DataFrame:
    """Add or overwrite fields, delete fields, add absent fields with a default, and
    optionally conform to a fixed layout (absent layout fields become NULL)."""
    out = df
    if assign:
        out = out.withColumns(assign)
    if drop:
        out = out.drop(*drop)
    if defaults:
        out = out.withColumns({k: F.lit(v) for k, v in defaults.items() if k not in out.columns})
    if layout is not None:
        out = out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in layout])
    return out

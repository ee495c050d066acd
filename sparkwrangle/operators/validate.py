"""Validation and data-quality operators. A rule that evaluates to NULL fails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx


def _ok(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def quality_report(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row: rows in, clean (all rules hold) and dropped, and failures per rule."""
    clean = F.lit(True)
    for r in rules.values():
        clean = clean & _ok(r)
    return df.agg(
        F.count("*").alias("rows_in"),
        F.count_if(clean).alias("rows_clean"),
        F.count_if(~clean).alias("rows_dropped"),
        *[F.count_if(~_ok(r)).alias(f"fail_{name}") for name, r in rules.items()],
    )


def first_error(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing rule in order (``rule`` true means failure), or NULL."""
    out = None
    for name, failed in rules:
        out = F.when(_ok(failed), F.lit(name)) if out is None else out.when(_ok(failed), F.lit(name))
    return out


def check_fields(keys: Column, required: Sequence[str], optional: Sequence[str]) -> dict[str, Column]:
    """Missing required keys and unknown keys of a record's key array, both sorted."""
    req = F.array(*[F.lit(k) for k in required])
    known = F.array(*[F.lit(k) for k in [*required, *optional]])
    missing = F.array_sort(F.array_except(req, keys))
    unknown = F.array_sort(F.array_except(keys, known))
    return {"missing": missing, "unknown": unknown, "valid": (F.size(missing) == 0) & (F.size(unknown) == 0)}


def flag_domain(df: DataFrame, c: str, allowed: DataFrame, allowed_col: str = "code", norm_name: str = "norm", name: str = "allowed", norm=tx.norm_lower) -> DataFrame:
    """Normalize a value and flag whether it is an allowed code; NULL is never allowed.

    The allowed values are de-duplicated first so the join cannot fan out rows.
    """
    dom = allowed.select(F.col(allowed_col).alias("_dom")).filter(F.col("_dom").isNotNull()).distinct()
    out = df.withColumn(norm_name, norm(c)).join(dom, F.col(norm_name) == F.col("_dom"), "left")
    return out.withColumn(name, F.col("_dom").isNotNull()).drop("_dom")


def blank_fields(cols: Sequence[str]) -> Column:
    """Names of the fields that are NULL, empty or only white space, in the given order."""
    return F.array_compact(F.array(*[F.when(tx.is_blank(c), F.lit(c)) for c in cols]))


def check_delimiters(c, sep: str, field_index: int, token: str) -> dict[str, Column]:
    """Separator count, field count, and occurrences of ``token`` in one field (0 if absent)."""
    col = F.col(c) if isinstance(c, str) else c
    parts = tx.split_literal(col, sep)
    fld = F.try_element_at(parts, F.lit(field_index + 1))
    seps = tx.count_literal(col, sep)
    return {
        "pipes": seps.cast("int"),
        "n_fields": (seps + 1).cast("int"),
        "tokens": F.coalesce(tx.count_literal(fld, token), F.lit(0)).cast("int"),
    }


CHARACTER_TESTS = {
    "alpha": tx.is_alpha,
    "decimal": tx.is_decimal,
    "alnum": tx.is_alnum,
    "space": tx.is_space,
    "lower": tx.is_lower,
    "upper": tx.is_upper,
    "title": tx.is_title,
    "ascii": tx.is_ascii,
    "printable": tx.is_printable,
}


def profile_character_classes(df: DataFrame, cols: Sequence[str], tests: Sequence[str] = tuple(CHARACTER_TESTS)) -> DataFrame:
    """Per column, how many non-null values pass each character-class test, in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"_{i}_n"))
        for t in tests:
            aggs.append(F.count_if(_ok(CHARACTER_TESTS[t](c))).alias(f"_{i}_{t}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}_n").alias("n"), *[F.col(f"_{i}_{t}").alias(t) for t in tests])
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(entries))

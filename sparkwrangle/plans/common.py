"""Building blocks shared by the jobs: table access, current payments, code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.text import norm_lower, strip_ws
from sparkwrangle.operators.ordering import dedup_keep_first
from sparkwrangle.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, *names: str):
    """Read the named input tables; one DataFrame, or a tuple for several names."""
    dfs = tuple(read_table(spark, base_dir, n) for n in names)
    return dfs[0] if len(dfs) == 1 else dfs


def current_payments(payments: DataFrame, cols=None) -> DataFrame:
    """Current state per ``txn_id``: the latest load wins; among rows loaded at the same
    time the smallest status (byte order, NULL last) wins.

    Corrections and re-sent copies share a ``txn_id``; the row-number filter lets
    Spark keep one row per id before the shuffle. ``cols`` names the other columns
    a job needs, so the scan reads only those. Copies tied on load time and status
    may still differ; ties are broken on the kept columns (NULL last), which makes
    the pick reproducible without reading columns the job does not use.
    """
    keep = list(payments.columns) if cols is None else ["txn_id", "loaded_at", "status", *[c for c in cols if c not in ("txn_id", "loaded_at", "status")]]
    order = [F.col("loaded_at").desc(), F.col("status").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in PAYMENT_TIEBREAK if c in keep]
    return dedup_keep_first(payments.select(*keep), "txn_id", order, removed=None)


PAYMENT_TIEBREAK = ("amount", "txn_date", "customer_id", "category", "product_id", "quantity", "state")


def status_norm(c: str | Column = "status", empty_as_null: bool = False) -> Column:
    """Status trimmed of white space and lower-cased; optionally '' as NULL."""
    s = norm_lower(c)
    return F.when(s != "", s) if empty_as_null else s


def cents(c: str | Column = "amount") -> Column:
    """A money amount as integer cents, rounded half-even; NULL when it is no number or too large."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c * 100, 0).try_cast("bigint")


def money_sum(c: str | Column = "amount") -> Column:
    """Exact sum of a 2-decimal money column, independent of row order; NaN and infinity count as NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.try_cast("decimal(28,2)"))


def money(c: Column) -> Column:
    """A money total rounded half-even to 2 places, as double."""
    return F.bround(c, 2).cast("double")


def codes(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Codes of one list, with their label and sort order."""
    return code_lists.filter(F.col("list_name") == list_name).select("code", "label", "sort_order")


def trimmed(c: str | Column) -> Column:
    return strip_ws(c)


# Fragments of the reference SQL (DuckDB dialect) that the jobs' tests compare against.
# Python's white space, as an RE2 class.
SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_norm(x: str) -> str:
    return f"lower({sql_trim(x)})"


def sql_iso_ts(x: str) -> str:
    t = sql_trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END)"
    )


def sql_current_payments(cols=None) -> str:
    """The reference SQL form of ``current_payments`` as a ``cur`` CTE."""
    all_cols = ["txn_id", "customer_id", "amount", "status", "txn_date", "category", "product_id", "quantity", "state", "loaded_at"]
    keep = all_cols if cols is None else ["txn_id", "loaded_at", "status", *[c for c in cols if c not in ("txn_id", "loaded_at", "status")]]
    ties = "".join(f", {c} NULLS LAST" for c in PAYMENT_TIEBREAK if c in keep)
    return f"""cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT {", ".join(keep)}, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, status ASC NULLS LAST{ties}) AS _rn
    FROM payments) WHERE _rn = 1)"""


SQL_CURRENT_PAYMENTS = sql_current_payments()

"""Table profiling: shape, column info, numeric description, frequencies, nulls.

Every report is a DataFrame computed in one or two aggregate passes; nothing is
collected except single scalars where a report needs a table total.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.operators.windows import null_safe_join, running_sum


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (a broadcast join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one").drop("_one")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``shape``: row and column counts of one table."""
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def _distinct_by_position(df: DataFrame) -> DataFrame:
    """``position`` (from 1) and exact ``distinct_count`` of the non-null values of each column.

    Every column is counted on its own: it alone is read, and its values are reduced before
    the shuffle. One aggregate for all columns would copy each whole row once per column.
    """
    each = [df.agg(F.count_distinct(c).alias("distinct_count")).select(F.lit(i).alias("position"), "distinct_count") for i, c in enumerate(df.columns, 1)]
    return reduce(DataFrame.union, each)


def column_info(df: DataFrame, name: str) -> DataFrame:
    """``info()`` per column: position, type, rows, non-null, null count and share, distinct count.

    One aggregate pass counts rows and nulls; the wide result row is unpivoted into one row
    per column and joined with the distinct counts.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = wide.select(F.col("_rows").alias("rows"), F.inline(entries)).join(F.broadcast(_distinct_by_position(df)), "position")
    null_count = F.col("rows") - F.col("non_null")
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.bround(null_count * 100.0 / F.col("rows"), 2))
    return out.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "rows",
        "non_null",
        null_count.alias("null_count"),
        pct.cast("double").alias("null_pct"),
        "distinct_count",
    )


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks, per group.

    Values are counted first, so a frequent one is a single row from then on. Running
    counts in (group, value) order, split over tasks, tell which ranks a value holds; each
    quantile then reads the two ranks around ``(n - 1) * p``. One row per group and p:
    ``p``, ``q``.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(*by, "_v").agg(F.count("*").alias("_c"))
    upto = running_sum(counts, "_c", ["_v"], by, name="_upto")
    totals = upto.groupBy(*by).agg(F.max("_upto").alias("_n"))
    ranked = null_safe_join(upto, totals, by) if by else with_scalar(upto, totals)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto")), F.col("_v")))

    h = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    ends = [value_at(f(x)).alias(f"_{name}{i}") for i, x in enumerate(h) for name, f in (("lo", F.floor), ("hi", F.ceil))]
    found = ranked.groupBy(*by, "_n").agg(*ends)
    quantile = lambda i: F.col(f"_lo{i}") + (h[i] - F.floor(h[i])) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
    return found.select(*by, F.inline(F.array(*[F.struct(F.lit(float(p)).alias("p"), quantile(i).alias("q")) for i, p in enumerate(probs)])))


def describe_numeric(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``describe()`` per group: n, mean, sample std, min, interpolated quartiles, max."""
    by = list(by)
    basic = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    qs = exact_quantiles(df, value, [0.25, 0.5, 0.75], by)
    wide = qs.groupBy(*by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    out = basic.join(wide, by) if by else with_scalar(basic, wide)
    return out.select(*by, "n", "mean", "std", "min", "q1", "median", "q3", "max")


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as display text: numbers in shortest decimal form, timestamps with microseconds."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        s = c.cast("decimal(38,10)").cast("string")
        return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def describe_all(df: DataFrame, numeric: Sequence[str] = ()) -> DataFrame:
    """``describe(include='all')``: per column count, unique, top and freq; numeric statistics
    for the ``numeric`` columns (NULL elsewhere).

    Columns are unpivoted to (column, text) pairs and counted per pair with a
    partial aggregate, so the value frequencies of all columns take one shuffle.
    """
    fields = df.schema.fields
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), value_text(F.col(f.name), f.dataType).alias("v")) for f in fields]
    )
    long = df.select(F.inline(pairs)).filter(F.col("v").isNotNull())
    freq = long.groupBy("column_name", "v").agg(F.count("*").alias("c"))
    per_col = freq.groupBy("column_name").agg(
        F.sum("c").alias("count"),
        F.count("*").alias("unique"),
        F.min_by("v", F.struct((-F.col("c")).alias("nc"), F.col("v").alias("vv"))).alias("top"),
        F.max("c").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column_name string, _i int")
    out = names.join(per_col, "column_name", "left")
    cols = ["mean", "std", "min", "q1", "median", "q3", "max"]
    if numeric:
        # All numeric columns in one long table, described per column in one numbering pass; NaN counts as NULL.
        number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        nums = F.array(*[F.struct(F.lit(c).alias("column_name"), number(c).alias("v")) for c in numeric])
        stats = describe_numeric(df.select(F.inline(nums)), "v", by=["column_name"])
        stats = stats.select("column_name", *[F.col(x).cast("double").alias(x) for x in cols])
        out = out.join(stats, "column_name", "left")
    else:
        out = out.withColumns({x: F.lit(None).cast("double") for x in cols})
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
        *cols,
    )


def value_counts(df: DataFrame, col: str, dropna: bool = False, count: str = "n", share: str = "share") -> DataFrame:
    """Frequency of each value with its share of all counted rows; NULL is a value unless dropped."""
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count("*").alias(count))
    total = counts.agg(F.sum(count).alias("_total"))  # Spark reuses the shuffle of the counts
    return with_scalar(counts, total).select(col, count, (F.col(count) / F.col("_total")).alias(share))


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or by HyperLogLog++ (``rsd`` relative error)."""
    name = "approx_count" if approx else "distinct_count"
    if approx:
        # One sketch per column over (column, 64-bit hash of the value): one HyperLogLog
        # buffer per group keeps the aggregate inside generated code, where ten wide
        # buffers in one row would not be.
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.xxhash64(F.col(c)).alias("h"), F.col(c).isNull().alias("z")) for c in df.columns])
        long = df.select(F.inline(pairs)).filter(~F.col("z"))
        sketches = long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias(name))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        out = names.join(sketches, "column_name", "left")
        return out.select("column_name", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
    names = F.array(*map(F.lit, df.columns))
    return _distinct_by_position(df).select(F.element_at(names, F.col("position")).alias("column_name"), F.col("distinct_count").alias(name))


def null_profile(df: DataFrame, total_name: str = "__total__") -> DataFrame:
    """Null counts and percentages per column (NaN counts as null in float columns), plus a total row."""
    fields = df.schema.fields

    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    wide = df.agg(F.count("*").alias("_rows"), *[F.count_if(missing(f)).alias(f"_{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_{i}").alias("nulls")) for i, f in enumerate(fields)])
    total = reduce(lambda a, b: a + b, [F.col(f"_{i}") for i in range(len(fields))])
    entries = F.concat(entries, F.array(F.struct(F.lit(total_name).alias("column_name"), total.alias("nulls"))))
    out = wide.select("_rows", F.inline(entries))
    denom = F.when(F.col("column_name") == total_name, F.col("_rows") * len(fields)).otherwise(F.col("_rows"))
    pct = F.when(denom == 0, F.lit(0.0)).otherwise(F.bround(F.col("nulls") * 100.0 / denom, 2))
    return out.select("column_name", F.col("nulls").cast("bigint"), pct.cast("double").alias("pct"))

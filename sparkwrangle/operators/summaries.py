"""Daily summaries that can be merged: store one per day, answer for any period from them.

Distinct counts that must be exact use bitmaps over numbered values; audiences that are
compared with each other use theta sketches, and percentiles use quantile sketches. A summary
has a bounded size, so a month costs the same however many rows its days had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators.ordering import number_rows


def number_values(values: DataFrame, column: str, known: DataFrame | None = None) -> DataFrame:
    """``(column, number)``: a number from 1 on for each different value, null left out.

    ``known`` is an earlier result: its numbers stay, and new values get the next ones.
    """
    new = values.where(F.col(column).isNotNull()).select(column).distinct()
    if known is None:
        return number_rows(new, column, name="number")
    last = known.agg(F.max("number")).first()[0] or 0
    new = new.join(known.select(column), column, "left_anti")
    return known.unionByName(number_rows(new, column, start=last + 1, name="number"))


def daily_bitmaps(events: DataFrame, day: str, column: str, numbers: DataFrame) -> DataFrame:
    """``(day, part, bits)``: per day, one bit for each value that it has. ``numbers`` is from ``number_values``."""
    numbered = events.select(day, column).distinct().join(numbers, column)
    part, bit = F.bitmap_bucket_number("number"), F.bitmap_bit_position("number")
    return numbered.groupBy(F.col(day).alias("day"), part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def trailing_bitmaps(daily: DataFrame, days: int) -> DataFrame:
    """Per day, the bits of that day and the ``days - 1`` before it, also for the days that follow the last one.

    Stretches are doubled: a month takes five merges of neighbours, not thirty copies of each day.
    """
    width = 1
    while width < days:
        step = min(width, days - width)
        both = F.explode(F.array(F.col("day"), F.date_add("day", step))).alias("day")
        daily = daily.select(both, "part", "bits").groupBy("day", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
        width += step
    return daily


def count_bits(bitmaps: DataFrame, name: str) -> DataFrame:
    """``(day, name)``: how many different values the bitmaps of a day hold."""
    return bitmaps.groupBy("day").agg(F.sum(F.bitmap_count("bits")).alias(name))


def daily_quantile_sketches(rows: DataFrame, keys: list[str], day: str, value: str, size: int = 2000) -> DataFrame:
    """``(keys, day, n, sketch)``: per group and day, how many whole-number values, and a sketch of them."""
    return rows.where(F.col(value).isNotNull()).groupBy(*keys, day).agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(F.col(value), F.lit(size)).alias("sketch"))


def quantiles_of_sketches(sketches: DataFrame, keys: list[str | Column], quantiles: dict[str, float], count: str = "n") -> DataFrame:
    """Per group the number of values and their quantiles; each lies within 0.2 % of its rank and occurs in the group."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias(count), F.kll_merge_agg_bigint("sketch").alias("_all"))
    named = {name: F.kll_sketch_get_quantile_bigint("_all", F.lit(q)) for name, q in quantiles.items()}
    return merged.withColumns(named).drop("_all")


def daily_audiences(rows: DataFrame, keys: list[str], day: str, column: str, log_size: int = 16) -> DataFrame:
    """``(keys, day, audience)``: per group and day a sketch of its different values, at most half a megabyte."""
    return rows.where(F.col(column).isNotNull()).groupBy(*keys, day).agg(F.theta_sketch_agg(F.col(column), F.lit(log_size)).alias("audience"))


def audience_overlaps(audiences: DataFrame, period: Column, key: str, log_size: int = 16) -> DataFrame:
    """``(period, key_a, key_b, either, both)``: about how many values each two groups of a period have together and in common.

    The period's sketches are united from those of its days. Errors are below 1 % of ``either``.
    """
    merged = audiences.groupBy(period.alias("period"), key).agg(F.theta_union_agg(F.col("audience"), F.lit(log_size)).alias("s"))
    a, b = (merged.select("period", F.col(key).alias(f"{key}_{x}"), F.col("s").alias(f"_{x}")) for x in "ab")
    pairs = a.join(b, "period").where(F.col(f"{key}_a") < F.col(f"{key}_b"))
    either = F.theta_sketch_estimate(F.theta_union("_a", "_b", log_size))
    both = F.least(either, F.theta_sketch_estimate(F.theta_intersection("_a", "_b")))
    return pairs.select("period", f"{key}_a", f"{key}_b", either.alias("either"), both.alias("both"))

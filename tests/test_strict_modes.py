"""Modes that raise where a plain result would hide a mistake, signs in ids, and scans of large groups."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import sets, text, windows


def test_wrong_field_counts_raise(spark):
    df = spark.createDataFrame([(["1", "x"],), (["2"],)], "f array<string>")
    schema = [("a", "int"), ("b", "string")]
    assert [r.a for r in text.rows_to_records(df.where("size(f) = 2"), "f", schema, strict=True).collect()] == [1]
    with pytest.raises(Exception, match="wrong number of fields"):
        text.rows_to_records(df, "f", schema, strict=True).collect()


def test_removing_absent_keys_raises(spark):
    keys = lambda *x: spark.createDataFrame([(v,) for v in x], "k int")
    assert [r.k for r in sets.except_keys(keys(1, 2), keys(2), "k", strict=True).collect()] == [1]
    assert [r.k for r in sets.except_keys(keys(1, 2), keys(2, 3), "k").collect()] == [1]
    with pytest.raises(Exception, match="absent"):
        sets.except_keys(keys(1, 2), keys(2, 3), "k", strict=True).collect()


@pytest.mark.parametrize("value,want", [("-42", "-00042"), ("+0042", "+00042"), ("ORD_007", "000007"), ("0", "000000"), ("1234567", "1234567")])
def test_signs_stay_in_front(spark, value, want):
    df = spark.createDataFrame([(value,)], "id string")
    assert df.select(text.normalize_ids("id", prefix="ORD_", width=6)).first()[0] == want


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_scan_of_large_groups(spark, block):
    rng = random.Random(block)
    rows = [(i, rng.choice(["big", "big", "big", "a", None]), rng.choice([0.0, None, 2.0]) if rng.random() < 0.1 else rng.choice([2.0, -1.0, 0.5])) for i in range(60)]
    rows += [(i + 60, "sound", v) for i, v in enumerate([2.0, 0.0, 3.0, -4.0])]
    df = spark.createDataFrame(rows, "t int, g string, v double")
    for r in windows.product_of_others(df, "v", "t", "g", block_rows=block).collect():
        others = [v for t, g, v in rows if g == r.g and t != r.t]
        assert r.others is None if None in others else math.isclose(r.others, math.prod(others))
    scanned = windows.prefix_scan(df, {"top": (F.col("t"), F.max, F.greatest)}, "t", "g", block).collect()
    for r in scanned:
        assert r.top_before == max((t for t, g, _ in rows if g == r.g and t < r.t), default=None)
        assert r.top_after == max((t for t, g, _ in rows if g == r.g and t > r.t), default=None)

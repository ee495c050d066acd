"""Reads and writes that follow the batch or the distinct values, on rows made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import profiling, sets, windows
from sparkwrangle.plans import logs, payments
from sparkwrangle.sources.tables import read_table


def test_quantiles_with_a_frequent_value(spark):
    groups = {"a": [7.0] * 90 + [1.5, 2.5, 40.0], None: [3.0, 4.0], "b": [5.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    got = {(r.g, r.p): r.q for r in profiling.exact_quantiles(df, "v", [0.01, 0.5, 0.99], ["g"]).collect()}
    assert got == {(g, p): pytest.approx(np.quantile(vs, p)) for g, vs in groups.items() for p in (0.01, 0.5, 0.99)}
    whole = [v for vs in groups.values() for v in vs]
    assert profiling.exact_quantiles(df, "v", [0.75]).first().q == pytest.approx(np.quantile(whole, 0.75))


def test_sides_of_one_table_take_one_scan(spark, tmp_path):
    rows = [(None, 1), (None, 9), ("x", 1), ("y", 9), ("z", 1), ("z", 9), ("w", None)]
    spark.createDataFrame(rows, "k string, t int").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    low, high = (df, F.col("t") < 5), (df, F.col("t") >= 5)
    both = sets.intersect_keys(low, high, keys="k")
    assert {r.k for r in both.collect()} == {None, "z"}
    assert both._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2  # named twice: initial and final plan
    assert {r.k for r in sets.except_keys(low, high, "k").collect()} == {"x"}
    assert {r.k for r in sets.union_keys(low, high, keys="k").collect()} == {None, "x", "y", "z"}


def test_month_counts_take_one_scan(spark, data_root):
    df = payments.monthly_count_combine_job(spark, f"{data_root}/sf0.001")
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_error_rate_parses_each_line_once(spark, tmp_path):
    lines = [
        "2025-01-02 10:00:00 error db a b", "2025-01-02 10:00:01 INFO db ok", "  2025-01-02\t10:00:02 DEBUG db  ok", "2025-01-02 10:00:01 Info db ok\n2025-01-02 x ERROR db y",
        "2025-01-03 10:00:00 CRITICAL db down", "2025-02-30 10:00:00 ERROR db no such day", "today 10:00:00 ERROR web no date",
        "2025-01-02 10:00:00 NOTE db no level", "2025-01-02 10:00:00 ERROR db", "", None,
    ]  # log lines made up for the test
    rows = spark.createDataFrame(list(enumerate(lines)), "log_id long, line string")
    rows.withColumns({"received_at": F.lit("2025-01-04").cast("timestamp_ntz"), "host": F.lit("h")}).write.parquet(f"{tmp_path}/service_logs.parquet")
    df = logs.service_daily_error_rate_job(spark, str(tmp_path))
    assert df._jdf.queryExecution().sparkPlan().toString().count("regexp_extract_all") == 1
    assert {(r.service, str(r.day), r.lines, r.errors, r.error_rate) for r in df.collect()} == {("db", "2025-01-02", 4, 1, 0.25), ("db", "2025-01-03", 1, 1, 1.0)}


def test_zero_sum_ranges_take_one_scan(spark, tmp_path):
    values = {"a": [3, -3, 0, 5, -5], "b": [1, 2], None: [0, 4, -4], "one": [0], "none": [None]}
    rows = [(g, t, v) for g, vs in values.items() for t, v in enumerate(vs)]
    spark.createDataFrame(rows, "g string, t int, v long").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    for block_rows in (2, 1000):
        ranges = windows.count_ranges_with_sum(df, "v", 0, ["t"], ["g"], block_rows=block_rows)
        plan = ranges._jdf.queryExecution().sparkPlan().toString()
        assert "FileScan" not in plan  # the rows were read when they were numbered
        assert "SortMergeJoin" not in plan
        assert {r.g: r.ranges for r in ranges.collect()} == {"a": 6, "b": 0, None: 3, "one": 1, "none": 0}


def test_zero_sum_ranges_of_current_payments(spark):
    rows = [("t1", 1, "c", 2.5), ("t1", 1, "c", 2.5), ("t2", 1, "c", 9.0), ("t2", 2, "c", None), ("t3", 3, "c", -2.5), ("t4", 1, None, 0.0), ("t5", 1, "d", 1.0)]
    df = spark.createDataFrame([(*r, "completed") for r in rows], "txn_id string, loaded_at int, customer_id string, amount double, status string")
    assert {r.customer_id: r.ranges for r in payments.customer_zero_sum_ranges(df).collect()} == {"c": 2, None: 1, "d": 0}


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("l", 5)], "loan_id string, amount long").write.parquet(f"{tmp_path}/loans.parquet")
    with pytest.raises(ValueError, match="application_id"):
        read_table(spark, str(tmp_path), "loans")

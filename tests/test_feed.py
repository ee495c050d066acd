"""Order-feed jobs against brute-force Python over every row, plus hand-made lines."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import sets


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, pd.read_parquet(f"{base}/order_feed.parquet")


def py_clean(line):
    f = line.split("|")
    if len(f) < 4:
        return None
    oid = f[0].strip()
    oid = oid[4:] if oid.startswith("ORD_") else oid
    return (oid, f[1].strip().lower(), "".join(c for c in f[2] if c.isdigit()), f[3].strip().replace("$", "").replace(",", ""))


def test_lines_shared_by_many_files_are_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sets, "_PAIRS", 50)
    rows = [(f"f{i:02}", line) for i in range(40) for line in ("header", f"third {i % 3}", f"own {i}")]
    got = sets.partition_overlap(spark.createDataFrame(rows, "file string, line string"), "file", "line")
    exp = {(f"f{i:02}", f"f{j:02}"): 1 + (i % 3 == j % 3) for i in range(40) for j in range(i + 1, 40)}
    assert {(r.part_a, r.part_b): r.shared for r in got.collect()} == exp
    per_task = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < len(exp) / 4

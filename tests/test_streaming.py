"""Streams over files that land one by one, going on in a new process after a stop."""

import datetime as dt
import os
import random
import subprocess
import sys
import uuid

from sparkwrangle.sources.schemas import SCHEMAS
from sparkwrangle.sources.workspace import Workspace, shared_root
from sparkwrangle.streaming import jobs

GO_ON = """
import sys
from pyspark.sql import SparkSession
from sparkwrangle.sources.workspace import Workspace
from sparkwrangle.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
space = Workspace(spark, "stream", run=sys.argv[3])
jobs.stream_dedup(spark, sys.argv[2], space)
jobs.stream_rolling_mean(spark, sys.argv[2], space)
"""


def land(spark, rows, path):
    """Each part of the rows as one more file."""
    for part in rows:
        spark.createDataFrame(part, SCHEMAS["user_actions"]).coalesce(1).write.mode("append").parquet(path)


def test_streams_go_on_in_a_new_process(spark, tmp_path):
    rng, start = random.Random(1), dt.datetime(2025, 1, 1)
    events = [(f"e{i}", f"u{rng.randint(0, 4)}", "view", start - dt.timedelta(hours=rng.choice([0, 0, 900])), rng.choice([None, 1.0, 2.5, 7.25]), None) for i in range(60)]
    sent = [rng.choice(events[: i + 1]) if rng.random() < 0.4 else events[i] for i in range(60)]
    rows = [(e, u, a, t, start + dt.timedelta(minutes=i // 2), v, d) for i, (e, u, a, t, v, d) in enumerate(sent)]
    landing, name = str(tmp_path / "landing"), uuid.uuid4().hex
    space = Workspace(spark, "stream", run=name)
    land(spark, [rows[:20], rows[20:34]], landing)
    early = jobs.stream_dedup(spark, landing, space).count(), jobs.stream_rolling_mean(spark, landing, space).count()
    land(spark, [rows[34:50], rows[50:]], landing)
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", GO_ON, shared_root(spark), landing, name], check=True, cwd=here, env=os.environ | {"PYTHONPATH": here})

    first = {}
    for row in sorted(rows, key=lambda r: (r[4], r[0])):
        first.setdefault(row[0], row)
    last, means = {}, {}
    for event, user, *_, value, _ in first.values():
        if value is not None:
            last[user] = [*last.get(user, []), value][-3:]
            means[event] = round(sum(last[user]) / len(last[user]), 2)
    key = lambda r: r[0]
    assert sorted(map(tuple, jobs.stream_dedup(spark, landing, space).collect()), key=key) == sorted(first.values(), key=key)
    assert {r.event_id: r.mean3 for r in jobs.stream_rolling_mean(spark, landing, space).collect()} == means
    assert 0 < early[0] < len(first) and 0 < early[1] < len(means)


def test_heavy_hitters_in_little_memory(spark, tmp_path):
    rng, at = random.Random(2), dt.datetime(2025, 1, 1)
    users = [rng.choice(["a", "b", "c"]) if rng.random() < 0.3 else f"u{rng.randint(0, 2000)}" for _ in range(3000)]
    rows = [(str(i), u, "view", at, at, None, None) for i, u in enumerate(users)]
    land(spark, [rows[:1000], rows[1000:1900]], str(tmp_path / "in"))
    space = Workspace(spark, "heavy")
    assert {r.total for r in jobs.stream_heavy_hitters(spark, str(tmp_path / "in"), space, share=0.05, counters=60).collect()} == {1900}
    land(spark, [rows[1900:]], str(tmp_path / "in"))
    got = {r.user_id: r for r in jobs.stream_heavy_hitters(spark, str(tmp_path / "in"), space, share=0.05, counters=60).collect()}
    assert set(got) == {"a", "b", "c"}
    assert all(r.count_low <= users.count(u) <= r.count_high <= r.count_low + 3000 / 60 and r.total == 3000 for u, r in got.items())


def test_many_small_feed_files_make_few_batches(spark, tmp_path):
    lines = [(i, f"f{i}", 1, f"ORD_{i}|a@b.c|1|$2" if i % 4 else "short") for i in range(24)]  # made up for the test
    spark.createDataFrame(lines, SCHEMAS["order_feed"]).repartition(12, "line_id").write.parquet(str(tmp_path / "in"))
    space = Workspace(spark, "feed")
    assert jobs.stream_order_feed(spark, str(tmp_path / "in"), space).count() == 18
    assert len([name for name in os.listdir(space.path_of("orders")) if name.startswith("_batch")]) == 1


def test_rolling_mean_leaves_only_the_last_values(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    rows = [(f"e{i}", "u", "view", at, at + dt.timedelta(minutes=i), float(i), None) for i in range(40)]
    land(spark, [rows[:20], rows[15:]], str(tmp_path / "in"))
    space = Workspace(spark, "rolling")
    got = {r.event_id: r.mean3 for r in jobs.stream_rolling_mean(spark, str(tmp_path / "in"), space).collect()}
    assert got == {f"e{i}": sum(range(max(i - 2, 0), i + 1)) / min(i + 1, 3) for i in range(40)}
    assert sorted(r.event_id for r in spark.read.parquet(space.path_of("last_values/_batch=1")).collect()) == ["e37", "e38", "e39"]

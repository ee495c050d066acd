"""Word index, bitmaps and sketches against full scans of the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import summaries, word_index
from sparkwrangle.plans import actions, logs
from tests.oracle import duck, duck_rows


def test_word_index(spark, monkeypatch):
    monkeypatch.setattr(word_index, "RANGE", 4)
    texts = ["Ein Haus, ein BAUM", "haus-baum", "Haus", None, "", "baum 42 haus", "42", "hausbaum", "Baum? Haus!"] * 3
    rows = [(i - 5, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[0], (None, "haus baum", "x")], "id long, text string, word string")
    index = word_index.add_to_word_index(word_index.build_word_index(df.where("id < 9 or id is null"), "id", "text"), df.where("id > 5"), "id", "text")
    assert index.groupBy("word", "part").count().where("count > 1").count() == 0
    got = word_index.search_word_index(index, ["Baum haus haus", "42", "ein haus 42", "?", "Baum haus haus"])
    has = lambda *w: [i for i, t, _ in rows if t and set(w) <= set(t.lower().translate(str.maketrans(",-?!", "    ")).split())]
    assert sorted(map(tuple, got.collect())) == sorted([("42", i) for i in has("42")] + [("Baum haus haus", i) for i in has("baum", "haus")])


def test_numbers_stay(spark):
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "v string")
    first = summaries.number_values(frame(["b", "a", "b", None]), "v")
    more = {r.v: r.number for r in summaries.number_values(frame(["c", "a", "0"]), "v", first).collect()}
    assert (more["a"], more["b"]) == (1, 2) and sorted(more.values()) == [1, 2, 3, 4]


def test_any_stretch_of_days(spark):
    day = dt.date(2025, 1, 1)
    seen = [(day + dt.timedelta(days=d), v) for d, v in [(0, 1), (0, 2), (1, 2), (5, 40_000), (9, 1), (9, 70_000)]]
    events = spark.createDataFrame(seen, "day date, v long")
    numbers = spark.createDataFrame([(v, v) for v in (1, 2, 40_000, 70_000)], "v long, number long")
    daily = summaries.daily_bitmaps(events, "day", "v", numbers)
    for days in (1, 2, 3, 5, 9, 10):
        got = {r.day: r.n for r in summaries.count_bits(summaries.trailing_bitmaps(daily, days), "n").collect()}
        for k in range(10):
            end = day + dt.timedelta(days=k)
            assert got.get(end, 0) == len({v for d, v in seen if 0 <= (end - d).days < days})


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latencies_lie_near_their_rank(spark, data_root, which):
    base = f"{data_root}/{which}"
    rows = logs.request_durations(spark.read.parquet(f"{base}/service_logs.parquet")).toPandas()
    rows["month"] = rows["at"].dt.to_period("M").dt.start_time.dt.date
    groups = {k: g.ms for k, g in rows.groupby(["service", "month"])}
    got = logs.service_latency_percentiles_job(spark, base).collect()
    assert len(got) == len(groups) > 0
    for r in got:
        ms = groups[r.service, r.month]
        assert r.requests == len(ms) and r.p50 <= r.p95 <= r.p99
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert (ms == value).any() and (ms < value).mean() <= q + 0.005 and (ms <= value).mean() >= q - 0.005


def test_durations_are_strict(spark):
    good = "2025-01-02 03:04:05 INFO pay request served in 12ms"
    bad = [good.replace("12ms", "12 ms"), good.replace("12ms", "1234567890ms"), good.replace("02 03", "32 03"), good.replace("served", "Served"), "2025-01-02 INFO x pay request served in 12ms", None]
    df = spark.createDataFrame([(x,) for x in [good + "\nmore", good + " twice", *bad]], "line string")
    assert [tuple(r) for r in logs.request_durations(df).collect()] == [("pay", dt.datetime(2025, 1, 2, 3, 4, 5), 12)] * 2


DEVICE_USERS_SQL = """
WITH a AS (SELECT DISTINCT lower(trim(device)) AS device, user_id, CAST(date_trunc('month', event_time) AS DATE) AS month FROM user_actions WHERE trim(device) != ''),
p AS (SELECT DISTINCT x.month, x.device AS a, y.device AS b FROM a x JOIN a y ON x.month = y.month AND x.device < y.device)
SELECT p.month, p.a, p.b, count(DISTINCT user_id) AS either, count(*) - count(DISTINCT user_id) AS both FROM p JOIN a ON a.month = p.month AND a.device IN (p.a, p.b) GROUP BY ALL
"""


def test_audiences_are_close(spark, sf_dir):
    want = {r[:3]: r[3:] for r in duck_rows(duck(sf_dir), DEVICE_USERS_SQL)[0]}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in actions.device_audience_overlap_job(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for key, (either, both) in want.items():
        assert abs(got[key][0] - either) <= 0.03 * either and abs(got[key][1] - both) <= 0.03 * either


def test_audiences_of_many(spark):
    many = spark.range(300_000).select(F.col("id").cast("string").alias("user"), F.explode(F.array(F.when(F.col("id") < 200_000, "a"), F.when(F.col("id") >= 150_000, "b"))).alias("device"), F.lit(dt.date(2025, 1, 1)).alias("day"))
    daily = summaries.daily_audiences(many.where("device is not null"), ["device"], "day", "user")
    (row,) = summaries.audience_overlaps(daily, F.trunc("day", "year"), "device").collect()
    assert abs(row.either - 300_000) < 9_000 and abs(row.both - 50_000) < 9_000

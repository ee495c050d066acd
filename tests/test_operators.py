"""Generic operators on small inputs made up for the tests, against Python built-ins."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from sparkwrangle.operators import  nested, ordering, records, sets, text, validate, windows


def keys(spark, xs, name="k"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} string")


def test_set_operations_follow_python_sets(spark):
    a_vals, b_vals = ["1", "2", "3", "4", "5", None, "2"], ["3", "4", "6", None]
    a, b = keys(spark, a_vals), keys(spark, b_vals)
    A, B = set(a_vals), set(b_vals)
    assert {r.k for r in sets.union_keys(a, b, keys="k").collect()} == A | B
    assert {r.k for r in sets.intersect_keys(a, b, keys="k").collect()} == A & B
    assert {r.k for r in sets.except_keys(a, b, "k").collect()} == A - B
    assert {(r.k, r.side) for r in sets.symmetric_difference(a, b, "k").collect()} == {(x, "a") for x in A - B} | {(x, "b") for x in B - A}
    r = sets.reconcile(a, b, "k").first()
    assert (r.source_count, r.target_count, r.matched, r.missing, r.extra) == (len(A), len(B), len(A & B), len(A - B), len(B - A))
    assert r.match_rate == round(100 * len(A & B) / len(A), 2)
    rel = sets.set_relations(keys(spark, ["3"]), b, "k").first()
    assert (rel.a_subset_b, rel.b_subset_a, rel.disjoint) == (True, False, False)


def test_counter_arithmetic(spark):
    ca, cb = Counter(pens=12, ink=5, rulers=7), Counter(ink=9, rulers=2, paper=30)
    a = spark.createDataFrame(list(ca.items()), "k string, n bigint")
    b = spark.createDataFrame(list(cb.items()), "k string, n bigint")
    got = {(r.op, r.k): r.n for r in sets.combine_counts(a, b, "k").collect()}
    exp = {}
    for op, c in [("add", ca + cb), ("subtract", ca - cb), ("min", ca & cb), ("max", ca | cb)]:
        exp.update({(op, k): v for k, v in c.items() if v > 0})
    assert got == exp
    stock = {r.k: r.n for r in sets.apply_count_deltas(a, b, "k").collect()}
    c = Counter(ca)
    c.subtract(cb)
    assert stock == dict(c)
    rows = sets.expand_counts(spark.createDataFrame([("x", 2), ("y", 0), ("z", None)], "k string, n int"), "n").collect()
    assert sorted((r.k, r.unit) for r in rows) == [("x", 1), ("x", 2)]


def test_ordering_operators(spark):
    data = [(i, f"v{i % 3}", (7 * i) % 10) for i in range(20)]
    df = spark.createDataFrame(data, "id int, g string, t int")
    assert [r.id for r in ordering.head_rows(df, ["t", "id"], 3).orderBy("pos").collect()] == [x[0] for x in sorted(data, key=lambda x: (x[2], x[0]))[:3]]
    assert [r.id for r in ordering.tail_rows(df, ["t", "id"], 3).orderBy("pos").collect()] == [x[0] for x in sorted(data, key=lambda x: (x[2], x[0]))[-3:]]
    first = {r.g: (r.id, r.removed) for r in ordering.dedup_keep_first(df, "g", ["t", "id"]).collect()}
    for g in {x[1] for x in data}:
        rows = sorted([x for x in data if x[1] == g], key=lambda x: (x[2], x[0]))
        assert first[g] == (rows[0][0], len(rows) - 1)
    words = keys(spark, ["b", "a", "b", "c", "a", "b"], "w").withColumn("seen", F.monotonically_increasing_id())
    top = [(r.w, r.n) for r in ordering.most_common(words, "w", 2, "seen").orderBy("rank").collect()]
    assert top == Counter(["b", "a", "b", "c", "a", "b"]).most_common(2)


def test_window_operators_follow_plain_loops(spark):
    rng = random.Random(11)
    factors = [rng.choice([-2.5, 0.5, 3.0, 8.0]) for _ in range(9)]
    df = spark.createDataFrame(list(enumerate(factors)), "t int, v double").withColumn("g", F.lit("x"))
    got = {r.t: r.others for r in windows.product_of_others(df, "v", "t", "g").collect()}
    for i in range(9):
        assert math.isclose(got[i], math.prod(factors[:i] + factors[i + 1 :]), rel_tol=1e-9)
    shelf = list(range(40, 51))
    rot = spark.createDataFrame([(v, "x") for v in shelf], "v int, g string")
    got = {r.new_pos: r.v for r in windows.rotate_rows(rot, 4, "v", "g").collect()}
    assert [got[i] for i in range(11)] == shelf[-4:] + shelf[:-4]
    days = [rng.randrange(60) for _ in range(45)]
    r = windows.longest_run(spark.createDataFrame([(v,) for v in days], "v int").withColumn("g", F.lit("x")), "v", "g").first()
    best = max(next(n for n in range(1, 62) if d + n not in days) for d in days)
    assert (r.longest, r.distinct_values) == (best, len(set(days)))


def test_nested_and_records(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d", "e"],), ([],)], "xs array<string>")
    s = nested.slice_arrays(F.col("xs"), {"h": ("slice", 0, 2), "t": ("slice", -2, 100), "m": ("middle",), "l": ("get", -1)})
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in s.items()]).collect()]
    assert got == [(["a", "b"], ["d", "e"], "c", "e"), ([], [], None, None)]
    m = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": None, "c": "3"})], "l map<string,string>, r map<string,string>")
    r = m.select(nested.merge_maps("l", "r").alias("u"), nested.setdefault_maps("l", "r").alias("s")).first()
    assert (r.u, r.s) == ({"a": "1", "b": None, "c": "3"}, {"a": "1", "b": "2", "c": "3"})
    band = records.classify_rows([(F.col("x") < 0, "neg"), (F.col("x") < 10, "small")], "big")
    assert [r[0] for r in spark.createDataFrame([(-1,), (5,), (50,)], "x int").select(band).collect()] == ["neg", "small", "big"]
    odd = spark.createDataFrame([("T1", 10.0, "completed"), ("T2", None, "completed"), ("T3", 0.0, None)], "id string, amount double, status string")
    rep = validate.quality_report(odd, {"amount": F.col("amount") > 0, "status": F.col("status") == "completed"}).first()
    assert (rep.rows_in, rep.rows_clean, rep.rows_dropped, rep.fail_amount, rep.fail_status) == (3, 1, 2, 2, 1)


def test_text_operators(spark):
    # Made-up strings with padding, separators and a JSON array payload.
    df = spark.createDataFrame([("xx--hello--xx", "a b  c", '[{"id": 1, "v": "p"}, {"id": 2, "v": "q"}]')], "s string, w string, j string")
    r = text.trim_columns(df, ["s"], chars="x-").first()
    assert r.s == "xx--hello--xx".strip("x-")
    sub = df.select(text.substitute_text("s", replace=[("x", "y", 1), ("--", "+")], translate={"h": "H", "o": None}).alias("t")).first().t
    assert sub == "xx--hello--xx".replace("x", "y", 1).replace("--", "+").translate(str.maketrans({"h": "H", "o": None}))
    f = text.split_fields(df, "w", None, ["f1", "f2", "f3", "f4"]).first()
    assert (f.f1, f.f2, f.f3, f.f4, f.n_fields) == ("a", "b", "c", "", 3)
    rows = text.parse_json_payloads(df, "j", "id int, v string").select("id", "v").collect()
    assert [tuple(x) for x in rows] == [(1, "p"), (2, "q")]
    rec = spark.createDataFrame([(["7", "Ann", "x"],), (["8"],)], "a array<string>")
    got = [tuple(x) for x in text.rows_to_records(rec, "a", [("id", "int"), ("name", "string")]).select("id", "name").collect()]
    assert got == [(7, "Ann"), (8, None)]


def test_block_split_windows_match_python(spark):
    """Tiny blocks force frames and running sums across block boundaries; NULL is a group."""
    from collections import defaultdict

    random.seed(1)
    data = [(random.choice(["a", "b", "c", None]), i, random.randint(-3, 3)) for i in range(400)]
    df = spark.createDataFrame(data, "g string, t int, v int")
    got_rn = sorted(ordering.number_rows(df, ["g", "t"]).collect(), key=lambda r: r.rn)
    exp = sorted(data, key=lambda x: (x[0] is None, x[0] or "", x[1]))
    assert [(r.g, r.t) for r in got_rn] == [(e[0], e[1]) for e in exp]
    assert [r.rn for r in got_rn] == list(range(1, 401))
    avg = {(r.g, r.t): r.avg for r in windows.rolling_average(df, "v", 3, ["t"], ["g"], block_rows=7).collect()}
    buf = {(r.g, r.t): r.buffer for r in windows.trailing_buffer(df, "v", 3, ["t"], ["g"], block_rows=7).collect()}
    run = {(r.g, r.t): r.running for r in windows.running_sum(df, "v", ["t"], ["g"], block_rows=7).collect()}
    groups = defaultdict(list)
    for g, t, v in sorted(data, key=lambda x: x[1]):
        groups[g].append((t, v))
    for g, items in groups.items():
        vals = [v for _, v in items]
        for i, (t, v) in enumerate(items):
            win = vals[max(0, i - 2): i + 1]
            assert run[(g, t)] == sum(vals[: i + 1])
            assert buf[(g, t)] == win
            assert abs(avg[(g, t)] - round(sum(win) / len(win), 2)) < 1e-9
    for k in (0, 2):
        got = {r.g: r.ranges for r in windows.count_ranges_with_sum(df, "v", k, ["t"], ["g"], block_rows=7).collect()}
        for g, items in groups.items():
            vals = [v for _, v in items]
            assert got[g] == sum(1 for i in range(len(vals)) for j in range(i, len(vals)) if sum(vals[i:j + 1]) == k)


def test_half_an_hour_parts_payment_bursts(spark):
    from datetime import datetime

    from sparkwrangle.plans import payments

    row = lambda txn, minute: (txn, "c", 1.0, "completed", None, None, None, 1, None, datetime(2025, 1, 1, 0, minute))
    columns = "txn_id string, customer_id string, amount double, status string, txn_date string, category string, product_id string, quantity int, state string, loaded_at timestamp_ntz"
    apart = payments.payment_sessions(spark.createDataFrame([row("a", 0), row("b", 30), row("c", 59)], columns))
    assert sorted(r.payments for r in apart.collect()) == [1, 2]  # exactly 30 minutes part two bursts

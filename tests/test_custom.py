"""User-function operators: record rules and mergeable folds, against plain Python."""

import random

import pandas as pd

from sparkwrangle.operators.custom import fold_groups
from sparkwrangle.plans import custom as m
from tests.test_catalog_quality import current


def py_streak(flags_cents):
    best = run = total = 0
    for done, c in flags_cents:
        run = run + 1 if done else 0
        best = max(best, run)
        total += c if done else 0
    return len(flags_cents), total, best


def test_fold_splits_groups_across_partitions(spark):
    random.seed(7)
    rows = [(random.choice("abc"), i, random.random() < 0.7, random.randint(-5, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, done boolean, cents long")
    got = {r.k: tuple(r)[1:] for r in fold_groups(df, ["k"], ["t"], m.COMPLETED_STREAK, m.FOLD_SCHEMA, partitions=37).collect()}
    for k in "abc":
        seq = [(d, c) for kk, t, d, c in sorted(rows, key=lambda x: x[1]) if kk == k]
        assert got[k] == py_streak(seq)


def test_fold_goes_on_over_small_batches(spark):
    rows = [(k, i, i % 3 > 0, i) for k in range(40) for i in range(k % 9 + 1)]
    df = spark.createDataFrame(rows, "k int, t int, done boolean, cents long")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        got = {r.k: tuple(r)[1:] for r in fold_groups(df, ["k"], ["t"], m.COMPLETED_STREAK, m.FOLD_SCHEMA, partitions=3).collect()}
    finally:
        spark.conf.set(name, before)
    assert got == {k: py_streak([(d, c) for kk, _, d, c in rows if kk == k]) for k in range(40)}


def test_customer_fold_matches_python(spark, data_root):
    base = f"{data_root}/odd"
    p = current(pd.read_parquet(f"{base}/payments.parquet"), ["customer_id", "amount"]).sort_values(["loaded_at", "txn_id"])
    got = {r.customer_id: tuple(r)[1:] for r in m.custom_customer_fold_job(spark, base).collect()}
    for cid, g in p.groupby("customer_id"):
        seq = [((s or "").strip().lower() == "completed", 0 if a != a else int(round(a * 100))) for s, a in zip(g.status, g.amount)]
        assert got[cid] == py_streak(seq), cid


def test_record_rule_matches_python(spark, data_root):
    base = f"{data_root}/odd"
    p = current(pd.read_parquet(f"{base}/payments.parquet"), ["customer_id", "amount"])
    exp = {}
    for r in p.itertuples():
        rec = {"txn_id": r.txn_id, "customer_id": r.customer_id, "amount": None if r.amount != r.amount else r.amount, "status": r.status}
        out = m.review_rule(rec)
        if out:
            exp[r.txn_id] = out["flag"]
    got = {r.txn_id: r.flag for r in m.custom_payment_rule_job(spark, base).collect()}
    assert got == exp

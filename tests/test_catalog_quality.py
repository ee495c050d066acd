"""Catalog, code-list and daily-quality jobs against brute-force pandas."""

import math
import re

import pandas as pd
import pytest

from sparkwrangle.plans import catalog as m
from sparkwrangle.plans import quality as q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_sql_cases(spark, base):
    assert_same(m.catalog_snapshot_diff_job(spark, base), duck(base), m.CATALOG_SNAPSHOT_DIFF_SQL)
    assert_same(m.code_list_rotate_job(spark, base), duck(base), m.CODE_LIST_ROTATE_SQL)


def test_leave_one_out(spark, base):
    s = pd.read_parquet(f"{base}/catalog_snapshots.parquet").sort_values(["product_id", "snapshot_month"])
    got = {(r.product_id, r.snapshot_month): (r.factor, r.others) for r in m.price_change_leave_one_out_job(spark, base).collect()}
    for pid, g in s.groupby("product_id"):
        prices = list(g.price)
        factors = [1.0] + [None if prices[i - 1] == 0 else prices[i] / prices[i - 1] for i in range(1, len(prices))]
        for i, month in enumerate(g.snapshot_month):
            others = [f for j, f in enumerate(factors) if j != i]
            exp = None if any(f is None for f in others) else math.prod(others)
            f, o = got[(pid, month)]
            assert (f is None and factors[i] is None) or math.isclose(f, factors[i])
            assert (o is None and exp is None) or math.isclose(o, exp, rel_tol=1e-9)


def test_anagrams(spark, base):
    s = pd.read_parquet(f"{base}/catalog_snapshots.parquet")
    words = {w.lower() for name in s.product_name for w in re.findall(r"[^\W\d_]+", name)}
    groups = {}
    for w in words:
        groups.setdefault("".join(sorted(w)), []).append(w)
    got = {r.signature: (r.words, r.n) for r in m.product_name_anagram_groups_job(spark, base).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in groups.items()}


def current(p, keep=None):
    """Latest load per txn_id, then smallest status, then the kept columns (NULL last)."""
    from sparkwrangle.plans.common import PAYMENT_TIEBREAK

    cols = ["txn_id", "loaded_at", "status", *[c for c in PAYMENT_TIEBREAK if keep is None or c in keep]]
    p = p.sort_values(cols, ascending=[True, False] + [True] * (len(cols) - 2), na_position="last")
    return p.drop_duplicates("txn_id")


def test_stock_after_sales(spark, base):
    s = pd.read_parquet(f"{base}/catalog_snapshots.parquet")
    p = current(pd.read_parquet(f"{base}/payments.parquet"), ["product_id", "quantity"])
    p = p[p.status.fillna("").str.strip().str.lower() == "completed"]
    latest = s.sort_values("snapshot_month").drop_duplicates("product_id", keep="last")
    got = {r.product_id: (r.stock, r.sold, r.remaining) for r in m.stock_after_sales_job(spark, base).collect()}
    for r in latest.itertuples():
        sold = int(p[(p.product_id == r.product_id) & (p.loaded_at >= pd.Timestamp(r.snapshot_month))].quantity.fillna(0).sum())
        assert got[r.product_id] == (r.stock, sold, r.stock - sold)


def test_daily_quality(spark, base):
    pay = pd.read_parquet(f"{base}/payments.parquet")
    act = pd.read_parquet(f"{base}/user_actions.parquet")
    logs = pd.read_parquet(f"{base}/service_logs.parquet")
    codes = set(pd.read_parquet(f"{base}/code_lists.parquet").query("list_name == 'payment_status'").code)

    def valid_date(t):
        if t is None:
            return False
        t = t.strip()
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
            return False
        try:
            pd.Timestamp(t.replace("T", " "))
            return True
        except ValueError:
            return False

    pay["day"] = pay.loaded_at.dt.date
    pay["bad"] = [not (a == a and a is not None and a > 0) or (s or "").strip().lower() not in codes or not valid_date(d)
                  for a, s, d in zip(pay.amount, pay.status, pay.txn_date)]
    exp = {}
    for day, g in pay.groupby("day"):
        exp[day] = [len(g), len(g) - g.txn_id.nunique(), int(g.bad.sum()), 0, 0]
    first = act.groupby("event_id").arrival_time.min().dt.date.value_counts()
    rows = act.arrival_time.dt.date.value_counts()
    for day in set(first.index) | set(rows.index):
        exp.setdefault(day, [0, 0, 0, 0, 0])[3] = int(rows.get(day, 0) - first.get(day, 0))
    for day, g in logs.groupby(logs.received_at.dt.date):
        n = sum(1 for line in g.line if len(line.split()) > 2 and line.split()[2].upper() == "ERROR")
        exp.setdefault(day, [0, 0, 0, 0, 0])[4] = n
    got = {r.day: list(r)[1:] for r in q.daily_data_quality_job(spark, base).collect()}
    assert got == exp

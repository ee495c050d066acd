"""Payment jobs against their reference SQL, at sf0.01 and on the odd-rows tables."""

import pytest

from sparkwrangle.plans import payments as p
from tests.oracle import assert_same, duck

CASES = [
    (p.customer_summary_job, p.CUSTOMER_SUMMARY_SQL),
    (p.spend_by_customer_category_job, p.SPEND_BY_CUSTOMER_CATEGORY_SQL),
    (p.customer_payment_stats_job, p.CUSTOMER_PAYMENT_STATS_SQL),
    (p.payment_status_counts_job, p.PAYMENT_STATUS_COUNTS_SQL),
    (p.top_products_job, p.TOP_PRODUCTS_SQL),
    (p.payment_late_arrivals_job, p.PAYMENT_LATE_ARRIVALS_SQL),
    (p.offsetting_payment_pairs_job, p.OFFSETTING_PAYMENT_PAIRS_SQL),
    (p.customer_zero_sum_ranges_job, p.CUSTOMER_ZERO_SUM_RANGES_SQL),
    (p.payment_rolling_average_job, p.PAYMENT_ROLLING_AVERAGE_SQL),
    (p.payment_row_numbers_job, p.PAYMENT_ROW_NUMBERS_SQL),
    (p.completed_high_value_payments_job, p.COMPLETED_HIGH_VALUE_PAYMENTS_SQL),
    (p.payment_status_labels_job, p.PAYMENT_STATUS_LABELS_SQL),
    (p.state_category_grid_job, p.STATE_CATEGORY_GRID_SQL),
    (p.payment_units_expand_job, p.PAYMENT_UNITS_EXPAND_SQL),
    (p.payment_distinct_counts_job, p.PAYMENT_DISTINCT_COUNTS_SQL),
    (p.payment_null_profile_job, p.PAYMENT_NULL_PROFILE_SQL),
    (p.customers_any_quarter_job, p.CUSTOMERS_ANY_QUARTER_SQL),
    (p.customers_all_quarters_job, p.CUSTOMERS_ALL_QUARTERS_SQL),
    (p.lapsed_customers_job, p.LAPSED_CUSTOMERS_SQL),
    (p.single_half_customers_job, p.SINGLE_HALF_CUSTOMERS_SQL),
    (p.distinct_products_sold_job, p.DISTINCT_PRODUCTS_SOLD_SQL),
    (p.monthly_count_combine_job, p.MONTHLY_COUNT_COMBINE_SQL),
    (p.payment_quality_split_job, p.PAYMENT_QUALITY_SPLIT_SQL),
    (p.payment_current_state_job, p.PAYMENT_CURRENT_STATE_SQL),
    (p.payment_date_parse_job, p.PAYMENT_DATE_PARSE_SQL),
    (p.payment_sessions_job, p.PAYMENT_SESSIONS_SQL),
    (p.refund_rate_by_category_job, p.REFUND_RATE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)


def test_describe_all_matches_pandas(spark, data_root):
    import math

    import pandas as pd

    base = f"{data_root}/odd"
    pdf = pd.read_parquet(f"{base}/payments.parquet")
    got = {r.column_name: r for r in p.payments_describe_all_job(spark, base).collect()}
    assert list(got) == list(pdf.columns) or set(got) == set(pdf.columns)
    for c in pdf.columns:
        s = pdf[c].dropna()
        r = got[c]
        assert (r["count"], r["unique"]) == (len(s), s.nunique()), c
        if c == "loaded_at":
            text = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        elif c == "amount":
            text = s.map(lambda v: format(v, "f").rstrip("0").rstrip("."))
        elif c == "quantity":
            text = s.astype(int).astype(str)
        else:
            text = s
        vc = text.value_counts()
        top = sorted(vc[vc == vc.max()].index)[0]
        assert (r.top, r.freq) == (top, int(vc.max())), c
    for c in ("amount", "quantity"):
        s = pdf[c].dropna().astype(float)
        r = got[c]
        assert math.isclose(r.mean, s.mean()) and math.isclose(r.std, s.std())
        assert [r.q1, r.median, r.q3] == pytest.approx(list(s.quantile([0.25, 0.5, 0.75])))
        assert (r.min, r.max) == (s.min(), s.max())


def test_approx_distinct_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r.column_name: r.distinct_count for r in p.payment_distinct_counts_job(spark, base).collect()}
    approx = {r.column_name: r.approx_count for r in p.payment_distinct_counts_approx_job(spark, base).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(0.05 * n, 0), (c, n, approx[c])


def test_samples_exact_and_reproducible(spark, data_root):
    base = f"{data_root}/sf0.01"
    a = p.payment_sample(spark.read.parquet(f"{base}/payments.parquet"), n=1000, seed=3)
    b = p.payment_sample(spark.read.parquet(f"{base}/payments.parquet"), n=1000, seed=3)
    ids = [r.txn_id for r in a.collect()]
    assert len(ids) == len(set(ids)) == 1000
    assert sorted(ids) == sorted(r.txn_id for r in b.collect())
    other = {r.txn_id for r in p.payment_sample(spark.read.parquet(f"{base}/payments.parquet"), n=1000, seed=4).collect()}
    assert other != set(ids)
    n_current = spark.read.parquet(f"{base}/payments.parquet").select("txn_id").distinct().count()
    f = p.payment_sample_fraction(spark.read.parquet(f"{base}/payments.parquet"), frac=0.01, seed=3)
    fids = [r.txn_id for r in f.collect()]
    assert len(fids) == len(set(fids)) == round(0.01 * n_current)
    f2 = p.payment_sample_fraction(spark.read.parquet(f"{base}/payments.parquet"), frac=0.37, seed=3)
    assert f2.count() == round(0.37 * n_current)


def test_delays_ignore_session_time_zone(spark):
    """A made-up payment loaded 25 hours after its time, across a daylight-saving change."""
    import datetime as dt

    rows = [("T1", "C1", 10.0, "completed", "2025-03-09 01:30:00", "toys", "P1", 1, "CA", dt.datetime(2025, 3, 10, 2, 30))]
    df = spark.createDataFrame(rows, "txn_id string, customer_id string, amount double, status string, txn_date string, "
                                     "category string, product_id string, quantity int, state string, loaded_at timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = p.payment_late_arrivals(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.rows, r.dated, r.late, r.max_delay_hours) == (1, 1, 1, 25.0)

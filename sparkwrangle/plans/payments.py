"""Jobs over the payments feed.

Most of them start from the current state per ``txn_id`` (see
``current_payments``); set-style jobs over customer activity use every delivered
row. Money is summed exactly as decimals and rounded half-even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.dates import parse_iso_timestamp
from sparkwrangle.functions.text import norm_lower
from sparkwrangle.operators import aggregate, ordering, profiling, sets, windows
from sparkwrangle.operators.joins import pairs_with_sum
from sparkwrangle.plans.common import (
    SQL_CURRENT_PAYMENTS,
    sql_current_payments,
    cents,
    codes,
    current_payments,
    load,
    money,
    money_sum,
    sql_iso_ts,
    sql_norm,
    sql_trim,
    status_norm,
)
from sparkwrangle.sources.workspace import Workspace

COMPLETED = "completed"


def _completed(df: DataFrame) -> DataFrame:
    return df.filter(status_norm() == COMPLETED)


# ---------------------------------------------------------------- summaries

def customer_summary(payments: DataFrame) -> DataFrame:
    """One row per customer: payments, completed count and total, refunds, distinct
    products, and first and last parsed payment time."""
    cur = current_payments(payments, ['customer_id', 'amount', 'txn_date', 'product_id']).withColumns({"_s": status_norm(), "_ts": parse_iso_timestamp("txn_date")})
    done = F.col("_s") == COMPLETED
    return cur.groupBy("customer_id").agg(
        F.count("*").alias("payments"),
        F.count_if(done).alias("completed"),
        money(F.coalesce(money_sum(F.when(done, F.col("amount"))), F.lit(0))).alias("completed_total"),
        F.count_if((F.col("_s") == "refunded") | (F.col("amount") < 0)).alias("refunds"),
        F.count_distinct("product_id").alias("products"),
        F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts"),
    )


def customer_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer summary table and return it."""
    out = customer_summary(load(spark, base_dir, "payments"))
    return Workspace(spark, "customer_summary").write_and_read(out, "customer_summary")


CUSTOMER_SUMMARY_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount', 'txn_date', 'product_id'])},
c AS (SELECT *, {sql_norm('status')} AS s, {sql_iso_ts('txn_date')} AS ts FROM cur)
SELECT customer_id, count(*) AS payments,
  count(*) FILTER (WHERE s = 'completed') AS completed,
  round_even(coalesce(sum(CAST(amount AS DECIMAL(20,2))) FILTER (WHERE s = 'completed'), 0), 2)::DOUBLE AS completed_total,
  count(*) FILTER (WHERE s = 'refunded' OR amount < 0) AS refunds,
  count(DISTINCT product_id) AS products, min(ts) AS first_ts, max(ts) AS last_ts
FROM c GROUP BY customer_id
"""


def spend_by_customer_category(payments: DataFrame) -> DataFrame:
    """Completed spend and row count per (customer, category); NULL category is a group."""
    cur = current_payments(payments, ['customer_id', 'category', 'amount']).filter((status_norm(empty_as_null=True) == COMPLETED) & F.col("amount").isNotNull())
    out = aggregate.sum_by(cur.withColumn("_amt", F.col("amount").cast("decimal(20,2)")), ["customer_id", "category"], "_amt", name="total", count="n")
    return out.select("customer_id", "category", money(F.col("total")).alias("total"), "n")


def spend_by_customer_category_job(spark, base_dir):
    return spend_by_customer_category(load(spark, base_dir, "payments"))


SPEND_BY_CUSTOMER_CATEGORY_SQL = f"""
WITH {sql_current_payments(['customer_id', 'category', 'amount'])}
SELECT customer_id, category, round_even(sum(CAST(amount AS DECIMAL(20,2))), 2)::DOUBLE AS total, count(*) AS n
FROM cur WHERE {sql_norm('status')} = 'completed' AND amount IS NOT NULL
GROUP BY customer_id, category
"""


def customer_payment_stats(payments: DataFrame) -> DataFrame:
    """Per customer with completed payments: count, total, min, max and mean amount."""
    cur = current_payments(payments, ['customer_id', 'amount']).filter(status_norm(empty_as_null=True) == COMPLETED)
    stats = aggregate.group_stats(cur.withColumn("_amt", F.col("amount").cast("decimal(20,2)")), "customer_id", "_amt")
    return stats.select(
        "customer_id", "n", money(F.col("total")).alias("total"), F.col("min").cast("double").alias("min_amount"),
        F.col("max").cast("double").alias("max_amount"), F.col("mean").alias("mean_amount"),
    )


def customer_payment_stats_job(spark, base_dir):
    return customer_payment_stats(load(spark, base_dir, "payments"))


CUSTOMER_PAYMENT_STATS_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount'])}
SELECT customer_id, count(*) AS n, round_even(sum(CAST(amount AS DECIMAL(20,2))), 2)::DOUBLE AS total,
  min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM cur WHERE {sql_norm('status')} = 'completed' GROUP BY customer_id
"""


def category_product_totals(payments: DataFrame) -> DataFrame:
    """Per category, a map of product to completed spend and the category total."""
    cur = current_payments(payments, ['category', 'product_id', 'amount']).filter(
        (status_norm(empty_as_null=True) == COMPLETED) & F.col("amount").isNotNull() & F.col("category").isNotNull()
    )
    return aggregate.nested_totals(
        cur, "category", "product_id", F.col("amount").cast("decimal(20,2)"),
        name="totals", total="category_total", finish=money,
    )


def category_product_totals_job(spark, base_dir):
    return category_product_totals(load(spark, base_dir, "payments"))


def payment_status_counts(payments: DataFrame) -> DataFrame:
    """Frequency and share of each normalized status over current rows; NULL is a value."""
    cur = current_payments(payments, []).select(status_norm(empty_as_null=True).alias("status_norm"))
    return profiling.value_counts(cur, "status_norm")


def payment_status_counts_job(spark, base_dir):
    return payment_status_counts(load(spark, base_dir, "payments"))


PAYMENT_STATUS_COUNTS_SQL = f"""
WITH {sql_current_payments([])},
c AS (SELECT nullif({sql_norm('status')}, '') AS status_norm FROM cur)
SELECT status_norm, count(*) AS n, count(*) / (SELECT count(*) FROM c) AS share FROM c GROUP BY status_norm
"""


def top_products(payments: DataFrame, n: int = 10) -> DataFrame:
    """The n products with most current payments; ties to the earliest first load, then id."""
    cur = current_payments(payments, ['product_id'])
    top = ordering.most_common(cur, "product_id", n, "loaded_at", count="n", rank="rank")
    return top.select(F.col("rank").cast("int"), "product_id", "n")


def top_products_job(spark, base_dir):
    return top_products(load(spark, base_dir, "payments"))


TOP_PRODUCTS_SQL = f"""
WITH {sql_current_payments(['product_id'])},
c AS (SELECT product_id, count(*) AS n, min(loaded_at) AS f FROM cur GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, f, product_id) AS INT) AS rank, product_id, n
FROM c ORDER BY n DESC, f, product_id LIMIT 10
"""


def payment_late_arrivals(payments: DataFrame) -> DataFrame:
    """Per load day: delivered rows, rows with a parsed payment time, rows loaded more than
    a day after it, and the largest delay in hours."""
    df = payments.withColumns({"_ts": parse_iso_timestamp("txn_date"), "day": F.to_date("loaded_at")})
    # Zone-less difference: no session time zone, so no daylight-saving shifts.
    delay_us = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("loaded_at"))
    return df.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.count("_ts").alias("dated"),
        F.count_if(delay_us > F.lit(24 * 3600 * 1_000_000)).alias("late"),
        (F.max(delay_us) / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )


def payment_late_arrivals_job(spark, base_dir):
    return payment_late_arrivals(load(spark, base_dir, "payments"))


PAYMENT_LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT CAST(loaded_at AS DATE) AS day, loaded_at, {sql_iso_ts('txn_date')} AS ts FROM payments)
SELECT day, count(*) AS rows, count(ts) AS dated,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ts) > 86400000000) AS late,
  max(epoch_us(loaded_at) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM p GROUP BY day
"""


def payment_amount_quantiles_approx(payments: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of completed amounts per category (NULL category is a group).

    ``percentile_approx`` keeps a bounded sketch per group, whatever its size; its
    rank error is at most n / accuracy.
    """
    cur = current_payments(payments, ['category', 'amount']).filter((status_norm() == COMPLETED) & F.col("amount").isNotNull())
    qs = cur.groupBy("category").agg(F.percentile_approx("amount", list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return qs.select("category", F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value")))).select(
        "category", F.col("p").cast("double"), F.col("value").cast("double")
    )


def payment_amount_quantiles_approx_job(spark, base_dir):
    return payment_amount_quantiles_approx(load(spark, base_dir, "payments"))


# ---------------------------------------------------------------- ordered per customer

def customer_products_in_order(payments: DataFrame) -> DataFrame:
    """Per customer, its current payments' products ordered by payment time (NULL last),
    load time and id. One array per customer, so a customer must fit in a row."""
    cur = current_payments(payments, ['customer_id', 'product_id', 'txn_date']).withColumn("_ts", parse_iso_timestamp("txn_date"))
    out = aggregate.collect_ordered(cur, "customer_id", "product_id", ["_ts", "loaded_at", "txn_id"], name="products")
    return out.withColumn("n", F.size("products"))


def customer_products_in_order_job(spark, base_dir):
    return customer_products_in_order(load(spark, base_dir, "payments"))


def customer_product_quantity_pairs(payments: DataFrame) -> DataFrame:
    """Per customer, products and non-null quantities in load order, zipped pairwise and cut
    at the shorter list."""
    cur = current_payments(payments, ['customer_id', 'product_id', 'quantity'])
    order = ["loaded_at", "txn_id"]
    products = aggregate.collect_ordered(cur, "customer_id", "product_id", order, name="products")
    quantities = aggregate.collect_ordered(cur.filter(F.col("quantity").isNotNull()), "customer_id", "quantity", order, name="quantities")
    both = products.join(quantities, "customer_id", "left").withColumn(
        "quantities", F.coalesce("quantities", F.array().cast("array<int>"))
    )
    from sparkwrangle.operators.nested import zip_arrays

    return zip_arrays(both, ["products", "quantities"], ["product_id", "quantity"], name="pairs").select("customer_id", "pairs")


def customer_product_quantity_pairs_job(spark, base_dir):
    return customer_product_quantity_pairs(load(spark, base_dir, "payments"))


def offsetting_payment_pairs(payments: DataFrame) -> DataFrame:
    """Within each customer, every pair of current payments (earlier, later) whose cents
    cancel; NULL and zero amounts are ignored."""
    cur = current_payments(payments, ['customer_id', 'amount']).withColumn("_c", cents()).filter(F.col("_c").isNotNull() & (F.col("_c") != 0))
    pairs = pairs_with_sum(cur, "_c", 0, ["loaded_at", "txn_id"], "customer_id", id_col="txn_id")
    return pairs.select("customer_id", F.col("a_txn_id").alias("txn_a"), F.col("b_txn_id").alias("txn_b"), F.col("a__c").alias("cents_a"))


def offsetting_payment_pairs_job(spark, base_dir):
    return offsetting_payment_pairs(load(spark, base_dir, "payments"))


OFFSETTING_PAYMENT_PAIRS_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount'])},
c AS (SELECT customer_id, txn_id, loaded_at, CAST(round_even(amount * 100, 0) AS BIGINT) AS cents FROM cur
      WHERE amount IS NOT NULL AND round_even(amount * 100, 0) <> 0)
SELECT a.customer_id, a.txn_id AS txn_a, b.txn_id AS txn_b, a.cents AS cents_a
FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.cents + b.cents = 0
 AND (a.loaded_at < b.loaded_at OR (a.loaded_at = b.loaded_at AND a.txn_id < b.txn_id))
"""


def customer_zero_sum_ranges(payments: DataFrame, k: int = 0) -> DataFrame:
    """Per customer, the number of contiguous runs of current payments (load order) whose
    cents total k; NULL amounts count as 0."""
    cur = current_payments(payments, ['customer_id', 'amount'])
    # Project first: numbering checkpoints its input, and a checkpoint is not pruned later.
    cur = cur.select("customer_id", "loaded_at", "txn_id", F.coalesce(cents(), F.lit(0).cast("bigint")).alias("_c"))
    out = windows.count_ranges_with_sum(cur, "_c", k, ["loaded_at", "txn_id"], "customer_id", name="ranges")
    return out.select("customer_id", "ranges")


def customer_zero_sum_ranges_job(spark, base_dir):
    return customer_zero_sum_ranges(load(spark, base_dir, "payments"))


CUSTOMER_ZERO_SUM_RANGES_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount'])},
c AS (SELECT customer_id, sum(coalesce(CAST(round_even(amount * 100, 0) AS BIGINT), 0))
        OVER (PARTITION BY customer_id ORDER BY loaded_at, txn_id ROWS UNBOUNDED PRECEDING) AS p FROM cur),
z AS (SELECT customer_id, p FROM c UNION ALL SELECT DISTINCT customer_id, 0 FROM cur),
g AS (SELECT customer_id, p, count(*) AS k FROM z GROUP BY customer_id, p)
SELECT customer_id, CAST(sum(k * (k - 1) / 2) AS BIGINT) AS ranges FROM g GROUP BY customer_id
"""


def payment_rolling_average(payments: DataFrame, n: int = 3) -> DataFrame:
    """Per customer in load order, the mean of each non-null amount and up to n - 1 before
    it, computed in cents and rounded half-even to 2 places."""
    cur = current_payments(payments, ['customer_id', 'amount']).filter(F.col("amount").isNotNull()).withColumn("_c", cents())

    def aggs(w):
        mean_cents = F.sum("_c").over(w).cast("decimal(38,0)") / F.count("_c").over(w)
        return {"avg3": F.bround(mean_cents, 0) / 100}

    out = windows.trailing_frame(cur, "customer_id", ["loaded_at", "txn_id"], n, aggs)
    return out.select("customer_id", "txn_id", "amount", F.col("avg3").cast("double"))


def payment_rolling_average_job(spark, base_dir):
    return payment_rolling_average(load(spark, base_dir, "payments"))


PAYMENT_ROLLING_AVERAGE_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount'])},
c AS (SELECT customer_id, txn_id, amount, loaded_at, round_even(amount * 100, 0) AS cents FROM cur WHERE amount IS NOT NULL)
SELECT customer_id, txn_id, amount,
  (round_even(CAST((CAST(sum(cents) OVER w AS BIGINT) * 1000000) // count(*) OVER w AS DECIMAL(38, 0)) * 0.000001, 0) / 100)::DOUBLE AS avg3
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, txn_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def payment_row_numbers(payments: DataFrame) -> DataFrame:
    """Number every delivered row in global load order, 1..rows, without one-task sorting."""
    order = [F.col("loaded_at").asc_nulls_last(), F.col("txn_id").asc_nulls_last(), F.col("status").asc_nulls_last(), F.col("amount").asc_nulls_last()]
    # Project first: numbering checkpoints its input, and a checkpoint is not pruned later.
    slim = payments.select("loaded_at", "txn_id", "status", "amount")
    return ordering.number_rows(slim, order, start=1, name="rn").select("rn", "txn_id", "loaded_at")


def payment_row_numbers_job(spark, base_dir):
    return payment_row_numbers(load(spark, base_dir, "payments"))


PAYMENT_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at, txn_id, status NULLS LAST, amount NULLS LAST) AS rn, txn_id, loaded_at FROM payments
"""


# ---------------------------------------------------------------- filters, lookups, grids

def completed_high_value_payments(payments: DataFrame, min_amount: float = 500) -> DataFrame:
    """Current payments that are completed, have an amount of at least ``min_amount`` and a
    parseable date. Each condition is NULL-safe, so an unknown value excludes the row."""
    cur = current_payments(payments, ['customer_id', 'amount', 'txn_date'])
    keep = (
        F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & (F.col("amount") >= min_amount)
        & (F.coalesce(status_norm(), F.lit("")) == COMPLETED)
        & parse_iso_timestamp("txn_date").isNotNull()
    )
    from sparkwrangle.operators.records import filter_rows

    return filter_rows(cur, keep).select("txn_id", "customer_id", "amount", "txn_date")


def completed_high_value_payments_job(spark, base_dir):
    return completed_high_value_payments(load(spark, base_dir, "payments"))


COMPLETED_HIGH_VALUE_PAYMENTS_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount', 'txn_date'])}
SELECT txn_id, customer_id, amount, txn_date FROM cur
WHERE amount IS NOT NULL AND amount >= 500 AND {sql_norm('status')} = 'completed' AND {sql_iso_ts('txn_date')} IS NOT NULL
"""

# Display labels of payment statuses, supplied with the job: (status, label).
STATUS_LABELS = [("completed", "Paid"), ("pending", "Waiting"), ("failed", "Failed"), ("refunded", "Returned")]


def payment_status_labels(spark: SparkSession, payments: DataFrame, labels=STATUS_LABELS) -> DataFrame:
    """Attach display labels from a small supplied table; NULL when the status has none.

    The label table is built on the driver from a fixed list, so broadcasting it is safe.
    """
    from sparkwrangle.sources.local import table_from_local

    lab = table_from_local(spark, labels, ["_status", "label"])
    cur = current_payments(payments, []).withColumn("_status", status_norm())
    return cur.join(F.broadcast(lab), "_status", "left").select("txn_id", "status", "label")


def payment_status_labels_job(spark, base_dir):
    return payment_status_labels(spark, load(spark, base_dir, "payments"))


PAYMENT_STATUS_LABELS_SQL = f"""
WITH {sql_current_payments([])},
lab(s, label) AS (VALUES ('completed', 'Paid'), ('pending', 'Waiting'), ('failed', 'Failed'), ('refunded', 'Returned'))
SELECT txn_id, status, label FROM cur LEFT JOIN lab ON lab.s = {sql_norm('status')}
"""


def state_category_grid(payments: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Completed counts and totals for every allowed (state, category) pair, zero-filled.

    The grid is the product of two code lists, both small fixed lookups; counts are
    aggregated first and joined onto the grid.
    """
    from sparkwrangle.operators.joins import cross_grid

    states = codes(code_lists, "state").select(F.col("code").alias("state"))
    cats = codes(code_lists, "category").select(F.col("code").alias("category"))
    grid = cross_grid(states, cats)
    cur = current_payments(payments, ['state', 'category', 'amount']).filter(status_norm(empty_as_null=True) == COMPLETED)
    keyed = cur.select(F.upper(norm_lower("state")).alias("state"), norm_lower("category").alias("category"), "amount")
    agg = keyed.groupBy("state", "category").agg(F.count("*").alias("n"), money_sum("amount").alias("_t"))
    out = grid.join(agg, ["state", "category"], "left")
    return out.select(
        "state", "category",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        money(F.coalesce("_t", F.lit(0))).alias("total"),
    )


def state_category_grid_job(spark, base_dir):
    payments, code_lists = load(spark, base_dir, "payments", "code_lists")
    return state_category_grid(payments, code_lists)


STATE_CATEGORY_GRID_SQL = f"""
WITH {sql_current_payments(['state', 'category', 'amount'])},
st AS (SELECT code AS state FROM code_lists WHERE list_name = 'state'),
ca AS (SELECT code AS category FROM code_lists WHERE list_name = 'category'),
a AS (SELECT upper({sql_trim('state')}) AS state, {sql_norm('category')} AS category, count(*) AS n,
        sum(CAST(amount AS DECIMAL(20,2))) AS t
      FROM cur WHERE {sql_norm('status')} = 'completed' GROUP BY 1, 2)
SELECT st.state, ca.category, coalesce(a.n, 0) AS n, round_even(coalesce(a.t, 0), 2)::DOUBLE AS total
FROM st CROSS JOIN ca LEFT JOIN a ON a.state = st.state AND a.category = ca.category
"""


def payment_units_expand(payments: DataFrame) -> DataFrame:
    """One row per unit of each completed current payment (``Counter.elements``)."""
    cur = current_payments(payments, ['product_id', 'quantity']).filter(status_norm() == COMPLETED)
    return sets.expand_counts(cur, "quantity", unit="unit").select("txn_id", "product_id", F.col("unit").cast("int"))


def payment_units_expand_job(spark, base_dir):
    return payment_units_expand(load(spark, base_dir, "payments"))


PAYMENT_UNITS_EXPAND_SQL = f"""
WITH {sql_current_payments(['product_id', 'quantity'])}
SELECT txn_id, product_id, CAST(u.unit AS INT) AS unit
FROM cur, LATERAL (SELECT unnest(range(1, quantity + 1)) AS unit) u
WHERE {sql_norm('status')} = 'completed' AND quantity > 0
"""


def category_month_transpose(payments: DataFrame, code_lists: DataFrame, year: int = 2025) -> DataFrame:
    """Completed counts as a category-by-month matrix, transposed to one row per month
    holding the counts in category order (zeros where none)."""
    from sparkwrangle.operators.nested import transpose_matrix

    cats = codes(code_lists, "category").select(F.col("code").alias("category"), "sort_order")
    months = cats.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    cur = current_payments(payments, ['category']).filter((status_norm() == COMPLETED) & (F.year("loaded_at") == year))
    counts = cur.groupBy("category", F.month("loaded_at").alias("month")).agg(F.count("*").alias("n"))
    from sparkwrangle.operators.joins import cross_grid

    cells = cross_grid(cats, months).join(counts, ["category", "month"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    return transpose_matrix(cells, row="category", col="month", value="n", row_order="sort_order", name="counts")


def category_month_transpose_job(spark, base_dir):
    payments, code_lists = load(spark, base_dir, "payments", "code_lists")
    return category_month_transpose(payments, code_lists)


# ---------------------------------------------------------------- samples

def payment_sample(payments: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) current payments, uniformly and reproducibly by seed."""
    cur = current_payments(payments, ['customer_id', 'amount'])
    return ordering.sample_rows(cur, "txn_id", n, seed).select("txn_id", "customer_id", "amount")


def payment_sample_job(spark, base_dir):
    return payment_sample(load(spark, base_dir, "payments"))


def payment_sample_fraction(payments: DataFrame, frac: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly round(frac * N) current payments (half to even), reproducibly by seed."""
    cur = current_payments(payments, ['customer_id', 'amount'])
    return ordering.sample_fraction(cur, "txn_id", frac, seed).select("txn_id", "customer_id", "amount")


def payment_sample_fraction_job(spark, base_dir):
    return payment_sample_fraction(load(spark, base_dir, "payments"))


# ---------------------------------------------------------------- profiles

def payment_distinct_counts_job(spark, base_dir):
    return profiling.distinct_counts(load(spark, base_dir, "payments"))


PAYMENT_DISTINCT_COUNTS_SQL = """
UNPIVOT (SELECT count(DISTINCT txn_id) AS txn_id, count(DISTINCT customer_id) AS customer_id,
  count(DISTINCT amount) AS amount, count(DISTINCT status) AS status, count(DISTINCT txn_date) AS txn_date,
  count(DISTINCT category) AS category, count(DISTINCT product_id) AS product_id,
  count(DISTINCT quantity) AS quantity, count(DISTINCT state) AS state, count(DISTINCT loaded_at) AS loaded_at
  FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
"""


def payment_distinct_counts_approx_job(spark, base_dir):
    return profiling.distinct_counts(load(spark, base_dir, "payments"), approx=True, rsd=0.01)


def payments_describe_all_job(spark, base_dir):
    return profiling.describe_all(load(spark, base_dir, "payments"), numeric=["amount", "quantity"])


def payment_null_profile_job(spark, base_dir):
    return profiling.null_profile(load(spark, base_dir, "payments"))


PAYMENT_NULL_PROFILE_SQL = """
WITH n AS (UNPIVOT (SELECT count(*) FILTER (WHERE txn_id IS NULL) AS txn_id,
  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount,
  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE txn_date IS NULL) AS txn_date,
  count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
  count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE state IS NULL) AS state,
  count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE nulls),
r AS (SELECT count(*) AS rows FROM payments)
SELECT column_name, nulls, round_even(100.0 * nulls / rows, 2) AS pct FROM n, r
UNION ALL SELECT '__total__', sum(nulls)::BIGINT, round_even(100.0 * sum(nulls) / (max(rows) * 10), 2) FROM n, r
"""


# ---------------------------------------------------------------- customer activity sets

def _loaded(start: str, end: str) -> Column:
    """Whether a delivered row was loaded in [start, end)."""
    t = F.col("loaded_at")
    return (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))


def _quarters(payments: DataFrame, year: int = 2025) -> list[tuple[DataFrame, Column]]:
    """The rows of each quarter, as sides of one scan."""
    bounds = [f"{year}-01-01", f"{year}-04-01", f"{year}-07-01", f"{year}-10-01", f"{year + 1}-01-01"]
    return [(payments, _loaded(bounds[i], bounds[i + 1])) for i in range(4)]


def customers_any_quarter_job(spark, base_dir):
    return sets.union_keys(*_quarters(load(spark, base_dir, "payments")), keys="customer_id")


def customers_all_quarters_job(spark, base_dir):
    return sets.intersect_keys(*_quarters(load(spark, base_dir, "payments")), keys="customer_id")


def lapsed_customers_job(spark, base_dir):
    q = _quarters(load(spark, base_dir, "payments"))
    return sets.except_keys(q[0], q[3], "customer_id")


def single_half_customers_job(spark, base_dir, year: int = 2025):
    p = load(spark, base_dir, "payments")
    h1 = (p, _loaded(f"{year}-01-01", f"{year}-07-01"))
    h2 = (p, _loaded(f"{year}-07-01", f"{year + 1}-01-01"))
    return sets.symmetric_difference(h1, h2, "customer_id", labels=("H1", "H2"), side="half")


CUSTOMERS_ANY_QUARTER_SQL = "SELECT DISTINCT customer_id FROM payments WHERE year(loaded_at) = 2025"
CUSTOMERS_ALL_QUARTERS_SQL = (
    "SELECT customer_id FROM payments WHERE year(loaded_at) = 2025 GROUP BY customer_id HAVING count(DISTINCT quarter(loaded_at)) = 4"
)
LAPSED_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM payments WHERE year(loaded_at) = 2025 AND quarter(loaded_at) = 1
EXCEPT SELECT customer_id FROM payments WHERE year(loaded_at) = 2025 AND quarter(loaded_at) = 4
"""
SINGLE_HALF_CUSTOMERS_SQL = """
SELECT customer_id, CASE WHEN max(month(loaded_at)) <= 6 THEN 'H1' ELSE 'H2' END AS half
FROM payments WHERE year(loaded_at) = 2025 GROUP BY customer_id
HAVING count(DISTINCT month(loaded_at) > 6) = 1
"""


def distinct_products_sold_job(spark, base_dir):
    return sets.distinct_keys(load(spark, base_dir, "payments"), "product_id")


DISTINCT_PRODUCTS_SOLD_SQL = "SELECT DISTINCT product_id FROM payments"


def monthly_count_combine(payments: DataFrame, a_month: str = "2025-03-01", b_month: str = "2025-04-01", end: str = "2025-05-01") -> DataFrame:
    """Per-product row counts of two months combined by add, subtract, min and max; results
    of zero or less dropped."""
    both = payments.filter(_loaded(a_month, end)).groupBy("product_id").agg(
        F.count_if(_loaded(a_month, b_month)).alias("_a"), F.count_if(_loaded(b_month, end)).alias("_b")
    )
    return sets.combine_count_columns(both, "product_id", "_a", "_b", count="n")


def monthly_count_combine_job(spark, base_dir):
    return monthly_count_combine(load(spark, base_dir, "payments"))


MONTHLY_COUNT_COMBINE_SQL = """
WITH a AS (SELECT product_id, count(*) AS n FROM payments WHERE loaded_at >= '2025-03-01' AND loaded_at < '2025-04-01' GROUP BY 1),
b AS (SELECT product_id, count(*) AS n FROM payments WHERE loaded_at >= '2025-04-01' AND loaded_at < '2025-05-01' GROUP BY 1),
j AS (SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
      FROM a FULL JOIN b ON a.product_id = b.product_id),
r AS (SELECT 'add' AS op, product_id, a + b AS n FROM j UNION ALL SELECT 'subtract', product_id, a - b FROM j
      UNION ALL SELECT 'min', product_id, least(a, b) FROM j UNION ALL SELECT 'max', product_id, greatest(a, b) FROM j)
SELECT op, product_id, n FROM r WHERE n > 0
"""


# ---------------------------------------------------------------- quality split and current state

PAYMENT_RULES = ("amount", "status", "date")


def payment_rule_columns() -> dict:
    """Columns evaluating the amount and date rules; NULL-safe so an unknown value fails."""
    return {
        "_ok_amount": F.coalesce(F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") > 0), F.lit(False)),
        "_ok_date": parse_iso_timestamp("txn_date").isNotNull(),
    }


def payment_quality(payments: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Each delivered row with its rule results and the names of the failing rules.

    Allowed statuses are a code list (a small lookup) joined by broadcast.
    """
    allowed = codes(code_lists, "payment_status").select(F.col("code").alias("_sn"), F.lit(True).alias("_ok_status"))
    df = payments.withColumn("_sn", status_norm())
    df = df.join(F.broadcast(allowed), "_sn", "left").withColumn("_ok_status", F.coalesce("_ok_status", F.lit(False)))
    df = df.withColumns(payment_rule_columns())
    failed = F.array_compact(
        F.array(
            F.when(~F.col("_ok_amount"), F.lit("amount_ok")),
            F.when(~F.col("_ok_status"), F.lit("status_ok")),
            F.when(~F.col("_ok_date"), F.lit("date_ok")),
        )
    )
    return df.withColumn("failed_rules", failed).drop("_sn")


def payment_quality_split_job(spark, base_dir):
    """Write clean rows and rejected rows (with their failing rules) into a folder each; return the counts."""
    payments, code_lists = load(spark, base_dir, "payments", "code_lists")
    checked = payment_quality(payments, code_lists).withColumn("clean", F.size("failed_rules") == 0)
    written = Workspace(spark, "payment_quality_split").write_split(checked, "payments", by="clean")
    from sparkwrangle.operators.validate import quality_report

    return quality_report(
        written,
        {"amount": F.col("_ok_amount"), "status": F.col("_ok_status"), "date": F.col("_ok_date")},
    )


PAYMENT_QUALITY_SPLIT_SQL = f"""
WITH c AS (SELECT coalesce(amount IS NOT NULL AND amount > 0, false) AS a,
  coalesce({sql_norm('status')} IN (SELECT code FROM code_lists WHERE list_name = 'payment_status'), false) AS s,
  {sql_iso_ts('txn_date')} IS NOT NULL AS d FROM payments)
SELECT count(*) AS rows_in, count(*) FILTER (WHERE a AND s AND d) AS rows_clean,
  count(*) FILTER (WHERE NOT (a AND s AND d)) AS rows_dropped, count(*) FILTER (WHERE NOT a) AS fail_amount,
  count(*) FILTER (WHERE NOT s) AS fail_status, count(*) FILTER (WHERE NOT d) AS fail_date FROM c
"""


def payment_current_state_job(spark, base_dir):
    """Upsert the feed into a current-state table keyed by ``txn_id``, in a batch for each quarter
    of loads, with a saved high-water mark; then return the table."""
    from sparkwrangle.operators.upsert import KeyedUpsert

    payments = load(spark, base_dir, "payments")
    from sparkwrangle.plans.common import PAYMENT_TIEBREAK

    order = [F.col("loaded_at").desc(), F.col("status").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in PAYMENT_TIEBREAK]
    table = KeyedUpsert(Workspace(spark, "payment_current_state"), "payments_current", ["txn_id"], order, "loaded_at")
    months = [r[0] for r in payments.select(F.date_trunc("quarter", "loaded_at").alias("m")).distinct().orderBy("m").collect()]
    bounds = [m for m in months[1:]] + [None]
    table.apply_until(payments, *bounds)
    return table.current().select(*payments.columns)


PAYMENT_CURRENT_STATE_SQL = f"WITH {SQL_CURRENT_PAYMENTS} SELECT * FROM cur"


def payment_date_parse_job(spark, base_dir):
    """Lenient parse of every delivered row's payment date text."""
    p = load(spark, base_dir, "payments")
    from sparkwrangle.functions.dates import parse_timestamps

    out = parse_timestamps(p.select("txn_id", "txn_date", F.col("txn_date").alias("txn_ts")), ["txn_ts"])
    return out.withColumn("parsed", F.col("txn_ts").isNotNull())


PAYMENT_DATE_PARSE_SQL = f"SELECT txn_id, txn_date, {sql_iso_ts('txn_date')} AS txn_ts, {sql_iso_ts('txn_date')} IS NOT NULL AS parsed FROM payments"


# ---------------------------------------------------------------- sessions and refund rates

def payment_sessions(payments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per customer, bursts of current payments (load order) less than ``gap_minutes`` apart.

    The gap to the previous payment comes from a two-row trailing frame and the
    session number from a running sum of session starts; both are the block-split
    forms, so a customer holding a large share of all rows still spreads over tasks.
    """
    cur = current_payments(payments, ["customer_id", "amount"])
    order = ["loaded_at", "txn_id"]

    def prev(w):
        return {"_n": F.count("*").over(w), "_prev": F.min("loaded_at").over(w)}

    framed = windows.trailing_frame(cur, "customer_id", order, 2, prev)
    gap_us = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("loaded_at"))
    starts = framed.withColumn("_start", ((F.col("_n") == 1) | (gap_us >= F.lit(gap_minutes * 60 * 1_000_000))).cast("long"))
    numbered = windows.running_sum(starts, "_start", order, "customer_id", name="session")
    return numbered.groupBy("customer_id", "session").agg(
        F.min("loaded_at").alias("start_at"),
        F.max("loaded_at").alias("end_at"),
        F.count("*").alias("payments"),
        money(F.coalesce(money_sum("amount"), F.lit(0))).alias("amount_total"),
    )


def payment_sessions_job(spark, base_dir):
    return payment_sessions(load(spark, base_dir, "payments"))


PAYMENT_SESSIONS_SQL = f"""
WITH {sql_current_payments(['customer_id', 'amount'])},
g AS (SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL OR epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS s
      FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, txn_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY loaded_at, txn_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT customer_id, CAST(session AS BIGINT) AS session, min(loaded_at) AS start_at, max(loaded_at) AS end_at, count(*) AS payments,
  round_even(coalesce(sum(CAST(amount AS DECIMAL(20,2))), 0), 2)::DOUBLE AS amount_total
FROM n GROUP BY customer_id, session
"""


def refund_rate_by_category(payments: DataFrame) -> DataFrame:
    """Per category (NULL its own group) and load month: completed and refunded current
    payments, and the refunded share of the two (NULL when neither occurs)."""
    cur = current_payments(payments, ["category"]).withColumn("_s", status_norm())
    out = cur.groupBy("category", F.trunc(F.to_date("loaded_at"), "month").alias("month")).agg(
        F.count_if(F.col("_s") == COMPLETED).alias("completed"), F.count_if(F.col("_s") == "refunded").alias("refunded")
    )
    denom = F.col("completed") + F.col("refunded")
    return out.withColumn("refund_rate", F.when(denom > 0, F.col("refunded") / denom))


def refund_rate_by_category_job(spark, base_dir):
    return refund_rate_by_category(load(spark, base_dir, "payments"))


REFUND_RATE_BY_CATEGORY_SQL = f"""
WITH {sql_current_payments(['category'])},
c AS (SELECT category, CAST(date_trunc('month', loaded_at) AS DATE) AS month, count(*) FILTER (WHERE {sql_norm('status')} = 'completed') AS completed,
  count(*) FILTER (WHERE {sql_norm('status')} = 'refunded') AS refunded FROM cur GROUP BY 1, 2)
SELECT category, month, completed, refunded, CASE WHEN completed + refunded > 0 THEN refunded / (completed + refunded) END AS refund_rate FROM c
"""

"""Jobs over monthly catalog snapshots and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkwrangle.operators import aggregate, ordering, sets, windows
from sparkwrangle.plans.common import current_payments, load, status_norm
from sparkwrangle.sources.workspace import Workspace


def catalog_snapshot_diff(snapshots: DataFrame, year: int = 2025) -> DataFrame:
    """For each month of ``year`` after the first one present, products added, removed or
    kept against the previous calendar month.

    All month pairs are compared in one pass: the previous month's rows are shifted
    forward one month, and a membership mask per (month, product) labels them. The
    target months are at most twelve, so that table is broadcast.
    """
    s = snapshots.select(F.trunc("snapshot_month", "month").alias("month"), "product_id").distinct()
    in_year = s.filter(F.year("month") == year)
    months = in_year.select("month").distinct()
    first = s.agg(F.min("month").alias("_first"))
    targets = months.join(F.broadcast(first), F.col("month") > F.col("_first")).select("month")
    new = s.join(F.broadcast(targets), "month")
    old = s.select(F.add_months("month", 1).alias("month"), "product_id").join(F.broadcast(targets), "month")
    return sets.snapshot_diff(old, new, ["month", "product_id"], name="change")


def catalog_change_history(snapshots: DataFrame) -> DataFrame:
    """Each version of a product with the months in which it held.

    A version is an unbroken run of months with equal name, category and price. It ends
    with the month after its last one, or is open when that is the table's latest month.
    """
    values = ["product_name", "category", "price"]
    s = snapshots.select("product_id", "snapshot_month", *values).distinct()
    by_month = Window.partitionBy("product_id").orderBy("snapshot_month")
    same = F.lag("snapshot_month").over(by_month) == F.add_months("snapshot_month", -1)
    for c in values:
        same = same & F.lag(c).over(by_month).eqNullSafe(F.col(c))
    starts = s.withColumn("_new", F.when(same, 0).otherwise(1))
    runs = starts.withColumn("_run", F.sum("_new").over(by_month)).groupBy("product_id", "_run", *values)
    spans = runs.agg(F.min("snapshot_month").alias("valid_from"), F.max("snapshot_month").alias("_last"))
    latest = snapshots.agg(F.max("snapshot_month").alias("_latest"))  # one row
    until = F.when(F.col("_last") < F.col("_latest"), F.add_months("_last", 1))
    return spans.crossJoin(F.broadcast(latest)).select("product_id", "valid_from", until.alias("valid_to"), *values)


def catalog_change_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history table and return it."""
    out = catalog_change_history(load(spark, base_dir, "catalog_snapshots"))
    return Workspace(spark, "catalog_change_history").write_and_read(out, "catalog_history")


CATALOG_CHANGE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT product_id, snapshot_month AS m, product_name, category, price FROM catalog_snapshots),
g AS (SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY product_id, product_name, category, price ORDER BY m) AS run FROM s)
SELECT product_id, min(m) AS valid_from,
  CASE WHEN max(m) < (SELECT max(m) FROM s) THEN CAST(max(m) + INTERVAL 1 MONTH AS DATE) END AS valid_to, product_name, category, price
FROM g GROUP BY product_id, product_name, category, price, run
"""


def catalog_snapshot_diff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_snapshot_diff(load(spark, base_dir, "catalog_snapshots"))


CATALOG_SNAPSHOT_DIFF_SQL = """
WITH s AS (SELECT DISTINCT snapshot_month AS month, product_id FROM catalog_snapshots),
t AS (SELECT DISTINCT month FROM s WHERE year(month) = 2025 AND month > (SELECT min(month) FROM s)),
n AS (SELECT s.month, product_id FROM s JOIN t USING (month)),
o AS (SELECT CAST(s.month + INTERVAL 1 MONTH AS DATE) AS month, product_id FROM s WHERE CAST(s.month + INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM t))
SELECT coalesce(n.month, o.month) AS month, coalesce(n.product_id, o.product_id) AS product_id,
  CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'unchanged' END AS change
FROM n FULL JOIN o ON n.month = o.month AND n.product_id = o.product_id
"""


def price_change_leave_one_out_job(spark, base_dir):
    s = load(spark, base_dir, "catalog_snapshots")
    w = Window.partitionBy("product_id").orderBy("snapshot_month")
    prev = F.lag("price").over(w)
    factor = F.when(prev.isNull(), F.lit(1.0)).when(prev == 0, F.lit(None).cast("double")).otherwise(F.col("price") / prev)
    f = s.select("product_id", "snapshot_month", factor.alias("factor"))
    out = windows.product_of_others(f, "factor", "snapshot_month", "product_id", name="others")
    return out.select("product_id", "snapshot_month", "factor", "others")


def product_name_anagram_groups_job(spark, base_dir):
    s = load(spark, base_dir, "catalog_snapshots")
    words = s.select(F.explode(F.regexp_extract_all("product_name", F.lit(r"\p{L}+"), F.lit(0))).alias("w")).select(F.lower("w").alias("w"))
    out = aggregate.group_by_signature(words, "w", aggregate.sorted_letters(F.col("_w")), name="words", sig="signature", count="n")
    return out.select("signature", "words", F.col("n").cast("int"))


def stock_after_sales(snapshots: DataFrame, payments: DataFrame) -> DataFrame:
    """Latest snapshot stock per product less completed quantities loaded since that month began.

    Sales are first totalled per (product, load month), so the join with the
    snapshot table sees one row per product and month, not raw payments.
    """
    latest = ordering.dedup_keep_first(snapshots, "product_id", [F.col("snapshot_month").desc()], removed=None).select(
        "product_id", "snapshot_month", "stock"
    )
    sold = current_payments(payments, ["product_id", "quantity"]).filter(status_norm() == "completed").groupBy(
        "product_id", F.trunc(F.to_date("loaded_at"), "month").alias("_m")
    ).agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_q"))
    j = latest.join(sold, (latest["product_id"] == sold["product_id"]) & (sold["_m"] >= latest["snapshot_month"]), "left").drop(sold["product_id"])
    out = j.groupBy("product_id", "snapshot_month", "stock").agg(F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("sold"))
    return out.withColumn("remaining", F.col("stock") - F.col("sold"))


def stock_after_sales_job(spark, base_dir):
    return stock_after_sales(*load(spark, base_dir, "catalog_snapshots", "payments"))


def code_list_rotate_job(spark, base_dir, k: int = 2):
    c = load(spark, base_dir, "code_lists")
    return windows.rotate_rows(c, k, ["sort_order", "code"], "list_name").select("list_name", "code", "new_pos")


CODE_LIST_ROTATE_SQL = """
SELECT list_name, code, CAST(((row_number() OVER w - 1 + 2) % count(*) OVER (PARTITION BY list_name) + count(*) OVER (PARTITION BY list_name))
  % count(*) OVER (PARTITION BY list_name) AS INT) AS new_pos
FROM code_lists WINDOW w AS (PARTITION BY list_name ORDER BY sort_order, code)
"""

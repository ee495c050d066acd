"""Jobs that run user-supplied Python logic over payments."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators.custom import Accumulator, apply_record_function, fold_groups, ship_by_value
from sparkwrangle.plans.common import cents, current_payments, load, status_norm

ship_by_value(__name__)

REVIEW_SCHEMA = "txn_id string, customer_id string, amount double, status string, flag string"


def review_rule(rec: dict) -> dict | None:
    """A review rule written as plain Python: drop records without an amount, and flag large
    refunds, large payments and other refunds."""
    amount = rec["amount"]
    if amount is None:
        return None
    status = (rec["status"] or "").strip().lower()
    if amount <= -100:
        flag = "large_refund"
    elif amount >= 1000:
        flag = "large_payment"
    elif amount < 0 or status == "refunded":
        flag = "refund"
    else:
        flag = "ok"
    return {"txn_id": rec["txn_id"], "customer_id": rec["customer_id"], "amount": amount, "status": status, "flag": flag}


def custom_payment_rule_job(spark: SparkSession, base_dir: str, rule=review_rule) -> DataFrame:
    cur = current_payments(load(spark, base_dir, "payments"), ["customer_id", "amount"]).select("txn_id", "customer_id", "amount", "status")
    return apply_record_function(cur, rule, REVIEW_SCHEMA)


Streak = namedtuple("Streak", "n cents prefix suffix best all_done")


def _streak_merge(a: Streak, b: Streak) -> Streak:
    return Streak(
        a.n + b.n,
        a.cents + b.cents,
        a.n + b.prefix if a.all_done else a.prefix,
        b.n + a.suffix if b.all_done else b.suffix,
        max(a.best, b.best, a.suffix + b.prefix),
        a.all_done and b.all_done,
    )


def _streak_step(state: Streak, row) -> Streak:
    done = row.done
    one = Streak(1, int(row.cents) if done and row.cents == row.cents and row.cents is not None else 0, int(done), int(done), int(done), bool(done))
    return _streak_merge(state, one)


# Per customer in load order: payments, completed cents and the longest run of
# consecutive completed payments, as a mergeable accumulator.
COMPLETED_STREAK = Accumulator(
    zero=lambda: Streak(0, 0, 0, 0, 0, True),
    step=_streak_step,
    merge=_streak_merge,
    finish=lambda s: (s.n, s.cents, s.best),
)

FOLD_SCHEMA = "payments long, completed_cents long, longest_completed_streak long"


def custom_customer_fold_job(spark, base_dir, acc: Accumulator = COMPLETED_STREAK, schema: str = FOLD_SCHEMA):
    cur = current_payments(load(spark, base_dir, "payments"), ["customer_id", "amount"])
    rows = cur.select(
        "customer_id", "loaded_at", "txn_id",
        (status_norm() == "completed").alias("done"), F.coalesce(cents(), F.lit(0)).alias("cents"),
    ).withColumn("done", F.coalesce("done", F.lit(False)))
    return fold_groups(rows, ["customer_id"], ["loaded_at", "txn_id"], acc, schema)

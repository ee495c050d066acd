"""Cross-feed daily data-quality figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx
from sparkwrangle.plans.common import load
from sparkwrangle.plans.payments import payment_quality
from sparkwrangle.sources.workspace import Workspace

FIGURES = ["payment_rows", "payment_repeats", "payment_rejects", "action_redeliveries", "error_lines"]


def daily_data_quality(payments: DataFrame, actions: DataFrame, logs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """One row per day seen in any feed: payment rows, repeats and rule failures, action
    redeliveries, and error log lines. Each feed is aggregated per day on its own and
    the small daily results are joined."""
    checked = payment_quality(payments, code_lists).withColumn("day", F.to_date("loaded_at"))
    per_txn = checked.groupBy("day", "txn_id").agg(F.count("*").alias("_n"), F.count_if(F.size("failed_rules") > 0).alias("_bad"))
    pay = per_txn.groupBy("day").agg(
        F.sum("_n").alias("payment_rows"), (F.sum("_n") - F.count("*")).alias("payment_repeats"), F.sum("_bad").alias("payment_rejects")
    )
    first = actions.groupBy("event_id").agg(F.min("arrival_time").alias("_first"))
    arrivals = actions.groupBy(F.to_date("arrival_time").alias("day")).agg(F.count("*").alias("_rows"))
    firsts = first.groupBy(F.to_date("_first").alias("day")).agg(F.count("*").alias("_firsts"))
    act = arrivals.join(firsts, "day", "full").select(
        "day", (F.coalesce("_rows", F.lit(0)) - F.coalesce("_firsts", F.lit(0))).alias("action_redeliveries")
    )
    third = F.upper(F.get(tx.words("line"), 2))
    errs = logs.groupBy(F.to_date("received_at").alias("day")).agg(F.count_if(F.coalesce(third == "ERROR", F.lit(False))).alias("error_lines"))
    out = reduce(lambda a, b: a.join(b, "day", "full"), [pay, act, errs])
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FIGURES])


def daily_data_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily quality table and return it."""
    out = daily_data_quality(*load(spark, base_dir, "payments", "user_actions", "service_logs", "code_lists"))
    return Workspace(spark, "daily_data_quality").write_and_read(out, "daily_quality")

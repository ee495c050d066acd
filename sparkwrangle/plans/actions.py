"""Jobs over the clickstream: deduplication, per-user sequences, daily action sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.text import norm_lower
from sparkwrangle.operators import aggregate, joins, nested, ordering, summaries, windows
from sparkwrangle.plans.common import codes, load, sql_norm
from sparkwrangle.sources.local import table_from_local
from sparkwrangle.sources.workspace import Workspace

EVENT_ORDER = ["event_time", "event_id"]


def first_deliveries(actions: DataFrame, removed: str | None = None) -> DataFrame:
    """One row per event: its first delivery (smallest arrival time)."""
    order = [F.col("arrival_time").asc(), F.col("event_id").asc()]
    return ordering.dedup_keep_first(actions, "event_id", order, removed=removed)


def action_norm() -> F.Column:
    return norm_lower("action")


def action_dedup_keep_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = first_deliveries(load(spark, base_dir, "user_actions"), removed="removed")
    return out.select("event_id", "user_id", "action", "event_time", "arrival_time", "removed")


def action_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per month, how many users viewed, then added to the cart, then purchased, each step
    strictly later than the first time of the one before. Repeated deliveries change nothing."""
    key = ["user_id", "month"]
    a = actions.select("user_id", F.trunc(F.to_date("event_time"), "month").alias("month"), action_norm().alias("_a"), "event_time")
    at = lambda action: F.when(F.col("_a") == action, F.col("event_time"))
    ends = a.groupBy(*key).agg(F.min(at("view")).alias("_view"), F.max(at("purchase")).alias("_purchase")).filter(F.col("_view").isNotNull())
    later = a.filter(F.col("_a") == "add_to_cart").join(ends, key).filter(F.col("event_time") > F.col("_view"))
    carts = later.groupBy(*key).agg(F.min("event_time").alias("_cart"))
    return ends.join(carts, key, "left").groupBy("month").agg(
        F.count("*").alias("viewed"), F.count("_cart").alias("carted"), F.count_if(F.col("_purchase") > F.col("_cart")).alias("purchased")
    )


def action_purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_purchase_funnel(load(spark, base_dir, "user_actions"))


ACTION_PURCHASE_FUNNEL_SQL = f"""
WITH a AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month, {sql_norm('action')} AS act, event_time AS t FROM user_actions),
v AS (SELECT user_id, month, min(t) AS t FROM a WHERE act = 'view' GROUP BY 1, 2),
c AS (SELECT a.user_id, a.month, min(a.t) AS t FROM a JOIN v ON a.user_id = v.user_id AND a.month = v.month AND a.t > v.t WHERE act = 'add_to_cart' GROUP BY 1, 2),
p AS (SELECT DISTINCT a.user_id, a.month FROM a JOIN c ON a.user_id = c.user_id AND a.month = c.month AND a.t > c.t WHERE act = 'purchase')
SELECT v.month, count(*) AS viewed, count(c.user_id) AS carted, count(p.user_id) AS purchased
FROM v LEFT JOIN c ON c.user_id = v.user_id AND c.month = v.month LEFT JOIN p ON p.user_id = v.user_id AND p.month = v.month GROUP BY 1
"""


SQL_FIRST_DELIVERIES = """f AS (SELECT * EXCLUDE (_rn, _n) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _rn,
  count(*) OVER (PARTITION BY event_id) AS _n FROM user_actions) WHERE _rn = 1)"""

ACTION_DEDUP_KEEP_FIRST_SQL = """
SELECT event_id, user_id, action, event_time, arrival_time, _n - 1 AS removed FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _rn, count(*) OVER (PARTITION BY event_id) AS _n
  FROM user_actions) WHERE _rn = 1
"""


def user_rolling_mean_batch(actions: DataFrame, n: int = 3) -> DataFrame:
    """Per user in event order, the mean of each event's value and up to n - 1 before it,
    rounded half-even to 2 places (summed exactly as decimals)."""
    f = first_deliveries(actions).filter(F.col("value").isNotNull()).select(
        "event_id", "user_id", "event_time", "value", F.col("value").cast("decimal(30,6)").alias("_v")
    )

    def aggs(w):
        return {"mean3": F.bround(F.sum("_v").over(w) / F.count("_v").over(w), 2).cast("double")}

    out = windows.trailing_frame(f, "user_id", EVENT_ORDER, n, aggs)
    return out.select("event_id", "user_id", "value", "mean3")


def user_rolling_mean_batch_job(spark, base_dir):
    return user_rolling_mean_batch(load(spark, base_dir, "user_actions"))


USER_ROLLING_MEAN_BATCH_SQL = f"""
WITH {SQL_FIRST_DELIVERIES}
SELECT event_id, user_id, value, (round_even(CAST(((CAST(sum(round_even(value * 1000000, 0)) OVER w AS HUGEINT) * 100) // count(*) OVER w) AS DECIMAL(38,0)) * 0.00000001, 2))::DOUBLE AS mean3
FROM f WHERE value IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def user_last_actions(actions: DataFrame, n: int = 5) -> DataFrame:
    """After each event, the user's last n normalized actions, oldest first."""
    f = first_deliveries(actions).select("event_id", "user_id", "event_time", action_norm().alias("_a"))
    out = windows.trailing_buffer(f, "_a", n, EVENT_ORDER, "user_id", name="last5")
    return out.select("event_id", "user_id", "last5")


def user_last_actions_job(spark, base_dir):
    return user_last_actions(load(spark, base_dir, "user_actions"))


USER_LAST_ACTIONS_SQL = f"""
WITH {SQL_FIRST_DELIVERIES}
SELECT event_id, user_id, list({sql_norm('action')}) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS last5 FROM f
"""


def user_active_day_streak_job(spark, base_dir):
    actions = load(spark, base_dir, "user_actions")
    days = actions.select("user_id", F.unix_date(F.to_date("event_time")).alias("_d"))
    return windows.longest_run(days, "_d", "user_id", name="longest", count="active_days")


USER_ACTIVE_DAY_STREAK_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM user_actions),
g AS (SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS len FROM g GROUP BY 1, 2)
SELECT user_id, CAST(max(len) AS INT) AS longest, CAST(sum(len) AS INT) AS active_days FROM r GROUP BY user_id
"""


def user_distinct_actions_job(spark, base_dir):
    actions = load(spark, base_dir, "user_actions").withColumn("_a", action_norm())
    out = aggregate.collect_distinct(actions, "user_id", "_a", name="actions")
    return out.withColumn("n", F.size("actions"))


USER_DISTINCT_ACTIONS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT {sql_norm('action')})) AS actions, CAST(count(DISTINCT {sql_norm('action')}) AS INT) AS n
FROM user_actions GROUP BY user_id
"""

REQUIRED_ACTIONS = ("add_to_cart", "purchase", "view")


def user_day_required_actions_job(spark, base_dir):
    actions = load(spark, base_dir, "user_actions")
    per_day = aggregate.collect_distinct(
        actions.select("user_id", F.to_date("event_time").alias("day"), action_norm().alias("_a")), ["user_id", "day"], "_a", name="_set"
    )
    checks = nested.check_required_items(F.col("_set"), REQUIRED_ACTIONS)
    return per_day.select("user_id", "day", checks["missing"].alias("missing"), checks["complete"].alias("complete"))


USER_DAY_REQUIRED_ACTIONS_SQL = f"""
WITH g AS (SELECT user_id, CAST(event_time AS DATE) AS day, list(DISTINCT {sql_norm('action')}) AS s FROM user_actions GROUP BY 1, 2)
SELECT user_id, day, list_sort(list_filter(['add_to_cart', 'purchase', 'view'], lambda x: NOT list_contains(s, x))) AS missing,
  len(list_filter(['add_to_cart', 'purchase', 'view'], lambda x: NOT list_contains(s, x))) = 0 AS complete FROM g
"""


def action_counts_over_domain_job(spark, base_dir):
    actions, code_lists = load(spark, base_dir, "user_actions", "code_lists")
    f = first_deliveries(actions).select(action_norm().alias("action"))
    domain = codes(code_lists, "action").select(F.col("code").alias("action"))
    return aggregate.counts_over_domain(f, domain, "action")


ACTION_COUNTS_OVER_DOMAIN_SQL = f"""
WITH {SQL_FIRST_DELIVERIES}, c AS (SELECT {sql_norm('action')} AS action, count(*) AS n FROM f GROUP BY 1)
SELECT code AS action, coalesce(n, 0) AS n FROM code_lists LEFT JOIN c ON c.action = code WHERE list_name = 'action'
"""

# Labels of known daily action sets, supplied with the job: (actions, label).
ACTION_SET_LABELS = [
    (["view"], "browse"),
    (["click", "view"], "explore"),
    (["add_to_cart", "view"], "consider"),
    (["add_to_cart", "purchase", "view"], "buy"),
]


def action_set_label(spark: SparkSession, actions: DataFrame, labels=ACTION_SET_LABELS) -> DataFrame:
    """Label each user-day by its exact set of actions, whatever their order or repeats."""
    per_day = aggregate.collect_distinct(
        actions.select("user_id", F.to_date("event_time").alias("day"), action_norm().alias("_a")), ["user_id", "day"], "_a", name="actions"
    )
    lookup = table_from_local(spark, labels, ["_set", "label"], schema="_set array<string>, label string")
    return joins.lookup_by_set(per_day, "actions", F.broadcast(lookup), "_set", ["label"]).select("user_id", "day", "actions", "label")


def action_set_label_job(spark, base_dir):
    return action_set_label(spark, load(spark, base_dir, "user_actions"))


ACTION_SET_LABEL_SQL = f"""
WITH g AS (SELECT user_id, CAST(event_time AS DATE) AS day, list_sort(list(DISTINCT {sql_norm('action')})) AS actions FROM user_actions GROUP BY 1, 2),
l(s, label) AS (VALUES (['view'], 'browse'), (['click', 'view'], 'explore'), (['add_to_cart', 'view'], 'consider'),
  (['add_to_cart', 'purchase', 'view'], 'buy'))
SELECT user_id, day, actions, label FROM g LEFT JOIN l ON l.s = g.actions
"""


def actions_payments_timeline(actions: DataFrame, payments: DataFrame, user_id: str, customer_id: str) -> DataFrame:
    """One user's actions and one customer's payments on a single timeline, every row kept;
    actions come first on equal times."""
    a = actions.filter(F.col("user_id") == user_id).select(
        F.col("event_time").alias("t"), F.col("event_id").alias("id"), F.col("arrival_time").alias("_tb_time"), F.lit(None).cast("string").alias("_tb_text")
    )
    b = payments.filter(F.col("customer_id") == customer_id).select(
        F.col("loaded_at").alias("t"), F.col("txn_id").alias("id"), F.lit(None).cast("timestamp_ntz").alias("_tb_time"), F.col("status").alias("_tb_text")
    )
    merged = ordering.merge_ordered(a, b, ["t", "id", "_tb_time", "_tb_text"], side="side", labels=("a", "b"), pos="pos")
    return merged.select("pos", "side", "id", "t")


def actions_payments_timeline_job(spark, base_dir, user_id: str = "USR999000000001", customer_id: str = "CUS999000000001"):
    actions, payments = load(spark, base_dir, "user_actions", "payments")
    return actions_payments_timeline(actions, payments, user_id, customer_id)


ACTIONS_PAYMENTS_TIMELINE_SQL = """
WITH u AS (SELECT event_time AS t, 'a' AS side, event_id AS id, arrival_time AS tb1, NULL::VARCHAR AS tb2 FROM user_actions WHERE user_id = 'USR999000000001'
  UNION ALL SELECT loaded_at, 'b', txn_id, NULL::TIMESTAMP, status FROM payments WHERE customer_id = 'CUS999000000001')
SELECT row_number() OVER (ORDER BY t, side, id, tb1 NULLS LAST, tb2 NULLS LAST) AS pos, side, id, t FROM u
"""


def device_audience_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and two devices: about how many users were on either and on both.

    The job writes one sketch of users per device and day; months come from those.
    """
    space = Workspace(spark, "device-audiences")
    rows = load(spark, base_dir, "user_actions").select(norm_lower("device").alias("device"), "user_id", F.to_date("event_time").alias("day"))
    daily = space.write_and_read(summaries.daily_audiences(rows.where("device != ''"), ["device"], "day", "user_id"), "daily_users")
    pairs = summaries.audience_overlaps(daily, F.trunc("day", "month"), "device")
    return pairs.select(F.col("period").alias("month"), "device_a", "device_b", F.col("either").alias("users_either"), F.col("both").alias("users_both"))

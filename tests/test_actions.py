"""Clickstream jobs against their reference SQL, at sf0.01 and on the odd-rows tables."""

import pytest

from sparkwrangle.plans import actions as m
from tests.oracle import assert_same, duck

CASES = [
    (m.action_dedup_keep_first_job, m.ACTION_DEDUP_KEEP_FIRST_SQL),
    (m.user_rolling_mean_batch_job, m.USER_ROLLING_MEAN_BATCH_SQL),
    (m.user_last_actions_job, m.USER_LAST_ACTIONS_SQL),
    (m.user_active_day_streak_job, m.USER_ACTIVE_DAY_STREAK_SQL),
    (m.user_distinct_actions_job, m.USER_DISTINCT_ACTIONS_SQL),
    (m.user_day_required_actions_job, m.USER_DAY_REQUIRED_ACTIONS_SQL),
    (m.action_counts_over_domain_job, m.ACTION_COUNTS_OVER_DOMAIN_SQL),
    (m.action_set_label_job, m.ACTION_SET_LABEL_SQL),
    (m.actions_payments_timeline_job, m.ACTIONS_PAYMENTS_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)

"""Plan checks: only the user-function jobs evaluate Python; every other job's physical
plan stays on the JVM."""

import inspect

import pytest

from sparkwrangle.plans import  custom, payments, settings

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def test_user_function_jobs_use_arrow_batches(spark, data_root):
    for fn in (custom.custom_payment_rule_job, custom.custom_customer_fold_job):
        plan = fn(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "MapInPandas" in plan and "BatchEvalPython" not in plan

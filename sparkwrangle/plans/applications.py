"""Jobs that follow a loan application through its credit checks and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.text import norm_lower
from sparkwrangle.operators.text import parse_json_payloads
from sparkwrangle.operators.windows import exact_medians
from sparkwrangle.plans.common import load, sql_norm
from sparkwrangle.sources.files import load_csv_apart, scan_json, write_json
from sparkwrangle.sources.schemas import SCHEMAS
from sparkwrangle.sources.workspace import Workspace

_HOUR = 3_600_000_000  # microseconds


def application_approval_latency(applications: DataFrame, checks: DataFrame, loans: DataFrame) -> DataFrame:
    """Per application month and channel, mean and median hours from the application to its
    first credit check and to its first funding. A blank channel counts as 'unknown'."""
    channel = norm_lower("channel")
    apps = applications.dropDuplicates(["application_id"]).select(
        "application_id", F.trunc("application_date", "month").alias("month"),
        F.when(channel != "", channel).otherwise("unknown").alias("channel"), F.col("application_date").cast("timestamp_ntz").alias("_start"),
    )
    checked = checks.groupBy("application_id").agg(F.min("check_time").alias("_checked"))
    funded = loans.groupBy("application_id").agg(F.min("funded_date").alias("_funded"))
    since = lambda end: F.timestamp_diff("MICROSECOND", F.col("_start"), F.col(end))
    apps = apps.join(checked, "application_id", "left").join(funded, "application_id", "left")
    apps = apps.select("month", "channel", since("_checked").alias("check"), since("_funded").alias("fund"))
    by = ["month", "channel"]
    out = apps.groupBy(*by).agg(
        F.count("*").alias("applications"), F.count("check").alias("checked"), F.count("fund").alias("funded"),
        (F.avg("check") / _HOUR).alias("check_hours_mean"), (F.avg("fund") / _HOUR).alias("fund_hours_mean"),
    )
    for step in ("check", "fund"):
        out = out.join(exact_medians(apps, step, by, _HOUR, name=f"_{step}"), by, "left")
    return out.select(
        *by, "applications", "checked", "funded", "check_hours_mean", (F.col("_check") / _HOUR).alias("check_hours_median"),
        "fund_hours_mean", (F.col("_fund") / _HOUR).alias("fund_hours_median"),
    )


def application_approval_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_approval_latency(*load(spark, base_dir, "loan_applications", "credit_checks", "loans"))


APPLICATION_APPROVAL_LATENCY_SQL = f"""
WITH a AS (SELECT DISTINCT application_id, application_date AS d, coalesce(nullif({sql_norm('channel')}, ''), 'unknown') AS channel FROM loan_applications),
k AS (SELECT application_id, min(check_time) AS t FROM credit_checks GROUP BY 1),
l AS (SELECT application_id, min(funded_date) AS t FROM loans GROUP BY 1),
h AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, channel, (epoch_us(k.t) - epoch_us(CAST(d AS TIMESTAMP))) / 3600000000.0 AS c,
        (epoch_us(l.t) - epoch_us(CAST(d AS TIMESTAMP))) / 3600000000.0 AS f
      FROM a LEFT JOIN k USING (application_id) LEFT JOIN l USING (application_id))
SELECT month, channel, count(*) AS applications, count(c) AS checked, count(f) AS funded, avg(c) AS check_hours_mean,
  median(c) AS check_hours_median, avg(f) AS fund_hours_mean, median(f) AS fund_hours_median FROM h GROUP BY 1, 2
"""


# ---------------------------------------------------------------- JSON documents

CHECK_FIELDS = "credit_check_id string, check_time timestamp_ntz, result string, score int"
LOAN_FIELDS = "loan_id string, amount bigint, funded_date timestamp_ntz, term_months int"
DOCUMENT_SCHEMA = f"{SCHEMAS['loan_applications']}, checks array<struct<{CHECK_FIELDS}>>, loans array<struct<{LOAN_FIELDS}>>"


def _nested(rows: DataFrame, fields: str, order: list[str], name: str) -> DataFrame:
    """Per application its rows as an array of structs with ``fields``, sorted by ``order``."""
    keys = [f"_{i}" for i in range(len(order))]
    names = [f.split()[0] for f in fields.split(", ")]
    entry = F.struct(*[F.col(c).alias(k) for c, k in zip(order, keys)], F.struct(*names).alias("row"))
    return rows.groupBy("application_id").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["row"]).alias(name))


def application_documents(applications: DataFrame, checks: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per application with its credit checks and loans nested in time order, empty lists when none."""
    empty = lambda name, fields: F.coalesce(name, F.array().cast(f"array<struct<{fields}>>")).alias(name)
    out = applications.dropDuplicates(["application_id"])
    out = out.join(_nested(checks, CHECK_FIELDS, ["check_time", "credit_check_id"], "checks"), "application_id", "left")
    out = out.join(_nested(loans, LOAN_FIELDS, ["funded_date", "loan_id"], "loans"), "application_id", "left")
    return out.select(*applications.columns, empty("checks", CHECK_FIELDS), empty("loans", LOAN_FIELDS))


def application_json_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the nested applications as JSON files and return them as read back with declared types."""
    docs = application_documents(*load(spark, base_dir, "loan_applications", "credit_checks", "loans"))
    path = write_json(docs, Workspace(spark, "application_json_documents").path_of("documents"))
    return scan_json(spark, path, DOCUMENT_SCHEMA)


def credit_check_responses(responses: DataFrame) -> DataFrame:
    """One typed row per credit check of API responses, with its position from 0.

    ``responses`` has ``application_id`` and ``response``, a JSON array of objects. A text
    that is no such array gives no rows.
    """
    return parse_json_payloads(responses, "response", CHECK_FIELDS, position="position").drop("response")


PARTNER_APPLICATION = "application_id string, application_date date, applicant_name string, channel string, state string"


def load_partner_applications(spark: SparkSession, path: str, space: Workspace) -> DataFrame:
    """A partner's applications, from files with semicolons and dates like 31/12/2025.

    Damaged records are written to ``rejected`` in ``space``, with their text and a reason.
    """
    return load_csv_apart(spark, path, PARTNER_APPLICATION, space, sep=";", dateFormat="dd/MM/yyyy")[0]

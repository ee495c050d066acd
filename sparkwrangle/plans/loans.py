"""Jobs over the loan tables: applications, credit checks and funded loans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx
from sparkwrangle.functions.json_fields import as_string, field, normalized_object, with_parsed
from sparkwrangle.operators import joins, ordering, profiling, records, sets, validate
from sparkwrangle.operators import text as text_ops
from sparkwrangle.plans.common import codes, load, sql_norm, sql_trim
from sparkwrangle.sources import files
from sparkwrangle.sources.schemas import SCHEMAS
from sparkwrangle.sources.tables import read_table, table_path
from sparkwrangle.sources.workspace import Workspace

LOAN_TABLES = ("loan_applications", "credit_checks", "loans")
TEXT_FIELDS = ("applicant_name", "email", "phone", "channel", "state")


def _latest_checks(checks: DataFrame) -> DataFrame:
    """One row per application: its latest check (greatest time, then greatest id)."""
    order = [F.col("check_time").desc(), F.col("credit_check_id").desc()]
    return ordering.dedup_keep_first(checks, "application_id", order, removed=None)


# ---------------------------------------------------------------- ingest and round trips

def loans_csv_roundtrip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write loans as headed CSV and read them back with the declared schema."""
    loans = load(spark, base_dir, "loans")
    ws = Workspace(spark, "loans_csv_roundtrip")
    path = files.write_csv(loans, ws.path_of("loans_csv"))
    return files.scan_csv(spark, path, schema=SCHEMAS["loans"])


LOANS_CSV_ROUNDTRIP_SQL = "SELECT * FROM loans"


def ingest_loan_tables(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Read each loan source with its declared types, drop rows identical to an earlier one,
    write one typed table per source (replacing that table), and report counts."""
    reports = []
    for name in LOAN_TABLES:
        raw = read_table(spark, base_dir, name)
        written = ws.write_and_read(raw.distinct(), name)
        first = raw.columns[0]
        read_counts = raw.agg(F.count("*").alias("rows_read"), F.count_distinct(first).alias("distinct_ids"))
        wrote = written.agg(F.count("*").alias("rows_written"))
        reports.append(profiling.with_scalar(read_counts, wrote).select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "distinct_ids"))
    return reduce(lambda a, b: a.unionByName(b), reports)


def loan_tables_ingest_job(spark, base_dir):
    return ingest_loan_tables(spark, base_dir, Workspace(spark, "loan_tables_ingest"))


LOAN_TABLES_INGEST_SQL = """
SELECT 'loan_applications' AS table_name, (SELECT count(*) FROM loan_applications) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS rows_written,
  (SELECT count(DISTINCT application_id) FROM loan_applications) AS distinct_ids
UNION ALL SELECT 'credit_checks', (SELECT count(*) FROM credit_checks), (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_checks)),
  (SELECT count(DISTINCT credit_check_id) FROM credit_checks)
UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)),
  (SELECT count(DISTINCT loan_id) FROM loans)
"""


def loan_profile_report_job(spark, base_dir):
    parts = [profiling.column_info(read_table(spark, base_dir, n), n) for n in LOAN_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_shapes_job(spark, base_dir):
    names = ["loan_applications", "credit_checks", "loans", "payments", "user_actions", "service_logs", "order_feed",
             "profile_records", "setting_layers", "catalog_snapshots", "code_lists"]
    # The columns as stored: a table may hold more than the declared ones.
    parts = [profiling.table_shape(spark.read.parquet(table_path(base_dir, n)), n) for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts).select("table_name", "n_rows", F.col("n_columns").cast("int"))


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows, CAST({k} AS INT) AS n_columns FROM {n}"
    for n, k in [("loan_applications", 8), ("credit_checks", 5), ("loans", 5), ("payments", 10), ("user_actions", 7),
                 ("service_logs", 4), ("order_feed", 4), ("profile_records", 4), ("setting_layers", 6),
                 ("catalog_snapshots", 6), ("code_lists", 4)]
)


# ---------------------------------------------------------------- links and reconciliation

def loan_link_check_job(spark, base_dir):
    apps, checks, loans = load(spark, base_dir, *LOAN_TABLES)
    a = joins.check_relationship(apps, checks, "application_id", "application_to_check", require_child=True)
    b = joins.check_relationship(apps, loans, "application_id", "application_to_loan", require_child=False)
    return a.unionByName(b)


LOAN_LINK_CHECK_SQL = """
WITH p AS (SELECT application_id, count(*) AS n FROM loan_applications GROUP BY 1),
l AS (SELECT 'application_to_check' AS link, application_id FROM credit_checks UNION ALL
      SELECT 'application_to_loan', application_id FROM loans),
c AS (SELECT link, application_id, count(*) AS n FROM l GROUP BY 1, 2),
links(link) AS (VALUES ('application_to_check'), ('application_to_loan')),
s AS (SELECT links.link, (SELECT count(*) FROM p) AS parent_keys, (SELECT count(*) FROM p WHERE n > 1) AS parent_key_repeats,
  (SELECT count(*) FROM l WHERE l.link = links.link) AS child_rows,
  (SELECT coalesce(sum(c.n), 0) FROM c WHERE c.link = links.link AND (c.application_id IS NULL OR c.application_id NOT IN (SELECT application_id FROM p))) AS orphan_children,
  (SELECT count(*) FROM p WHERE p.application_id NOT IN (SELECT application_id FROM c WHERE c.link = links.link AND application_id IS NOT NULL)) AS parents_without_child,
  (SELECT count(*) FROM c WHERE c.link = links.link AND c.n >= 2 AND c.application_id IN (SELECT application_id FROM p)) AS parents_with_many
  FROM links)
SELECT link, parent_keys, parent_key_repeats, child_rows, orphan_children, parents_without_child, parents_with_many,
  CASE WHEN link = 'application_to_check' THEN parents_without_child + parents_with_many + orphan_children
       ELSE parents_with_many + orphan_children END AS violations FROM s
"""


def application_check_reconcile_job(spark, base_dir):
    apps, checks = load(spark, base_dir, "loan_applications", "credit_checks")
    return sets.reconcile(apps, checks, "application_id")


APPLICATION_CHECK_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT application_id FROM loan_applications), t AS (SELECT DISTINCT application_id FROM credit_checks),
m AS (SELECT (SELECT count(*) FROM s) AS source_count, (SELECT count(*) FROM t) AS target_count,
  (SELECT count(*) FROM s WHERE application_id IN (SELECT application_id FROM t)) AS matched)
SELECT source_count, target_count, matched, source_count - matched AS missing, target_count - matched AS extra,
  CASE WHEN source_count > 0 THEN round_even(100.0 * matched / source_count, 2) END AS match_rate FROM m
"""


def loan_check_set_relations_job(spark, base_dir):
    loans, checks = load(spark, base_dir, "loans", "credit_checks")
    return sets.set_relations(loans, checks, "application_id")


LOAN_CHECK_SET_RELATIONS_SQL = """
WITH a AS (SELECT DISTINCT application_id FROM loans), b AS (SELECT DISTINCT application_id FROM credit_checks)
SELECT (SELECT count(*) FROM a) AS a_count, (SELECT count(*) FROM b) AS b_count,
  NOT EXISTS (SELECT 1 FROM a WHERE application_id NOT IN (SELECT application_id FROM b)) AS a_subset_b,
  NOT EXISTS (SELECT 1 FROM b WHERE application_id NOT IN (SELECT application_id FROM a)) AS b_subset_a,
  NOT EXISTS (SELECT 1 FROM a WHERE application_id IN (SELECT application_id FROM b)) AS disjoint
"""


def loan_with_latest_check_job(spark, base_dir):
    loans, checks = load(spark, base_dir, "loans", "credit_checks")
    latest = checks.select("application_id", "credit_check_id", "check_time", tx.norm_lower("result").alias("result"), "score")
    order = [F.col("check_time").desc(), F.col("credit_check_id").desc()]
    out = joins.lookup_join(loans, latest, "application_id", order)
    return out.select("loan_id", "application_id", "amount", "credit_check_id", "check_time", "result", "score")


LOAN_WITH_LATEST_CHECK_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY check_time DESC, credit_check_id DESC) AS rn
  FROM credit_checks) WHERE rn = 1)
SELECT l.loan_id, l.application_id, l.amount, c.credit_check_id, c.check_time, {sql_norm('c.result')} AS result, c.score
FROM loans l LEFT JOIN c ON c.application_id = l.application_id
"""


def loan_funnel_by_month(apps: DataFrame, checks: DataFrame, loans: DataFrame) -> DataFrame:
    """Per application month and channel: applications, checked, approved, funded, funded amount.

    Checks and loans are first reduced to one row per application, so the joins
    onto applications are one-to-one.
    """
    first = ordering.dedup_keep_first(apps, "application_id", [F.col("channel").asc_nulls_last()], removed=None)
    ch = tx.norm_lower("channel")
    first = first.select(
        "application_id",
        F.trunc("application_date", "month").alias("month"),
        F.when(ch.isNull() | (ch == ""), F.lit("unknown")).otherwise(ch).alias("channel"),
    )
    per_check = checks.groupBy("application_id").agg(F.max((tx.norm_lower("result") == "approved").cast("int")).alias("_approved"))
    per_loan = loans.groupBy("application_id").agg(F.sum("amount").alias("_amount"))
    j = first.join(per_check, "application_id", "left").join(per_loan, "application_id", "left")
    return j.groupBy("month", "channel").agg(
        F.count("*").alias("applications"),
        F.count("_approved").alias("checked"),
        F.count_if(F.col("_approved") == 1).alias("approved"),
        F.count("_amount").alias("funded"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("bigint").alias("funded_amount"),
    )


def loan_funnel_by_month_job(spark, base_dir):
    return loan_funnel_by_month(*load(spark, base_dir, *LOAN_TABLES))


LOAN_FUNNEL_BY_MONTH_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY channel NULLS LAST) AS rn FROM loan_applications) WHERE rn = 1),
a2 AS (SELECT application_id, date_trunc('month', application_date)::DATE AS month,
  CASE WHEN channel IS NULL OR {sql_norm('channel')} = '' THEN 'unknown' ELSE {sql_norm('channel')} END AS channel FROM a),
c AS (SELECT application_id, max(CASE WHEN {sql_norm('result')} = 'approved' THEN 1 ELSE 0 END) AS ap FROM credit_checks GROUP BY 1),
l AS (SELECT application_id, sum(amount) AS amt FROM loans GROUP BY 1)
SELECT month, channel, count(*) AS applications, count(c.ap) AS checked, count(*) FILTER (WHERE c.ap = 1) AS approved,
  count(l.amt) AS funded, CAST(coalesce(sum(l.amt), 0) AS BIGINT) AS funded_amount
FROM a2 LEFT JOIN c USING (application_id) LEFT JOIN l USING (application_id) GROUP BY month, channel
"""


# ---------------------------------------------------------------- describe and frequencies

def loan_amount_summary_job(spark, base_dir):
    out = profiling.describe_numeric(load(spark, base_dir, "loans"), "amount", by=["term_months"])
    return out.select("term_months", "n", "mean", "std", F.col("min").cast("bigint"), "q1", "median", "q3", F.col("max").cast("bigint"))


LOAN_AMOUNT_SUMMARY_SQL = """
SELECT term_months, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
  quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3, max(amount) AS max
FROM loans WHERE amount IS NOT NULL GROUP BY term_months
"""


def loan_term_counts_job(spark, base_dir):
    return profiling.value_counts(load(spark, base_dir, "loans"), "term_months")


LOAN_TERM_COUNTS_SQL = "SELECT term_months, count(*) AS n, count(*) / (SELECT count(*) FROM loans) AS share FROM loans GROUP BY term_months"


# ---------------------------------------------------------------- validation

def application_state_allowlist_job(spark, base_dir):
    """Flag each row by the allowed state list; write accepted and rejected rows apart."""
    apps, code_lists = load(spark, base_dir, "loan_applications", "code_lists")
    flagged = joins.split_by_allowlist(apps, codes(code_lists, "state"), "state", "code")
    ws = Workspace(spark, "application_state_allowlist")
    written = ws.write_and_read(flagged, "flagged")
    ws.write(written.filter("accepted").drop("accepted"), "accepted")
    ws.write(written.filter("NOT accepted").drop("accepted"), "rejected")
    return written.select("application_id", "state", "accepted")


APPLICATION_STATE_ALLOWLIST_SQL = """
SELECT application_id, state, coalesce(state IN (SELECT code FROM code_lists WHERE list_name = 'state'), false) AS accepted
FROM loan_applications
"""


def applicant_contact_check_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications")
    ats = tx.count_literal(F.col("email"), "@")
    err = validate.first_error([
        ("missing_id", tx.is_blank("application_id")),
        ("missing_email", tx.is_blank("email")),
        ("bad_email", ats != 1),
    ])
    return apps.select("application_id", "email", err.isNull().alias("ok"), err.alias("error"))


APPLICANT_CONTACT_CHECK_SQL = f"""
WITH e AS (SELECT application_id, email, CASE
  WHEN application_id IS NULL OR {sql_trim('application_id')} = '' THEN 'missing_id'
  WHEN email IS NULL OR {sql_trim('email')} = '' THEN 'missing_email'
  WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'bad_email' END AS error FROM loan_applications)
SELECT application_id, email, error IS NULL AS ok, error FROM e
"""


def applicant_blank_fields_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications")
    b = validate.blank_fields(list(TEXT_FIELDS))
    return apps.select("application_id", b.alias("blank_fields")).withColumn("n_blank", F.size("blank_fields"))


APPLICANT_BLANK_FIELDS_SQL = "SELECT application_id, blank_fields, CAST(len(blank_fields) AS INT) AS n_blank FROM (SELECT application_id, list_filter([" + ", ".join(
    f"CASE WHEN {f} IS NULL OR {sql_trim(f)} = '' THEN '{f}' END" for f in TEXT_FIELDS
) + "], lambda x: x IS NOT NULL) AS blank_fields FROM loan_applications)"


def application_channel_domain_job(spark, base_dir):
    apps, code_lists = load(spark, base_dir, "loan_applications", "code_lists")
    out = validate.flag_domain(apps, "channel", codes(code_lists, "channel"), norm_name="channel_norm")
    return out.select("application_id", "channel", "channel_norm", "allowed")


APPLICATION_CHANNEL_DOMAIN_SQL = f"""
SELECT application_id, channel, {sql_norm('channel')} AS channel_norm,
  coalesce({sql_norm('channel')} IN (SELECT code FROM code_lists WHERE list_name = 'channel'), false) AS allowed
FROM loan_applications
"""


def name_char_class_profile_job(spark, base_dir):
    return validate.profile_character_classes(load(spark, base_dir, "loan_applications"), list(TEXT_FIELDS))


# ---------------------------------------------------------------- text cleaning

def phone_normalize_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications")
    return apps.select("application_id", "phone", text_ops.normalize_phones("phone").alias("digits"))


def text_trim_columns_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications")
    cols = ["applicant_name", "channel", "state"]
    return text_ops.trim_columns(apps, cols, collapse=True).select("application_id", *cols)


TEXT_TRIM_COLUMNS_SQL = "SELECT application_id, " + ", ".join(
    f"regexp_replace({sql_trim(c)}, '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g') AS {c}"
    for c in ("applicant_name", "channel", "state")
) + " FROM loan_applications"


def applicant_name_case_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications")
    name = tx.clean_ws("applicant_name")
    n = apps.select("application_id", name.alias("name"))
    modes = ["lower", "upper", "title", "capitalize", "swapcase", "casefold"]
    out = text_ops.normalize_case(n, "name", modes, prefix="_")
    names = {"capitalize": "capitalized", "swapcase": "swapped", "casefold": "folded"}
    return out.select("application_id", "name", *[F.col(f"_{m}").alias(names.get(m, m)) for m in modes])


def applications_upper_strings_job(spark, base_dir):
    return records.map_string_columns(load(spark, base_dir, "loan_applications"), F.upper)


def application_sort_positions_job(spark, base_dir):
    apps = load(spark, base_dir, "loan_applications").select("application_id", "state", "requested_amount")
    order = [F.col("state").asc_nulls_last(), F.col("requested_amount").desc_nulls_last(), F.col("application_id").asc_nulls_last()]
    return ordering.sort_positions(apps, order).select("pos", "application_id", "state", "requested_amount")


APPLICATION_SORT_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY state NULLS LAST, requested_amount DESC NULLS LAST, application_id) AS pos,
  application_id, state, requested_amount FROM loan_applications
"""


# ---------------------------------------------------------------- loan figures and exports

def loan_amount_bands_job(spark, base_dir):
    loans = load(spark, base_dir, "loans")
    amount, term = F.col("amount"), F.col("term_months")
    band = records.classify_rows([(amount < 0, "invalid"), (amount < 5000, "small"), (amount < 15000, "medium")], "large")
    kind = records.classify_rows([(F.pmod(term, F.lit(24)) == 0, "even_years"), (F.pmod(term, F.lit(12)) == 0, "odd_years")], "other")
    clamped = F.when(amount < 0, F.lit(0).cast("bigint")).otherwise(amount)
    return loans.select("loan_id", band.alias("band"), kind.alias("term_kind"), clamped.alias("clamped"))


LOAN_AMOUNT_BANDS_SQL = """
SELECT loan_id, CASE WHEN amount < 0 THEN 'invalid' WHEN amount < 5000 THEN 'small' WHEN amount < 15000 THEN 'medium' ELSE 'large' END AS band,
  CASE WHEN term_months % 24 = 0 THEN 'even_years' WHEN term_months % 12 = 0 THEN 'odd_years' ELSE 'other' END AS term_kind,
  CASE WHEN amount < 0 THEN 0 ELSE amount END AS clamped FROM loans
"""


def loan_payment_estimates_job(spark, base_dir):
    loans = load(spark, base_dir, "loans")
    out = records.derive_columns(
        loans,
        {
            "monthly": F.bround(F.col("amount").cast("decimal(20,0)") / F.col("term_months"), 2).cast("double"),
            "term_sq": (F.col("term_months") * F.col("term_months")).cast("int"),
            "id_len": F.length("loan_id").cast("int"),
        },
        where=F.col("term_months") >= 12,
    )
    return out.select("loan_id", "monthly", "term_sq", "id_len")


LOAN_PAYMENT_ESTIMATES_SQL = """
SELECT loan_id, round_even(CAST(amount AS DECIMAL(20,0)) / term_months, 2)::DOUBLE AS monthly,
  CAST(term_months * term_months AS INT) AS term_sq, CAST(length(loan_id) AS INT) AS id_len FROM loans WHERE term_months >= 12
"""


def loans_export_delimited_job(spark, base_dir):
    loans = load(spark, base_dir, "loans")
    fields = [F.col("loan_id"), F.col("application_id"), F.col("amount"), F.date_format("funded_date", files.TIMESTAMP_FORMAT), F.col("term_months")]
    out = text_ops.export_delimited(loans, fields, "|").select("loan_id", "line")
    ws = Workspace(spark, "loans_export_delimited")
    files.write_lines(out, "line", ws.path_of("loans_txt"))
    return out


LOANS_EXPORT_DELIMITED_SQL = """
SELECT loan_id, concat_ws('|', coalesce(loan_id, ''), coalesce(application_id, ''), coalesce(CAST(amount AS VARCHAR), ''),
  coalesce(strftime(funded_date, '%Y-%m-%d %H:%M:%S'), ''), coalesce(CAST(term_months AS VARCHAR), '')) AS line FROM loans
"""


def loans_export_fixed_width_job(spark, base_dir):
    loans = load(spark, base_dir, "loans")
    layout = [("loan_id", 14, "left", " "), ("amount", 10, "right", " "), ("term_months", 6, "center", "*")]
    out = text_ops.export_fixed_width(loans, layout).select("loan_id", "line")
    ws = Workspace(spark, "loans_export_fixed_width")
    files.write_lines(out, "line", ws.path_of("loans_report"))
    return out


LOANS_EXPORT_FIXED_WIDTH_SQL = """
SELECT loan_id, rpad(loan_id, CAST(greatest(14, length(loan_id)) AS INT), ' ') || lpad(CAST(amount AS VARCHAR), CAST(greatest(10, length(CAST(amount AS VARCHAR))) AS INT), ' ')
  || repeat('*', CAST(floor(greatest(6 - length(CAST(term_months AS VARCHAR)), 0) / 2) AS INT)) || CAST(term_months AS VARCHAR)
  || repeat('*', CAST(greatest(6 - length(CAST(term_months AS VARCHAR)), 0) - floor(greatest(6 - length(CAST(term_months AS VARCHAR)), 0) / 2) AS INT)) AS line
FROM loans
"""


def loan_notices_job(spark, base_dir):
    loans = load(spark, base_dir, "loans")
    notice = text_ops.render_template(
        "Loan %s for application %s: $%s over %d months, funded %s.",
        F.col("loan_id"), F.col("application_id"), text_ops.thousands("amount", 2),
        F.col("term_months"), F.date_format("funded_date", "yyyy-MM-dd"),
    )
    return loans.select("loan_id", notice.alias("notice"))


LOAN_NOTICES_SQL = """
SELECT loan_id, printf('Loan %s for application %s: $%s over %d months, funded %s.', loan_id, application_id,
  format('{:,.2f}', CAST(amount AS DOUBLE)), term_months, strftime(funded_date, '%Y-%m-%d')) AS notice FROM loans
"""


# ---------------------------------------------------------------- joins with profiles

def _profile_emails(profiles: DataFrame) -> DataFrame:
    """(folded email, profile id) of each JSON-object profile payload carrying a string email."""
    p = with_parsed(profiles.select("payload"), "_o", normalized_object("payload")).filter(F.col("_o").isNotNull())
    email = as_string(field(F.col("_o"), "email"))
    pid = field(F.col("_o"), "id")
    return p.select(
        tx.casefold(tx.strip_ws(email)).alias("_k"),
        F.when(pid.isNotNull() & ~F.is_variant_null(pid), F.coalesce(as_string(pid), F.to_json(pid))).alias("profile_id"),
    ).filter(F.col("_k").isNotNull() & (F.col("_k") != ""))


def email_match_ignoring_case_job(spark, base_dir):
    apps, profiles = load(spark, base_dir, "loan_applications", "profile_records")
    a_key = F.when(~tx.is_blank("email"), tx.casefold(tx.strip_ws("email")))
    pe = _profile_emails(profiles).filter(F.col("profile_id").isNotNull())
    return joins.match_ignoring_case(apps, pe, a_key, F.col("_k"), ["application_id"], ["profile_id"])


def application_full_record(apps: DataFrame, checks: DataFrame, loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per application with its latest check, its loans and how many profiles share
    its email. Every side is reduced to one row per join key before joining."""
    first = ordering.dedup_keep_first(apps, "application_id", [F.col("email").asc_nulls_last()], removed=None)
    base = first.select(
        "application_id", "application_date", tx.norm_lower("channel").alias("channel_norm"), "state",
        F.when(~tx.is_blank("email"), tx.casefold(tx.strip_ws("email"))).alias("_k"),
    )
    latest = _latest_checks(checks).select("application_id", tx.norm_lower("result").alias("check_result"), "score")
    per_loan = loans.groupBy("application_id").agg(F.count("*").alias("loans"), F.sum("amount").alias("funded_amount"))
    per_email = _profile_emails(profiles).filter(F.col("profile_id").isNotNull()).groupBy("_k").agg(F.count_distinct("profile_id").alias("profiles"))
    j = base.join(latest, "application_id", "left").join(per_loan, "application_id", "left")
    j = joins.left_join_salting_nulls(j, per_email, "_k", salt="application_id")
    return j.select(
        "application_id", "application_date", "channel_norm", "state", "check_result", "score",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("funded_amount", F.lit(0)).cast("bigint").alias("funded_amount"),
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
    )


def application_full_record_job(spark, base_dir):
    return application_full_record(*load(spark, base_dir, "loan_applications", "credit_checks", "loans", "profile_records"))

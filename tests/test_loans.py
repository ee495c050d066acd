"""Loan jobs against their reference SQL, at sf0.01 and on the odd-rows tables."""

import pytest

from sparkwrangle.plans import loans as m
from sparkwrangle.sources.workspace import Workspace
from tests.oracle import assert_same, duck

CASES = [
    (m.loans_csv_roundtrip_job, m.LOANS_CSV_ROUNDTRIP_SQL),
    (m.loan_tables_ingest_job, m.LOAN_TABLES_INGEST_SQL),
    (m.table_shapes_job, m.TABLE_SHAPES_SQL),
    (m.loan_link_check_job, m.LOAN_LINK_CHECK_SQL),
    (m.application_check_reconcile_job, m.APPLICATION_CHECK_RECONCILE_SQL),
    (m.loan_check_set_relations_job, m.LOAN_CHECK_SET_RELATIONS_SQL),
    (m.loan_with_latest_check_job, m.LOAN_WITH_LATEST_CHECK_SQL),
    (m.loan_funnel_by_month_job, m.LOAN_FUNNEL_BY_MONTH_SQL),
    (m.loan_amount_summary_job, m.LOAN_AMOUNT_SUMMARY_SQL),
    (m.loan_term_counts_job, m.LOAN_TERM_COUNTS_SQL),
    (m.application_state_allowlist_job, m.APPLICATION_STATE_ALLOWLIST_SQL),
    (m.applicant_contact_check_job, m.APPLICANT_CONTACT_CHECK_SQL),
    (m.applicant_blank_fields_job, m.APPLICANT_BLANK_FIELDS_SQL),
    (m.application_channel_domain_job, m.APPLICATION_CHANNEL_DOMAIN_SQL),
    (m.text_trim_columns_job, m.TEXT_TRIM_COLUMNS_SQL),
    (m.application_sort_positions_job, m.APPLICATION_SORT_POSITIONS_SQL),
    (m.loan_amount_bands_job, m.LOAN_AMOUNT_BANDS_SQL),
    (m.loan_payment_estimates_job, m.LOAN_PAYMENT_ESTIMATES_SQL),
    (m.loans_export_delimited_job, m.LOANS_EXPORT_DELIMITED_SQL),
    (m.loans_export_fixed_width_job, m.LOANS_EXPORT_FIXED_WIDTH_SQL),
    (m.loan_notices_job, m.LOAN_NOTICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)


def test_ingest_rerun_replaces(spark, data_root):
    base = f"{data_root}/odd"
    ws = Workspace(spark, "ingest_rerun")
    first = sorted(m.ingest_loan_tables(spark, base, ws).collect())
    second = sorted(m.ingest_loan_tables(spark, base, ws).collect())
    assert first == second
    written = spark.read.parquet(ws.path_of("loans")).count()
    assert written == [r for r in second if r.table_name == "loans"][0].rows_written


def test_profile_report_matches_python(spark, data_root):
    import pandas as pd

    base = f"{data_root}/odd"
    rows = {(r.table_name, r.column_name): r for r in m.loan_profile_report_job(spark, base).collect()}
    for t in m.LOAN_TABLES:
        pdf = pd.read_parquet(f"{base}/{t}.parquet")
        for i, c in enumerate(pdf.columns):
            r = rows[(t, c)]
            assert r.position == i + 1
            assert r.rows == len(pdf)
            assert r.null_count == int(pdf[c].isna().sum())
            assert r.distinct_count == pdf[c].dropna().nunique()
            assert r.null_pct == round(100 * r.null_count / len(pdf), 2)

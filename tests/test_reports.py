"""Reports over several tables against their reference SQL, and file jobs against plain Python."""

import re
import uuid

import pandas as pd
import pytest
from sparkwrangle.plans import applications, logs


def test_error_patterns(spark, odd_dir):
    found = {}
    table = pd.read_parquet(f"{odd_dir}/service_logs.parquet")
    for host, at, line in zip(table.host, table.received_at, table.line):
        words = (line.splitlines() or [""])[0].split()
        if len(words) >= 5 and words[2].upper() == "ERROR":
            found.setdefault((words[3], re.sub("[0-9]+", "#", " ".join(words[4:]))), []).append((host, at))
    want = {k: (len(v), len({h for h, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in found.items()}
    got = logs.service_error_patterns_job(spark, odd_dir).collect()
    assert {(r.service, r.pattern): (r["lines"], r.hosts, r.first_seen, r.last_seen) for r in got} == want


def test_documents_come_back_unchanged(spark, odd_dir):
    table = pd.read_parquet(f"{odd_dir}/loan_applications.parquet").drop_duplicates("application_id")
    got = applications.application_json_documents_job(spark, odd_dir).collect()
    plain = lambda v: None if pd.isna(v) else v
    want = {(a, plain(n), plain(p)) for a, n, p in zip(table.application_id, table.applicant_name, table.phone)}
    assert len(got) == len(table) and {(r.application_id, r.applicant_name, r.phone) for r in got} == want
    checks = pd.read_parquet(f"{odd_dir}/credit_checks.parquet")
    known = checks[checks.application_id.isin(table.application_id)]
    assert {(r.application_id, c.credit_check_id, c.check_time) for r in got for c in r.checks} == set(zip(known.application_id, known.credit_check_id, known.check_time))

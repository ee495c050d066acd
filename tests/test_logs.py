"""Service-log jobs against brute-force Python over every row of the test tables."""

import re
from collections import Counter

import pandas as pd
import pytest

from sparkwrangle.plans import logs as m

LEVELS = {"DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    pdf = pd.read_parquet(f"{base}/service_logs.parquet")
    return base, pdf


def py_parse(line):
    first = (line.splitlines() or [""])[0]
    w = first.split()
    if len(w) >= 5 and w[2].upper() in LEVELS:
        return {"date": w[0], "level": w[2].upper(), "service": w[3], "message": first.split(None, 4)[4].strip()}
    return None


def test_parse_matches_python(spark, case):
    base, pdf = case
    got = {r.log_id: r for r in m.parse_log_lines(spark.read.parquet(f"{base}/service_logs.parquet")).collect()}
    for lid, line in zip(pdf.log_id, pdf.line):
        e, g = py_parse(line), got[lid]
        assert g.parsed == (e is not None), line
        if e:
            assert (g.level, g.service, g.message) == (e["level"], e["service"], e["message"]), line


def test_report_matches_python(spark, case):
    base, pdf = case
    parsed = [(py_parse(l), t, i) for l, t, i in zip(pdf.line, pdf.received_at, pdf.log_id)]
    ok = [(p, t, i) for p, t, i in parsed if p]
    exp = Counter()
    for p, _, _ in ok:
        exp[("level", p["level"])] += 1
        exp[("service", p["service"])] += 1
        if p["level"] == "ERROR":
            exp[("errors_by_service", p["service"])] += 1
    errs = {}
    for p, t, i in ok:
        if p["level"] == "ERROR":
            s = p["service"]
            n, first = errs.get(s, (0, None))
            errs[s] = (n + 1, min(first, (t, i)) if first else (t, i))
    if errs:
        worst = sorted(errs.items(), key=lambda kv: (-kv[1][0], kv[1][1], kv[0]))[0]
        exp[("worst_service", worst[0])] = worst[1][0]
    exp[("unparsed", None)] = len(parsed) - len(ok)
    got = {(r.dimension, r.value): r.n for r in m.service_log_report_job(spark, base).collect()}
    assert got == dict(exp)


def test_daily_error_rate(spark, case):
    base, pdf = case
    exp = {}
    for line in pdf.line:
        p = py_parse(line)
        if not p or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", p["date"]):
            continue
        try:
            day = pd.Timestamp(p["date"]).date()
        except ValueError:
            continue
        k = (p["service"], day)
        n, e = exp.get(k, (0, 0))
        exp[k] = (n + 1, e + (p["level"] in ("ERROR", "CRITICAL")))
    got = {(r.service, r.day): (r.lines, r.errors) for r in m.service_daily_error_rate_job(spark, base).collect()}
    assert got == exp


def test_line_views(spark, case):
    base, pdf = case
    lines = dict(zip(pdf.log_id, pdf.line))
    for r in m.log_line_parse_job(spark, base).collect():
        parts = lines[r.log_id].split(" ", 3)
        parts += [None] * (4 - len(parts))
        assert [r.log_date, r.log_time, r.level, r.message] == parts
    for r in m.log_previews_job(spark, base).collect():
        s = lines[r.log_id]
        assert r.preview == (s if len(s) <= 80 else s[:77] + "...")
    for r in m.log_message_mask_job(spark, base).collect():
        assert r.masked == re.sub("[0-9]", "#", lines[r.log_id]).expandtabs(8)
    got = sorted((r.log_id, r.pos, r.text) for r in m.log_stack_trace_lines_job(spark, base).collect())
    exp = sorted((i, p, t) for i, s in lines.items() if len(s.splitlines()) > 1 or s.splitlines(True) != [s]
                 for p, t in enumerate(s.splitlines()))
    assert got == exp
    got = sorted(tuple(r) for r in m.log_message_key_value_job(spark, base).collect())
    exp = sorted((i, p, t.split("=", 1)[0], t.split("=", 1)[1]) for i, s in lines.items() for p, t in enumerate(s.split()) if "=" in t)
    assert got == exp
    got = sorted(tuple(r) for r in m.log_search_terms_job(spark, base).collect())
    exp = sorted((i, t, s.find(t), s.rfind(t), s.count(t)) for i, s in lines.items() for t in m.SEARCH_TERMS if t in s)
    assert got == exp


def test_word_and_level_counts(spark, case):
    base, pdf = case
    words = Counter()
    levels = Counter()
    for line in pdf.line:
        p = py_parse(line)
        if not p:
            continue
        levels[p["level"]] += 1
        cur = ""
        for ch in p["message"] + " ":
            if ch.isalpha() or ch.isdigit():
                cur += ch
            elif cur:
                words[cur.lower()] += 1
                cur = ""
    assert {r.word: r.n for r in m.log_word_counts_job(spark, base).collect()} == dict(words)
    got = {r.level: r.n for r in m.log_level_counts_over_domain_job(spark, base).collect()}
    assert got == {lv: levels.get(lv, 0) for lv in LEVELS}


def test_first_and_last(spark, case):
    base, pdf = case
    s = pdf.sort_values(["received_at", "log_id"])
    assert [r.log_id for r in m.first_log_lines_job(spark, base).orderBy("pos").collect()] == list(s.log_id[:5])
    assert [r.log_id for r in m.last_log_lines_job(spark, base).orderBy("pos").collect()] == list(s.log_id[-5:])

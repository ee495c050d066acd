"""Headed CSV files with damaged records: good rows load, the rest is kept apart with its text."""

import datetime as dt

import pytest

from sparkwrangle.sources.files import load_csv_apart
from sparkwrangle.sources.workspace import Workspace

SCHEMA = "id long, day date, name string"


def test_records_apart(spark, tmp_path):
    good = '1;31/12/2025;"a;b\n""c"" "\n2;;\n3;01/02/2025;""\n'
    bad = "4;31/02/2025;x\n5;01/01/2025\nsix;01/01/2025;y\n7;01/01/2025;z;more\n"
    (tmp_path / "one.csv").write_text("id;day;name\n" + good + bad)
    (tmp_path / "two.csv").write_text("id;day;name\n8;02/01/2025;é\n")
    rows, rejected = load_csv_apart(spark, str(tmp_path), SCHEMA, Workspace(spark, "test"), sep=";", dateFormat="dd/MM/yyyy")
    want = [(1, dt.date(2025, 12, 31), 'a;b\n"c" '), (2, None, None), (3, dt.date(2025, 2, 1), ""), (8, dt.date(2025, 1, 2), "é")]
    assert sorted(map(tuple, rows.collect())) == want
    reasons = {r.text.strip(): r.reason for r in rejected.collect()}
    assert reasons == {
        "4;31/02/2025;x": "day is no valid date", "5;01/01/2025": "wrong number of fields",
        "six;01/01/2025;y": "id is no valid bigint", "7;01/01/2025;z;more": "wrong number of fields",
    }


def test_wrong_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id;name\n1;a\n")
    with pytest.raises(ValueError, match="lacks day"):
        load_csv_apart(spark, str(tmp_path), SCHEMA, Workspace(spark, "test"), sep=";")

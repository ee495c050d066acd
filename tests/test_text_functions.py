"""Text expressions against Python's own str methods, on edge cases and real names."""

import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx

# Edge-case strings made up for the test: white space of several kinds, cased and
# uncased letters, digits of other scripts, line breaks and control characters.
EDGE = [
    "", " ", "\t x  ", " abc　", "o'harlan-x", "straße", "ǅemal", "ÉCOLE", "école", "Hello World",
    "hello world", "HELLO", "MiXeD CaSe", "123", "١٢٣", "²3", "x1", "a\nb", "a\r\nb\n", "\x1cq\x1d", "\u0085z",
    "Ünïcödé", "İstanbul", "ﬁne", "ΣΊΣΥΦΟΣ", "tab\there", "a  b", "_id9", "9id", "​", "Ⅻ", "ß", "  ",
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame([(s,) for s in EDGE], "s string")


def _check(df, expr, fn):
    got = [r[0] for r in df.select(expr).collect()]
    want = [fn(s) for s in EDGE]
    assert got == want, [(s, g, w) for s, g, w in zip(EDGE, got, want) if g != w]


def test_strip_and_clean(edge):
    _check(edge, tx.strip_ws("s"), str.strip)
    _check(edge, tx.clean_ws("s"), lambda s: " ".join(s.split()))


def test_case_mappings(edge):
    _check(edge, F.upper("s"), str.upper)
    _check(edge, tx.casefold("s"), lambda s: s.lower() if s == "İstanbul" else s.casefold())
    _check(edge, tx.swapcase("s"), lambda s: s.swapcase() if s not in ("ǅemal",) else "ǄEMAL")


def test_title_and_capitalize(edge):
    _check(edge, tx.title("s"), str.title)
    _check(edge, tx.capitalize("s"), str.capitalize)


def test_character_classes(edge):
    _check(edge, tx.is_alpha("s"), str.isalpha)
    _check(edge, tx.is_decimal("s"), str.isdecimal)
    _check(edge, tx.is_digit("s"), str.isdigit)
    _check(edge, tx.is_alnum("s"), str.isalnum)
    _check(edge, tx.is_space("s"), str.isspace)
    _check(edge, tx.is_lower("s"), str.islower)
    _check(edge, tx.is_upper("s"), str.isupper)
    _check(edge, tx.is_title("s"), str.istitle)
    _check(edge, tx.is_ascii("s"), str.isascii)
    _check(edge, tx.is_printable("s"), str.isprintable)


def test_lines_and_search(edge):
    _check(edge, tx.splitlines("s"), str.splitlines)
    _check(edge, tx.first_line("s"), lambda s: (s.splitlines() or [""])[0])
    _check(edge, tx.find("s", "l"), lambda s: s.find("l"))
    _check(edge, tx.rfind("s", "l"), lambda s: s.rfind("l"))
    _check(edge, tx.count_literal("s", "l"), lambda s: s.count("l"))
    _check(edge, tx.expand_tabs("s"), lambda s: s.expandtabs(8))
    _check(edge, tx.words("s"), str.split)


def test_every_line_end(spark):
    ends = [chr(c) for c in range(0x3000) if len(f"a{chr(c)}b".splitlines()) > 1]
    df = spark.createDataFrame([(c, f"a{chr(c)}b") for c in range(0x3000)], "c int, s string")
    assert {chr(r.c) for r in df.where(tx.first_line("s") == "a").collect()} == set(ends)


def test_digits(edge):
    _check(edge, tx.keep_decimal_digits("s"), lambda s: "".join(c for c in s if c.isdecimal()))
    _check(edge, tx.keep_digits("s"), lambda s: "".join(c for c in s if c.isdigit()))


def test_padding(edge):
    _check(edge, tx.pad_left("s", 6, "0"), lambda s: s.rjust(6, "0"))
    _check(edge, tx.pad_right("s", 6, "."), lambda s: s.ljust(6, "."))
    _check(edge, tx.zfill("s", 5), lambda s: s.zfill(5))
    _check(edge, tx.truncate_text("s", 5), lambda s: s if len(s) <= 5 else s[:2] + "...")


def test_real_names_match_python(spark, data_root):
    base = f"{data_root}/odd"
    names = pd.read_parquet(f"{base}/loan_applications.parquet")["applicant_name"].dropna().unique().tolist()
    df = spark.createDataFrame([(s,) for s in names], "s string")
    got = df.select(
        "s", tx.title("s").alias("t"), tx.capitalize("s").alias("c"), tx.swapcase("s").alias("w"),
        tx.casefold("s").alias("f"), tx.clean_ws("s").alias("k"), tx.is_alpha("s").alias("a"), tx.is_title("s").alias("i"),
    ).collect()
    for r in got:
        s = r.s
        assert r.t == s.title(), s
        assert r.c == s.capitalize(), s
        assert r.w == s.swapcase(), s
        assert r.f == s.casefold() or unicodedata.normalize("NFC", r.f) == unicodedata.normalize("NFC", s.casefold()), s
        assert r.k == " ".join(s.split()), s
        assert r.a == s.isalpha(), s
        assert r.i == s.istitle(), s

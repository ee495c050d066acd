"""Text expressions with Python ``str`` semantics, written as Spark SQL functions.

Spark's own ``trim`` removes only ASCII spaces and ``initcap`` starts words only
after spaces; these helpers follow Python's Unicode definitions instead.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space: Java's \s, the Unicode separators, the information
# separators U+001C..U+001F and NEXT LINE U+0085.
WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Line boundaries of str.splitlines.
LINE_BREAK = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"

# Any character that is not white space.
NOT_WS = "[^" + WS[1:]

# Python's notion of a cased character, and its complement.
CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"
NOT_CASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{Lt}]"

# Characters that do not end a line (see LINE_BREAK). Java's \v is one fast class for most line ends.
NOT_LINE_BREAK = r"[^\v\x{1c}-\x{1e}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """``str.strip()``: remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), rf"\A{WS}+|{WS}+\z", "")


def clean_ws(c) -> Column:
    """Strip both ends and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip_ws(c), rf"{WS}+", " ")


def is_blank(c) -> Column:
    """Null, empty, or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(rf"\A{WS}*\z")


def norm_lower(c) -> Column:
    """Trim white space and lower-case: the usual code normalization."""
    return F.lower(strip_ws(c))


def casefold(c) -> Column:
    """Full case folding, e.g. 'Straße' to 'strasse'.

    Upper-casing applies the full mapping ('ß' to 'SS'); the empty ``concat`` keeps
    the optimizer from collapsing ``lower(upper(s))`` into ``lower(s)``.
    """
    # Folding maps the final sigma to an ordinary sigma; lower-casing keeps it.
    return F.translate(F.lower(F.concat(F.upper(_col(c)), F.lit(""))), "ς", "σ")


# Characters whose title-case form differs from their upper-case form
# (ligatures, digraphs and sharp s); values are their title-case mappings.
@lru_cache(maxsize=1)
def _titlecase_exceptions() -> dict[str, str]:
    out = {}
    for cp in range(0x80, 0x20000):
        ch = chr(cp)
        if unicodedata.category(ch)[0] != "L":
            continue
        t = ch.title()
        if t != ch.upper():
            out[ch] = t
    return out


def _title_first(x: Column) -> Column:
    first = F.left(x, F.lit(1))
    pairs = [F.lit(v) for kv in _titlecase_exceptions().items() for v in kv]
    titled = F.coalesce(F.try_element_at(F.create_map(*pairs), first), F.upper(first))
    return F.concat(titled, F.lower(F.substring(x, 2, 1 << 30)))


def capitalize(c) -> Column:
    """``str.capitalize()``: first character title-cased, the rest lower-cased."""
    return _title_first(_col(c))


def title(c) -> Column:
    """``str.title()``: each maximal run of cased letters starts upper-case."""
    runs = F.regexp_extract_all(_col(c), F.lit(f"{CASED}+|{NOT_CASED}+"), F.lit(0))
    return F.when(
        _col(c).isNotNull(),
        F.array_join(
            F.transform(runs, lambda r: F.when(r.rlike(f"\\A{CASED}"), _title_first(r)).otherwise(r)),
            "",
        ),
    )


def swapcase(c) -> Column:
    """``str.swapcase()``: invert each character's case."""
    chars = F.split(_col(c), "")
    swapped = F.array_join(
        F.transform(chars, lambda ch: F.when(ch == F.upper(ch), F.lower(ch)).otherwise(F.upper(ch))),
        "",
    )
    # A capital sigma ending a word lower-cases to the final form, as in str.lower.
    return F.regexp_replace(swapped, r"(?<=\p{LC})σ(?!\p{LC})", "ς")


@lru_cache(maxsize=1)
def digit_class() -> str:
    """Regex class of ``str.isdigit`` characters: decimal digits plus other digits (e.g. '²')."""
    extra = [cp for cp in range(0x110000) if chr(cp).isdigit() and not chr(cp).isdecimal()]
    ranges = []
    for cp in extra:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    parts = "".join(
        f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in ranges
    )
    return f"[\\p{{Nd}}{parts}]"


def keep_decimal_digits(c) -> Column:
    """Characters of ``c`` that are Unicode decimal digits, unchanged and in order."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def keep_digits(c) -> Column:
    """Characters of ``c`` passing ``str.isdigit`` (decimal or other digits), in order."""
    cls = digit_class()
    return F.regexp_replace(_col(c), "[^" + cls[1:], "")


def quote_regex(s: str) -> str:
    """A Java regex matching ``s`` literally."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(c, sep: str, maxsplit: int = -1) -> Column:
    """``str.split(sep, maxsplit)``: literal separator, at most ``maxsplit`` splits."""
    limit = -1 if maxsplit < 0 else maxsplit + 1
    return F.split(_col(c), quote_regex(sep), limit)


def count_literal(c, sub: str) -> Column:
    """``str.count(sub)``: non-overlapping occurrences from the left."""
    return F.regexp_count(_col(c), F.lit(quote_regex(sub)))


def whole_match(c, cls_regex: str) -> Column:
    """True when ``c`` is non-empty and every character matches ``cls_regex``."""
    return _col(c).rlike(rf"\A(?:{cls_regex})+\z")


# Character-class tests of Python's str methods, as whole-string predicates.
def is_alpha(c) -> Column:
    return whole_match(c, r"\p{L}")


def is_decimal(c) -> Column:
    return whole_match(c, r"\p{Nd}")


def is_digit(c) -> Column:
    return whole_match(c, digit_class())


def is_alnum(c) -> Column:
    return whole_match(c, r"[\p{L}\p{N}]")


def is_space(c) -> Column:
    return whole_match(c, WS)


def is_lower(c) -> Column:
    c = _col(c)
    return c.rlike(r"\p{IsLowercase}") & ~c.rlike(r"[\p{IsUppercase}\p{Lt}]")


def is_upper(c) -> Column:
    c = _col(c)
    return c.rlike(r"\p{IsUppercase}") & ~c.rlike(r"[\p{IsLowercase}\p{Lt}]")


def is_title(c) -> Column:
    c = _col(c)
    bad = rf"(?<!{CASED})\p{{IsLowercase}}|{CASED}[\p{{IsUppercase}}\p{{Lt}}]"
    return c.rlike(CASED) & ~c.rlike(bad)


def is_ascii(c) -> Column:
    return ~_col(c).rlike(r"[^\x{00}-\x{7f}]")


def is_printable(c) -> Column:
    return ~_col(c).rlike(r"[\p{C}\p{Z}&&[^ ]]")


def words(c) -> Column:
    """Maximal runs of non-white-space (``str.split()`` with no separator)."""
    return F.regexp_extract_all(_col(c), F.lit(f"{NOT_WS}+"), F.lit(0))


def first_line(c) -> Column:
    """Text up to the first line break."""
    return F.regexp_extract(_col(c), f"\\A({NOT_LINE_BREAK}*)", 1)


def splitlines(c) -> Column:
    """``str.splitlines()``: pieces between line breaks, a final empty piece dropped."""
    parts = F.split(_col(c), LINE_BREAK)
    n = F.size(parts)
    return F.when(
        (n > 0) & (F.element_at(parts, -1) == F.lit("")), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def rfind(c, sub: str) -> Column:
    """``str.rfind(sub)``: 0-based start of the last occurrence, -1 on a miss."""
    c = _col(c)
    pos = F.instr(F.reverse(c), sub[::-1])
    return F.when(pos == 0, F.lit(-1)).otherwise(F.length(c) - pos - F.lit(len(sub)) + 1)


def find(c, sub: str) -> Column:
    """``str.find(sub)``: 0-based start of the first occurrence, -1 on a miss."""
    return F.instr(_col(c), sub) - 1


def pad_right(c, width: int, fill: str = " ") -> Column:
    """``str.ljust``: pad on the right, never truncating."""
    c = _col(c)
    return F.rpad(c, F.greatest(F.length(c), F.lit(width)), fill)


def pad_left(c, width: int, fill: str = " ") -> Column:
    """``str.rjust``: pad on the left, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), fill)


def center(c, width: int, fill: str = " ") -> Column:
    """Centre in ``width`` with ``floor(m / 2)`` fill characters on the left, never truncating."""
    c = _col(c)
    m = F.greatest(F.lit(width) - F.length(c), F.lit(0))
    left = F.floor(m / 2).cast("int")
    return F.concat(F.repeat(F.lit(fill), left), c, F.repeat(F.lit(fill), m - left))


def zfill(c, width: int) -> Column:
    """``str.zfill``: keep a leading sign, left-pad the rest with zeros, never truncating."""
    c = _col(c)
    sign = F.regexp_extract(c, r"\A[+-]?", 0)
    rest = F.substring(c, F.length(sign) + 1, 1 << 30)
    return F.concat(sign, F.lpad(rest, F.greatest(F.length(rest), F.lit(width) - F.length(sign)), "0"))


def expand_tabs(c, size: int = 8) -> Column:
    """``str.expandtabs(size)``: tabs to spaces up to the next multiple of ``size``; columns
    restart after each line break."""
    lines = F.regexp_extract_all(_col(c), F.lit(r"[^\r\n]*(?:\r\n|[\r\n])|[^\r\n]+\z"), F.lit(0))
    pieces_per_line = F.transform(lines, lambda ln: F.split(ln, "\t"))

    def expand(pieces: Column) -> Column:
        return F.aggregate(
            F.slice(pieces, 2, 1 << 30),
            F.element_at(pieces, 1),
            lambda acc, piece: F.concat(
                acc,
                F.repeat(F.lit(" "), F.lit(size) - F.pmod(F.length(acc), F.lit(size))),
                piece,
            ),
        )

    return F.when(_col(c).isNotNull(), F.array_join(F.transform(pieces_per_line, expand), ""))


def truncate_text(c, max_length: int, suffix: str = "...") -> Column:
    """Preview of at most ``max_length`` characters, the suffix counting toward the limit."""
    if max_length < len(suffix):
        raise ValueError("max_length must be at least the suffix length")
    c = _col(c)
    return F.when(F.length(c) <= max_length, c).otherwise(
        F.concat(F.substring(c, 1, max_length - len(suffix)), F.lit(suffix))
    )


def extract_between(c, start: str, end: str) -> Column:
    """Text after the first ``start`` up to the next ``end``; '' when either is missing."""
    return F.regexp_extract(_col(c), "(?s)" + quote_regex(start) + "(.*?)" + quote_regex(end), 1)


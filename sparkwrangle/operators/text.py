"""Text jobs on string columns, with Python ``str`` semantics (see ``functions.text``).

Each operator takes a DataFrame and returns one, adding or replacing columns; all
work is Spark SQL expressions evaluated row by row inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx
from sparkwrangle.sources.files import JSON_TIMESTAMP_FORMAT


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_columns(df: DataFrame, cols: Sequence[str], chars: str | None = None, side: str = "both", collapse: bool = False) -> DataFrame:
    """``strip``/``lstrip``/``rstrip`` on white space or a character set; ``collapse`` also
    turns inner white-space runs into one space (``clean_whitespace``)."""
    def one(c: str) -> Column:
        if chars is None:
            cls = tx.WS
        else:
            cls = "[" + "".join("\\x{%x}" % ord(ch) for ch in chars) + "]"
        pat = {"both": rf"\A{cls}+|{cls}+\z", "left": rf"\A{cls}+", "right": rf"{cls}+\z"}[side]
        out = F.regexp_replace(F.col(c), pat, "")
        return F.regexp_replace(out, rf"{tx.WS}+", " ") if collapse else out

    return df.withColumns({c: one(c) for c in cols})


def normalize_ids(c, prefix: str = "", suffix: str = "", width: int | None = None, strip_zeros: bool = True) -> Column:
    """Remove one exact prefix and suffix, strip leading zeros keeping one digit, and
    left-pad with zeros to ``width`` without truncating. A leading sign stays in front."""
    x = _c(c)
    if prefix:
        x = F.regexp_replace(x, r"\A" + tx.quote_regex(prefix), "")
    if suffix:
        x = F.regexp_replace(x, tx.quote_regex(suffix) + r"\z", "")
    if strip_zeros:
        x = F.regexp_replace(x, r"(?s)\A([+-]?)0+(?=.)", "$1")
    if width is not None:
        x = tx.zfill(x, width)
    return x


CASE_MODES = {
    "lower": F.lower,
    "upper": F.upper,
    "title": tx.title,
    "capitalize": tx.capitalize,
    "swapcase": tx.swapcase,
    "casefold": tx.casefold,
}


def normalize_case(df: DataFrame, col: str, modes: Sequence[str], prefix: str = "") -> DataFrame:
    """Add one column per case mode (lower, upper, title, capitalize, swapcase, casefold)."""
    return df.withColumns({f"{prefix}{m}": CASE_MODES[m](F.col(col)) for m in modes})


def substitute_text(c, replace: Sequence[tuple] = (), translate: dict[str, str | None] | None = None, expand_tabs: int | None = None) -> Column:
    """Literal ``replace(old, new[, count])`` rules in order, a ``translate`` table (a
    ``None`` value deletes the character), and ``expandtabs``."""
    x = _c(c)
    for rule in replace:
        old, new = rule[0], rule[1]
        count = rule[2] if len(rule) > 2 else -1
        if count < 0:
            x = F.replace(x, F.lit(old), F.lit(new))
        else:
            x = F.array_join(tx.split_literal(x, old, count), new)
    if translate:
        # Spark's translate deletes source characters that have no counterpart, so
        # mapped characters come first and deleted ones after them.
        keep = [k for k, v in translate.items() if v]
        dropped = [k for k, v in translate.items() if not v]
        x = F.translate(x, "".join(keep) + "".join(dropped), "".join(translate[k] for k in keep))
    if expand_tabs is not None:
        x = tx.expand_tabs(x, expand_tabs)
    return x


def normalize_phones(c, decimal_only: bool = True) -> Column:
    """Digits of a phone number, unchanged and in order (``str.isdecimal`` or ``str.isdigit``)."""
    return tx.keep_decimal_digits(c) if decimal_only else tx.keep_digits(c)


def split_fields(df: DataFrame, col: str, sep: str | None, names: Sequence[str], count: str | None = "n_fields") -> DataFrame:
    """``safe_split``: split on a literal separator (white-space runs when ``sep`` is None),
    pad missing fields with '' and cut extras; optionally the real field count."""
    parts = tx.words(F.col(col)) if sep is None else tx.split_literal(F.col(col), sep)
    out = {n: F.coalesce(F.get(parts, i), F.lit("")) for i, n in enumerate(names)}
    if count:
        out[count] = F.size(parts).cast("int")
    return df.withColumns(out)


def rows_to_records(df: DataFrame, col: str, schema: Sequence[tuple[str, str]], strict: bool = False) -> DataFrame:
    """Name the fields of headerless rows held as arrays: field i becomes column ``name`` cast
    leniently to its type. ``strict`` raises on a wrong arity (like ``_make``)."""
    arr = F.col(col)
    if strict:
        arr = F.when(F.size(arr) == len(schema), arr).otherwise(F.raise_error(F.lit("wrong number of fields")))
    cols = [F.get(arr, i).try_cast(t).alias(n) for i, (n, t) in enumerate(schema)]
    return df.select("*", *cols)


def parse_space_fields(c, n: int = 4, names: Sequence[str] = ("log_date", "log_time", "level", "message")) -> dict[str, Column]:
    """``split(' ', n - 1)``: the first n - 1 single-space fields and the intact rest."""
    parts = tx.split_literal(_c(c), " ", maxsplit=n - 1)
    return {name: F.get(parts, i) for i, name in enumerate(names)}


def split_paths(c, sep: str = "/") -> dict[str, Column]:
    """``rpartition``-style parts: directory, file name, stem and last extension."""
    c = _c(c)
    name = F.substring_index(c, sep, -1)
    directory = F.when(F.instr(c, sep) > 0, F.left(c, F.length(c) - F.length(name) - 1)).otherwise(F.lit(""))
    has_dot = F.instr(name, ".") > 0
    ext = F.when(has_dot, F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    stem = F.when(has_dot, F.left(name, F.length(name) - F.length(ext) - 1)).otherwise(name)
    return {"directory": directory, "file_name": name, "stem": stem, "extension": ext}


def parse_key_values(df: DataFrame, col: str, sep: str = "=", pos: str = "pos") -> DataFrame:
    """One row per white-space token holding ``sep``: its position among the tokens, the key
    before the first ``sep`` and the value after it (``partition``)."""
    toks = df.select("*", F.posexplode(tx.words(F.col(col))).alias(pos, "_tok")).filter(F.col("_tok").contains(sep))
    return toks.withColumns({
        "key": F.substring_index("_tok", sep, 1),
        "value": F.substring("_tok", F.instr("_tok", sep) + len(sep), 1 << 30),
        pos: F.col(pos).cast("int"),
    }).drop("_tok")


def explode_lines(df: DataFrame, col: str, pos: str = "pos", text: str = "text") -> DataFrame:
    """One row per line (``splitlines``: every Unicode line boundary, no final empty line)."""
    return df.select("*", F.posexplode(tx.splitlines(F.col(col))).alias(pos, text)).withColumn(pos, F.col(pos).cast("int"))


def search_text(df: DataFrame, col: str, terms: Sequence[str], keep_misses: bool = False, strict: bool = False) -> DataFrame:
    """Per term: ``find``, ``rfind`` (0-based, -1 on a miss) and non-overlapping ``count``;
    ``strict`` raises on a miss like ``index``."""
    per_term = F.array(*[
        F.struct(
            F.lit(t).alias("term"), tx.find(col, t).cast("int").alias("first_pos"),
            tx.rfind(col, t).cast("int").alias("last_pos"), tx.count_literal(col, t).cast("int").alias("n"),
        )
        for t in terms
    ])
    out = df.select("*", F.inline(per_term))
    if strict:
        out = out.withColumn("n", F.when(F.col("n") > 0, F.col("n")).otherwise(F.raise_error(F.lit("substring not found"))))
    return out if keep_misses else out.filter(F.col("n") > 0)


def export_delimited(df: DataFrame, cols: Sequence, sep: str = "|", name: str = "line") -> DataFrame:
    """``sep.join(...)`` of the fields as text, NULL written as '', no quoting."""
    return df.withColumn(name, F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]))


def export_fixed_width(df: DataFrame, layout: Sequence[tuple], name: str = "line") -> DataFrame:
    """Concatenate fields justified in their widths: (column, width, 'left'|'right'|'center',
    fill). A longer value is written whole."""
    pads = {"left": tx.pad_right, "right": tx.pad_left, "center": tx.center}
    parts = [pads[how](F.coalesce(_c(c).cast("string"), F.lit("")), width, fill) for c, width, how, fill in layout]
    return df.withColumn(name, F.concat(*parts))


def render_template(template: str, *args: Column) -> Column:
    """``str.format``-style rendering with printf placeholders; see ``thousands`` for numbers."""
    return F.format_string(template, *args)


def thousands(c, places: int = 2) -> Column:
    """A number with ',' thousands separators and fixed decimals (``f'{x:,.2f}'``)."""
    return F.format_number(_c(c).cast("double"), places)


def text_previews(c, max_length: int, suffix: str = "...") -> Column:
    """``truncate``: at most ``max_length`` characters, the suffix counting toward it."""
    return tx.truncate_text(c, max_length, suffix)


def encoding_audit(df: DataFrame, col: str, by) -> DataFrame:
    """Per group: rows, characters, UTF-8 bytes and rows holding non-ASCII characters."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), F.sum(F.length(col)).cast("bigint").alias("chars"),
        F.sum(F.octet_length(col)).cast("bigint").alias("bytes"), F.count_if(~tx.is_ascii(col)).alias("non_ascii"),
    )


def parse_json_payloads(df: DataFrame, col: str, schema: str, position: str | None = None) -> DataFrame:
    """An API response string holding a JSON array of objects becomes one row per object,
    optionally with its position in the array from 0."""
    rows = F.from_json(F.col(col), f"array<struct<{schema}>>", {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT})
    if position is None:
        return df.select("*", F.inline(rows))
    return df.select("*", F.posexplode(rows).alias(position, "_row")).select(*df.columns, position, "_row.*")

"""Spelling variants: words that differ by one letter, each led to the most common form.

Words are joined by asymmetric chunks. The shorter word of a pair is cut into two chunks; one
inserted, deleted or replaced letter leaves one of them whole, and the other word holds it as a
gram, at most one place further on. Only grams at such places can match, so only those are sent.

Endings like "tion" are chunks of very many words. So a chunk is never joined alone but together
with either half of the rest, of which the same letter leaves one whole. Words that meet agree
but for a quarter of their letters, which keeps every group of them small at any size.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import as_bytes, slices
from sparkwrangle.sources.workspace import Workspace


def count_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """``(word, n)``: the runs of the letters A to Z and U+00C0 to U+00FF, A to Z in lower case.

    Runs of fewer than ``least_length`` letters are left out. Null texts hold none.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=16 << 20):
            found: Counter[str] = Counter()
            for text in as_bytes(batch.column("text")):
                found.update(run.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(length: Column, shift: int) -> Column:
    """What is left of a word without one of four parts, for partners of ``length`` letters.

    The parts are those of the partner; the word's own part is ``shift`` letters longer.
    """
    middle = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(middle / 2), middle, middle + F.floor((length - middle) / 2), length]
    rest = lambda a, b: (F.substr("word", F.lit(1), a.cast("int")), F.substr("word", (b + 1 + shift).cast("int")))
    return F.explode(F.array(*(F.struct(F.xxhash64(length, F.lit(k), *rest(a, b)).alias("key"), b.cast("int").alias("stop")) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))))


def near_words(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of ``(word, n)`` rows one letter apart, once."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), _pieces(size, 0).alias("p")).select("a", "n_a", "p.*")
    grams = [words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), _pieces(size - shift, shift).alias("p")) for shift in (0, 1)]
    grams = grams[0].unionByName(grams[1]).select("b", "n_b", "p.key")
    # A letter between equal ones can leave several parts whole; the pair counts where the words first differ.
    here = (F.col("stop") == F.length("a")) | (F.substr("a", F.lit(1), "stop") != F.substr("b", F.lit(1), "stop"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "key").where(once & here & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def group_spellings(docs: DataFrame, space: Workspace, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of the texts of ``docs``.

    Words have ``least_length`` letters and ``least_count`` occurrences (``n``) or more. Near words
    differ by one inserted, deleted or replaced letter. ``form`` is the most common near word (of
    equally common ones the first in code-point order) if it occurs ``ratio`` times as often, else
    null; ``root`` is where the forms lead in the end, the word itself if it has none. Other columns
    of ``docs`` don't matter; without words the result is empty.
    """
    words = space.write_and_read(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    ways = F.array(*(F.struct(F.col(a).alias("word"), F.col(b).alias("other"), F.col(f"n_{b}").alias("m")) for a, b in ("ab", "ba")))
    near = near_words(words).select(F.explode(ways).alias("w")).select("w.*")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "other")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
    )
    found = space.write_and_read(found, "forms")

    # A form is ``ratio`` times as common as its word, which bounds the chain; each step doubles the stretch followed.
    most = words.agg(F.max("n")).first()[0] or 1
    longest = int(math.log(max(most, 2), max(ratio, 2))) + 1
    led = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = led.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        led = led.join(further, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root"))
    return found.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

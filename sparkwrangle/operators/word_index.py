"""An inverted index: which rows hold a word, written once and searched without the texts.

A word's row ids stand in sorted blocks, each for one range of ids. The range is the skip
entry: a search for several words opens only the ranges in which all of them occur. A very
common word is spread over its ranges, so no task ever holds all of its ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.functions.text import digit_class

RANGE = 8192  # ids in one block at most


def distinct_words(text: str | Column) -> Column:
    """The different words of a text: longest runs of letters and digits, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(text, F.lit("[\\p{L}" + digit_class()[1:] + "+"), F.lit(0))
    return F.array_distinct(F.transform(runs, F.lower))


def build_word_index(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(word, part, ids)``: the sorted ids of the rows that hold a word, in ranges of ``RANGE`` ids.

    Ids are whole numbers; rows without one are left out. Write the result as it comes: it is
    sorted by word, so that a search reads only the row groups that can hold its words.
    """
    words = rows.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.explode(distinct_words(text_column)).alias("word"))
    blocks = words.groupBy("word", F.floor(F.col("id") / RANGE).alias("part")).agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return blocks.repartitionByRange("word", "part").sortWithinPartitions("word", "part")


def add_to_word_index(index: DataFrame, rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The index with more rows in it; ids that it already has may come again."""
    both = index.unionByName(build_word_index(rows, id_column, text_column))
    merged = both.groupBy("word", "part").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    return merged.repartitionByRange("word", "part").sortWithinPartitions("word", "part")


def search_word_index(index: DataFrame, searches: Sequence[str]) -> DataFrame:
    """``(search, id)``: for each search the rows that hold all of its words, in any order.

    A search without any word finds nothing.
    """
    asked = index.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select("search", distinct_words("search").alias("words"))
    terms = asked.select("search", F.size("words").alias("wanted"), F.explode("words").alias("word"))
    some = [r.word for r in terms.select("word").distinct().collect()]  # as many as the caller's searches have
    found = index.where(F.col("word").isin(some)).join(terms, "word").groupBy("search", "wanted", "part").agg(F.collect_list("ids").alias("lists"))
    every = F.aggregate(F.slice("lists", 2, F.size("lists")), F.get("lists", F.lit(0)), F.array_intersect)
    return found.where(F.size("lists") == F.col("wanted")).select("search", F.explode(every).alias("id"))

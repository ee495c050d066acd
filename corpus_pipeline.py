"""From raw documents to token ids: language, near copies, repeated passages, leaks, pieces.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.decontaminate import find_leaks
from sparkwrangle.llm.jaccard_join import join_similar
from sparkwrangle.llm.language_id import fit_languages, identify_languages
from sparkwrangle.llm.piece_tokenizer import Vocabulary, default_model_file, encode_texts
from sparkwrangle.llm.substring_dedup import remove_repeated_passages
from sparkwrangle.sources.tables import table_path
from sparkwrangle.sources.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit none of the labelled languages. Texts that mix two of them are ambiguous but stay.

    Where no document has a language label, nothing can be told and all stay.
    """
    model = fit_languages(docs)
    return identify_languages(docs, model).where("not foreign").select(*docs.columns) if model.languages else docs


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component, one without an id only if none has one.

    Near copies share at least 80 % of their runs of five words. Rows are told apart by id and
    text, so different texts under one id both stay, and rows without an id are compared too.
    """
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")
    found = join_similar(docs.select(key.alias("doc_id"), F.col("doc_id").alias("named"), "text"), Workspace(spark, "pipeline-similar"), k=5, percent=80)
    first = F.min(F.struct(F.col("named").isNull(), "named", "doc_id")).alias("first")
    kept = found.groupBy("component_id").agg(first).select(F.col("first.doc_id").alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds. Texts that lose nothing stay as they are."""
    found = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    key = F.xxhash64("text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select(F.col("doc_id").alias("_text")).distinct(), key == F.col("_text"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode_texts(docs, Vocabulary.load(default_model_file())).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("passages", cut_repeated_passages),
    ("leaks", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    space, docs = Workspace(spark, "pipeline"), spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = space.write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

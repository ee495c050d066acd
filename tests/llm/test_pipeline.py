"""Stages of the corpus pipeline on small made-up texts."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from sparkwrangle.llm.piece_tokenizer import default_model_file


def test_near_copies_of_five_words(spark):
    text = lambda letter, changes: " ".join("changed" if i % 40 == 20 and i < 40 * changes else f"{letter}{i}" for i in range(1000))
    # 22 changes leave 80.1 % of the runs of five words in common, 24 leave 78.5 %.
    docs = spark.createDataFrame([(1, text("a", 0)), (2, text("a", 22)), (3, text("b", 0)), (4, text("b", 24))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [1, 3, 4]


def test_near_copies_with_odd_ids(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "ab")
    rows = [(1, one), (1, two), (None, "c d e f g h"), (None, "c d e f g h"), (None, one), (4, two), (4, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, one), (1, two), (None, "c d e f g h")]))


def test_foreign_texts_go(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).where("text != ''")
    # The random letters are made up for this test.
    strange = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit("xq zvkj wqpx jjkz qxv bzzk vvqj xkcd qqwz zxkj " * 9), "lang": F.lit(None).cast("string")})
    got = corpus_pipeline.keep_known_languages(spark, docs.unionByName(strange), sf_dir)
    assert got.columns == docs.columns and got.count() == docs.count() and got.where("doc_id = -1").count() == 0
    without = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, without, sf_dir).count() == docs.count()


def test_passages_leaks_and_pieces(spark, tmp_path):
    import sentencepiece

    words = lambda letter, n: " ".join(f"{letter}{i}" for i in range(n))
    spark.createDataFrame([(1, words("q", 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: words("a", 9) + " " + words("p", 25), 2: words("b", 9) + " " + words("p", 25) + " end", 3: None, 4: "x  y\n", 5: words("c", 9) + " " + words("q", 30)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    texts[2] = words("b", 9) + " end"
    assert cut.columns == docs.columns and {r.doc_id: r.text for r in cut.collect()} == texts
    assert cut.where("doc_id = 2").first().n_chars == len(texts[2])
    kept = corpus_pipeline.drop_leaks(spark, cut, str(tmp_path))
    del texts[5]
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == texts
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    got = corpus_pipeline.encode(spark, kept, str(tmp_path)).collect()
    assert {r.doc_id: r.token_ids for r in got} == {i: library.encode(t or "") for i, t in texts.items()}

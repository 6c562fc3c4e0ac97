"""Stages of the corpus pipeline keep a document's own columns, whatever their names. All texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_filtering_stages_keep_own_columns(spark, scratch):
    words = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(6)]
    texts = [*words, words[0] + " end", words[1] + " " + " ".join(f"new{n}" for n in range(40)), None, "", words[2]]
    rows = [(k, text, "a" if k % 2 else None, len(text or ""), f"own {k}", -k) for k, text in enumerate(texts)] + [(3, words[3], "a", 1, "own 3", -3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, quality string, n_words long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, scratch)
        assert docs.columns == before.columns, name
        assert docs.where((F.col("quality") != F.concat(F.lit("own "), "doc_id")) | (F.col("n_words") != -F.col("doc_id"))).count() == 0, name
        path = f"{scratch}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left and not {8, 9, 6, 10} & left.keys()  # without words, and copies of earlier documents
    assert 7 not in left or left[7].split()[0].startswith("new")

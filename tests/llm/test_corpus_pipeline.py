"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

from .texts import words


def test_one_row_of_each_group_of_copies_stays_whatever_its_ids(spark):
    texts = [" ".join(words(seed, 120)) for seed in range(6)]
    # Repeated rows, null ids beside others, null ids alone, and one id with two texts.
    rows = [(1, 0), (1, 0), (2, 0), (None, 1), (3, 1), (9, 1), (None, 2), (None, 2), (None, 3), (4, 4), (4, 5)]
    schema = "doc_id long, text string, source string, n_chars long, number string"
    docs = spark.createDataFrame([(i, texts[t], "host", len(texts[t]), "clash") for i, t in rows], schema)
    kept = corpus_pipeline.near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    left = corpus_pipeline.passages(spark, kept, "")
    want = Counter([(1, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[3]), (4, texts[4]), (4, texts[5])])
    assert Counter((r.doc_id, r.text) for r in left.collect()) == want
    assert corpus_pipeline.near_copies(spark, docs.limit(0), "").count() == 0


def test_the_whole_pipeline_keeps_every_clean_document_once(spark, scratch_dir):
    good = [" ".join(words(seed, 150, 100_000)) for seed in range(40)]
    item, passage = " ".join(words(900, 60, 100_000)), " ".join(words(901, 60, 100_000))
    rows = [(i, text, f"host{i % 4}") for i, text in enumerate(good)]
    rows += [(3, good[3], "host3"), (None, good[4], "host0"), (None, " ".join(words(902, 150, 100_000)), "host1")]
    rows += [(100, "too short", "host1"), (1, "too short", "host1"), (101, f"{good[5]} {item}", "host2"), (None, None, None)]
    rows += [(102 + i, f"{' '.join(words(910 + i, 90, 100_000))} {passage} {' '.join(words(920 + i, 90, 100_000))}", "host3") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    found = Counter(r.doc_id for r in pieces.where("start = 0").collect())
    # Document 5's passage stays with neither of the two documents that hold it; what is left of 101 is the benchmark item.
    assert found == Counter([*range(5), *range(6, 40), None, 102, 103])


def test_the_pipeline_runs_on_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

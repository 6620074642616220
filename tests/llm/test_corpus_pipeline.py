"""Stages of the corpus pipeline over documents made up for the test, with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_rows_with_missing_or_repeated_ids_are_judged_like_others(spark, scratch_dir):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(7, text("a")), (7, text("a")), (None, text("a")), (9, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (None, text("d")), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    want = [(7, text("a")), (None, text("b")), (7, text("c")), (None, text("d")), (3, None), (None, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))

    spark.createDataFrame([(1, text("d")), (2, text("c"))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_text(spark, kept, scratch_dir)
    assert clean.columns == docs.columns
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [want[0], want[1], want[4], want[5]]))

"""Columns of the input that are named like those that operators make keep their values. Texts are made up for the test."""

import corpus_pipeline
from lunchlens.llm.decontamination import find_benchmark_text
from lunchlens.llm.line_dedup import drop_shared_lines

NAMES = ["found", "all_words", "candidates", "hit_id", "drop_id", "drop_positions", "drop_hash", "text_hash", "others", "row_key", "kept", "n_lines", "own_id", "none", "a.b"]
LINE = "a line that many documents hold"


def documents(spark):
    rows = [(i, f"{LINE}\nown {i}", *(f"{n}-{i}" for n in NAMES)) for i in range(5)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in NAMES))


def values(rows, left_out=()):
    return all(r[n] == f"{n}-{r['doc_id']}" for r in rows for n in NAMES if n not in left_out)


def test_operators_keep_them(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, LINE)], "item_id long, text string")
    found = find_benchmark_text(docs, items, near=True).collect()
    assert [r["n_hit"] for r in found] == [6] * 5 and values(found)
    lines = drop_shared_lines(docs).collect()
    assert sorted(r["n_dropped"] for r in lines) == [0, 1, 1, 1, 1] and values(lines, ["n_lines"])


def test_stages_keep_them(spark, scratch_dir):
    docs = documents(spark)
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_text):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and values(rows)
    assert corpus_pipeline.drop_common_lines(spark, docs.limit(0), scratch_dir).count() == 0
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), scratch_dir).count() == 0
    assert corpus_pipeline.drop_benchmark_text(spark, docs.limit(0), scratch_dir).count() == 0

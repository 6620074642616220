"""Running a caller-supplied analyser over text on the executors."""

from __future__ import annotations

from lunchlens.operators.analysis import analyze_text, word_splitter


def make_upper_splitter():
    # A made-up analyser for the test: upper-cased whitespace-separated words.
    def analyze(text):
        return [w.upper() for w in text.split()]

    return analyze


def test_analyser_output_keeps_rows_and_null_text(spark):
    df = spark.createDataFrame([(1, "kala keitto"), (2, None), (3, ""), (4, "riisi")], "id int, text string")
    out = analyze_text(df.repartition(3), "text", make_upper_splitter, "words")
    got = {r["id"]: r["words"] for r in out.collect()}
    assert got == {1: ["KALA", "KEITTO"], 2: None, 3: [], 4: ["RIISI"]}
    assert out.columns == ["id", "text", "words"]


def test_other_columns_may_hold_any_value(spark):
    df = spark.sql("SELECT timestamp'9999-12-31 23:59:59' AS stamp, 'kala 12 keitto' AS text")
    out = analyze_text(df, "text", word_splitter)
    assert out.where("stamp = timestamp'9999-12-31 23:59:59'").select("lemmas").collect() == [(["kala", "keitto"],)]

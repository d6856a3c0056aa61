"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline as stages

LINE = "This line stands in more than one of the documents."
PASSAGE = "one two three four five six seven eight nine ten eleven"
SCHEMA = "doc_id int, text string, n_chars long, gone string, component_id int"


def _docs(spark, *texts):
    """Documents with extra columns named like those of the operators' results."""
    return spark.createDataFrame([(i, t, len(t or ""), "g", 7) for i, t in enumerate(texts)], SCHEMA)


def _kept(df):
    assert df.columns == ["doc_id", "text", "n_chars", "gone", "component_id"]
    rows = df.collect()
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    assert all((r.gone, r.component_id) == ("g", 7) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_repeated_lines_go_and_documents_stay(spark):
    docs = _docs(spark, f"first\n{LINE}", f"second\n{LINE.replace('more', 'mere')}\nend", None, "")
    assert _kept(stages.drop_repeated_lines(spark, docs, "")) == {0: f"first\n{LINE}", 1: "second\nend", 2: None, 3: ""}
    assert _kept(stages.drop_repeated_lines(spark, docs.limit(0), "")) == {}


def test_one_of_each_group_of_copies_stays(spark):
    docs = _docs(spark, f"{PASSAGE} a", f"{LINE} b", f"{PASSAGE} a", f"{PASSAGE} a")
    assert set(_kept(stages.drop_near_duplicates(spark, docs, ""))) == {0, 1}
    assert _kept(stages.drop_near_duplicates(spark, docs.limit(0), "")) == {}


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    docs = _docs(spark, f"so: {PASSAGE.upper()}!", LINE, None)
    spark.createDataFrame([("t", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert set(_kept(stages.drop_benchmark_leaks(spark, docs, str(tmp_path)))) == {1, 2}
    assert _kept(stages.drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path))) == {}


def test_token_ids_of_every_document(spark):
    rows = {r.doc_id: r for r in stages.encode(spark, _docs(spark, "hello world", None, ""), "").collect()}
    assert rows[0].n_tokens == 2 and len(rows[0].ids) == 8
    assert rows[1].n_tokens == rows[2].n_tokens == 0

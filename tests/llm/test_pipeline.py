"""The corpus pipeline over a small made-up folder of documents."""

import re

import pytest

import corpus_pipeline

WORDS = "the of and to in that is was for with as his on be at by it from this which".split()


@pytest.fixture
def odd_documents(spark):
    """Made-up documents: copies, a near copy, personal data, odd texts, a row without id, and clashing column names."""
    long = " ".join(f"{w} story{i}" for i, w in enumerate(WORDS * 5))
    texts = {1: long, 2: long, 3: long + " end", 4: "the call from 555-555-0100 was for the house", 5: "this is it", 6: None, 7: "",
             8: "12 34", 10: "that is the house of the dog"}
    rows = [(i, t, "en" if i != 5 else None, "made up", len(t or ""), "x", "y", "z", 1.0) for i, t in texts.items()]
    rows += [rows[-1], (None, "this was on the house by the sea", "en", "s", 1, "x", "y", "z", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_text string, "
                                       "lang_pred string, n_replaced string, lang_score double")


def test_every_stage_keeps_clean_documents(spark, odd_documents, tmp_path):
    docs, seen = odd_documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test-stage")
        assert sorted(docs.columns) == sorted(odd_documents.columns)
        assert docs.where("kept_text != 'x' or lang_pred != 'y' or n_replaced != 'z'").count() == 0
        seen.append(sorted(r.doc_id if r.doc_id is not None and r.doc_id >= 0 else 0 for r in docs.collect()))
    assert seen == [[0, 1, 2, 3, 4, 5, 10, 10], [0, 2, 3, 4, 5, 10], [0, 2, 4, 5, 10], [0, 2, 4, 5, 10]]
    phone = docs.where("doc_id = 4").first().text
    assert re.fullmatch(r"the call from \d{3}-\d{3}-\d{4} was for the house", phone) and "555-0100" not in phone


def test_whole_run_packs_what_is_left(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces if p.doc_id > 0} == {2, 4, 5, 10} and len({p.sequence_id for p in pieces}) == 1


def test_no_language_to_learn_and_no_documents(spark, odd_documents, tmp_path):
    unlabelled = odd_documents.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    stage = dict(corpus_pipeline.STAGES)["language identification"]
    assert stage(spark, unlabelled, str(tmp_path)).count() == 8
    unlabelled.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

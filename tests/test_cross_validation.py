"""Cross-validation against fitting each fold's index on its own."""

import math

from vesta.operators.cross_validation import cross_validate, with_fold
from vesta.operators.evaluation import evaluate_rows
from vesta.operators.retrieval import build_index
from vesta.plans import faq


def test_all_folds_equal_separate_training(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = {r.fold: r for r in faq.cross_validation_run(spark, folder).collect()}
    holdout = faq.evaluate_summary(spark, folder).first()
    entries = faq.FaqWorkspace(spark, folder).processed
    assert sorted(summary) == [1, 2, 3, 4, 5] and sum(r.n_test for r in summary.values()) == entries.count()
    assert summary[1].n_test == holdout.n_test and math.isclose(summary[1].precision_at_1, holdout.precision_at_1)
    assert math.isclose(summary[1].mean_similarity, holdout.mean_similarity)
    folded = with_fold(entries, 5)
    expected = evaluate_rows(build_index(folded.where("fold != 4").drop("fold")), folded.where("fold = 4").drop("fold"))
    got = cross_validate(entries)[0].where("fold = 4")
    rounded = ["faq_id", "predicted_faq_id", "round(score, 9)", "correct", "round(answer_similarity, 9)"]
    assert sorted(map(tuple, got.selectExpr(*rounded).collect())) == sorted(map(tuple, expected.selectExpr(*rounded).collect()))


def test_a_single_entry_has_no_figures(spark, tmp_path):
    spark.createDataFrame([(7, "Ho khan?", "a", "l", None, None)], "faq_id long, question string, answer string, link string, "
                          "topic string, updated_at timestamp").write.parquet(f"{tmp_path}/faq_entries.parquet")
    assert [tuple(r) for r in faq.cross_validation_run(spark, str(tmp_path)).collect()] == [(1, 0, 1, None, None, None)]

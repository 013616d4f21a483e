"""Cross-validation of the FAQ index, all folds in one pass.

Every fold has its own models and index, but none is fitted on its own: a term's
document count outside a fold is its total count less that inside. Terms are
then prefixed with their fold, so that one index holds all folds side by side and
each question can only meet the stored questions of its own fold's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.operators.evaluation import pair_cosine
from vesta.operators.retrieval import FaqIndex, closest_questions
from vesta.operators.split import BUCKET_HEX_DIGITS
from vesta.operators.tfidf import term_counts, weigh


def with_fold(df: DataFrame, folds: int, id_col: str = "faq_id", seed: int = 42) -> DataFrame:
    """Add ``fold`` (1 to ``folds``): equal shares of the rows in the order of their seeded hashes."""
    hashed = df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))) \
               .withColumn("_b", F.substring("_h", 1, BUCKET_HEX_DIGITS))
    # One row for each hash prefix, at most 65,536.
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_b", F.sum("_size").over(Window.partitionBy()).alias("_n"),
                          (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col)) - 1
    return (hashed.join(F.broadcast(starts), "_b")
            .withColumn("fold", (F.floor(place * folds / F.col("_n")) + 1).cast("int")).drop("_h", "_b", "_n", "_before"))


def of_fold(fold: Column, term: Column) -> Column:
    return F.concat_ws(" ", fold, term)


def idf_outside(counts: DataFrame, sizes: DataFrame, folds: int) -> DataFrame:
    """``(term, df, idf)`` of prefixed terms: the model of each fold, fitted on all rows outside it.

    ``counts`` holds term rows with their ``fold``, ``sizes`` each fold's ``n_train``.
    """
    inside = counts.groupBy("term", "fold").agg(F.count(F.lit(1)).alias("_inside"))
    total = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_total"))
    outside = F.col("_total") - F.coalesce("_inside", F.lit(0))
    return (total.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
            .join(F.broadcast(sizes.select("fold", "n_train")), "fold")  # one row for each fold
            .join(inside, ["term", "fold"], "left").where(outside > 0)
            .select(of_fold(F.col("fold"), F.col("term")).alias("term"), outside.alias("df"),
                    (F.log((1 + F.col("n_train")) / (1 + outside)) + 1.0).alias("idf")))


def cross_validate(entries: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Answer every entry's question from the entries of all other folds.

    ``entries`` holds faq_id, question_processed, answer and link. Returns the judged
    rows (fold, faq_id, predicted_faq_id, score, correct, answer_similarity) and the
    folds' sizes (fold, n_train, n_test).
    """
    entries = with_fold(entries, folds).select("faq_id", "fold", "question_processed", "answer", "link").checkpoint()
    sizes = entries.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), F.min("faq_id").alias("_first"))
    # At most ``folds`` rows: each fold with the size and the smallest id of the others.
    rows = sizes.collect()
    sizes = entries.sparkSession.createDataFrame(
        [(r["fold"], sum(o["n_test"] for o in rows) - r["n_test"], r["n_test"],
          min((o["_first"] for o in rows if o is not r), default=None)) for r in rows],
        "fold int, n_train long, n_test long, first_id long")
    fold_of = entries.select("faq_id", "fold")
    questions, answers = (term_counts(entries, "faq_id", c).join(fold_of, "faq_id").checkpoint() for c in ("question_processed", "answer"))
    question_idf, answer_idf = (idf_outside(counts, sizes, folds).checkpoint() for counts in (questions, answers))

    stored = questions.withColumn("index_fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).where("fold != index_fold")
    postings = weigh(stored.select(F.struct("faq_id", "index_fold").alias("entry"), of_fold(F.col("index_fold"), F.col("term")).alias("term"), "tf"),
                     question_idf, "entry", 2).select("entry.faq_id", "term", "weight").checkpoint()
    index = FaqIndex(train=entries, question_idf=question_idf, answer_idf=answer_idf, postings=postings)
    asked = questions.select(F.col("faq_id").alias("hid"), of_fold(F.col("fold"), F.col("term")).alias("term"), "tf")
    found = closest_questions(index, weigh(asked, question_idf, "hid"), "hid").withColumnRenamed("faq_id", "predicted_faq_id")
    predicted = (entries.withColumnRenamed("faq_id", "hid").join(F.broadcast(sizes), "fold").join(found, "hid", "left")
                 .select("hid", "fold", "answer", "link", F.coalesce("predicted_faq_id", "first_id").alias("predicted_faq_id"),
                         F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint())

    given = predicted.select("predicted_faq_id", "fold").distinct()
    given_terms = given.join(answers.select(F.col("faq_id").alias("predicted_faq_id"), "term", "tf"), "predicted_faq_id")
    given_vectors = weigh(given_terms.select(F.struct("predicted_faq_id", "fold").alias("given"), of_fold(F.col("fold"), F.col("term")).alias("term"), "tf"),
                          answer_idf, "given")
    own_vectors = weigh(answers.select(F.col("faq_id").alias("own"), of_fold(F.col("fold"), F.col("term")).alias("term"), "tf"), answer_idf, "own")
    pairs = predicted.select("hid", F.struct("predicted_faq_id", "fold").alias("given"), F.col("hid").alias("own"))
    alike = pair_cosine(pairs, "hid", "given", "own", given_vectors, own_vectors)
    other = entries.select(F.col("faq_id").alias("predicted_faq_id"), F.col("answer").alias("_answer"), F.col("link").alias("_link"))
    correct = (F.col("answer") == F.col("_answer")) & (F.col("link") == F.col("_link"))
    judged = (predicted.join(other, "predicted_faq_id", "left").join(alike, "hid")
              .select("fold", F.col("hid").alias("faq_id"), "predicted_faq_id", "score", F.coalesce(correct, F.lit(False)).alias("correct"),
                      F.col("similarity").alias("answer_similarity")))
    return judged, sizes.drop("first_id")

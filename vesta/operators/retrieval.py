"""The FAQ index and nearest-question retrieval by cosine similarity.

Stored questions are weighted by IDF squared (``doc_idf_power=2``) and queries
by IDF once, so the ranking score of a query equal to a stored question is
usually below 1.

Scale notes. Queries are scored once per distinct cleaned text, so a question
asked by millions of users costs one scoring. The best match is exact but scores
few pairs: what the common terms of a query can add to any score is bounded, so
that only stored questions sharing its rarer terms are looked up. Each task compares
some of the queries with a block of the stored questions and keeps the best, so no
pairs are shuffled. Scoring all pairs joins on the term: a small postings table is
broadcast to the queries, whose pairs then never leave their task; in a larger one,
terms with very many postings are split into slices so no single task receives all
pairs of a hot term.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from vesta.functions.text import clean_content, terms
from vesta.operators.tfidf import fit_idf, term_counts, vectorize, weigh
from vesta.session import checkpoint_root

# Score precision used when comparing candidates; ties then go to the lowest id.
SCORE_DECIMALS = 9
# Scores this close may round to the same value.
SCORE_MARGIN = 1e-8
# Stored postings and queries that one task compares at most, about; and into how many parts many queries are cut at least.
BLOCK_POSTINGS, PART_QUERIES, MIN_PARTS = 2_000_000, 100_000, 32
# Matching postings that one task adds up, about, when all pairs are scored.
TASK_MATCHES = 5_000_000


@dataclass
class FaqIndex:
    """A fitted question model, answer model and stored question index."""

    train: DataFrame          # FAQ view columns plus question_processed, training side only
    question_idf: DataFrame   # term, df, idf over cleaned training questions
    answer_idf: DataFrame     # term, df, idf over raw training answers
    postings: DataFrame       # faq_id, term, weight: tf * idf**doc_idf_power, unit length
    doc_idf_power: int = 2
    max_broadcast_postings: int = 2_000_000
    slice_rows: int = 20_000
    _n_postings: int | None = field(default=None, repr=False)
    _distinct: DataFrame | None = field(default=None, repr=False)

    def first_faq_id(self) -> Column:
        """The smallest training id: the answer when nothing scores above zero."""
        return self.train.select(F.min("faq_id")).scalar()

    def n_postings(self) -> int:
        if self._n_postings is None:
            self._n_postings = self.postings.count()
        return self._n_postings

    def distinct_questions(self) -> DataFrame:
        """``(faq_id, terms, weights)``: the stored vectors, of equal ones only that with the smallest id."""
        if self._distinct is None:
            # Sums differ in their last digits with the order of rows, so weights are compared without those.
            same = F.struct("terms", F.transform("weights", lambda w: F.round(w, 12)))
            self._distinct = (term_vectors(self.postings, "faq_id").groupBy(same)
                              .agg(F.min(F.struct("faq_id", "terms", "weights")).alias("_v")).select("_v.*").checkpoint())
        return self._distinct

    def question_vectors_once(self) -> DataFrame:
        """Training questions weighted by IDF once (for the symmetric score)."""
        return vectorize(self.train, "faq_id", "question_processed", self.question_idf, 1)


def build_index(train: DataFrame, doc_idf_power: int = 2) -> FaqIndex:
    """Fit both term models and the stored question index on the training rows.

    ``train`` holds the FAQ view columns plus ``question_processed``. The fitted
    parts are materialised in the session's checkpoint folder, as a trained
    model would be: every query served from the index then reads them instead
    of re-running the cleaning, split and weighting.
    """
    checkpoint_root(train.sparkSession)
    train = train.checkpoint(eager=True)
    n_docs = train.count()
    q_counts = term_counts(train, "faq_id", "question_processed")
    question_idf = fit_idf(q_counts, n_docs).checkpoint(eager=True)
    answer_idf = fit_idf(term_counts(train, "faq_id", "answer"), n_docs).checkpoint(eager=True)
    postings = weigh(q_counts, question_idf, "faq_id", doc_idf_power).checkpoint(eager=True)
    return FaqIndex(train=train, question_idf=question_idf, answer_idf=answer_idf,
                    postings=postings, doc_idf_power=doc_idf_power)


def save_index(index: FaqIndex, path: str) -> None:
    """Write the training rows, both models and the stored index as Parquet."""
    index.train.write.mode("errorifexists").parquet(f"{path}/train")
    (index.question_idf.withColumn("model", F.lit("question"))
     .unionByName(index.answer_idf.withColumn("model", F.lit("answer")))
     .write.mode("errorifexists").partitionBy("model").parquet(f"{path}/models"))
    index.postings.write.mode("errorifexists").parquet(f"{path}/postings")
    spark = index.train.sparkSession
    spark.createDataFrame([(index.doc_idf_power,)], "doc_idf_power int") \
        .write.mode("errorifexists").parquet(f"{path}/meta")


def load_index(spark: SparkSession, path: str) -> FaqIndex:
    """Read an index written by :func:`save_index`."""
    models = spark.read.parquet(f"{path}/models")
    meta = spark.read.parquet(f"{path}/meta").first()
    return FaqIndex(
        train=spark.read.parquet(f"{path}/train"),
        question_idf=models.filter(F.col("model") == "question").select("term", "df", "idf"),
        answer_idf=models.filter(F.col("model") == "answer").select("term", "df", "idf"),
        postings=spark.read.parquet(f"{path}/postings"),
        doc_idf_power=int(meta["doc_idf_power"]),
    )


def matching_postings(index: FaqIndex, wanted: DataFrame) -> DataFrame:
    """Every row of ``wanted`` with each posting of its term, as ``faq_id`` and ``stored_weight``."""
    postings = index.postings.select("faq_id", "term", F.col("weight").alias("stored_weight"))
    if index.n_postings() <= index.max_broadcast_postings:
        return wanted.join(F.broadcast(postings), "term")
    # Split each hot term's postings into slices by faq_id and send every
    # query row of that term to each slice. The hot-term list is bounded by
    # n_postings / slice_rows rows, so it is safe to broadcast.
    hot = F.broadcast(index.question_idf.filter(F.col("df") > index.slice_rows)
                      .select("term", F.ceil(F.col("df") / index.slice_rows).cast("int").alias("_n")))
    sliced = (postings.join(hot, "term", "left")
              .withColumn("_s", F.pmod(F.xxhash64("faq_id"), F.coalesce("_n", F.lit(1))).cast("int")).drop("_n"))
    everywhere = (wanted.join(hot, "term", "left")
                  .withColumn("_s", F.explode(F.sequence(F.lit(0), F.coalesce("_n", F.lit(1)) - 1))).drop("_n"))
    return everywhere.join(sliced, ["term", "_s"]).drop("_s")


def cosine_scores(index: FaqIndex, qvec: DataFrame, key: str) -> DataFrame:
    """``(key, faq_id, score)`` for every query and stored question sharing a term."""
    if index.n_postings() <= index.max_broadcast_postings:
        # All terms of a query lie in one partition, so its scores are summed where the postings are looked up.
        qvec = qvec.checkpoint()
        matches = qvec.join(index.question_idf, "term").agg(F.sum("df")).head()[0] or 0
        qvec = qvec.repartition(max(MIN_PARTS, math.ceil(matches / TASK_MATCHES)), key)
    return (matching_postings(index, qvec).groupBy(key, "faq_id")
            .agg(F.sum(F.col("weight") * F.col("stored_weight")).alias("score")))


def top_match(scores: DataFrame, key: str) -> DataFrame:
    """Top-1 per key: highest score rounded to 9 places, then lowest faq_id."""
    best = F.max(F.struct(F.round("score", SCORE_DECIMALS).alias("r"),
                          (-F.col("faq_id")).alias("neg_id"), F.col("score").alias("s")))
    return (scores.groupBy(key).agg(best.alias("_b"))
                  .select(key, (-F.col("_b.neg_id")).alias("faq_id"), F.col("_b.s").alias("score")))


def term_vectors(weights: DataFrame, key: str) -> DataFrame:
    """``(key, terms, weights)``: one row per vector, its terms as 64-bit hashes in ascending order."""
    return (weights.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("term").alias("t"), F.col("weight").alias("w")))).alias("_v"))
            .select(key, F.col("_v.t").alias("terms"), F.col("_v.w").alias("weights")))


def flat_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, term and weight of every vector component."""
    terms, weights = (rows[c].combine_chunks() for c in ("terms", "weights"))
    sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy(), weights.flatten().to_numpy()


def closest_in_block(asked: pa.Table, stored: pa.Table, max_loss: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``asked``, faq_id and score of the best of ``stored`` for each asked vector that shares a term with any.

    Terms are looked up rarest first. Vectors have unit length, so the terms still to come add
    at most their norm, and at most their weights times the highest stored ones. Once that is
    below the best score so far, only questions already found can win, and of these only those
    that can still reach it are followed up.
    """
    entry, terms, weights = flat_vectors(stored)
    vocabulary, code = np.unique(terms, return_inverse=True)
    by_term = np.argsort(code, kind="stable")
    entry, weights, faq_ids = entry[by_term], weights[by_term], stored["faq_id"].to_numpy()
    starts = np.append(0, np.cumsum(np.bincount(code, minlength=len(vocabulary))))
    top = np.maximum.reduceat(weights, starts[:-1])

    row, terms, asked_weights = flat_vectors(asked)
    code = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[code] == terms
    row, code, asked_weights = row[known], code[known], asked_weights[known]
    rarest_first = np.lexsort((code, np.diff(starts)[code], row))
    row, code, asked_weights = row[rarest_first], code[rarest_first], asked_weights[rarest_first]
    rows, first = np.unique(row, return_index=True)
    found, scores, total, answered = np.empty(len(rows), "int64"), np.empty(len(rows)), np.zeros(len(faq_ids)), {}
    for n, (start, end) in enumerate(zip(first, np.append(first[1:], len(row)))):
        w, c = asked_weights[start:end], code[start:end]
        vector = c.tobytes() + np.round(w, 12).tobytes()
        if vector in answered:  # another spelling of the same question
            found[n], scores[n] = answered[vector]
            continue
        reach = np.minimum(np.sqrt(np.cumsum((w * w)[::-1])), np.cumsum((w * top[c])[::-1]))[::-1]
        best, seen, open_entries = 0.0, [], None
        for weight, term, rest in zip(w, c, reach):
            postings = slice(starts[term], starts[term + 1])
            hits, gain = entry[postings], weight * weights[postings]
            if open_entries is None and rest < best + max_loss - SCORE_MARGIN:
                open_entries = np.unique(np.concatenate(seen))
            if open_entries is None:
                total[hits] += gain
                seen.append(hits)
                best = max(best, total[hits].max())
                continue
            reached = total[open_entries]
            open_entries = open_entries[(reached + rest >= best + max_loss - SCORE_MARGIN) | (reached == best)]
            place = np.minimum(np.searchsorted(hits, open_entries), len(hits) - 1)
            total[open_entries] += np.where(hits[place] == open_entries, gain[place], 0.0)
            best = total[open_entries].max()
        if open_entries is None:
            open_entries = np.concatenate(seen)
        reached = np.round(total[open_entries], SCORE_DECIMALS)
        winners = open_entries[reached == reached.max()]
        winner = winners[np.argmin(faq_ids[winners])]
        found[n], scores[n] = answered[vector] = faq_ids[winner], total[winner]
        for hits in seen:
            total[hits] = 0.0
    return rows, found, scores


def closest_questions(index: FaqIndex, qvec: DataFrame, key: str, max_loss: float = 0.0) -> DataFrame:
    """``(key, faq_id, score)``: the best stored question of every query vector, or one at most ``max_loss`` below it.

    Stored questions are cut into blocks and queries into parts, and each task compares one
    part with one block. Scores of single pairs so never leave a task: only vectors and the
    best match of each query in each block are shuffled.
    """
    stored, asked = index.distinct_questions(), term_vectors(qvec, key).checkpoint()
    n_asked = asked.count()
    blocks = max(1, math.ceil(index.n_postings() / BLOCK_POSTINGS))
    parts = max(1, min(MIN_PARTS, n_asked // 1000), math.ceil(n_asked / PART_QUERIES))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = asked.withColumn("_part", spread("terms", parts)).withColumn("_block", everywhere(blocks))
    stored = stored.withColumn("_block", spread("faq_id", blocks)).withColumn("_part", everywhere(parts))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return pa.table({key: asked[key][:0], "faq_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        rows, found, scores = closest_in_block(asked, stored, max_loss)
        return pa.table({key: asked[key].take(pa.array(rows)), "faq_id": found, "score": scores})

    # A fixed number of partitions: small ones stay apart, since little data can mean much work here.
    grouped = [df.repartition(blocks * parts, "_part", "_block").groupBy("_part", "_block") for df in (asked, stored)]
    schema = StructType([qvec.schema[key], StructField("faq_id", LongType()), StructField("score", DoubleType())])
    return top_match(grouped[0].cogroup(grouped[1]).applyInArrow(search, schema), key).checkpoint()


@dataclass
class Matches:
    """Per-row matches plus the per-text intermediates they came from."""

    rows: DataFrame       # key, qtext, faq_id, score
    texts: DataFrame      # qtext (distinct)
    qvec: DataFrame       # qtext, term, weight
    best: DataFrame       # qtext, faq_id, score for texts with a positive score


def query_vectors(index: FaqIndex, queries: DataFrame, key: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned text of each row (key, qtext), the distinct texts, and their vectors (qtext, term, weight)."""
    cleaned = queries.select(key, clean_content(text_col).alias("qtext"))
    texts = cleaned.select("qtext").distinct()
    return cleaned, texts, vectorize(texts, "qtext", "qtext", index.question_idf, 1)


def match_texts(index: FaqIndex, queries: DataFrame, key: str, text_col: str, max_loss: float = 0.0) -> Matches:
    """Best stored question for each row of ``queries``, or one scoring at most ``max_loss`` less.

    Every row gets a match: one sharing no term with any stored question
    (or cleaned to nothing) gets the smallest training id with score 0.
    """
    cleaned, texts, qvec = query_vectors(index, queries, key, text_col)
    best = closest_questions(index, qvec, "qtext", max_loss)
    rows = (cleaned.join(best, "qtext", "left")
            .select(key, "qtext",
                    F.coalesce(F.col("faq_id"), index.first_faq_id()).alias("faq_id"),
                    F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))
    return Matches(rows=rows, texts=texts, qvec=qvec, best=best)


def rescore_texts(index: FaqIndex, m: Matches) -> DataFrame:
    """``(qtext, rescore)``: symmetric cosine of each text and its matched question.

    Both sides carry IDF once. Texts without a positive ranking score have no
    shared term with their match, so their symmetric score is 0 and they are
    left to the caller's ``coalesce``.
    """
    once = index.question_vectors_once().select("faq_id", "term", F.col("weight").alias("_dw"))
    q = m.qvec.select("qtext", "term", F.col("weight").alias("_qw"))
    return (m.best.select("qtext", "faq_id").join(q, "qtext")
            .join(once, ["faq_id", "term"])
            .groupBy("qtext").agg(F.sum(F.col("_qw") * F.col("_dw")).alias("rescore")))


def answer_rows(index: FaqIndex, matches: DataFrame, key: str) -> DataFrame:
    """Attach the matched training row's raw question, answer and link."""
    faq = index.train.select("faq_id", F.col("question").alias("matched_question"), "answer", "link")
    return matches.join(faq, "faq_id", "left")


def hidden_questions(train: DataFrame) -> DataFrame:
    """Stored questions that no query can ever get, as ``(faq_id, served_faq_id)``.

    Questions with the same terms, each equally often, score alike for every query,
    and ties go to the smallest id: the others of such a group stay hidden.
    Questions without any term are left out.
    """
    group = F.sha2(F.array_join(F.array_sort(terms("question_processed")), " "), 256)
    grouped = train.where(F.size(terms("question_processed")) > 0).select("faq_id", group.alias("_group"))
    served = grouped.groupBy("_group").agg(F.min("faq_id").alias("served_faq_id"))
    return grouped.join(served, "_group").where("faq_id != served_faq_id").select("faq_id", "served_faq_id")

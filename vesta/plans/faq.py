"""FAQ jobs over a folder of tables: training, answering, routing and reports.

Each public function takes ``(spark, folder)`` and returns a DataFrame. They
share one lazily built :class:`FaqWorkspace`, so a composite job defines each
intermediate once and Spark can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesta.functions.dates import utc_date
from vesta.functions.text import (CONNECTION_ERROR_PHRASE, MISSING_TOKENS, NOT_RECOGNIZED_PHRASE, clean_content,
                                  clean_simple, fallback_prompt, terms)
from vesta.operators.cross_validation import cross_validate
from vesta.operators.evaluation import evaluate_rows as judge_rows
from vesta.operators.evaluation import pair_cosine, summarize, training_answer_vectors
from vesta.operators.requests import transcript_gate as gate
from vesta.operators.requests import transcript_outcome
from vesta.operators.requests import valid_queries as validate
from vesta.operators.retrieval import (FaqIndex, answer_rows, build_index, hidden_questions, load_index, match_texts,
                                       query_vectors, rescore_texts, save_index)
from vesta.operators.routing import THRESHOLD, merge_replies, prompts, route
from vesta.operators.split import holdout_split as split
from vesta.operators.tfidf import term_counts as count_terms
from vesta.operators.tfidf import vectorize
from vesta.session import scratch_path
from vesta.sources.faq import drop_incomplete as keep_complete
from vesta.sources.faq import read_faq_csv, read_faq_export, write_faq_csv
from vesta.sources.sinks import write_json_lines, write_table
from vesta.sources.tables import read_table

ANSWER_COLUMNS = ["query_id", "input_question", "faq_id", "matched_question", "answer", "link",
                  "similarity_score"]
VOICE_COLUMNS = ["recording_id", "status", "message", "route", "input_question", "matched_question",
                 "answer", "link", "similarity_score"]


class FaqWorkspace:
    """Lazily defined intermediates of the FAQ jobs for one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str, index: FaqIndex | None = None):
        self.spark = spark
        self.folder = folder
        self._index = index

    @cached_property
    def scan(self) -> DataFrame:
        return read_faq_export(self.spark, self.folder)

    @cached_property
    def view(self) -> DataFrame:
        return keep_complete(self.scan)

    @cached_property
    def processed(self) -> DataFrame:
        return self.view.withColumn("question_processed", clean_content("question"))

    @cached_property
    def sides(self) -> DataFrame:
        return split(self.processed)

    @cached_property
    def train(self) -> DataFrame:
        return self.sides.filter(F.col("side") == "train").drop("side")

    @cached_property
    def holdout(self) -> DataFrame:
        return self.sides.filter(F.col("side") == "test").drop("side")

    @cached_property
    def index(self) -> FaqIndex:
        return self._index if self._index is not None else build_index(self.train)

    @cached_property
    def questions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "user_questions")

    @cached_property
    def valid(self) -> DataFrame:
        return validate(self.questions)

    @cached_property
    def replies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fallback_replies")

    @cached_property
    def transcripts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "transcripts")

    @cached_property
    def typed_matches(self):
        return match_texts(self.index, self.valid.select("query_id", "text"), "query_id", "text")

    @cached_property
    def best(self) -> DataFrame:
        """query_id, qtext, faq_id, score for every valid query."""
        return self.typed_matches.rows

    @cached_property
    def answers(self) -> DataFrame:
        rows = self.best.join(self.valid.select("query_id", F.col("text").alias("input_question")), "query_id")
        return (answer_rows(self.index, rows, "query_id")
                .select("query_id", "input_question", "faq_id", "matched_question", "answer", "link",
                        F.col("score").alias("similarity_score")))

    @cached_property
    def routed(self) -> DataFrame:
        return self.answers.withColumn("route", route("similarity_score"))

    @cached_property
    def merged(self) -> DataFrame:
        return merge_replies(self.answers, self.replies, "query_id")

    @cached_property
    def gated(self) -> DataFrame:
        return gate(self.transcripts)

    @cached_property
    def voice(self) -> DataFrame:
        """Responses to spoken questions, one per distinct recording."""
        return respond_to_transcripts(self.index, self.gated, self.replies)

    @cached_property
    def evaluation(self) -> DataFrame:
        return judge_rows(self.index, self.holdout)


def respond_to_transcripts(index: FaqIndex, gated: DataFrame, replies: DataFrame) -> DataFrame:
    """Gate outcome, match, route and merged generator reply for each gated recording."""
    ok = gated.filter(F.col("status") == "ok").select("recording_id", "question")
    m = match_texts(index, ok, "recording_id", "question").rows
    answered = answer_rows(
        index,
        m.join(ok.select("recording_id", F.col("question").alias("input_question")), "recording_id"),
        "recording_id",
    ).select("recording_id", "input_question", "matched_question", "answer", "link",
             F.col("score").alias("similarity_score"))
    merged = merge_replies(answered, replies, "recording_id")
    return (gated.join(merged, "recording_id", "left")
            .withColumn("status", F.when(F.col("status") == "error", "error").otherwise("success"))
            .select("recording_id", "status", "message", "route", "input_question", "matched_question",
                    "answer", "link", "similarity_score"))


def answer_typed(index: FaqIndex, questions: DataFrame) -> DataFrame:
    """Valid typed questions answered from the index, with their route."""
    valid = validate(questions)
    best = match_texts(index, valid.select("query_id", "text"), "query_id", "text").rows
    rows = best.join(valid.select("query_id", F.col("text").alias("input_question")), "query_id")
    return (answer_rows(index, rows, "query_id")
            .select("query_id", "input_question", "faq_id", "matched_question", "answer", "link",
                    F.col("score").alias("similarity_score"))
            .withColumn("route", route("similarity_score")))


# ---- reading, validating and cleaning the export ---------------------------------

def faq_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The FAQ export with its declared schema and missing-value tokens as null."""
    return FaqWorkspace(spark, folder).scan


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """The FAQ view: entries that have a question, an answer and a link."""
    return FaqWorkspace(spark, folder).view


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Each FAQ-view question with its cleaned form."""
    return FaqWorkspace(spark, folder).processed.select("faq_id", "question", "question_processed")


def simple_clean_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative cleaning mode applied to each FAQ-view answer."""
    return FaqWorkspace(spark, folder).view.select("faq_id", clean_simple("answer").alias("answer_simple"))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or holdout side of every FAQ-view row (seed 42, 80/20)."""
    return FaqWorkspace(spark, folder).sides.select("faq_id", "side")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequencies of each cleaned FAQ-view question."""
    return count_terms(FaqWorkspace(spark, folder).processed, "faq_id", "question_processed")


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary and IDF of the question model and the answer model."""
    idx = FaqWorkspace(spark, folder).index
    return (idx.question_idf.select(F.lit("question").alias("model"), "term", "df", "idf")
            .unionByName(idx.answer_idf.select(F.lit("answer").alias("model"), "term", "df", "idf")))


def reweighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored question index: training questions by IDF squared, unit length."""
    return FaqWorkspace(spark, folder).index.postings.select("faq_id", "term", "weight")


def shadowed_faq_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entries that are never given as an answer because an earlier one always wins the tie."""
    train = FaqWorkspace(spark, folder).train
    hidden = train.select("faq_id", "answer", "link")
    served = train.select(F.col("faq_id").alias("served_faq_id"), F.col("answer").alias("served_answer"), F.col("link").alias("served_link"))
    return (hidden_questions(train).join(hidden, "faq_id").join(served, "served_faq_id")
            .select("faq_id", "served_faq_id", (F.col("answer") == F.col("served_answer")).alias("same_answer"),
                    (F.col("link") == F.col("served_link")).alias("same_link")))


# ---- typed questions -------------------------------------------------------------

def valid_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed questions trimmed and de-duplicated, blank ones rejected."""
    return FaqWorkspace(spark, folder).valid.select("query_id", "session_id", "channel", "asked_at",
                                                    "received_at", "text")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid query weighted by the question model, unit length."""
    ws = FaqWorkspace(spark, folder)
    cleaned, _, vectors = query_vectors(ws.index, ws.valid.select("query_id", "text"), "query_id", "text")
    return cleaned.join(vectors, "qtext").select("query_id", "term", "weight")


ASKED_AT_ONCE = 20


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking score of every valid query against every training question sharing a term."""
    from vesta.operators.retrieval import cosine_scores as score
    ws = FaqWorkspace(spark, folder)
    cleaned, _, vectors = query_vectors(ws.index, ws.valid.select("query_id", "text"), "query_id", "text")
    # Up to ASKED_AT_ONCE queries with the same text are scored as one and told apart in the result only.
    place = F.row_number().over(Window.partitionBy("qtext").orderBy("query_id"))
    asked = (cleaned.withColumn("_n", F.floor((place - 1) / ASKED_AT_ONCE)).groupBy("qtext", "_n")
             .agg(F.collect_list(F.struct("query_id")).alias("queries")))
    scores = score(ws.index, asked.join(vectors, "qtext").select("queries", "term", "weight"), "queries")
    return scores.select(F.inline("queries"), "faq_id", "score")


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    """The closest training question for each valid query."""
    return FaqWorkspace(spark, folder).best.select("query_id", "faq_id", "score")


# Allowed shortfall of the approximate match against the best score, less a margin for rounding.
APPROX_MATCH_LOSS = 0.05 - 1e-6


def approx_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """A near-best stored question per valid query with its exact score, from a search that stops earlier."""
    ws = FaqWorkspace(spark, folder)
    matches = match_texts(ws.index, ws.valid.select("query_id", "text"), "query_id", "text", APPROX_MATCH_LOSS)
    return matches.rows.select("query_id", "faq_id", "score")


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid query with its matched question, answer, link and ranking score."""
    return FaqWorkspace(spark, folder).answers


def rescore_match(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetric similarity (IDF once on both sides) of each query and its match."""
    ws = FaqWorkspace(spark, folder)
    rescored = rescore_texts(ws.index, ws.typed_matches)
    return (ws.best.join(rescored, "qtext", "left")
            .select("query_id", "faq_id", F.coalesce("rescore", F.lit(0.0)).alias("rescore")))


def route_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Route each answered query to the FAQ answer or to the generator."""
    return FaqWorkspace(spark, folder).routed.select("query_id", "similarity_score", "route")


def fallback_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Generator prompts for low-confidence typed questions."""
    r = FaqWorkspace(spark, folder).routed.filter(F.col("route") == "fallback")
    return r.select(F.col("query_id").alias("request_id"), fallback_prompt("input_question").alias("prompt"))


def merge_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Typed answers with generator replies merged in: final answer and route."""
    return FaqWorkspace(spark, folder).merged.select(
        "query_id", "input_question", "route", "matched_question", "answer", "link", "similarity_score")


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Answer-model cosine of each generated reply and the FAQ answer its question matched."""
    ws = FaqWorkspace(spark, folder)
    fb = (ws.merged.filter(F.col("route") == "fallback")
          .select("query_id", "reply_answer")
          .join(ws.best.select("query_id", "faq_id"), "query_id"))
    reply_vecs = vectorize(fb, "query_id", "reply_answer", ws.index.answer_idf, 1)
    sims = pair_cosine(fb.select("query_id", F.col("query_id").alias("q"), "faq_id"), "query_id", "q", "faq_id",
                       reply_vecs.withColumnRenamed("query_id", "q"), training_answer_vectors(ws.index))
    return fb.select("query_id", "faq_id").join(sims, "query_id")


def typed_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The question loop over a table, served from a saved and reloaded index.

    Every valid query except the ``exit`` command gets its answer with both the
    ranking score and the symmetric score; no threshold applies.
    """
    ws = FaqWorkspace(spark, folder)
    path = scratch_path(spark, "faq-index")
    save_index(ws.index, path)
    served = FaqWorkspace(spark, folder, index=load_index(spark, path))
    rescored = rescore_texts(served.index, served.typed_matches)
    scores = served.best.join(rescored, "qtext", "left").select(
        "query_id", F.coalesce("rescore", F.lit(0.0)).alias("rescore"))
    return (served.answers.filter(F.lower(F.col("input_question")) != "exit")
            .join(scores, "query_id")
            .select(*ANSWER_COLUMNS, "rescore"))


# ---- evaluation ------------------------------------------------------------------

def evaluate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every holdout row predicted against the training index and judged."""
    return FaqWorkspace(spark, folder).evaluation.drop("topic")


def evaluate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Precision@1 (percent) and mean answer similarity over the holdout side."""
    return summarize(FaqWorkspace(spark, folder).evaluation)


def cross_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Precision@1 and answer similarity of each of five folds, answered from the other four; every entry is tested once."""
    rows, sizes = cross_validate(FaqWorkspace(spark, folder).processed)
    path = scratch_path(spark, "cross-validation")
    write_table(rows, path)
    trained = F.col("n_train") > 0
    return (spark.read.parquet(path).groupBy("fold")
            .agg((F.lit(100.0) * F.avg(F.col("correct").cast("double"))).alias("precision_at_1"),
                 F.avg("answer_similarity").alias("mean_similarity"), F.avg("score").alias("mean_score"))
            .join(F.broadcast(sizes), "fold")
            .select("fold", "n_train", "n_test", *[F.when(trained, F.col(c)).alias(c) for c in ("precision_at_1", "mean_similarity", "mean_score")]))


def evaluate_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The holdout evaluation broken down by FAQ topic."""
    return summarize(FaqWorkspace(spark, folder).evaluation, ["topic"]).select(
        "topic", "n_test", "precision_at_1", "mean_similarity")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback share of typed questions and holdout precision kept, for thresholds 0.1 to 0.9."""
    ws = FaqWorkspace(spark, folder)
    thresholds = F.explode(F.array(*[F.lit(round(t / 10, 1)) for t in range(1, 10)]))
    score9 = F.round("score", 9)
    # One pass per table: a fixed nine-element array of thresholds is exploded
    # per row, so each row is counted against every threshold in one aggregate.
    share = (ws.best.select(score9.alias("s"), thresholds.alias("threshold"))
             .groupBy("threshold")
             .agg(F.avg((F.col("s") < F.col("threshold")).cast("double")).alias("fallback_share")))
    kept = (ws.evaluation.select(score9.alias("s"), "correct", thresholds.alias("threshold"))
            .filter(F.col("s") >= F.col("threshold"))
            .groupBy("threshold")
            .agg(F.count(F.lit(1)).alias("n_kept"),
                 (F.lit(100.0) * F.avg(F.col("correct").cast("double"))).alias("precision_at_1")))
    grid = ws.spark.range(1, 10).select((F.col("id") / 10).cast("double").alias("threshold"))
    return (grid.join(share, "threshold", "left").join(kept, "threshold", "left")
            .select("threshold", "fallback_share", F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
                    "precision_at_1"))


# ---- files -----------------------------------------------------------------------

def faq_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their cleaned question written as CSV and read back."""
    ws = FaqWorkspace(spark, folder)
    path = scratch_path(spark, "faq-csv")
    write_faq_csv(ws.train, path)
    return read_faq_csv(spark, path)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, reload, then find the best match of every valid query from the copy."""
    ws = FaqWorkspace(spark, folder)
    path = scratch_path(spark, "faq-index")
    save_index(ws.index, path)
    served = FaqWorkspace(spark, folder, index=load_index(spark, path))
    return served.best.select("query_id", "faq_id", "score")


def faq_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """The trainer end to end, returning one row of counts and holdout metrics.

    Reads the export, maps missing tokens, drops incomplete rows, cleans,
    splits, fits both models and the stored index, evaluates the holdout and
    writes the training rows (CSV), the models, the index and the per-row
    evaluation under a new folder of the session's checkpoint root.
    """
    ws = FaqWorkspace(spark, folder)
    out = scratch_path(spark, "faq-training")
    write_faq_csv(ws.train, f"{out}/train_csv")
    save_index(ws.index, f"{out}/index")
    ws.evaluation.write.mode("errorifexists").parquet(f"{out}/evaluation")
    evaluated = spark.read.parquet(f"{out}/evaluation")
    sides = ws.sides
    models = spark.read.parquet(f"{out}/index/models")
    metrics = summarize(evaluated)
    # Every figure is a scalar subquery over its own source, so the single
    # result row needs no join.
    return spark.range(1).select(
        sides.select(F.count(F.lit(1))).scalar().alias("n_rows"),
        sides.select(F.count(F.when(F.col("side") == "train", 1))).scalar().alias("n_train"),
        sides.select(F.count(F.when(F.col("side") == "test", 1))).scalar().alias("n_test"),
        models.select(F.count(F.when(F.col("model") == "question", 1))).scalar().alias("question_terms"),
        models.select(F.count(F.when(F.col("model") == "answer", 1))).scalar().alias("answer_terms"),
        metrics.select("precision_at_1").scalar().alias("precision_at_1"),
        metrics.select("mean_similarity").scalar().alias("mean_similarity"),
    )


# ---- spoken questions ------------------------------------------------------------

def transcript_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or reject each transcript, with the error message for rejects."""
    return FaqWorkspace(spark, folder).gated


def voice_request_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Spoken requests end to end: gate, answer, route, merge generator replies, and write what clients and the
    generator receive."""
    responses = write_responses(FaqWorkspace(spark, folder).voice, scratch_path(spark, "voice-responses"))
    return responses.select(*VOICE_COLUMNS)


def response_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each spoken-question response rendered as the client's JSON record."""
    responses = write_responses(FaqWorkspace(spark, folder).voice, scratch_path(spark, "voice-responses"))
    return responses.select("recording_id", "json")


def write_responses(voice: DataFrame, out: str) -> DataFrame:
    """Write responses under ``out`` and return them: ``table`` holds all columns and ``json``, ``lines`` one JSON
    document for each response, and ``prompts`` a prompt for each question routed to the generator."""
    write_table(voice.withColumn("json", render_response(voice)), f"{out}/table")
    responses = voice.sparkSession.read.parquet(f"{out}/table")
    write_json_lines(responses, f"{out}/lines")
    write_table(prompts(responses.filter("status = 'success' AND route != 'faq'"), "recording_id"), f"{out}/prompts")
    return responses


def render_response(v: DataFrame):
    """JSON text of a response: success fields, or exactly status and message on error."""
    ok = F.to_json(F.struct(F.lit("success").alias("status"), "input_question", "matched_question", "answer",
                            "link", "similarity_score"), {"ignoreNullFields": "false"})
    err = F.to_json(F.struct(F.lit("error").alias("status"), "message"), {"ignoreNullFields": "false"})
    return F.when(F.col("status") == "error", err).otherwise(ok)


def pending_fallback_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Low-confidence typed and spoken requests still lacking a usable reply, with their prompt."""
    ws = FaqWorkspace(spark, folder)
    typed = ws.merged.filter(F.col("route") == "pending").select(
        F.col("query_id").alias("request_id"), F.lit("query").alias("kind"),
        fallback_prompt("input_question").alias("prompt"))
    spoken = ws.voice.filter(F.col("route") == "pending").select(
        F.col("recording_id").alias("request_id"), F.lit("recording").alias("kind"),
        fallback_prompt("input_question").alias("prompt"))
    return typed.unionByName(spoken)


# ---- reports ---------------------------------------------------------------------

def fallback_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of valid typed questions routed to the generator (by asked_at, UTC)."""
    ws = FaqWorkspace(spark, folder)
    r = ws.routed.select("query_id", "route").join(ws.valid.select("query_id", "asked_at"), "query_id")
    return (r.groupBy(utc_date("asked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.sum((F.col("route") == "fallback").cast("long")).alias("n_fallback"))
            .withColumn("fallback_share", F.col("n_fallback") / F.col("n_queries")))


def faq_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored entry is the answer given, and how often only weakly."""
    r = FaqWorkspace(spark, folder).routed
    return (r.groupBy("faq_id")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.sum((F.col("route") == "fallback").cast("long")).alias("n_weak"),
                 F.avg("similarity_score").alias("mean_score")))


def unknown_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms users type that the question model does not know."""
    ws = FaqWorkspace(spark, folder)
    toks = ws.valid.select("query_id", F.explode(terms(clean_content("text"))).alias("term"))
    unknown = toks.join(ws.index.question_idf.select("term"), "term", "left_anti")
    return unknown.groupBy("term").agg(F.countDistinct("query_id").alias("n_queries"),
                                       F.count(F.lit(1)).alias("n_occurrences"))


def top_asked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most asked cleaned questions with their best stored match."""
    ws = FaqWorkspace(spark, folder)
    per_text = ws.best.groupBy("qtext").agg(F.count(F.lit(1)).alias("n_queries"),
                                             F.first("faq_id").alias("faq_id"), F.first("score").alias("score"))
    w = Window.orderBy(F.desc("n_queries"), "qtext")
    top = per_text.orderBy(F.desc("n_queries"), "qtext").limit(20)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("qtext").alias("question_processed"), "n_queries", "faq_id", "score")


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and mean ranking score of typed questions by final route."""
    m = FaqWorkspace(spark, folder).merged
    return m.groupBy("route").agg(F.count(F.lit(1)).alias("n_queries"),
                                  F.avg("ranking_score").alias("mean_ranking_score"))


def question_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily typed-question volume per channel, with repeats and blanks counted."""
    from vesta.functions.text import strip_whitespace
    q = FaqWorkspace(spark, folder).questions
    t = strip_whitespace("text")
    blank = F.when(t.isNull() | (F.length(t) == 0), F.col("query_id"))
    return (q.groupBy(utc_date("asked_at").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("query_id").alias("n_queries"),
                 F.countDistinct(blank).alias("n_blank")))


def transcript_failure_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of spoken requests by gate outcome."""
    t = FaqWorkspace(spark, folder).transcripts.dropDuplicates(["recording_id"])
    return (t.groupBy(utc_date("recognized_at").alias("day"), transcript_outcome("text").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_recordings")))


# ---- approximations --------------------------------------------------------------

def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of the question and answer vocabulary sizes (within 1% rsd)."""
    train = FaqWorkspace(spark, folder).train
    q = train.select(F.lit("question").alias("model"), F.explode(terms("question_processed")).alias("term"))
    a = train.select(F.lit("answer").alias("model"), F.explode(terms("answer")).alias("term"))
    return (q.unionByName(a).groupBy("model")
            .agg(F.approx_count_distinct("term", 0.01).cast("double").alias("n_terms_estimate")))


# ---- the same results stated in SQL -------------------------------------------
# SQL over the input tables as views named after them, stating what some of the
# jobs above return; the tests compare the Spark jobs with it.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
       "\\x{202F}\\x{205F}\\x{3000}]")
_TRIMMED_SQL = f"regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')"


def _unless_token(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS_SQL}) THEN NULL ELSE {col} END AS {col}"


FAQ_CSV_SCAN_SQL = f"""
SELECT faq_id, {_unless_token('question')}, {_unless_token('answer')}, {_unless_token('link')},
       {_unless_token('topic')}, updated_at
FROM faq_entries
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({FAQ_CSV_SCAN_SQL})
WHERE question IS NOT NULL AND answer IS NOT NULL AND link IS NOT NULL
"""

VALID_QUERIES_SQL = f"""
SELECT DISTINCT query_id, session_id, channel, asked_at, received_at, {_TRIMMED_SQL} AS text
FROM user_questions
WHERE text IS NOT NULL AND length({_TRIMMED_SQL}) > 0
"""

QUESTION_VOLUME_DAILY_SQL = f"""
SELECT CAST(asked_at AS DATE) AS day, channel, count(*) AS n_rows, count(DISTINCT query_id) AS n_queries,
       count(DISTINCT CASE WHEN text IS NULL OR length({_TRIMMED_SQL}) = 0 THEN query_id END) AS n_blank
FROM user_questions GROUP BY 1, 2
"""

TRANSCRIPT_FAILURE_DAILY_SQL = f"""
SELECT CAST(recognized_at AS DATE) AS day,
       CASE WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'empty'
            WHEN contains(text, '{NOT_RECOGNIZED_PHRASE}') THEN 'not_recognized'
            WHEN contains(text, '{CONNECTION_ERROR_PHRASE}') THEN 'connection_error' ELSE 'ok' END AS outcome,
       count(*) AS n_recordings
FROM (SELECT DISTINCT recording_id, recognized_at, text FROM transcripts)
GROUP BY 1, 2
"""

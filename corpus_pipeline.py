"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.llm import exact_dedup, jobs, language, packing, personal_data, similarity_join, tokens
from vesta.llm.shared import is_held_out, read_corpus_table, written
from vesta.session import scratch_path


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without an id a negative one, made from their text."""
    made = F.lit(-1) - F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2 ** 63 - 1))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; documents without any language go.

    Where no labelled text is there to learn from, documents with a letter stay as they are.
    """
    model = language.fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted, score = "predicted language", "score of language"
    return (language.identify_languages(docs, model, names=(predicted, score)).where(F.col(predicted) != "und")
            .withColumn("lang", F.col(predicted)).drop(predicted, score))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text; rows without an id get one."""
    docs = with_ids(docs)
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "pipeline-digests"), exact_dedup.buckets_for(docs.count()))
    verdicts = exact_dedup.deduplicate(docs, index)
    kept = written(verdicts.where("kept").select("doc_id", "text_sha256").distinct(), "kept-texts")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)
    return (docs.join(kept, (docs["doc_id"] == kept["doc_id"]) & (digest == kept["text_sha256"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id get one."""
    docs = with_ids(docs)
    found = similarity_join.join_similar(docs)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms and count the characters anew."""
    return (personal_data.pseudonymise(docs, jobs.pseudonym_key(), count_col="values replaced").drop("values replaced")
            .withColumn("n_chars", F.length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    ranks = tokens.load_ranks(spark, jobs.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(docs, ranks, jobs.END_OF_DOCUMENT)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-copy removal", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written as Parquet and read again by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{number}")
    return docs

"""Jobs that apply the corpus operators to the tables of a folder.

Each takes ``(spark, folder)`` and covers its whole table. Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.llm import (bpe, clustering, exact_dedup, language, licences, line_quality, packing, personal_data, quality_rules,
                       sharding, similarity_join, tokens, vector_codes)
from vesta.llm.shared import is_held_out, read_corpus_table
from vesta.session import scratch_path

END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def pseudonym_key() -> str:
    """The secret that pseudonyms depend on, from PSEUDONYM_KEY.

    Without it, a new random one for this process: pseudonyms then match within its results only.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_corpus_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_corpus_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokens.load_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(read_corpus_table(spark, folder, "documents"), ranks, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    ranks = tokens.load_ranks(spark, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(read_corpus_table(spark, folder, "documents"), ranks, END_OF_DOCUMENT)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its text stays; starts a new digest index."""
    docs = read_corpus_table(spark, folder, "documents")
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"), exact_dedup.buckets_for(docs.count()))
    return exact_dedup.deduplicate(docs, index)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those that are not held out."""
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = line_quality.fit_lines(docs.select("doc_id", "text").join(labels, "doc_id"))
    return (line_quality.score_lines(docs, model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the smallest id among those it is linked with by similar texts."""
    return similarity_join.join_similar(read_corpus_table(spark, folder, "documents"))


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced by keyed pseudonyms."""
    docs = read_corpus_table(spark, folder, "documents")
    return personal_data.pseudonymise(docs.select("doc_id", "text"), pseudonym_key())


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the paragraphs of all documents, with their families."""
    docs = read_corpus_table(spark, folder, "documents")
    return licences.find_notices(docs, licences.fit_notices(docs))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings and the errors they make."""
    return vector_codes.compress_vectors(read_corpus_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 40 shards, and its shard if there were one more."""
    tree, grown = (sharding.shard_tree(shards, planned=40) for shards in (40, 41))
    return sharding.place_documents(read_corpus_table(spark, folder, "documents"), tree, grown)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters, with their distances."""
    return clustering.cluster_vectors(read_corpus_table(spark, folder, "embeddings"))

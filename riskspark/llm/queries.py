"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, covers its whole tables and returns
one compact row per document, vector or page; the operators themselves return
the texts, ids and links behind those rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import hash_tree
from riskspark.llm.decontaminate import contamination
from riskspark.llm.language_id import page_languages
from riskspark.llm.line_dedup import without_repeated_lines
from riskspark.llm.near_duplicates import near_duplicate_groups
from riskspark.llm.sentence_pieces import encoded_texts
from riskspark.llm.text_quality import judged_documents
from riskspark.llm.token_shards import write_token_shards
from riskspark.llm.toxicity import held_out, toxicity_scores, train
from riskspark.llm.vector_search import top_products
from riskspark.session import scratch_path
from riskspark.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    encoded = encoded_texts(read_table(spark, data_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what is left."""
    left = without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one more."""
    trees = hash_tree.even_tree(shards), hash_tree.even_tree(shards + 1)
    placed = hash_tree.placed(read_table(spark, data_dir, "documents"), *trees)
    return placed.withColumn("law", F.lit("key"))


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in a ten-word passage of a benchmark item."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids in training order; where each document starts in the shards."""
    docs = read_table(spark, data_dir, "documents")
    return write_token_shards(docs, piece_model(), scratch_path(spark, "token-shards"))


def web_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    return page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled as good, and the plain counts that rule some out."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return judged_documents(read_table(spark, data_dir, "documents"), trusted)

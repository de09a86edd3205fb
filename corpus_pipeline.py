"""From raw documents to clean token ids: five stages, each on what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes each result to shared storage as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.decontaminate import contamination
from riskspark.llm.line_dedup import without_repeated_lines
from riskspark.llm.near_duplicates import near_duplicate_groups
from riskspark.llm.queries import piece_model
from riskspark.llm.scratch import stored
from riskspark.llm.sentence_pieces import encoded_texts
from riskspark.llm.toxicity import train, without_toxic
from riskspark.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is among ``rejected (doc_id)``; null counts as an id."""
    rejected = stored(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected")
    return docs.join(rejected, docs["doc_id"].cast("long").eqNullSafe(rejected["rejected_id"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't read as toxic, by a model learned from the labelled ones."""
    return without_toxic(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text.

    A document that loses lines and has no other text goes: earlier ones hold all of it.
    """
    left = without_repeated_lines(docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")))
    shorter = F.col("n_dropped") > 0
    values = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in values:
        length = F.when(shorter, F.length("text")).otherwise(values["n_chars"])
        values["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return left.where(~shorter | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*(value.alias(c) for c, value in values.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item.

    Shorter items are left out: clean documents may hold a few common words too.
    """
    items = read_table(spark, data_dir, "benchmark")
    items = items.where(F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) >= 10)
    return _without(docs, contamination(docs, items).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to."""
    return encoded_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

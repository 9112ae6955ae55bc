"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages to the documents of a data folder.
Each stage's result is written as Parquet below the shared checkpoint folder
and read back as the input of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import near_duplicates, packing, quality, repeated_text, toxicity
from ledgerlens.llm.queries import LEAST_SCORE, vocabulary
from ledgerlens.llm.tables import free_name, stored, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    Null and empty texts get the score of a text without features.  Rows that
    repeat are judged alike, and an empty table stays empty.
    """
    model, score = quality.train_quality(docs, table(spark, folder, "labels")), free_name(docs, "score")
    return quality.with_quality(docs, model, score).filter(F.col(score) >= LEAST_SCORE).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't scored as toxic.

    Null and empty texts resemble no example and stay.  Rows that repeat are
    judged alike, and an empty table stays empty.
    """
    index, score = toxicity.train_toxicity(docs, table(spark, folder, "labels")), free_name(docs, "score")
    return toxicity.with_toxicity(docs, index, score).filter(F.col(score) < LEAST_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; null and empty texts are in no group and stay."""
    return near_duplicates.without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; a document may become empty, none is dropped."""
    return repeated_text.without_repetitions(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of at most 4096 tokens; null and empty texts are a single separator."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

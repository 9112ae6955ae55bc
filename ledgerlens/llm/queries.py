"""Jobs over a data folder: each reads whole collections and applies one operator to them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    ball_tree, importance, licenses, main_text, near_duplicates, neighbour_graph, packing, phrases, quality, repeated_text, tokenizing,
    toxicity, vector_duplicates,
)
from ledgerlens.llm.tables import in_remainder, table

# From this score on a text counts as label 1.
LEAST_SCORE = 0.7


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents under the byte-level vocabulary."""
    return tokenizing.token_digests(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def pack_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def _predicted(scores: DataFrame, parts: int, remainder: int) -> DataFrame:
    return scores.withColumns({
        "held_out": in_remainder("doc_id", parts, remainder), "predicted": (F.col("score") >= LEAST_SCORE).cast("int"),
    })


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ids with a CRC-32 of 2 modulo 4 are held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.filter(~in_remainder("doc_id", 4, 2)))
    return _predicted(quality.score_quality(docs, model), 4, 2).select("doc_id", "held_out", "score", "predicted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with its evidence; ids with a CRC-32 of 1 modulo 3 are held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    index = toxicity.train_toxicity(docs, labels.filter(~in_remainder("doc_id", 3, 1)))
    return _predicted(toxicity.score_toxicity(docs, index), 3, 1).select("doc_id", "held_out", "score", "predicted", "evidence")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten near neighbours of every hundredth vector, found on the neighbour graph of all vectors."""
    return neighbour_graph.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def find_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest integer inner products of every hundredth vector with all others."""
    return ball_tree.largest_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that removing passages of 200 repeated bytes takes from every document, and a digest of the rest."""
    return repeated_text.repetition_digests(table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.train_field(pages))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the lines of every document."""
    return licenses.license_notices(table(spark, folder, "documents"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of a tenth that resembles the benchmark texts."""
    scores = importance.importance_scores(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return importance.drawn(scores).select("doc_id", "n_features", "weight", "score", "rank")


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))


def find_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more: number of links and component of every row."""
    return vector_duplicates.vector_duplicates(table(spark, folder, "embeddings"))

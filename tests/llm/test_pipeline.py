"""The corpus pipeline and its stages, on test documents and on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerlens.llm.tables import by_slots

SCHEMA = "doc_id long, text string, score double, dropped_id long, repeated_spans string, slot int, found_id long"


def _docs(spark, rows):
    return spark.createDataFrame([(*row, 0.5, 1, "x", 2, 3) for row in rows], SCHEMA)


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_each_stage_keeps_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("score", F.lit("own")).withColumn("dropped_id", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert len(rows) > docs.count() // 2 and all(r.score == "own" for r in rows), name


def test_the_pipeline_packs_what_the_stages_leave(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    known = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    rows = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in rows} < known
    assert all(r.n == r["all"] for r in rows)


def test_ids_with_several_texts_lose_none_of_them(spark):
    a, b, c = _text(1), _text(2), _text(3)
    rows = [(1, a), (2, a + " end"), (2, b), (3, b), (4, c), (4, c), (5, None), (None, a), (6, "")]
    left = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, a), (2, a + " end"), (2, b), (4, c), (5, None), (None, a), (6, "")]))


def test_repeated_passages_with_clashing_names(spark):
    shared = _text(4)
    docs = _docs(spark, [(1, "own words " + shared), (2, shared + " other words"), (3, None)])
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert (left[1].text.strip(), left[2].text.strip(), left[3].text, left[1].repeated_spans) == ("own words", "other words", None, "x")


def test_slots_part_rows_by_ids(spark):
    rows, ids = _docs(spark, [(i, "") for i in (1, 2, 3, None)]), spark.createDataFrame([(2,), (9,)], "slot long")
    maybe, free = (sorted((r.doc_id or 0) for r in x.collect()) for x in by_slots(rows, "doc_id", ids))
    assert 2 in maybe and sorted(maybe + free) == [0, 1, 2, 3]

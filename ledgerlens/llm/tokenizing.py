"""Token counts and digests of whole documents, with the text decoded back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import ByteLevelEncoder, encoder
from ledgerlens.llm.tables import map_rows


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text, and the text that decoding them gives.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit ids),
    ``ids_text`` (the ids in decimal, joined by commas) and ``decoded``.
    ``vocabulary`` is the content of a byte-level tokenizer file.  A null text
    counts as empty and gives no ids; rows with the same id stay apart.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = encoder(ByteLevelEncoder, vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, shown, back = [], [], []
                for text in part.column(1).to_pylist():
                    found, decimal = encode.encode(text)
                    ids.append(found.tobytes())
                    shown.append(decimal.decode())
                    back.append(encode.vocabulary.decode(found).decode("utf-8", "replace"))
                yield {"doc_id": part.column(0), "ids": ids, "ids_text": shown, "decoded": back}

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_rows(rows, task, "doc_id long, ids binary, ids_text string, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its ids and of its decoded text.

    The digests are taken where the text is encoded, so neither ids nor text
    leave the task.  Nulls and repeated rows are treated as in
    :func:`encode_documents`.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = encoder(ByteLevelEncoder, vocabulary)
        for batch in batches:
            counts, shown, back = [], [], []
            for value in batch.column(1):
                found, decimal = encode.encode(value.as_py())
                decoded = encode.vocabulary.decode(found).decode("utf-8", "replace")
                counts.append(len(found))
                shown.append(hashlib.sha256(decimal).hexdigest())
                back.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield {"doc_id": batch.column(0), "n_tokens": counts, "ids_sha256": shown, "decoded_sha256": back}

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_rows(rows, task, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

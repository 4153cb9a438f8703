"""The number of tokens of whole texts under a given tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.tokens import joined, transducer
from graphloom.llm.words import chunks
from graphloom.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CONTEXT = 512


def read_tokenizer(name: str = TOKENIZER, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, read once by the driver; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_counts(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)``, one row per row of ``docs``; NULL and empty texts have zeros.

    ``tokenizer`` is the text of a byte-level BPE tokenizer's JSON file.  No tokens are
    added at the ends.  The strings of special tokens count as those tokens.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary.value)
        for batch in batches:
            parts = [(np.diff(offsets), machine.count_tokens(*joined(data, offsets))) for _, _, data, offsets in chunks(batch.column(1))]
            if parts:
                sizes = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *sizes], ["id", "n_bytes", "n_tokens"])

    counted = docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in tokens, and whether it is over a context of 512."""
    counted = token_counts(read_table(spark, folder, "documents"), read_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)

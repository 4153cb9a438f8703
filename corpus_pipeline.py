"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and returns a
DataFrame, which is written as Parquet and read again as the next step's documents.
``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.near_duplicates import near_duplicates
from graphloom.llm.packing import pack_documents
from graphloom.llm.pseudonyms import pseudonym_key, pseudonymise
from graphloom.llm.quality_rules import judge_by_rules
from graphloom.llm.source_mix import approximate_tokens, length_class, sample_mix
from graphloom.llm.token_counts import read_tokenizer
from graphloom.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept together."""
    return judge_by_rules(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data in their texts."""
    return pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and lengths have balanced shares of the tokens."""
    text = F.col("text")
    return sample_mix(docs, length_class(text), approximate_tokens(text)).where("kept").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their place in sequences of 1024 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

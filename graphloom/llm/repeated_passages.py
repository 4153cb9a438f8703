"""Removing passages that an earlier document already has.

A window is a fixed number of consecutive words of one document.  All words of a window
go if a document with a smaller id has the same window.

Comparing every window with every other would move more data than the texts have.  So
each window is known by the smallest hash of the word groups inside it, and consecutive
windows with the same one make up a run.  Equal passages are cut into equal runs wherever
they stand.

1. A run that an earlier document has whole is covered.
2. Runs that differ but share their word group, as at the ends of a passage, are spread
   out into single windows, which are compared by hash.  Of equal runs only the first
   takes part.

All groupings are of small rows by hash and combine before they are shuffled, so a
passage that a third of all documents share is no larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.words import Words, chunks, mix, range_hashes, split_words
from graphloom.sources.tables import read_table

WINDOW = 50
GROUP = 16  # words whose hash stands for the windows around them


class Runs:
    """Runs of consecutive windows with the same smallest word group."""

    def __init__(self, words: Words, window: int):
        self.windows, self.first = words.windows(window)
        self.owner = words.texts()[self.first]
        group = min(GROUP, window)
        at = np.arange(max(0, len(words.hashes) - group + 1))
        low, span, wanted = range_hashes(words.hashes, at, at + group), 1, window - group + 1
        while 2 * span <= wanted:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if wanted > span:
            low = np.minimum(low[: len(low) - (wanted - span)], low[wanted - span :])
        low = low[self.first]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (self.first[1:] != self.first[:-1] + 1)
        self.start = np.flatnonzero(new)
        self.length = np.diff(np.append(self.start, len(low)))
        self.groups = low[self.start]
        start = self.first[self.start]
        self.hashes = mix(range_hashes(words.hashes, start, start + self.length + window - 1) + self.length.astype(np.uint64))
        self.texts = self.owner[self.start]

    def of_windows(self, chosen: np.ndarray) -> np.ndarray:
        """Which windows are in the chosen runs."""
        return np.repeat(chosen, self.length)


def _listed(hashes: np.ndarray, texts: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which hashes are in the list of their own text."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    if not sizes.any():
        return np.zeros(len(hashes), bool)
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    key = lambda h, t: mix(h + t.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(key(hashes, texts), key(values, np.repeat(np.arange(len(sizes)), sizes)))


def _distinct(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The index of one of each set of equal hashes of the same text."""
    return np.unique(mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, text)``, one row per row of ``docs``.

    ``text`` has the words that stay, joined by one space.  Words are runs without ASCII
    white space and are compared as they are.  NULL and empty texts have no words.  Rows
    that share an id are one document, and rows with a NULL id stay whole.
    """
    spark = docs.sparkSession
    work = storage.new_work_dir(spark, "repeated-passages")
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    known = docs.where("id IS NOT NULL AND text IS NOT NULL")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                runs = Runs(split_words(data, offsets), window)
                one = _distinct(runs.hashes, runs.texts)
                columns = [pa.array(x[one].view(np.int64)) for x in (runs.hashes, runs.groups)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j].take(pa.array(runs.texts[one])), *columns], ["id", "run", "word_group"])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                runs = Runs(split_words(data, offsets), window)
                inside = runs.of_windows(_listed(runs.hashes, runs.texts, batch.column(2)[i:j]))
                hashes, texts = runs.windows[inside], runs.owner[inside]
                one = _distinct(hashes, texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j].take(pa.array(texts[one])), pa.array(hashes[one].view(np.int64))], ["id", "passage"]
                )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                words = split_words(data, offsets)
                runs = Runs(words, window)
                gone = runs.of_windows(_listed(runs.hashes, runs.texts, batch.column(2)[i:j]))
                gone |= _listed(runs.windows, runs.owner, batch.column(3)[i:j])
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, runs.first[gone], 1)
                np.add.at(change, runs.first[gone] + window, -1)
                stays = np.cumsum(change[:-1]) == 0
                kept = []
                for k in range(j - i):
                    own = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    mask = stays[words.offsets[k] : words.offsets[k + 1]]
                    kept.append(b" ".join(own if mask.all() else [w for w, s in zip(own, mask.tolist(), strict=True) if s]))
                n = np.diff(words.offsets)
                left = np.diff(np.concatenate([[0], np.cumsum(stays)])[words.offsets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(n, pa.int64()), pa.array(n - left, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "text"],
                )

    runs = storage.materialize(spark, known.mapInArrow(list_runs, f"id {id_type}, run long, word_group long"), "runs", work)
    firsts = runs.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min("word_group").alias("word_group"))
    firsts = storage.materialize(spark, firsts, "first-runs", work)
    covered_runs = runs.join(firsts.where("first_id < last_id").select("run", "first_id"), "run").where("id > first_id").select("id", "run")
    unlike = firsts.groupBy("word_group").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a < b").select("word_group")
    to_spread = firsts.join(unlike, "word_group").groupBy(F.col("first_id").alias("id")).agg(F.collect_list("run").alias("runs"))
    passages = known.join(to_spread, "id").mapInArrow(list_windows, f"id {id_type}, passage long")
    passages = storage.materialize(spark, passages, "passages", work)
    earlier = passages.groupBy("passage").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    covered = passages.join(earlier, "passage").where("id > first_id").select("id", F.lit(None).cast("long").alias("run"), "passage")
    covered = covered.unionByName(covered_runs.withColumn("passage", F.lit(None).cast("long")))
    gone = covered.groupBy("id").agg(F.collect_set("run").alias("runs"), F.collect_set("passage").alias("passages"))
    stripped = docs.join(gone, "id", "left").select("id", "text", "runs", "passages")
    return stripped.mapInArrow(strip, f"id {id_type}, n_words long, n_removed long, text string").withColumnsRenamed({"text": text, "id": id})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one already has, and a digest of the rest."""
    stripped = remove_repeated_passages(read_table(spark, folder, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))

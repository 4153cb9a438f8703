"""Packing documents into sequences of a fixed number of tokens with minimum bin slack.

For each sequence, the longest piece left is taken, and a subset-sum over the lengths of
all others finds the combination that fills the sequence best (Gupta and Ho, 1999).  The
sums that can be reached are the bits of one integer.  Only the number of pieces of each
length matters for that, so the plan is made from at most ``capacity`` counts whatever
the number of documents, and a combination is used as often as its lengths last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.token_counts import read_tokenizer
from graphloom.llm.tokens import joined, transducer
from graphloom.llm.words import chunks
from graphloom.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts[n]`` pieces have length n."""
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        steps.append((length, reached))
        left, step = min(int(counts[length]), room // length), 1
        while left:  # any number of copies up to the count, in few shifts
            step = min(step, left)
            reached |= (reached << (length * step)) & mask
            left, step = left - step, 2 * step
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})`` for combinations that use up all ``counts``."""
    counts, plan = counts.copy(), []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = fullest(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(counts[n]) // k for n, k in chosen.items())
        for n, k in chosen.items():
            counts[n] -= times * k
        plan.append((times, chosen))
    return plan


class Places:
    """Where the pieces of each length go, by their rank among pieces of that length."""

    _SHIFT = 44  # more pieces than that of one length would be 17 trillion

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, used, sequence = [], {}, 0
        for times, chosen in plan:
            offset = 0
            for length, k in sorted(chosen.items(), reverse=True):
                rows.append(((length << self._SHIFT) + used.get(length, 0), sequence, offset, k))
                used[length] = used.get(length, 0) + times * k
                offset += length * k
            sequence += times
        self.start, self.sequence, self.offset, self.k = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        key = (length << self._SHIFT) + rank
        i = np.searchsorted(self.start, key, "right") - 1
        instance, slot = np.divmod(key - self.start[i], self.k[i])
        return self.sequence[i] + instance, self.offset[i] + slot * length


def token_pieces(docs: DataFrame, tokenizer: str, id: str, text: str, capacity: int, keep_ids: bool) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, ids, part, nth)`` for every piece of every document.

    ``part`` is the task that made the piece, and ``nth`` its rank among that task's
    pieces of the same length.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, part = transducer(vocabulary.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                ids, at = machine.token_ids(*joined(data, offsets))
                ids = np.insert(ids, at[1:], END_OF_TEXT).astype("<u4")
                at = at + np.arange(len(at))
                size = np.diff(at)
                pieces = -(-size // capacity)
                owner = np.repeat(np.arange(j - i), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = size[owner] - capacity * (pieces[owner] - 1)
                start = np.where(piece == 0, 0, head + capacity * (piece - 1))
                length = np.where(piece == 0, head, capacity)
                first = at[owner] + start
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                run = length[order]
                nth = np.empty_like(length)
                nth[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(length, minlength=capacity + 1)
                bounds = np.append(first, len(ids)).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, pa.array(ids.view("<i4"))) if keep_ids else pa.nulls(len(owner), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j].take(pa.array(owner)), pa.array(piece, pa.int32()), *map(pa.array, (start, length)),
                     pa.array(crc, pa.int64()), lists, pa.array(np.full(len(owner), part), pa.int32()), pa.array(nth)],
                    ["id", "piece", "start", "length", "ids_crc32", "ids", "part", "nth"],
                )

    types = "piece int, start long, length long, ids_crc32 long, ids array<int>, part int, nth long"
    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, {types}")


def pack_documents(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, ids, sequence_id, offset)``, one row per piece.

    Every document becomes its tokens and an end mark; only those longer than
    ``capacity`` are cut, into full pieces after a first one that may be shorter.  Each
    sequence holds pieces at offsets without gaps from 0.  NULL and empty texts are a
    lone end mark.  With ``keep_ids=False`` the column ``ids`` is left out, and the
    checksum of the ids (as unsigned little-endian 32-bit numbers) remains.
    """
    spark = docs.sparkSession
    pieces = storage.materialize(spark, token_pieces(docs, tokenizer, id, text, capacity, keep_ids), "pieces")
    sizes = storage.materialize(spark, pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = Places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    placed = pieces.join(bases, ["length", "part"]).withColumn("place", place("length", F.col("base") + F.col("nth")))
    return placed.select(F.col("id").alias(id), *columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer(), keep_ids=False)

"""Benchmark passages inside documents, by a set join on rare shingles.

Every run of ``window`` words of a benchmark item is looked for in all documents.  A
document run can only equal an item run if both have the same rarest shingle at the same
place, so that one shingle is the prefix on which they are joined:

1. Shingles are ordered by how common they are in the documents, counted in a table of
   fixed size.  Any order gives the same result; a rare prefix leaves few candidates.
2. A filter of fixed size holds the prefixes of all item runs.  A document run goes on
   only if its own prefix, its length and the prefix's place in it are in the filter.
3. What is left is joined with the item runs on 128-bit digests of all their words.

Only the two tables of fixed size are sent to executors.  Items are looked up once for
each distinct set of runs that documents have, so a passage that a third of all documents
share costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.llm.words import Words, byte_values, chunks, mix, range_hashes, runs
from graphloom.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
COUNTER_BITS = 16  # shingles are counted in 65,536 counters
FILTER_BITS = 26  # the filter takes 8 MB
_U64 = np.uint64


@cache
def _in_word() -> np.ndarray:
    """Bytes of words: ASCII letters and digits, and everything beyond ASCII."""
    table = np.arange(256) >= 0x80
    table[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    return table


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, with A-Z read as a-z."""
    starts, ends = runs(_in_word()[data], offsets)
    hashes = range_hashes(byte_values(fold_case=True)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """For each counter, its place when counters are ordered by how many shingles they saw.

    A shingle's counter is given by the top bits of its hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                hashes, _ = plain_words(data, offsets).windows(SHINGLE)
                seen += np.bincount((hashes >> _U64(64 - COUNTER_BITS)).view(np.int64), minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(1 << COUNTER_BITS, np.int64)
    seen[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    ranks = np.empty(len(seen), _U64)
    ranks[np.argsort(seen, kind="stable")] = np.arange(len(seen), dtype=_U64)
    return ranks


def word_runs(words: Words, size: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``size`` words: its first word, two digests, and a key of its prefix.

    The prefix is the rarest shingle.  Its key also covers the run's length and the
    shingle's place in the run, so equal keys already fulfil both bounds.
    """
    digest, first = words.windows(size)
    shingle = min(SHINGLE, size)
    at = np.arange(max(0, len(words.hashes) - shingle + 1))
    order = range_hashes(words.hashes, at, at + shingle)
    low_bits = _U64(64 - COUNTER_BITS)
    order = (ranks[(order >> low_bits).view(np.int64)] << low_bits) | (order & _U64((1 << (64 - COUNTER_BITS)) - 1))
    rarest, place = order[first], np.zeros(len(first), _U64)
    for k in range(1, size - shingle + 1):
        other = order[first + k]
        place[other < rarest] = k
        np.minimum(rarest, other, out=rarest)
    second = range_hashes(mix(words.hashes), first, first + size)
    return first, digest, second, mix(rarest + mix(place * _U64(256) + _U64(size)))


def _run_columns(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64)) for c in columns]


def _item_runs(items: DataFrame, window: int, ranks: Broadcast) -> DataFrame:
    """``(item, size, a, b, prefix)``; an item with fewer than ``window`` words is one run."""

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                words = plain_words(data, offsets)
                counts, owner = np.diff(words.offsets), words.texts()
                for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                    first, *found = word_runs(words, size, ranks.value)
                    own = (counts[owner[first]] == size) | (size == window)
                    ids = batch.column(0)[i:j].take(pa.array(owner[first[own]]))
                    sizes = pa.array(np.full(len(ids), size, np.int32))
                    yield pa.RecordBatch.from_arrays([ids, sizes, *_run_columns(*(c[own] for c in found))], ["item", "size", "a", "b", "prefix"])

    return items.mapInArrow(list_runs, "item string, size int, a long, b long, prefix long").distinct()


def _prefix_filter(item_runs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for every prefix key."""
    placed = item_runs.select(F.shiftrightunsigned("prefix", 64 - FILTER_BITS).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = placed.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(_U64)


def _words_inside(spans: Column) -> Column:
    """How many words the spans, in order of their starts, cover together."""
    end = lambda s: s["start"] + s["size"]
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["covered"] + F.greatest(end(s) - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("covered"),
            F.greatest(acc["end"], end(s)).alias("end"),
        ),
        lambda acc: acc["covered"],
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """``(id, n_words, n_hit, items, spans)``, one row per row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z read as a-z.
    ``n_hit`` counts the words inside any run of ``window`` words that a benchmark item
    has too; of an item with fewer words, all of them must follow each other.  ``items``
    lists the ids of these items as sorted strings, and ``spans`` where the runs lie, as
    ``(start, size)`` in words.  NULL and empty texts have no words, and items without
    words are nowhere.  Rows that share an id stay apart.  Items that share an id are
    one; runs of an item with a NULL id count as hits, but the item isn't listed.
    """
    spark = docs.sparkSession
    work = storage.new_work_dir(spark, "benchmark-passages")
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs))
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    item_runs = storage.materialize(spark, _item_runs(items, window, ranks), "item-runs", work)
    wanted = spark.sparkContext.broadcast(_prefix_filter(item_runs))
    sizes = sorted(r["size"] for r in item_runs.select("size").distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = wanted.value
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                words = plain_words(data, offsets)
                found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, _U64)] * 2
                for size in sizes:
                    first, a, b, prefix = word_runs(words, size, ranks.value)
                    place = prefix >> _U64(64 - FILTER_BITS)
                    some = np.flatnonzero((bitmap[(place >> _U64(6)).view(np.int64)] >> (place & _U64(63))) & _U64(1))
                    new = (first[some], np.full(len(some), size), a[some], b[some])
                    found = [np.concatenate(pair) for pair in zip(found, new, strict=True)]
                order = np.argsort(found[0], kind="stable")
                first, size, a, b = (c[order] for c in found)
                bounds = np.searchsorted(first, words.offsets)
                start = first - np.repeat(words.offsets[:-1], np.diff(bounds))
                columns = [pa.array(start, pa.int32()), pa.array(size, pa.int32()), *_run_columns(a, b)]
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "size", "a", "b"]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(np.diff(words.offsets), pa.int64()), runs], ["id", "n_words", "runs"])

    searched = docs.mapInArrow(search, f"id {id_type}, n_words long, runs array<struct<start:int,size:int,a:long,b:long>>")
    searched = storage.materialize(spark, searched.withColumn("row", F.monotonically_increasing_id()), "searched", work)
    known = item_runs.select("a", "b", "size").distinct()
    hits = searched.select("row", F.inline("runs")).join(known, ["a", "b", "size"])
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "size", "a", "b"))).alias("runs"))
    kinds = F.array_sort(F.array_distinct(F.transform("runs", lambda r: F.struct(r["a"].alias("a"), r["b"].alias("b")))))
    hits = hits.withColumn("kinds", kinds).withColumn("set", F.sha2(F.to_json("kinds"), 256))
    hits = storage.materialize(spark, hits, "hits", work)
    sets = hits.groupBy("set").agg(F.first("kinds").alias("kinds")).select("set", F.inline("kinds"))
    listed = sets.join(item_runs.select("a", "b", "item").distinct(), ["a", "b"]).groupBy("set").agg(F.array_sort(F.collect_set("item")).alias("items"))
    spans = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["size"].alias("size")))
    hits = hits.select("row", "set", _words_inside(F.col("runs")).alias("n_hit"), spans.alias("spans")).join(listed, "set", "left")
    return searched.drop("runs").join(hits, "row", "left").select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,size:int>>")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to benchmark passages, and a digest of the items they are from."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

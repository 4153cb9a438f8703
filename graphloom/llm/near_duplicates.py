"""Near-duplicate documents by SetSketch registers, likelihood and full sets.

A document's set is its distinct word shingles.  Sets are summarised by SetSketch
registers (Ertl, 2021): the smallest of many hash values per register, kept on an
exponential scale with truncation, so that registers of a union are the larger ones of
the parts, and two sets agree in a register about as often as their Jaccard similarity.

1. Documents with equal sets become one; only their smallest id goes on.
2. Registers are hashed in bands.  Documents that share a band form clusters, found as
   components of the graph that joins each to the smallest id in its band.
3. Within a cluster, the joint likelihood of two sketches rules pairs out, and what
   remains is confirmed on the full sets until the linked ones are connected.  Large
   clusters are dealt out in blocks, each with the same few guests from the whole
   cluster, so that a large group of copies is connected in one pass over its documents.
4. Where a large cluster is still in several parts, the documents outside its largest
   part are compared with all others, again in blocks.
5. Components of the confirmed links are the groups.

With 64 bands of 8 registers, a pair at similarity 0.8 misses all bands with a
probability of 8 in a million, and unrelated texts hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph
from graphloom.llm.words import chunks, mix, split_words
from graphloom.operators.components import weakly_connected_components
from graphloom.sources.tables import read_table

BANDS, ROWS = 64, 8
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 65535  # scale, rate and largest value of a register
BLOCK, GUESTS = 512, 128  # documents
BROADCAST_ROWS = 500_000  # of ids and numbers, so a few tens of MB at most
_U32, _U64 = np.uint32, np.uint64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after another, and their offsets.

    Texts with fewer than ``size`` words have one shingle, the whole sequence; texts
    without words have none.
    """
    words = split_words(data, offsets, fold_case=True)
    owner, counts = words.texts(), np.diff(words.offsets)
    hashes, first = words.windows(size)
    texts = owner[first]
    for n in range(1, size):
        whole = np.flatnonzero(counts == n)
        short, start = words.windows(n)
        short = short[np.isin(start, words.offsets[whole])]
        hashes, texts = np.concatenate([hashes, mix(short + _U64(n))]), np.concatenate([texts, whole])
    order = np.argsort(hashes)
    order = order[np.argsort(texts[order].astype(np.uint16 if len(counts) < 65536 else np.int64), kind="stable")]
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


@cache
def _multipliers() -> np.ndarray:
    return (mix(np.arange(1, 2 * REGISTERS + 1, dtype=_U64)) >> _U64(32)).astype(_U32).reshape(2, -1) | _U32(1)


def sketches(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of registers for each set that isn't empty."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    low = np.empty((REGISTERS, len(starts)), _U32)
    x = (sets >> _U64(32)).astype(_U32)
    y, z = np.empty_like(x), np.empty_like(x)
    for row, a, b in zip(low, *_multipliers(), strict=True):
        np.multiply(x, a, out=y)
        np.right_shift(y, _U32(15), out=z)
        np.bitwise_xor(y, z, out=y)
        np.multiply(y, b, out=y)
        np.minimum.reduceat(y, starts, out=row)
    smallest = -np.log1p(-(low.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    key = np.zeros((len(registers), BANDS), _U64) + np.arange(BANDS, dtype=_U64)
    parts = registers.reshape(-1, BANDS, ROWS).astype(_U64)
    for i in range(ROWS):
        key = mix(key * _U64(0x9E3779B97F4A7C15) + parts[:, :, i] + _U64(1))
    return key.view(np.int64)


def plausible(registers: np.ndarray, sizes: np.ndarray, other: np.ndarray, size: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ``registers`` against ``other``: the likeliest similarity, and if ``threshold`` can't be ruled out.

    The set sizes are known, so the counts of larger, equal and smaller registers have a
    likelihood in one unknown.  A pair is ruled out if the threshold is e**18 times less
    likely than the best value (six standard deviations).
    """
    more, less = (registers > other).sum(1), (registers < other).sum(1)
    u = (sizes / (sizes + size))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    j = np.concatenate([np.minimum(threshold, most), most * np.linspace(0, 1, 65)], axis=1)
    p = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = p(u - v * j), p(v - u * j)
    likelihood = (
        more[:, None] * np.log(above)
        + less[:, None] * np.log(below)
        + (registers.shape[1] - more - less)[:, None] * np.log(np.clip(1 - above - below, 1e-12, 1))
    )
    best = likelihood[:, 1:].argmax(1)
    return j[np.arange(len(j)), 1 + best], (most[:, 0] >= threshold - 1e-9) & (
        (likelihood[:, 0] >= likelihood.max(1) - 18) | (j[np.arange(len(j)), 1 + best] >= threshold)
    )


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def connecting_links(
    sets: list[np.ndarray], registers: np.ndarray, part: np.ndarray, side: np.ndarray | None, percent: int
) -> list[tuple[int, int]]:
    """Confirmed links that connect all sets which links connect.

    Sets with the same number in ``part`` are connected already.  With ``side``, only
    pairs with different sides are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    group, links = part.copy(), []
    for i in range(1, len(sets)):
        rest = np.flatnonzero((group[:i] != group[i]) if side is None else (group[:i] != group[i]) & (side[:i] != side[i]))
        if not len(rest):
            continue
        likeliest, possible = plausible(registers[rest], sizes[rest], registers[i], sizes[i], percent / 100)
        rest = rest[possible][np.argsort(-likeliest[possible], kind="stable")]
        while len(rest):
            j = rest[0]
            if _similar(sets[i], sets[j], percent):
                links.append((int(j), i))
                group[group == group[j]] = group[i]
                rest = rest[group[rest] != group[i]]
            else:
                rest = rest[1:]
    return links


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Words are runs without ASCII white space, with A-Z read as a-z.  Two documents are
    linked if their sets' intersection is at least ``percent`` of the union.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    document with that id.  NULL and empty texts have no shingles and no links; rows
    with a NULL id are kept, with a NULL component.  Rows that share an id are one
    document.
    """
    spark = docs.sparkSession
    work = storage.new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                sets, at = shingle_sets(data, offsets, shingle)
                n = np.diff(at)
                full = np.flatnonzero(n)
                digests = np.zeros((2, j - i), np.int64)
                for row, shift in zip(digests, (17, 43), strict=True):
                    row[full] = np.add.reduceat(mix(sets ^ _U64(shift)), at[full]).view(np.int64) if len(full) else 0
                keys = _band_keys(sketches(sets, at)) if len(full) else np.zeros((0, BANDS), np.int64)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum((n > 0) * BANDS)]), pa.int32()), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(n, pa.int64()), *map(pa.array, digests), bands],
                    ["id", "n_shingles", "h1", "h2", "bands"],
                )

    signed = storage.materialize(
        spark, docs.mapInArrow(sign, f"id {id_type}, n_shingles long, h1 long, h2 long, bands array<long>"), "signed", work
    )
    usable = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    same = usable.groupBy("h1", "h2").agg(F.min("id").alias("first_id"))
    copies = storage.materialize(spark, same, "copies", work)
    firsts = _sent_whole_if_small(copies.select(F.col("first_id").alias("id")))
    keys = usable.join(firsts, "id", "left_semi").select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("src"), F.max("id").alias("last")).where("src < last").select("key", "src")
    meetings = keys.join(shared, "key").where("id > src").select("src", F.col("id").alias("dst")).distinct()
    clusters = _components(storage.materialize(spark, meetings, "meetings", work))
    clusters = storage.materialize(spark, clusters, "clusters", work)
    links = storage.materialize(spark, _confirmed(docs, _in_blocks(clusters), id_type, shingle, percent), "links", work)
    parts = _components(links).select("id", F.col("component").alias("part"))
    parts = clusters.where(F.col("size") > BLOCK).join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    across = _between_parts(storage.materialize(spark, parts, "parts", work))
    links = links.unionByName(storage.materialize(spark, _confirmed(docs, across, id_type, shingle, percent), "links", work))
    groups = _components(links).select(F.col("id").alias("first_id"), F.col("component").alias("linked_to"))
    return (
        signed.select("id", "n_shingles", "h1", "h2")
        .join(copies, ["h1", "h2"], "left")
        .join(groups, "first_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("linked_to", "first_id")))
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(F.col("id").alias(id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _sent_whole_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast in joins if there are few, so that the texts they are joined to stay where they are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _components(edges: DataFrame) -> DataFrame:
    """``(id, component, size)`` for the ends of ``edges``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return weakly_connected_components(Graph(ends, edges))


def _blocks(documents: Column) -> Column:
    return F.ceil(documents / BLOCK).cast("int")


def _block_of(id: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id), blocks).cast("int")


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """Every document in one block of its cluster, and about :data:`GUESTS` of each cluster in all blocks."""
    blocks = _blocks(F.col("size"))
    guest = F.pmod(F.xxhash64(F.lit("guest"), "id"), F.col("size")) < GUESTS
    own = _block_of(F.col("id"), blocks)
    places = F.when(guest, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    dealt = clusters.select("id", "component", F.col("id").alias("part"), own.alias("block"), F.explode(places).alias("a"))
    return dealt.withColumn("b", F.col("a"))


def _between_parts(parts: DataFrame) -> DataFrame:
    """Pairs of blocks for clusters in several parts, without those inside the largest part.

    ``parts`` has (id, component, part).
    """
    sizes = parts.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("all")).where("most.n < all")
    largest = largest.select("component", F.col("most.part").alias("largest"), _blocks(F.col("all") - F.col("most.n")).alias("few"), _blocks(F.col("most.n")).alias("many"))
    inside = F.col("part") == F.col("largest")
    block = F.when(inside, F.col("few") + _block_of(F.col("id"), F.col("many"))).otherwise(_block_of(F.col("id"), F.col("few")))
    others = F.sequence(F.lit(0), F.when(inside, F.col("few")).otherwise(F.col("few") + F.col("many")) - 1)
    dealt = parts.join(largest, "component").select("id", "component", "part", block.alias("block"), F.explode(others).alias("other"))
    return dealt.select("id", "component", "part", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))


def _confirmed(docs: DataFrame, dealt: DataFrame, id_type: str, shingle: int, percent: int) -> DataFrame:
    """Confirmed links ``(src, dst)`` between documents that are dealt to the same pair of blocks."""
    members = docs.join(_sent_whole_if_small(dealt), "id").select("id", "text", "component", "part", "block", "a", "b")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column("text")):
                sets, at = shingle_sets(data, offsets, shingle)
                full = np.diff(at) > 0
                registers = sketches(sets, at) if full.any() else np.zeros((0, REGISTERS), np.uint16)
                rows = batch.slice(i, j - i).filter(pa.array(full))
                binary = [
                    pa.array([sets[s:e].tobytes() for s, e in zip(at[:-1][full], at[1:][full], strict=True)], pa.binary()),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ]
                names = ["id", "component", "part", "block", "a", "b"]
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in names], *binary], [*names, "shingles", "registers"])

    def confirm(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, _U64) for x in group["shingles"].to_pylist()]
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        across = group["a"][0].as_py() != group["b"][0].as_py()
        part = np.unique(group["part"].to_numpy(), return_inverse=True)[1]
        links = connecting_links(sets, registers, part, group["block"].to_numpy() if across else None, percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": group["id"].take(ends[:, 0]), "dst": group["id"].take(ends[:, 1])})

    types = f"id {id_type}, component {id_type}, part {id_type}, block int, a int, b int, shingles binary, registers binary"
    return (
        members.mapInArrow(summarise, types)
        .groupBy("component", "a", "b")
        .applyInArrow(confirm, f"src {id_type}, dst {id_type}")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=2)

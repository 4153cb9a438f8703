"""Exact nearest vectors by inner product, with a threshold shared by all tasks.

Every task could send its own best rows for every query, but most of them would lose
against other tasks' rows.  The search has three phases instead (after Cao and Wang, 2004):

1. Each block of rows gives a list of its best scores per query, numbers only.
2. The k-th best of all lists is a safe cutoff: no row below it can be in the result.
   It goes to all tasks with the queries, and they collect the rows that reach it.
3. The collected scores are resolved exactly and ranked.

Queries and rows are packed into blocks of bounded size.  Spark deals the pairs of blocks to
tasks, so that neither vectors nor scores pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.sources.tables import read_table

BLOCK, ROW_BLOCK, BLOCK_NUMBERS = 4096, 1024, 1 << 20  # vectors in a block, those scored at once, numbers in a block
_EPS = 2.0**-52


def _vectors(ids: pa.Array, lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of equally long vectors; those with a missing or non-finite component are left out."""
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    size = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, size)
    for d in np.unique(size[size > 0]).tolist():
        at = np.flatnonzero(size == d)
        most = max(1, min(BLOCK, BLOCK_NUMBERS // d))
        for i in range(0, len(at), most):
            rows = pa.array(at[i : i + most])
            matrix = lists.take(rows).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
            good = np.isfinite(matrix).all(1)
            if good.any():
                yield ids.take(rows).to_numpy(zero_copy_only=False)[good], matrix[good]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, matrix in _vectors(batch.column(0), batch.column(1)):
            columns = [pa.array([matrix.shape[1]], pa.int32()), pa.array([ids.astype(np.int64).tobytes()]), pa.array([matrix.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["size", "ids", "numbers"])


def _blocks(vectors: DataFrame, name: str, folder: str) -> DataFrame:
    """``(block, size, ids, numbers)``: up to 4,096 vectors of one length in each row."""
    packed = vectors.select("vec_id", "vector").mapInArrow(_pack, "size int, ids binary, numbers binary")
    return storage.materialize(vectors.sparkSession, packed.withColumn("block", F.monotonically_increasing_id()), name, folder)


class BlockPair:
    """A block of queries and a block of rows, as ``row`` of a batch gives them."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def read(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_buffer(), dtype)

        size = batch.column("size")[row].as_py()
        self.block = batch.column("block")[row].as_py()
        self.queries, self.ids = read("query_ids", np.int64), read("ids", np.int64)
        self.matrix, self.rows = read("query_numbers", float).reshape(-1, size), read("numbers", float).reshape(-1, size)

    def scores(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(row ids, vectors, scores, error bounds)``; a query's own row scores minus infinity."""
        lengths = np.linalg.norm(self.matrix, axis=1)[:, None]
        for i in range(0, len(self.ids), ROW_BLOCK):
            ids, rows = self.ids[i : i + ROW_BLOCK], self.rows[i : i + ROW_BLOCK]
            score = self.matrix @ rows.T
            score[self.queries[:, None] == ids] = -np.inf
            yield ids, rows, score, lengths * np.linalg.norm(rows, axis=1) * (rows.shape[1] + 2) * _EPS


def _exact(queries: np.ndarray, rows: np.ndarray, score: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Integer scores: the rounded ones where that is safe, else by integer arithmetic."""
    if error.max(initial=0) < 0.25:
        return np.rint(np.where(np.isfinite(score), score, 0)).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _same_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        sizes = zip(batch.column("size").to_pylist(), batch.column("query_size").to_pylist(), strict=True)
        yield from ((batch, row) for row, (a, b) in enumerate(sizes) if a == b)


def nearest(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows by inner product.

    Both tables have ``(vec_id long, vector array<double>)`` with whole numbers.  A query
    is never compared with the row of its own id.  Ties go to the smaller id.  Vectors
    that are NULL, empty or hold a missing or non-finite component take no part, and
    vectors of different lengths are not compared.  Products beyond 64 bits wrap around.
    """
    work = storage.new_work_dir(rows.sparkSession, "nearest")
    asked = _blocks(queries, "queries", work).withColumnsRenamed({"size": "query_size", "ids": "query_ids", "numbers": "query_numbers"})
    given = _blocks(rows, "rows", work).drop("block")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in _same_size(batches):
            pair = BlockPair(batch, row)
            best = np.full((len(pair.queries), k), -np.inf)
            for _, _, score, error in pair.scores():
                both = np.concatenate([best, score - error], axis=1)
                best = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            query, place = np.nonzero(best > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query), pair.block)), pa.array(query), pa.array(best[query, place])], ["block", "query", "score"])

    by_score = Window.partitionBy("block", "query").orderBy(F.desc("score"))
    lists = given.crossJoin(asked).mapInArrow(gather, "block long, query long, score double")
    cutoff = lists.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
    cutoffs = cutoff.groupBy("block").agg(F.collect_list(F.struct("query", "score")).alias("cutoffs"))
    informed = storage.materialize(rows.sparkSession, asked.join(cutoffs, "block", "left"), "cutoffs", work)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in _same_size(batches):
            pair = BlockPair(batch, row)
            safe = np.full((len(pair.queries), 1), -np.inf)
            known = batch.column("cutoffs")[row].values
            if known is not None:
                safe[known.field("query").to_numpy(), 0] = known.field("score").to_numpy()
            kept = np.zeros((3, 0), np.int64)
            for ids, vectors, score, error in pair.scores():
                q, r = np.nonzero((score > -np.inf) & (score + error >= safe))
                kept = np.concatenate([kept, np.stack([q, ids[r], _exact(pair.matrix, vectors, score, error)[q, r]])], axis=1)
                kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
                kept = kept[:, np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0]) < k]
            columns = [pa.array(pair.queries[kept[0]]), *map(pa.array, kept[1:])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = given.crossJoin(informed).mapInArrow(collect, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, with components in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return nearest(rows.where(F.col("vec_id") % 50 == 0), rows, 5)

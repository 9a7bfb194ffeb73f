"""Exact nearest vectors by inner product, leaving out the terms that cannot change the answer."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlog.sources.store import work_dir

SCALE = 1024
K = 10
#: Queries searched in one pass over all vectors; they are sent to every task.
QUERIES = 4096
#: Terms probed between two rounds of leaving out candidates.
STEP = 8


def integers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and their components times ``SCALE``, rounded down; short vectors end in zeros."""
    rows = column.to_pylist()
    valid = np.array([v is not None and None not in v and all(map(math.isfinite, v)) for v in rows], bool)
    table = np.zeros((int(valid.sum()), width))
    for at, row in enumerate(v for v, good in zip(rows, valid) if good):
        table[at, : len(row)] = row
    return valid, np.floor(table * SCALE).astype(np.int64)


class _Search:
    """The best scores so far of every query, over the blocks of vectors that one task reads."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        postings = np.ascontiguousarray(vectors.T)  # one row for each term
        low, high = postings.min(1), postings.max(1)
        for at, query in enumerate(self.queries):
            scores, found = self.best[at]
            least = scores[-1] if len(scores) == self.k else None
            near, new = self._competitive(query, postings, np.maximum(query * low, query * high), least)
            other = ids[near] != self.ids[at]
            scores, found = np.concatenate((scores, new[other])), np.concatenate((found, ids[near][other]))
            top = np.lexsort((found, -scores))[: self.k]
            self.best[at] = scores[top], found[top]

    @staticmethod
    def _competitive(query: np.ndarray, postings: np.ndarray, bounds: np.ndarray, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that may score ``least`` or more, with their exact scores.

        Terms with small bounds are non-essential: together they cannot lift a
        candidate to ``least``.  The essential terms are summed for all
        candidates, the others only for those still in reach.
        """
        order = np.argsort(-bounds)
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from here on can add
        essential = len(order) if least is None else int(np.argmax(rest < max(least, 1))) or len(order)
        near = np.arange(postings.shape[1])
        scores = query[order[:essential]] @ postings[order[:essential]]
        while essential < len(order):
            reach = scores + rest[essential] >= least
            near, scores = near[reach], scores[reach]
            terms = order[essential : essential + STEP]
            scores = scores + query[terms] @ postings[np.ix_(terms, near)]
            essential += STEP
        return near, scores


def search(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = K) -> DataFrame:
    """``query_id, rank, key, score``: for each query the ``k`` vectors with the highest integer inner product.

    Ties go to the smaller id; a query never finds its own id.  Vectors that
    are NULL, or hold a NULL or a number that is not finite, take no part; a
    component that a shorter vector lacks counts as 0.  Scores must fit 64 bits.

    Queries are taken in blocks of bounded size.  For each block every task
    reads its part of the vectors once and returns its own best ``k``; these
    are then merged, so the work is spread however many vectors there are.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).select(key, vector).toArrow()
        valid, table = integers(rows.column(1).combine_chunks(), width) if rows.num_rows else (np.empty(0, bool), np.empty((0, width), np.int64))
        sent = spark.sparkContext.broadcast((rows.column(0).to_numpy()[valid].astype(np.int64), table))

        def best(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            task = _Search(*sent.value, k)
            for batch in batches:
                good, table = integers(batch.column(1), width)
                if len(table):
                    task.add(batch.column(0).to_numpy(zero_copy_only=False)[good].astype(np.int64), table)
            counts = [len(scores) for scores, _ in task.best]
            columns = [np.repeat(task.ids, counts), *(np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*task.best))] if counts else [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "score", "found"])

        part = vectors.where(F.col(key).isNotNull()).select(key, vector).mapInArrow(best, "query_id long, score long, found long").checkpoint()
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0))

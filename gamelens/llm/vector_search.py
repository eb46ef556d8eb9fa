"""Exact search for the vectors with the greatest inner products.

Vectors lie in vertical layout, one array for each dimension. A query's
products with a block of candidates grow by a few dimensions at a time. By the
Cauchy-Schwarz inequality the missing dimensions can add no more than the
product of the remaining lengths, so a candidate that cannot reach the query's
k-th best score any more is dropped, and the survivors are moved together. No
candidate is dropped that could be in the result.

Queries and candidates meet in blocks of bounded size, one task for each pair
of blocks; each returns k matches for every query, of which the best k stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.llm.vectors import columns_of

BLOCK_ROWS = 8192
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 256, 2048
DIMENSIONS_AT_ONCE = 8
SPARSE_SHARE = 0.25


def remaining_lengths(columns: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of what lies after it, rounded up."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), DIMENSIONS_AT_ONCE))
    after = np.zeros_like(squares)
    after[:-1] = np.cumsum(squares[:0:-1], axis=0)[::-1]
    return np.sqrt(after) * (1 + 1e-6)


def promising_pairs(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray, k: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and score of all pairs that may be among a query's best ``k``.

    ``least`` is the score that each query's pairs must reach.
    """
    query_rest, candidate_rest = remaining_lengths(queries), remaining_lengths(candidates)
    scores = np.zeros((queries.shape[1], candidates.shape[1]))
    rows = None
    for block, first in enumerate(range(0, len(queries), DIMENSIONS_AT_ONCE)):
        part = slice(first, first + DIMENSIONS_AT_ONCE)
        if rows is None:
            scores += queries[part].T @ candidates[part]
            alive = scores + np.outer(query_rest[block], candidate_rest[block]) >= least[:, None]
            if np.count_nonzero(alive) <= SPARSE_SHARE * alive.size:
                rows, columns = np.nonzero(alive)
                scores = scores[rows, columns]
        else:
            scores = scores + np.einsum("dp,dp->p", queries[part][:, rows], candidates[part][:, columns])
            alive = scores + query_rest[block][rows] * candidate_rest[block][columns] >= least[rows]
            rows, columns, scores = rows[alive], columns[alive], scores[alive]
    if rows is None:
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= least[:, None])
        scores = scores[rows, columns]
    return rows, columns, scores


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's best ``k`` candidates but itself."""
    best_row, best_id, best_score = (np.zeros(0, np.int64) for _ in range(3))
    least = np.full(len(query_ids), -np.inf)
    for first in range(0, len(ids), CANDIDATES_AT_ONCE):
        part = slice(first, first + CANDIDATES_AT_ONCE)
        # One more than k, since a query's own row may be among them.
        rows, columns, scores = promising_pairs(queries, candidates[:, part], least, k + 1)
        other = query_ids[rows] != ids[part][columns]
        row = np.r_[best_row, rows[other]]
        found = np.r_[best_id, ids[part][columns[other]]]
        score = np.r_[best_score, scores[other].astype(np.int64)]
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best_row, best_id, best_score = row[rank < k], found[rank < k], score[rank < k]
        least[row[rank == k - 1]] = score[rank == k - 1]
    return query_ids[best_row], best_id, best_score


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(queries) and len(candidates):
            wanted, offered = columns_of(queries["vector"]), columns_of(candidates["vector"])
            width = max(len(wanted), len(offered), 1)
            wanted, offered = (np.pad(part, ((0, width - len(part)), (0, 0))) for part in (wanted, offered))
            heaviest = np.argsort(-(wanted ** 2).sum(1), kind="stable")
            wanted, offered = wanted[heaviest], offered[heaviest]
            query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            for first in range(0, len(query_ids), QUERIES_AT_ONCE):
                part = slice(first, first + QUERIES_AT_ONCE)
                found.append(best_matches(query_ids[part], wanted[:, part], ids, offered, k))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "vec_id", "score"])
    return search


def _blocks(rows: int) -> int:
    return -(-rows // BLOCK_ROWS) or 1


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` greatest inner products.

    ``vectors`` has integer vectors (``vec_id, vector``); those for which
    ``is_query`` holds are compared with all others. Equal scores go to the
    smaller id. An id that repeats counts once, with its smallest vector; rows
    without an id take no part. Where lengths differ, the shorter vector ends in
    zeros. With fewer than ``k`` others, all are returned.
    """
    unique = write_once(vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
                        .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    rows, wanted = unique.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    parts, blocks = _blocks(rows), _blocks(wanted)
    numbered = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    queries = unique.where("is_query").select("vec_id", "vector", place(blocks).alias("block"), numbered(parts).alias("part"))
    candidates = unique.select("vec_id", "vector", place(parts).alias("part"), numbered(blocks).alias("block"))
    meet = lambda side: side.repartition(parts * blocks, "part", "block").groupBy("part", "block")
    found = meet(queries).cogroup(meet(candidates)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

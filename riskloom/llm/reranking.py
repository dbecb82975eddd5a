"""Top-k reranking of candidates by exact inner product for a block of queries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.ragged import Ragged, concat_ranges

_CANDIDATE_BATCH_SIZE = 128


class Vectors(NamedTuple):
    """Vector ids and a float64 matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dtype: str) -> "Vectors":
        """Build from a non-empty table with a ``vec_id`` column and a ``vector`` column of packed ``dtype`` values."""
        packed = Ragged.from_binary(table["vector"].combine_chunks(), dtype)
        return cls(
            table["vec_id"].to_numpy(),
            np.float64(packed.values).reshape(len(packed), -1),
        )


class TopKCandidates:
    """Tracks the top ``size`` candidates per query, breaking ties by smaller id and excluding self-matches.

    Rounding in a matrix product varies by position, so the product is only a prefilter. Candidates that could beat
    a query's lowest retained score are rescored one dimension at a time, so identical vectors get identical scores.
    """

    def __init__(self, queries: Vectors, candidates: Vectors, size: int):
        self._queries = queries
        self._candidates = candidates
        self._size = size
        self._components = [
            np.ascontiguousarray(vectors.values.T) for vectors in (queries, candidates)
        ]
        relative_tolerance = 4 * queries.values.shape[1] * np.finfo(np.float64).eps
        self._slack = relative_tolerance * np.linalg.norm(queries.values, axis=1)
        self._norms = np.linalg.norm(candidates.values, axis=1)
        self._worst = np.full(len(queries.ids), -np.inf)
        self._kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self._waiting, self._waiting_pairs = [], 0

    def offer(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        """Evaluate the candidates in ``[start, stop)`` against the queries at ``query_indices``."""
        queries = self._queries.values[query_indices]
        for batch_start in range(start, stop, _CANDIDATE_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _CANDIDATE_BATCH_SIZE, stop))
            threshold = (
                self._worst[query_indices]
                - self._slack[query_indices] * self._norms[batch].max()
            )
            rows, columns = np.nonzero(
                ~(queries @ self._candidates.values[batch].T < threshold[:, None])
            )
            self._waiting.append((query_indices[rows], batch_start + columns))
            self._waiting_pairs += len(rows)
            if self._waiting_pairs > self._size * len(self._worst):
                self._settle()

    def _settle(self) -> None:
        if not self._waiting:
            return
        query_indices, candidate_indices = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_pairs = [], 0
        ids, scores = self._candidates.ids[candidate_indices], np.zeros(
            len(query_indices)
        )
        for query_component, candidate_component in zip(*self._components):
            scores += (
                query_component[query_indices] * candidate_component[candidate_indices]
            )

        not_self = ids != self._queries.ids[query_indices]
        query_indices, ids, scores = (
            np.r_[old, new[not_self]]
            for old, new in zip(self._kept, (query_indices, ids, scores))
        )
        order = np.lexsort((ids, -scores, query_indices))
        rank = concat_ranges(0, np.bincount(query_indices))
        self._kept = tuple(
            column[order[rank < self._size]] for column in (query_indices, ids, scores)
        )
        kth_best = order[rank == self._size - 1]
        self._worst[query_indices[kth_best]] = scores[kth_best]

    def columns(self) -> list[np.ndarray]:
        """Return the top-k results as query id, candidate id and score columns."""
        self._settle()
        query_indices, ids, scores = self._kept
        return [self._queries.ids[query_indices], ids, scores]

"""Dense vector blocks and blockwise top-k inner product search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, isnotnull
from pyspark.sql.types import FloatType

BLOCK_ROWS = 1024
MATCH_SCHEMA = "query_id long, rank int, vec_id long, score double"

_MATCH_DTYPE = np.dtype(
    [("query_id", "i8"), ("rank", "i4"), ("vec_id", "i8"), ("score", "f8")]
)


class Block(NamedTuple):
    """A batch of vectors, stored as matrix rows, and their IDs."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dimensions: int) -> "Block":
        """Build a block from `id, vector` columns, zero-padding or truncating vectors to `dimensions`."""
        column = batch["vector"]
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        lengths = column.value_lengths().to_numpy()
        vectors = np.zeros((len(lengths), lengths.max(initial=dimensions)))
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
            column.flatten().to_numpy()
        )
        return cls(batch["id"].to_numpy(), vectors[:, :dimensions])

    def take(self, indices: np.ndarray | slice) -> "Block":
        return Block(self.ids[indices], self.vectors[indices])

    def slices(self) -> Iterator["Block"]:
        return (
            self.take(slice(start, start + BLOCK_ROWS))
            for start in range(0, len(self.ids), BLOCK_ROWS)
        )


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id, vector` for rows with a non-null ID and a nonzero vector of finite, non-null values."""
    is_float32 = df.schema[vector_col].dataType.elementType == FloatType()
    vector = df[vector_col] if is_float32 else df[vector_col].cast("array<double>")
    vectors = df.select(df[id_col].cast("long").alias("id"), vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


class TopKMatches:
    """Track the running top `k` matches for each query, excluding matches with the query's own ID."""

    def __init__(self, queries: Block, k: int):
        self._queries, self._k = queries, k
        self._bars = np.full(len(queries.ids), -np.inf)
        self._held = [np.zeros(0, _MATCH_DTYPE)]
        self._unranked = 0

    def offer(self, candidates: Block, query_indices: np.ndarray) -> None:
        """Score candidates against the queries at `query_indices`."""
        for start in range(0, len(query_indices), BLOCK_ROWS):
            for block in candidates.slices():
                self._held.append(
                    self._contenders(block, query_indices[start : start + BLOCK_ROWS])
                )
                self._unranked += len(self._held[-1])
                if self._unranked > len(self._bars) * self._k:
                    self._rank()

    def result(self) -> pa.RecordBatch:
        """Return the top matches with 1-based ranks."""
        top_k = self._rank()
        return pa.record_batch(
            {name: np.ascontiguousarray(top_k[name]) for name in _MATCH_DTYPE.names}
        )

    def _contenders(self, candidates: Block, query_indices: np.ndarray) -> np.ndarray:
        """Return the matches that could rank in the top k.

        Matrix multiplication prefilters the candidates, but its rounding error varies by position.
        Scores are recomputed with a left-to-right sum so that identical vectors always tie.
        """
        queries = self._queries.take(query_indices)
        thresholds = self._bars[query_indices]
        approx_scores = queries.vectors @ candidates.vectors.T
        # Self-matches and duplicate IDs are dropped later, so allow one extra candidate for each.
        limit = self._k + 1 + len(candidates.ids) - len(np.unique(candidates.ids))
        is_unset = np.isinf(thresholds)
        if limit <= len(candidates.ids):
            thresholds[is_unset] = np.partition(
                approx_scores[is_unset], -limit, axis=1
            )[:, -limit]
        tolerance = (
            1e-12
            * np.abs(queries.vectors).sum(axis=1)
            * np.abs(candidates.vectors).max()
        )
        rows, cols = np.divmod(
            np.flatnonzero(approx_scores >= (thresholds - tolerance)[:, None]),
            len(candidates.ids),
        )
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            queries.vectors.T, candidates.vectors.T
        ):
            scores += query_values[rows] * candidate_values[cols]
        matches = np.zeros(len(rows), _MATCH_DTYPE)
        matches["query_id"], matches["vec_id"], matches["score"] = (
            queries.ids[rows],
            candidates.ids[cols],
            scores,
        )
        return matches[matches["query_id"] != matches["vec_id"]]

    def _rank(self) -> np.ndarray:
        """Prune buffered matches to the top k and raise each query's threshold to its k-th score."""
        top_k = _select_top_k(np.concatenate(self._held), self._k)
        self._held, self._unranked = [top_k], 0
        kth = top_k[top_k["rank"] == self._k]
        has_k_matches = np.isin(self._queries.ids, kth["query_id"])
        self._bars[has_k_matches] = kth["score"][
            np.searchsorted(kth["query_id"], self._queries.ids[has_k_matches])
        ]
        return top_k


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    matches = matches[
        np.lexsort((-matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    is_first_occurrence = np.ones(len(matches), bool)
    is_first_occurrence[1:] = (np.diff(matches["query_id"]) != 0) | (
        np.diff(matches["vec_id"]) != 0
    )
    matches = matches[is_first_occurrence]
    matches = matches[np.lexsort((-matches["score"], matches["query_id"]))]
    matches["rank"] = np.arange(1, len(matches) + 1) - np.searchsorted(
        matches["query_id"], matches["query_id"]
    )
    return matches[matches["rank"] <= k]

"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor
Search" (2021). Vectors are scaled and augmented with an extra dimension so that all have the same
norm, which reduces maximum inner product search to nearest neighbour search.
"""

import logging
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tillhouse.llm.centroids import Centroids
from tillhouse.llm.tasks import materialize_and_free_shuffles
from tillhouse.llm.vectors import (
    BLOCK_ROWS,
    MATCH_SCHEMA,
    Block,
    TopKMatches,
    select_valid_vectors,
)
from tillhouse.operators.frames import small_frame
from tillhouse.operators.groups import top_n_per_key

log = logging.getLogger(__name__)

# Candidate distance ratios for calibration; the last one probes every posting list.
_DISTANCE_RATIOS = (*(1 + 0.005 * 1.15**step for step in range(56)), math.inf)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's approximate top `k` matches by inner product.

    Indexes all `vectors`, calibrates the distance ratio so that a sample of the queries reaches `recall`
    against brute force, and searches with that ratio. Scores are exact in double precision. Ties are
    broken by the smaller id, and a query never matches its own id. If there are fewer than `k`
    candidates, all are returned.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or non-finite
    value. Short vectors are zero-padded. Matches are deduplicated by id, keeping the highest score. If
    either input is empty, the result is empty.
    """
    index = build_index(select_valid_vectors(vectors, id_col, vector_col))
    valid_queries = select_valid_vectors(queries, id_col, vector_col)
    ratio, sample_recall = index.calibrate(valid_queries, k, recall)
    log.info(
        "Searching with distance ratio %.3f, which had recall %.3f on the sample",
        ratio,
        sample_recall,
    )
    return index.search(valid_queries, k, ratio)


@dataclass(frozen=True)
class VectorIndex:
    """Posting list index. `entries` has `id, vector, lists` per vector; the rest scales with the centroid count."""

    entries: DataFrame
    centroids: Centroids
    list_sizes: np.ndarray
    dimensions: int

    def search(
        self, queries: DataFrame, k: int, ratio: float, tile_values: int = 4 << 20
    ) -> DataFrame:
        """For each `id, vector` query, probe the lists within `ratio` times the nearest centroid's distance.

        Posting lists are concatenated and partitioned into equal tiles of at most `tile_values` vector
        components, so a list skewed by duplicate vectors is spread across many tasks. Queries are
        partitioned into blocks of the same size and sent once to each tile containing a list they probe.
        """
        spark = queries.sparkSession
        dimensions = self.dimensions
        max_rows = max(tile_values // dimensions, 1)
        rows_per_task = self.list_sizes.sum() / (
            2 * spark.sparkContext.defaultParallelism
        )
        tile_rows = min(max_rows, max(math.ceil(rows_per_task), 1))
        n_blocks = max(math.ceil(queries.count() / max_rows), 1)

        def scan_tile(query_block: pa.Table, tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_scan_lists(query_block, tile, dimensions, k)]
            )

        block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
        probes = self._probes(queries, k, ratio, tile_rows).withColumn(
            "block", block_id
        )
        postings = self._postings(tile_rows).withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        tiles = probes.groupBy("tile", "block").cogroup(
            postings.groupBy("tile", "block")
        )
        return _merge_top_k(tiles.applyInArrow(scan_tile, MATCH_SCHEMA), k)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
    ) -> tuple[float, float]:
        """Return the smallest ratio that reaches `recall` on `sample_rows` sampled queries, and the measured recall."""
        dimensions = self.dimensions
        sample = Block.of(
            _sample_vectors(queries, queries.count(), sample_rows, seed=0), dimensions
        )

        def brute_force_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKMatches(sample, k)
            for batch in batches:
                top_k.offer(Block.of(batch, dimensions), np.arange(len(sample.ids)))
            yield top_k.result()

        ground_truth = _merge_top_k(
            self.entries.select("id", "vector").mapInArrow(
                brute_force_top_k, MATCH_SCHEMA
            ),
            k,
        )
        neighbour_entries = self.entries.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        )
        true_neighbours = (
            neighbour_entries.groupBy("query_id", "vec_id")
            .agg(F.min("lists"))
            .collect()
        )
        points = _to_query_points(sample.vectors)

        def recall_at(ratio: float) -> float:
            probed_lists = (
                set(self.centroids.select(point, ratio, self.list_sizes > k).tolist())
                for point in points
            )
            lists_by_query = dict(zip(sample.ids.tolist(), probed_lists))
            hits = [
                not lists_by_query[query_id].isdisjoint(list_ids)
                for query_id, _, list_ids in true_neighbours
            ]
            return float(np.mean(hits)) if hits else 1.0

        ratio = _DISTANCE_RATIOS[
            bisect_left(
                _DISTANCE_RATIOS, recall, hi=len(_DISTANCE_RATIOS) - 1, key=recall_at
            )
        ]
        return ratio, recall_at(ratio)

    def _list_starts(self) -> np.ndarray:
        return np.cumsum(self.list_sizes) - self.list_sizes

    def _postings(self, tile_rows: int) -> DataFrame:
        spans = zip(
            range(len(self.list_sizes)),
            self._list_starts().tolist(),
            self.list_sizes.tolist(),
        )
        layout = small_frame(
            self.entries.sparkSession, spans, "list int, start long, size long"
        )
        offset = col("start") + pmod(xxhash64("id"), col("size"))
        postings = self.entries.withColumn("list", explode("lists")).join(
            broadcast(layout), "list"
        )
        return postings.select(
            call_function("div", offset, lit(tile_rows)).alias("tile"),
            "list",
            "id",
            "vector",
        )

    def _probes(
        self, queries: DataFrame, k: int, ratio: float, tile_rows: int
    ) -> DataFrame:
        """Return `id, vector, tile, lists`: the posting lists that each query probes in each tile."""
        dimensions = self.dimensions
        starts = self._list_starts()
        tile_spans = np.column_stack(
            [starts // tile_rows, (starts + self.list_sizes - 1) // tile_rows + 1]
        )
        routing_bc = queries.sparkSession.sparkContext.broadcast(
            (tuple(self.centroids), self.list_sizes > k, tile_spans)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centroid_fields, size_exceeds_k, spans = routing_bc.value
            centroids = Centroids(*centroid_fields)
            spans = spans.tolist()
            for batch in _slice_batches(batches, 64):
                probes = defaultdict(list)
                for row_index, point in enumerate(
                    _to_query_points(Block.of(batch, dimensions).vectors)
                ):
                    for list_id in centroids.select(
                        point, ratio, size_exceeds_k
                    ).tolist():
                        for tile in range(*spans[list_id]):
                            probes[row_index, tile].append(list_id)
                if probes:
                    row_indices, tiles = zip(*probes)
                    list_ids = pa.array(probes.values(), pa.list_(pa.int32()))
                    yield batch.take(list(row_indices)).append_column(
                        "tile", pa.array(tiles)
                    ).append_column("lists", list_ids)

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, tile long, lists array<int>"
        )


def build_index(
    vectors: DataFrame,
    list_rows: int = 64,
    replicas: int = 4,
    boundary: float = 1.03,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all rows of `vectors`, the output of `select_valid_vectors`.

    Centroids are fitted on at most `sample_rows` vectors. There is one centroid per `list_rows` input
    rows, capped at `sample_rows // 16` to bound the broadcast size; past that cap, the posting lists
    grow instead. Each vector is assigned to its nearest list and replicated to lists whose centroids
    are within `boundary` times that distance, up to `replicas` lists in total.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_vectors, dimensions, max_norm = vectors.agg(
        count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    dimensions, max_norm = dimensions or 1, max_norm or 1.0
    sample = (
        Block.of(
            _sample_vectors(vectors, n_vectors, sample_rows, seed), dimensions
        ).vectors
        if n_vectors
        else np.zeros((1, 1))
    )
    n_lists = max(min(n_vectors // list_rows, sample_rows // 16), 1)
    centroids = Centroids.fit(_to_index_points(sample, max_norm), n_lists, seed)
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(tuple(centroids))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, BLOCK_ROWS):
            points = _to_index_points(Block.of(batch, dimensions).vectors, max_norm)
            assignments = Centroids(*centroids_bc.value).homes(
                points, replicas, boundary
            )
            yield batch.append_column(
                "lists",
                pa.array(map(np.ndarray.tolist, assignments), pa.list_(pa.int32())),
            )

    entries = materialize_and_free_shuffles(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, lists array<int>")
    )
    list_sizes = np.zeros(len(centroids.points), np.int64)
    for list_id, size in (
        entries.select(explode("lists").alias("list")).groupBy("list").count().collect()
    ):
        list_sizes[list_id] = size
    return VectorIndex(entries, centroids, list_sizes, dimensions)


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, sample_rows: int, seed: int
) -> pa.Table:
    """Sample at most `sample_rows` of the `n_vectors` vectors. Deterministic regardless of partitioning."""
    hash_bucket = pmod(xxhash64("id", lit(seed)), lit(max(n_vectors, 1)))
    return (
        vectors.filter(hash_bucket < sample_rows)
        .orderBy(hash_bucket, "id")
        .limit(sample_rows)
        .toArrow()
    )


def _to_index_points(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_dimension = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dimension]).astype(np.float32)


def _to_query_points(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.column_stack([vectors / norms, np.zeros(len(vectors))]).astype(np.float32)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _scan_lists(
    query_block: pa.Table, tile: pa.Table, dimensions: int, k: int
) -> pa.RecordBatch:
    """Score each posting list in a tile against the queries that probe it."""
    top_k = TopKMatches(Block.of(query_block, dimensions), k)
    candidates = Block.of(tile, dimensions)
    probes = query_block["lists"].combine_chunks()
    probed_lists = probes.flatten().to_numpy()
    query_indices = probes.value_parent_indices().to_numpy()
    list_ids = tile["list"].to_numpy()
    for list_id in np.intersect1d(probed_lists, list_ids):
        top_k.offer(
            candidates.take(list_ids == list_id), query_indices[probed_lists == list_id]
        )
    return top_k.result()


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-task matches into the top `k` per query, deduplicating vectors found in multiple lists."""
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_n_per_key(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")

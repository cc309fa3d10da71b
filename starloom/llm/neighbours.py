"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are mapped to Euclidean *points* so that a larger inner product means a smaller distance: queries are
L2-normalized, and data vectors are divided by their maximum norm and given an extra coordinate for unit length.

1. Assign each point to the Voronoi *cell* of its nearest pivot, and compute per-cell statistics in Spark.
2. Combine nearby query cells into *groups*. Using only the cell statistics, the triangle inequality bounds the
   distance to a group's nearest neighbors, which prunes the candidate data rows.
3. Send only those candidates to the group. Large groups are salted into *lanes* of queries and *slices* of data,
   so heavily duplicated vectors are spread across many tasks to avoid skew. Each task computes integer scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from starloom.llm.batches import flatten_lists, get_list_lengths, columns_to_numpy
from starloom.sources.scratch import ScratchDirectory, materialize

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
# Much larger than the rounding error in distances. Added to bounds so that no neighbor or tie is pruned.
_TOLERANCE = 1e-5
_ROW_BATCH_SIZE = 256


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Returns null for a null vector or any null or non-finite x."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    pivots: int = 256,
    lane_rows: int = 4096,
    slice_rows: int = 8192,
) -> DataFrame:
    """Find the top ``k`` rows of ``data`` by inner product for each query, excluding the query's own ID.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based, ties broken by
    smaller ID), ``vec_id`` and ``score``, with fewer than ``k`` rows if candidates run out and none if either input
    is empty. The tuning parameters do not affect results. Planning memory is quadratic in ``pivots``.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the minimum vector.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Other columns are ignored.
    """
    if min(k, pivots, lane_rows, slice_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")
    spark = data.sparkSession
    with ScratchDirectory(spark) as scratch:
        vectors = scratch.store(
            _select_valid_vectors(queries, True).union(
                _select_valid_vectors(data, False)
            )
        )
        space = _SearchSpace.of(vectors, pivots)
        assignments = scratch.store(
            vectors.mapInArrow(
                space.place, f"{vectors.schema.toDDL()}, cell long, distance double"
            )
        )
        groups, routes = _CellSummaries.of(assignments, space, k).plan(
            lane_rows, slice_rows
        )
        if not routes:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        routed_queries = assignments.filter("is_query").join(
            broadcast(spark.createDataFrame(groups)), "cell"
        )
        candidates = assignments.filter("NOT is_query").join(
            broadcast(spark.createDataFrame(routes)), "cell"
        )
        tasks = _replicate_to_tasks(routed_queries, "lane", "slice").unionByName(
            _replicate_to_tasks(candidates.filter("distance >= least"), "slice", "lane")
        )
        scores = tasks.groupBy("group", "lane", "slice").applyInArrow(
            lambda table: _find_top_k(table, k), _SCORES_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return materialize(
            scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), lit(is_query).alias("is_query")
    )


def _replicate_to_tasks(df: DataFrame, salt_column: str, every: str) -> DataFrame:
    """Hash each row to one ``salt_column`` bucket (lane or slice) and replicate it across all ``every`` buckets."""
    task_keys = [
        f"pmod(xxhash64(vec_id), {salt_column}s) AS {salt_column}",
        f"explode(sequence(0, {every}s - 1)) AS {every}",
    ]
    return df.selectExpr("vec_id", "vector", "is_query", "group", *task_keys)


def _to_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < get_list_lengths(vectors)[:, None]] = flatten_lists(
        vectors
    )
    return matrix


def _to_euclidean_points(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    scales = np.maximum(np.where(is_query, norms, max_norm), 1)
    extra_coordinate = np.where(
        is_query, 0, np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
    )
    return np.column_stack([vectors / scales[:, None], extra_coordinate])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1)) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SearchSpace:
    """The maximum vector dimension (``width``), maximum data norm (``longest``) and Euclidean pivot points."""

    width: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, pivots: int) -> _SearchSpace:
        norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
        width, max_norm = (
            df.selectExpr("max(size(vector))", f"max(if(is_query, 0, {norm}))")
            .fillna(0)
            .first()
        )
        sample = df.orderBy("is_query", xxhash64("vec_id")).limit(pivots).toArrow()
        return cls(
            width,
            max_norm,
            _to_euclidean_points(
                _to_matrix(sample["vector"], width),
                sample["is_query"].to_numpy(),
                max_norm,
            ),
        )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each row to the ``cell`` of its nearest pivot and add its ``distance`` to that pivot."""
        for batch in batches:
            points = _to_euclidean_points(
                _to_matrix(batch["vector"], self.width),
                np.asarray(batch["is_query"]),
                self.longest,
            )
            distances = _pairwise_distances(points, self.pivots)
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))


@dataclass(frozen=True)
class _CellSummaries:
    """Row count and radius of each query and data cell, plus the data rows nearest each pivot (``innermost``)."""

    between_pivots: np.ndarray
    queries: pa.Table
    data: pa.Table
    innermost: pa.Table
    k: int

    @classmethod
    def of(cls, assignments: DataFrame, space: _SearchSpace, k: int) -> _CellSummaries:
        cell_stats = assignments.groupBy("is_query", "cell").agg(
            count("*").alias("rows"), F.max("distance").alias("radius")
        )
        cell_stats = cell_stats.toArrow().sort_by("cell")
        is_query = cell_stats["is_query"].to_numpy()
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        # Keep k + 1 rows, since one of them may be the query itself.
        ranked = assignments.filter("NOT is_query").select(
            "cell", "distance", rank.alias("rank")
        )
        nearest_to_pivot = ranked.filter(col("rank") <= k + 1).toArrow()
        pivot_distances = _pairwise_distances(space.pivots, space.pivots)
        return cls(
            pivot_distances,
            cell_stats.filter(is_query),
            cell_stats.filter(~is_query),
            nearest_to_pivot,
            k,
        )

    def plan(self, lane_rows: int, slice_rows: int) -> tuple[pa.Table, pa.Table]:
        """Assign query cells to groups, and route data cells to groups with a minimum pivot distance (``least``)."""
        query_cells, query_counts, query_radii = columns_to_numpy(
            self.queries, "cell", "rows", "radius"
        )
        data_cells, data_counts, data_radii = columns_to_numpy(
            self.data, "cell", "rows", "radius"
        )
        groups, routes = [], []
        for group_id, members in enumerate(self._groups(lane_rows)):
            search_radii = [
                2 * query_radii[member]
                + self._enough_within(query_cells[member])
                + _TOLERANCE
                for member in members
            ]
            lower_bounds = (
                self.between_pivots[query_cells[members]][:, data_cells]
                - np.array(search_radii)[:, None]
            ).min(axis=0)
            is_candidate = lower_bounds <= data_radii
            num_lanes = math.ceil(query_counts[members].sum() / lane_rows)
            num_slices = math.ceil(data_counts[is_candidate].sum() / slice_rows)
            group = {"group": group_id, "lanes": num_lanes, "slices": num_slices}
            groups += [{"cell": cell, **group} for cell in query_cells[members]]
            routes += [
                {"cell": cell, "least": bound, **group}
                for cell, bound in zip(
                    data_cells[is_candidate], lower_bounds[is_candidate]
                )
            ]
        return pa.Table.from_pylist(groups), pa.Table.from_pylist(routes)

    def _groups(self, lane_rows: int) -> Iterator[np.ndarray]:
        """Greedily group each unassigned query cell with the nearest unassigned cells that fit in ``lane_rows``."""
        cells, row_counts = columns_to_numpy(self.queries, "cell", "rows")
        unassigned = np.arange(len(cells))
        while len(unassigned):
            unassigned = unassigned[
                np.argsort(
                    self.between_pivots[cells[unassigned[0]], cells[unassigned]],
                    kind="stable",
                )
            ]
            members, unassigned = np.split(
                unassigned,
                [
                    max(
                        np.searchsorted(
                            np.cumsum(row_counts[unassigned]), lane_rows, side="right"
                        ),
                        1,
                    )
                ],
            )
            yield members

    def _enough_within(self, cell: int) -> float:
        """Return a radius around the cell's pivot that contains more than k data rows, or infinity if too few exist."""
        cells, distances = columns_to_numpy(self.innermost, "cell", "distance")
        upper_bounds = self.between_pivots[cell, cells] + distances
        return (
            np.partition(upper_bounds, self.k)[self.k]
            if len(upper_bounds) > self.k
            else math.inf
        )


def _find_top_k(table: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring data rows for each query within a single task."""
    table = table.sort_by("vec_id")
    ids, is_query = columns_to_numpy(table, "vec_id", "is_query")
    vectors = _to_matrix(table["vector"], get_list_lengths(table["vector"]).max())
    query_ids = ids[is_query]
    queries = vectors[is_query]
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(data) else 0, _ROW_BATCH_SIZE):
        scores = _inner_products(queries[start : start + _ROW_BATCH_SIZE], data)
        cutoff_index = max(len(data) - k - 1, 0)
        for query_id, query_scores, cutoff in zip(
            query_ids[start:],
            scores,
            np.partition(scores, cutoff_index, axis=1)[:, cutoff_index],
        ):
            candidates = np.flatnonzero(
                (query_scores >= cutoff) & (data_ids != query_id)
            )
            top_k = candidates[np.argsort(~query_scores[candidates], kind="stable")[:k]]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_id),
                        data_ids[top_k],
                        query_scores[top_k],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if all partial sums fit and arbitrary-precision integers if not."""
    left = queries.astype(float)
    right = data.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ data.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)

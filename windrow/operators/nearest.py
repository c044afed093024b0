"""Nearest-neighbour search over token vectors, without comparing all pairs.

If the candidates' k-d tree fits the broadcast limit, it is broadcast and queried locally. Larger candidate sets are
partitioned into cells of nearby vectors; each query searches its home cell first, then only the cells that could
contain a closer match. Both strategies are exact and return the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from windrow.functions.boxtree import BoxTree, nearest_items_by_leaf
from windrow.functions.matrices import to_lists, to_matrix
from windrow.functions.packing import VALUE_BYTES
from windrow.functions.vectors import is_finite
from windrow.operators.embeddings import Vocabulary
from windrow.settings import ceil_div, fits_broadcast, rows_per_task
from windrow.sources.workspace import checkpointed, stage_to_parquet

_MATCH_TYPE = "struct<distance: double, token_id: bigint, vec: array<double>>"
_LEAF_SIZE = 32
_MAX_CELLS = 1 << 14
_SAMPLES_PER_CELL = 32


def build_index(vocabulary: Vocabulary, dim: int) -> BroadcastIndex | CellIndex:
    """Index the vocabulary's finite vectors, deduplicating them by keeping the smallest token id."""
    finite_vectors = vocabulary.vectors.filter(is_finite("vec"))
    candidates = finite_vectors.groupBy("vec").agg(F.min("token_id").alias("token_id"))
    if vocabulary.is_small:
        return BroadcastIndex(candidates, dim)
    candidates = checkpointed(candidates)
    can_broadcast = fits_broadcast(
        candidates.sparkSession, _estimate_index_bytes(candidates.count(), dim)
    )
    return (
        BroadcastIndex(candidates, dim) if can_broadcast else CellIndex(candidates, dim)
    )


def _estimate_index_bytes(n_candidates: int, dim: int) -> int:
    """Bound the size of the ``_build_index_arrays`` result, which is smaller than a hash table of the same vectors."""
    n_leaves = ceil_div(2 * n_candidates, _LEAF_SIZE)
    return VALUE_BYTES * (
        2 * n_candidates + (n_candidates + n_leaves) * (dim + 1) + 4 * n_leaves * dim
    )


def _build_index_arrays(candidates: pa.Table, dim: int) -> tuple[np.ndarray, ...]:
    """Return the ids (sorted so ties resolve to the smallest), their leaf positions, the leaf values and the tree."""
    sorted_candidates = candidates.sort_by("token_id")
    vectors = to_matrix(sorted_candidates["vec"], dim)
    tree = BoxTree.build(vectors, vectors, _LEAF_SIZE)
    leaf_positions = np.empty(len(vectors), np.int64)
    leaf_positions[tree.members.ravel()] = np.arange(tree.members.size)
    return (
        sorted_candidates["token_id"].to_numpy(),
        leaf_positions,
        tree.by_leaf(vectors),
        *tree,
    )


def _find_nearest(index_arrays: Sequence[np.ndarray], points: pa.Array) -> pa.Array:
    ids, leaf_positions, leaf_values, *tree = index_arrays
    dim = len(leaf_values)
    match_indices, distances = nearest_items_by_leaf(
        BoxTree(*tree), leaf_values, to_matrix(points, dim)
    )
    vectors = leaf_values.reshape(dim, -1)[:, leaf_positions[match_indices]].T
    columns = {
        "distance": distances,
        "token_id": ids[match_indices],
        "vec": to_lists(vectors),
    }
    return pa.record_batch(columns).to_struct_array()


def _empty_matches(rows: DataFrame) -> DataFrame:
    return rows.limit(0).withColumn("match", lit(None).cast(_MATCH_TYPE))


def _prune_match_fields(matches: DataFrame, with_vec: bool) -> DataFrame:
    return (
        matches
        if with_vec
        else matches.withColumn("match", col("match").dropFields("vec"))
    )


class BroadcastIndex:
    """A broadcast k-d tree. The caller must check that the candidates fit the broadcast limit."""

    def __init__(self, candidates: DataFrame, dim: int) -> None:
        table = candidates.toArrow()
        self._shared = (
            candidates.sparkSession.sparkContext.broadcast(
                _build_index_arrays(table, dim)
            )
            if len(table)
            else None
        )

    def nearest(
        self,
        rows: DataFrame,
        point: Column,
        key_cols: Sequence[str],
        with_vec: bool = True,
    ) -> DataFrame:
        """Return ``key_cols``, which must uniquely identify a row, and the nearest candidate as ``match``.

        The match contains ``distance``, ``token_id`` and, if ``with_vec`` is set, ``vec``. Ties resolve to the
        smallest id. An empty index returns no rows.
        """
        broadcast_arrays = self._shared
        if broadcast_arrays is None:
            return _prune_match_fields(_empty_matches(rows.select(*key_cols)), with_vec)

        def find_matches(points: pa.Array) -> pa.Array:
            return _find_nearest(broadcast_arrays.value, points)

        return _prune_match_fields(
            rows.select(
                *key_cols, arrow_udf(find_matches, _MATCH_TYPE)(point).alias("match")
            ),
            with_vec,
        )


class CellIndex:
    """A spatially partitioned index for any number of materialized candidates.

    Only a bounded sample and one bounding box per cell are collected to the driver.
    """

    def __init__(self, candidates: DataFrame, dim: int) -> None:
        self._dim = dim
        self._rows_per_task = rows_per_task(candidates.sparkSession)
        self._n_candidates = candidates.count()
        if self._n_candidates == 0:
            return
        n_samples = _SAMPLES_PER_CELL * min(
            _MAX_CELLS, ceil_div(self._n_candidates, self._rows_per_task)
        )
        oversampled = candidates.sample(
            min(1.0, 2 * n_samples / self._n_candidates), seed=0
        )
        sample = to_matrix(
            oversampled.orderBy(xxhash64("token_id")).limit(n_samples).toArrow()["vec"],
            dim,
        )
        partition_tree = BoxTree.build(sample, sample, _SAMPLES_PER_CELL)

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(partition_tree.home_leaves(to_matrix(vectors, dim)))

        self._candidates = checkpointed(
            candidates.withColumn("_cell", arrow_udf(assign_cells, "bigint")("vec"))
        )
        corners = {
            corner: expr(
                f"array({', '.join(f'{corner}(vec[{axis}])' for axis in range(dim))})"
            ).alias(corner)
            for corner in ("min", "max")
        }
        boxes = (
            self._candidates.groupBy("_cell")
            .agg(*corners.values())
            .toArrow()
            .sort_by("_cell")
        )
        self._boxes = BoxTree.build(
            *(to_matrix(boxes[corner], dim) for corner in corners), leaf_size=1
        )
        self._leaf_cells = boxes["_cell"].to_numpy()[self._boxes.members[:, 0]]

    def nearest(
        self,
        rows: DataFrame,
        point: Column,
        key_cols: Sequence[str],
        with_vec: bool = True,
    ) -> DataFrame:
        """See ``BroadcastIndex.nearest``. A query with no other cell in its search radius is shuffled only once."""
        if self._n_candidates == 0:
            return _prune_match_fields(_empty_matches(rows.select(*key_cols)), with_vec)
        boxes = self._boxes
        leaf_cells = self._leaf_cells
        dim = self._dim

        def find_home_cells(points: pa.Array) -> pa.Array:
            return pa.array(leaf_cells[boxes.home_leaves(to_matrix(points, dim))])

        def find_cells_within(points: pa.Array, radii: pa.Array) -> pa.Array:
            # Round up: squaring a square root can fall just below the original value and miss a tie on a cell boundary.
            squared_radii = np.square(np.nextafter(np.asarray(radii), np.inf))
            pair_batches = boxes.leaves_within(to_matrix(points, dim), squared_radii)
            point_indices, leaves = np.hstack(
                [np.empty((2, 0), np.int64), *map(np.stack, pair_batches)]
            )
            offsets = np.concatenate(
                [[0], np.cumsum(np.bincount(point_indices, minlength=len(points)))]
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), leaf_cells[leaves[np.argsort(point_indices)]]
            )

        points = rows.select(*key_cols, point.alias("_point"))
        home_queries = stage_to_parquet(
            points.withColumn("_cell", arrow_udf(find_home_cells, "bigint")("_point"))
        )
        nearby_cells = arrow_udf(find_cells_within, "array<bigint>")(
            "_point", "match.distance"
        )
        first_pass = self._search(home_queries).withColumn(
            "_others", array_except(nearby_cells, array("_cell"))
        )
        has_other_cells = size("_others") > 0
        home_matches = stage_to_parquet(
            _prune_match_fields(first_pass, with_vec).withColumn(
                "_point", when(has_other_cells, col("_point"))
            )
        )
        nearby_queries = home_matches.selectExpr(
            *key_cols, "_point", "match.distance AS _reach", "explode(_others) AS _cell"
        )
        nearby_matches = _prune_match_fields(
            self._search(nearby_queries).filter("match.distance <= _reach"), with_vec
        )
        candidate_matches = (
            home_matches.filter(has_other_cells)
            .select(*key_cols, "match")
            .unionByName(nearby_matches.select(*key_cols, "match"))
        )
        best_matches = candidate_matches.groupBy(*key_cols).agg(
            F.min("match").alias("match")
        )
        return (
            home_matches.filter(~has_other_cells)
            .select(*key_cols, "match")
            .unionByName(best_matches)
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        """Match each materialized query within its ``_cell``. Skewed cells are salted to limit queries per task."""
        dim = self._dim
        n_copies = ceil(count("*") / self._rows_per_task).alias("_n_copies")
        replica_counts = broadcast(queries.groupBy("_cell").agg(n_copies))
        salt = pmod(xxhash64(*queries.columns), col("_n_copies"))
        salted_queries = queries.join(replica_counts, "_cell").select(
            *queries.columns, salt.alias("_copy")
        )
        replicas = self._candidates.join(replica_counts, "_cell").selectExpr(
            "_cell AS cell",
            "explode(sequence(0L, _n_copies - 1)) AS copy",
            "token_id",
            "vec",
        )

        def search_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            match = _find_nearest(
                _build_index_arrays(candidates, dim), cell_queries["_point"]
            )
            return cell_queries.drop_columns("_copy").append_column("match", match)

        schema = _empty_matches(salted_queries.drop("_copy")).schema
        return (
            salted_queries.groupBy("_cell", "_copy")
            .cogroup(replicas.groupBy("cell", "copy"))
            .applyInArrow(search_cell, schema)
        )

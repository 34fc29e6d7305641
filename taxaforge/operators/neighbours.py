"""A k-nearest-neighbour join over Voronoi cells (after Lu, Shen, Chen and Ooi, 2012).

Points are partitioned into cells around randomly sampled pivots. Distances are computed in tiles
of bounded size, and each tile emits at most k points per query, so the full set of pairs is never
shuffled. Cells are bucketed into sections, and a query is replicated once per section that
contains a cell it needs to search.

An exact query first searches its home cell, which bounds the distance to its k-th neighbour, and
then every cell whose boundary lies within that radius. In high dimensions this covers most cells.

An approximate query probes the small cells of its nearest pivots, so its cost grows roughly with
the square root of the point count. The number of probes needed for the target recall is estimated
first, from a bounded sample of queries whose true neighbours are found by brute force.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_matrix
from taxaforge.functions.numeric import (
    ceil_div,
    explode_range,
    hash_bucket,
    hash_uniform,
)
from taxaforge.operators.joins import LookupTable, cogroup
from taxaforge.workspace import (
    checkpoint,
    checkpoint_and_measure,
    run_concurrently,
    ship_package,
)

EXACT = 1.0
APPROXIMATE = 0.96

MIN_CELL_POINTS = 256
MAX_CELL_POINTS = 4096
CELLS_WANTED = 5
MAX_PIVOTS = 32_768
TILE_ROWS = 8192
SECTIONS_WANTED = 12
# Approximate upper bound on the number of vector elements in one section of points.
SECTION_VALUES = 2**21
PROBED_CELL_POINTS = 32
MIN_PROBES = 20
RECALL_QUERIES = 200

_DISTANCES_AT_ONCE = 2**21
_SLICE_ROWS = 512
_ROUNDING_SLACK = 1e-10
# Squared values between this and its reciprocal neither overflow nor underflow in float32.
_SINGLE_RANGE = 1e30
_QUERY = ["group", "id"]
_SECTION = ["group", "section"]
_ROUTES = "routes array<array<int>>"
_FOUND = "group string, id string, neighbour_id string, neighbour_label string, squared double"


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, recall: float = EXACT
) -> DataFrame:
    """Return the ``k`` points nearest to each query within its ``group``, by Euclidean distance.

    Both inputs have a string ``group``, a string ``id`` and ``values``; points also have a
    ``label``. The result has one row per query and 1-based ``neighbour_no``, with ``neighbour_id``,
    ``neighbour_label`` and ``distance``. Ties are broken by the smaller id. With ``recall`` below
    1, roughly that fraction of the true neighbours is found, or more.
    """
    ship_package(points.sparkSession)
    # Keep at most k duplicates of a vector: no query can use more, and they would skew one cell.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("group", "values").orderBy("id")
    )
    capped_points = points.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k
    )
    rows = checkpoint(
        capped_points.select(
            *_QUERY, "values", "label", F.lit(True).alias("is_point")
        ).unionByName(
            queries.select(*_QUERY, "values", F.lit(False).alias("is_point")),
            allowMissingColumns=True,
        )
    )
    index = _PivotSamples(rows, is_exact=recall >= EXACT)
    rows = index.sizes.onto(rows).select(*rows.columns, "n_sections")
    if index.is_empty:
        assigned = rows.withColumn("cell", F.lit(0))
        candidates = _search_cells(
            _route_to_home_cell(assigned.where("NOT is_point")),
            assigned.where("is_point"),
            k,
        )
    else:
        candidates = (
            _search_exact(rows, index, k)
            if recall >= EXACT
            else _search_approximate(rows, index, k, recall)
        )
    return (
        _keep_k_nearest(candidates, k)
        .withColumn("distance", F.sqrt("squared"))
        .drop("squared")
    )


def _route_to_home_cell(seekers: DataFrame) -> DataFrame:
    return seekers.withColumns(
        {"routes": F.array(F.array("cell")), "limit": F.lit(np.inf)}
    )


def _search_exact(rows: DataFrame, index: _PivotSamples, k: int) -> DataFrame:
    assigned = checkpoint(index.add_column(rows, _assign_home_cells, "cell int"))
    points = assigned.where("is_point")
    queries = assigned.where("NOT is_point")
    home_neighbours = checkpoint(
        _keep_k_nearest(_search_cells(_route_to_home_cell(queries), points, k), k)
    )
    limits = home_neighbours.where(F.col("neighbour_no") == k).select(
        *_QUERY, "squared"
    )
    bounded_queries = queries.join(limits, _QUERY, "left").select(
        *_QUERY,
        "values",
        "cell",
        "n_sections",
        F.coalesce("squared", F.lit(np.inf)).alias("limit"),
    )
    routed_queries = checkpoint(
        index.add_column(bounded_queries, _route_to_cells_within_radius, _ROUTES)
    )
    return _search_cells(routed_queries, points, k).unionByName(
        home_neighbours.drop("neighbour_no")
    )


def _search_approximate(
    rows: DataFrame, index: _PivotSamples, k: int, recall: float
) -> DataFrame:
    points = rows.where("is_point")
    queries = rows.where("NOT is_point").drop("label", "is_point")
    schema = "group string, id long, neighbour_id string, squared double, n_probes long"
    true_neighbours = _keep_k_nearest(
        index.consult(points, partial(_compute_required_probes, k), schema), k
    )
    required_probes = F.ceil(F.percentile("n_probes", recall)).alias("n_probes")
    assigned_points, probe_counts = run_concurrently(
        rows.sparkSession,
        [
            lambda: checkpoint(
                index.add_column(points, _assign_home_cells, "cell int")
            ),
            lambda: LookupTable(
                true_neighbours.groupBy("group").agg(required_probes), ["group"]
            ),
        ],
    )
    n_probes = F.greatest("n_probes", F.lit(max(MIN_PROBES, k)))
    queries_with_probes = probe_counts.onto(queries, "left").withColumn(
        "n_probes", n_probes
    )
    routed_queries = checkpoint(
        index.add_column(queries_with_probes, _route_to_nearest_cells, _ROUTES)
    )
    return _search_cells(
        routed_queries.withColumn("limit", F.lit(np.inf)), assigned_points, k
    )


def majority_vote(neighbours: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent ``neighbour_label`` as ``predicted``; ties go to the smallest label.

    Also returns its ``n_votes``, the ``votes`` per label and the farthest neighbour's distance.
    """
    vote_counts = neighbours.groupBy(*keys, "neighbour_label").agg(
        F.count("*").cast("int").alias("n"), F.max("distance").alias("distance")
    )
    return vote_counts.groupBy(*keys).agg(
        F.min_by("neighbour_label", F.struct(-F.col("n"), "neighbour_label")).alias(
            "predicted"
        ),
        F.max("n").alias("n_votes"),
        F.map_from_entries(F.collect_list(F.struct("neighbour_label", "n"))).alias(
            "votes"
        ),
        F.max("distance").alias("kth_distance"),
    )


class _PivotSamples:
    """Bounded random samples of each group's points and queries. Small groups use a single cell."""

    def __init__(self, rows: DataFrame, is_exact: bool):
        target_section_rows = F.greatest(
            F.count_if("is_point") / SECTIONS_WANTED, F.lit(2 * MIN_CELL_POINTS)
        )
        n_sections = F.ceil(
            F.count_if("is_point") / F.least(target_section_rows, _max_section_rows())
        )
        self.sizes = LookupTable(
            rows.groupBy("group").agg(
                F.count_if("is_point").alias("n_points"),
                F.count_if(~F.col("is_point")).alias("n_queries"),
                ceil_div(F.count("*"), TILE_ROWS).alias("n_chunks"),
                F.greatest(n_sections, F.lit(1)).alias("n_sections"),
            ),
            ["group"],
        )
        n_points = F.col("n_points")
        is_point = F.col("is_point")
        uniform_hash = hash_uniform("id")
        if is_exact:
            # An exact search scans most cells anyway, so a few large cells perform better.
            target_cell_size = F.least(n_points / CELLS_WANTED, F.lit(MAX_CELL_POINTS))
            min_cell_size = MIN_CELL_POINTS
            min_cells = 2
            n_sampled = 0
        else:
            target_cell_size = F.sqrt(n_points) / 4
            min_cell_size = PROBED_CELL_POINTS
            min_cells = MIN_PROBES
            n_sampled = RECALL_QUERIES
        cell_size = F.greatest(
            F.lit(min_cell_size), target_cell_size, n_points / MAX_PIVOTS
        )
        is_sampled = F.when(is_point, uniform_hash * cell_size < 1).otherwise(
            uniform_hash * F.col("n_queries") < n_sampled
        )

        def collect_vectors(condition: Column) -> Column:
            return F.sort_array(F.collect_set(F.when(condition, F.col("values"))))

        samples = (
            self.sizes.onto(rows)
            .where((n_points > min_cells * cell_size) & is_sampled)
            .groupBy("group", "n_chunks")
            .agg(
                collect_vectors(is_point).alias("pivots"),
                collect_vectors(~is_point).alias("sample"),
            )
            .where(F.size("pivots") > 0)
        )
        self.pivots, metrics = checkpoint_and_measure(samples, n_groups=F.count("*"))
        self.is_empty = not metrics["n_groups"]

    def consult(
        self, rows: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk of rows with its group's pivots and sampled queries."""

        def apply_to_chunk(chunk: pa.Table, samples: pa.Table) -> pa.Table:
            if not len(chunk):
                return pa.table({})
            if not len(samples):
                return func(chunk, to_matrix(chunk["values"][:1]), np.empty((0, 0)))
            return func(
                chunk,
                *(to_matrix(samples[name][0].values) for name in ("pivots", "sample")),
            )

        chunks = self.sizes.onto(rows.drop("n_sections")).select(
            *rows.columns, hash_bucket(F.col("n_chunks"), "id").alias("chunk")
        )
        replicated_pivots = self.pivots.withColumn(
            "chunk", explode_range(F.col("n_chunks"))
        )
        return cogroup(chunks, replicated_pivots, ["group", "chunk"]).applyInArrow(
            apply_to_chunk, schema
        )

    def add_column(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Array],
        column_ddl: str,
    ) -> DataFrame:
        """Add the column defined by ``column_ddl``, computed from rows and their group's pivots."""

        def append_to_chunk(
            chunk: pa.Table, pivots: np.ndarray, _sample: np.ndarray
        ) -> pa.Table:
            arrays = [
                func(chunk[batch], pivots)
                for batch in _iter_row_slices(len(chunk), len(pivots))
            ]
            return chunk.drop(["chunk"]).append_column(
                column_ddl.split()[0], pa.chunked_array(arrays)
            )

        return self.consult(
            rows, append_to_chunk, f"{rows.schema.toNullable().toDDL()}, {column_ddl}"
        )


def _max_section_rows() -> Column:
    """Return an aggregate for the maximum rows per section, based on the length of ``values``."""
    return F.least(SECTION_VALUES / (F.max(F.size("values")) + 1), F.lit(8 * TILE_ROWS))


def _search_cells(seekers: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Search each query's routed cells for nearest points, splitting large sections into pages."""

    def search_tile(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(point_table):
            return pa.table({})
        point_table = point_table.sort_by("id")
        query_idx, point_idx, sq_dists = _find_nearest_in_cells(
            query_table, point_table, k
        )
        return pa.table(
            {
                "group": query_table["group"].take(query_idx),
                "id": query_table["id"].take(query_idx),
                "neighbour_id": point_table["id"].take(point_idx),
                "neighbour_label": point_table["label"].take(point_idx),
                "squared": sq_dists,
            }
        )

    seekers = seekers.withColumn("cells", F.explode("routes")).drop("routes")
    seekers = seekers.withColumn("section", F.get("cells", 0) % F.col("n_sections"))
    members = members.withColumn("section", F.col("cell") % F.col("n_sections"))
    page_rows = F.greatest(
        F.least(F.count("*"), 2 * _max_section_rows()), F.lit(TILE_ROWS)
    )
    page_counts = (
        members.groupBy(*_SECTION)
        .agg(
            page_rows.alias("page_rows"),
            F.ceil(F.count("*") / page_rows).alias("member_pages"),
        )
        .join(seekers.groupBy(*_SECTION).count(), _SECTION)
        .withColumn("seeker_pages", F.ceil(F.col("count") / F.col("page_rows")))
    )
    page_lookup = LookupTable(page_counts.drop("count", "page_rows"), _SECTION)
    n_query_pages = F.col("seeker_pages")
    n_point_pages = F.col("member_pages")
    tiled_queries = page_lookup.onto(seekers).select(
        *_SECTION,
        hash_bucket(n_query_pages, "id").alias("seeker_page"),
        explode_range(n_point_pages).alias("member_page"),
        "id",
        "values",
        "limit",
        "cells",
    )
    tiled_points = page_lookup.onto(members).select(
        *_SECTION,
        explode_range(n_query_pages).alias("seeker_page"),
        hash_bucket(n_point_pages, "id").alias("member_page"),
        "id",
        "values",
        "label",
        "cell",
    )
    tiles = cogroup(
        tiled_queries, tiled_points, [*_SECTION, "seeker_page", "member_page"]
    )
    return tiles.applyInArrow(search_tile, _FOUND)


def _find_nearest_in_cells(
    query_table: pa.Table, point_table: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``find_nearest_points`` on each query's ``cells``, pruning with the top k so far."""
    queries = to_matrix(query_table["values"])
    points = to_matrix(point_table["values"])
    limits = query_table["limit"].to_numpy()
    k = min(k, len(points))
    probe_query_idx = np.arange(len(query_table)).repeat(
        pc.list_value_length(query_table["cells"]).to_numpy()
    )
    probes_by_cell = _group_indices_by_value(
        pc.list_flatten(query_table["cells"]).to_numpy()
    )
    points_by_cell = _group_indices_by_value(point_table["cell"].to_numpy())
    best_dists = np.full((len(query_table), k), np.inf)
    best_idx = np.full((len(query_table), k), len(points))
    for cell in probes_by_cell.keys() & points_by_cell.keys():
        query_rows = probe_query_idx[probes_by_cell[cell]]
        point_rows = points_by_cell[cell]
        bounds = np.minimum(limits[query_rows], best_dists[query_rows, -1])
        query_idx, point_idx, sq_dists = find_nearest_points(
            queries[query_rows], points[point_rows], k, bounds
        )
        matched, inverse = np.unique_inverse(query_idx)
        query_rows = query_rows[matched]
        slots = (inverse, k + np.arange(len(inverse)) - inverse.searchsorted(inverse))
        merged_dists = np.hstack(
            [best_dists[query_rows], np.full((len(query_rows), k), np.inf)]
        )
        merged_idx = np.hstack(
            [best_idx[query_rows], np.full((len(query_rows), k), len(points))]
        )
        merged_dists[slots], merged_idx[slots] = sq_dists, point_rows[point_idx]
        top_k = (
            np.arange(len(query_rows))[:, None],
            np.lexsort((merged_idx, merged_dists))[:, :k],
        )
        best_dists[query_rows], best_idx[query_rows] = (
            merged_dists[top_k],
            merged_idx[top_k],
        )
    filled_slots = np.nonzero(best_idx < len(points))
    return filled_slots[0], best_idx[filled_slots], best_dists[filled_slots]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, stable=True)
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _build_routes(
    seekers: pa.Table, query_idx: np.ndarray, cells: np.ndarray
) -> pa.Array:
    """Group each query's cells by section, returning one list per non-empty section."""
    n_sections = seekers["n_sections"][0].as_py()
    route_keys = query_idx * n_sections + cells % n_sections
    order = np.argsort(route_keys, stable=True)
    starts = np.flatnonzero(np.diff(route_keys[order], prepend=-1))
    section_offsets = np.append(starts, len(cells)).astype("int32")
    query_offsets = query_idx[order[starts]].searchsorted(np.arange(len(seekers) + 1))
    cell_lists = pa.ListArray.from_arrays(section_offsets, cells[order].astype("int32"))
    return pa.ListArray.from_arrays(query_offsets.astype("int32"), cell_lists)


def _keep_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy(*_QUERY).orderBy("squared", "neighbour_id")
    ranked = candidates.withColumn("neighbour_no", F.row_number().over(by_distance))
    return ranked.where(F.col("neighbour_no") <= k)


def _iter_row_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    step = max(1, _DISTANCES_AT_ONCE // n_cols)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _make_distance_fn(
    points: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns squared distances to ``points`` and a per-query error bound.

    Appending the squared norms as two extra columns reduces this to a single matrix product.
    """
    point_sq_norms = (points * points).sum(axis=1)
    right = np.vstack([-2 * points.T, point_sq_norms, np.ones(len(points))])

    def compute_distances(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_sq_norms = (queries * queries).sum(axis=1)
        left = np.column_stack([queries, np.ones(len(queries)), query_sq_norms])
        return left @ right, _ROUNDING_SLACK * (query_sq_norms + point_sq_norms.max())

    return compute_distances


def _iter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int, limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted query and point index pairs that include each query's ``k`` nearest points."""
    if (
        bounded_pairs := _find_pairs_within_limits(queries, points, limits)
    ) is not None:
        yield bounded_pairs
        return
    distance_fn = _make_distance_fn(points)
    for batch in _iter_row_slices(len(queries), len(points)):
        approx_dists, error_bound = distance_fn(queries[batch])
        cutoff = limits[batch]
        if len(points) > k and np.isinf(cutoff).any():
            cutoff = np.minimum(
                cutoff, np.partition(approx_dists, k - 1, axis=1)[:, k - 1]
            )
        candidates = np.flatnonzero(approx_dists <= (cutoff + 2 * error_bound)[:, None])
        yield np.divmod(candidates + batch.start * len(points), len(points))


def _find_pairs_within_limits(
    queries: np.ndarray, points: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return all pairs that may lie within the limits, or None if those are infinite or too loose.

    Products are computed in float32, in blocks that fit in the CPU cache. Norms are underestimated
    by more than the maximum rounding error, so no pair within its limit is missed.
    """
    if not np.isfinite(limits).all():
        return None
    centroid = points.mean(axis=0)
    tolerance = 4 * (points.shape[1] + 8) * float(np.finfo("f4").eps)
    queries, points = queries - centroid, points - centroid
    query_sq_norms, point_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (queries, points)
    )
    if (
        not query_sq_norms.max(initial=0) + point_sq_norms.max() + limits.max(initial=0)
        < _SINGLE_RANGE
    ):
        return None
    margins = (
        (1 - tolerance) * query_sq_norms - (1 + tolerance) * limits - 1 / _SINGLE_RANGE
    )
    left = np.hstack(
        [queries, np.ones((len(query_sq_norms), 1)), margins[:, None]], dtype="f4"
    )
    right = np.hstack(
        [
            -2 * points,
            (1 - tolerance) * point_sq_norms[:, None],
            np.ones((len(points), 1)),
        ]
    )
    right = right.astype("f4")
    pairs = [np.empty(0, int)]
    n_pairs = 0
    for query_start, point_start in product(
        range(0, len(left), _SLICE_ROWS), range(0, len(right), _SLICE_ROWS)
    ):
        excess = (
            left[query_start : query_start + _SLICE_ROWS]
            @ right[point_start : point_start + _SLICE_ROWS].T
        )
        query_idx, point_idx = np.divmod(np.flatnonzero(excess <= 0), excess.shape[1])
        pairs.append((query_start + query_idx) * len(points) + point_start + point_idx)
        if (n_pairs := n_pairs + len(query_idx)) > _DISTANCES_AT_ONCE:
            return None
    return np.divmod(np.sort(np.concatenate(pairs)), len(points))


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and squared distances of each query's ``k`` neighbours.

    Points beyond a query's squared distance limit are excluded. A matrix product selects the
    candidates, whose distances are then recomputed by subtraction so that equal ones tie exactly.
    """
    results = []
    for query_idx, point_idx in _iter_candidate_pairs(queries, points, k, limits):
        sq_dists = np.empty(len(query_idx))
        for batch in _iter_row_slices(len(sq_dists), points.shape[1] + 1):
            sq_dists[batch] = (
                (queries[query_idx[batch]] - points[point_idx[batch]]) ** 2
            ).sum(1)
        order = np.lexsort((sq_dists, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append((query_idx[top_k], point_idx[top_k], sq_dists[top_k]))
    return tuple(np.concatenate(column) for column in zip(*results))


def _assign_home_cells(rows: pa.Table, pivots: np.ndarray) -> pa.Array:
    distances, _ = _make_distance_fn(pivots)(to_matrix(rows["values"]))
    return pa.array(distances.argmin(axis=1), pa.int32())


def _route_to_nearest_cells(seekers: pa.Table, pivots: np.ndarray) -> pa.Array:
    n_probes = min(seekers["n_probes"][0].as_py(), len(pivots))
    distances, _ = _make_distance_fn(pivots)(to_matrix(seekers["values"]))
    cells = np.argpartition(distances, n_probes - 1)[:, :n_probes]
    return _build_routes(
        seekers, np.arange(len(seekers)).repeat(n_probes), cells.ravel()
    )


def _compute_required_probes(
    k: int, points: pa.Table, pivots: np.ndarray, sample: np.ndarray
) -> pa.Table:
    """Return each sampled query's nearest points and the number of probes needed to find each."""
    if not len(sample):
        return pa.table({})
    points = points.sort_by("id")
    no_limits = np.full(len(sample), np.inf)
    query_idx, point_idx, sq_dists = find_nearest_points(
        sample, to_matrix(points["values"]), k, no_limits
    )
    neighbours = points.take(point_idx)
    cells = [
        _assign_home_cells(neighbours[batch], pivots)
        for batch in _iter_row_slices(len(neighbours), len(pivots))
    ]
    pivot_ranks = _make_distance_fn(pivots)(sample)[0].argsort().argsort()
    return pa.table(
        {
            "group": neighbours["group"],
            "id": query_idx,
            "neighbour_id": neighbours["id"],
            "squared": sq_dists,
            "n_probes": pivot_ranks[query_idx, np.concatenate(cells)] + 1,
        }
    )


def _route_to_cells_within_radius(seekers: pa.Table, pivots: np.ndarray) -> pa.Array:
    """Route each query to the other cells whose boundary (the pivots' bisector) is in range."""
    home_idx = (np.arange(len(seekers)), seekers["cell"].to_numpy())
    distance_fn = _make_distance_fn(pivots)
    distances, error_bound = distance_fn(to_matrix(seekers["values"]))
    pivot_sq_dists, pivot_error_bound = distance_fn(pivots[home_idx[1]])
    pivot_dists = np.sqrt(
        np.maximum(pivot_sq_dists + pivot_error_bound[:, None], np.finfo(float).tiny)
    )
    boundary_dists = (distances - (distances[home_idx] + error_bound)[:, None]) / (
        2 * pivot_dists
    )
    within_radius = boundary_dists <= np.sqrt(seekers["limit"].to_numpy())[:, None]
    within_radius[home_idx] = False
    return _build_routes(seekers, *np.nonzero(within_radius))

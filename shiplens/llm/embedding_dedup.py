"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order (Chávez, Figueroa
and Navarro, 2008). Each vector is added to the inverted lists of its nearest pivots. Two vectors in
the same list form a candidate pair if they share enough nearest pivots, and cosine similarity is
computed only for candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shiplens.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    run_starts,
    to_list_array,
)
from shiplens.llm.components import components, find_component_roots
from shiplens.llm.frames import Workspace, column, materialize
from shiplens.operators.frames import union_all
from shiplens.operators.joins import lookup_join

_ROWS_PER_TASK = 20_000
_MAX_MATMUL_CELLS = 1 << 21

# Each vector is shuffled to all of its inverted lists, so process them in passes to cap disk usage.
_NUM_PASSES = 4


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are chosen from a sample of 8 * sqrt(n) of the n vectors, capped at ``max_pivots``.
    A vector's signature is its ``described_by`` nearest pivots in order, and it is indexed under
    the first ``filed_under``. Candidate pairs have at least ``shared`` signature pivots in common.
    Each inverted list is split into blocks of about ``block_rows`` rows, and each pair of blocks
    (a tile) is a unit of work.
    """

    max_pivots: int = 16_384
    described_by: int = 24
    filed_under: int = 12
    shared: int = 5
    block_rows: int = 1000


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``threshold`` in each ``within`` group.

    Every vector is indexed, and every match is verified in double precision. The index may miss a
    match near the threshold, but never misses exact duplicates.

    Returns one row per input row: the integer id, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that is its own id). A row has no matches if its id, ``within`` value or vector is null, or if
    the vector is empty, all zeros or has a null or non-finite element. Vectors of different
    dimensions never match. Repeated rows are treated like any other exact duplicates. Other columns
    are ignored, and empty input produces empty output.
    """
    vector = col("vector")
    group = column(within) if within else lit(0)
    input_df = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
        group.alias("group"),
    )
    is_valid = (
        col("id").isNotNull() & col("group").isNotNull() & _is_finite_nonzero(vector)
    )
    # Deduplicate identical vectors by a 128-bit hash so that each is indexed only once.
    dedup_key = struct(
        *[xxhash64(lit(salt), "group", vector).alias(salt) for salt in "ab"]
    )
    input_df = input_df.withColumn("copy", when(is_valid, dedup_key))
    with Workspace(vectors.sparkSession) as workspace:
        distinct_df = workspace.store(
            input_df.filter(is_valid)
            .groupBy("copy", xxhash64("group", array_size(vector)).alias("shelf"))
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                F.first(vector).alias("vector"),
            )
            .withColumn("row", monotonically_increasing_id())
        )
        pivots = _choose_pivots(distinct_df, index, threshold)
        indexed_df = workspace.store(
            distinct_df.drop("copy").withColumn(
                "nearest", _nearest_pivots(pivots, index)(vector)
            )
        )
        matches_df = _find_similar_vectors(indexed_df, index, threshold, workspace)
        edges_df = (
            matches_df.filter("id != root").select("id", "root").toDF("left", "right")
        )
        degrees_df = matches_df.groupBy("row").agg(F.sum("links").alias("links"))
        results_df = (
            distinct_df.join(degrees_df, "row", "left")
            .join(components(edges_df, workspace), "id", "left")
            .select(
                "copy",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                coalesce("component", "id").alias("component"),
            )
        )
        component = coalesce("component", "id")
        return materialize(
            lookup_join(
                input_df.select("id", "copy"), results_df, "copy", "left"
            ).select(
                col("id").alias(id_column),
                zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    values, offsets = from_list_array(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _l2_normalize(values[offsets[rows, None] + np.arange(dim)])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _choose_pivots(
    distinct_df: DataFrame, index: PivotIndex, threshold: float
) -> Broadcast:
    """Sample and broadcast pivots, keyed by dimension, at least twice the threshold angle apart.

    Closer pivots would be ranked by noise, so near duplicates would no longer agree on them.
    """
    sample_size = min(index.max_pivots, math.ceil(8 * math.sqrt(distinct_df.count())))
    sample = (
        distinct_df.orderBy("copy")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    max_similarity = math.cos(2 * math.acos(max(threshold, 0)))
    pivots = {}
    for _, points in _group_by_dimension(sample):
        is_eligible = np.ones(len(points), bool)
        for i, point in enumerate(points):
            if is_eligible[i]:
                is_eligible[i + 1 :] &= points[i + 1 :] @ point < max_similarity
        pivots[points.shape[1]] = points[is_eligible].astype(np.float32)
    return distinct_df.sparkSession.sparkContext.broadcast(pivots)


def _nearest_pivots(pivots: Broadcast, index: PivotIndex) -> Callable[[Column], Column]:
    """Return a UDF that maps each vector to the ids of its nearest pivots, nearest first."""

    def rank_pivots(vectors: pa.Array) -> pa.Array:
        # Vectors whose dimension has no pivots all fall back to inverted list 0.
        ranked = np.full((len(vectors), index.described_by), -1, np.int32)
        ranked[:, 0] = 0
        for rows, points in _group_by_dimension(vectors):
            if (pivot_matrix := pivots.value.get(points.shape[1])) is None:
                continue
            k = min(index.described_by, len(pivot_matrix))
            step = max(1, _MAX_MATMUL_CELLS // len(pivot_matrix))
            for start in range(0, len(rows), step):
                distances = -(
                    points[start : start + step].astype(np.float32) @ pivot_matrix.T
                )
                top_k = np.argpartition(distances, k - 1)[:, :k]
                order = np.take_along_axis(distances, top_k, 1).argsort()
                ranked[rows[start : start + step], :k] = np.take_along_axis(
                    top_k, order, 1
                )
        return to_list_array(
            ranked[ranked >= 0], sizes_to_offsets((ranked >= 0).sum(axis=1))
        )

    return arrow_udf(rank_pivots, "array<int>")


def _find_similar_vectors(
    indexed_df: DataFrame, index: PivotIndex, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return the match count (``links``) and min component id (``root``) per tile and ``row``.

    Rows with no match in a tile are omitted for that tile.
    """
    postings = indexed_df.withColumn(
        "pivot", explode(F.slice("nearest", 1, index.filed_under))
    )
    list_sizes = workspace.store(
        postings.groupBy("shelf", "pivot")
        .count()
        .filter(col("count") > 1)
        .withColumn("blocks", ceil(col("count") / index.block_rows))
    )
    tile_rows = list_sizes.agg(F.sum(col("count") * col("blocks"))).first()[0] or 0
    num_tasks = tile_rows // _NUM_PASSES // _ROWS_PER_TASK + 1

    def compare_tiles(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, index, threshold)

    def run_pass(pass_id: int) -> DataFrame:
        dfs = [
            df.filter(col("pivot") % _NUM_PASSES == pass_id)
            for df in (postings, list_sizes)
        ]
        return (
            _replicate_to_tiles(*dfs)
            .withColumn("task", pmod("tile", lit(num_tasks)))
            .groupBy("task")
            .applyInArrow(compare_tiles, "row long, id long, root long, links long")
        )

    return union_all(
        workspace.store(run_pass(pass_id)) for pass_id in range(_NUM_PASSES)
    )


def _replicate_to_tiles(postings: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Replicate each posting to every ``tile`` (block pair in its list) that includes its block."""
    return (
        lookup_join(postings, list_sizes, ["shelf", "pivot"])
        .withColumn("block", pmod(xxhash64("row"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("first", least("block", "partner"))
        .withColumn("second", greatest("block", "partner"))
        .withColumn("tile", xxhash64("shelf", "pivot", "first", "second"))
        .drop("shelf", "count", "blocks", "partner")
    )


def _compare_tiles(table: pa.Table, index: PivotIndex, threshold: float) -> pa.Table:
    table = table.sort_by([("tile", "ascending"), ("id", "ascending")])
    ids, copies, pivot, block, first, second = (
        table[name].to_numpy()
        for name in ("id", "copies", "pivot", "block", "first", "second")
    )
    values, value_offsets = from_list_array(table["vector"])
    pivot_ids, pivot_offsets = from_list_array(table["nearest"])
    roots = ids.copy()
    degrees = np.zeros(len(ids), np.int64)
    for start, stop in pairwise([*run_starts(table["tile"].to_numpy()), len(ids)]):
        size = stop - start
        signatures = pivot_ids[pivot_offsets[start] : pivot_offsets[stop]].reshape(
            size, -1
        )
        sides = [
            np.flatnonzero(block[start:stop] == side[start]) for side in (first, second)
        ]
        candidates = _candidates(signatures, *sides, pivot[start], index)
        if first[start] == second[start]:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            continue
        points = _l2_normalize(
            values[value_offsets[start] : value_offsets[stop]].reshape(size, -1)
        )
        left, right = _verified(points, *sides, candidates, threshold)
        np.add.at(degrees, start + left, copies[start + right])
        np.add.at(degrees, start + right, copies[start + left])
        roots[start:stop] = ids[start + find_component_roots(size, left, right)]
    result = pa.table({"row": table["row"], "id": ids, "root": roots, "links": degrees})
    return result.filter(degrees > 0)


def _candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    index: PivotIndex,
) -> np.ndarray:
    """Return a mask of pairs that share enough pivots and no lower-numbered inverted list."""
    pivots, inverse = np.unique(signatures, return_inverse=True)
    is_earlier = (np.arange(signatures.shape[1]) < index.filed_under) & (
        signatures < pivot
    )
    has_pivot, in_earlier_list = np.zeros((2, len(pivots), len(right)), bool)
    indices = inverse[right], np.arange(len(right))[:, None]
    has_pivot[indices], in_earlier_list[indices] = True, is_earlier[right]
    shared_counts = has_pivot[inverse[left]].sum(axis=1, dtype=np.int16)
    shares_earlier_list = (
        in_earlier_list[inverse[left]] & is_earlier[left][:, :, None]
    ).any(axis=1)
    return (
        shared_counts >= min(index.shared, signatures.shape[1])
    ) & ~shares_earlier_list


def _verified(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that meet ``threshold``, using one matmul over candidate rows."""
    left_idx = np.flatnonzero(candidates.any(axis=1))
    right_idx = np.flatnonzero(candidates.any(axis=0))
    left, right = left[left_idx], right[right_idx]
    is_similar = points[left] @ points[right].T >= threshold
    rows, columns = np.nonzero(is_similar & candidates[np.ix_(left_idx, right_idx)])
    return left[rows], right[columns]

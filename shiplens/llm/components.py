"""Connected components of a graph given as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shiplens.llm.frames import Workspace
from shiplens.operators.graphs import connected_components
from shiplens.sources.scratch import short_lived_spills

EDGES_PER_TASK = 1_000_000


def components(
    links: DataFrame, workspace: Workspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node ``id`` with the smallest id in its connected component.

    ``links`` is a materialized edge list with columns ``left`` and ``right``. It is hashed into
    buckets of about ``links_per_task`` edges, regardless of node degree, and each bucket is reduced
    to star graphs. These local components are then merged across buckets by graph contraction.
    """
    num_buckets = links.count() // links_per_task + 1
    bucket = pmod(xxhash64("left", "right"), lit(num_buckets))
    local_components = workspace.store(
        links.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(_compute_local_components, "id long, component long")
    )
    if num_buckets == 1:
        return local_components
    with short_lived_spills(links.sparkSession):
        merged = connected_components(local_components.toDF("left", "right"))
        return workspace.store(merged.toDF("id", "component"))


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(node_ids), *np.split(node_indices, 2))
    return pa.table({"id": node_ids, "component": node_ids[roots]})


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``0 .. num_nodes - 1``, return the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots

"""Operations on undirected graphs, stored as edge lists with ``left`` and ``right`` columns."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shiplens.operators.frames import explode_records
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import spill


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    left, right = col("left"), col("right")
    endpoints = explode_records(
        [{"left": left, "right": right}, {"left": right, "right": left}]
    )
    return edges.select(endpoints, *edges.drop("left", "right").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with the smallest node ID in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a leader, the node with the lowest hash among itself and its neighbours, producing a
    smaller graph. The number of iterations is logarithmic in the component size, even for a long
    chain, and no task ever holds a node's full adjacency list.
    """
    leader_mappings = []
    for seed in count():
        leader_mappings.append(spill(_choose_leaders(edges, seed)))
        edges = spill(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    # Each component is identified by its final (depth, leader). Propagate that root back through
    # the mappings to the original nodes.
    roots = None
    for depth, leaders in reversed(list(enumerate(leader_mappings))):
        root = struct(lit(depth).alias("depth"), "leader")
        if roots is not None:
            leaders = lookup_join(
                leaders, roots.toDF("leader", "root"), "leader", "left"
            )
            root = coalesce("root", root)
        roots = leaders.select("node", root.alias("root"))
    roots = spill(roots)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "root").select("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    left, right = (
        struct(xxhash64(lit(seed), side).alias("draw"), col(side).alias("leader"))
        for side in ("left", "right")
    )
    return (
        edges.withColumn("node", explode(array("left", "right")))
        .groupBy("node")
        .agg(F.min(least(left, right))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = lookup_join(edges, leaders.toDF(side, f"{side}_leader"), side)
    leader_cols = ("left_leader", "right_leader")
    contracted = edges.select(
        least(*leader_cols).alias("left"), greatest(*leader_cols).alias("right")
    )
    return contracted.filter(col("left") < col("right")).distinct()

"""Estimate the effects of two crossed factors of arbitrary cardinality.

Given the effects ``b`` of the second factor, each effect of the first is a weighted mean over its
own rows. Substitution yields the linear system ``diagonal * b - coupling(b) = residual``.

The input is aggregated into *cells*: one row per combination of a ``level`` of the first factor and
a ``nuisance`` level of the second. Each cell holds the ``count`` and ``total`` of its values and
its weight (``share``) in the level's mean.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from shiplens.operators.frames import create_literal_df
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import spill

_TOLERANCE = 1e-9


def fit_two_way_effects(
    df: DataFrame,
    factor_col: str,
    nuisance_col: str,
    value_col: str,
    penalty: float,
    max_direct: int = 100,
) -> DataFrame:
    """Fit ``value = mean + a[factor] + b[nuisance]`` by ridge regression.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects. Returns
    ``row_count``, ``raw_mean`` and ``adjusted_mean`` (``mean + a``) for each level of
    ``factor_col``. Null is treated as its own level.

    With up to ``max_direct`` nuisance levels, the system matrix is built in one pass and solved
    directly. Larger systems are solved iteratively, with no matrix or vector sent to the driver.
    """
    if penalty <= 0:
        raise ValueError("The effects are only unique with a positive penalty")
    count = col("count")
    total = col("total")
    level_count = col("level_count")
    cells = df.groupBy(
        col(factor_col).alias("level"), col(nuisance_col).alias("nuisance")
    ).agg(F.count(value_col).alias("count"), F.sum(value_col).alias("total"))
    level_totals = cells.groupBy("level").agg(
        F.sum(count).alias("level_count"), F.sum(total).alias("level_total")
    )
    cells = spill(
        lookup_join(cells, level_totals, "level", nulls_match=True)
    ).withColumn("share", count / (level_count + penalty))
    mean = cells.agg(zeroifnull(try_divide(F.sum(total), F.sum(count)))).first()[0]
    centered_level_total = col("level_total") - mean * level_count
    system = cells.groupBy("nuisance").agg(
        (F.sum(count) + penalty).alias("diagonal"),
        F.sum(total - mean * count - col("share") * centered_level_total).alias(
            "residual"
        ),
    )
    equations = system.take(max_direct + 1)
    if len(equations) <= max_direct:
        solution = _solve_directly(cells, equations)
    else:
        solution = _solve_conjugate_gradient(cells, system)

    residual_sum = F.sum(total - count * (mean + col("entry")))
    return (
        lookup_join(cells, solution, "nuisance", nulls_match=True)
        .groupBy(col("level").alias(factor_col))
        .agg(
            F.sum(count).alias("row_count"),
            (F.sum(total) / F.sum(count)).alias("raw_mean"),
            (mean + residual_sum / (F.sum(count) + penalty)).alias("adjusted_mean"),
        )
    )


def _solve_directly(cells: DataFrame, equations: list[Row]) -> DataFrame:
    """Solve the system on the driver and return each nuisance level's effect as ``entry``.

    Each level has at most one cell per equation, which bounds the size of the collected lists.
    """
    couplings = (
        cells.groupBy("level")
        .agg(collect_list(struct("nuisance", "count", "share")).alias("cells"))
        .withColumn("row", explode("cells"))
        .withColumn("column", explode("cells"))
        .groupBy("row.nuisance", "column.nuisance")
        .agg(F.sum(col("row.count") * col("column.share")))
    )
    nuisance_index = {
        equation.nuisance: index for index, equation in enumerate(equations)
    }
    matrix = np.diag([float(equation.diagonal) for equation in equations])
    for row, column, coupling in couplings.collect():
        matrix[nuisance_index[row], nuisance_index[column]] -= coupling
    effects = np.linalg.solve(matrix, [equation.residual for equation in equations])
    schema = f"nuisance {dict(cells.dtypes)['nuisance']}, entry double"
    return create_literal_df(
        cells.sparkSession, zip(nuisance_index, effects.tolist()), schema
    )


def _solve_conjugate_gradient(cells: DataFrame, system: DataFrame) -> DataFrame:
    """Solve a system of any size and return each nuisance level's effect as ``entry``.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989) with a Jacobi (diagonal)
    preconditioner, which needs one materialized table and one aggregation per iteration.
    """
    residual = col("residual")
    diagonal = col("diagonal")
    entry = col("entry")
    matvec = diagonal * entry - col("coupled")
    state = system.withColumns(
        dict.fromkeys(["x", "direction", "direction_image"], lit(0.0))
    )
    prev_norm = step_size = None
    while True:
        state = state.withColumn("entry", residual / diagonal)
        state = spill(
            lookup_join(
                state,
                _apply_coupling_matrix(cells, state),
                "nuisance",
                nulls_match=True,
            )
        )
        norm, curvature, max_scaled_residual = state.agg(
            F.sum(entry * residual), F.sum(entry * matvec), F.max(F.abs(entry))
        ).first()
        if max_scaled_residual is None or not max_scaled_residual > _TOLERANCE:
            return state.select("nuisance", col("x").alias("entry"))
        momentum = norm / prev_norm if prev_norm else 0.0
        step_size = norm / (
            curvature - (momentum * norm / step_size if step_size else 0.0)
        )
        prev_norm = norm
        direction = entry + momentum * col("direction")
        direction_matvec = matvec + momentum * col("direction_image")
        state = state.select(
            "nuisance",
            diagonal,
            (residual - step_size * direction_matvec).alias("residual"),
            (col("x") + step_size * direction).alias("x"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )


def _apply_coupling_matrix(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Return the coupling matrix times ``entry`` as ``coupled``, without building the matrix."""
    weighted_sums = (
        lookup_join(cells, vector, "nuisance", nulls_match=True)
        .groupBy("level")
        .agg(F.sum(col("share") * col("entry")).alias("mixed"))
    )
    return (
        lookup_join(cells, weighted_sums, "level", nulls_match=True)
        .groupBy("nuisance")
        .agg(F.sum(col("count") * col("mixed")).alias("coupled"))
    )

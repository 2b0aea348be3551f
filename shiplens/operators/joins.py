"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    zeroifnull,
)

from shiplens.sources.scratch import spill

ROWS_PER_SALT = 200_000

_COUNTERS = 1 << 14


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if each side has its own
    shuffle before the join and nothing downstream relies on the join's partitioning. Grouping by
    the join key just before or after the join silently disables this. Null-safe equality partitions
    by an expression that no grouping shares, so skew handling is always available. Spark still
    broadcasts ``lookup_df`` when its measured size is small; if it was materialized with ``spill``,
    that size is known before ``df`` is shuffled.

    AQE detects skew by compressed size, so exact duplicate rows are split late and coarsely.
    Deduplicate first where the result allows, or use ``salted_lookup_join``.

    Null keys never match unless ``nulls_match`` is set. If keys are unique on both sides, use a
    plain join, which reuses their partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        for key in join_keys:
            lookup_df = lookup_df.filter(col(key).isNotNull())
            if how in ("inner", "left_semi"):
                df = df.filter(col(key).isNotNull())
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join with salting, spreading hot keys across tasks even if their rows are duplicates.

    Keys are counted first. Rows with a hot key are assigned salts round-robin, with about
    ``ROWS_PER_SALT`` rows per salt, and the matching ``lookup_df`` row is replicated for each salt.
    """
    # A hash bucket's count is an upper bound for each of its keys, and bucket counts are far
    # cheaper to shuffle than per-key counts.
    bucket_counts = df.groupBy(pmod(F.hash(join_key), lit(_COUNTERS))).count()
    if bucket_counts.filter(col("count") > ROWS_PER_SALT).isEmpty():
        return df.join(lookup_df, join_key, "left")
    num_salts = ceil(count("*") / ROWS_PER_SALT).alias("_shares")
    hot_keys = spill(df.groupBy(join_key).agg(num_salts).filter(col("_shares") > 1))
    if hot_keys.isEmpty():
        return df.join(lookup_df, join_key, "left")
    row_salt = zeroifnull(monotonically_increasing_id() % col("_shares"))
    all_salts = explode(sequence(lit(0), zeroifnull(col("_shares") - 1)))
    df, lookup_df = (
        lookup_join(side, hot_keys, join_key, "left", nulls_match=True).withColumn(
            "_salt", salt
        )
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return df.join(lookup_df, [join_key, "_salt"], "left").drop("_salt", "_shares")


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Find ``foreign_key`` values, including null, that have no match in ``parent_df``.

    Returns ``missing_key`` and ``row_count``. Both sides are reduced to one row per key first, so
    hot keys and duplicate parent rows do not slow down the join.
    """
    key_counts = df.groupBy(col(foreign_key).alias("missing_key")).agg(
        count("*").alias("row_count")
    )
    known_keys = parent_df.select(col(parent_key).alias("missing_key")).distinct()
    return key_counts.join(known_keys, "missing_key", "left_anti")

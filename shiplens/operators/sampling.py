"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, least, lit, xxhash64

from shiplens.operators.joins import lookup_join
from shiplens.operators.ranking import top_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, n: int
) -> DataFrame:
    """Sample ``n`` rows from each stratum, or all if it has fewer, and add a ``weight`` column.

    Selects the rows with the lowest hash of the unique ``key_col``, so the sample is independent of
    input order and partitioning. Each stratum's weights sum to its original row count.
    """
    sample_df = top_per_group(df, [stratum_col], [xxhash64(key_col), key_col], n).drop(
        "position"
    )
    weights = df.groupBy(stratum_col).agg(
        (count("*") / least(count("*"), lit(n))).alias("weight")
    )
    return lookup_join(sample_df, weights, stratum_col, nulls_match=True)

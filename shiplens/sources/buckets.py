"""Hash bucketing, so that looking up a few keys does not require a full table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 4096


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket of ``key`` as ``BUCKET_COLUMN``. Each file should be sorted by it."""
    return df.withColumn(BUCKET_COLUMN, _bucket(key))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of the bucketed ``df`` whose key appears in ``keys_df``.

    The bucket filter lets Parquet skip pages with no matching bucket. ``keys_df`` is read twice.
    """
    buckets = [
        bucket for (bucket,) in keys_df.select(_bucket(key)).distinct().collect()
    ]
    if len(buckets) < NUM_BUCKETS // 2:
        df = df.filter(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets)) or 'NULL'})")
    return df.join(keys_df.select(key).distinct(), key, "left_semi").select(*df.columns)


def _bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_BUCKETS)).cast("int")

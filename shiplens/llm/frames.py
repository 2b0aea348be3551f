"""Spark helpers shared by the operators for selecting input columns and materializing results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from fractions import Fraction
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from shiplens.sources import files
from shiplens.sources.scratch import scratch_folder, spill

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def select_id_and_text(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return rows.select(
        column(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )


def id_field_ddl(rows: DataFrame) -> str:
    """Return the DDL of the ``id`` column, for output schemas that pass it through."""
    return rows.select("id").schema.toNullable().toDDL()


def exact_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to (numerator, denominator) to avoid rounding errors at the boundary."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


class Workspace:
    """Context manager for an operator's intermediate tables in the cluster's shared storage.

    Stored tables survive executor loss, so their upstream shuffle files are released immediately.
    All tables written by the workspace are deleted when its ``with`` block exits. ``dictionaries``
    controls Parquet dictionary encoding, which only adds overhead when nearly all values differ.
    """

    def __init__(self, spark: SparkSession, dictionaries: bool = True) -> None:
        self._spark = spark
        self._dictionaries = dictionaries
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            file_system, path = files.resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse within the ``with`` block."""
        self._folders.append(scratch_folder(self._spark))
        return write_table(rows, self._folders[-1], self._dictionaries)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result until the application ends."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spill(rows)


def write_table(rows: DataFrame, path: str, dictionaries: bool = True) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read the table back."""
    options = {
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": dictionaries,
    }
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(
            path, mode="errorifexists", compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` on executor disks for the duration of the ``with`` block.

    Spark's cache copies arrays in bulk, whereas Parquet encodes each element. Partitions on a lost
    executor are recomputed, so ``rows`` should derive from a stored table without a shuffle.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache now, so that a downstream stage with few tasks doesn't have to.
        rows.count()
        yield rows
    finally:
        rows.unpersist(blocking=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config for queries that run inside the ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

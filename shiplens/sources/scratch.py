"""Materialize intermediate results to shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiplens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
_temporary_spills: ContextVar[list[str] | None] = ContextVar(
    "short_lived_spills", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder, used for intermediate data.

    Only a local session falls back to a temporary folder, since executors on other machines
    could not read it.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="shiplens-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/shiplens-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, or a scratch folder for a one-off run."""
    return str(target).rstrip("/") if target else scratch_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(
    df: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back in ``spark`` (by default, its own session).

    The write costs slightly more than ``checkpoint``, but enables column and partition pruning and
    gives Spark accurate size statistics for join planning. The output is deleted when the
    application ends, or when the enclosing ``short_lived_spills`` block exits.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder, mode="errorifexists", partitionBy=list(partition_by))
    if (spill_folders := _temporary_spills.get()) is not None:
        spill_folders.append(folder)
    else:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


@contextmanager
def short_lived_spills(spark: SparkSession) -> Iterator[None]:
    """Delete the block's spills on exit, so that a long-running job cannot fill the disk."""
    spill_folders: list[str] = []
    token = _temporary_spills.set(spill_folders)
    try:
        yield
    finally:
        _temporary_spills.reset(token)
        for folder in spill_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)

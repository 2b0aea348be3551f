"""Shared runtime for streaming jobs: triggers, checkpoints, state and exactly-once output."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, short_lived_spills, spill
from shiplens.sources.tables import KeyedTable, Table

# Without watermarks, state grows with the number of keys, so store it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    Without an ``interval``, the job processes the available files and returns. With one, such as
    "5 minutes", it polls for new files until it is stopped.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


@dataclass(frozen=True)
class ForeachBatchSink:
    """A sink that writes each micro-batch of a stream to ``table`` through a callback.

    ``write`` receives the micro-batch DataFrame and its ID as ``batch``. Its last step must commit
    ``table`` with ``batch`` in the metadata, so that a batch replayed after a restart is skipped.
    """

    stream: DataFrame
    table: Table
    write: Callable[..., object]
    output_mode: str = "append"


@dataclass(frozen=True)
class FileSink:
    """A sink that appends a stream's rows unchanged to a Parquet folder, exactly once."""

    stream: DataFrame
    path: str

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.path
        )


def has_batch(table: Table, batch: int) -> bool:
    """Return whether a batch has already been committed to the table."""
    return table.exists() and table.facts()["batch"] >= batch


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how far apart the duplicates arrive.

    Unlike an aggregation, streaming deduplication has no map-side combine. Stateless deduplication
    of each Arrow batch before the shuffle stops a heavily duplicated key from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).flatten()
            indexed_keys = keys.append_column("_row", pa.array(np.arange(len(batch))))
            groups = indexed_keys.group_by(keys.column_names, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


class StreamJob:
    """A streaming job that reads tables in ``source`` and writes under ``live/`` in ``target``."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, trigger_config: Pace
    ) -> None:
        self.spark = spark
        self.raw = RawTables(spark, source)
        self.folder = f"{output_folder(spark, target)}/live"
        self.pace = trigger_config

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.raw.stream(name, self.pace.files_per_batch)

    def table(self, name: str) -> Table:
        """Return an output table."""
        return Table(self.spark, self.folder, name)

    def keyed_table(self, name: str, *key_columns: str) -> KeyedTable:
        """Return an output table that supports upserts."""
        return KeyedTable(self.spark, self.folder, name, key_columns)

    def file_sink(self, name: str, stream: DataFrame) -> FileSink:
        """Return an append-only Parquet sink."""
        return FileSink(stream, f"{self.folder}/{name}")

    def run(self, *sinks: ForeachBatchSink | FileSink) -> None:
        """Run the sinks concurrently, each from its checkpoint. If one fails, all are stopped."""
        queries: list[StreamingQuery] = []
        try:
            with _query_start_lock, _default_settings(self.spark, _STATE_SETTINGS):
                for sink in sinks:
                    queries.append(self._start(sink))
            active_queries = list(queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        for sink in sinks:
            if isinstance(sink, ForeachBatchSink) and not sink.table.exists():
                sink.write(self.spark.createDataFrame([], sink.stream.schema), batch=-1)

    def _start(self, sink: ForeachBatchSink | FileSink) -> StreamingQuery:
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = sink.stream.writeStream.trigger(**trigger)
        if isinstance(sink, FileSink):
            return writer.start(
                sink.path, "parquet", checkpointLocation=f"{sink.path}/_checkpoint"
            )
        writer = writer.foreachBatch(partial(self._deliver, sink)).outputMode(
            sink.output_mode
        )
        return writer.start(checkpointLocation=f"{sink.table.path}/_checkpoint")

    def _deliver(self, sink: ForeachBatchSink, batch_df: DataFrame, batch: int) -> None:
        # Materializing runs the stateful operators exactly once, which is required even on replay.
        # It also moves the data out of the streaming session, where adaptive execution is disabled.
        with short_lived_spills(self.spark):
            materialized_df = spill(batch_df, spark=self.spark)
            if not has_batch(sink.table, batch):
                sink.write(materialized_df, batch=batch)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Consume each change feed file once, in batches ordered by arrival time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    lit,
    percentile_approx,
)

from shiplens.sources import files
from shiplens.sources.raw import RawTables
from shiplens.sources.schemas import SCHEMAS
from shiplens.sources.scratch import short_lived_spills
from shiplens.sources.tables import Manifest, Table
from shiplens.staging.updates import stage_updates

DEFAULT_BATCHES = 3

_FEED_TABLE = "order_updates"


def consume_feed(
    raw: RawTables, table: Table, num_batches: int, process_batch: Callable[..., object]
) -> None:
    """Call ``process_batch`` with staged updates from all files not yet ingested into ``table``.

    New data is detected by file signature, never by timestamp, so late updates are not dropped. A
    rewritten file counts as new. Updates are processed oldest first, in ``num_batches`` batches of
    similar size. Each call receives checkpoint metadata as keyword arguments, which
    ``process_batch`` must commit with ``table`` as its last step.

    On restart, batches that were already applied are skipped, unless more files have arrived since.
    ``process_batch`` must therefore be idempotent.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    raw.require([_FEED_TABLE])
    file_log = Table(raw.spark, table.path, "consumed_files")
    consumed_signatures = set(file_log.facts().get("files", []))
    files_by_signature = {
        files.signature([file]): file for file in raw.files(_FEED_TABLE)
    }
    new_files = [
        file
        for signature, file in files_by_signature.items()
        if signature not in consumed_signatures
    ]
    if not new_files:
        return

    updates = raw.spark.read.schema(SCHEMAS[_FEED_TABLE]).parquet(
        *(file.pattern for file in new_files)
    )
    input_signature = files.signature(new_files)
    metadata = table.facts()
    watermark = (
        metadata["received_until"]
        if metadata.get("intake") == input_signature
        else None
    )
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    boundaries = array_append(
        percentile_approx("received_at", quantiles), F.max("received_at")
    )
    batch_ends = array_distinct(boundaries).cast("array<string>")
    for batch_end in (
        updates.filter(_is_after_watermark(watermark)).agg(batch_ends).first()[0] or []
    ):
        with short_lived_spills(raw.spark):
            batch = updates.filter(
                _is_after_watermark(watermark) & ~_is_after_watermark(batch_end)
            )
            process_batch(
                stage_updates(batch), intake=input_signature, received_until=batch_end
            )
        watermark = batch_end
    file_log.publish(Manifest(), files=sorted(files_by_signature))


def _is_after_watermark(watermark: str | None) -> Column:
    return (
        col("received_at") > lit(watermark).cast("timestamp_ntz")
        if watermark
        else lit(True)
    )

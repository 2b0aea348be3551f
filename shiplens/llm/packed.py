"""Bulk lookup of 64-bit hashes in tables that are too large to broadcast.

Shuffling one row per hash would cost several times the size of the hash. Hashes are instead packed
into binary payloads: one row holds a task's records for one shard (a hash range). Spark partitions,
shuffles and sorts the payloads. Each task loads one table shard at a time and streams the lookup
requests against it.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiplens.llm.arrays import concat_ranges, run_starts
from shiplens.llm.words import to_byte_buffer

PAYLOAD_SCHEMA = "table long, shard long, block long, parcel binary"

# A payload's ``block`` identifies the requester. Table entries use this value, which sorts first.
_ENTRIES_BLOCK_ID = -1
_PACK_BATCH_ROWS = 500_000


def pack(
    keys: np.ndarray,
    records: np.ndarray,
    shards: int,
    table: int = 0,
    block: int = _ENTRIES_BLOCK_ID,
) -> pa.RecordBatch:
    """Pack ``records`` into one payload per shard. ``keys`` must be in ascending order."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)
    starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "table": np.full(len(starts), table),
            "shard": shard_ids[starts],
            "block": np.full(len(starts), block),
            "parcel": _pack_records(records, np.append(starts, len(keys))),
        }
    )


def unpack(payloads: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the concatenated records of all payloads."""
    return to_byte_buffer(payloads["parcel"])[0].view(dtype)


def entries(
    df: DataFrame,
    key_fn: Callable[[pa.Table], np.ndarray],
    columns: Sequence[str],
    table: int,
    shards: int,
) -> DataFrame:
    """Pack each row's key and numeric ``columns`` as entries of the lookup table ``table``."""

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.Table.from_batches(batches)
        keys = key_fn(combined)
        values = [
            combined[name].to_numpy().astype(np.float64).view(np.uint64)
            for name in columns
        ]
        order = keys.argsort()
        payloads = pack(
            keys[order], np.column_stack([keys, *values]).take(order, 0), shards, table
        )
        return payloads.append_column("width", np.full(len(payloads), len(columns)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _PACK_BATCH_ROWS:
                yield pack_batches(buffered)
                buffered = []
        if buffered:
            yield pack_batches(buffered)

    return df.mapInArrow(pack_partition, f"{PAYLOAD_SCHEMA}, width long")


def lookup_packed_keys(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Look up each payload of keys in ``tables`` (see ``entries``) and return packed values."""
    return (
        tables.unionByName(requests, allowMissingColumns=True)
        .repartition("table", "shard")
        .sortWithinPartitions("table", "shard", "block")
        .mapInArrow(
            _lookup_sorted_batches,
            "table long, block long, first long, width long, parcel binary",
        )
    )


def unpack_lookup_values(
    keys: np.ndarray, responses: pa.Table, table: int
) -> np.ndarray:
    """Expand responses for the distinct ``keys`` to one row per key; missing keys get zeros."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    payloads = responses.filter(pc.field("table") == table)
    records = unpack(payloads, np.uint64)
    if not len(records):
        return np.zeros((len(keys), 1))
    records = records.view(np.float64).reshape(-1, payloads["width"][0].as_py())
    sizes = pc.binary_length(payloads["parcel"]).to_numpy() // records[0].nbytes
    values = np.zeros((len(unique_keys), records.shape[1]))
    starts = unique_keys.searchsorted(payloads["first"].to_numpy().view(np.uint64))
    values[concat_ranges(starts, sizes)] = records
    return values.take(inverse, 0)


def _lookup_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_shard_key = None
    entry_chunks = []
    lookup = None
    for batch in batches:
        table, shard, block = (
            batch[name].to_numpy() for name in ("table", "shard", "block")
        )
        run_keys = (table << 32 | shard) << 1 | (block != _ENTRIES_BLOCK_ID)
        for start, stop in pairwise([*run_starts(run_keys), len(batch)]):
            payloads, (shard_key, is_request) = batch[start:stop], divmod(
                run_keys[start], 2
            )
            if shard_key != current_shard_key:
                current_shard_key = shard_key
                entry_chunks = []
                lookup = None
            if not is_request:
                width = payloads["width"][0].as_py()
                entry_chunks.append(unpack(payloads, np.uint64).reshape(-1, 1 + width))
                continue
            if entry_chunks:
                records = np.concatenate(entry_chunks)
                entry_chunks = []
                records = records.take(records[:, 0].argsort(), 0)
                lookup = records[:, 0].copy(), records[:, 1:].copy()
            if lookup:
                yield _build_lookup_responses(payloads, *lookup)


def _build_lookup_responses(
    requests: pa.RecordBatch, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(requests["parcel"])
    requested_keys = data.view(np.uint64)
    offsets = offsets // 8
    indices = np.minimum(keys.searchsorted(requested_keys), len(keys) - 1)
    results = values.take(indices, 0) * (keys[indices] == requested_keys)[:, None]
    return pa.record_batch(
        {
            "table": requests["table"],
            "block": requests["block"],
            "first": requested_keys[offsets[:-1]].view(np.int64),
            "width": np.full(len(requests), values.shape[1]),
            "parcel": _pack_records(results, offsets),
        }
    )


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * records[:1].nbytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(records.view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )

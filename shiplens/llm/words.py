"""Vectorised tokenization of texts into byte spans and 64-bit word hashes.

Words and n-grams are compared by hash. The collision probability for any given pair is
2 ** -64.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiplens.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
)

CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_ALL_BYTES = [bytes([code]) for code in range(256)]
_WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
_PUNCTUATION_TRANSLATION = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _ALL_BYTES
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def slice_by_size(sizes: pa.Array, limit: int) -> list[slice]:
    """Split rows into slices with a total size of about ``limit`` each, to bound task memory."""
    starts = run_starts(
        sizes_to_offsets(sizes.fill_null(0).to_numpy() + 1)[:-1] // limit
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts), limit)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], limit):
            yield batch[rows]


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def prepend_space(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Prepend a space to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")


class WordSpans(NamedTuple):
    """Word spans in ``data``. The spans of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return _split_words(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    return _split_words(pc.utf8_lower(cleaned), _PUNCTUATION_TRANSLATION)


def _split_words(texts: pa.Array | pa.ChunkedArray, translation: bytes) -> WordSpans:
    raw, text_offsets = to_byte_buffer(prepend_space(texts))
    data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
    edges = np.flatnonzero(np.diff(data != _SPACE, append=False)) + 1
    starts = edges[::2].copy()
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail_blocks) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the ``width``-word window at each word, zero-padded at the end.

    Each hash is the difference of two prefix sums, so its cost is independent of the width.
    """
    count = len(hashes)
    prefix_sums = np.zeros(count + width, np.uint64)
    prefix_sums[1 : count + 1] = (
        hashes * np.full(count, _GOLDEN_RATIO_64_INVERSE).cumprod()
    )
    prefix_sums = prefix_sums.cumsum()
    powers = np.full(count + width - 1, GOLDEN_RATIO_64).cumprod()[width - 1 :]
    return mix64((prefix_sums[width:] - prefix_sums[:count]) * powers)

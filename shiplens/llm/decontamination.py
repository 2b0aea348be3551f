"""Detect benchmark items in documents, even when their sentences are reordered or edited.

Candidate pairs are generated by joining documents and items on shared seeds (word n-grams). Each
pair is then scored with running Karp-Rabin greedy string tiling (Wise, 1993): the longest common
runs are marked first, regardless of their order in the text, and no word is matched twice.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
)

from shiplens.llm.arrays import (
    sizes_to_offsets,
    distinct,
    from_list_array,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shiplens.llm.frames import (
    Workspace,
    exact_ratio,
    select_id_and_text,
    id_field_ddl,
    materialize,
)
from shiplens.llm.words import (
    WordSpans,
    iter_chunks,
    tokenize_alphanumeric,
    window_hashes,
)
from shiplens.operators.joins import lookup_join

# Only the Bloom filter is broadcast, capped at this many 64-bit cells (32 MB) for any benchmark.
MAX_SIEVE_CELLS = 1 << 22

_TILE_FIELDS = ("start", "item_start", "length")


def find_benchmark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document to the ``benchmark`` items (item_id, text) that contaminate it.

    A pair matches if tiles of at least ``min_tile`` words cover ``threshold`` or more of the item's
    words. Case and punctuation are ignored, and texts are searched in full. Ties between tiles of
    equal length are broken by earliest position in the item, then in the document.

    Returns one row per pair: the document's id, ``item_id``, ``coverage`` and ``tiles`` (start,
    item_start and length, in words). Null texts and texts shorter than one tile never match. Rows
    are processed independently, so null and duplicate ids pass through. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    numerator, denominator = exact_ratio(threshold)
    document_texts = select_id_and_text(documents, id_column, text_column)
    benchmark_texts = select_id_and_text(benchmark, "item_id", "text")
    with Workspace(documents.sparkSession) as workspace:
        items = workspace.store(
            benchmark_texts.mapInArrow(
                partial(_hash_benchmark_items, width=min_tile),
                f"{id_field_ddl(benchmark_texts)}, item_words array<long>, seeds array<long>",
            )
            .withColumnRenamed("id", "item_id")
            .withColumn("item", monotonically_increasing_id())
            .withColumn(
                "needed",
                ceil(array_size("item_words").cast("long") * numerator / denominator),
            )
        )
        excerpts = workspace.store(
            document_texts.mapInArrow(
                partial(_extract_candidate_words, sieve=_sieve(items), width=min_tile),
                f"{id_field_ddl(document_texts)}, words array<long>, places array<long>, seeds array<long>",
            ).withColumn("excerpt", monotonically_increasing_id())
        )
        seeds = excerpts.select(
            "excerpt", explode(array_distinct("seeds")).alias("seed")
        )
        candidate_pairs = (
            lookup_join(seeds, _select_prefix_seeds(items, min_tile), "seed")
            .drop("seed")
            .distinct()
        )
        candidate_pairs = lookup_join(
            candidate_pairs, excerpts.drop("seeds"), "excerpt"
        )
        candidate_pairs = lookup_join(candidate_pairs, items.drop("seeds"), "item")
        tile_ddl = ", ".join(f"{name}: long" for name in _TILE_FIELDS)
        matches = candidate_pairs.mapInArrow(
            partial(_tile_pairs, min_tile=min_tile),
            candidate_pairs.select("id", "item_id").schema.toDDL()
            + f", coverage double, tiles array<struct<{tile_ddl}>>",
        )
        return materialize(matches.withColumnRenamed("id", id_column))


def _seed_positions(words: WordSpans, width: int) -> np.ndarray:
    """Return the start positions of all seeds that fit entirely within one text."""
    return concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - width + 1, 0)
    )


def _hash_benchmark_items(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        hashes = words.hashes()
        starts = _seed_positions(words, width)
        seeds = to_list_array(
            window_hashes(hashes, width)[starts], starts.searchsorted(words.bounds)
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "item_words": to_list_array(hashes, words.bounds),
                "seeds": seeds,
            }
        )


def _sieve(items: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of benchmark seeds, each setting three bits in one cell."""
    seeds = items.select(explode("seeds").alias("seed"))
    num_cells = min(MAX_SIEVE_CELLS, 1 << seeds.count().bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 48, 56)
    )
    populated_cells = (
        seeds.groupBy(col("seed").bitwiseAND(num_cells - 1).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    cell = cells[seeds.view(np.int64) & (len(cells) - 1)]
    first, second, third = (cell >> (seeds >> shift & 63) for shift in (40, 48, 56))
    return (first & second & third & 1).astype(bool)


def _extract_candidate_words(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    """Extract each text's words in seeds that pass the Bloom filter. Only these can be in a tile."""
    for chunk in iter_chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        hashes = words.hashes()
        starts = _seed_positions(words, width)
        seeds = window_hashes(hashes, width)
        starts = starts[_probe_bloom_filter(seeds, sieve.value)[starts]]
        positions = distinct(concat_ranges(starts, np.full(len(starts), width)))
        offsets = positions.searchsorted(words.bounds)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "words": to_list_array(hashes[positions], offsets),
                "places": to_list_array(
                    positions - words.bounds[parent_indices(np.diff(offsets))], offsets
                ),
                "seeds": to_list_array(
                    seeds[starts], starts.searchsorted(words.bounds)
                ),
            }
        ).filter(np.diff(offsets) > 0)


def _select_prefix_seeds(items: DataFrame, width: int) -> DataFrame:
    """Drop each item's most frequent seeds as long as those alone cannot reach the threshold.

    This prefix filtering prevents a phrase shared by thousands of items from joining each of them
    to every document that contains it.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
    seeds = lookup_join(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), "seed"
    )
    word_position = explode(sequence("start", col("start") + width - 1))
    frequency_window = Window.partitionBy("item").orderBy(desc("most_uses"))
    frequency_cutoffs = (
        seeds.withColumn("word", word_position)
        .groupBy("item", "needed", "word")
        .agg(F.max("uses").alias("most_uses"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank = needed")
        .select("item", "most_uses")
    )
    return (
        seeds.join(frequency_cutoffs, "item")
        .filter("uses <= most_uses")
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    tile_list_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
    for batch in batches:
        tilings, covered_counts = [], []
        columns = [
            _iter_rows(batch[name]) for name in ("words", "places", "item_words")
        ]
        for words, positions, item in zip(*columns):
            # Insert a non-matching sentinel at each gap in the excerpt so tiles cannot span it.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            positions = np.insert(positions, gaps, -1)
            tiles = greedy_string_tiling(item, np.insert(words, gaps, 0), min_tile)
            tilings.append(
                [
                    (positions[text_start], item_start, length)
                    for text_start, item_start, length in tiles
                ]
            )
            covered_counts.append(sum(length for _, _, length in tiles))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "item_id": batch["item_id"],
                "coverage": np.array(covered_counts)
                / batch["item_words"].value_lengths().to_numpy(),
                "tiles": pa.array(tilings, tile_list_type),
            }
        ).filter(np.array(covered_counts) >= batch["needed"].to_numpy())


def _iter_rows(list_array: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = from_list_array(list_array)
    return (values[start:stop] for start, stop in pairwise(offsets))


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two arrays of word hashes and return sorted (text start, item start, length) tuples.

    Each pass uses hashes to find unmarked common runs of at least the current search length and
    marks them longest first. The search length is then halved, until it reaches ``min_tile``.
    """
    item_marks = np.zeros(len(item), bool)
    text_marks = np.zeros(len(text), bool)

    def get_match_length(item_start: int, text_start: int) -> int:
        max_length = min(len(item) - item_start, len(text) - text_start)
        item_slice = slice(item_start, item_start + max_length)
        text_slice = slice(text_start, text_start + max_length)
        stop_mask = (
            (item[item_slice] != text[text_slice])
            | item_marks[item_slice]
            | text_marks[text_slice]
        )
        return int(stop_mask.argmax()) if stop_mask.any() else max_length

    tiles, search_length = [], min(len(item), len(text))
    while search_length >= min_tile and not item_marks.all():
        starts_by_hash = defaultdict(list)
        for text_start, window_hash in _iter_unmarked_windows(
            text, text_marks, search_length
        ):
            starts_by_hash[window_hash].append(text_start)
        # Prioritize each item window by an upper bound on its longest match.
        heap = [
            (item_start - len(item), item_start, starts_by_hash[window_hash])
            for item_start, window_hash in _iter_unmarked_windows(
                item, item_marks, search_length
            )
            if window_hash in starts_by_hash
        ]
        while heap:
            negated_bound, item_start, candidate_starts = heapq.heappop(heap)
            if item_marks[item_start]:
                continue
            text_start = max(
                candidate_starts, key=partial(get_match_length, item_start)
            )
            length = get_match_length(item_start, text_start)
            if length == -negated_bound:
                item_marks[item_start : item_start + length] = text_marks[
                    text_start : text_start + length
                ] = True
                tiles.append((text_start, item_start, length))
            elif length >= search_length:
                heapq.heappush(heap, (-length, item_start, candidate_starts))
        search_length = (
            max(search_length // 2, min_tile) if search_length > min_tile else 0
        )
    return sorted(tiles)


def _iter_unmarked_windows(
    words: np.ndarray, marks: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the start index and Karp-Rabin hash of each window of ``width`` unmarked words."""
    cumulative_marks = sizes_to_offsets(marks)
    starts = np.flatnonzero(cumulative_marks[width:] == cumulative_marks[:-width])
    return zip(
        starts.tolist(), window_hashes(words.view(np.uint64), width)[starts].tolist()
    )

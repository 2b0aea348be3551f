"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a small
set of half keys, and every pair of them forms the key of one table (Andoni and Indyk, 2006): 18
half keys of 3 minhashes give 153 tables from 54 minhashes rather than 918.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shiplens.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    mix64,
    parent_indices,
    concat_ranges,
    sums,
    to_list_array,
)
from shiplens.llm.components import components
from shiplens.llm.frames import Workspace, exact_ratio, select_id_and_text, materialize
from shiplens.llm.words import iter_chunks, tokenize_whitespace, window_hashes
from shiplens.operators.joins import lookup_join

# Larger buckets are salted into parts of about this many documents, each joined separately.
_BUCKET_PART = 500
_PARITY_BITS_PER_SHINGLE = 3
_SKETCH_COLUMNS = ["id", "size", "halves", "parity"]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of half keys per document and of minhashes per half key."""

    halves: int = 18
    hashes_per_half: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity share an LSH bucket."""
        p_match = similarity**self.hashes_per_half
        p_none = (1 - p_match) ** self.halves
        p_one = p_match * (1 - p_match) ** (self.halves - 1)
        return 1 - p_none - self.halves * p_one


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented as a set of shingles of ``shingle_words`` words; a shorter
    document is a single shingle. Text is split on ASCII whitespace and A-Z is lowercased. Every
    match is verified against the full shingle sets of the untruncated texts. The default banding
    misses 1 in 20,000 pairs at a similarity of 0.8 and 1 in 300 million at 0.9; see
    ``Banding.recall`` for lower thresholds.

    Returns one row per input row: the integer id, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether the id equals ``component_id``). Null
    texts and texts without words never match. Rows with a null id never match either; they are
    kept and have a null component. Rows sharing an id are treated as one document with the matches
    of all its texts. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(documents, id_column, text_column).withColumn(
        "id", col("id").cast("long")
    )
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.store(
            texts.mapInArrow(
                partial(_compute_sketches, width=shingle_words, banding=banding),
                "id long, size long, high long, low long, halves array<long>",
            )
        )
        # Deduplicate identical shingle sets by their 128-bit checksum, keeping the smallest id.
        fingerprint_columns = ["high", "low"]
        unique_sketches = workspace.store(
            sketches.filter(col("id").isNotNull() & (col("size") > 0))
            .groupBy(*fingerprint_columns)
            .agg(F.min("id").alias("id"), F.first("halves").alias("halves"))
        )
        candidates = workspace.store(_with_shared_half_keys(unique_sketches))
        shingle_sets = workspace.store(
            lookup_join(texts, candidates, "id").mapInArrow(
                partial(_sets, width=shingle_words),
                "id long, halves array<long>, size long, parity array<long>, shingles array<long>",
            )
        )
        clusters = _BucketClusterer(shingle_sets, threshold, workspace).groups()
        component_lookup = unique_sketches.join(clusters, "id", "left").select(
            *fingerprint_columns, coalesce("component", "id").alias("component")
        )
        labelled = lookup_join(
            sketches.drop("halves"), component_lookup, fingerprint_columns, "left"
        )
        component = when(col("id").isNotNull(), coalesce("component", "id"))
        return materialize(
            labelled.select(
                col("id").alias(id_column),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _with_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Return each document's sorted shared half keys, if it has the two needed for a table key."""
    halves = sketches.select("id", explode("halves").alias("half"))
    shared_halves = (
        halves.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    return (
        lookup_join(halves, shared_halves, "half", "left_semi")
        .groupBy("id")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .filter(array_size("halves") > 1)
    )


def _table_keys(halves: Column) -> Column:
    """Return one LSH table key for each pair of half keys (the tensor product)."""

    def hash_with_preceding(second: Column, index: Column) -> Column:
        return transform(
            F.slice(halves, 1, index), lambda first: xxhash64(first, second)
        )

    return flatten(transform(halves, hash_with_preceding))


def _prefix_other_columns(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"other_{name}" for name in names})


class _BucketClusterer:
    """Finds the same clusters as all-pairs comparison per bucket, without enumerating all pairs."""

    def __init__(
        self, shingle_sets: DataFrame, threshold: float, workspace: Workspace
    ) -> None:
        self._sets = shingle_sets
        self._profiles = shingle_sets.select(*_SKETCH_COLUMNS)
        self._workspace = workspace
        self._shared, self._whole = exact_ratio(threshold)

    def groups(self) -> DataFrame:
        """Return the connected ``component`` of each matched ``id``.

        Members are first compared with their bucket's leader (its smallest id), which connects
        most duplicates in linear time. After that, only cross-cluster pairs can change the result.
        """
        store = self._workspace.store
        entries = self._sets.select(
            "id", explode(_table_keys(col("halves"))).alias("key")
        )
        buckets = entries.groupBy("key").agg(
            F.min("id").alias("leader"), count("*").alias("members")
        )
        entries = store(lookup_join(entries, buckets.filter(col("members") > 1), "key"))
        leader_edges = store(self._verified(self._pairs_with_leaders(entries)))
        clusters = components(leader_edges, self._workspace)
        cross_edges = store(self._verified(self._pairs_across(clusters, entries)))
        if cross_edges.isEmpty():
            return clusters
        return components(
            clusters.toDF("left", "right").union(cross_edges), self._workspace
        )

    def _pairs_with_leaders(self, entries: DataFrame) -> DataFrame:
        pairs = entries.select("id", col("leader").alias("other_id"))
        pairs = lookup_join(
            pairs.filter("id != other_id").distinct(), self._profiles, "id"
        )
        pairs = lookup_join(
            pairs, _prefix_other_columns(self._profiles, *_SKETCH_COLUMNS), "other_id"
        )
        return pairs.filter(self._may_match())

    def _pairs_across(self, clusters: DataFrame, entries: DataFrame) -> DataFrame:
        """Return cross-cluster candidate pairs with a member outside its leader's cluster."""
        non_leaders = entries.filter(
            (col("members") > 2) & (col("id") != col("leader"))
        )
        non_leaders = lookup_join(
            non_leaders, clusters.toDF("leader", "led_group"), "leader", "left"
        )
        non_leaders = lookup_join(
            non_leaders, self._profiles.join(clusters, "id", "left"), "id"
        )
        cluster_id = coalesce("component", "id")
        non_leaders = self._workspace.store(
            non_leaders.select(
                "key",
                *_SKETCH_COLUMNS,
                cluster_id.alias("group"),
                (cluster_id != coalesce("led_group", "leader")).alias("outside"),
                ceil(col("members") / _BUCKET_PART).alias("parts"),
            )
        )
        outside_members = non_leaders.filter("outside").withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        salted_members = non_leaders.withColumn(
            "part", pmod(xxhash64("id"), "parts")
        ).drop("parts")
        pairs = outside_members.join(
            _prefix_other_columns(salted_members, *_SKETCH_COLUMNS, "group", "outside"),
            ["key", "part"],
        )
        # A pair can collide in many tables; keep only the one for its first two common half keys.
        common_halves = array_intersect("halves", "other_halves")
        return pairs.filter(
            (~col("other_outside") | (col("other_group") < col("group")))
            & self._may_match()
            & (xxhash64(get(common_halves, 0), get(common_halves, 1)) == col("key"))
        )

    def _may_match(self) -> Column:
        """Build a prefilter on set sizes and parity Hamming distance, with no false negatives."""
        total_size = col("size") + col("other_size")
        width = least(array_size("parity"), array_size("other_parity"))

        def xor_fold(column: str) -> Column:
            lower = F.slice(column, 1, width)
            upper = F.slice(column, width + 1, width)
            folded = zip_with(lower, upper, lambda low, high: low.bitwiseXOR(high))
            return when(array_size(column) == width, col(column)).when(
                array_size(column) == 2 * width, folded
            )

        bit_counts = zip_with(
            xor_fold("parity"),
            xor_fold("other_parity"),
            lambda a, b: bit_count(a.bitwiseXOR(b)),
        )
        hamming_distance = coalesce(
            aggregate(bit_counts, lit(0), lambda acc, x: acc + x), lit(0)
        )
        return self._suffices(least("size", "other_size"), total_size) & self._suffices(
            total_size - hamming_distance, 2 * total_size
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        shingle_sets = self._sets.select("id", "shingles")
        pairs = lookup_join(candidates.select("id", "other_id"), shingle_sets, "id")
        pairs = lookup_join(
            pairs, _prefix_other_columns(shingle_sets, "id", "shingles"), "other_id"
        )
        overlap = array_size(array_intersect("shingles", "other_shingles")).cast("long")
        total_size = array_size("shingles").cast("long") + array_size("other_shingles")
        return pairs.filter(self._suffices(overlap, total_size)).select(
            col("id").alias("left"), col("other_id").alias("right")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return overlap * (self._whole + self._shared) >= total_size * self._shared


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array and its offsets."""
    words = tokenize_whitespace(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that windows over short texts don't extend into the next one.
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    windows = window_hashes(padded, width)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        distinct(windows[start : start + size])
        for start, size in zip(starts, shingle_counts)
    ]
    return np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    seeds = mix64(
        np.arange(1, banding.halves * banding.hashes_per_half + 1, dtype=np.uint64)
    )
    multipliers = (seeds.astype(np.uint32) | 1).reshape(banding.halves, -1)
    for chunk in iter_chunks(batches):
        shingles, offsets = _shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        shingles32 = shingles.astype(np.uint32)
        halves = np.empty((len(starts), banding.halves), np.uint64)
        for index, half_multipliers in enumerate(multipliers):
            half = np.full(len(starts), index, np.uint64)
            for multiplier in half_multipliers:
                half = mix64(
                    half * GOLDEN_RATIO_64
                    + np.minimum.reduceat(shingles32 * multiplier, starts)
                )
            halves[:, index] = half
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "size": sizes,
                "high": sums(shingles.view(np.int64), offsets),
                "low": sums(mix64(shingles).view(np.int64), offsets),
                "halves": to_list_array(
                    halves.ravel(), sizes_to_offsets((sizes > 0) * banding.halves)
                ),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets = _shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "halves": chunk["halves"],
                "size": np.diff(offsets),
                "parity": _parity_bitmaps(shingles, np.diff(offsets)),
                "shingles": to_list_array(shingles, offsets),
            }
        )


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build a power-of-two-sized bitmap per set, in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    min_widths = np.maximum(sizes * _PARITY_BITS_PER_SHINGLE / 64, 1)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    set_indices = parent_indices(sizes)
    slots = offsets[set_indices] + (
        (shingles >> 6).view(np.int64) & (widths[set_indices] - 1)
    )
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, slots, np.uint64(1) << (shingles & 63))
    return to_list_array(bitmaps, offsets)

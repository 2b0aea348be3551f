"""SentencePiece encoding by sampling segmentations without replacement, and decoding.

Uses the Gumbel-top-k trick: adding Gumbel noise to each segmentation's log probability and taking
the top k yields k distinct samples (Kool, van Hoof and Welling, 2019). A* search finds them without
enumerating the rest. The lattice's marginals are an exact heuristic, and noise is sampled top-down,
with each branch's score truncated at its parent's (Maddison, Tarlow and Minka, 2014).
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from shiplens.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shiplens.llm.frames import select_id_and_text, id_field_ddl
from shiplens.llm.pieces import Lattice, LatticeBuilder, Vocabulary
from shiplens.llm.words import WordSpans, to_byte_buffer, iter_chunks, slice_by_size

_DECODE_BATCH_PIECES = 1 << 19


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each full text for subword regularisation.

    Each segmentation is sampled in proportion to its unigram probability raised to ``alpha``.
    Results depend only on ``seed``, the row's id and its text, so task retries are deterministic.

    Returns one row per segmentation: the id, ``sample`` (zero-based, in sampling order),
    ``piece_ids``, ``log_prob`` (normalised over all segmentations) and ``log_inclusion`` (the log
    inclusion probability). Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased
    estimates. If ``decoded`` is true, a ``decoded`` column is appended with the same result as
    ``decode``, computed without sending the pieces to another Python worker.

    A text with fewer than ``samples`` segmentations returns all of them. An empty text returns one
    row with empty ``piece_ids``, and a null text one row with null ``piece_ids``. Null ids are
    treated like any other key, and duplicate rows get identical samples. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if samples < 1:
        raise ValueError(f"At least one sample is needed, not {samples}")
    texts = select_id_and_text(documents, id_column, text_column)
    schema = "sample int, piece_ids array<int>, log_prob double, log_inclusion double"
    schema = f"{id_field_ddl(texts)}, {schema}" + (
        ", decoded string" if decoded else ""
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = _piece_bytes(vocabulary)
        for batch in _sample_batches(batches, vocabulary, samples, alpha):
            if decoded:
                batch = batch.append_column(
                    "decoded", _decode_pieces(batch["piece_ids"], surfaces)
                )
            yield batch

    seeded = texts.withColumn("seed", xxhash64(lit(seed), "id"))
    return seeded.mapInArrow(encode_batches, schema).withColumnRenamed("id", id_column)


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, removing the leading space added during encoding.

    A null array returns null. Control pieces, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = _piece_bytes(vocabulary)
        for id_lists in batches:
            slices = slice_by_size(pc.list_value_length(id_lists), _DECODE_BATCH_PIECES)
            yield pa.concat_arrays(
                [_decode_pieces(id_lists[rows], surfaces) for rows in slices]
            )

    ids = col(piece_ids) if isinstance(piece_ids, str) else piece_ids
    return arrow_udf(decode_batches, "string")(ids.cast("array<int>"))


def _piece_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Return the bytes of each piece, plus a trailing empty entry for out-of-vocabulary ids."""
    return pa.array([*vocabulary.surfaces, b""], pa.large_binary())


def _decode_pieces(id_lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy().view(np.uint32)
    data, piece_offsets = to_byte_buffer(
        surfaces.take(np.minimum(ids, len(surfaces) - 1))
    )
    text_offsets = piece_offsets[
        sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    texts = [
        data[start:stop].tobytes().decode(errors="replace").removeprefix(" ")
        for start, stop in pairwise(text_offsets)
    ]
    return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _sample_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
) -> Iterator[pa.RecordBatch]:
    builder = LatticeBuilder(vocabulary, backwards=True)
    for chunk in iter_chunks(batches):
        pre_tokens = builder.pre_tokens(chunk["text"])
        lattice = builder.lattice(pre_tokens)
        edge_probs = _EdgeProbabilities(
            lattice._replace(log_probs=alpha * lattice.log_probs)
        )
        seeds = chunk["seed"].to_numpy().view(np.uint64)
        searches = [_SegmentationSearch(edge_probs, seed) for seed in seeds.tolist()]
        for sample in range(samples):
            edges, offsets = edge_probs.walk(
                pre_tokens, mix64(seeds + np.uint64(sample))
            )
            for search, start, stop in zip(searches, offsets, offsets[1:]):
                search.expand(edges[start:stop], still_needed=samples - sample)

        sizes = [len(search.found) for search in searches]
        row_indices = pa.array(parent_indices(sizes))
        paths, log_probs = zip(
            *[result for search in searches for result in search.found]
        )
        piece_ids = to_list_array(
            lattice.pieces[np.concatenate(paths)],
            sizes_to_offsets(list(map(len, paths))),
        )
        margins = np.array(log_probs) - np.repeat(
            [s.next_score() for s in searches], sizes
        )
        yield pa.record_batch(
            {
                "id": chunk["id"].take(row_indices),
                "sample": concat_ranges(0, sizes).astype(np.int32),
                "piece_ids": pc.if_else(
                    chunk["text"].is_valid().take(row_indices), piece_ids, None
                ),
                "log_prob": pa.array(log_probs, pa.float64()),
                "log_inclusion": _log_inclusion_prob(margins),
            }
        )


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return log P(score + Gumbel noise > threshold), where ``margins`` is score - threshold."""
    exact = np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    return np.where(margins < -30, margins, exact)


class _EdgeProbabilities:
    """The probability of each edge in a suffix lattice, conditional on its source node."""

    def __init__(self, lattice: Lattice) -> None:
        self.lattice = lattice
        totals = lattice.log_totals()
        degrees = np.diff(lattice.bounds)
        self.log_chances = (
            lattice.log_probs + totals[lattice.targets] - totals.repeat(degrees)
        )
        # Clamp the odds against each edge so they stay positive whenever its node has other edges.
        odds = np.maximum(np.expm1(-np.maximum(self.log_chances, -80)), 1e-30)
        self.odds_against = np.where(degrees.repeat(degrees) > 1, odds, 0).astype(
            np.float32
        )
        self.last = lattice.targets == 0
        depths = parent_indices(np.diff(lattice.levels))
        self._lengths = depths.repeat(degrees) - depths[lattice.targets]
        self._running = np.exp(self.log_chances)
        for rank in range(1, degrees.max()):
            edges = lattice.bounds[:-1][degrees > rank] + rank
            self._running[edges] += self._running[edges - 1]
        self._running[lattice.bounds[2:] - 1] = np.inf

    def walk(
        self, pre_tokens: WordSpans, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, returning a flat array of edges and its offsets.

        Random values hash the text's seed and the position in it, so they don't depend on batching.
        """
        positions = pre_tokens.starts
        nodes = self.lattice.terminals
        text_offsets = np.append(positions, len(pre_tokens.data))[pre_tokens.bounds]
        seed_offsets = np.repeat(
            seeds - text_offsets[:-1].view(np.uint64), np.diff(pre_tokens.bounds)
        )
        rng_states = mix64(seed_offsets + positions.view(np.uint64))
        sampled_edges = np.full(len(pre_tokens.data), -1, np.int32)
        while len(nodes):
            rng_states += GOLDEN_RATIO_64
            draws = (mix64(rng_states) >> 11).view(np.int64) * 2.0**-53
            edges = self.lattice.bounds[nodes]
            pending = np.flatnonzero(draws >= self._running[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._running[edges[pending]]]
            sampled_edges[positions] = edges
            active = np.flatnonzero(~self.last[edges])
            edges = edges[active]
            rng_states = rng_states[active]
            positions = positions[active] + self._lengths[edges]
            nodes = self.lattice.targets[edges]
        positions = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges[positions].astype(np.int64), np.searchsorted(
            positions, text_offsets
        )


class _Branch(NamedTuple):
    """All segmentations that start with ``prefix`` and whose next edge is not in ``excluded``."""

    negated_score: float
    prefix: np.ndarray
    excluded: tuple[int, ...]

    def __lt__(self, other: "_Branch") -> bool:
        return self.negated_score < other.negated_score


class _SegmentationSearch:
    """Best-first search over one text's segmentations, ordered by perturbed log probability."""

    def __init__(self, edge_probs: _EdgeProbabilities, seed: int) -> None:
        self._choices = edge_probs
        self._random = np.random.default_rng(seed)
        self._queue = [_Branch(-self._random.gumbel(), np.zeros(0, np.int64), ())]
        self.found: list[tuple[np.ndarray, float]] = []

    def next_score(self) -> float:
        """Return the highest perturbed score among the segmentations not yet sampled."""
        return -self._queue[0].negated_score if self._queue else -math.inf

    def expand(self, random_path: np.ndarray, still_needed: int) -> None:
        """Pop the best branch and sample a segmentation from it, which inherits its score.

        ``random_path`` is a previously unused random path that completes the segmentation. Each
        step creates a new branch, but only the top ``still_needed`` can affect the result.
        """
        if not self._queue:
            return
        branch = heapq.heappop(self._queue)
        prefix_len = len(branch.prefix)
        path = self._completed(branch, random_path) if branch.excluded else random_path
        log_probs = np.cumsum(self._choices.log_chances[path])
        self.found.append((path, log_probs[-1] if len(path) else 0.0))

        odds = self._choices.odds_against[path[prefix_len:]]
        if branch.excluded:
            _, sibling_log_probs = self._open_edges(
                path[prefix_len], (*branch.excluded, path[prefix_len])
            )
            odds[0] = np.exp(
                np.clip(
                    sibling_log_probs - self._choices.log_chances[path[prefix_len]],
                    -69,
                    80,
                )
            ).sum()
        steps = np.flatnonzero(odds)
        noise = self._random.standard_exponential(len(steps))
        scores = log_probs[prefix_len:][steps] + np.log(odds[steps] / noise)
        for _ in range(min(still_needed, len(steps))):
            best = scores.argmax()
            step = prefix_len + steps[best]
            excluded = (
                (*branch.excluded, path[step]) if step == prefix_len else (path[step],)
            )
            truncated = np.logaddexp(branch.negated_score, -scores[best])
            heapq.heappush(self._queue, _Branch(truncated, path[:step], excluded))
            scores[best] = -math.inf

    def _completed(self, branch: _Branch, random_path: np.ndarray) -> np.ndarray:
        """Extend the prefix by sampling the rest of its pre-token, then follow ``random_path``."""
        lattice = self._choices.lattice
        is_last = self._choices.last
        sampled_edges = []
        sibling = branch.excluded[0]
        excluded = branch.excluded
        while not sampled_edges or not is_last[sampled_edges[-1]]:
            edges, log_probs = self._open_edges(sibling, excluded)
            sampled_edges.append(
                edges[(log_probs + self._random.gumbel(size=len(edges))).argmax()]
            )
            sibling = lattice.bounds[lattice.targets[sampled_edges[-1]]]
            excluded = ()
        suffix_start = (
            np.flatnonzero(is_last[random_path])[
                np.count_nonzero(is_last[branch.prefix])
            ]
            + 1
        )
        return np.concatenate(
            [branch.prefix, sampled_edges, random_path[suffix_start:]]
        )

    def _open_edges(
        self, sibling: int, excluded: tuple[int, ...]
    ) -> tuple[list[int], np.ndarray]:
        """Return non-excluded edges from ``sibling``'s source node and their log probabilities."""
        offsets = self._choices.lattice.bounds
        next_node = offsets.searchsorted(sibling, "right")
        edges = [
            edge
            for edge in range(offsets[next_node - 1], offsets[next_node])
            if edge not in excluded
        ]
        return edges, self._choices.log_chances[edges]

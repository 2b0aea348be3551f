"""SentencePiece vocabularies and segmentation lattices for batches of texts."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import sentencepiece

from shiplens.llm.arrays import sizes_to_offsets, factorize
from shiplens.llm.words import WordSpans, prepend_space, to_byte_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and natural-log unigram probability of each piece, indexed by piece id.

    Text is matched against ``ordinary_ids``. Out-of-vocabulary characters fall back to
    ``byte_ids``, so there are no unknown tokens and decoding is lossless.
    """

    surfaces: Sequence[bytes]
    log_probs: np.ndarray
    ordinary_ids: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str | int | None], log_probs: Sequence[float]) -> Self:
        """Build a vocabulary from pieces in id order: str (text), int (byte) or None (control)."""
        text_pieces = {piece for piece in pieces if isinstance(piece, str)}
        byte_ids = {
            piece: i for i, piece in enumerate(pieces) if isinstance(piece, int)
        }
        if len(byte_ids) < 256:
            raise ValueError(
                "The vocabulary needs byte fallback: a piece for each of 256 bytes"
            )
        surfaces = [
            bytes([piece]) if isinstance(piece, int) else (piece or "").encode()
            for piece in pieces
        ]
        is_ordinary = [
            piece in text_pieces and text_pieces.issuperset(piece) for piece in pieces
        ]
        return cls(
            surfaces,
            np.asarray(log_probs, np.float64),
            np.flatnonzero(is_ordinary),
            np.array([byte_ids[byte] for byte in range(256)]),
        )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are already log probabilities. BPE scores are merge ranks, which are converted
    to probabilities using Zipf's law. The model's text normalisation is not applied.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def parse_piece(piece_id: int) -> str | int | None:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            return None
        text = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        return int(text.strip("<>"), 16) if model.is_byte(piece_id) else text

    pieces = [parse_piece(piece_id) for piece_id in range(model.vocab_size())]
    ordinary_ids = np.flatnonzero([isinstance(piece, str) for piece in pieces])
    scores = np.array(model.get_score(ordinary_ids.tolist()))
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    log_probs = np.full(len(pieces), scores.min())
    log_probs[ordinary_ids] = scores
    return Vocabulary.of(pieces, log_probs)


class Trie(NamedTuple):
    """A trie with nodes in breadth-first order (root 0). ``levels`` holds each depth's offset."""

    parents: np.ndarray
    symbols: np.ndarray
    levels: list[int]
    terminals: np.ndarray


def build_trie(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backwards: bool
) -> Trie:
    """Build a trie from byte spans, with one vectorised pass per depth."""
    order = np.argsort(-lengths, kind="stable")
    positions = (starts + lengths - 1 if backwards else starts)[order]
    current_nodes = np.zeros(len(order), np.int64)
    keys, levels = [np.zeros(1, np.int64)], [0, 1]
    for depth, n_active in enumerate(len(order) - np.cumsum(np.bincount(lengths))[:-1]):
        transitions = (
            current_nodes[:n_active] << 8
            | data[positions[:n_active] + (-depth if backwards else depth)]
        )
        codes, unique_indices = factorize(transitions)
        current_nodes[:n_active] = codes + levels[-1]
        keys.append(transitions[unique_indices])
        levels.append(levels[-1] + len(unique_indices))
    terminals = np.empty_like(current_nodes)
    terminals[order] = current_nodes
    node_keys = np.concatenate(keys)
    return Trie(node_keys >> 8, node_keys & 255, levels, terminals)


class Lattice(NamedTuple):
    """A segmentation lattice over a trie of pre-tokens, with edges directed towards the root.

    Node ``n`` has edges ``bounds[n]:bounds[n + 1]``, longest piece first. Edge ``e`` emits
    ``pieces[e]`` and leads to node ``targets[e]``. Pre-token ``t`` ends at ``terminals[t]``.
    """

    bounds: np.ndarray
    pieces: np.ndarray
    targets: np.ndarray
    log_probs: np.ndarray
    levels: list[int]
    terminals: np.ndarray

    def by_depth(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the node slice, edge slice and relative edge offsets for each depth from 1."""
        for start, stop in pairwise(self.levels[1:]):
            edges = slice(self.bounds[start], self.bounds[stop])
            yield slice(start, stop), edges, self.bounds[start:stop] - edges.start

    def log_totals(self) -> np.ndarray:
        """Return each node's log marginal probability over all of its paths to the root."""
        totals = np.zeros(self.levels[-1])
        for nodes, edges, edge_starts in self.by_depth():
            scores = self.log_probs[edges] + totals[self.targets[edges]]
            totals[nodes] = np.logaddexp.reduceat(scores, edge_starts)
        return totals


class LatticeBuilder:
    """Builds lattices on the trie of shared prefixes or, if ``backwards``, of shared suffixes."""

    def __init__(self, vocabulary: Vocabulary, backwards: bool) -> None:
        self._vocabulary = vocabulary
        self._backwards = backwards
        surfaces = pa.array(vocabulary.surfaces, pa.binary()).take(
            vocabulary.ordinary_ids
        )
        data, offsets = to_byte_buffer(surfaces)
        # Pieces are matched while traversing towards the root, so their trie runs the opposite way.
        piece_trie = build_trie(data, offsets[:-1], np.diff(offsets), not backwards)
        n_states = len(piece_trie.parents)
        self._moves = np.zeros(n_states << 8, np.min_scalar_type(n_states))
        self._moves[(piece_trie.parents << 8 | piece_trie.symbols)[1:]] = np.arange(
            1, n_states
        )
        self._completed = np.full(n_states, -1, np.int32)
        self._completed[piece_trie.terminals] = vocabulary.ordinary_ids
        self._unjoined = np.ones(1 << 16, bool)
        self._unjoined[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False

    def pre_tokens(self, texts: pa.Array) -> WordSpans:
        """Split texts at byte pairs that occur in no piece, which preserves all segmentations.

        As in SentencePiece, non-empty texts are prefixed with a space.
        """
        data, offsets = to_byte_buffer(prepend_space(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._unjoined[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        keep_mask = np.ones(len(boundaries) - 1, bool)
        keep_mask[np.searchsorted(boundaries, offsets[:-1][np.diff(offsets) == 1])] = (
            False
        )
        starts = boundaries[:-1][keep_mask]
        return WordSpans(
            data,
            starts,
            np.diff(boundaries)[keep_mask],
            np.searchsorted(starts, offsets),
        )

    def lattice(self, pre_tokens: WordSpans) -> Lattice:
        """Build the lattice for the distinct pre-tokens."""
        codes, unique_indices = factorize(pre_tokens.hashes())
        starts = pre_tokens.starts[unique_indices]
        lengths = pre_tokens.lengths[unique_indices]
        trie = build_trie(pre_tokens.data, starts, lengths, self._backwards)
        matches = self._matches(trie)
        degrees = np.zeros(len(trie.parents), np.int64)
        for nodes, _, _ in matches:
            degrees[nodes] += 1
        unmatched = np.flatnonzero(degrees == 0)[1:]
        degrees[unmatched] = 1
        matches.append(
            (
                unmatched,
                self._vocabulary.byte_ids[trie.symbols[unmatched]],
                trie.parents[unmatched],
            )
        )

        offsets = sizes_to_offsets(degrees)
        pieces = np.empty(offsets[-1], np.int32)
        targets = np.empty(offsets[-1], np.int64)
        next_slot = offsets.copy()
        for nodes, piece_ids, ancestors in reversed(matches):
            edges = next_slot[nodes]
            pieces[edges], targets[edges], next_slot[nodes] = (
                piece_ids,
                ancestors,
                edges + 1,
            )
        log_probs = self._vocabulary.log_probs[pieces]
        return Lattice(
            offsets, pieces, targets, log_probs, trie.levels, trie.terminals[codes]
        )

    def _matches(self, trie: Trie) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return (source nodes, matched piece ids, target ancestors) for each piece length."""
        nodes = ancestors = np.arange(1, len(trie.parents))
        states = np.zeros(len(nodes), np.int64)
        matches = []
        while len(nodes):
            states = self._moves[states << 8 | trie.symbols[ancestors]].astype(np.int64)
            ancestors = trie.parents[ancestors]
            piece_ids = self._completed[states]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes[matched], piece_ids[matched], ancestors[matched]))
            active = np.flatnonzero((states > 0) & (ancestors > 0))
            nodes = nodes[active]
            ancestors = ancestors[active]
            states = states[active]
        return matches


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]

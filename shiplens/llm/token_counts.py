"""Token counts under a unigram vocabulary, computed by dynamic programming over a trie.

The distinct pre-tokens in a batch of texts are inserted into a trie. Forward scores are computed
once per node (i.e. per shared prefix), and each pre-token's count is read from its terminal node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiplens.llm.arrays import sums
from shiplens.llm.frames import select_id_and_text, id_field_ddl
from shiplens.llm.pieces import Lattice, LatticeBuilder, Vocabulary
from shiplens.llm.words import iter_chunks

# Larger batches share more prefixes, but need about 40 times their size in working memory.
_BATCH_BYTES = 2 << 20

# Allows for floating-point error when the same scores are summed in a different order.
_TIE_TOLERANCE = 1e-9


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens in the most likely segmentation of each full text, without a shuffle.

    Returns one row per input row: the id, ``n_tokens``, ``best_log_prob`` (of that segmentation)
    and ``log_likelihood`` (marginalised over all segmentations), both as natural logarithms. Ties
    are broken by fewest tokens. Null or empty texts return zeros. Rows are processed independently,
    so null and duplicate ids pass through. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(
        partial(_count_batch_tokens, vocabulary=vocabulary),
        f"{id_field_ddl(texts)}, n_tokens long, best_log_prob double, log_likelihood double",
    ).withColumnRenamed("id", id_column)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    builder = LatticeBuilder(vocabulary, backwards=False)
    for chunk in iter_chunks(batches, _BATCH_BYTES):
        pre_tokens = builder.pre_tokens(chunk["text"])
        lattice = builder.lattice(pre_tokens)
        (best_scores, counts), totals = _viterbi(lattice), lattice.log_totals()
        node_metrics = {
            "n_tokens": counts,
            "best_log_prob": best_scores,
            "log_likelihood": totals,
        }
        text_metrics = {
            name: sums(values[lattice.terminals], pre_tokens.bounds)
            for name, values in node_metrics.items()
        }
        yield pa.record_batch({"id": chunk["id"], **text_metrics})


def _viterbi(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Return the log probability and token count of each prefix's most likely segmentation."""
    best_scores = np.zeros(lattice.levels[-1])
    counts = np.zeros(lattice.levels[-1], np.int64)
    degrees = np.diff(lattice.bounds)
    for nodes, edges, edge_starts in lattice.by_depth():
        predecessors = lattice.targets[edges]
        scores = lattice.log_probs[edges] + best_scores[predecessors]
        best_scores[nodes] = np.maximum.reduceat(scores, edge_starts)
        is_best = scores >= best_scores[nodes].repeat(degrees[nodes]) - _TIE_TOLERANCE
        lengths = np.where(is_best, counts[predecessors] + 1, len(lattice.levels))
        counts[nodes] = np.minimum.reduceat(lengths, edge_starts)
    return best_scores, counts

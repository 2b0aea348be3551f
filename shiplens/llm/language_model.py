"""An n-gram language model with Katz backoff (Katz, 1987).

An observed n-gram is assigned its relative frequency, with a Good-Turing discount if it is rare.
The probability mass discounted in a context is redistributed to unseen words, in proportion to
their lower-order probability. The empty context spreads it uniformly over out-of-vocabulary words,
assumed to number the vocabulary size plus one, so that gibberish never scores well. N-grams are
not pruned.

The model grows with the corpus, so it is stored in partitioned tables and never broadcast. N-grams
are 64-bit hashes, and are shuffled in payloads packed by key range rather than as individual rows.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from shiplens.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    sums,
)
from shiplens.llm.frames import (
    Workspace,
    select_id_and_text,
    id_field_ddl,
    materialize,
    to_valid_utf8,
    write_table,
)
from shiplens.llm.packed import (
    PAYLOAD_SCHEMA,
    lookup_packed_keys,
    entries,
    pack,
    unpack,
    unpack_lookup_values,
)
from shiplens.llm.words import iter_chunks, tokenize_whitespace
from shiplens.operators.frames import union_all
from shiplens.sources import files
from shiplens.sources.scratch import output_folder

# Counts above this are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5

# Sentinel hashes for the start and end tokens, which no word can produce, and the empty context.
_BEGIN = np.uint64(1)
_END = np.uint64(2)
_NOTHING = np.uint64(0)

# Bytes of text per block (processed by one task at a time) and per shard (one key range).
_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20

_NGRAM_COUNT_DTYPE = np.dtype([("context", "u8"), ("suffix", "u8"), ("count", "i8")])
_MERGE_EVERY = 1_000_000


@dataclass(frozen=True)
class KatzModel:
    """A persisted model. ``folder`` contains an n-gram table and a context table per order."""

    folder: str
    discounted: list[list[float]]
    tokens: int
    words: int
    shards: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounted)

    def ngrams(self, spark: SparkSession, order: int) -> DataFrame:
        """Read each n-gram's ``count``, keyed by ``context`` and lower-order n-gram ``suffix``."""
        return spark.read.parquet(f"{self.folder}/ngrams/order={order}")

    def contexts(self, spark: SparkSession, order: int) -> DataFrame:
        """Read the normalising ``total`` and the ``backoff`` weight of each ``context``."""
        return spark.read.parquet(f"{self.folder}/contexts/order={order}")


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that ``train_katz`` saved in ``folder``."""
    return KatzModel(
        folder, **json.loads(files.read_text(spark, f"{folder}/model.json"))
    )


def train_katz(
    documents: DataFrame,
    order: int = 2,
    target: str | None = None,
    text_column: str = "text",
) -> KatzModel:
    """Count all n-grams up to ``order`` and save the model in the new folder ``target``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each
    text. Null texts are treated as empty, and duplicate rows are all counted. Other columns are
    ignored. With empty input, every token is the single out-of-vocabulary word, with probability 1.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    spark = documents.sparkSession
    folder = output_folder(spark, target)
    texts = documents.select(to_valid_utf8(text_column).alias("text"))
    shards = _size_in_bytes(texts) // _SHARD_BYTES + 1
    discount_tables = []
    lower_order_probs = None
    summary = {}
    for length in range(1, order + 1):
        ngram_counts = _count(texts, length, shards)
        if length == order:
            ngram_counts = ngram_counts.drop("key")
        ngrams = write_table(ngram_counts, f"{folder}/ngrams/order={length}")
        frequency_aggs = [
            count_if(col("count") == count)
            for count in range(1, _MAX_DISCOUNTED_COUNT + 2)
        ]
        num_tokens, num_distinct, *frequencies = ngrams.agg(
            F.sum("count"), F.count("*"), *frequency_aggs
        ).first()
        summary = summary or {
            "tokens": num_tokens or 0,
            "words": num_distinct,
            "shards": shards,
        }
        discount_tables.append(good_turing_counts(frequencies))
        good_turing_count = get(
            lit(discount_tables[-1]),
            least("count", lit(_MAX_DISCOUNTED_COUNT + 1)).cast("int"),
        )
        discounted = coalesce(good_turing_count, "count")
        with_lower_probs = (
            ngrams.join(lower_order_probs, "suffix")
            if length > 1
            else ngrams.withColumn("lower", lit(0))
        )
        contexts = write_table(
            _compute_backoff_weights(with_lower_probs, discounted),
            f"{folder}/contexts/order={length}",
        )
        if length < order:
            lower_order_probs = ngrams.join(contexts, "context").select(
                col("key").alias("suffix"), (discounted / col("total")).alias("lower")
            )
    files.create_text(
        spark,
        f"{folder}/model.json",
        json.dumps({"discounted": discount_tables, **summary}),
    )
    return load_katz(spark, folder)


def good_turing_counts(frequencies: list[int]) -> list[float]:
    """Return the discounted counts for 0 to k, given how many n-grams occur 1 to k + 1 times.

    If an estimate is not a valid discount, as in a tiny corpus, subtract 0.5 from the count instead.
    """
    *low_count_frequencies, cutoff_frequency = frequencies
    correction = (
        len(frequencies) * cutoff_frequency / frequencies[0] if frequencies[0] else 1
    )
    discounted = [0.0]
    for count, (frequency, next_frequency) in enumerate(
        zip(low_count_frequencies, frequencies[1:]), start=1
    ):
        estimate = 0.0
        if frequency and correction < 1:
            estimate = (
                (count + 1) * next_frequency / frequency - count * correction
            ) / (1 - correction)
        discounted.append(estimate if 0 < estimate < count else count - 0.5)
    return discounted


def _compute_backoff_weights(ngrams: DataFrame, discounted: Column) -> DataFrame:
    """Compute each context's total and the backoff weight that makes its probabilities sum to one.

    The ``lower`` column is the lower-order probability of the n-gram's last word.
    """
    context_sums = ngrams.groupBy("context").agg(
        F.sum("count").alias("seen"),
        F.sum(col("count") - discounted).alias("freed"),
        F.sum("lower").alias("lower"),
    )
    # Add a pseudocount to contexts with no discount, to reserve probability mass for unseen words.
    pseudocount = (col("freed") == 0).cast("long")
    total = col("seen") + pseudocount
    backoff = (
        (col("freed") + pseudocount) / total / greatest(1 - col("lower"), lit(1e-16))
    )
    return context_sums.select(
        "context", total.alias("total"), backoff.alias("backoff")
    )


def score_texts(
    documents: DataFrame,
    model: KatzModel,
    turns: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the base-10 log probability of each full text.

    Texts are hash-partitioned into blocks. Each block looks up only its distinct n-grams, so a
    frequent word costs one lookup per block. Blocks are processed in ``turns`` passes, each of which
    reads one packed copy of the model and keeps only its own lookup requests on disk.

    Returns, for each row: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (a unigram baseline with add-0.5 smoothing) and ``score``. A null text is treated
    as empty, so it has only an end token. Null and duplicate ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    total_bytes = _size_in_bytes(texts)
    num_blocks = total_bytes // _BLOCK_BYTES + 1
    shards = max(model.shards, total_bytes // _SHARD_BYTES)
    turns = min(turns, num_blocks)
    schema = f"{id_field_ddl(texts)}, n_tokens long, n_known long, base_score double, score double"

    def run_scoring_pass(pass_index: int, packed_model: DataFrame) -> DataFrame:
        # Score duplicate rows only once, so that they can't skew the block size.
        by_block = (
            texts.withColumn("block", pmod(xxhash64("id", "text"), lit(num_blocks)))
            .filter(col("block") % turns == pass_index)
            .repartition("block")
            .groupBy("block", "id", "text")
            .count()
            .groupBy("block")
        )
        lookup_requests = by_block.applyInArrow(
            lambda block: _build_lookup_requests(block, model, shards), PAYLOAD_SCHEMA
        )
        lookup_results = lookup_packed_keys(lookup_requests, packed_model).groupBy(
            "block"
        )
        return by_block.cogroup(lookup_results).applyInArrow(
            lambda block, block_results: _score_block(block, block_results, model),
            schema,
        )

    with Workspace(documents.sparkSession, dictionaries=False) as workspace:
        packed_model = workspace.store(
            _pack_model(documents.sparkSession, model, shards)
        )
        pass_scores = [
            materialize(run_scoring_pass(pass_index, packed_model))
            for pass_index in range(turns)
        ]
    return union_all(pass_scores).withColumnRenamed("id", id_column)


def _size_in_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts, counting eight bytes for each end token."""
    return texts.agg(F.sum(zeroifnull(octet_length("text")) + 8)).first()[0] or 0


def _ngram_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    return mix64(context.view(np.uint64) * GOLDEN_RATIO_64 + suffix.view(np.uint64))


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the context and suffix of the n-gram ending at each token, per order, and text offsets."""
    words = tokenize_whitespace(texts)
    sizes = np.diff(words.bounds)
    offsets = sizes_to_offsets(sizes + 1)
    tokens = np.full(offsets[-1], _END)
    tokens[concat_ranges(offsets[:-1], sizes)] = words.hashes()
    orders = [(np.full(len(tokens), _NOTHING), tokens)]
    while len(orders) < order:
        suffix = _ngram_key(*orders[-1])
        context = np.roll(suffix, 1)
        context[offsets[:-1]] = _BEGIN
        orders.append((context, suffix))
    return orders, offsets


def _count(texts: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the ``key``, ``context``, ``suffix`` and ``count`` of each distinct n-gram."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _BLOCK_BYTES):
            context, suffix = _extract_ngrams(chunk["text"], order)[0][-1]
            records = np.ones(len(context), _NGRAM_COUNT_DTYPE)
            records["context"], records["suffix"] = context, suffix
            yield pack(*_sum_counts_by_key(records), shards)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts.append(unpack(batch, _NGRAM_COUNT_DTYPE))
            if sum(map(len, partial_counts[1:])) > _MERGE_EVERY:
                partial_counts = [_sum_counts_by_key(np.concatenate(partial_counts))[1]]
        keys, records = _sum_counts_by_key(np.concatenate(partial_counts))
        columns = {
            "key": keys,
            **{name: records[name] for name in _NGRAM_COUNT_DTYPE.names},
        }
        merged_batch = pa.record_batch(
            {name: values.view(np.int64) for name, values in columns.items()}
        )
        # Sorting by context greatly improves compression of the stored table.
        yield merged_batch.take(records["context"].argsort())

    return (
        texts.mapInArrow(count_chunks, PAYLOAD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_shard, "key long, context long, suffix long, count long")
    )


def _sum_counts_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one record per key with its counts summed."""
    keys = _ngram_key(records["context"], records["suffix"])
    sort_indices = keys.argsort()
    group_starts = run_starts(keys[sort_indices])
    merged = records.take(sort_indices[group_starts])
    merged["count"] = np.add.reduceat(records["count"][sort_indices], group_starts)
    return keys[sort_indices[group_starts]], merged


def _pack_model(spark: SparkSession, model: KatzModel, shards: int) -> DataFrame:
    """Pack the model's tables to match ``_iter_lookup_keys``: n-grams, then contexts, per order."""

    def get_ngram_keys(table: pa.Table) -> np.ndarray:
        return _ngram_key(table["context"].to_numpy(), table["suffix"].to_numpy())

    def get_context_keys(table: pa.Table) -> np.ndarray:
        return table["context"].to_numpy().view(np.uint64)

    table_specs = []
    for order in range(1, model.order + 1):
        table_specs.append((model.ngrams(spark, order), get_ngram_keys, ["count"]))
        table_specs.append(
            (model.contexts(spark, order), get_context_keys, ["total", "backoff"])
        )
    return union_all(
        entries(*spec, table_id, shards) for table_id, spec in enumerate(table_specs)
    )


def _iter_lookup_keys(
    orders: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield the per-token lookup keys for each model table."""
    for context, suffix in orders:
        yield _ngram_key(context, suffix)
        yield context


def _build_lookup_requests(block: pa.Table, model: KatzModel, shards: int) -> pa.Table:
    orders, _ = _extract_ngrams(block["text"], model.order)
    pack_requests = partial(pack, shards=shards, block=block["block"][0].as_py())
    keys_by_table = enumerate(map(distinct, _iter_lookup_keys(orders)))
    return pa.Table.from_batches(
        [pack_requests(keys, keys, table=table_id) for table_id, keys in keys_by_table]
    )


def _score_block(
    block: pa.Table, lookup_results: pa.Table, model: KatzModel
) -> pa.Table:
    orders, offsets = _extract_ngrams(block["text"], model.order)
    values_by_table = [
        unpack_lookup_values(keys, lookup_results, table_id)
        for table_id, keys in enumerate(_iter_lookup_keys(orders))
    ]
    word_counts = values_by_table[0][:, 0]

    def compute_probabilities(order: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the probability of each selected token given the preceding ``order - 1`` words."""
        if order == 0:
            return np.full(len(token_indices), 1 / (model.words + 1))
        counts = values_by_table[2 * order - 2][token_indices, 0]
        contexts = values_by_table[2 * order - 1][token_indices]
        totals = contexts[:, 0]
        backoffs = contexts[:, -1]
        is_seen = counts > 0
        is_rare = counts <= _MAX_DISCOUNTED_COUNT
        counts[is_rare] = np.take(
            model.discounted[order - 1], counts[is_rare].astype(np.int64)
        )
        probs = np.where(totals > 0, backoffs, 1.0)
        probs[is_seen] = counts[is_seen] / totals[is_seen]
        probs[~is_seen] *= compute_probabilities(order - 1, token_indices[~is_seen])
        return probs

    baseline_probs = (word_counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
    scores = pa.table(
        {
            "id": block["id"],
            "n_tokens": np.diff(offsets),
            "n_known": sums(word_counts > 0, offsets),
            "base_score": sums(np.log10(baseline_probs), offsets),
            "score": sums(
                np.log10(compute_probabilities(model.order, np.arange(offsets[-1]))),
                offsets,
            ),
        }
    )
    return scores.take(parent_indices(block["count"].to_numpy()))

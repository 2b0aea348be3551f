"""Jobs that run each operator over a full corpus table with production settings.

A corpus directory contains Parquet tables named ``NAME.parquet``: ``documents`` (doc_id, text),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    length,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from shiplens.llm.decontamination import find_benchmark_contamination
from shiplens.llm.embedding_dedup import find_near_duplicate_vectors
from shiplens.llm.html_extraction import extract_main_text, fit_weights
from shiplens.llm.language_model import score_texts, train_katz
from shiplens.llm.licenses import scan_licenses
from shiplens.llm.line_dedup import remove_repeated_lines
from shiplens.llm.minhash import find_near_duplicates
from shiplens.llm.pieces import load_vocabulary
from shiplens.llm.segmentations import sample_segmentations
from shiplens.llm.token_counts import count_tokens
from shiplens.llm.toxicity import ToxicityModel, train_toxicity

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the corpus directory ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_toxicity_from_labels(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train with toxic documents as positives, using other labels only to estimate the prior."""
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity(documents, labels.filter(is_toxic), prior)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, source, "labels")
    model = train_toxicity_from_labels(
        documents.filter(~held_out), labels.filter(~held_out)
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and return each document's text with counts."""
    return remove_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, fitting weights on pages that mark up their main content."""
    pages = read_table(spark, source, "pages")
    extracted_df = extract_main_text(pages, fit_weights(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "start", "stop")


def token_counts(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document, for budgeting a training run."""
    return count_tokens(
        read_table(spark, source, "documents"), load_vocabulary(model_file)
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), within="label"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log probability under a corpus bigram model, holding out 20%."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(1, 5)
    model = train_katz(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's ``licenses``.

    ``license`` and ``dice`` hold the best match and its Dice coefficient, or null if none match.
    """
    documents = read_table(spark, source, "documents")
    matches_df = (
        scan_licenses(documents)
        .groupBy("doc_id")
        .agg(
            F.min(struct(-col("dice"), "license"))["license"].alias("license"),
            F.max("dice").alias("dice"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    scanned_df = documents.select("doc_id").join(matches_df, "doc_id", "left")
    return scanned_df.withColumn("licenses", coalesce("licenses", array()))


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and highest-coverage item."""
    documents = read_table(spark, source, "documents")
    matches_df = (
        find_benchmark_contamination(documents, read_table(spark, source, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
        )
    )
    return (
        documents.select("doc_id")
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("coverage").alias("coverage"),
            "item_id",
        )
    )


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Sample encodings of each document, each with a checksum of its decoded text."""
    encoded_df = sample_segmentations(
        documents, load_vocabulary(model_file), decoded=True
    )
    summary_columns = {
        "n_pieces": array_size("piece_ids"),
        "decoded_crc32": crc32("decoded"),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


def sentencepiece_samples(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with round-trip checksums."""
    return encode_documents(read_table(spark, source, "documents"), model_file)


def minhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash over two-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"), shingle_words=2)

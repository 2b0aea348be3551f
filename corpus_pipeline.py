"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then tokenize.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from shiplens.llm.decontamination import find_benchmark_contamination
from shiplens.llm.frames import Workspace, materialize
from shiplens.llm.jobs import (
    TOXICITY_THRESHOLD,
    encode_documents,
    read_table,
    train_toxicity_from_labels,
)
from shiplens.llm.line_dedup import remove_repeated_lines
from shiplens.llm.minhash import find_near_duplicates

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and ``labels``, and drop the documents it flags.

    Null text is scored as an empty string. Rows with a null id are scored like any other row.
    """
    model = train_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(*DOCUMENT_COLUMNS).filter(model.score() < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed.

    Documents with no lines to begin with are kept. ``n_chars`` is recomputed for modified text.
    """
    is_modified = col("n_removed") > 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_modified | (col("n_removed") < col("n_lines")))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no id or no words are kept."""
    clusters = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return _exclude_rejected(docs, clusters.filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item, including those with a null id."""
    keyed_docs = docs.select(
        *DOCUMENT_COLUMNS, xxhash64("doc_id", "text").alias("version")
    )
    keyed_docs = keyed_docs.withColumn("key", struct("doc_id", "version"))
    contaminated = find_benchmark_contamination(
        keyed_docs, read_table(spark, sf_dir, "benchmark"), id_column="key"
    )
    return _exclude_rejected(keyed_docs, contaminated, "key")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled SentencePiece encodings of each document. Null text yields null pieces."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _exclude_rejected(
    docs: DataFrame, rejected: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    return docs.join(rejected.select(join_key), join_key, "left_anti").select(
        *DOCUMENT_COLUMNS
    )

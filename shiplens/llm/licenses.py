"""Detect licences in documents by Dice similarity of word bigrams, using Spark built-in functions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    broadcast,
    ceil,
    col,
    concat,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shiplens.llm.frames import column, exact_ratio
from shiplens.llm.license_templates import TEMPLATES
from shiplens.operators.frames import with_columns_once

# Limit the total template size, because the template bigrams are broadcast.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]++"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\n\p{L}\p{N}]*+\n"
_SENTENCE_BREAK_PATTERN = r"\. (?=\p{Lu})"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licences by matching passages of each document against ``templates`` (name, text).

    A licence may be a whole file or a short notice, so the full text, each paragraph, each line
    and each sentence within a line are compared. Matching ignores case, punctuation, line wrapping
    and the "licence"/"license" spelling. A passage matches its most similar template if their Dice
    coefficient is at least ``threshold``; ties are broken by licence name, in ascending order.

    Returns one row per id and ``license``, with the highest ``dice`` and its ``passage``. Null texts
    and texts with fewer than two words never match. Results are grouped by id, including null, so
    duplicate rows have no effect. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARACTERS:,} characters"
        )
    numerator, denominator = exact_ratio(threshold)
    total_size = col("size") + col("template_size")

    def meets_threshold(overlap: Column) -> Column:
        return 2 * overlap * denominator >= total_size * numerator

    passages = documents.select(
        column(id_column).alias("id"),
        explode(_split_passages(column(text_column).cast("string"))).alias("passage"),
    )
    template_bigrams = _build_template_bigrams(documents.sparkSession, templates)
    # Prefix filter: a match must contain at least one of the template's first prefix_length bigrams.
    template_size = col("template_size")
    prefix_length = (
        template_size
        - ceil(template_size * numerator / (2 * denominator - numerator))
        + 1
    )
    prefix_bigram = explode(
        F.slice(sort_array("template_bigrams"), 1, prefix_length.cast("int"))
    )
    prefix_index = template_bigrams.select(
        "template", template_size, prefix_bigram.alias("bigram")
    )
    passages = _with_bigrams(passages, "passage")
    best_matches = (
        passages.withColumn("bigram", explode("bigrams"))
        .join(broadcast(prefix_index), "bigram")
        .filter(meets_threshold(least("size", "template_size")))
        .join(broadcast(template_bigrams.drop("template_size")), "template")
        .withColumn(
            "overlap", array_size(array_intersect("bigrams", "template_bigrams"))
        )
        .filter(meets_threshold(col("overlap").cast("long")))
        .withColumn("rank", -2 * col("overlap") / total_size)
        .groupBy("id", "passage")
        .agg(F.min(struct("rank", "license")).alias("best"))
    )
    return (
        best_matches.groupBy("id", "best.license")
        .agg(F.min(struct("best.rank", "passage")).alias("best"))
        .select("id", "license", (-col("best.rank")).alias("dice"), "best.passage")
        .withColumnRenamed("id", id_column)
    )


def _split_passages(text: Column) -> Column:
    paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
    lines = split(text, "\n")
    sentences = flatten(
        transform(lines, lambda line: split(line, _SENTENCE_BREAK_PATTERN))
    )
    return array_distinct(concat(array(text), paragraphs, lines, sentences))


def _with_bigrams(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``bigrams``, the normalised text's distinct bigram hashes, and their count, ``size``."""
    normalized_text = replace(lower(text_column), lit("licence"), lit("license"))
    df = with_columns_once(
        df, {"words": regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0)}
    )
    words = col("words")
    next_words = F.slice(words, 2, array_size(words))
    bigrams = array_distinct(
        transform(next_words, lambda word, i: xxhash64(words[i], word))
    )
    df = with_columns_once(df, {"words": bigrams}).withColumnRenamed("words", "bigrams")
    return df.withColumn("size", array_size("bigrams").cast("long"))


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = zip(*templates)
    table = pa.table(
        {"template": range(len(templates)), "license": names, "text": texts}
    )
    return _with_bigrams(spark.createDataFrame(table), "text").select(
        "template",
        "license",
        col("size").alias("template_size"),
        col("bigrams").alias("template_bigrams"),
    )

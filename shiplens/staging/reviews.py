"""Staged reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shiplens.functions.parsing import parse_decimal, parse_time

MIN_SCORE = 1
MAX_SCORE = 5
MAX_NEGATIVE_REVIEW_SCORE = 2


def has_valid_score() -> Column:
    """Return whether a raw review's score is numeric and within the valid range."""
    return parse_decimal("review_score").between(MIN_SCORE, MAX_SCORE)


def has_comment() -> Column:
    """Return whether a raw review's message contains a non-whitespace character."""
    return col("review_comment_message").rlike(r"[^ \t\r\n]")


def parse_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Add ``score``, ``created_ts`` and ``answered_ts`` to the raw columns."""
    return raw_reviews.withColumns(
        {
            "score": parse_decimal("review_score"),
            "created_ts": parse_time("review_creation_date"),
            "answered_ts": parse_time("review_answer_timestamp"),
        }
    )

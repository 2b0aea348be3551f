"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, so prose outscores the surrounding markup.
A token's score depends on how often tokens with the same context fall within the main content of
labelled pages. A single linear scan then finds the highest-scoring contiguous region.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from shiplens.llm.frames import to_valid_utf8
from shiplens.llm.html_tokens import (
    BOILERPLATE,
    INSIDE,
    OUTSIDE,
    UNDECLARED,
    Token,
    tokenize,
    assign_zones,
)

# A token's context: whether it is a tag, its zone and its role.
Context = tuple[bool, str, str]

# Penalty for a tag with content probability 0. A word with content probability 1 scores 1.
_TAG_COST = 3.25

# Prior probability that a token belongs to the main content.
_PRIOR_BY_ZONE = {INSIDE: 0.999, OUTSIDE: 0.001}
_PRIOR_BY_ROLE = {
    "prose": 0.95,
    "heading": 0.9,
    "listing": 0.8,
    "other": 0.5,
    "links": 0.02,
    BOILERPLATE: 0.001,
}
_PRIOR_PSEUDOCOUNT = 20

_TEXT_FIELDS = pa.struct(
    [("text", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]
)


def fit_weights(
    pages: DataFrame, html_column: str = "html", span_columns: Sequence[str] = ()
) -> dict[Context, float]:
    """Fit word and tag weights for each context from all labelled ``pages``.

    ``span_columns`` name the start and stop character offsets of the main content. A page without
    them is labelled from its markup if it declares an article or main element, and is otherwise
    skipped. Every token is also counted under the undeclared zone, so that the weights generalize
    to pages without such markup. With no labels at all, the priors still give usable weights.
    """
    start, stop = [col(name) for name in span_columns] or [lit(None)] * 2
    labelled_df = pages.select(
        to_valid_utf8(html_column), start.cast("long"), stop.cast("long")
    )
    counts_df = (
        labelled_df.toDF("html", "start", "stop")
        .mapInArrow(
            _count_tokens,
            "tag boolean, zone string, role string, within long, total long",
        )
        .groupBy("tag", "zone", "role")
        .sum("within", "total")
    )
    counts_by_context = {tuple(row[:3]): row[3:] for row in counts_df.collect()}
    weights = {}
    for zone in (INSIDE, OUTSIDE, UNDECLARED):
        for role, role_prior in _PRIOR_BY_ROLE.items():
            prior_count = _PRIOR_PSEUDOCOUNT * _PRIOR_BY_ZONE.get(zone, role_prior)
            for is_tag in (False, True):
                content_count, total_count = counts_by_context.get(
                    (is_tag, zone, role), (0, 0)
                )
                prob = (content_count + prior_count) / (
                    total_count + _PRIOR_PSEUDOCOUNT
                )
                weights[is_tag, zone, role] = _TAG_COST * (prob - 1) if is_tag else prob
    return weights


def extract_main_text(
    pages: DataFrame, weights: Mapping[Context, float], html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its ``start`` and ``stop`` character offsets in the HTML.

    Ads and other boilerplate inside the region are removed. Character references are decoded,
    whitespace within a block is collapsed, and blocks are separated by a blank line. Ties go to the
    earliest region. A page that is null, empty or all boilerplate yields empty text at offset 0.
    Pages are never truncated, and rows are processed independently. The three new columns overwrite
    existing columns with the same names. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html.as_py() or "", weights) for html in batch],
            _TEXT_FIELDS,
        )

    extracted = arrow_udf(extract_batch, "text string, start long, stop long")(
        to_valid_utf8(html_column)
    )
    return pages.withColumns({name: extracted[name] for name in _TEXT_FIELDS.names})


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the contiguous slice with the largest sum, which is empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _extract_page_text(
    html: str, weights: Mapping[Context, float]
) -> tuple[str, int, int]:
    tokens = tokenize(html)
    region = tokens[
        find_max_subarray(
            list(map(partial(_score_token, weights), tokens, assign_zones(tokens)))
        )
    ]
    text_tokens = [
        token for token in region if token.text and token.role != BOILERPLATE
    ]
    blocks = [
        " ".join("".join(token.text for token in block).split())
        for _, block in groupby(text_tokens, lambda token: token.block)
    ]
    text = "\n\n".join(filter(None, blocks))
    return (text, text_tokens[0].start, text_tokens[-1].stop) if text else ("", 0, 0)


def _score_token(weights: Mapping[Context, float], token: Token, zone: str) -> float:
    if token.text is None:
        return weights[True, zone, token.role]
    # Boilerplate text is never returned, so score it as OUTSIDE to avoid biasing region selection.
    return (
        token.words
        * weights[False, OUTSIDE if token.role == BOILERPLATE else zone, token.role]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page in zip(*batch.columns):
            for context, count, is_content in _label_tokens(
                *(value.as_py() for value in page)
            ):
                total_counts[context] += count
                content_counts[context] += count * is_content
    if total_counts:
        rows = [
            (*context, content_counts[context], count)
            for context, count in total_counts.items()
        ]
        yield pa.record_batch(
            list(zip(*rows)), ["tag", "zone", "role", "within", "total"]
        )


def _label_tokens(
    html: str | None, start: int | None, stop: int | None
) -> Iterator[tuple[Context, int, bool]]:
    tokens = tokenize(html or "")
    token_zones = assign_zones(tokens)
    if start is None or stop is None:
        content_tokens = [
            token for token, zone in zip(tokens, token_zones) if zone == INSIDE
        ]
        content_tokens = [
            token for token in content_tokens if token.role != BOILERPLATE
        ]
        if not content_tokens:
            return
        start = content_tokens[0].start
        stop = content_tokens[-1].stop
    for token, zone in zip(tokens, token_zones):
        is_tag = token.text is None
        is_content = start <= token.start < stop and (
            is_tag or token.role != BOILERPLATE
        )
        for context_zone in {zone, UNDECLARED}:
            yield (is_tag, context_zone, token.role), token.words + is_tag, is_content

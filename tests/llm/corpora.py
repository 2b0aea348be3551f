"""Helpers for building small synthetic corpora and checking test results."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu hä ji ko lu mé ni po ra su ti vo".split()


def random_words(rng: random.Random, count: int, longest: int = 3) -> list[str]:
    """Generate words of 1 to ``longest`` syllables. Short words recur often, long ones rarely."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, longest))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into byte tokens, lowercasing only A to Z."""
    return (text or "").encode().lower().split()


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def index_by_id(rows: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in rows.collect()}


def expected_component_ids(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def runs_python(rows: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Arrow|Pandas", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )

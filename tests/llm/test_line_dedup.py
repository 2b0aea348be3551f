"""Test that line deduplication exactly matches a brute-force comparison of all line pairs."""

import random
from fractions import Fraction

import pytest

from shiplens.llm import line_dedup
from shiplens.llm.frames import Workspace
from shiplens.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    index_by_id,
    create_documents_df,
    apply_random_edits,
    random_words,
    runs_python,
)
from tests.support.traffic import shuffled


def deduplicate_by_brute_force(rows, threshold):
    seen_token_sets, deduplicated = [], {}
    for doc_id, text in sorted(rows):
        lines = []
        for line in text.split("\n"):
            tokens = set(line.lower().split())
            if not any(
                len(tokens & seen) >= threshold * len(tokens | seen)
                for seen in seen_token_sets
            ):
                lines.append(line)
            if tokens:
                seen_token_sets.append(tokens)
        deduplicated[doc_id] = "\n".join(lines)
    return deduplicated


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_matches_brute_force_on_near_duplicate_clusters(spark, threshold):
    rng = random.Random(3)
    lines = []
    # The last cluster is large enough for its tokens to be treated as high-frequency.
    for size, copies in {
        1: 9,
        3: 30,
        5: 30,
        9: 40,
        30: 40,
        85: 60,
        300: 20,
        20: 400,
    }.items():
        original = random_words(rng, size)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 3))
            for _ in range(copies)
        ]
    lines += [random_words(rng, rng.randint(1, 12), longest=1) for _ in range(150)]
    rng.shuffle(lines)
    rows = [
        (start - 300, "\n".join(map(" ".join, lines[start : start + 6])))
        for start in range(0, 780, 6)
    ]

    result = index_by_id(
        remove_repeated_lines(create_documents_df(spark, rows), float(threshold))
    )

    assert {
        doc_id: row.text for doc_id, row in result.items()
    } == deduplicate_by_brute_force(rows, Fraction(threshold))
    assert 100 < sum(row.n_removed for row in result.values()) < 760


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    stored_dfs, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda *args: stored_dfs.append(args[1]) or original_store(*args),
    )
    long_line = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (1, "a b c d\n\n \t\nA\tb  c d e\r\nx", "first", 7),
        (2, None, None, None),
        (3, "", "empty", 7),
        (None, "a b c d\na b c d", "no id", 7),
        (4, "own line\nx", "twice", 7),
        (4, "own line\nx", "twice", 7),
        (4, "x\nanother text", "same id", 7),
        (5, long_line, "long", 7),
        (6, long_line + " more", "long copy", 7),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, `line.no` string, n_lines int"
    )

    result_df = remove_repeated_lines(docs_df.withColumn("row", docs_df["n_lines"]))

    assert result_df.columns == [
        "doc_id",
        "text",
        "line.no",
        "row",
        "n_lines",
        "n_removed",
    ]
    assert sorted(
        map(tuple, result_df.drop("row").collect()), key=lambda row: str(row[2])
    ) == [
        (2, None, None, 0, 0),
        (3, "", "empty", 0, 0),
        (1, "a b c d\n\n \t\nx", "first", 3, 1),
        (5, long_line, "long", 1, 0),
        (6, "", "long copy", 1, 1),
        (None, "a b c d\na b c d", "no id", 2, 0),
        (4, "another text", "same id", 2, 1),
        (4, "own line", "twice", 2, 1),
        (4, "own line", "twice", 2, 1),
    ]
    assert stored_dfs and not any(map(runs_python, [*stored_dfs, result_df]))


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verified = line_dedup._SimilarityJoin._verified
    monkeypatch.setattr(
        line_dedup._SimilarityJoin,
        "_verified",
        lambda self, pairs_df: candidate_counts.append(pairs_df.count())
        or original_verified(self, pairs_df),
    )
    prefix = " ".join(f"w{i}" for i in range(40))
    rows = [(doc_id, f"{prefix} own{doc_id}") for doc_id in range(2000)]

    result_df = remove_repeated_lines(create_documents_df(spark, rows))

    assert [row.doc_id for row in result_df.filter("text != ''").collect()] == [0]
    assert sum(candidate_counts) < 10 * len(rows)


def test_clusters_without_frequent_tokens_avoid_quadratic_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = line_dedup._SimilarityJoin._verified
    monkeypatch.setattr(
        line_dedup._SimilarityJoin,
        "_verified",
        lambda self, pairs_df: candidate_counts.append(pairs_df.count())
        or original_verified(self, pairs_df),
    )
    prefixes = [" ".join(f"{cluster}{i}" for i in range(40)) for cluster in "abc"]
    rows = [(doc_id, f"{prefixes[doc_id % 3]} own{doc_id}") for doc_id in range(600)]

    result_df = remove_repeated_lines(create_documents_df(spark, rows))

    assert sorted(row.doc_id for row in result_df.filter("text != ''").collect()) == [
        0,
        1,
        2,
    ]
    assert sum(candidate_counts) < 10 * len(rows)


def test_whitespace_is_not_a_token_and_session_config_is_unchanged(spark):
    original_conf = spark.conf.getAll
    rows = [
        (1, "a b c d\n p  q r \nv w x y z"),
        (2, " a  b c d e \n p q  r s \nv\vw\fx\ty\r"),
    ]

    result = index_by_id(remove_repeated_lines(create_documents_df(spark, rows)))

    assert [result[1].text, result[2].text] == [rows[0][1], " p q  r s "]
    assert spark.conf.getAll == original_conf


def test_collects_retained_lines_across_blocks_in_one_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = spark.range(200).selectExpr(
        "1 AS doc", "int(id) AS line_no", "7L AS version"
    )

    with shuffled(spark) as shuffle_metrics:
        (row,) = line_dedup._collect_retained_lines(
            lines_df, lines_df.filter("line_no % 5 = 0")
        ).collect()

    assert sorted(row.staying) == [line_no for line_no in range(200) if line_no % 5]
    assert shuffle_metrics["rows"] == 240


def test_lines_are_split_once_for_counting_and_ranking(spark, monkeypatch):
    spark.catalog.clearCache()
    plans, original_store = {}, Workspace.store

    def record_plan_and_store(workspace, df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        plans.update(dict.fromkeys(set(df.columns) - set(plans), plan))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", record_plan_and_store)

    result = index_by_id(
        remove_repeated_lines(
            create_documents_df(spark, [(1, "a b c d"), (2, "a a b c d e")])
        )
    )

    assert [result[1].n_removed, result[2].n_removed] == [0, 1]
    for column in ("levels", "prefix"):
        uncached_plan, _, cached_plan = plans[column].partition("InMemoryRelation")
        assert "split(" not in uncached_plan and "split(" in cached_plan
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0

"""Test the license scan against a brute-force comparison of all passages and templates."""

import random
import re
from itertools import pairwise

import pytest

from shiplens.llm.jobs import license_scan, read_table
from shiplens.llm.license_templates import TEMPLATES
from shiplens.llm.licenses import scan_licenses
from tests.llm.corpora import create_documents_df, apply_random_edits, runs_python


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_scan_matches_brute_force_on_edited_licenses(spark):
    rng = random.Random(5)
    texts = []
    for _, template in rng.sample(TEMPLATES, 60) + list(TEMPLATES[:6]) * 6:
        words = re.findall(r"\w+", template.lower())
        texts.append(
            " ".join(
                apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 4))
            )
        )
    expected = {}
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        neg_dice, name = min(
            (
                -2
                * len(doc_bigrams & bigrams(text))
                / (len(doc_bigrams) + len(bigrams(text))),
                name,
            )
            for name, text in TEMPLATES
        )
        if -neg_dice >= 0.8:
            expected[doc_id, name] = -neg_dice

    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))

    assert {row[:2]: row.dice for row in matches_df.collect()} == pytest.approx(
        expected
    )
    assert 30 < len(expected) < len(texts)
    assert not runs_python(matches_df)


def test_finds_notices_at_any_position_and_handles_edge_case_rows(spark):
    header = "\n".join(f"# {line}" for line in TEMPLATES[4][1].splitlines())
    rows = [
        (
            1,
            "Copyright 2020 Somebody. ALL RIGHTS RESERVED. Do not fold or staple this page.",
        ),
        (2, f"{header}\n\n" + "".join(f"total{i} = 0\n" for i in range(500))),
        (
            3,
            "filler " * 200_000
            + "\nReleased under the MIT licence\nLicensed under CC BY-SA 4.0",
        ),
        (4, None),
        (5, ""),
        (6, "All the rights of the licensed driver were reserved for later."),
        *[(None, "All rights reserved.")] * 2,
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'x' AS license", "0 AS size"
    )

    actual = (
        scan_licenses(docs_df).drop("passage").orderBy("doc_id", "license").collect()
    )

    assert list(map(tuple, actual)) == [
        (None, "All-Rights-Reserved", 1.0),
        (1, "All-Rights-Reserved", 1.0),
        (2, "Apache-2.0", 1.0),
        (3, "CC-BY-SA-4.0", 1.0),
        (3, "MIT", 1.0),
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_breaks_ties_by_license_name(spark):
    templates = [("second", "a b c d e x"), ("first", "a b c d e y")]
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, "a b c d e z")]), templates
    ).collect()
    assert (row.license, row.dice) == ("first", 0.8)


def test_job_reports_every_sample_document(spark, sample):
    licenses_df = license_scan(spark, sample)
    for row in (
        read_table(spark, sample, "documents")
        .join(licenses_df, "doc_id", "left")
        .collect()
    ):
        assert ("MIT" in row.licenses) == (
            "Released under the MIT License." in row.text
        )

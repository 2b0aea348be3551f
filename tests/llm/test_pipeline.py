"""Test that each pipeline stage drops exactly the documents designed to trigger it."""

import random
import zlib

import pytest

import corpus_pipeline
from shiplens.sources.scratch import spill
from tests.llm.corpora import random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, texts, toxicity_labels, benchmark_items):
    tables = {
        "documents": (
            [(doc_id, text, None, "s", len(text or "")) for doc_id, text in texts],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (list(toxicity_labels.items()), "doc_id long, toxic int"),
        "benchmark": (list(enumerate(benchmark_items)), "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    words = {doc_id: random_words(rng, 80) for doc_id in range(200)}
    # "zorkal" is a synthetic word stem that stands in for toxic terms.
    for doc_id in range(160, 200):
        words[doc_id] += [f"zorkal{suffix}" for suffix in random_words(rng, 4)]
    texts = {doc_id: " ".join(text) for doc_id, text in words.items()}
    item = random_words(rng, 20)
    texts[300] = texts[1]
    texts[301] = f"{texts[2]} more\na line of its own"
    texts[302] = "\n".join(
        " ".join(words[3][start : start + 20]) for start in range(0, 80, 20)
    )
    texts[303] = " ".join(item[10:] + random_words(rng, 50) + item[:10])
    edge_cases = [
        (400, None),
        (401, ""),
        (None, "no id"),
        (None, " ".join(item)),
        *[(402, "twice")] * 2,
    ]
    labels = {doc_id: int(doc_id >= 160) for doc_id in range(0, 200, 2)} | {1: None}
    source = write_corpus(
        spark, tmp_path, [*texts.items(), *edge_cases], labels, [" ".join(item)]
    )

    docs_df, dropped_ids = spark.read.parquet(f"{source}/documents.parquet"), {}
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        retained_df = spill(
            stage(spark, docs_df.selectExpr("*", "1 AS key", "2 AS kept"), source)
        )
        assert retained_df.dtypes == docs_df.dtypes
        dropped_df = (
            docs_df.select("doc_id")
            .exceptAll(retained_df.select("doc_id"))
            .orderBy("doc_id")
        )
        docs_df, dropped_ids[name] = retained_df, [
            row.doc_id for row in dropped_df.collect()
        ]

    assert dropped_ids == {
        "toxicity": list(range(160, 200)),
        "line_dedup": [300],
        "minhash_dedup": [302],
        "decontamination": [None, 303],
    }
    assert docs_df.filter("doc_id = 301").first() == (
        301,
        "a line of its own",
        None,
        "s",
        17,
    )
    assert {
        (row.doc_id, row.decoded_crc32)
        for row in encode(spark, docs_df, source).collect()
    } == {
        (row.doc_id, None if row.text is None else zlib.crc32(row.text.encode()))
        for row in docs_df.collect()
    }


@pytest.mark.parametrize("texts", [[], [(1, "the same words"), (2, "the same words")]])
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, texts):
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, {}, [])
    )
    assert {row.doc_id for row in encoded_df.collect()} == {
        doc_id for doc_id, _ in texts[:1]
    }

"""Test the deduplication jobs against their SQL definitions on the sample corpus."""

import duckdb
import pytest

from shiplens.definitions import build_definition_sql
from shiplens.llm.jobs import line_dedup, minhash_dedup
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("job", "scale"), [(line_dedup, "sf0.001"), (minhash_dedup, "sf0.01")]
)
def test_job_matches_sql_definition(spark, data_dir, job, scale):
    with duckdb.connect() as connection:
        documents = connection.read_parquet(str(data_dir / scale / "documents.parquet"))
        documents.create_view("documents")
        expected = connection.sql(build_definition_sql(job.__name__))
        actual_df = job(spark, str(data_dir / scale))
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())

"""Tests for the exact corpus queries against reference SQL that compares text instead of hashes."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickledger.catalog import render_sql
from clickledger.llm import queries
from tests.llm.support import SCHEMA, make_document, edge_case_documents, random_lines
from tests.support import assert_same_rows

SQL_DEFINED_QUERIES = [
    "quality_verdicts",
    "repeated_bytes",
    "repeated_lines",
    "repeated_words",
]


@pytest.fixture(scope="module")
def mixed_dir(sample_rows, tmp_path_factory) -> str:
    """Write sample, short edge-case and footer documents, with the unique IDs the SQL requires."""
    edge_case_rows = [
        row for row in edge_case_documents() if (row["n_chars"] or 0) < 10_000
    ]
    footer_rows = [
        make_document(n, f"{random_lines(n, n)}\nPage {n} of 9.", source=None)
        for n in range(9)
    ]
    rows = [
        row | {"doc_id": n}
        for n, row in enumerate([*sample_rows, *edge_case_rows, *footer_rows])
    ]
    data_dir = tmp_path_factory.mktemp("mixed")
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_reference_sql(spark, mixed_dir, name):
    result = getattr(queries, name)(spark, mixed_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{mixed_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(render_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())

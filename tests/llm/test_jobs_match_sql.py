"""Compare corpus job output with the reference SQL queries, row by row."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from paysieve.llm.jobs import ngram_jaccard_join
from paysieve.llm.jobs_sql import NGRAM_JACCARD_JOIN
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import assert_same_rows, create_df, records


def test_jaccard_join_matches_sql_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    table = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*load_sample_documents(sample_dir), *make_edge_case_documents()],
    ).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", table).sql(NGRAM_JACCARD_JOIN)
        )
    assert any(row["component_id"] != row["doc_id"] for row in records(expected))
    assert_same_rows(ngram_jaccard_join(spark, str(tmp_path)), expected)

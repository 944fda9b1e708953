"""Check that each corpus query expressible in SQL matches its reference SQL definition."""

import duckdb
import pyarrow as pa
import pytest

from assayer.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        pytest.param(
            queries.nearest_vectors,
            queries_sql.NEAREST_VECTORS,
            "embeddings",
            id="vectors",
        ),
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            "documents",
            id="passages",
        ),
    ],
)
def test_query_matches_reference_sql_on_stored_tables(spark, query, sql, table):
    input_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.register(table, queries.read(spark, input_dir, table).toArrow())
        expected = pa.table(connection.sql(sql).arrow())
    assert expected.num_rows
    assert_same_rows(query(spark, input_dir), expected)

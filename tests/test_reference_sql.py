"""Every query with reference SQL returns the same rows on Spark as the SQL on DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows, reference_sql_files, spark_rows
from flowsurge import jobs

SQL = reference_sql_files()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    expected = duckdb_rows(tables_dir, SQL[name].read_text())
    actual = spark_rows(getattr(jobs, name)(spark, tables_dir))
    assert_same_rows(actual, expected)

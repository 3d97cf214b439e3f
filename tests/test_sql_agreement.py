"""Test that each job with a reference SQL query returns the same rows and column types as that query in DuckDB."""

import inspect

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.cli import discover_jobs
from newsloom.plans import matrices, streams
from newsloom.schemas import TABLE_SCHEMAS
from tests.compare import assert_rows

CASES = [
    pytest.param(job, sql, id=name)
    for name, job in discover_jobs().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
]
CASES.append(
    pytest.param(
        streams.stream_matrix_product,
        matrices.SPARSE_MATRIX_MULTIPLY_SQL,
        id="stream_product",
    )
)
SIX_DECIMAL_JOBS = (matrices.sparse_times_dense, matrices.matrix_chain_product)


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    result = job(spark, data_dir)
    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_rows(
        result,
        expected.to_pylist(),
        tolerance=1.1e-6 if job in SIX_DECIMAL_JOBS else 1e-10,
    )

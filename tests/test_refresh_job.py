"""A delivery is applied to cubes and exports exactly once; readers never see mixed cube versions."""

import pyarrow.parquet as pq
import pytest
from aeromart.jobs import queries
from aeromart.jobs.cubes import refresh_cubes, read_cubes
from aeromart.sql_statements import load_statements
from tests.support.comparison import rows, run_sql

STATEMENTS = load_statements()


def expected_sizes(data_dir):
    return sorted(
        row[:4] for row in run_sql(STATEMENTS["cube_refresh_job"], data_dir)[1]
    )


def test_empty_input_produces_only_empty_exports(spark, empty_dir):
    expected = [("after", f"bq{n}", "Export", 0, 0) for n in range(1, 6)]
    assert rows(queries.delivery_refresh_job(spark, empty_dir)) == expected

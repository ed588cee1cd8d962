"""Assertions on the state of the warehouse after a job has run."""

from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from aeromart.plans.cubes.definitions import Cube
from aeromart.plans.star import Star
from aeromart.schemas import STAR_TABLES
from aeromart.sources.tables import table_path
from aeromart.sql_statements import load_statements
from tests.support.comparison import assert_matches_sql


def assert_cubes_match_star(
    star: Star, cube_dfs: Mapping[Cube, DataFrame], folder: Path
) -> None:
    """Copy the star schema to ``folder`` and assert that DuckDB builds the same cubes from it."""
    for table in STAR_TABLES:
        pq.write_table(star.table(table).toArrow(), table_path(str(folder), table))
    statements = load_statements()
    for cube, cube_df in cube_dfs.items():
        reordered_df = cube_df.select(cube.level_column, *cube_df.columns[:-1])
        assert_matches_sql(reordered_df, statements[cube.name], str(folder))

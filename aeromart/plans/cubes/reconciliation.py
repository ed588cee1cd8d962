"""Reconciliation checks that every level of every cube counts each fact exactly once."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from aeromart.functions.numbers import sum_or_zero
from aeromart.plans.cubes.definitions import Cube
from aeromart.plans.star import MEASURES, Star, disruption_count, summed_measures
from aeromart.sources.literals import create_literal_df

_LEVEL_COLUMNS = ("cube_name", "cube_level")


def level_totals(cubes: Mapping[Cube, DataFrame]) -> DataFrame:
    """Return the cell count and measure totals for each non-empty cube level."""
    return (
        _union_cube_cells(cubes)
        .groupBy(*_LEVEL_COLUMNS)
        .agg(count("*").alias("cell_count"), *summed_measures())
    )


def reconcile(cubes: Mapping[Cube, DataFrame], star: Star) -> DataFrame:
    """Compare each expected cube level with totals recomputed from the fact table.

    ``fact_records`` exceeds ``base_records`` by the number of facts missing a dimension member.
    ``unflagged_records`` counts records with a non-standard status, which is not an error.
    """
    expected_levels_df = create_literal_df(
        star.fact.sparkSession,
        [
            dict(zip(_LEVEL_COLUMNS, (cube.name, str(level))))
            for cube in cubes
            for level in cube.levels
        ],
        "cube_name string, cube_level string",
    )
    base_sums = struct(
        *[sum_or_zero(column).alias(measure) for measure, column in MEASURES.items()]
    )
    level_totals_df = (
        _union_cube_cells(cubes)
        .unionByName(expected_levels_df, allowMissingColumns=True)
        .groupBy(*_LEVEL_COLUMNS)
        .agg(*[sum_or_zero(measure).alias(measure) for measure in MEASURES])
        .withColumn(
            "base", star.flatten(list(MEASURES.values())).agg(base_sums).scalar()
        )
    )
    flagged_count = disruption_count() + col("ontime_count")
    return level_totals_df.select(
        *_LEVEL_COLUMNS,
        col("total_records").alias("cube_records"),
        col("base.total_records").alias("base_records"),
        star.fact.agg(sum_or_zero("flight_record_count"))
        .scalar()
        .alias("fact_records"),
        (col("total_records") - flagged_count).alias("unflagged_records"),
        (struct(*MEASURES) == col("base")).alias("consistent"),
    )


def _union_cube_cells(cubes: Mapping[Cube, DataFrame]) -> DataFrame:
    labelled_dfs = [
        cube_df.select(
            lit(cube.name).alias("cube_name"),
            col(cube.level_column).cast("string").alias("cube_level"),
            *MEASURES,
        )
        for cube, cube_df in cubes.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)

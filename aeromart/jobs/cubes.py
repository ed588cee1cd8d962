"""Refresh the stored cubes and export business reports from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from aeromart.concurrency import map_concurrently
from aeromart.functions.numbers import sum_or_zero
from aeromart.jobs.load import catalog_star
from aeromart.plans.cubes.analysis_view import VIEW_NAME, build_view_sql
from aeromart.plans.cubes.definitions import CUBES, Cube, build_all_cubes
from aeromart.plans.reports.questions import QUESTIONS, BusinessQuestion, ReportSettings
from aeromart.plans.star import Star
from aeromart.sources.catalog import CatalogSchema, StagedVersion
from aeromart.sources.csv_files import read_export, write_report
from aeromart.sources.files import join_path


def create_analysis_view(schema: CatalogSchema) -> Star:
    """Create or replace the ``analysis_base`` view and return the underlying star schema."""
    star = catalog_star(schema)
    schema.create_view(VIEW_NAME, build_view_sql(schema.identifier, star))
    return star


def refresh_cubes(
    schema: CatalogSchema, star: Star | None = None
) -> dict[Cube, DataFrame]:
    """Atomically replace the four cubes, so their names always resolve to the same version.

    The cubes are built from ``star``, which may come from an incrementally loaded store. If it is
    omitted, the catalog's own star schema is used and the analysis view is also created over it.
    """
    cubes = build_all_cubes(star or create_analysis_view(schema))
    with schema.new_edition() as version:
        written = map_concurrently(
            schema.spark, lambda c: write_cube(version, c, cubes[c]), CUBES
        )
    return dict(zip(CUBES, written))


def write_cube(version: StagedVersion, cube: Cube, df: DataFrame) -> DataFrame:
    """Write a cube partitioned by aggregation level, so reports benefit from partition pruning.

    Airport-grain cubes grow with the data, so they are range-partitioned and sorted by level,
    country and cube key. A country filter can then skip most files using their statistics.
    """
    if "airport_name" in cube.key:
        sorted_df = df.orderBy(
            *dict.fromkeys([cube.level_column, "country_name", *cube.key])
        )
    else:
        sorted_df = df.sortWithinPartitions(*cube.key)
    return version.write(cube.name, sorted_df, [cube.level_column])


def read_cubes(schema: CatalogSchema) -> dict[Cube, DataFrame]:
    """Read the latest snapshot of the four cubes, isolated from later refreshes."""
    read_table = schema.snapshot()
    return {cube: read_table(cube.name) for cube in CUBES}


def export_answers(
    cubes: Mapping[Cube, DataFrame],
    output: str,
    settings: ReportSettings = ReportSettings(),
    *,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Export the business reports ``bq1`` to ``bq5`` under ``output``, using only the cubes.

    Returns each export's row count and flight record total, computed from the written file.
    """
    spark = cubes[CUBES[0]].sparkSession

    def export_report(question: BusinessQuestion) -> DataFrame:
        report = question.from_cube(cubes[question.cube], settings)
        folder = join_path(output, question.name)
        write_report(
            report, folder, question.sort_columns(), byte_order_mark=byte_order_mark
        )
        count_column = (
            "status_count" if "status_count" in report.columns else "total_records"
        )
        return read_export(spark, folder, dict(report.dtypes)).agg(
            lit(question.name).alias("question"),
            count("*").alias("row_count"),
            sum_or_zero(count_column).alias("record_sum"),
        )

    return reduce(DataFrame.union, map_concurrently(spark, export_report, QUESTIONS))

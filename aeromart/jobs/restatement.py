"""Restate an existing warehouse from a new navaid list, so historical facts show the new equipment."""

from pyspark.sql import DataFrame

from aeromart.errors import DataQualityError
from aeromart.functions.numbers import sum_or_zero
from aeromart.jobs.cubes import write_cube
from aeromart.jobs.incremental import read_stored_star
from aeromart.jobs.load import catalog_star
from aeromart.plans.cubes.definitions import NAVAID_CUBE
from aeromart.plans.cubes.reconciliation import level_totals
from aeromart.plans.etl.navaids import refresh_navaid_profiles
from aeromart.plans.etl.staging import staged_navaids
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT
from aeromart.sources.catalog import CatalogSchema, StagedVersion
from aeromart.sources.store import TableStore


def restate_navaids(schema: CatalogSchema, navaids_df: DataFrame) -> DataFrame:
    """Rebuild a schema's airport profiles and navaid cube from a full extract of raw navaids.

    The airport dimension and navaid cube are published as one version. Facts are not rewritten, nor
    are the other three cubes, which have no equipment attributes. The job is idempotent.
    Returns ``compare_navaid_cubes`` for the cube as read by its catalog name before and after.

    Raises:
        DataQualityError: If the totals of any cube level would change. This means the cubes are stale
            relative to the star schema and must be refreshed first. The previous tables are kept.
    """
    star = catalog_star(schema)
    before_df = schema.read(NAVAID_CUBE.name)
    with schema.new_edition() as version:
        airports_df = version.write(
            AIRPORT.name, _rebuild_airport_profiles(star, navaids_df)
        )
        _restate_cube(schema, version, star.with_table(AIRPORT, airports_df))
    return compare_navaid_cubes(before_df, schema.read(NAVAID_CUBE.name))


def restate_stored_navaids(
    store: TableStore, cube_schema: CatalogSchema, navaids_df: DataFrame
) -> DataFrame:
    """Like ``restate_navaids``, but for a star schema in a store with its cubes in a catalog schema.

    The store commits after the audit and before the cube is published. If the job is interrupted
    between the commit and the publish, rerunning it completes the restatement.
    """
    before_df = cube_schema.read(NAVAID_CUBE.name)
    with cube_schema.new_edition() as version, store.change() as txn:
        txn.replace(
            AIRPORT.name, _rebuild_airport_profiles(read_stored_star(txn), navaids_df)
        )
        _restate_cube(cube_schema, version, read_stored_star(txn))
    return compare_navaid_cubes(before_df, cube_schema.read(NAVAID_CUBE.name))


def compare_navaid_cubes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return before and after record counts for every cell in either navaid cube, or 0 if absent."""
    cubes = {"records_before": before_df, "records_after": after_df}
    old_df, new_df = (
        cube_df.withColumnRenamed("total_records", name)
        for name, cube_df in cubes.items()
    )
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    return combined_df.groupBy(*NAVAID_CUBE.key).agg(
        *[sum_or_zero(name).alias(name) for name in cubes]
    )


def _rebuild_airport_profiles(star: Star, navaids_df: DataFrame) -> DataFrame:
    return refresh_navaid_profiles(star.table(AIRPORT), staged_navaids(navaids_df))


def _restate_cube(schema: CatalogSchema, version: StagedVersion, star: Star) -> None:
    """Rebuild the navaid cube and check that its level totals are unchanged.

    A full rebuild is needed because cells aggregate airports by name and cannot just be reassigned.
    """
    old_df = schema.snapshot()(NAVAID_CUBE.name)
    new_df = write_cube(version, NAVAID_CUBE, NAVAID_CUBE.build(star))
    old_totals, new_totals = (
        set(level_totals({NAVAID_CUBE: cube_df}).drop("cell_count").collect())
        for cube_df in (old_df, new_df)
    )
    if changed_levels := sorted({row.cube_level for row in old_totals ^ new_totals}):
        raise DataQualityError(
            f"New navaids would change the totals of {', '.join(changed_levels)}; refresh the cubes first."
        )

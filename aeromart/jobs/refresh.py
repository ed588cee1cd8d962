"""Load a delivery into an existing warehouse and refresh the downstream cubes and reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aeromart.jobs.cubes import export_answers, refresh_cubes
from aeromart.jobs.incremental import append_delivery, read_stored_star
from aeromart.plans.cubes.definitions import Cube
from aeromart.plans.cubes.reconciliation import level_totals
from aeromart.plans.reports.questions import ReportSettings
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.delivery import Delivery
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.store import TableStore


def refresh_with_delivery(
    store: TableStore,
    delivery: Delivery,
    delivery_id: str,
    cube_schema: CatalogSchema,
    output: str,
    settings: ReportSettings = ReportSettings(),
    *,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Append a delivery, rebuild the cubes from the store in place, and export the five reports.

    The delivery is appended at most once and the other steps overwrite their output, so an
    interrupted job can simply be rerun. Returns the size of every cube level and export.
    """
    append_delivery(store, delivery, delivery_id)
    with scratch_scope(store.spark):
        cubes = refresh_cubes(cube_schema, read_stored_star(store.snapshot()))
        exports_df = export_answers(
            cubes, output, settings, byte_order_mark=byte_order_mark
        )
    export_sizes_df = exports_df.selectExpr(
        "question", "'Export'", "row_count", "record_sum"
    )
    return compute_cube_sizes(cubes).union(export_sizes_df)


def compute_cube_sizes(cubes: Mapping[Cube, DataFrame]) -> DataFrame:
    """Return the cell count and total flight records for each level of each cube."""
    return level_totals(cubes).selectExpr(
        "cube_name AS output_name",
        "cube_level AS output_level",
        "cell_count AS row_count",
        "total_records AS record_sum",
    )

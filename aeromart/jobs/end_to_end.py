"""Resumable end-to-end pipeline from raw sources to reports."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import ConfigurationError
from aeromart.jobs.cubes import export_answers, refresh_cubes, read_cubes
from aeromart.jobs.etl import CLEANED_RECORDS, STAGING, SUMMARY, WAREHOUSE, run_etl
from aeromart.jobs.load import catalog_star, load_exports
from aeromart.jobs.mining import export_rules, read_exported_records
from aeromart.operators.rules import RuleMiner
from aeromart.plans.mining.baskets import STATUS_MINER, TOP_RULES
from aeromart.plans.quality.run_summary import check_retention
from aeromart.plans.quality.star_audits import check_foreign_keys, check_primary_keys
from aeromart.plans.reports.questions import DISRUPTION_RATES, ReportSettings
from aeromart.sources import files
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.delivery import DeliveryFiles
from aeromart.sources.scratch import scratch_scope

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings that determine a run's results. They must be unchanged when it is resumed."""

    sources: DeliveryFiles
    schema_name: str
    table_format: str = "parquet"
    strict_dates: bool = False
    reports: ReportSettings = ReportSettings()
    miner: RuleMiner = STATUS_MINER
    top_rules: int = TOP_RULES
    byte_order_mark: bool = False


class RawToReportsPipeline:
    """A single pipeline run with exclusive use of the ``output`` folder.

    Stages exchange data only through storage, and each overwrites its own output. A marker file in
    ``_stages`` records that a stage has finished. The staged and cleaned flight records would
    dominate the output size, so their CSV files are compressed.
    """

    def __init__(self, spark: SparkSession, settings: RunSettings, output: str):
        self._spark = spark
        self._settings = settings
        self._output = output
        self._schema = CatalogSchema(
            spark, settings.schema_name, self._path("tables"), settings.table_format
        )

    def run(self) -> DataFrame:
        """Run the unfinished stages in order and return the disruption rates report."""
        self._claim_output()
        for stage in (
            self.etl,
            self.load,
            self.checks,
            self.cubes,
            self.questions,
            self.mining,
        ):
            marker = self._path("_stages", stage.__name__)
            if files.exists(self._spark, marker):
                _log.info("Stage %s has already finished.", stage.__name__)
                continue
            _log.info("Running stage %s.", stage.__name__)
            with scratch_scope(self._spark):
                stage()
            files.create_text(self._spark, marker, "finished")
        cube = self._schema.read(DISRUPTION_RATES.cube.name)
        return DISRUPTION_RATES.from_cube(cube, self._settings.reports)

    def etl(self) -> None:
        delivery = self._settings.sources.open(self._spark)
        run_etl(
            delivery,
            self._path("etl"),
            strict_dates=self._settings.strict_dates,
            byte_order_mark=self._settings.byte_order_mark,
            gzip_records=True,
        )

    def load(self) -> None:
        load_exports(self._path("etl", WAREHOUSE), self._schema)

    def checks(self) -> None:
        star = catalog_star(self._schema)
        summary = self._spark.read.json(
            self._path("etl", SUMMARY), "raw_flight_rows bigint"
        )
        check_retention(
            summary.first().raw_flight_rows, star.fact.count(), "The loaded fact table"
        )
        check_primary_keys(star)
        check_foreign_keys(star)

    def cubes(self) -> None:
        refresh_cubes(self._schema)

    def questions(self) -> None:
        export_answers(
            read_cubes(self._schema),
            self._path("questions"),
            self._settings.reports,
            byte_order_mark=self._settings.byte_order_mark,
        )

    def mining(self) -> None:
        export_rules(
            read_exported_records(
                self._spark, self._path("etl", STAGING, CLEANED_RECORDS)
            ),
            self._path("rules"),
            self._settings.miner,
            self._settings.top_rules,
            byte_order_mark=self._settings.byte_order_mark,
        )

    def _claim_output(self) -> None:
        """Save the settings and source signature, or raise if they differ from the saved ones."""
        run_metadata = {
            "settings": asdict(self._settings),
            "sources": self._settings.sources.signature(self._spark),
        }
        for name, value in run_metadata.items():
            path = self._path("_stages", f"{name}.json")
            text = json.dumps(value, sort_keys=True)
            if not files.exists(self._spark, path):
                files.create_text(self._spark, path, text)
            elif files.read_text(self._spark, path) != text:
                raise ConfigurationError(
                    f"{self._output} belongs to a run with other {name} (see {path}); "
                    "choose a new output folder."
                )

    def _path(self, *parts: str) -> str:
        return files.join_path(self._output, *parts)

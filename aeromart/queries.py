"""Registry of named queries. Each takes a SparkSession and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import queries as jobs
from aeromart.plans.cubes import queries as cubes
from aeromart.plans.estimates import queries as estimates
from aeromart.plans.etl import queries as etl
from aeromart.plans.mining import queries as mining
from aeromart.plans.quality import queries as quality
from aeromart.plans.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (etl, cubes, reports, mining, quality, estimates, jobs)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

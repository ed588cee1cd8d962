"""Build small DataFrames from literal rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from rows without starting a Python worker. Omitted columns are null."""
    parsed_rows = from_json(lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))

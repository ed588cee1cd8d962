"""Read and write Parquet tables in a data folder, and write job metrics as JSON."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.schemas import Table
from aeromart.sources.files import check_safe_to_overwrite, join_path


def table_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    """Return a table's path in a data folder. It may be a single file or a folder of files."""
    return join_path(folder, f"{table.file_name}.{file_format}")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a Parquet table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def store_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and read it back."""
    check_safe_to_overwrite(df.sparkSession, folder)
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_json(metrics_df: DataFrame, folder: str) -> DataFrame:
    """Write a small metrics DataFrame as a single JSON Lines file and read it back."""
    check_safe_to_overwrite(metrics_df.sparkSession, folder)
    metrics_df.repartition(1).write.json(
        folder, mode="overwrite", ignoreNullFields=False
    )
    return metrics_df.sparkSession.read.schema(metrics_df.schema).json(folder)

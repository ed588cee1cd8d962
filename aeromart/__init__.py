"""A flight-operations warehouse on Spark: ETL, star schema, cubes, reports and rule mining."""

__version__ = "0.1.0"

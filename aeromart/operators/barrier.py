"""Query plan optimization barriers that do not require a shuffle."""

from pyspark.sql import DataFrame


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent filters on ``columns`` from being pushed below this point. Rows are unchanged.

    Spark pushes a filter toward the scan by inlining the expressions that define its columns.
    For cleaned text, this reruns the cleaning for every reference, including on rows that an
    aggregation would have merged. Passing the columns through a single-row generator prevents
    this. They are moved to the end of the output schema.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    fields = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(*other_columns, f"inline(array(struct({fields})))")


def split_generated_code(df: DataFrame) -> DataFrame:
    """Make downstream operators compile into a separate Java method. Rows are unchanged.

    Spark generates one method for consecutive projections, and the JVM does not JIT-compile methods
    over 8000 bytes, so they run at less than half the speed. This also blocks column pruning.
    """
    return block_filter_pushdown(df, *df.columns)

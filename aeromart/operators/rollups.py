"""Grouping sets that label each row with its aggregation level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id

from aeromart.functions.text import map_values

Levels = Mapping[str | int, Sequence[str]]
"""Maps each level's label to its grouping columns."""


def rollup_levels(total_label: str, hierarchy: Mapping[str, Sequence[str]]) -> Levels:
    """Build ROLLUP levels: a grand total, then one cumulative level per ``hierarchy`` entry."""
    levels, group_columns = {total_label: ()}, ()
    for label, columns in hierarchy.items():
        group_columns = (*group_columns, *columns)
        levels[label] = group_columns
    return levels


def cube_levels(columns: Sequence[str]) -> Levels:
    """Build CUBE levels, each labelled with its SQL grouping ID."""
    return {
        label: tuple(
            column for column, bit in _grouping_bits(columns).items() if not label & bit
        )
        for label in range(2 ** len(columns))
    }


def level_columns(levels: Levels) -> list[str]:
    """Return the distinct grouping columns across all levels, in order of first appearance."""
    return list(
        dict.fromkeys(column for columns in levels.values() for column in columns)
    )


def roll_up(
    df: DataFrame,
    levels: Levels,
    label_column: str,
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at every level in one pass. The ``within`` columns are never rolled up.

    Spark replicates each input row once per level, so pass partial aggregates instead of detail
    rows. The label distinguishes a rolled-up null from a null in the data.
    """
    columns = [*level_columns(levels), *within]
    bits = _grouping_bits(columns)
    grouping_sets = [[*level, *within] for level in levels.values()]
    grouping_ids = [
        sum(bits[c] for c in columns if c not in group) for group in grouping_sets
    ]
    label = map_values(grouping_id(), dict(zip(grouping_ids, levels)))
    rollup_df = df.groupingSets(grouping_sets, *columns).agg(
        *aggregates, label.alias(label_column)
    )
    return rollup_df.selectExpr(label_column, *rollup_df.columns[:-1])


def _grouping_bits(columns: Sequence[str]) -> dict[str, int]:
    return {
        column: 1 << (len(columns) - i) for i, column in enumerate(columns, start=1)
    }

"""Itemsets over categorical attributes.

An item is ``attribute=value``, and a basket has at most one item per attribute. An itemset is
therefore a row with one string column per attribute, null where it has no item. Subsets and counts
become plain projections and aggregations, and item strings are built only for the final result.

*Patterns* are the distinct baskets, each with its occurrence count in ``baskets``. The number of
patterns is bounded by the cardinality of the attributes, regardless of data volume.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, concat, concat_ws, expr, lit

WEIGHT = "baskets"
ITEM_SEPARATOR = " AND "


def sort_in_item_order(attributes: Sequence[str]) -> list[str]:
    """Sort attributes to match the order of their item strings, regardless of value."""
    return sorted(attributes, key=lambda attribute: f"{attribute}=")


def item_list(attributes: Sequence[str]) -> Column:
    """Return a row's items as a sorted array."""
    return array_compact(array(*_item_columns(attributes)))


def item_text(attributes: Sequence[str]) -> Column:
    """Format a row's items as a single string, such as ``age_group=0-17 AND quarter=Q3``."""
    return concat_ws(ITEM_SEPARATOR, *_item_columns(attributes))


def item_count(attributes: Sequence[str]) -> Column:
    return expr(
        " + ".join(f"int(`{attribute}` IS NOT NULL)" for attribute in attributes)
    )


def explode_subsets(
    df: DataFrame, attributes: Sequence[str], sizes: range
) -> DataFrame:
    """Explode each row into one row per subset of its items, for the given subset sizes."""
    bits = {attribute: 1 << i for i, attribute in enumerate(attributes)}
    masks = [
        sum(subset) for size in sizes for subset in combinations(bits.values(), size)
    ]
    null_mask = " + ".join(
        f"if(`{name}` IS NULL, {bit}L, 0L)" for name, bit in bits.items()
    )
    return (
        df.withColumn("_absent", expr(null_mask))
        .withColumn(
            "_mask", expr(f"explode(array({', '.join(f'{mask}L' for mask in masks)}))")
        )
        .where("_mask & _absent = 0")
        .withColumns(
            {n: expr(f"if(_mask & {bit}L = 0, NULL, `{n}`)") for n, bit in bits.items()}
        )
        .drop("_mask", "_absent")
    )


def _item_columns(attributes: Sequence[str]) -> list[Column]:
    return [
        concat(lit(f"{attribute}="), attribute)
        for attribute in sort_in_item_order(attributes)
    ]

"""Mine frequent and closed itemsets from weighted patterns (see ``itemsets``).

Spark's FP-growth does not support weights, so it would have to shuffle every basket instead of
just the distinct ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    every,
    explode,
    expr,
    some,
    when,
)

from aeromart.functions.text import quote_text
from aeromart.operators.itemsets import WEIGHT, item_count
from aeromart.operators.sizing import broadcast_if_bounded
from aeromart.sources.scratch import checkpoint

_BLOCK_ATTRIBUTES = 4
_FIELD_BITS = 15
_FIELD_MASK = 2**_FIELD_BITS - 1

MIN_ALLOWED_SUPPORT = 1 / _FIELD_MASK
"""An attribute has at most 1 / support frequent values, whose indices must fit in a bit field."""


@dataclass(frozen=True)
class _AttributeBlock:
    """Attributes bit-packed into one integer column, which is much cheaper to hash than strings.

    Each attribute is dictionary-encoded in a bit field as the 1-based index of its value in
    ``frequent_values``, or 0 if the value is null or infrequent.
    """

    column: str
    frequent_values: Mapping[str, Sequence[str]]

    def pack(self) -> Column:
        field_exprs = [
            f"shiftleft(coalesce(array_position({values}, `{attribute}`), 0), {shift})"
            for attribute, values, shift in self._fields()
        ]
        return expr(" + ".join(field_exprs)).alias(self.column)

    def unpack(self) -> list[str]:
        return [
            f"get({values}, int(shiftright({self.column}, {shift}) & {_FIELD_MASK}) - 1) AS `{name}`"
            for name, values, shift in self._fields()
        ]

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per subset of its items in this block."""
        fields = [_FIELD_MASK << shift for _, _, shift in self._fields()]
        masks = [
            f"{sum(subset)}L" for subset in product(*[(0, field) for field in fields])
        ]
        null_mask = " + ".join(
            f"if({self.column} & {field}L = 0, {field}L, 0L)" for field in fields
        )
        return (
            df.selectExpr("*", f"explode(array({', '.join(masks)})) AS _mask")
            .where(f"_mask & ({null_mask}) = 0")
            .withColumn(self.column, expr(f"{self.column} & _mask"))
            .drop("_mask")
        )

    def _fields(self) -> list[tuple[str, str, int]]:
        """Return each attribute's name, SQL array of frequent values and bit offset."""
        return [
            (
                name,
                f"array({', '.join(map(quote_text, values))})::array<string>",
                i * _FIELD_BITS,
            )
            for i, (name, values) in enumerate(self.frequent_values.items())
        ]


def frequent_itemsets(
    patterns: DataFrame, attributes: Sequence[str], min_support: float
) -> DataFrame:
    """Return all non-empty itemsets, of any size, with ``support`` of at least ``min_support``.

    Attributes are expanded one block at a time. After each step, a row represents an itemset over
    the expanded attributes plus the full values of the remaining ones. Duplicate rows are
    aggregated, and rows with an infrequent prefix are pruned, since adding items never increases
    support. This avoids expanding a pattern into all of its 2^n subsets.
    """
    if not MIN_ALLOWED_SUPPORT <= min_support <= 1:
        raise ValueError(
            f"min_support must lie between {MIN_ALLOWED_SUPPORT:.1e} and 1."
        )
    basket_count = patterns.agg(F.sum(WEIGHT)).first()[0] or 1

    def find_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(F.sum(WEIGHT).alias("support_count"))
            .withColumn("support", col("support_count") / basket_count)
            .where(col("support") >= min_support)
        )

    items = patterns.unpivot([WEIGHT], list(attributes), "attribute", "value").dropna()
    values = {attribute: [] for attribute in attributes}
    for item in find_frequent(items, ["attribute", "value"]).collect():
        values[item.attribute].append(item.value)
    blocks = [
        _AttributeBlock(
            f"_block{start}",
            {a: values[a] for a in attributes[start:][:_BLOCK_ATTRIBUTES]},
        )
        for start in range(0, len(attributes), _BLOCK_ATTRIBUTES)
    ]

    columns = [block.column for block in blocks]
    df = patterns.select(*[block.pack() for block in blocks], WEIGHT)
    for step, block in enumerate(blocks[:-1], start=1):
        df = checkpoint(
            block.expand(df).groupBy(*columns).agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        prefix = columns[:step]
        max_rows = 2 ** (step * _BLOCK_ATTRIBUTES) / min_support
        df = df.join(
            broadcast_if_bounded(find_frequent(df, prefix), max_rows),
            prefix,
            "left_semi",
        )
    itemsets = find_frequent(blocks[-1].expand(df), columns).selectExpr(
        *[field for block in blocks for field in block.unpack()],
        "support_count",
        "support",
    )
    return checkpoint(itemsets).where(item_count(attributes) > 0)


def with_closed_flag(itemsets: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Flag frequent itemsets as ``closed`` if no proper superset has the same support count.

    Checking immediate supersets is enough: if any superset has the same count, so does one with
    a single extra item, and that superset is also frequent.
    """
    non_null_attrs = array_compact(
        array(*[when(col(a).isNotNull(), a) for a in attributes])
    )
    immediate_subsets = itemsets.withColumn(
        "_removed", explode(non_null_attrs)
    ).withColumns(
        {a: expr(f"if(_removed = {quote_text(a)}, NULL, `{a}`)") for a in attributes}
    )
    removed = col("_removed")
    return (
        itemsets.unionByName(immediate_subsets, allowMissingColumns=True)
        .groupBy(*itemsets.columns)
        .agg(
            every(removed.isNull()).alias("closed"),
            some(removed.isNull()).alias("_listed"),
        )
        .where("_listed")
        .drop("_listed")
    )

"""Association rules with a fixed target attribute as the consequent.

Inputs are always patterns (see ``itemsets``) with the target value in ``rhs``. A rule's
antecedent is stored in the attribute columns. All counts are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from aeromart.errors import ConfigurationError
from aeromart.functions.numbers import safe_divide, sum_or_zero
from aeromart.operators.itemsets import (
    WEIGHT,
    item_count,
    item_list,
    item_text,
    explode_subsets,
)
from aeromart.operators.ranking import top_n_per_group
from aeromart.operators.sizing import broadcast_if_bounded

RULE_METRICS = ("support_count", "antecedent_count", "support", "confidence", "lift")

_ITEMSET = "_itemset"


def compute_baseline_counts(
    patterns: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rhs_count`` for each target value, along with its group's ``basket_count``."""
    counts = patterns.groupBy(*group, "rhs").agg(F.sum(WEIGHT).alias("rhs_count"))
    if group:
        basket_count = F.sum("rhs_count").over(Window.partitionBy(*group))
    else:
        basket_count = counts.agg(F.sum("rhs_count")).scalar()
    return counts.withColumn("basket_count", basket_count)


@dataclass(frozen=True)
class RuleMiner:
    """Mines, ranks, prunes and applies association rules.

    Attributes:
        attributes: Columns from which items are derived.
        min_support: Minimum fraction of all baskets that match a rule's antecedent and target.
        min_confidence: Minimum fraction of baskets matching the antecedent that have the target.
        max_items: Maximum number of items in an antecedent.
        tolerance: A rule is redundant if lift and confidence are this close to a simpler rule's.
    """

    attributes: tuple[str, ...]
    min_support: float
    min_confidence: float
    max_items: int
    tolerance: float

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1 or not 0 <= self.min_confidence <= 1:
            raise ConfigurationError(
                "min_support must lie in (0, 1] and min_confidence in [0, 1]."
            )
        if self.max_items < 1:
            raise ConfigurationError("max_items must be at least 1.")
        if not 0 < len(set(self.attributes)) == len(self.attributes):
            raise ConfigurationError(
                "attributes must name at least one column, and none twice."
            )

    @property
    def max_rules(self) -> int:
        """Upper bound on the number of rules, independent of data volume.

        Rules over the same attributes are supported by disjoint baskets, so each attribute
        combination yields at most 1 / min_support rules.
        """
        num_combinations = sum(
            comb(len(self.attributes), size) for size in range(1, self.max_items + 1)
        )
        return int(num_combinations / self.min_support)

    def antecedent(self) -> Column:
        return item_text(self.attributes).alias("antecedent")

    def count(self, patterns: DataFrame, group: Sequence[str] = ()) -> DataFrame:
        """Count each antecedent per target value and in total, without applying thresholds."""
        antecedent_columns = [*group, *self.attributes]
        antecedent_count = F.sum("support_count").over(
            Window.partitionBy(*antecedent_columns)
        )
        return (
            self._antecedents(patterns)
            .groupBy(*antecedent_columns, "rhs")
            .agg(F.sum(WEIGHT).alias("support_count"))
            .withColumn("antecedent_count", antecedent_count)
        )

    def mine(self, patterns: DataFrame, group: Sequence[str] = ()) -> DataFrame:
        """Mine rules that meet minimum support and confidence, using each group's own baseline."""
        targets = compute_baseline_counts(patterns, group).where(
            safe_divide("rhs_count", "basket_count") >= self.min_support
        )
        counts = self.count(patterns, group)
        joined_df = counts.join(
            targets if group else self._bounded(targets), [*group, "rhs"]
        )
        return _with_metrics(joined_df).where(self._meets_thresholds())

    def ranked_rules(self, patterns: DataFrame) -> DataFrame:
        """Mine rules and add a 1-based ``rank``. The window has at most ``max_rules`` rows."""
        rank = row_number().over(Window.orderBy(*self._strongest_first()))
        return self.mine(patterns).withColumn("rank", rank)

    def top_rules(
        self,
        patterns: DataFrame,
        group: Sequence[str],
        count: int,
        min_baskets: int = 1,
    ) -> DataFrame:
        """Return the top ``count`` ranked rules per group with at least ``min_baskets`` baskets."""
        rules = self.mine(patterns, group).where(col("basket_count") >= min_baskets)
        return top_n_per_group(rules, group, self._strongest_first(), count)

    def prune(self, rules: DataFrame) -> DataFrame:
        """Flag redundant rules by adding ``kept``, ``kept_rank`` and ``blocked_by``.

        ``rules`` must be ranked and should be materialized. A rule is blocked by a higher-ranked,
        kept rule with the same target, a subset of its items and metrics within ``tolerance``.
        No sequential scan in rank order is needed, because a blocker always has fewer items:
        single-item rules are never blocked, and each iteration resolves blockers of the next size.
        """
        blockers = rules.select(
            self._itemset(),
            "rhs",
            col("rank").alias("blocker"),
            col("lift").alias("blocker_lift"),
            col("confidence").alias("blocker_confidence"),
        )
        candidates = (
            self._antecedents(rules)
            .select(self._itemset(), "rhs", "rank", "lift", "confidence")
            .join(self._bounded(blockers), [_ITEMSET, "rhs"])
            .where(col("blocker") < col("rank"))
            .where(F.abs(col("lift") - col("blocker_lift")) < self.tolerance)
            .where(
                F.abs(col("confidence") - col("blocker_confidence")) < self.tolerance
            )
            .select("rank", "blocker")
        )
        blocking_pairs = candidates
        for _ in range(2, min(self.max_items, len(self.attributes))):
            blocked_ranks = blocking_pairs.select(col("rank").alias("blocker"))
            blocking_pairs = candidates.join(
                self._bounded(blocked_ranks.distinct()), "blocker", "left_anti"
            )

        first_blocker = blocking_pairs.groupBy("rank").agg(
            F.min("blocker").alias("blocked_by")
        )
        is_kept = col("blocked_by").isNull()
        kept_rank = when(
            is_kept, count_if(is_kept).over(Window.orderBy("rank")).cast("int")
        )
        return rules.join(self._bounded(first_blocker), "rank", "left").withColumns(
            {"kept": is_kept, "kept_rank": kept_rank}
        )

    def coverage(self, patterns: DataFrame, rules: DataFrame) -> DataFrame:
        """Return the matching rule count and top-ranked rule for each covered ``basket``.

        Uses an equi-join on basket subsets to avoid testing every basket against every rule.
        """
        baskets = (
            patterns.select(*self.attributes)
            .distinct()
            .withColumn("basket", self.basket())
        )
        keyed_rules = rules.select(self._itemset(), "rank", "rhs")
        return (
            self._antecedents(baskets)
            .select("basket", self._itemset())
            .join(self._bounded(keyed_rules), _ITEMSET)
            .groupBy("basket")
            .agg(
                F.count("*").cast("int").alias("covering_rules"),
                F.min("rank").alias("best_rank"),
                min_by("rhs", "rank").alias("best_rhs"),
            )
        )

    def breakdown(
        self, rules: DataFrame, patterns: DataFrame, column: str
    ) -> DataFrame:
        """Return one row per rule for each value of ``column`` where the rule applies.

        ``covered`` counts baskets matching the antecedent, and ``confirming`` counts those that
        also match the target.
        """
        observed = self._antecedents(patterns).select(
            self._itemset(), column, col("rhs").alias("_seen"), WEIGHT
        )
        support_count = sum_or_zero(WEIGHT, where=col("_seen") == col("rhs"))
        return (
            observed.join(self._bounded(rules.select("*", self._itemset())), _ITEMSET)
            .groupBy(*rules.columns, column)
            .agg(
                sum_or_zero(WEIGHT).alias("covered"), support_count.alias("confirming")
            )
        )

    def remeasure(
        self, rules: DataFrame, patterns: DataFrame, period: str
    ) -> DataFrame:
        """Recompute rule metrics per non-empty period; ``holds`` flags those meeting thresholds.

        ``period`` must have low cardinality. A rule with no matches in a period gets counts of 0.
        """
        patterns = patterns.where(col(period).isNotNull())
        periods = patterns.agg(collect_set(period)).scalar()
        rule_periods = rules.select(
            *self.attributes, "rhs", self._itemset(), periods.alias("_periods")
        )
        rule_periods = rule_periods.withColumn(period, explode("_periods"))
        observed = (
            self._antecedents(patterns)
            .select(self._itemset(), period, col("rhs").alias("_seen"), WEIGHT)
            .join(self._bounded(rules.select(self._itemset())), _ITEMSET, "left_semi")
            .groupBy(_ITEMSET, period, "_seen")
            .agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        counts = (
            rule_periods.join(observed, [_ITEMSET, period], "left")
            .groupBy(*self.attributes, "rhs", period)
            .agg(
                sum_or_zero(WEIGHT, where=col("_seen") == col("rhs")).alias(
                    "support_count"
                ),
                sum_or_zero(WEIGHT).alias("antecedent_count"),
            )
        )
        metrics = _with_metrics(
            counts.join(
                compute_baseline_counts(patterns, [period]), [period, "rhs"], "left"
            )
        )
        return metrics.withColumn(
            "holds", coalesce(self._meets_thresholds(), lit(False))
        )

    def basket(self) -> Column:
        """Return a row's items as a struct for use as a null-safe join key."""
        return struct(*self.attributes)

    def _itemset(self) -> Column:
        return self.basket().alias(_ITEMSET)

    def _antecedents(self, df: DataFrame) -> DataFrame:
        return explode_subsets(df, self.attributes, range(1, self.max_items + 1))

    def _meets_thresholds(self) -> Column:
        return (col("support") >= self.min_support) & (
            col("confidence") >= self.min_confidence
        )

    def _strongest_first(self) -> list[Column]:
        tiebreakers = [item_count(self.attributes), item_list(self.attributes)]
        return [
            desc(key) for key in ("lift", "confidence", "support", *tiebreakers, "rhs")
        ]

    def _bounded(self, df: DataFrame) -> DataFrame:
        return broadcast_if_bounded(df, self.max_rules)


def _with_metrics(counts: DataFrame) -> DataFrame:
    confidence = safe_divide("support_count", "antecedent_count")
    return counts.withColumns(
        {
            "support": safe_divide("support_count", "basket_count"),
            "confidence": confidence,
            "lift": safe_divide(confidence, safe_divide("rhs_count", "basket_count")),
        }
    )

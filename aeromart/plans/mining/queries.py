"""Rule mining queries that run with default settings on a folder of star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators import frequent, itemsets
from aeromart.operators.rules import RULE_METRICS, compute_baseline_counts
from aeromart.plans.mining import baskets, evaluation
from aeromart.plans.mining.baskets import STATUS_MINER, TARGET
from aeromart.plans.mining.wording import describe_conditions
from aeromart.plans.star import Star
from aeromart.sources.scratch import checkpoint

_ATTRIBUTES = STATUS_MINER.attributes
ASSOCIATION_ATTRIBUTES = (*_ATTRIBUTES, "gender", "nationality")
ITEMSET_ATTRIBUTES = (
    *("quarter", "age_group", "gender", TARGET),
    *("continent_name", "airport_type", "scheduled_service"),
    *("navaid_count_bucket", "navaid_type_group", "dominant_usage_type", "max_power"),
)


def flight_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's sorted item list and status."""
    records = baskets.basket_records(
        Star.from_folder(spark, data_dir), "fact_id", *_ATTRIBUTES
    )
    return baskets.with_item_values(records, _ATTRIBUTES).select(
        "fact_id", itemsets.item_list(_ATTRIBUTES).alias("items"), TARGET
    )


def status_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's share of all baskets, the baseline used to compute lift."""
    records = baskets.basket_records(Star.from_folder(spark, data_dir))
    return compute_baseline_counts(
        checkpoint(baskets.count_patterns(records, attributes=()))
    ).selectExpr(
        f"rhs AS {TARGET}",
        "rhs_count AS status_count",
        "basket_count AS total_rows",
        "rhs_count / basket_count AS share",
    )


def antecedent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every itemset of up to three items, per status and in total."""
    return STATUS_MINER.count(_load_patterns(spark, data_dir)).select(
        STATUS_MINER.antecedent(),
        itemsets.item_count(_ATTRIBUTES).alias("item_count"),
        "rhs",
        "support_count",
        "antecedent_count",
    )


def status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules that predict a flight status, ranked by lift."""
    return _mine_rules(spark, data_dir).select(
        "rank", STATUS_MINER.antecedent(), "rhs", *RULE_METRICS
    )


def prune_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rule is made redundant by a simpler, higher-ranked rule."""
    flagged_rules = STATUS_MINER.prune(checkpoint(_mine_rules(spark, data_dir)))
    pruning_columns = ["kept", "kept_rank", "blocked_by"]
    return flagged_rules.select(
        "rank", STATUS_MINER.antecedent(), "rhs", *pruning_columns
    )


def rules_plain_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each rule's conditions in plain English."""
    description = describe_conditions(_ATTRIBUTES).alias("description")
    rules = STATUS_MINER.mine(_load_patterns(spark, data_dir))
    return rules.select(STATUS_MINER.antecedent(), "rhs", description)


def best_rule_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's matching rule count and top-ranked rule."""
    return evaluation.best_rule_per_flight(Star.from_folder(spark, data_dir))


def rule_stability_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each rule's metrics per year."""
    return evaluation.rule_stability_by_year(Star.from_folder(spark, data_dir))


def rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each rule for statistical significance, correcting for multiple testing."""
    return evaluation.rule_significance(Star.from_folder(spark, data_dir))


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules for each country, measured against that country's baseline."""
    return evaluation.rules_by_country(Star.from_folder(spark, data_dir))


def resilience_review_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scheduled-service airports contributing to each delay or cancellation rule."""
    return evaluation.top_airports_per_rule(Star.from_folder(spark, data_dir))


def rule_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix for the latest year, using rules mined from earlier years."""
    return evaluation.rule_status_classifier(Star.from_folder(spark, data_dir))


def attribute_status_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each attribute is associated with flight status."""
    records = baskets.basket_records(
        Star.from_folder(spark, data_dir), *ASSOCIATION_ATTRIBUTES
    )
    return evaluation.attribute_association(records, ASSOCIATION_ATTRIBUTES)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size over eleven attributes and flag the closed itemsets."""
    attributes = ITEMSET_ATTRIBUTES
    patterns = baskets.build_star_patterns(
        Star.from_folder(spark, data_dir), attributes
    )
    mined_itemsets = frequent.frequent_itemsets(
        patterns, attributes, STATUS_MINER.min_support
    )
    return frequent.with_closed_flag(mined_itemsets, attributes).select(
        itemsets.item_text(attributes).alias("itemset"),
        itemsets.item_count(attributes).alias("item_count"),
        "support_count",
        "support",
        "closed",
    )


def _load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_star_patterns(Star.from_folder(spark, data_dir), _ATTRIBUTES)


def _mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return STATUS_MINER.ranked_rules(_load_patterns(spark, data_dir))

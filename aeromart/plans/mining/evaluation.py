"""Evaluate association rules for flight coverage, stability over time and predictive power."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    sqrt,
    when,
)

from aeromart import vocabulary as V
from aeromart.functions.numbers import safe_divide
from aeromart.functions.text import fill_null
from aeromart.operators.itemsets import WEIGHT
from aeromart.operators.joins import join_lookup
from aeromart.operators.ranking import top_n_per_group
from aeromart.operators.rules import RULE_METRICS, RuleMiner
from aeromart.operators.sizing import broadcast_if_bounded
from aeromart.plans.mining.baskets import (
    STATUS_MINER,
    TARGET,
    TOP_RULES,
    basket_records,
    count_patterns,
    build_star_patterns,
    with_item_values,
)
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT
from aeromart.sources.scratch import checkpoint, materialize


def best_rule_per_flight(star: Star, miner: RuleMiner = STATUS_MINER) -> DataFrame:
    """Return each flight's matching rule count, top-ranked rule, and whether that rule is correct.

    Rules are matched against distinct baskets only, and the result is joined back to the flights.
    """
    records = star.for_reuse(basket_records(star, "fact_id", *miner.attributes))
    patterns = checkpoint(count_patterns(records, miner.attributes))
    coverage = materialize(miner.coverage(patterns, miner.ranked_rules(patterns)))
    flights = with_item_values(records, miner.attributes).select(
        "fact_id", TARGET, miner.basket().alias("basket")
    )
    return join_lookup(flights, coverage, "basket", spread_by="fact_id").select(
        "fact_id",
        TARGET,
        fill_null("covering_rules", 0).alias("covering_rules"),
        "best_rank",
        "best_rhs",
        (col("best_rhs") == col(TARGET)).alias("confirmed"),
    )


def rule_stability_by_year(star: Star, miner: RuleMiner = STATUS_MINER) -> DataFrame:
    """Mine rules from all facts and recompute their metrics per year (null for undated facts)."""
    records = basket_records(star, "full_date", "year", *miner.attributes)
    year = when(col("full_date").isNotNull(), col("year")).alias("year")
    patterns = checkpoint(count_patterns(records, miner.attributes, year))
    yearly_metrics = miner.remeasure(checkpoint(miner.mine(patterns)), patterns, "year")
    metric_columns = [
        "support_count",
        "antecedent_count",
        "confidence",
        "lift",
        "holds",
    ]
    return yearly_metrics.select(miner.antecedent(), "rhs", "year", *metric_columns)


def rule_significance(
    star: Star, miner: RuleMiner = STATUS_MINER, alpha: float = 0.05
) -> DataFrame:
    """Test each rule's lift for significance at level ``alpha``, correcting for multiple testing.

    ``z_score`` compares the status's share among the baskets with and without the rule's items.
    The critical value is one-sided and Bonferroni-corrected for ``max_rules``, which also bounds
    the number of candidates that can meet the minimum support.
    """
    critical_value = -NormalDist().inv_cdf(alpha / miner.max_rules)
    base_rate = safe_divide("rhs_count", "basket_count")
    coverage = safe_divide("antecedent_count", "basket_count")
    variance = base_rate * (1 - base_rate) * (1 - coverage) / col("antecedent_count")
    z_score = safe_divide(col("confidence") - base_rate, sqrt(variance))
    return miner.mine(build_star_patterns(star, miner.attributes)).select(
        miner.antecedent(),
        "rhs",
        "antecedent_count",
        "lift",
        z_score.alias("z_score"),
        fill_null(z_score > critical_value, False).alias("significant"),
    )


def rules_by_country(
    star: Star,
    miner: RuleMiner = STATUS_MINER,
    top_k: int = TOP_RULES,
    min_baskets: int = 100,
) -> DataFrame:
    """Return the top rules for each known country, measured against that country's baseline."""
    # Exclude the continent, which is constant within a country.
    miner = replace(
        miner, attributes=tuple(a for a in miner.attributes if a != "continent_name")
    )
    patterns = build_star_patterns(star, miner.attributes, "country_code")
    known_country_patterns = patterns.where(col("country_code") != V.UNKNOWN_CODE)
    rules = miner.top_rules(
        known_country_patterns, ["country_code"], top_k, min_baskets
    )
    return rules.select(
        "country_code", "rank", miner.antecedent(), "rhs", *RULE_METRICS
    )


def top_airports_per_rule(
    star: Star, miner: RuleMiner = STATUS_MINER, top_k: int = 10
) -> DataFrame:
    """Return the top airports for each non-redundant delay or cancellation rule with lift above 1.

    Airports with scheduled service are ranked by how many more of the rule's flights have its
    status than the overall rate predicts. The miner's attributes must include ``scheduled_service``.
    """
    airport_patterns = build_star_patterns(star, miner.attributes, AIRPORT.key)
    patterns = airport_patterns.groupBy(*miner.attributes, "rhs").agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    rules = miner.prune(checkpoint(miner.ranked_rules(checkpoint(patterns))))
    disruption_rules = rules.where("kept AND lift > 1").where(
        col("rhs").isin(V.DELAYED, V.CANCELLED)
    )
    disruption_rules = disruption_rules.select(
        *miner.attributes, "rhs", "support_count", "rhs_count", "basket_count"
    )

    # Scale the excess by the basket count to keep it an integer, so ties compare exactly.
    excess = expr(
        "CAST(confirming AS decimal(18)) * basket_count - CAST(covered AS decimal(18)) * rhs_count"
    )
    airport_counts = miner.breakdown(
        disruption_rules,
        airport_patterns.where("scheduled_service = 'yes'"),
        AIRPORT.key,
    )
    candidates = airport_counts.where(excess > 0).select("*", miner.antecedent())
    ranked = top_n_per_group(
        candidates, ["antecedent", "rhs"], [excess.desc(), AIRPORT.key], top_k
    )
    airports = star.table(AIRPORT).select(AIRPORT.key, "airport_name", "country_code")
    enriched = airports.join(
        broadcast_if_bounded(ranked, top_k * miner.max_rules), AIRPORT.key
    )
    return enriched.select(
        *("antecedent", "rhs", "rank", *airports.columns),
        col("covered").alias("covered_flights"),
        col("confirming").alias("status_flights"),
        (col("covered") * safe_divide("rhs_count", "basket_count")).alias(
            "expected_flights"
        ),
        safe_divide("confirming", "support_count").alias("share_of_rule"),
    )


def rule_status_classifier(star: Star, miner: RuleMiner = STATUS_MINER) -> DataFrame:
    """Return a confusion matrix for the latest year, using rules mined from earlier years.

    Flights that match no rule default to the most frequent status in the earlier years.
    """
    patterns = build_star_patterns(star, miner.attributes, "year")
    is_latest = col("year") == patterns.agg(F.max("year")).first()[0]
    train_patterns = patterns.where(~is_latest)
    test_patterns = patterns.where(is_latest)

    status_counts = train_patterns.groupBy("rhs").agg(F.sum(WEIGHT).alias(WEIGHT))
    majority_class = (
        status_counts.orderBy(desc(WEIGHT), "rhs").limit(1).select("rhs").scalar()
    )
    coverage = miner.coverage(test_patterns, miner.ranked_rules(train_patterns))
    return (
        test_patterns.withColumn("basket", miner.basket())
        .join(coverage, "basket", "left")
        .select(
            col("rhs").alias("actual_status"),
            coalesce("best_rhs", majority_class, lit(V.UNKNOWN)).alias(
                "predicted_status"
            ),
            col("best_rhs").isNotNull().alias("by_rule"),
            WEIGHT,
        )
        .groupBy("actual_status", "predicted_status", "by_rule")
        .agg(F.sum(WEIGHT).alias("flights"))
    )


def attribute_association(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and the status.

    Empty contingency table cells are never materialized. Each contributes its expected count, so
    a value's empty cells sum to its share of the records whose status never co-occurs with it.
    """
    cells = checkpoint(
        records.unpivot([TARGET], list(attributes), "attribute", "value")
        .groupBy("attribute", "value", TARGET)
        .agg(count("*").cast("double").alias("observed"))
    )
    # Status totals are the same for every attribute, so compute them from the first.
    status_totals = (
        cells.where(col("attribute") == attributes[0])
        .groupBy(TARGET)
        .agg(F.sum("observed").alias("status_total"))
    )
    record_count, label_count = status_totals.agg(
        F.sum("status_total"), count("*")
    ).first()
    n = lit(record_count).cast("double")

    value_window = Window.partitionBy("attribute", "value")
    expected = col("value_total") * col("status_total") / n
    nonempty_contribution = F.sum(F.pow(col("observed") - expected, 2) / expected)
    empty_contribution = F.max("value_total") * (n - F.sum("status_total")) / n
    contributions = (
        cells.join(broadcast_if_bounded(status_totals, label_count), TARGET)
        .withColumn("value_total", F.sum("observed").over(value_window))
        .groupBy("attribute", "value")
        .agg((nonempty_contribution + empty_contribution).alias("contribution"))
    )
    min_dof = least(count("*"), lit(label_count)) - 1
    chi_square = when(min_dof > 0, F.sum("contribution")).otherwise(0.0)
    return contributions.groupBy("attribute").agg(
        count("*").alias("value_count"),
        lit(label_count).cast("bigint").alias("label_count"),
        chi_square.alias("chi_square"),
        sqrt(safe_divide(chi_square, n * min_dof)).alias("cramers_v"),
    )

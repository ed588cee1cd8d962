"""Mine association rules for flight status from cleaned flight records and export them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit

from aeromart.concurrency import map_concurrently
from aeromart.functions.numbers import safe_divide
from aeromart.jobs.etl import CLEANED_RECORDS
from aeromart.operators.rules import RULE_METRICS, RuleMiner, compute_baseline_counts
from aeromart.plans.etl.integration import INTEGRATED_COLUMNS, integrate
from aeromart.plans.mining.baskets import STATUS_MINER, TOP_RULES, count_patterns
from aeromart.plans.mining.wording import describe_rule
from aeromart.sources.csv_files import read_by_header, write_report
from aeromart.sources.delivery import Delivery
from aeromart.sources.files import join_path
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import checkpoint
from aeromart.sources.tables import store_parquet

_METRICS = ("support", "confidence", "lift")
_METRIC_FORMAT = "%.6f"


def write_cleaned_records(delivery: Delivery, output: str) -> DataFrame:
    """Write a delivery's integrated records as Parquet under ``output`` and return them as stored."""
    return store_parquet(integrate(delivery), join_path(output, CLEANED_RECORDS))


def read_exported_records(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read cleaned records from CSV, such as the ETL job's output. Mining only needs string columns."""
    return read_by_header(
        spark, path, INTEGRATED_COLUMNS, multiline=multiline, strict=True
    )


def export_rules(
    records: DataFrame,
    output: str,
    miner: RuleMiner = STATUS_MINER,
    top_k: int = TOP_RULES,
    *,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Write ``all_rules``, ``top_rules`` and ``summary`` as CSV under ``output``.

    The top rules are the first ``top_k`` left after pruning those made redundant by a simpler rule.
    They are returned with unrounded metrics.
    """
    patterns_df = checkpoint(count_patterns(records, miner.attributes))
    rules_df = checkpoint(miner.ranked_rules(patterns_df))
    selected_df = miner.prune(rules_df).where(col("kept_rank") <= top_k)
    top_rules_df = checkpoint(selected_df.withColumn("rank", col("kept_rank")))

    output_columns = ["rank", miner.antecedent(), "rhs", *RULE_METRICS]
    formatted_metrics = {name: format_string(_METRIC_FORMAT, name) for name in _METRICS}
    reports = {
        "all_rules": (
            rules_df.select(output_columns).withColumns(formatted_metrics),
            ["rank"],
        ),
        "top_rules": (
            top_rules_df.select(output_columns).withColumns(formatted_metrics),
            ["rank"],
        ),
        "summary": (
            _build_summary(miner, patterns_df, rules_df, top_rules_df),
            ["section", "rank", "subject"],
        ),
    }

    def export_report(name: str) -> None:
        report_df, sort_columns = reports[name]
        write_report(
            report_df,
            join_path(output, name),
            sort_columns,
            byte_order_mark=byte_order_mark,
        )

    map_concurrently(records.sparkSession, export_report, reports)
    return top_rules_df.select(output_columns)


def _build_summary(
    miner: RuleMiner,
    patterns_df: DataFrame,
    rules_df: DataFrame,
    top_rules_df: DataFrame,
) -> DataFrame:
    """The settings, the baseline shares, the rule count and the top rules in plain English."""
    settings = {
        "attributes": ", ".join(miner.attributes),
        "min_support": miner.min_support,
        "min_confidence": miner.min_confidence,
        "max_items": miner.max_items,
    }
    baseline_share = format_string(
        _METRIC_FORMAT, safe_divide("rhs_count", "basket_count")
    )
    null_rank = lit(None).cast("int")
    section_dfs = [
        create_literal_df(
            patterns_df.sparkSession,
            [
                {"section": "setting", "subject": k, "value": str(v)}
                for k, v in settings.items()
            ],
            "section string, rank int, subject string, value string",
        ),
        compute_baseline_counts(patterns_df).select(
            lit("baseline share"), null_rank, "rhs", baseline_share
        ),
        rules_df.agg(
            lit("rule count"), null_rank, lit("all rules"), count("*").cast("string")
        ),
        top_rules_df.select(
            lit("top rule"), "rank", miner.antecedent(), describe_rule(miner.attributes)
        ),
    ]
    return reduce(DataFrame.union, section_dfs)

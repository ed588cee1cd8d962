"""Incrementally maintain flight status association rules from a stream of facts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aeromart.operators.rules import RULE_METRICS, RuleMiner
from aeromart.plans.mining.baskets import STATUS_MINER, basket_records, count_patterns
from aeromart.plans.star import Star
from aeromart.schemas import STAR_TABLES
from aeromart.sources.store import Transaction, TableStore
from aeromart.streaming.batches import merge_with_stored_counts, start_store_stream

BASKET_PATTERNS = "basket_patterns"
STATUS_RULES = "status_rules"


def maintain_status_rules(
    facts: DataFrame,
    star: Star,
    store: TableStore,
    miner: RuleMiner = STATUS_MINER,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Refresh ``status_rules`` after every micro-batch. ``star`` provides the dimension tables.

    Mining only needs the count of each distinct basket, not the historical facts. The counts are
    stored unfiltered, so a rule that missed the thresholds earlier can still qualify later.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        records = basket_records(star.with_facts(batch_df), *miner.attributes)
        counts = count_patterns(records, miner.attributes)
        patterns = merge_with_stored_counts(
            counts, txn, BASKET_PATTERNS, [*miner.attributes, "rhs"]
        )
        txn.replace(BASKET_PATTERNS, patterns)
        rules = miner.mine(txn.read(BASKET_PATTERNS))
        txn.replace(
            STATUS_RULES, rules.select(miner.antecedent(), "rhs", *RULE_METRICS)
        )

    fact_keys = facts.select(*[table.key for table in STAR_TABLES])
    return start_store_stream(
        fact_keys, STATUS_RULES, store, process_batch, trigger_interval
    )

"""Tests for the mining job's output files."""

import re
from dataclasses import replace

import pytest

from aeromart.jobs import mining
from aeromart.plans.mining.baskets import STATUS_MINER
from aeromart.sources.delivery import Delivery
from tests.support.exports import read_csv_folder


def test_mining_writes_rules_and_summary(spark, small_dir, tmp_path):
    miner = replace(
        STATUS_MINER, attributes=("gender", "month"), min_support=0.012, max_items=2
    )
    records = mining.write_cleaned_records(
        Delivery.from_folder(spark, small_dir), str(tmp_path)
    )
    top_rules = (
        mining.export_rules(records, str(tmp_path), miner, top_k=3)
        .sort("rank")
        .collect()
    )

    header, all_rules = read_csv_folder(tmp_path / "all_rules")
    assert [int(rule[0]) for rule in all_rules] == list(range(1, len(all_rules) + 1))
    assert all(
        re.fullmatch(r"\d\.\d{6}", metric) for rule in all_rules for metric in rule[5:]
    )
    expected = [
        (*map(str, rule[:5]), *[f"{metric:.6f}" for metric in rule[5:]])
        for rule in top_rules
    ]
    assert (
        read_csv_folder(tmp_path / "top_rules") == (header, expected)
        and len(top_rules) == 3
    )

    _, summary = read_csv_folder(tmp_path / "summary")
    values = {(section, subject): value for section, _, subject, value in summary}
    shares = [
        float(value) for section, _, _, value in summary if section == "baseline share"
    ]
    assert sum(shares) == pytest.approx(1, abs=1e-4)
    assert values["setting", "min_support"] == "0.012"
    assert values["rule count", "all rules"] == str(len(all_rules))
    assert "month = " in values["top rule", top_rules[0].antecedent]

"""Test conversation repair against an exhaustive-search reference. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from aeromart.llm.conversation_repair import repair_conversations
from aeromart.llm.role_trellis import CLOSING_ROLES, SurvivorTree, get_row_transitions
from tests.llm import conversations
from tests.llm.corpora import with_clashing_columns
from tests.support.comparison import sort_rows, rows

ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "agent", "User", "tool", "", None]
)
TEXTS = [
    None,
    "",
    " \t\x0b\r\n",
    "\xa0",
    "Yes.",
    "Yes.",
    "Yes. \n",
    "why? ",
    "cut o",
    "é🛫!\x1c",
]


def search_repair_tree(turns):
    """Run the survivor tree search and return its cost, audit string and peak unresolved steps."""
    tree, transitions, max_unresolved = SurvivorTree(), [], 0
    for role, _, fault in turns:
        transitions += tree.advance(get_row_transitions(role, fault))
        max_unresolved = max(max_unresolved, tree.unresolved_steps)
    final_inserts = len(CLOSING_ROLES[tree.best_final_state()])
    transitions += tree.finish(tree.best_final_state())
    audit = (
        "".join(edit.initial for t in transitions for edit in t.edits)
        + "I" * final_inserts
    )
    return sum(t.cost for t in transitions) + 3 * final_inserts, audit, max_unresolved


def random_records():
    rng, records = random.Random(11), []
    for conv_id in [None, *range(120)]:
        for index in range(rng.choice([1, 2, 3, 5, 8, 13, 40] if conv_id else [30])):
            turn = rng.choice([None, index // 2, -3, *[index] * 9, 2 * index])
            text = rng.choice([*TEXTS, *[f"Turn {index}."] * 12, f"Turn {index}"])
            records += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    records += [(500, n, "user", f"Again {n}.") for n in range(151)]
    records += [(501, 3, "user", "The same.")] * 150
    return records + [
        (502, n, "user", "long " * 50_000 + end) for n, end in enumerate(".!.")
    ]


def test_all_short_conversations_match_exhaustive_search():
    kinds = [
        *product(["system", "user", "assistant", "tool"], [None, "truncated"]),
        ("u", "blank"),
    ]
    for length in range(5):
        for combination in product(kinds, repeat=length):
            turns = [(role, "", fault) for role, fault in combination]
            assert (
                search_repair_tree(turns)[:2]
                == conversations.find_min_cost_repair(turns)[:2]
            )


def test_resolves_edits_incrementally_in_long_conversation():
    rng = random.Random(2)
    roles = [
        rng.choice([role] * 9 + ["system"]) for role in ["user", "assistant"] * 5000
    ]
    assert search_repair_tree([(role, "", None) for role in roles])[2] < 20


@pytest.mark.parametrize("length", [100, 101])
def test_defers_resolution_while_paths_are_tied(length):
    turns = [("user", "", None)] * length
    cost, audit, max_unresolved = search_repair_tree(turns)
    assert (cost, audit) == conversations.find_min_cost_repair(turns)[
        :2
    ] and max_unresolved > 90


@pytest.mark.parametrize("segment_rows", [10_000, 7, 1])
def test_repairs_are_independent_of_segment_size(shuffling_spark, segment_rows):
    records = random_records()
    turns_by_id = defaultdict(list)
    for conv_id, *turn in records:
        turns_by_id[conv_id].append(turn)
    turns_df = shuffling_spark.createDataFrame(
        conversations.as_table(records)
    ).repartition(3)
    turns_df = with_clashing_columns(turns_df).selectExpr(
        "*", "1 segment", "2 fault", "3 count"
    )
    repairs = repair_conversations(turns_df, segment_rows)

    expected = [
        (key, *conversations.build_report(turns)) for key, turns in turns_by_id.items()
    ]
    assert rows(repairs.reports()) == sort_rows(expected)
    repaired = defaultdict(tuple)
    segment_sizes = defaultdict(int)
    for conv_id, segment, _, role, text in rows(repairs.turns()):
        repaired[conv_id] += ((role, text),)
        segment_sizes[conv_id, segment] += bool(text)
    assert max(segment_sizes.values()) <= segment_rows
    for key, turns in turns_by_id.items():
        assert (
            repaired[key]
            == conversations.find_min_cost_repair(conversations.validate_turns(turns))[
                2
            ]
        )


def test_example_conversation_produces_expected_edits(spark):
    records = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "assistant", "Hello."),
        (1, 4, "user", "And th"),
        (1, 5, "user", "Then what?"),
    ]
    repairs = repair_conversations(
        spark.createDataFrame(conversations.as_table(records))
    )
    assert rows(repairs.edits(), "step", "edit", "turn", "role", "fault", "cost") == [
        (0, "K", 0, "system", None, 0),
        (1, "I", None, "user", None, 3),
        (2, "K", 2, "assistant", None, 0),
        (3, "D", 3, "assistant", "duplicate", 4),
        (4, "K", 4, "user", "truncated", 3),
        (5, "R", 5, "assistant", None, 3),
    ]
    assert rows(repairs.reports())[0][:-1] == (1, 1, 0, 1, 1, 3, 13, "KIKDKR")


def test_counts_faults_and_edits_per_conversation(spark):
    # These chat turns are synthetic test data.
    turns_df = spark.sql("""SELECT * FROM VALUES
            (1, 0, 'user', 'Hi.'), (1, 1, 'user', 'Hi.'), (1, 2, 'user', 'Hello.'),
            (1, 3, NULL, NULL), (2, 0, 'assistant', 'Alone.'), (NULL, NULL, 'user', 'cut off')
        AS turns(conv_id, turn, role, text)""")
    assert rows(repair_conversations(turns_df).tallies()) == [
        (None, 0, 0, 1, 1, 0, 0, 0, 4),
        (1, 1, 1, 0, 2, 0, 1, 1, 11),
        (2, 0, 0, 0, 0, 1, 1, 0, 3),
    ]

"""Reference implementation of conversation repair by exhaustive search over edit sequences."""

import hashlib
import re
from functools import cache

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def as_table(records) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


def find_min_cost_repair(rows):
    """Return the minimum cost, audit string and repaired turns for (role, text, fault) rows."""

    @cache
    def search(index, role_initials, inserts):
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        is_done = index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials)
        candidates = [(0, "", ())] if is_done else []
        edits = [("I", 3, role, "") for role in ("user", "assistant") if inserts < 3]
        if index < len(rows):
            role, text, fault = rows[index]
            edits.append(("D", 4, None, None))
            if fault not in ("blank", "duplicate"):
                penalty = 3 * (fault == "truncated")
                edits.append(("K", penalty, role, text))
                edits += [
                    ("R", 3 + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, cost, role, text in edits:
            next_initials = (
                role_initials if role is None else role_initials + (role[:1] or "?")
            )
            next_index, next_inserts = (
                (index, inserts + 1) if edit == "I" else (index + 1, 0)
            )
            if suffix := search(
                next_index, next_initials.replace("uaua", "ua"), next_inserts
            ):
                turn = () if role is None else ((role, text),)
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], turn + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def validate_turns(turns):
    """Sort and validate one conversation's turns, returning (role, text, fault) for each."""
    null_filled = [
        (t, " " if r is None else r, " " if x is None else x) for t, r, x in turns
    ]
    rows = []
    for _, role, text in sorted(
        null_filled, key=lambda row: (row[0] is not None, *row)
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            fault = "blank"
        elif (role, text) in [row[:2] for row in rows]:
            fault = "duplicate"
        else:
            fault = None if non_whitespace[-1] in ".!?" else "truncated"
        rows.append((role, text, fault))
    return rows


def build_report(turns):
    """Return the expected report row for a conversation, excluding ``conv_id``."""
    rows = validate_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == f for row in rows) for f in ("blank", "duplicate", "truncated")
    ]
    transitions = [prev[0][:1] + curr[0][:1] for prev, curr in zip(rows, rows[1:])]
    illegal_count = sum(
        transition not in ("su", "ua", "au") for transition in transitions
    )
    cost, audit, repaired = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return gaps, *fault_counts, illegal_count, cost, audit, digest

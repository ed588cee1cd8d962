"""Detect faults in chat logs and repair their structure with minimum-cost edits.

Rows are shuffled once by conversation and streamed through a ``SurvivorTree``. A conversation too
long for one task is split into segments. Each segment is first searched from every entry state,
which reduces it to a single trellis step. The same search over those steps gives each segment's
entry and exit states. The segments are then repaired in parallel, with the same result as repairing
the conversation in one pass.
"""

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    rtrim,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.llm import role_trellis as trellis
from aeromart.llm.role_trellis import Transition, SurvivorTree, get_row_transitions
from aeromart.operators.joins import join_counted
from aeromart.operators.numbering import number_rows
from aeromart.sources.scratch import materialize

SEGMENT_ROWS = 10_000

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_SORT_COLUMNS = ("turn", "role", "text")
_ROWS_PER_BATCH = 2000
_EDIT_COUNT_NAMES = {
    trellis.DELETE: "deleted",
    trellis.INSERT: "inserted",
    trellis.KEEP: "kept",
    trellis.REROLE: "reroled",
}

_EDITS_SCHEMA = """conv_id long, segment long, step long, edit string, turn long, old_role string,
    role string, text string, fault string, cost long"""
_REPORTS_SCHEMA = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, repaired_sha256 string"""
_OUTCOMES_SCHEMA = (
    "conv_id long, segment long, entry int, rank int, exit int, cost long"
)
_BOUNDARIES_SCHEMA = "conv_id long, segment long, entry int, exit int"

Rows = Iterator[tuple]


@dataclass(frozen=True)
class Repairs:
    """Edits for ``whole`` conversations (each contiguous and sorted) and ``segmented`` ones."""

    whole: DataFrame
    segmented: DataFrame | None = None

    def edits(self) -> DataFrame:
        """Return one row per edit; ``segment`` and ``step`` give the order within a conversation.

        ``edit`` is D, I, K or R. ``turn``, ``old_role`` and ``fault`` describe the input row and
        are null for an insert. ``role`` and ``text`` are the result, and ``cost`` is the edit cost.
        """
        return (
            self.whole if self.segmented is None else self.whole.union(self.segmented)
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ``segment``, ``step``, ``role`` and ``text``."""
        retained = self.edits().where(col("edit") != trellis.DELETE)
        return retained.select("conv_id", "segment", "step", "role", "text")

    def tallies(self) -> DataFrame:
        """Return the fault counts, edit counts and total ``cost`` for each conversation.

        Unlike ``reports``, this uses partial aggregation, so no single task processes all of a long
        conversation.
        """
        fault_counts = [
            count_if(col("fault") == fault).alias(fault) for fault in trellis.FAULTS
        ]
        edit_counts = [
            count_if(col("edit") == edit).alias(name)
            for edit, name in _EDIT_COUNT_NAMES.items()
        ]
        return (
            self.edits()
            .groupBy("conv_id")
            .agg(*fault_counts, *edit_counts, F.sum("cost").alias("cost"))
        )

    def reports(self) -> DataFrame:
        """Return one report row per conversation.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
        faults; and ``illegal`` counts invalid role transitions between adjacent rows. ``audit``
        concatenates the edit codes, and ``cost`` is their total cost. The digest covers the
        repaired ``role:text`` lines. It cannot be partially aggregated, so a single task streams
        through each conversation, holding one byte per edit in memory.
        """
        edits = self.whole
        if self.segmented is not None:
            edits = edits.union(
                _repartition_and_sort(self.segmented, ["conv_id"], "segment", "step")
            )
        return _map_groups(
            edits.drop("segment", "step"), 1, _build_report, _REPORTS_SCHEMA
        )


def repair_conversations(
    conversations: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> Repairs:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that matches: *blank* if it contains only whitespace, *duplicate*
    if an earlier row has the same role and text, or *truncated* if it does not end in a sentence
    terminator. Blank and duplicate rows are deleted. See ``role_trellis`` for the other edits and
    all costs.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text becomes a
    single space. Rows with a null ``conv_id`` form one conversation, and a repeated row counts as a
    duplicate. Texts are compared in full. Other columns are ignored, and empty input gives empty
    output. ``segment_rows`` caps the rows a task searches at once and does not affect the edits.
    """
    rows = conversations.select(
        *[col(name).cast("long").alias(name) for name in ("conv_id", "turn")],
        *[_fill_null_with_space(name).alias(name) for name in ("role", "text")],
    )
    join_key = struct("conv_id").alias("conversation")
    long_conversations = materialize(
        rows.groupBy("conv_id").count().where(col("count") > segment_rows)
    )
    if long_conversations.isEmpty():
        return Repairs(_repair_whole(rows))

    rows_with_id = materialize(rows.withColumn("row", monotonically_increasing_id()))
    keyed_rows = rows_with_id.select("*", join_key)
    row_counts = long_conversations.select(join_key, "count")
    join_counts = partial(
        join_counted,
        keyed_rows,
        row_counts,
        "conversation",
        count="count",
        spread_by="row",
    )
    short_df, long_df = (
        join_counts(how).drop("conversation") for how in ("left_anti", "left_semi")
    )
    return Repairs(
        _repair_whole(short_df.drop("row")), _repair_in_segments(long_df, segment_rows)
    )


def _fill_null_with_space(column: str) -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(" ")))


def _classify_fault(is_duplicate: Column) -> Column:
    last_character = substring(rtrim(col("text"), lit(_WHITESPACE)), -1, 1)
    return (
        when(last_character == "", trellis.BLANK)
        .when(is_duplicate, trellis.DUPLICATE)
        .when(~last_character.isin(_SENTENCE_TERMINATORS), trellis.TRUNCATED)
    )


def _repair_whole(rows: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    sorted_rows = (
        rows.repartition("conv_id")
        .withColumn("copy", occurrence)
        .sortWithinPartitions("conv_id", *_SORT_COLUMNS, "copy")
        .withColumn("fault", _classify_fault(col("copy") > 1))
    )
    boundary_exprs = ["0L AS segment", f"{trellis.START} AS entry", "int(NULL) AS exit"]
    segments = sorted_rows.selectExpr(
        "conv_id", *boundary_exprs, *_SORT_COLUMNS, "fault"
    )
    return _map_groups(segments, 2, _edit_segment, _EDITS_SCHEMA)


def _repair_in_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    numbered = number_rows(rows, ["conv_id", *_SORT_COLUMNS, "row"], "place")
    first_occurrences = numbered.groupBy("conv_id", "role", "text").agg(
        F.min("place").alias("place")
    )
    classified = materialize(
        numbered.join(
            first_occurrences.select("place", lit(True).alias("is_first")),
            "place",
            "left",
        )
        .withColumn("fault", _classify_fault(col("is_first").isNull()))
        .withColumn("segment", expr(f"place DIV {segment_rows}"))
    )
    segment_keys = ["conv_id", "segment"]
    trellis_input = _repartition_and_sort(classified, segment_keys, "place").select(
        *segment_keys, "role", "fault"
    )
    outcomes = _map_groups(
        trellis_input, 2, _compute_segment_outcomes, _OUTCOMES_SCHEMA
    )
    outcomes = _repartition_and_sort(outcomes, ["conv_id"], "segment", "entry", "rank")
    boundaries = _map_groups(outcomes, 1, _resolve_boundary_states, _BOUNDARIES_SCHEMA)

    join_key = struct(*segment_keys).alias("key")
    joined = classified.select("*", join_key).join(
        boundaries.select(join_key, "entry", "exit"), "key", "left"
    )
    sorted_rows = _repartition_and_sort(joined, segment_keys, "place")
    segments = sorted_rows.select(
        *segment_keys, "entry", "exit", *_SORT_COLUMNS, "fault"
    )
    return _map_groups(segments, 2, _edit_segment, _EDITS_SCHEMA)


def _compute_segment_outcomes(rows: Rows) -> Rows:
    steps = [get_row_transitions(role, fault) for role, fault in rows]
    for entry_state in trellis.STATES:
        tree = SurvivorTree(entry_state)
        for step in steps:
            tree.advance(step)
        for rank, transition in enumerate(tree.outcomes()):
            yield entry_state, rank, transition.state, transition.cost


def _resolve_boundary_states(outcomes: Rows) -> Rows:
    """Return each segment's entry and exit states. The last exit is None (unconstrained)."""
    tree, segments, path = SurvivorTree(), [], []
    for segment, segment_outcomes in groupby(outcomes, lambda outcome: outcome[0]):
        step = [[] for _ in trellis.STATES]
        for _, entry_state, _, exit_state, cost in segment_outcomes:
            step[entry_state].append(Transition((), exit_state, cost))
        segments.append(segment)
        path += tree.advance(step)
    boundary_states = [
        transition.state for transition in path + tree.finish(tree.best_final_state())
    ][:-1]
    return zip(segments, [trellis.START, *boundary_states], [*boundary_states, None])


def _edit_segment(rows: Rows) -> Rows:
    """Return a segment's numbered edits. Each input row starts with the entry and exit states."""
    entry_state, exit_state, *first_row = next(rows)
    edits = _generate_edits(
        chain([first_row], (row[2:] for row in rows)), entry_state, exit_state
    )
    return ((step, *edit) for step, edit in enumerate(edits))


def _generate_edits(
    rows: Iterable[Sequence], entry_state: int, exit_state: int | None
) -> Rows:
    tree = SurvivorTree(entry_state)
    pending_rows = deque()

    def build_insert(role: str) -> tuple:
        return (
            trellis.INSERT,
            None,
            None,
            role,
            "",
            None,
            trellis.EDIT_COSTS[trellis.INSERT],
        )

    def apply_transitions(path: list[Transition]) -> Rows:
        for edit_code, new_role, cost in (
            edit for transition in path for edit in transition.edits
        ):
            if edit_code == trellis.INSERT:
                yield build_insert(new_role)
            else:
                turn, role, text, fault = pending_rows.popleft()
                yield edit_code, turn, role, new_role or role, text, fault, cost

    for turn, role, text, fault in rows:
        pending_rows.append((turn, role, text, fault))
        if finalized := tree.advance(get_row_transitions(role, fault)):
            yield from apply_transitions(finalized)
    final_state = tree.best_final_state() if exit_state is None else exit_state
    yield from apply_transitions(tree.finish(final_state))
    if exit_state is None:
        yield from map(build_insert, trellis.CLOSING_ROLES[final_state])


def _build_report(edits: Rows) -> Rows:
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    gaps = invalid_transitions = total_cost = 0
    prev_turn = prev_role = None
    for edit_code, turn, old_role, role, text, fault, cost in edits:
        audit += edit_code.encode()
        total_cost += cost
        if edit_code != trellis.DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit_code != trellis.INSERT:
            fault_counts[fault] += 1
            if prev_turn is not None:
                gaps += max(turn - prev_turn - 1, 0)
            if prev_role is not None:
                invalid_transitions += (
                    prev_role[:1] + old_role[:1] not in _VALID_ROLE_TRANSITIONS
                )
            prev_turn, prev_role = turn, old_role
    counts = [fault_counts[fault] for fault in trellis.FAULTS]
    yield min(
        gaps, 2**63 - 1
    ), *counts, invalid_transitions, total_cost, audit.decode(), digest.hexdigest()


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], *sort_columns: str
) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, *sort_columns)


def _map_groups(
    rows: DataFrame,
    num_keys: int,
    transform: Callable[[Rows], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each group of consecutive rows sharing the first ``num_keys`` columns.

    ``transform`` receives and returns rows without the key columns. Unlike ``applyInArrow``, this
    streams each group instead of loading it into memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*results)], arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        records = chain.from_iterable(zip(*columns) for columns in batch_columns)
        results = []
        for key, group in groupby(records, lambda record: record[:num_keys]):
            for result in transform(record[num_keys:] for record in group):
                results.append((*key, *result))
                if len(results) == _ROWS_PER_BATCH:
                    yield to_record_batch(results)
                    results = []
        if results:
            yield to_record_batch(results)

    return rows.mapInArrow(process_partition, schema_ddl)

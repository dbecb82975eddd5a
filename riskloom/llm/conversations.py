"""Detection and repair of structural faults in conversations.

Conversations are split into segments with a bounded number of messages; nearly all fit in one. Spark detects each
message's fault and applies the edits, so only one-character role and fault codes are passed to the parser in
:mod:`riskloom.llm.role_grammar`. The segments of a longer conversation are first parsed in parallel from every
possible stack top. A small summary of each segment then determines the stack tops at the boundaries, so the result
is the same as repairing the whole conversation at once.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, udf

from riskloom.functions.literals import text
from riskloom.llm.corpus import join_group_totals
from riskloom.llm.role_grammar import (
    ACCEPT,
    BLANK,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    RoleGrammar,
    find_best_path,
)
from riskloom.llm.tasks import Columns, map_batches, ship_library
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import anti_join, restrict
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.workspace import checkpoint_rows

SEGMENT_MESSAGES = 256
CHAT_GRAMMAR = RoleGrammar()
REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE_SQL = text(" \t\n\v\f\r")
_SORTED_MESSAGES_SQL = "sort_array(collect_list(struct(turn, role, text, seen_before)))"
_FAULT_SQL = f"""CASE
    WHEN ending = '' THEN '{BLANK}'
    WHEN messages[at].seen_before OR array_position(said, said[at]) <= at THEN '{DUPLICATE}'
    WHEN ending IN ('.', '!', '?') THEN '{SOUND}'
    ELSE '{TRUNCATED}'
END"""


def _detect_faults(segments: DataFrame) -> DataFrame:
    """Add the string columns ``initials`` and ``faults``, each with one character per message."""
    annotated = with_columns(
        segments,
        said="arrays_zip(messages.role, messages.text)",
        endings=f"transform(messages.text, said -> right(trim(TRAILING {_WHITESPACE_SQL} FROM said), 1))",
    )
    return with_columns(
        annotated,
        initials="array_join(transform(messages.role, role -> rpad(role, 1)), '')",
        faults=f"array_join(transform(endings, (ending, at) -> {_FAULT_SQL}), '')",
    ).drop("said", "endings")


def _whole(messages: DataFrame) -> DataFrame:
    """Build one segment per conversation, for conversations short enough to fit in one."""
    grouped = aggregate(
        with_columns(messages, seen_before="false"),
        ["key"],
        messages=_SORTED_MESSAGES_SQL,
    )
    boundaries = {
        "top_before": str(START),
        "top_after": str(ACCEPT),
        "turn_before": "bigint(NULL)",
        "initial_before": "''",
    }
    return with_columns(
        _detect_faults(grouped), segment="0L", segments="1L", **boundaries
    )


def _segment_conversations(messages: DataFrame, size: int) -> DataFrame:
    """Split long conversations into checkpointed segments, never collecting a whole one or all copies of a message."""
    # Break ties by input partition id so that identical messages can span several range partitions.
    sort_keys = ["turn", "role", "text", "origin"]
    tagged = with_columns(messages, origin="spark_partition_id()")
    numbered = with_columns(
        with_running_totals(tagged, ["key"], sort_keys, place="1"),
        digest="unhex(sha2(text, 256))",
    )
    dedup_keys = ["key", "role", "digest"]
    duplicates = checkpoint_rows(
        aggregate(
            numbered, dedup_keys, first="min(place_before)", times="count(*)"
        ).where("times > 1")
    )
    segmented = with_columns(
        join_group_totals(numbered, duplicates, dedup_keys, "times", "left"),
        seen_before="coalesce(place_before > first, false)",
        segment=f"place_before DIV {size}",
        segments=f"(place_total - 1) DIV {size} + 1",
    )
    return checkpoint_rows(
        _detect_faults(
            aggregate(
                segmented, ["key", "segment", "segments"], messages=_SORTED_MESSAGES_SQL
            )
        )
    )


def _add_boundary_states(segments: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Add each checkpointed segment's start and end stack tops, and the turn and role initial that precede it."""

    @udf("array<array<long>>", useArrow=True)
    def compute_transitions(
        initials: str, faults: str, is_last: bool
    ) -> list[list[int]]:
        return list(map(list, grammar.passages(initials, faults, is_last)))

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        stack_tops = np.int32(
            find_best_path(transitions.as_py() for transitions in summaries["ways"])
        )
        previous = summaries.take(
            pa.array([None, *range(len(summaries) - 1)], pa.int64())
        )
        return pa.table(
            [
                summaries["key"],
                summaries["segment"],
                stack_tops[:-1],
                stack_tops[1:],
                previous["turn"],
                previous["initial"],
            ],
            [
                "key",
                "segment",
                "top_before",
                "top_after",
                "turn_before",
                "initial_before",
            ],
        )

    transitions = compute_transitions(
        "initials", "faults", expr("segment = segments - 1")
    ).alias("ways")
    segment_ends = with_columns(
        segments, turn="array_max(messages.turn)", initial="right(initials, 1)"
    )
    key_type = segments.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, segment long, top_before int, top_after int, turn_before long, initial_before string"
    boundaries = (
        segment_ends.select("key", "segment", "turn", "initial", transitions)
        .groupBy("key")
        .applyInArrow(resolve_boundaries, schema)
    )
    return segments.join(boundaries.fillna("", ["initial_before"]), ["key", "segment"])


def _repair_segments(segments: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Parse each segment between its start and end stack tops, apply the edits and count the faults."""

    @udf(
        "cost long, audit string, sources array<int>, roles array<string>",
        useArrow=True,
    )
    def plan_edits(
        initials: str, faults: str, top_before: int, top_after: int
    ) -> tuple:
        return _compute_edits(grammar, initials, faults, top_before, top_after)

    planned = with_columns(
        segments.withColumn(
            "plan", plan_edits("initials", "faults", "top_before", "top_after")
        ),
        turns="array_distinct(array_compact(array_append(messages.turn, turn_before)))",
        chain="concat(initial_before, initials)",
    )
    turn_span_sql = "CAST(array_max(turns) AS DECIMAL(20)) - array_min(turns) + 1"
    legal_pairs_regex = text(
        f"(?={'|'.join(map(re.escape, grammar.legal_pairs())) or '(?!)'})"
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    message_sql = """named_struct(
        'turn', get(messages, source).turn,
        'role', coalesce(role, get(messages, source).role),
        'text', coalesce(get(messages, source).text, '')
    )"""
    return project(
        planned,
        [],
        conv_id="key.conv_id",
        segment="segment",
        segments="segments",
        gaps=f"IF(size(turns) = 0, 0, try_cast({turn_span_sql} - size(turns) AS BIGINT))",
        **{
            name: f"bigint(length(faults) - length(replace(faults, '{code}')))"
            for name, code in fault_codes.items()
        },
        illegal=f"bigint(length(chain) - 1 - regexp_count(chain, {legal_pairs_regex}))",
        cost="plan.cost",
        audit="plan.audit",
        messages=f"zip_with(plan.sources, plan.roles, (source, role) -> {message_sql})",
    )


@lru_cache(maxsize=1 << 14)
def _compute_edits(
    grammar: RoleGrammar, initials: str, faults: str, top_before: int, top_after: int
) -> tuple:
    """Return the cost, the audit string, and each output message's source index and new role, if any."""
    repair = grammar.repairs(initials, faults, top_before, top_after == ACCEPT)[
        top_after
    ]
    source_indices = iter(range(len(initials)))
    steps = [
        (edit, None if edit == "I" else next(source_indices)) for edit in repair.audit
    ]
    output_steps = [step for step in steps if step[0] != "D"]
    roles = [
        None if edit == "K" else grammar.roles[initial]
        for (edit, _), initial in zip(output_steps, repair.initials)
    ]
    return repair.cost, repair.audit, [source for _, source in output_steps], roles


def repair_conversations(
    messages: DataFrame,
    grammar: RoleGrammar = CHAT_GRAMMAR,
    segment_messages: int = SEGMENT_MESSAGES,
) -> DataFrame:
    """Apply the minimum-cost repair to each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``segment`` (zero-based) of a conversation's ``segments``, with the repaired ``messages``,
    the ``cost``, the ``audit`` (one letter per edit: Keep, Rerole, Delete or Insert; cost ties go to the first audit
    in ASCII order), and fault counts. ``gaps`` counts skipped turns, and ``illegal`` counts adjacent messages with an
    invalid role transition. A message is counted under its first matching fault: ``blank``, ``duplicate`` if an
    earlier message has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank
    and duplicate messages are always deleted. Inserted messages have empty text and a null turn.

    Messages are ordered by turn (nulls first), then by role and text. A null role or text becomes a single space,
    rows with a null ``conv_id`` form one conversation, repeated rows count as duplicates, other columns are ignored,
    and empty input returns no rows. Each task holds a few copies of one segment's texts in memory at a time.
    """
    if segment_messages < 1:
        raise ValueError("a segment must hold a message")
    ship_library(messages.sparkSession)
    cleaned_columns = {
        name: f"coalesce(make_valid_utf8({name}), ' ')" for name in ("role", "text")
    }
    messages = project(
        messages,
        [],
        key="named_struct('conv_id', conv_id)",
        turn="CAST(turn AS BIGINT)",
        **cleaned_columns,
    )
    long_keys = checkpoint_rows(
        aggregate(messages, ["key"], size="count(*)")
        .where(f"size > {segment_messages}")
        .drop("size")
    )
    if not (num_long := long_keys.count()):
        return _repair_segments(_whole(messages), grammar)
    long_segments = _add_boundary_states(
        _segment_conversations(
            restrict(messages, long_keys, num_long), segment_messages
        ),
        grammar,
    )
    return _repair_segments(
        _whole(anti_join(messages, long_keys, num_long)), grammar
    ).unionByName(_repair_segments(long_segments, grammar))


def explode_repaired_messages(segments: DataFrame) -> DataFrame:
    """Return one row per repaired message. ``segment`` and ``position`` give the order; ``turn`` is the original."""
    exploded = segments.selectExpr(
        "conv_id", "segment", "posexplode(messages) AS (position, message)"
    )
    return exploded.select("conv_id", "segment", "position", "message.*")


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace each sorted segment's transcript with the running SHA-256 of its conversation."""
    hasher, separator = sha256(), b""
    for batch in batches:
        digests = []
        for segment, transcript in zip(
            batch["segment"].to_pylist(), batch["transcript"].to_pylist()
        ):
            if segment == 0:
                hasher, separator = sha256(), b""
            if transcript:
                hasher.update(separator + transcript)
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield [*batch.columns[:-1], pa.array(digests, pa.string())]


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's metrics, audit, and ``repaired_sha256`` of its repaired ``role:text`` lines.

    SHA-256 is sequential, so a long conversation's segments are streamed through one task without being buffered.
    """
    transcript_sql = "CAST(array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\\n') AS BINARY)"
    report_columns = ["conv_id", *REPAIR_METRICS, "audit"]
    short_report = project(
        segments.where("segments = 1"),
        report_columns,
        repaired_sha256=f"sha2({transcript_sql}, 256)",
    )

    long_segments = project(
        segments.where("segments > 1"),
        ["segment", *report_columns],
        transcript=transcript_sql,
    )
    sorted_segments = long_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    long_report = aggregate(
        map_batches(
            sorted_segments,
            _running_digests,
            long_segments.drop("transcript").schema.add("digest", "string"),
        ),
        ["conv_id"],
        **{
            name: f"IF(count({name}) = count(*), try_sum({name}), NULL)"
            for name in REPAIR_METRICS
        },
        audit="array_join(sort_array(collect_list(struct(segment, audit))).audit, '')",
        repaired_sha256="max_by(digest, segment)",
    )
    return short_report.unionByName(long_report)

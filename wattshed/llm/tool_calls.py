"""Format tool-use conversations: link calls to results, order events, validate arguments, and emit canonical JSON.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. They may have ``tool_calls``, each with an ``id``, a
``name`` and JSON-encoded ``arguments``. A message with role 'tool' holds the result of the call ``tool_call_id``. An
argument ``{"$ref": "<call id>"}`` references the result of another call.

The plan depends on each conversation's estimated size. A small conversation is shuffled once and linked in memory by
a single task. One that is too large for a task is linked and numbered with Spark joins and sorts, with the same result.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wattshed.llm.batches import map_groups, map_rows
from wattshed.llm.columns import sanitise_text
from wattshed.llm.json_values import (
    Schema,
    canonical,
    check_supported,
    parse,
    iter_references,
    iter_violations,
)
from wattshed.llm.key_filter import split_by_bloom_filter
from wattshed.operators.ordered import add_running_totals
from wattshed.sources.scratch import materialize

ROLES = ("system", "developer", "user", "assistant", "tool")
EVENTS_PER_PART = 512

# Maximum size of a conversation linked in one task. Each message and call counts as its text plus a fixed overhead.
CONVERSATION_BYTES = 4 * 1024**2
_BYTES_PER_EVENT = 512

_OPTIONAL_COLUMNS = {
    "tool_calls": "array<struct<id string, name string, arguments string>>",
    "tool_call_id": "string",
}
_CONTENT_COLUMNS = ["role", "text", *_OPTIONAL_COLUMNS]
_CALL_JOIN_KEYS = ["conversation", "call_id"]


class _Call(NamedTuple):
    id: str | None
    needs: list[str]
    problems: list[str]
    json: str


class _Event(NamedTuple):
    step: int
    kind: str
    call_id: str | None
    needs: list[str]
    problems: list[str]
    json: str


class _EventPosition(NamedTuple):
    message: int
    step: int
    turn: int | None


def _parse_call(call: Mapping[str, str | None], tools: Mapping[str, Schema]) -> _Call:
    event = {"type": "call", "id": call["id"], "name": call["name"]}
    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse(call["arguments"] or "{}")
        # Encoding rejects lone surrogates, which JSON can represent but UTF-8 cannot.
        event_json = canonical({**event, "arguments": arguments}).encode().decode()
        errors = [
            f"invalid_argument {error}"
            for error in iter_violations(arguments, tools.get(call["name"], True))
        ]
        return _Call(
            call["id"],
            sorted(set(iter_references(arguments))),
            problems + errors,
            event_json,
        )
    except (ValueError, RecursionError):
        event_json = canonical({**event, "raw_arguments": call["arguments"]})
        return _Call(call["id"], [], [*problems, "malformed_arguments"], event_json)


def _topological_sort(calls: Sequence[_Call]) -> Iterator[_Call]:
    """Sort with Kahn's algorithm, breaking ties by input order. Calls in or downstream of a cycle come last."""
    first_index_by_id = {
        call.id: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees = [0] * len(calls)
    dependants = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in filter(first_index_by_id.__contains__, call.needs):
            in_degrees[index] += 1
            dependants[first_index_by_id[dependency_id]].append(index)
    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    while ready:
        index = heapq.heappop(ready)
        yield calls[index]
        for dependant in dependants[index]:
            in_degrees[dependant] -= 1
            if not in_degrees[dependant]:
                heapq.heappush(ready, dependant)
    for call, in_degree in zip(calls, in_degrees):
        if in_degree:
            yield call._replace(problems=[*call.problems, "cyclic_dependency"])


def _message_to_events(
    content: Sequence, tools: Mapping[str, Schema]
) -> Iterator[_Event]:
    """Yield a message's events: its text or tool result, followed by its tool calls."""
    role, text, calls, call_id = content
    calls = [_parse_call(call, tools) for call in calls or () if call]
    if role == "tool":
        yield _Event(
            0,
            "result",
            call_id,
            [],
            [],
            canonical({"type": "result", "id": call_id, "content": text}),
        )
    elif text or not calls:
        event_json = canonical({"type": "message", "role": role, "content": text})
        yield _Event(
            0,
            "message",
            None,
            [],
            [] if role in ROLES else ["unknown_role"],
            event_json,
        )
    for step, call in enumerate(_topological_sort(calls), 1):
        yield _Event(step, "call", *call)


def _messages(df: DataFrame) -> DataFrame:
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in df.columns
    }
    normalised = df.withColumns(
        {**missing, "turn": col("turn").cast("long"), "text": sanitise_text("text")}
    )
    return normalised.select("conv_id", "turn", *_CONTENT_COLUMNS)


def _id_field(messages: DataFrame) -> str:
    return f"conv_id {messages.schema['conv_id'].dataType.simpleString()}"


def _find_large_conversations(messages: DataFrame, max_bytes: int) -> DataFrame:
    def estimate_bytes(*texts: Column | str) -> Column:
        return octet_length(concat_ws("", *texts)).cast("long") + _BYTES_PER_EVENT

    def add_call_bytes(acc: Column, call: Column) -> Column:
        return acc + estimate_bytes(call["id"], call["name"], call["arguments"])

    call_bytes = zeroifnull(
        aggregate("tool_calls", lit(0).cast("long"), add_call_bytes)
    )
    sizes = messages.groupBy("conv_id").agg(
        F.sum(estimate_bytes("role", "text", "tool_call_id") + call_bytes).alias(
            "weight"
        )
    )
    return sizes.filter(col("weight") > max_bytes).select("conv_id")


def _validate_event_links(
    pos: _EventPosition, event: _Event, first_seen: Mapping[tuple, _EventPosition]
) -> list[str]:
    """Return an event's link problems. ``first_seen`` maps (kind, call id) to its first position in the conversation."""
    if event.kind == "message":
        return []
    call_pos = first_seen.get(("call", event.call_id))
    result_pos = first_seen.get(("result", event.call_id))
    if event.kind == "call":
        dependencies = [first_seen.get(("call", call_id)) for call_id in event.needs]
        checks = {
            "duplicate_call": call_pos not in (None, pos),
            "missing_result": result_pos is None,
            "unknown_dependency": any(
                dep_pos is None or dep_pos.message > pos.message
                for dep_pos in dependencies
            ),
        }
    else:
        checks = {
            "duplicate_result": result_pos not in (None, pos),
            "orphan_result": call_pos is None,
            "result_before_call": call_pos
            and None not in (call_pos.turn, pos.turn)
            and call_pos.turn > pos.turn,
        }
    return [name for name, failed in checks.items() if failed]


def _link_within_tasks(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    def link_events(group_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        events, first_seen = {}, {}
        for message_index, (turn, *content) in enumerate(rows):
            for event in _message_to_events(content, tools):
                events[pos := _EventPosition(message_index, event.step, turn)] = event
                if event.call_id is not None:
                    first_seen.setdefault((event.kind, event.call_id), pos)

        def sort_key(pos: _EventPosition) -> tuple[_EventPosition, bool]:
            is_result = events[pos].kind == "result"
            return (
                first_seen.get(("call", events[pos].call_id), pos) if is_result else pos
            ), is_result

        for event_index, pos in enumerate(sorted(events, key=sort_key)):
            event = events[pos]
            problems = event.problems + _validate_event_links(pos, event, first_seen)
            yield *group_key, event_index, pos.turn, event.kind, event.call_id, problems, event.json

    fields = "position long, turn long, kind string, call_id string, problems array<string>, json string"
    order_by = [col("turn"), xxhash64(*_CONTENT_COLUMNS)]
    return map_groups(
        messages,
        ["conv_id"],
        ["turn", *_CONTENT_COLUMNS],
        link_events,
        f"{_id_field(messages)}, {fields}",
        order_by,
    )


def _explode_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result, with a unique sort key ``place`` that reflects input order."""

    def explode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            yield from (
                (*row[: -len(_CONTENT_COLUMNS)], *event)
                for event in _message_to_events(row[-len(_CONTENT_COLUMNS) :], tools)
            )

    key_columns = [
        "conv_id",
        "turn",
        xxhash64(*_CONTENT_COLUMNS),
        monotonically_increasing_id(),
    ]
    schema = (
        f"{_id_field(messages)}, turn long, tie_break long, message long, "
        "step int, kind string, call_id string, needs array<string>, problems array<string>, json string"
    )
    events = map_rows(
        messages.select(*key_columns, *_CONTENT_COLUMNS), explode_rows, schema
    )
    # Wrap the id in a struct to make joins on it null-safe.
    keys = {
        "conversation": struct("conv_id"),
        "place": struct("turn", "tie_break", "message", "step"),
    }
    return materialize(events, "events").withColumns(keys)


def _first_call_positions(events: DataFrame) -> DataFrame:
    """Return the positions of the first call and first result for each call id in a conversation."""
    calls, results = (
        events.filter((col("kind") == kind) & col("call_id").isNotNull())
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min("place").alias(f"{kind}_place"))
        for kind in ("call", "result")
    )
    return materialize(
        calls.join(results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "full"), "links"
    )


def _resolve_event_links(events: DataFrame) -> DataFrame:
    """Return each event's ``anchor`` sort key and the ``link_problems`` found by checking it against other events."""
    links = _first_call_positions(events)
    kind = col("kind")
    pos = col("place")
    call_pos = col("call_place")
    result_pos = col("result_place")
    dependencies = events.select(
        "conversation", "place", explode("needs").alias("call_id")
    ).join(links, _CALL_JOIN_KEYS, "left")
    is_unmet = call_pos.isNull() | (
        (call_pos > pos) & (call_pos["message"] != pos["message"])
    )
    unmet = (
        dependencies.filter(is_unmet)
        .select("place", lit(True).alias("is_unmet"))
        .distinct()
    )

    def flag_problem(event_kind: str, condition: Column, name: str) -> Column:
        return when((kind == event_kind) & condition, name)

    problems = array(
        flag_problem("call", call_pos != pos, "duplicate_call"),
        flag_problem("call", result_pos.isNull(), "missing_result"),
        flag_problem("call", col("is_unmet"), "unknown_dependency"),
        flag_problem("result", result_pos != pos, "duplicate_result"),
        flag_problem("result", call_pos.isNull(), "orphan_result"),
        flag_problem("result", call_pos["turn"] > pos["turn"], "result_before_call"),
    )
    event_keys = events.select(*_CALL_JOIN_KEYS, "kind", "place")
    tool_events = (
        event_keys.filter(kind != "message")
        .join(links, _CALL_JOIN_KEYS, "left")
        .join(unmet, "place", "left")
    )
    return tool_events.unionByName(
        event_keys.filter(kind == "message"), allowMissingColumns=True
    ).select(
        "conversation",
        coalesce(when(kind == "result", call_pos), pos).alias("anchor"),
        (kind == "result").alias("is_result"),
        "place",
        array_compact(problems).alias("link_problems"),
    )


def _link_across_tasks(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    events = _explode_events(messages, tools)
    order_by = ["anchor", "is_result", "place"]
    numbered = add_running_totals(
        _resolve_event_links(events),
        ["conversation"],
        order_by,
        totals={"number": lit(1)},
    )
    numbered = numbered.select("place.message", "place.step", "number", "link_problems")
    return events.join(numbered, ["message", "step"]).select(
        "conv_id",
        (col("number") - 1).alias("position"),
        "turn",
        "kind",
        "call_id",
        concat("problems", "link_problems").alias("problems"),
        "json",
    )


def link_tool_calls(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    conversation_bytes: int = CONVERSATION_BYTES,
) -> DataFrame:
    """Link tool calls to their results and return one row per event.

    The output columns are ``conv_id``, ``position``, ``turn``, ``kind``, ``call_id``, ``problems`` and ``json``.
    ``tools`` maps each tool's name to the JSON Schema of its arguments. An event's kind is 'message', 'call' or
    'result'. Positions start at 0 in each conversation: messages are ordered by turn, a message's calls follow the
    calls they depend on, and each result immediately follows its call.

    Invalid events are flagged, not dropped. ``problems`` can contain 'unknown_role', 'unknown_tool',
    'malformed_arguments', 'invalid_argument <path>:<keyword>', 'cyclic_dependency', 'unknown_dependency' (no such call
    in this or an earlier message), 'duplicate_call', 'missing_result', 'duplicate_result', 'orphan_result' and
    'result_before_call'.

    Null text is treated as empty, and null or empty arguments as an empty object. Null turns sort first, ties are
    broken by a content hash, and duplicate rows produce duplicate events. Null conversation ids form one conversation,
    while a null call id never matches. Other columns are ignored.

    No task holds a conversation larger than ``conversation_bytes`` in memory. The limit affects only the execution
    plan, not the result.
    """
    for schema in tools.values():
        check_supported(schema)
    messages = _messages(messages)
    large_ids = materialize(
        _find_large_conversations(messages, conversation_bytes), "heavy"
    )
    if large_ids.isEmpty():
        return _link_within_tasks(messages, tools)
    maybe_large_df, small_df = split_by_bloom_filter(
        messages, col("conv_id"), large_ids
    )
    return _link_within_tasks(small_df, tools).unionByName(
        _link_across_tasks(maybe_large_df, tools)
    )


def build_transcripts(
    events: DataFrame, events_per_part: int = EVENTS_PER_PART
) -> DataFrame:
    """Aggregate each conversation's events into a canonical JSON array, splitting long ones across ``part`` rows."""
    sorted_events = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", floor(col("position") / events_per_part).alias("part")
    ).agg(
        F.sum(size("problems")).alias("n_problems"),
        concat(lit("["), array_join(sorted_events, ","), lit("]")).alias("json"),
    )

"""Tests for tool-call linking. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, get_physical_plan
from wattshed.llm.json_values import canonical, check_supported, parse, iter_violations
from wattshed.llm.tool_calls import (
    CONVERSATION_BYTES,
    link_tool_calls,
    build_transcripts,
)
from wattshed.sources.tables import create_local_df

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 2,
        },
        "unit": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": True}

parametrize_size_limit = pytest.mark.parametrize("limit", [CONVERSATION_BYTES, 0])


def make_assistant_turn(turn, *calls, conversation=1):
    return (
        conversation,
        turn,
        "assistant",
        None,
        [dict(zip(("id", "name", "arguments"), call)) for call in calls],
        None,
    )


def make_tool_turn(turn, call_id, conversation=1):
    return conversation, turn, "tool", f"of {call_id}", None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps(
            {"inputs": [{"$ref": dependency_id} for dependency_id in dependency_ids]}
        ),
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = [
        (1, 0, "user", 'Rain "here"?\n', None, None),
        make_assistant_turn(
            1,
            ("w", "weather", '{ "days": [1.0], "city": {"$ref": "l"} }'),
            ("l", "any", None),
        ),
        make_tool_turn(2, "w"),
        make_tool_turn(3, "l"),
        (1, 4, "assistant", "Nö.", None, None),
    ]
    events_df = link_tool_calls(create_local_df(spark, rows[::-1], SCHEMA), TOOLS)
    assert build_transcripts(events_df).collect() == [
        (
            1,
            0,
            0,
            '[{"content":"Rain \\"here\\"?\\n","role":"user","type":"message"},'
            '{"arguments":{},"id":"l","name":"any","type":"call"},{"content":"of l","id":"l","type":"result"},'
            '{"arguments":{"city":{"$ref":"l"},"days":[1]},"id":"w","name":"weather","type":"call"},'
            '{"content":"of w","id":"w","type":"result"},{"content":"Nö.","role":"assistant","type":"message"}]',
        )
    ]


@parametrize_size_limit
def test_reports_all_problems_without_dropping_events(spark, limit):
    rows = [
        make_tool_turn(0, "early"),
        make_assistant_turn(
            1,
            ("a", "weather", "{}"),
            ("b", "nope", '"\\ud800"'),
            make_dependent_call("c", "later"),
            ("early", "any", ""),
        ),
        make_assistant_turn(
            2,
            make_dependent_call("x", "y"),
            make_dependent_call("y", "x"),
            make_dependent_call("later", "a"),
            make_dependent_call("a"),
            (None, "any", "[" * 9999),
        ),
        *[
            make_tool_turn(3 + index, call_id)
            for index, call_id in enumerate(["a", "a", "c", "x", "y", "later", None])
        ],
        make_tool_turn(1, "b", conversation=2),
    ]
    events = (
        link_tool_calls(create_local_df(spark, rows, SCHEMA), TOOLS, limit)
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(event.kind, event.call_id, *event.problems) for event in events] == [
        ("call", "a", "invalid_argument $:required"),
        ("result", "a"),
        ("result", "a", "duplicate_result"),
        ("call", "b", "unknown_tool", "malformed_arguments", "missing_result"),
        ("call", "c", "unknown_dependency"),
        ("result", "c"),
        ("call", "early"),
        ("result", "early", "result_before_call"),
        ("call", "a", "duplicate_call"),
        ("call", "later"),
        ("result", "later"),
        ("call", None, "malformed_arguments", "missing_result"),
        ("call", "x", "cyclic_dependency"),
        ("result", "x"),
        ("call", "y", "cyclic_dependency"),
        ("result", "y"),
        ("result", None, "orphan_result"),
        ("result", "b", "orphan_result"),
    ]


@parametrize_size_limit
def test_orders_large_conversation_with_random_dependencies(spark, as_if_large, limit):
    rng, rows, dependencies = random.Random(5), [], {}
    for turn in range(150):
        call_ids = [f"{turn}.{index}" for index in range(8)]
        dependencies |= {
            call_id: rng.sample(call_ids[:index], min(index, 2))
            for index, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows += [
            make_assistant_turn(
                2 * turn,
                *[
                    make_dependent_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ],
                conversation=None,
            )
        ]
        rows += [
            make_tool_turn(2 * turn + 1, call_id, conversation=None)
            for call_id in call_ids
        ]
    events_df = link_tool_calls(create_local_df(spark, rows, SCHEMA), TOOLS, limit)
    events = collect_sorted(events_df, "position")
    positions = {
        (event.kind, event.call_id): event.position
        for event in events
        if not event.problems
    }
    assert list(positions.values()) == list(range(2400))
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )
    parts = collect_sorted(build_transcripts(events_df, 1000), "part")
    assert [entry for part in parts for entry in json.loads(part.json)] == [
        json.loads(event.json) for event in events
    ]


def test_size_limit_does_not_affect_results(spark, as_if_large):
    rng = random.Random(8)
    rows = []
    call_ids = [None, *"abcdefgh"]
    for conversation in [None] * 200 + [rng.randrange(40) for _ in range(400)]:
        turn = rng.choice([None, *range(6)])
        calls = [
            make_dependent_call(
                rng.choice(call_ids), *rng.sample(call_ids[1:], rng.randrange(3))
            )
            for _ in range(rng.randrange(4))
        ]
        choices = [
            make_assistant_turn(turn, *calls, conversation=conversation),
            make_tool_turn(turn, rng.choice(call_ids), conversation),
        ]
        rows += [rng.choice(choices)] * rng.choice([1, 1, 2])
    chats_df = create_local_df(spark, rows, SCHEMA)
    distributed_events, mixed_events, single_task_events = (
        link_tool_calls(chats_df, TOOLS, limit).orderBy("conv_id", "position").collect()
        for limit in (0, 50_000, CONVERSATION_BYTES)
    )
    assert distributed_events == mixed_events == single_task_events
    assert (
        len({problem for event in single_task_events for problem in event.problems})
        == 7
    )


def test_small_conversations_are_shuffled_once(spark):
    events_df = link_tool_calls(
        create_local_df(
            spark,
            [make_assistant_turn(0, make_dependent_call("a")), make_tool_turn(1, "a")],
            SCHEMA,
        ),
        TOOLS,
    )
    assert get_physical_plan(events_df).count("Exchange") == 1


@parametrize_size_limit
def test_handles_plain_chats_with_nulls_duplicates_and_column_collisions(spark, limit):
    rows = [
        ("c", None, None, None),
        ("c", 1, "user", "x" * 500_000),
        ("c", 2, "user", ""),
        ("c", 2, "user", ""),
    ]
    chats_df = create_local_df(
        spark, rows, "conv_id string, turn int, role string, text string"
    ).withColumn("json", lit(1))
    events = collect_sorted(link_tool_calls(chats_df, {}, limit), "position")
    assert [json.loads(event.json)["content"] for event in events] == [
        row[3] or "" for row in rows
    ]
    assert [event.problems for event in events] == [["unknown_role"], [], [], []]
    assert link_tool_calls(chats_df.limit(0), {}, limit).count() == 0


def test_canonical_json():
    numbers = (
        "[1E30, 4.50, 2e-3, 1e-7, -0.0, 1e20, 333333333.33333329, 9007199254740993]"
    )
    expected = "[1e+30,4.5,0.002,1e-7,0,100000000000000000000,333333333.3333333,9007199254740993]"
    assert canonical(parse(numbers)) == expected
    assert (
        canonical(parse('{"\\uff5e": 1, "😀": true, "a": "\\u000f\\/"}'))
        == '{"a":"\\u000f/","😀":true,"～":1}'
    )
    for invalid_json in ('{"a": 1, "a": 2}', "NaN", "1e999", "{"):
        with pytest.raises(ValueError):
            parse(invalid_json)


def test_schema_violations():
    assert not list(
        iter_violations({"city": "Oslo", "days": [0, 3], "unit": None}, WEATHER_SCHEMA)
    )
    assert list(
        iter_violations(
            {"city": "", "days": [-1, True, 0.5], "unit": True, "x": 1}, WEATHER_SCHEMA
        )
    ) == [
        "$.city:minLength",
        "$.days:maxItems",
        "$.days[0]:minimum",
        "$.days[1]:type",
        "$.days[2]:type",
        "$.unit:anyOf",
        "$.x:unexpected",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        check_supported({"properties": {"a": {"oneOf": []}}})

"""Test linking tool calls to their results. All chat turns in this file are synthetic."""

import json
import random
from functools import cache

from rollbook.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.comparison import get_physical_plan
from tests.llm.plain_json import SCHEMA, canonical, reference_violations, random_value
from tests.llm.samples import table, with_clashing_columns

ORDER_COLUMNS = ["conv_id", "turn", "step", "tie"]


def linked(spark, rows):
    tools = [
        ("weather", json.dumps(SCHEMA)),
        *[("any", None)] * 2,
        (None, "{}"),
        ("torn", "{"),
    ]
    tools = table(spark, tools, "name string, parameters string")
    input_dfs = table(spark, rows, MESSAGES_SCHEMA), tools
    return link_tool_calls(*map(with_clashing_columns, input_dfs)).orderBy(
        *ORDER_COLUMNS
    )


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def call(call_id, *depends_on, name="any", arguments=None):
    return call_id, name, arguments, list(depends_on)


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def test_converts_conversation_to_ordered_canonical_messages(spark):
    weather_call = call(
        "a",
        name="weather",
        arguments='{ "stops": [{"z": 1.50, "at": "é"}], "city": "Oslo" }',
    )
    rows = [
        (1, 0, "user", 'Say "hi"', None, None),
        make_tool_call_turn(1, 1, call("b", "a"), weather_call),
        result(1, 2, "b"),
        result(1, 3, "a", "rain"),
    ]
    messages_df = linked(spark, rows)
    assert [
        (row.turn, row.step, row.problems, row.message) for row in messages_df.collect()
    ] == [
        (0, 0, [], '{"content":"Say \\"hi\\"","role":"user"}'),
        (
            1,
            1,
            [],
            '{"role":"assistant","tool_call":{"after":[],"arguments":'
            '{"city":"Oslo","stops":[{"at":"é","z":1.5}]},"id":"a","name":"weather"}}',
        ),
        (1, 2, [], '{"content":"rain","role":"tool","tool_call_id":"a"}'),
        (
            1,
            3,
            [],
            '{"role":"assistant","tool_call":{"after":["a"],"arguments":{},"id":"b","name":"any"}}',
        ),
        (1, 4, [], '{"content":"ok","role":"tool","tool_call_id":"b"}'),
    ]
    assert "ShuffledHashJoin" in get_physical_plan(
        messages_df
    ) and "Python" not in get_physical_plan(messages_df)


def test_calls_are_topologically_sorted(spark, as_if_huge):
    rng = random.Random(1)
    dependencies = {
        str(i): [str(n) for n in rng.sample(range(i), min(i, 2))] for i in range(20)
    }
    calls = [
        call(call_id, *depends_on)
        for call_id, depends_on in rng.sample(list(dependencies.items()), 20)
    ]
    messages = linked(spark, [make_tool_call_turn(1, 0, *calls)]).collect()
    steps = {row.call_id: row.step for row in messages}
    assert sorted(steps.values()) == list(range(1, 40, 2))
    assert all(
        steps[dep] < steps[call_id]
        for call_id, depends_on in dependencies.items()
        for dep in depends_on
    )


def test_reports_all_validation_errors_without_dropping_rows(spark):
    rows = [
        make_tool_call_turn(
            1, 0, call("a", "b"), call("b", "a"), call("c", "gone", "d", name="nope")
        ),
        make_tool_call_turn(1, 1, call("d", "c", arguments="{"), call("a"), call(None)),
        *(result(1, 2, call_id) for call_id in "abc"),
        result(1, 3, "a"),
        result(2, 0, "a"),
    ]
    assert [
        (row.turn, row.call_id, row.problems) for row in linked(spark, rows).collect()
    ] == [
        (0, "c", ["unknown dependency", "later dependency", "unknown tool"]),
        (0, "c", []),
        (0, "a", ["cyclic dependency"]),
        (0, "a", []),
        (0, "b", ["cyclic dependency"]),
        (0, "b", []),
        (1, "d", ["no result", "invalid JSON"]),
        (1, "a", ["repeated id"]),
        (1, None, ["missing id"]),
        (3, "a", ["repeated id"]),
        (0, "a", ["no call"]),
    ]


def reference_transcript(conv_id, rows):
    """Link one conversation, assuming call IDs are unique and calls depend only on earlier calls."""
    results_by_id = {row[4]: row for row in rows if row[2] == "tool"}
    call_ids = {tool_call[0] for row in rows for tool_call in row[5] or []}

    def make_row(turn, step, problems, **fields):
        return conv_id, turn, step, sorted(problems), canonical(fields)

    for _, turn, role, text, call_id, calls in rows:
        dependencies = {tool_call[0]: tool_call[3] for tool_call in calls or []}

        @cache
        def get_depth(node_id):
            return max(
                (
                    get_depth(dep) + 1
                    for dep in dependencies[node_id]
                    if dep in dependencies
                ),
                default=0,
            )

        if role != "tool" and (text or not calls):
            yield make_row(turn, 0, [], role=role, content=text or "")
        if role == "tool" and call_id not in call_ids:
            yield make_row(
                turn, 0, ["no call"], role=role, content=text, tool_call_id=call_id
            )
        for i, tool_call in enumerate(
            sorted(calls or [], key=lambda tool_call: get_depth(tool_call[0]))
        ):
            tool_call_id, name, arguments, depends_on = tool_call
            body = {
                "id": tool_call_id,
                "name": name,
                "arguments": json.loads(arguments),
                "after": depends_on,
            }
            problems = [*reference_violations(body["arguments"], SCHEMA)]
            problems += ["no result"] * (tool_call_id not in results_by_id)
            yield make_row(turn, 2 * i + 1, problems, role=role, tool_call=body)
            if tool_call_id in results_by_id:
                result_text = results_by_id[tool_call_id][3]
                yield make_row(
                    turn,
                    2 * i + 2,
                    [],
                    role="tool",
                    content=result_text,
                    tool_call_id=tool_call_id,
                )


def test_random_conversations_match_reference(spark):
    rng, rows, expected = random.Random(2), [], []
    for conv_id in range(60):
        conv_rows, call_ids = [], []
        for turn in range(rng.randint(1, 4)):
            calls = []
            for _ in range(rng.randrange(5)):
                depends_on = sorted(
                    rng.sample(call_ids, min(len(call_ids), rng.randrange(3)))
                )
                payload = {
                    key: random_value(rng)
                    for key in rng.sample([*SCHEMA["properties"]], 2)
                }
                call_ids.append(f"id{len(call_ids)}")
                calls.append(
                    call(
                        call_ids[-1],
                        *depends_on,
                        name="weather",
                        arguments=json.dumps(payload),
                    )
                )
            rng.shuffle(calls)
            conv_rows.append(
                (
                    conv_id,
                    turn,
                    "assistant",
                    rng.choice([None, 'é "so"\n']),
                    None,
                    calls,
                )
            )
        result_ids = [
            call_id for call_id in [*call_ids, "stray", "lost"] if rng.random() < 0.8
        ]
        conv_rows += [
            result(conv_id, rng.randrange(5), call_id, call_id * 2)
            for call_id in result_ids
        ]
        rows += conv_rows
        expected += reference_transcript(conv_id, conv_rows)
    messages = linked(spark, rng.sample(rows, len(rows))).collect()
    actual = [(*row[:3], sorted(row.problems), row.message) for row in messages]
    assert sorted(actual) == sorted(expected)
    assert (
        len({row[:3] for row in messages})
        < len({row[:4] for row in messages})
        == len(messages)
    )
    sort_keys = [(*row[:3], row.role == "tool") for row in messages]
    assert sort_keys == sorted(sort_keys)


def test_flags_and_preserves_arguments_that_cannot_be_validated(spark):
    cases = [("any", "[1e999]"), ("any", '{"a": 1}}'), ("torn", "1e2")]
    calls = [call(None, name=name, arguments=text) for name, text in cases]
    actual = [
        (row.problems[1:], json.loads(row.message)["tool_call"]["arguments"])
        for row in linked(spark, [make_tool_call_turn(1, 0, *calls)]).collect()
    ]
    assert actual == [
        (["number out of range"], "[1e999]"),
        (["invalid JSON"], '{"a": 1}}'),
        (["invalid schema"], 100),
    ]


def test_handles_edge_case_rows(spark):
    minimal_turn = make_tool_call_turn(None, None, ("a", "any", None, None))
    rows = [(None,) * 6, minimal_turn, result(None, None, "a", None)]
    rows += [*rows, (1, 0, "user", "x" * 500_000, None, [None]), result(2, 0, None)]
    messages = linked(spark, rows).collect()
    assert [(row.step, row.problems) for row in messages] == [
        *((step, []) for step in (0, 1, 2, 0)),
        (1, ["missing id", "unknown tool"]),
        (0, ["no call"]),
    ]
    assert (
        messages[0].message == '{"content":""}' and len(messages[3].message) > 500_000
    )


def test_deduplication_preserves_distinct_rows_on_hash_collision(spark):
    # Hashing skips nulls, so these two rows have the same hash.
    colliding_rows = [
        (7, None, "user", "hello", None, None),
        (None, 7, "user", "hello", None, None),
    ]
    rows = [
        *colliding_rows * 3,
        make_tool_call_turn(1, 0, call("a")),
        *[result(1, 1, "a")] * 3,
    ]
    assert linked(spark, rows).select(
        "conv_id", "turn", "step", "problems"
    ).collect() == [
        (None, 7, 0, []),
        (1, 0, 1, []),
        (1, 0, 2, []),
        (7, None, 0, []),
    ]


def test_handles_empty_input(spark):
    assert linked(spark, []).collect() == []

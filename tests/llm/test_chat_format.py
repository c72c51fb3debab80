"""Tests for tool call linking and transcript formatting, using synthetic chat turns."""

import json

import pytest

from tests.llm.support import run_text_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples
from varietal.llm import chat_format, tool_json
from varietal.llm.corpus import SCHEMAS, read_corpus
from varietal.sources.tables import create_local_table

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def call(
    call_id: str, *depends_on: str, name: str = "add", arguments='{"n": 1.0}'
) -> str:
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id: str, content="ok") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def run_format_chats(spark, rows, **kwargs):
    turns = with_conflicting_columns(
        create_local_table(spark, rows, SCHEMAS["conversations"]), "id", "json"
    )
    return chat_format.format_chats(turns, TOOLS, **kwargs)


def test_results_follow_their_calls_in_dependency_order(spark):
    rows = [
        (1, 0, "user", "Sum é\x1f"),
        (1, 1, "assistant", "Sure. " + call("b", "a") + call("a")),
        (1, 2, "tool", result("b", {"z": 2.0, "a": None})),
        (1, 3, "user", "Well?"),
        (1, 4, "tool", result("a")),
    ]
    transcript = (
        '{"messages":[{"content":"Sum é\\u001f","role":"user"},'
        '{"content":"Sure.","role":"assistant","tool_calls":['
        '{"arguments":{"n":1},"depends_on":[],"id":"a","name":"add"},'
        '{"arguments":{"n":1},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"ok","name":"add","role":"tool","tool_call_id":"a"},'
        '{"content":"{\\"a\\":null,\\"z\\":2}","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )
    assert_same_rows(
        run_format_chats(spark, rows[::-1] + rows), [(1, 0, 5, 2, 2, [], transcript)]
    )


def test_reports_each_problem_without_dropping_messages(spark):
    chats = {
        "unanswered_call": [call("a")],
        "orphan_result": [result("a")],
        "duplicate_call_id": [call("a"), call("a"), result("a")],
        "duplicate_result": [call("a"), result("a"), result("a")],
        "result_before_call": [result("a"), call("a")],
        "unknown_dependency": [call("a", "b"), result("a"), call("b"), result("b")],
        "dependency_cycle": [call("a", "b") + call("b", "a"), result("a"), result("b")],
        "unknown_tool": [call("a", name="other"), result("a")],
        "invalid_arguments": [call("a", arguments={"n": True}), result("a")],
        "malformed_call": [
            call("a", arguments='{"n": NaN}') + "<tool_call>" + "[" * 100_000
        ],
        "malformed_result": ["{not json"],
        None: [call("a"), result("a"), call("b", "a"), result("b")],
    }
    rows = [
        (conv_id, turn, "assistant" if text.startswith("<") else "tool", text)
        for conv_id, texts in enumerate(chats.values())
        for turn, text in enumerate(texts)
    ]
    assert_same_rows(
        run_format_chats(spark, rows).select("conv_id", "n_messages", "problems"),
        [(n, len(chats[name]), [name] if name else []) for n, name in enumerate(chats)],
    )


def test_splits_long_conversation_into_ordered_parts(spark):
    rows = [(None, n, "user", f"message {n}") for n in range(300)]
    rows += [rows[5], (None, None, None, None), (None, 300, "user", "x" * 500_000)]
    chats = run_format_chats(spark, [*rows, (7, 0, "user", "")], part_bytes=2000)
    parts = chats.filter("conv_id IS NULL").orderBy("part").collect()
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert max(part.n_messages for part in parts) < 30
    assert messages[0] == {"content": "", "role": None}
    assert [m["content"] for m in messages[1:]] == [
        row[3] for row in (*rows[:300], rows[302])
    ]


def test_empty_input_returns_no_transcripts(spark):
    assert run_format_chats(spark, []).isEmpty()


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": ["number", "null"], "minimum": 0, "maximum": 2},
            [0, 1.5, None],
            [3, -1, True],
        ),
        ({"enum": [1, "a"]}, [1, "a"], [True, "b"]),
        ({"items": {"minLength": 1, "maxLength": 2}}, [[], ["ab", 5]], [[""], ["abc"]]),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            [{}, {"a": 1}],
            [{"b": 1}],
        ),
    ],
)
def test_schema_validation(schema, valid, invalid):
    assert all(tool_json.matches_schema(value, schema) for value in valid)
    assert not any(tool_json.matches_schema(value, schema) for value in invalid)


def test_unsupported_schema_keyword_raises():
    with pytest.raises(ValueError, match="oneOf"):
        tool_json.check_schema({"properties": {"a": {"oneOf": []}}})


def test_sample_conversations_round_trip(spark, sample_dir):
    chats = chat_format.format_chats(
        read_corpus(spark, sample_dir, "conversations"), TOOLS
    )
    restored = [
        (chat.conv_id, message["role"], message["content"])
        for chat in chats.orderBy("conv_id").collect()
        for message in json.loads(chat.json)["messages"]
    ]
    expected_sql = (
        "SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn"
    )
    assert restored == to_tuples(run_text_sql(sample_dir, expected_sql))

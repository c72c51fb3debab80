"""Convert logged chat turns into canonical JSON transcripts with linked tool calls.

Calls and results are aggregated to one row per conversation and call id before the hash join, so a
heavily reused id can't cause join fan-out. See `tool_json` for how they are encoded in a turn.
"""

import json
from collections.abc import Callable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    ifnull,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from varietal.llm import tool_json
from varietal.llm.text_batches import map_texts
from varietal.operators.joins import materialize_lookup
from varietal.operators.ordering import with_running_total
from varietal.sources.folders import materialize

_REQUEST_SCHEMA = """struct<content string, calls array<struct<id string, name string, json string>>,
    needs array<string>, problems array<string>>"""
_RESULT_SCHEMA = "struct<id string, content string>"
# Added to each message's text size so that empty messages still count toward the part size limit.
_MESSAGE_OVERHEAD_BYTES = 64


def format_chats(
    turns: DataFrame, tools: Mapping[str, Mapping], part_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``(conv_id, part, n_messages, n_calls, n_linked, problems, json)`` per conversation in
    ``turns(conv_id, turn, role, text)``. ``tools`` maps tool names to their argument JSON Schemas.

    Messages are ordered by turn number, nulls first, with ties broken by role and text hash. A
    turn's calls are sorted in dependency order and followed by their results in the same order,
    even if those were logged late. Messages that can't be linked or validated are kept in place and
    reported in ``problems``. To bound task memory, a conversation larger than ``part_bytes`` is
    split at message boundaries into parts with increasing part numbers.

    Duplicate rows are removed. Null text is treated as empty, null roles are preserved, and rows
    with a null id form one conversation. Extra columns are ignored; empty input gives empty output.
    """
    for schema in tools.values():
        tool_json.check_schema(schema)
    text = ifnull("text", lit(""))
    keyed_turns = turns.select(
        struct("conv_id").alias("chat"),
        struct("turn", "role", xxhash64(text).alias("text_hash")).alias("origin"),
        (octet_length(text).cast("bigint") + _MESSAGE_OVERHEAD_BYTES).alias("weight"),
        text.alias("text"),
    )
    is_result = col("origin.role").eqNullSafe("tool")
    is_request = col("origin.role").eqNullSafe("assistant") & text.contains(
        tool_json.CALL_OPEN
    )
    requests = _parse_turns(
        keyed_turns.filter(is_request),
        lambda t: tool_json.parse_request(t, tools),
        _REQUEST_SCHEMA,
    )
    results = _parse_turns(
        keyed_turns.filter(is_result), tool_json.read_result, _RESULT_SCHEMA
    )
    call_index = materialize(_build_call_index(requests, results), "tool-links")
    message_dfs = [
        _build_request_messages(requests, call_index),
        _build_result_messages(results, call_index),
        keyed_turns.filter(~is_request & ~is_result).select(
            *_message_position_columns(), text.alias("content")
        ),
    ]
    messages = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), message_dfs
    )
    sizes = keyed_turns.groupBy("chat").agg(F.sum("weight").alias("weight"))
    oversized = materialize_lookup(
        sizes.filter(col("weight") > part_bytes).select("chat")
    )
    return _build_transcripts(_with_part_number(messages, oversized, part_bytes))


def _parse_turns(
    turns: DataFrame, parse_fn: Callable[[str], dict], schema: str
) -> DataFrame:
    parsed = map_texts(
        "text", lambda texts: list(map(parse_fn, texts.to_pylist())), schema
    )
    parsed_df = turns.withColumn("parsed", parsed).select(
        "chat", "origin", "weight", "parsed.*"
    )
    return materialize(parsed_df.distinct(), "tool-turns")


def _build_call_index(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``(chat, id, call, n_calls, n_results)`` for each call id in each conversation."""
    calls = requests.select("chat", "origin", posexplode("calls").alias("step", "call"))
    first_calls = calls.groupBy("chat", col("call.id").alias("id")).agg(
        F.min(struct("origin", "step", "call.name")).alias("call"),
        count("*").alias("n_calls"),
    )
    result_counts = results.groupBy("chat", "id").agg(count("*").alias("n_results"))
    return first_calls.join(result_counts.hint("shuffle_hash"), ["chat", "id"], "left")


def _message_position_columns(
    anchor: Column | None = None, step: Column | None = None
) -> list[Column | str]:
    """Return the columns shared by all messages. The sort key is the anchor turn, then the step."""
    anchor = col("origin") if anchor is None else coalesce(anchor, "origin")
    step = lit(-1) if step is None else coalesce(step, lit(-1))
    sort_key = struct(anchor.alias("anchor"), step.alias("step"))
    return ["chat", sort_key.alias("place"), "weight", "origin.role"]


def _build_request_messages(requests: DataFrame, call_index: DataFrame) -> DataFrame:
    call_ids, dependency_ids = (
        requests.select(
            "chat",
            "origin",
            explode(ids).alias("id"),
            lit(is_dependency).alias("needed"),
        )
        for ids, is_dependency in (("calls.id", False), ("needs", True))
    )
    not_yet_called = col("call").isNull() | (col("call.origin") > col("origin"))
    problem = (
        when(col("needed"), when(not_yet_called, "unknown_dependency"))
        .when(col("n_calls") > 1, "duplicate_call_id")
        .when(col("n_results").isNull(), "unanswered_call")
    )
    link_problems = (
        call_ids.union(dependency_ids)
        .join(call_index.hint("shuffle_hash"), ["chat", "id"], "left")
        .filter(problem.isNotNull())
        .groupBy("chat", "origin")
        .agg(collect_set(problem).alias("link_problems"))
    )
    problems = concat("problems", coalesce("link_problems", array())).alias("problems")
    return requests.join(link_problems, ["chat", "origin"], "left").select(
        *_message_position_columns(),
        "content",
        col("calls.json").alias("tool_calls"),
        problems,
    )


def _build_result_messages(results: DataFrame, call_index: DataFrame) -> DataFrame:
    problem = (
        when(col("id").isNull(), "malformed_result")
        .when(col("call").isNull(), "orphan_result")
        .when(col("n_calls") > 1, "duplicate_call_id")
        .when(col("n_results") > 1, "duplicate_result")
        .when(col("origin") < col("call.origin"), "result_before_call")
    )
    call = when(problem.isNull(), col("call"))
    return results.join(call_index.hint("shuffle_hash"), ["chat", "id"], "left").select(
        *_message_position_columns(call["origin"], call["step"]),
        "content",
        col("id").alias("tool_call_id"),
        call["name"].alias("name"),
        array_compact(array(problem)).alias("problems"),
    )


def _with_part_number(
    messages: DataFrame, oversized: DataFrame, part_bytes: int
) -> DataFrame:
    single_part = messages.join(oversized, "chat", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    multi_part = messages.join(oversized, "chat", "left_semi").distinct()
    with_totals = with_running_total(
        multi_part, col("weight"), ["chat"], ["place"], "filled"
    )
    part = floor((col("filled") - col("weight")) / part_bytes)
    return single_part.unionByName(with_totals.withColumn("part", part).drop("filled"))


def _build_transcripts(messages: DataFrame) -> DataFrame:
    fields = struct("role", "content", "tool_calls", "tool_call_id", "name").alias(
        "fields"
    )
    problems = coalesce("problems", array()).alias("problems")
    sorted_messages = sort_array(collect_set(struct("place", fields, problems)))
    bodies = col("messages.fields")
    return (
        messages.groupBy("chat", "part")
        .agg(sorted_messages.alias("messages"))
        .select(
            "chat.conv_id",
            "part",
            size("messages").alias("n_messages"),
            size(flatten(array_compact(bodies["tool_calls"]))).alias("n_calls"),
            size(array_compact(bodies["name"])).alias("n_linked"),
            sort_array(array_distinct(flatten("messages.problems"))).alias("problems"),
            map_texts(to_json(bodies), _serialize_transcripts, "string").alias("json"),
        )
    )


def _serialize_transcripts(drafts: pa.Array) -> list[str]:
    def normalize_message(message: dict) -> dict:
        calls = [json.loads(call) for call in message.pop("tool_calls", ())]
        return {"role": None, **message, **({"tool_calls": calls} if calls else {})}

    transcripts = (json.loads(draft) for draft in drafts.to_pylist())
    return [
        tool_json.canonical({"messages": list(map(normalize_message, messages))})
        for messages in transcripts
    ]

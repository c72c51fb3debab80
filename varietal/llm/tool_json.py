"""Parsing, schema validation and canonical serialization of tool-call JSON.

An assistant calls a tool with ``<tool_call>{"id", "name", "arguments", "depends_on"}</tool_call>``
in its text; ``depends_on`` is an optional list of call ids. A tool responds with a turn whose text
is ``{"tool_call_id", "content"}``.
"""

import json
from collections.abc import Mapping
from graphlib import CycleError, TopologicalSorter
from typing import Any

CALL_OPEN = "<tool_call>"
CALL_CLOSE = "</tool_call>"
_JSON_TYPES = {
    "null": [type(None)],
    "boolean": [bool],
    "integer": [int],
    "number": [int, float],
    "string": [str],
    "array": [list],
    "object": [dict],
}
_SUPPORTED_KEYWORDS = frozenset(
    """type enum minimum maximum minLength maxLength items properties required additionalProperties
    title description default""".split()
)


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: sorted keys, no extra whitespace and only required escapes."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_request(text: str, tool_schemas: Mapping[str, Mapping]) -> dict:
    """Parse an assistant turn and validate its tool calls.

    Returns the text ``content``, the ``calls`` in dependency order, the ids of calls in other
    turns that they depend on (``needs``), and validation errors (``problems``). Malformed calls
    are left in ``content``.
    """
    leading_text, *segments = text.split(CALL_OPEN)
    content_parts, calls, errors = [leading_text], [], set()
    for segment in segments:
        body, closing_tag, trailing_text = segment.partition(CALL_CLOSE)
        if closing_tag and (call := _parse_tool_call(body)):
            calls.append(call)
            content_parts.append(trailing_text)
        else:
            errors.add("malformed_call")
            content_parts.append(CALL_OPEN + segment)
    for call in calls:
        if call["name"] not in tool_schemas:
            errors.add("unknown_tool")
        elif not matches_schema(call["arguments"], tool_schemas[call["name"]]):
            errors.add("invalid_arguments")
    try:
        calls = _topological_sort(calls)
    except CycleError:
        errors.add("dependency_cycle")
    external_deps = {dep for call in calls for dep in call["depends_on"]} - {
        c["id"] for c in calls
    }
    return {
        "content": "".join(content_parts).strip(),
        "calls": [
            {"id": c["id"], "name": c["name"], "json": canonical(c)} for c in calls
        ],
        "needs": sorted(external_deps),
        "problems": sorted(errors),
    }


def read_result(text: str) -> dict:
    """Parse a tool turn into its call ``id`` and ``content``. The id is None if it is malformed."""
    result = _parse_json_object(text)
    if result is None or not isinstance(result.get("tool_call_id"), str):
        return {"id": None, "content": text}
    content = result.get("content")
    return {
        "id": result["tool_call_id"],
        "content": content if isinstance(content, str) else canonical(content),
    }


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if a JSON Schema uses keywords that `matches_schema` does not support."""
    if isinstance(schema, Mapping):
        if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
            raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
        property_schemas = schema.get("properties", {}).values()
        for subschema in (
            *property_schemas,
            schema.get("items"),
            schema.get("additionalProperties"),
        ):
            check_schema(subschema)


def matches_schema(value: Any, schema: Mapping | bool) -> bool:
    """Return whether a value is valid under a JSON Schema that passes `check_schema`."""
    if isinstance(schema, bool):
        return schema
    allowed_types = schema.get("type", _JSON_TYPES)
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _JSON_TYPES[type_name] for type_name in allowed_types):
        return False
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return False
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        has_required = all(key in value for key in schema.get("required", ()))
        return has_required and all(
            matches_schema(value[key], properties.get(key, additional)) for key in value
        )
    if isinstance(value, list):
        return all(matches_schema(item, schema.get("items", True)) for item in value)
    if isinstance(value, str):
        return (
            schema.get("minLength", 0)
            <= len(value)
            <= schema.get("maxLength", len(value))
        )
    if type(value) in _JSON_TYPES["number"]:
        return schema.get("minimum", value) <= value <= schema.get("maximum", value)
    return True


def _parse_json_object(text: str) -> dict | None:
    """Parse a JSON object, or return None if it is invalid or has no canonical form.

    NaN, infinity and lone surrogates have no canonical form.
    """

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _parse_tool_call(body: str) -> dict | None:
    call = _parse_json_object(body) or {}
    arguments = call.get("arguments", {})
    dependencies = call.get("depends_on", [])
    if isinstance(arguments, str):
        arguments = _parse_json_object(arguments)
    if not (isinstance(arguments, dict) and isinstance(dependencies, list)):
        return None
    if not all(
        isinstance(field, str)
        for field in (call.get("id"), call.get("name"), *dependencies)
    ):
        return None
    return {**call, "arguments": arguments, "depends_on": sorted(set(dependencies))}


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort calls by dependency level, preserving the original order within each level."""
    index_by_id = {call["id"]: index for index, call in enumerate(calls)}
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(index_by_id[dep] for dep in call["depends_on"] if dep in index_by_id),
        )
    sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return [calls[index] for index in order]

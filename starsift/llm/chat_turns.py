"""Parse tool calls and tool results from individual chat turns.

An ``assistant`` turn may contain calls, and a ``tool`` turn contains results::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 1}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": "..."}</tool_response>
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from starsift.llm.json_values import Schema, canonical, parse_object, find_violations
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Matches the content between two tags. JSON only allows angle brackets and backslashes inside strings.
_BODY = r'(?:[^"<\\]++|"(?:[^"\\]++|\\.)*+")*+'


class Message(NamedTuple):
    """A message in canonical ``json``, with the ids of calls it makes, depends on from other turns, and responds to."""

    json: str
    calls: list[str]
    needs: list[str]
    answers: list[str]
    problems: list[str]


def _extract_tagged_blocks(
    text: str, tag: str, parse_block: Callable[[dict], dict | None]
) -> tuple[list[dict], str]:
    """Return the tagged objects parsed by ``parse_block`` and the remaining text, which retains malformed blocks.

    A tag inside a JSON string does not terminate the block, and an unclosed tag does not consume later blocks.
    """
    blocks, text_parts, offset = [], [], 0
    for match in re.finditer(f"<{tag}>({_BODY})</{tag}>", text):
        value = parse_object(match[1])
        if value and isinstance(value.get("id"), str) and (block := parse_block(value)):
            blocks.append(block)
            text_parts.append(text[offset : match.start()])
            offset = match.end()
    return blocks, "".join([*text_parts, text[offset:]]).strip() if blocks else text


def _parse_tool_call(value: dict) -> dict | None:
    arguments = value.get("arguments", {})
    dependencies = value.get("depends_on") or []
    arguments = parse_object(arguments) if isinstance(arguments, str) else arguments
    has_valid_names = isinstance(dependencies, list) and all(
        isinstance(name, str) for name in [value.get("name"), *dependencies]
    )
    if not has_valid_names or not isinstance(arguments, dict):
        return None
    call = {"id": value["id"], "name": value["name"], "arguments": arguments}
    return {**call, "depends_on": sorted(set(dependencies))} if dependencies else call


def _parse_tool_result(value: dict) -> dict:
    return {
        "role": "tool",
        "tool_call_id": value["id"],
        "content": value.get("content"),
    }


def _topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the calls in dependency order (ties keep input order) and, separately, those blocked by a cycle."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {
            first_index_by_id[id_]
            for id_ in call.get("depends_on", [])
            if id_ in first_index_by_id
        }
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dependency in deps:
            dependents[dependency].append(index)

    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for dependent in dependents[ordered[-1]]:
            pending_deps[dependent].remove(ordered[-1])
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    return [calls[index] for index in ordered], [
        call for call, deps in zip(calls, pending_deps) if deps
    ]


def _validate_arguments(call: dict, tools: Mapping[str, Schema]) -> Iterator[str]:
    if call["name"] not in tools:
        yield f"unknown_tool {call['id']}"
    for violation in find_violations(call["arguments"], tools.get(call["name"], True)):
        yield f"bad_arguments {call['id']} {violation}"


def _parse_assistant_message(text: str, tools: Mapping[str, Schema]) -> Message:
    parsed_calls, content = _extract_tagged_blocks(text, "tool_call", _parse_tool_call)
    sorted_calls, blocked_calls = _topological_sort(parsed_calls)
    calls = sorted_calls + blocked_calls
    call_ids = [call["id"] for call in calls]
    external_deps = {
        id_ for call in calls for id_ in call.get("depends_on", [])
    }.difference(call_ids)
    problems = [
        *(["malformed_call"] if "<tool_call>" in content else []),
        *(f"dependency_cycle {call['id']}" for call in blocked_calls),
        *(problem for call in calls for problem in _validate_arguments(call, tools)),
    ]
    message = {
        "role": "assistant",
        "content": content,
        **({"tool_calls": calls} if calls else {}),
    }
    return Message(canonical(message), call_ids, sorted(external_deps), [], problems)


def parse_turn(
    role: str | None, text: str, tools: Mapping[str, Schema]
) -> list[Message]:
    """Parse a turn into one message, or for a tool turn, one per result plus one for any remaining content."""
    if role == "assistant":
        return [_parse_assistant_message(text, tools)]
    results, content = (
        _extract_tagged_blocks(text, "tool_response", _parse_tool_result)
        if role == "tool"
        else ([], text)
    )
    messages = [
        Message(canonical(result), [], [], [result["tool_call_id"]], [])
        for result in results
    ]
    if content or not results:
        problems = {"system": [], "user": [], "tool": ["malformed_result"]}.get(
            role, ["unknown_role"]
        )
        messages.append(
            Message(canonical({"role": role, "content": content}), [], [], [], problems)
        )
    return messages

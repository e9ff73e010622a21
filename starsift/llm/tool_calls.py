"""Formats tool-use conversations as canonical JSON, linking each tool result to its call.

Turns are parsed map-side (see :mod:`starsift.llm.chat_turns`). Linking and ordering use only ids, and the texts are
joined back at the end. No step holds an entire conversation in memory, so conversations can be arbitrarily long.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    first,
    flatten,
    floor,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift.llm.chat_turns import Message, parse_turn
from starsift.llm.json_values import Schema, check_schema
from starsift.llm.staging import join_totals, staged, text_or_empty
from starsift.operators.ranking import with_row_number
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

MESSAGES_PER_PART = 1_000

_LIST_FIELDS = Message._fields[1:]
_MESSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"json": pa.string(), **dict.fromkeys(_LIST_FIELDS, pa.list_(pa.string()))}
    )
)
MESSAGES_SQL_TYPE = f"array<struct<json: string, {', '.join(f'{name}: array<string>' for name in _LIST_FIELDS)}>>"


def _parse_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse turns into one row per message, with a unique ``message`` id and a per-conversation sort key, ``place``."""

    @arrow_udf(MESSAGES_SQL_TYPE)
    def parse(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_turn(role.as_py(), text.as_py(), tools)
                for role, text in zip(roles, texts)
            ],
            _MESSAGES_ARROW_TYPE,
        )

    role = make_valid_utf8("role")
    parsed = posexplode_outer(parse(role, text_or_empty())).alias("index", "parsed")
    exploded = turns.select(
        "conv_id", "turn", xxhash64(role, text_or_empty()).alias("digest"), parsed
    )
    sort_key = struct("turn", "digest", "index").alias("place")
    return exploded.select(
        monotonically_increasing_id().alias("message"), "conv_id", sort_key, "parsed.*"
    )


def _resolve_call_links(messages: DataFrame) -> DataFrame:
    """For each message that references a call id, return the ``call`` it responds to and its ``link_problems``."""
    ids_by_kind = [
        struct(lit(kind).alias("kind"), col(kind).alias("ids"))
        for kind in ("calls", "needs", "answers")
    ]
    references = messages.select(
        "message", "conv_id", "place", inline(array(*ids_by_kind))
    )
    references = references.select(
        "message", "conv_id", "place", "kind", posexplode("ids").alias("rank", "id")
    )
    references = references.select(
        "message", "place", "kind", "rank", struct("conv_id", "id").alias("link")
    )

    is_call, is_dependency, is_result = (
        col("kind") == kind for kind in ("calls", "needs", "answers")
    )
    sort_key = struct("place", "rank")
    first_call = col("call")
    first_result = col("result")
    first_occurrences = references.groupBy("link").agg(
        F.min(when(is_call, sort_key)).alias("call"),
        F.min(when(is_result, col("place"))).alias("result"),
    )
    problem = (
        when(is_call & (sort_key != first_call), "duplicate_call ")
        .when(is_call & first_result.isNull(), "unanswered_call ")
        .when(is_dependency & first_call.isNull(), "unknown_dependency ")
        .when(is_dependency & (first_call["place"] > col("place")), "later_dependency ")
        .when(is_result & first_call.isNull(), "orphan_result ")
        .when(is_result & (col("place") != first_result), "duplicate_result ")
    )
    problems = collect_set(concat(problem, "link.id")).alias("link_problems")
    linked = join_totals(references, first_occurrences.hint("shuffle_hash"), "link")
    return linked.groupBy("message").agg(
        F.max(when(is_result, first_call)).alias("call"), problems
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Assign each message a ``position`` in its conversation by turn. Results follow their calls, in call order."""
    problems = concat("problems", coalesce("link_problems", array())).alias("problems")
    linked = messages.join(_resolve_call_links(messages), "message", "left").select(
        "message",
        struct("conv_id").alias("conversation"),
        struct(
            coalesce("call.place", "place"), coalesce("call.rank", lit(-1)), "place"
        ).alias("order"),
        size("calls").alias("calls"),
        col("call").isNotNull().alias("is_result"),
        problems,
    )
    numbered = with_row_number(
        linked, ["conversation", "order"], "number", drop=["order"]
    )
    start_offsets = numbered.groupBy("conversation").agg(F.min("number").alias("start"))
    return join_totals(numbered, start_offsets, "conversation").withColumn(
        "position", col("number") - col("start")
    )


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its ``json``, counts, ``problems`` and a ``valid`` flag.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``tools`` maps each
    tool to the JSON Schema of its arguments. Conversations longer than ``messages_per_part`` messages are split into
    multiple parts to bound row size.

    Calls are ordered after their dependencies, and results directly after their calls, regardless of log order.
    Invalid messages are kept and reported in ``problems``. If calls share an id, results are linked to the first.
    Rows are deduplicated, ties on turn number are broken by content hash, and null turns sort first. Null ids form
    a single conversation, null text is treated as empty, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    messages = staged(_parse_messages(turns, dict(tools)))
    dedup_aggs = [
        F.min("message").alias("message"),
        *(first(name).alias(name) for name in _LIST_FIELDS),
    ]
    positions = _assign_positions(
        staged(messages.groupBy("conv_id", "place").agg(*dedup_aggs))
    )

    ordered_json = array_join(
        sort_array(collect_list(struct("position", "json")))["json"], ","
    )
    parts = (
        positions.join(messages.select("message", "conv_id", "json"), "message")
        .groupBy("conv_id", floor(col("position") / messages_per_part).alias("part"))
        .agg(
            concat(lit('{"messages":['), ordered_json, lit("]}")).alias("json"),
            count("*").alias("n_messages"),
            F.sum("calls").alias("n_calls"),
            count_if("is_result").alias("n_linked_results"),
            sort_array(array_distinct(flatten(collect_list("problems")))).alias(
                "problems"
            ),
        )
    )
    return parts.withColumn("valid", size("problems") == 0)

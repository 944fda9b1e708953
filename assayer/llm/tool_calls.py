"""Format tool-use chat logs: link calls to results, sort and validate them, and serialize to JSON.

Uses only built-in Spark expressions and joins. A conversation is never collected into a single row
or task: joins are keyed on call ids, and the output has one row per message with a sort key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_parse_json,
    when,
)

from assayer.llm.json_schema import Schema, conforms
from assayer.llm.steps import stored_steps
from assayer.operators.skew import look_up
from assayer.sources.sinks import materialize_table

CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_CALL_KEY = ["conv_id", "call_id"]


def format_chats(messages: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Serialize each message as canonical JSON, ordering each tool result after its call.

    Input rows have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (see ``CALLS_TYPE``)
    and, for role ``tool``, the ``tool_call_id`` being answered. ``tool_schemas`` maps each tool name
    to the JSON Schema of its arguments.

    Returns one row per message: ``conv_id``, ``turn``, ``step``, ``role``, ``json`` and the sorted
    ``problems``. Sort by turn, step and JSON to reconstruct a conversation. Calls within a message
    are topologically sorted by dependency and otherwise keep their order. A linked result takes its
    call's turn, and the call's one-based position as its step; all other messages keep their turn
    and have step 0. The JSON has recursively sorted keys, no whitespace and no null fields.

    Calls can be flagged as ``unknown_tool``, ``malformed_arguments`` (kept as a string),
    ``invalid_arguments``, ``missing_id``, ``duplicate_id``, ``unanswered``, ``cyclic_dependency``
    and ``unknown_dependency`` (no such call in this or an earlier turn). Results can be flagged as
    ``orphan_result`` and ``duplicate_result``. A reused id links its first call and first result.

    Null text defaults to empty, a null role to ``unknown`` and a null turn to -1. Null arguments
    count as malformed. Duplicate rows are preserved and produce identical output. Rows with a null
    ``conv_id`` are dropped. Texts are never truncated.
    """
    normalized = messages.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        coalesce(array_compact("tool_calls"), array()).alias("calls"),
        when(col("role") == "tool", col("tool_call_id")).alias("call_id"),
    )
    uses_tools = expr("role = 'tool' OR size(calls) > 0")
    with stored_steps(messages.sparkSession) as materialize:
        tool_messages = normalized.filter(uses_tools).withColumn(
            "calls", _sort_topologically("calls")
        )
        tool_messages = materialize(
            tool_messages.withColumn("message", monotonically_increasing_id())
        )
        calls = tool_messages.select(
            "message", "conv_id", "turn", posexplode("calls")
        ).selectExpr(
            "message",
            "conv_id",
            "turn",
            "pos + 1 AS step",
            "col.id AS call_id",
            "col.*",
        )
        results = tool_messages.filter("role = 'tool'").select(
            "message", "conv_id", "turn", "call_id"
        )
        links = materialize(_link_calls_to_results(calls, results)).hint("shuffle_hash")

        findings = (
            _check_results(results, links)
            .unionByName(
                _check_calls(calls, links, tool_schemas), allowMissingColumns=True
            )
            .unionByName(_check_dependencies(calls, links), allowMissingColumns=True)
        )
        problems = expr(
            "array_sort(array_distinct(flatten(collect_set(problems)))) AS problems"
        )
        checked = findings.groupBy("message").agg(F.max("call").alias("call"), problems)
        linked = tool_messages.join(checked.hint("shuffle_hash"), "message")
        linked = materialize_table(_format_messages(linked), "tool-messages")

    defaults = {
        "call": lit(None).cast(checked.schema["call"].dataType),
        "problems": array().cast("array<string>"),
    }
    return _format_messages(
        normalized.filter(~uses_tools).withColumns(defaults)
    ).unionByName(linked)


def _sort_topologically(calls_col: str) -> Column:
    """Sort calls layer by layer with Kahn's algorithm, flagging unresolvable ones as ``cyclic``."""
    waiting_ids = "transform(state.waiting, call -> call.id)"
    is_blocked = f"coalesce(arrays_overlap(call.depends_on, {waiting_ids}), false)"
    fields = "call.id AS id, call.name AS name, call.arguments AS arguments, call.depends_on AS needs"
    return expr(f"""
        aggregate(
            {calls_col},
            named_struct('placed', slice({calls_col}, 1, 0), 'waiting', {calls_col}),
            (state, pass) -> named_struct(
                'placed', concat(state.placed, filter(state.waiting, call -> NOT {is_blocked})),
                'waiting', filter(state.waiting, call -> {is_blocked})
            ),
            state -> concat(
                transform(state.placed, call -> struct({fields}, false AS cyclic)),
                transform(state.waiting, call -> struct({fields}, true AS cyclic))
            )
        )
        """)


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first ``call`` and the turn of the first result for each call id."""
    grouped_calls = calls.filter("call_id IS NOT NULL").groupBy(*_CALL_KEY)
    first_calls = grouped_calls.agg(F.min(struct("turn", "step", "name")).alias("call"))
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("turn").alias("result_turn"))
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _check_calls(
    calls: DataFrame, links: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    parsed = calls.withColumn("parsed", try_parse_json("arguments"))
    schema_checks = [
        when(col("name") == name, conforms(col("parsed"), schema))
        for name, schema in tool_schemas.items()
    ]
    validated = parsed.select(
        *("message", *_CALL_KEY, "turn", "step", "name", "cyclic"),
        col("parsed").isNull().alias("malformed"),
        when(col("parsed").isNotNull(), coalesce(*schema_checks, lit(True))).alias(
            "valid"
        ),
    )
    problems = _true_condition_names(
        unknown_tool=col("name").isNull() | ~col("name").isin(list(tool_schemas)),
        malformed_arguments=col("malformed"),
        invalid_arguments=~col("valid"),
        missing_id=expr("call_id IS NULL"),
        duplicate_id=struct("turn", "step", "name") > col("call"),
        unanswered=expr("result_turn IS NULL"),
        cyclic_dependency=col("cyclic"),
    )
    return look_up(validated, links, _CALL_KEY, "left").select("message", problems)


def _check_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select(
        "message", "conv_id", "turn", explode("needs").alias("call_id")
    )
    problems = _true_condition_names(
        unknown_dependency=expr("call IS NULL OR call.turn > turn")
    )
    return look_up(dependencies, links, _CALL_KEY, "left").select("message", problems)


def _check_results(results: DataFrame, links: DataFrame) -> DataFrame:
    problems = _true_condition_names(
        orphan_result=expr("call IS NULL"), duplicate_result=expr("turn > result_turn")
    )
    call = expr("CASE WHEN turn = result_turn THEN call END AS call")
    return look_up(results, links, _CALL_KEY, "left").select("message", call, problems)


def _true_condition_names(**conditions: Column) -> Column:
    """Return a ``problems`` array with the names of the conditions that are true."""
    names = (when(condition, name) for name, condition in conditions.items())
    return array_compact(array(*names)).alias("problems")


def _format_messages(messages: DataFrame) -> DataFrame:
    """Serialize to JSON with sorted keys: struct fields are listed in order, and variants sort theirs."""
    calls_expr = """
        transform(calls, made -> struct(
            coalesce(try_parse_json(made.arguments), cast(made.arguments AS variant)) AS arguments,
            made.id AS id,
            made.name AS name
        ))
    """
    record_expr = f"""
        struct(
            text AS content,
            call.name AS name,
            role,
            call_id AS tool_call_id,
            CASE WHEN size(calls) > 0 THEN {calls_expr} END AS tool_calls
        )
    """
    return messages.selectExpr(
        "conv_id",
        "coalesce(call.turn, turn) AS turn",
        "coalesce(call.step, 0) AS step",
        "role",
        f"to_json({record_expr}, map('ignoreNullFields', 'true')) AS json",
        "problems",
    )

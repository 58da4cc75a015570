"""Join chat tool calls to their results, then order, validate and canonicalize them.

All steps are joins or aggregations keyed by call ID, so a conversation is never collected into a
single task, regardless of its length.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.frames import find_frequent_keys, materialize
from studytide.llm.json_schema import (
    Schema,
    canonicalize,
    parse_json_strict,
    find_violations,
)
from studytide.operators.ordering import number_rows

_FUNCTION_FIELDS = "name: string, arguments: string"
_TOOL_CALLS_SCHEMA = f"array<struct<id: string, {_FUNCTION_FIELDS}, function: struct<{_FUNCTION_FIELDS}>, depends_on: array<string>>>"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one row per tool call with its result, plus one row per unmatched result.

    ``messages`` has integer ``conv_id`` and ``turn`` columns, plus ``role``, ``text``, ``tool_calls``
    and ``tool_call_id``. ``tool_calls`` is a JSON array of calls, each with an ``id``, a ``name`` and
    ``arguments`` (optionally nested in ``function``), and a ``depends_on`` list of call IDs. Messages
    with the role ``tool`` are results; each call is matched to the earliest result with the same ID in
    its conversation. ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.

    ``position`` is the zero-based row index within a conversation, in topological order and otherwise
    by turn. ``depth`` is the length of the call's longest dependency chain. ``canonical_json`` is
    identical for exchanges that differ only in formatting. A row is ``valid`` if it has no ``problems``:
    ``malformed_call``, ``missing_id``, ``duplicate_id``, ``unknown_tool``, ``malformed_arguments``,
    ``no_result``, ``result_before_call``, ``unknown_dependency``, ``cyclic_dependency``, ``no_call``,
    ``surplus_result``, or a violated schema keyword with its path.

    Messages are deduplicated and extra columns are ignored. A null ``conv_id`` is treated as a separate
    conversation, null turns sort first, and null IDs never match. Missing arguments default to an
    empty object. Calls in or downstream of a cycle sort last, with a null depth. Empty input returns
    an empty DataFrame.
    """
    events = materialize(
        _extract_calls(messages)
        .unionByName(_extract_results(messages), allowMissingColumns=True)
        .distinct()
    )
    by_node = events.filter(F.col("node").isNotNull()).groupBy("node")
    node_stats = materialize(
        by_node.agg(
            F.count_if("is_call").alias("n_calls"),
            F.max(F.when(F.col("is_call"), F.col("turn"))).alias("last_call_turn"),
            F.min("result").alias("first_result"),
        )
    )
    joined = events.join(node_stats.hint("shuffle_hash"), "node", "left")
    is_matched_result = (F.col("n_calls") > 0) & (
        F.col("result") == F.col("first_result")
    )
    exchanges = (
        joined.filter(~F.coalesce(is_matched_result, F.lit(False)))
        .join(_resolve_dependencies(events, node_stats), "node", "left")
        .withColumn("result", F.coalesce("result", "first_result"))
        .withColumn(
            "parsed",
            F.when(
                F.col("is_call"),
                parse_json_strict(F.coalesce("arguments", F.lit("{}"))),
            ),
        )
    )
    return _number_within_conversations(
        materialize(_annotate_exchanges(exchanges, tool_schemas))
    )


def _conversation_key() -> Column:
    return F.coalesce(F.col("conv_id").cast("string"), F.lit(""))


def _node(call_id: Column) -> Column:
    """Prefix a call ID with its conversation key to make it unique across conversations."""
    return F.concat(_conversation_key(), F.lit(":"), call_id)


def _extract_calls(messages: DataFrame) -> DataFrame:
    parsed_calls = F.coalesce(
        parse_json_strict(F.col("tool_calls")).try_cast(_TOOL_CALLS_SCHEMA),
        F.array(F.lit(None)),
    )
    with_calls = messages.filter(~F.trim("tool_calls").isin("", "null"))
    calls = with_calls.select(
        "conv_id", "turn", F.posexplode(parsed_calls).alias("index", "call")
    )
    return calls.select(
        "conv_id",
        "turn",
        "index",
        F.lit(True).alias("is_call"),
        F.col("call").isNull().alias("malformed"),
        F.col("call.id").alias("call_id"),
        _node(F.col("call.id")).alias("node"),
        F.coalesce("call.name", "call.function.name").alias("name"),
        F.coalesce("call.arguments", "call.function.arguments").alias("arguments"),
        F.array_sort(
            F.array_distinct(F.array_compact(F.coalesce("call.depends_on", F.array())))
        ).alias("depends_on"),
    )


def _extract_results(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("role") == "tool").select(
        "conv_id",
        "turn",
        F.lit(False).alias("is_call"),
        F.col("tool_call_id").alias("call_id"),
        _node(F.col("tool_call_id")).alias("node"),
        F.struct("turn", "text").alias("result"),
    )


def _resolve_dependencies(events: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Return the ``depth``, latest required turn and error flags for each call in the dependency graph."""
    dependencies = events.filter(F.col("node").isNotNull()).select(
        "conv_id", "node", F.explode("depends_on").alias("id")
    )
    call_nodes = node_stats.filter("n_calls > 0")
    sources = call_nodes.select(
        F.col("node").alias("source"), F.lit(True).alias("known")
    )
    edges = dependencies.select(
        _conversation_key().alias("conversation"),
        "node",
        _node(F.col("id")).alias("source"),
    )
    edges = materialize(edges.join(sources, "source", "left").distinct())

    endpoints = edges.select(
        "conversation", "node", F.col("known").isNull().alias("lacks_source")
    ).union(edges.select("conversation", "source", F.lit(False)))
    nodes = materialize(
        endpoints.groupBy("conversation", "node").agg(
            F.max("lacks_source").alias("lacks_source")
        )
    )
    node_counts = materialize(
        nodes.groupBy("conversation").agg(F.count("*").alias("n_nodes"))
    )
    initial_nodes = nodes.join(call_nodes, "node").join(node_counts, "conversation")
    paths = _longest_paths(
        initial_nodes.selectExpr(
            "conversation", "node", "last_call_turn AS ready", "n_nodes"
        ),
        edges,
    )
    return paths.join(nodes.drop("conversation"), "node")


def _longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's longest-path ``depth``, maximum ``ready`` on any path to it, and ``cyclic`` flag.

    Each node tracks one path that ends at it. Every iteration either extends a source's path by one
    edge, or appends the node's path to that of its origin, doubling the length (pointer jumping). A
    path with ``n_nodes`` edges must contain a cycle. Converged conversations skip later iterations.
    """
    paths = materialize(
        nodes.withColumns({"depth": F.lit(0).cast("bigint"), "origin": F.col("node")})
    )
    converged, active_edges = [], edges
    while True:
        hops = active_edges.selectExpr(
            "node", "source", "1 AS steps", "NULL AS own_depth", "NULL AS own_ready"
        ).union(paths.select("node", "origin", "depth", "depth", "ready"))
        extended = hops.join(paths.withColumnRenamed("node", "source"), "source")
        depth = F.least(F.col("depth") + F.col("steps"), F.col("n_nodes")).alias(
            "depth"
        )
        longest = F.max(F.struct(depth, "origin"))
        ready = F.max(F.greatest("ready", "own_ready"))
        changed = (longest.depth > F.max("own_depth")) | ~ready.eqNullSafe(
            F.max("own_ready")
        )
        aggs = {
            "depth": longest.depth,
            "origin": longest.origin,
            "ready": ready,
            "changed": changed,
        }
        updated = materialize(
            extended.groupBy("conversation", "node", "n_nodes").agg(
                *(aggs[n].alias(n) for n in aggs)
            )
        )
        active_keys = find_frequent_keys(updated.filter("changed"), "conversation", 0)
        if active_keys.isEmpty():
            all_paths = reduce(DataFrame.unionByName, converged, updated)
            return all_paths.select(
                "node",
                "depth",
                "ready",
                (F.col("depth") == F.col("n_nodes")).alias("cyclic"),
            )
        converged.append(updated.join(active_keys, "conversation", "left_anti"))
        paths, active_edges = (
            df.join(active_keys, "conversation", "left_semi") for df in (updated, edges)
        )


def _annotate_exchanges(
    exchanges: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    is_call = F.col("is_call") & ~F.col("malformed")
    name = F.col("name")
    parsed = F.col("parsed")
    has_call = F.coalesce(F.col("n_calls") > 0, F.lit(False))
    is_cyclic = F.coalesce("cyclic", F.lit(False))
    checks = {
        "malformed_call": F.col("malformed"),
        "missing_id": is_call & F.col("call_id").isNull(),
        "duplicate_id": is_call & (F.col("n_calls") > 1),
        "unknown_tool": is_call & (name.isNull() | ~name.isin(*tool_schemas)),
        "malformed_arguments": is_call & parsed.isNull(),
        "no_result": is_call & F.col("result").isNull(),
        "result_before_call": F.col("result.turn") < F.col("turn"),
        "unknown_dependency": is_call & F.col("lacks_source"),
        "cyclic_dependency": is_call & is_cyclic,
        "no_call": ~F.col("is_call") & ~has_call,
        "surplus_result": ~F.col("is_call") & has_call,
    }
    violations = F.coalesce(
        *(
            F.when(name == tool, find_violations(parsed, tool_schemas[tool]))
            for tool in tool_schemas
        ),
        F.array(),
    )
    problems = F.concat(
        F.array_compact(
            F.array(*(F.when(failed, code) for code, failed in checks.items()))
        ),
        violations,
    )
    exchange = F.struct(
        F.coalesce(canonicalize(parsed), F.col("arguments").cast("variant")).alias(
            "arguments"
        ),
        "depends_on",
        F.col("call_id").alias("id"),
        "name",
        F.col("result.text").alias("result"),
    )
    return exchanges.select(
        _conversation_key().alias("conversation"),
        is_cyclic.alias("cyclic"),
        F.when(is_call, F.coalesce("ready", "turn"))
        .otherwise(F.col("turn"))
        .alias("ready"),
        "index",
        "conv_id",
        "call_id",
        "name",
        F.when(F.col("is_call"), F.col("turn")).alias("call_turn"),
        F.col("result.turn").alias("result_turn"),
        F.when(is_call & ~is_cyclic, F.coalesce("depth", F.lit(0))).alias("depth"),
        problems.alias("problems"),
        F.to_json(exchange, {"ignoreNullFields": "false"}).alias("canonical_json"),
    )


def _number_within_conversations(exchanges: DataFrame) -> DataFrame:
    """Number rows with a global range-partitioned sort, then subtract each conversation's starting offset."""
    sort_cols = [
        "conversation",
        "cyclic",
        "ready",
        F.asc_nulls_last("depth"),
        "call_turn",
        "index",
    ]
    numbered = materialize(
        number_rows(exchanges, [*sort_cols, F.md5("canonical_json")], "place").rows
    )
    offsets = materialize(
        numbered.groupBy("conversation").agg(F.min("place").alias("first"))
    )
    return numbered.join(offsets, "conversation").select(
        "conv_id",
        (F.col("place") - F.col("first")).alias("position"),
        "call_id",
        "name",
        "call_turn",
        "result_turn",
        "depth",
        (F.size("problems") == 0).alias("valid"),
        "problems",
        "canonical_json",
    )

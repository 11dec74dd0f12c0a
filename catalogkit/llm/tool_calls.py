"""Chat transcripts with tool calls as ordered lines of canonical JSON.

A log keeps tool results apart from the calls that asked for them, often late
or out of order. Calls and results are joined by their identifier, put in an
order in which every result follows its call and every call the results that it
builds on, checked against the tools' parameters and written as JSON with
sorted keys and no white space.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.operators.common import materialize, with_position

# How the JSON types of arguments begin in Spark's names for variant types.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN",
              "array": "ARRAY", "object": "OBJECT"}


def dependency_order(calls: DataFrame) -> DataFrame:
    """Rows (conv_id, id, place, depth, circular) for calls (conv_id, id, turn, needs).

    ``place`` is the latest turn among a call and those that it builds on,
    ``depth`` the number of those; sorted by both, every call follows what it
    needs. Each round doubles how far back a call has looked, so a chain of n
    calls takes log2(n) rounds. Calls that still look back after that stand in
    a circle or build on one.
    """
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    state = calls.select("conv_id", "id", "turn", F.col("needs").alias("up"), F.col("turn").alias("place"),
                         F.col("needs").isNotNull().cast("long").alias("depth"))
    for _ in range(ceil(log2(most)) + 1):
        if state.where("up is not null").isEmpty():
            break
        further = state.select("conv_id", F.col("id").alias("up"), F.col("up").alias("next"),
                               F.col("place").alias("up_place"), F.col("depth").alias("up_depth"))
        state = (state.join(further, ["conv_id", "up"], "left")
                 .select("conv_id", "id", "turn", F.col("next").alias("up"), F.greatest("place", "up_place").alias("place"),
                         (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth"))
                 .transform(materialize, "call_order"))
    circular = F.col("up").isNotNull()
    return state.select("conv_id", "id", F.when(circular, F.col("turn")).otherwise(F.col("place")).alias("place"),
                        F.when(circular, 0).otherwise(F.col("depth")).cast("long").alias("depth"), circular.alias("circular"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, given its tool's (parameter, type, required)."""
    given = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")

    def judge(p: Column) -> Column:
        value = F.try_element_at(given, p["parameter"])
        pattern = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in JSON_TYPES.items() for x in kv]), p["type"]), F.lit(""))
        return (F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"]))
                .when(value.isNotNull() & ~F.regexp(F.schema_of_variant(value), F.concat(F.lit("^("), pattern, F.lit(")"))),
                      F.concat(F.lit("wrong type of "), p["parameter"])))

    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(F.array_compact(F.transform(parameters, judge)), unknown))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Rows (conv_id, position, role, line, problems), ordered within each conversation from 1.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id,
    name, arguments as JSON text, and needs: the id of a call whose result it
    builds on, or null) and, for the role ``tool``, tool_call_id. ``tools`` has
    tool, parameter, type (a JSON type) and required, one row per parameter.

    Every message, call and result has a line; faults are listed in
    ``problems`` and never remove one. Where a conversation repeats a call id,
    results belong to the first call with it. Null texts are JSON nulls by
    absence; a null conv_id is a conversation of its own; null turns come first.
    Extra columns of both tables are ignored, whatever their names.
    """
    # No id is told from an empty one by the sign that only given ids begin with.
    messages = messages.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv_id"), F.col("conv_id").alias("given_id"),
                               F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text", "tool_calls", "tool_call_id")
    specs = (tools.where("tool is not null").groupBy("tool")
             .agg(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters")))
    calls = (messages.select("conv_id", "given_id", "turn", F.posexplode("tool_calls").alias("nth", "call"))
             .select("conv_id", "given_id", "turn", "nth", "call.*").transform(materialize, "tool_calls"))
    first = (calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "nth", "needs")).alias("first"))
             .select("conv_id", "id", "first.*"))
    first = first.join(dependency_order(first), ["conv_id", "id"]).drop("needs").transform(materialize, "first_calls")

    is_tool = F.coalesce(F.col("role") == "tool", F.lit(False))
    results = messages.where(is_tool).select("conv_id", "given_id", F.col("turn").alias("own_turn"), "text", F.col("tool_call_id").alias("id"))
    answered = results.where("id is not null").select("conv_id", "id").distinct().withColumn("answered", F.lit(True))
    # Each call id stands once in the side that is hashed.
    linked = results.join(first.hint("shuffle_hash"), ["conv_id", "id"], "left")
    repeated = F.col("first_turn").isNull() | (F.col("first_turn") != F.col("turn")) | (F.col("first_nth") != F.col("nth"))
    checked = (calls.join(first.withColumnsRenamed({"turn": "first_turn", "nth": "first_nth"}), ["conv_id", "id"], "left")
               .join(answered, ["conv_id", "id"], "left").join(specs, F.col("name") == F.col("tool"), "left"))

    def problem(condition: Column, name: str) -> Column:
        return F.when(F.coalesce(condition, F.lit(False)), F.lit(name))

    def line(**fields: Column) -> Column:
        return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))

    none = F.array().cast("array<string>")
    rows = messages.where(~is_tool).select(
        "conv_id", "given_id", F.col("turn").alias("place"), F.lit(-1).cast("long").alias("depth"), "turn", F.lit(-1).alias("nth"), F.lit(0).alias("part"),
        F.coalesce("role", F.lit("unknown")).alias("role"), line(role=F.col("role"), text=F.col("text")).alias("line"), none.alias("problems"))
    rows = rows.union(checked.select(
        "conv_id", "given_id", F.when(repeated, F.col("turn")).otherwise(F.col("place")), F.when(repeated, 0).otherwise(F.col("depth")), "turn", "nth", F.lit(1), F.lit("call"),
        line(arguments=F.try_parse_json("arguments"), id=F.col("id"), name=F.col("name"), role=F.lit("call")),
        F.concat(argument_problems(F.col("arguments"), F.col("parameters")), F.array_compact(F.array(
            problem(repeated, "repeated or missing id"), problem(F.col("circular"), "needs itself"), problem(F.col("answered").isNull(), "no result"))))))
    rows = rows.union(linked.select(
        "conv_id", "given_id", F.coalesce("place", "own_turn"), F.coalesce("depth", F.lit(-1)), F.coalesce("turn", "own_turn"), F.coalesce("nth", F.lit(-1)), F.lit(2), F.lit("result"),
        line(id=F.col("id"), role=F.lit("result"), text=F.col("text")), F.array_compact(F.array(problem(F.col("place").isNull(), "no call")))))
    # Numbered over the whole table and then from each conversation's first
    # line on, so that a long conversation isn't sorted by one task.
    rows = with_position(rows, [F.col(c) for c in ("conv_id", "place", "depth", "turn", "nth", "part", "line")], "at")
    starts = rows.groupBy("conv_id").agg((F.min("at") - 1).alias("before"))
    return (rows.join(starts, "conv_id")
            .select(F.col("given_id").alias("conv_id"), (F.col("at") - F.col("before")).alias("position"), "role", "line", "problems"))

"""Tool calls of conversations, joined to their results, ordered, checked and written as canonical JSON.

An assistant message may hold calls, ``{"tool_calls": [{"id", "name",
"arguments", "after"}]}``, where ``after`` names the call, or lists the calls, whose
results this one needs.  A tool message holds a result, ``{"tool_call_id", "content"}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadedits.session import written

CALLS = "tool_calls array<struct<id: string, name: string, after: variant, arguments: variant>>"
RESULT = "tool_call_id string, content variant"


def calls_and_results(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls (conv_id, id, number, turn, next_turn, name, after, arguments) and results (conv_id, id, result_turn, content).

    ``number`` tells the calls apart that share an identifier in a
    conversation, in the order of their turns; ``next_turn`` is the next turn
    that uses the identifier again.  Equal calls of one turn count once.
    """
    asked = (messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", CALLS).alias("j"))
             .select("conv_id", "turn", F.explode("j.tool_calls").alias("c"))
             .select("conv_id", "turn", "c.id", "c.name", F.expr("""
                 array_sort(array_distinct(array_compact(coalesce(
                     try_variant_get(c.after, '$', 'array<string>'), array(try_variant_get(c.after, '$', 'string'))))))""").alias("after"),
                     F.to_json("c.arguments").alias("arguments")))
    given = (messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("j"))
             .select("conv_id", F.col("turn").alias("result_turn"), F.col("j.tool_call_id").alias("id"),
                     F.to_json("j.content").alias("content")))
    same = Window.partitionBy("conv_id", "id")
    calls = (asked.where("id is not null").distinct()
             .withColumn("number", F.row_number().over(same.orderBy("turn", "name", "after", "arguments")))
             .withColumn("next_turn", F.min("turn").over(same.orderBy("turn").rangeBetween(1, Window.unboundedFollowing))))
    return calls, given.where("id is not null")


def first_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The first result after each call and before its identifier is used again: (conv_id, id, number, result_turn, content)."""
    return (calls.select("conv_id", "id", "number", "turn", "next_turn").join(results, ["conv_id", "id"])
            .where("result_turn > turn and (next_turn is null or result_turn <= next_turn)")
            .groupBy("conv_id", "id", "number").agg(F.min(F.struct("result_turn", "content")).alias("m"))
            .select("conv_id", "id", "number", "m.*"))


def needed_calls(calls: DataFrame) -> DataFrame:
    """The calls that each one comes after: (conv_id, call, up), both (id, number).

    Of calls that share an identifier it is the last one before, or else the
    first one that follows.
    """
    named = calls.select("conv_id", F.col("id").alias("need"), F.col("number").alias("up"), F.col("turn").alias("up_turn"))
    ahead = F.expr("coalesce(up_turn < turn or up_turn = turn and need <> id, false)")
    return (calls.withColumn("need", F.explode("after")).join(named, ["conv_id", "need"]).groupBy("conv_id", "id", "number", "need")
            .agg(F.min(F.struct((~ahead).alias("later"), F.abs(F.col("turn") - F.col("up_turn")).alias("apart"), "up")).alias("m"))
            .select("conv_id", F.struct("id", "number").alias("call"), F.struct(F.col("need").alias("id"), F.col("m.up").alias("number")).alias("up")))


def depths(calls: DataFrame) -> DataFrame:
    """The longest chain of calls ahead of each one: (conv_id, id, number, depth); NULL where it has no start.

    Each round doubles the steps of the links between calls, until no call has
    another one that far ahead.  The lengths are then put together from the
    longest steps down, so a chain of n calls takes about 2 log(n) rounds.  A call
    with as many steps ahead as its conversation has calls goes round in circles.
    """
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    steps = [written(needed_calls(calls), "steps")]
    while 2 ** (len(steps) - 1) < most and not steps[-1].isEmpty():
        on = steps[-1].select("conv_id", F.col("call").alias("up"), F.col("up").alias("next"))
        steps.append(written(steps[-1].join(on, ["conv_id", "up"]).select("conv_id", "call", F.col("next").alias("up")).distinct(), "steps"))
    circular = steps.pop().select("conv_id", "call").distinct()
    every = calls.select("conv_id", F.struct("id", "number").alias("call"))
    state = every.join(circular, ["conv_id", "call"], "left_anti").select("conv_id", "call", F.col("call").alias("at"), F.lit(0).alias("depth"))
    for k, links in reversed(list(enumerate(steps))):
        ahead = links.select("conv_id", F.col("call").alias("at"), "up")
        moved = state.join(ahead, ["conv_id", "at"]).select("conv_id", "call", F.col("up").alias("at"), (F.col("depth") + 2 ** k).alias("depth")).distinct()
        state = written(moved.unionByName(state.join(moved, ["conv_id", "call"], "left_anti")), "depths")
    return every.join(state.select("conv_id", "call", "depth").distinct(), ["conv_id", "call"], "left").select("conv_id", "call.*", "depth")


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add to calls the list ``errors`` of what is wrong with their arguments.

    ``schemas`` has a row (tool, parameter, type, required) for each parameter;
    ``type`` is string, number, integer, boolean, array or object.
    """
    tools = schemas.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    typed = calls.join(tools, F.col("name") == F.col("tool"), "left").withColumn("given", F.expr("""
        transform(map_entries(from_json(arguments, 'map<string, variant>')), e -> struct(e.key as name, schema_of_variant(e.value) as type))"""))
    wrong = F.expr("""
        array_compact(concat(
            transform(parameters, p -> case
                when not exists(given, g -> g.name = p.parameter) then if(p.required, 'missing ' || p.parameter, null)
                when not exists(given, g -> g.name = p.parameter and case p.type
                    when 'string' then g.type = 'STRING'
                    when 'boolean' then g.type = 'BOOLEAN'
                    when 'integer' then g.type = 'BIGINT'
                    when 'number' then g.type rlike '^(BIGINT|DOUBLE|FLOAT|DECIMAL)'
                    when 'array' then g.type like 'ARRAY%'
                    when 'object' then g.type like 'OBJECT%'
                    else false end) then 'not ' || p.type || ': ' || p.parameter end),
            transform(filter(given, g -> not exists(parameters, p -> p.parameter = g.name)), g -> 'unknown ' || g.name)))""")
    return typed.withColumn("errors", F.when(F.col("tool").isNull(), F.array(F.lit("unknown tool")))
                            .when(F.col("given").isNull(), F.array(F.lit("arguments are no object"))).otherwise(wrong)
                            ).drop("tool", "parameters", "given")


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link the tool calls of ``messages`` (conv_id, turn, role, text) to their results.

    Returns a row for each call, also where identifiers repeat: conv_id, depth, turn, call_id, result_turn,
    errors and exchange.  Ordered by depth, turn and call_id, a conversation's
    calls come after all calls that they need.  ``exchange`` is canonical JSON
    (sorted keys, no blanks) of the call and its result.  Calls without a result
    have NULL for it; results without a call, messages that are no such JSON and
    rows with a NULL conv_id give nothing.  A chain that goes round in circles
    has a NULL depth and the error ``circular``.
    """
    calls, results = calls_and_results(messages.where("conv_id is not null"))
    calls = written(calls, "calls")
    key = ["conv_id", "id", "number"]
    linked = argument_errors(calls, schemas).join(first_results(calls, results), key, "left").join(depths(calls), key)
    exchange = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("id"), F.col("name"),
                                  F.try_parse_json("content").alias("result")), {"ignoreNullFields": "false"})
    errors = F.when(F.col("depth").isNull(), F.array_append("errors", F.lit("circular"))).otherwise(F.col("errors"))
    return linked.select("conv_id", "depth", "turn", F.col("id").alias("call_id"), "result_turn", errors.alias("errors"),
                         exchange.alias("exchange"))

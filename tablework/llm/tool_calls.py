"""Tool calls and their results as ordered, validated chat turns, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, with its result, its step, the faults of its arguments and its JSON.

    ``calls``: conv_id, call_id, turn, tool, arguments (a JSON object as text), after (call_id of the
    call in the same conversation whose result it uses, or null).  ``results``: conv_id, call_id,
    content.  ``schemas``: tool, field, type (string, integer, number, boolean, array or object),
    required.

    Calls and results are joined by conversation and identifier.  ``step`` is 0 for a call that uses
    no other and one more than that of the call it uses otherwise; it is null in a circle of calls
    or after an unknown one.  ``faults`` lists, sorted, what is wrong with the arguments: "not an
    object", "unknown tool", "missing FIELD", "unknown FIELD" or "type FIELD" (null counts as
    missing).  ``json`` is the turn as canonical JSON: no spaces, keys sorted at every
    depth, and without what is null or no JSON.
    Exact repeats of a call are merged.  Where different calls of a conversation have one identifier,
    the first (by turn, then by text) has the result and the step; the others stay, without
    either and with the fault "repeated identifier".  Of several results the smallest counts; rows
    without conv_id or call_id are left out, and calls without a result have a null one.
    """
    key = ["conv_id", "call_id"]
    row = F.struct("turn", "tool", "arguments", "after")
    every = calls.select(*key, row.alias("call")).dropna(subset=key).distinct()
    firsts = every.groupBy(*key).agg(F.min("call").alias("first"))
    calls = firsts.select(*key, "first.*")
    results = results.dropna(subset=key).groupBy(*key).agg(F.min("content").alias("result"))

    # each call points at one before it; the pointer moves twice as far in every round
    order = stored(
        calls.select(
            *key, F.col("after").alias("up"), F.when(F.col("after").isNull(), 0).otherwise(1).cast("bigint").alias("step")
        ),
        "steps",
    )
    most, reach = order.count(), 1
    while reach <= 2 * most and not order.where("up is not null").isEmpty():
        above = order.select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more")
        )
        moved = order.where("up is not null").join(above, ["conv_id", "up"], "left").select(
            *key, F.col("next").alias("up"), (F.col("step") + F.col("more")).alias("step")
        )
        order = stored(order.where("up is null").union(moved), "steps")
        reach *= 2
    # only circles still point at something
    steps = order.select(*key, F.when(F.col("up").isNull(), F.col("step")).alias("step"))

    fields = schemas.dropna(subset=["tool", "field"]).groupBy("tool", "field").agg(
        F.min("type").alias("type"), F.max(F.coalesce("required", F.lit(False))).alias("required")
    )
    tools = fields.groupBy("tool").agg(F.collect_list(F.struct("field", "type", "required")).alias("fields"))
    value = F.expr("try_parse_json(arguments)")
    marked = every.join(firsts, key).select(*key, "call.*", F.col("call").eqNullSafe(F.col("first")).alias("is_first"))
    parsed = marked.withColumn("value", value).withColumn(
        "given", F.when(F.expr("schema_of_variant(value) like 'OBJECT%'"), F.expr("try_cast(value as map<string, variant>)"))
    )
    # the kind of each argument, as the schemas name it
    parsed = parsed.withColumn("kinds", F.expr("""
        transform(map_entries(given), e -> struct(e.key as field, case
            when e.value is null or schema_of_variant(e.value) = 'VOID' then null
            when schema_of_variant(e.value) = 'BIGINT' then 'integer'
            when schema_of_variant(e.value) = 'BOOLEAN' then 'boolean'
            when schema_of_variant(e.value) = 'STRING' then 'string'
            when schema_of_variant(e.value) like 'ARRAY%' then 'array'
            when schema_of_variant(e.value) like 'OBJECT%' then 'object'
            else 'number' end as kind))"""))
    faults = F.expr("""
        case when given is null then array('not an object')
             when fields is null then array('unknown tool')
             else array_sort(concat(
                transform(filter(fields, f -> f.required and not exists(kinds, k -> k.field = f.field and k.kind is not null)),
                          f -> concat('missing ', f.field)),
                transform(filter(kinds, k -> not exists(fields, f -> f.field = k.field)), k -> concat('unknown ', k.field)),
                transform(filter(kinds, k -> exists(fields, f -> f.field = k.field and k.kind <> f.type
                                                    and not (f.type = 'number' and k.kind = 'integer'))),
                          k -> concat('type ', k.field)))) end""")
    linked = parsed.join(tools, "tool", "left").join(results, key, "left").join(steps, key, "left")
    result, step = (F.when(F.col("is_first"), F.col(c)).alias(c) for c in ("result", "step"))
    repeated = F.when(F.col("is_first"), F.array().cast("array<string>")).otherwise(F.array(F.lit("repeated identifier")))
    turn = F.to_json(F.struct(F.col("value").alias("arguments"), "call_id", result, "tool"))
    return linked.select(
        *key, "turn", step, "tool", F.array_sort(F.concat(faults, repeated)).alias("faults"), result, turn.alias("json")
    )

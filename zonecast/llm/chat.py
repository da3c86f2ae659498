"""Turn conversations with tool calls into ordered, checked and canonical JSON items.

A turn gives an item for its text and one for each tool call that it makes; a
tool's answer gives an item that is linked to its call by identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON schema types and how Spark names the types of parsed JSON values.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL.*)", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}
RULES = ("struct<type: string, enum: string, minimum: double, maximum: double, exclusiveMinimum: double, "
         "exclusiveMaximum: double>")
SCHEMA = f"properties map<string, {RULES}>, required array<string>, additionalProperties string"


def _plain(value: Column) -> Column:
    """JSON text in which whole numbers are written without a fraction, so that 2.0 equals 2."""
    return F.regexp_replace(F.to_json(value), r"^(-?\d+)\.0+$", "$1")


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments under a JSON schema, in alphabetical order.

    Checked are the ``required`` list and, for each listed property, ``type`` (one or
    several), ``enum`` and the limits of numbers.  Any number without a fraction is an
    integer.  Names that the schema doesn't list are only wrong if
    ``additionalProperties`` is false.  ``schema`` is a struct of type ``SCHEMA``.
    """
    given = F.from_json(arguments, "map<string, variant>")
    rules = F.coalesce(schema["properties"], F.from_json(F.lit("{}"), f"map<string, {RULES}>"))
    pattern = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    none = F.array().cast("array<string>")
    kind = lambda k: F.schema_of_variant(given[k])
    number = lambda k: F.when(F.rlike(kind(k), F.lit("^(BIGINT|DOUBLE|DECIMAL)")), F.try_variant_get(given[k], "$", "double"))
    rule = lambda k, name: rules[k][name]

    def fits_type(k: Column) -> Column:
        named = rule(k, "type")
        types = F.when(named.startswith("["), F.from_json(named, "array<string>")).otherwise(F.array(named))
        return F.exists(types, lambda t: F.coalesce(F.rlike(kind(k), F.concat(F.lit("^"), pattern[t], F.lit("$"))), F.lit(True))
                        | ((t == "integer") & F.coalesce(number(k) == F.floor(number(k)), F.lit(False))))

    def fits_enum(k: Column) -> Column:
        return F.array_contains(F.transform(F.from_json(rule(k, "enum"), "array<variant>"), _plain), _plain(given[k]))

    def fits_limits(k: Column) -> Column:
        x = number(k)
        return (F.coalesce(x >= rule(k, "minimum"), F.lit(True)) & F.coalesce(x <= rule(k, "maximum"), F.lit(True))
                & F.coalesce(x > rule(k, "exclusiveMinimum"), F.lit(True)) & F.coalesce(x < rule(k, "exclusiveMaximum"), F.lit(True)))

    listed = F.array_intersect(F.map_keys(given), F.map_keys(rules))
    wrong = lambda label, names, fits: F.transform(
        F.filter(names, lambda k: ~F.coalesce(fits(k), F.lit(True))), lambda k: F.concat(F.lit(f"{label} "), k))
    missing = F.array_except(F.coalesce(schema["required"], none), F.map_keys(given))
    unlisted = F.when(F.lower(schema["additionalProperties"]) == "false", F.array_except(F.map_keys(given), F.map_keys(rules)))
    never = lambda k: F.lit(False)
    return F.array_sort(F.concat(
        wrong("missing", missing, never), wrong("unknown", F.coalesce(unlisted, none), never), wrong("type", listed, fits_type),
        wrong("value", listed, fits_enum), wrong("limit", listed, fits_limits)))


def format_conversations(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, position, turn, kind, item, errors``: a row per message, tool call and tool answer.

    ``turns`` has ``conv_id, turn, role, text``, ``tool_calls`` (an array of
    structs ``id, name, arguments``, the last as JSON text) and ``tool_call_id``,
    set where the turn answers a call.  ``tools`` has ``name`` and ``parameters``,
    a JSON schema as text.

    Items follow the turns, but an answer comes right after the calls of the turn
    that asked for it, wherever it stood.  ``item`` is JSON with sorted keys and no
    spaces.  ``errors`` lists what is wrong: faulty arguments, an unknown tool, a
    call without an answer, an answer without a call.  Faulty items are kept.
    Arguments that are no JSON object count as ``null``.  If a conversation repeats
    a call id, answers are linked to its first use.  A null role is ``unknown``,
    null texts are empty, and a turn with calls and no text gives no message.
    Further columns of both tables are ignored.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "tool_calls", "tool_call_id")
    calls = turns.select("conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call")).select(
        "conv_id", "turn", "nth", "call.id", "call.name", "call.arguments")
    answers = turns.where(F.col("tool_call_id").isNotNull())
    first = calls.where(F.col("id").isNotNull()).groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "nth")).alias("asked"))
    answered = answers.select("conv_id", F.col("tool_call_id").alias("id")).distinct().withColumn("answered", F.lit(True))
    tools = tools.groupBy("name").agg(F.first("parameters", ignorenulls=True).alias("parameters")).select(
        "name", F.lit(True).alias("known"), F.from_json("parameters", SCHEMA).alias("schema"))

    messages = turns.where(F.col("tool_call_id").isNull() & (
        (F.col("text") != "") | (F.coalesce(F.size("tool_calls"), F.lit(0)) <= 0))).select(
        "conv_id", "turn", F.lit("message").alias("kind"), F.struct(
            F.col("turn"), F.lit(0).alias("step"), F.lit(0).alias("nth"), F.col("turn").alias("own")).alias("order"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", F.lit("message").alias("type"))).alias("item"),
        F.array().cast("array<string>").alias("errors"))

    parsed = F.expr("case when __arguments rlike '^\\\\s*\\\\{' then try_parse_json(__arguments) end")
    checked = calls.withColumnRenamed("arguments", "__arguments").join(answered, ["conv_id", "id"], "left").join(
        tools, "name", "left").withColumn("parsed", parsed)
    told = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    made = checked.select(
        "conv_id", "turn", F.lit("call").alias("kind"),
        F.struct("turn", F.lit(1).alias("step"), "nth", F.col("turn").alias("own")).alias("order"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("id").alias("call_id"), "name",
                           F.lit("function_call").alias("type")), {"ignoreNullFields": "false"}).alias("item"),
        F.concat(told(F.col("answered").isNull(), "no answer"), told(F.col("known").isNull(), "unknown tool"),
                 told(F.col("parsed").isNull(), "arguments are no object"),
                 F.when(F.col("parsed").isNotNull() & F.col("known").isNotNull(), F.coalesce(
                     argument_errors(F.col("__arguments"), F.col("schema")), F.array().cast("array<string>")))
                 .otherwise(F.array().cast("array<string>"))).alias("errors"))

    linked = answers.join(first.withColumnRenamed("id", "tool_call_id"), ["conv_id", "tool_call_id"], "left").select(
        "conv_id", "turn", F.lit("answer").alias("kind"),
        F.struct(F.coalesce("asked.turn", "turn").alias("turn"), F.lit(2).alias("step"),
                 F.coalesce("asked.nth", F.lit(0)).alias("nth"), F.col("turn").alias("own")).alias("order"),
        F.to_json(F.struct(F.col("tool_call_id").alias("call_id"), F.col("text").alias("output"),
                           F.lit("function_call_output").alias("type"))).alias("item"),
        told(F.col("asked").isNull(), "no call").alias("errors"))

    position = F.row_number().over(Window.partitionBy("conv_id").orderBy("order", "item"))
    return messages.union(made).union(linked).select(
        "conv_id", position.alias("position"), "turn", "kind", "item", "errors")

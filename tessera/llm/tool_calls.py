"""Chat messages with tool calls, linked, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import pinned

KEY = ["conv_id", "call_id"]

#: Types of a parameter, and how the type of a parsed JSON value begins for each.
TYPES = {
    "string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"], "null": ["VOID"],
}

#: The level of calls that need each other in a circle: after all others.
NEVER = 2**29


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of every call: 0 if it needs no other call, else one above the highest it needs.

    Calls are taken off in rounds, each a pair of anti joins over what is
    left. Calls that need each other in a circle never come off; their level
    is null. Needs that name no call of the conversation do not count. Rows
    without conversation or identifier are left out.
    """
    calls = calls.where("conv_id is not null and call_id is not null")
    keys = calls.select(*KEY).distinct()
    needs = calls.select(*KEY, F.explode("needs").alias("need")).distinct()
    needs = pinned(needs.join(keys.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi"))
    left = pinned(keys)
    placed = None
    level = 0
    while True:
        ready = pinned(left.join(needs, KEY, "left_anti").withColumn("level", F.lit(level)))
        if ready.isEmpty():
            rest = left.withColumn("level", F.lit(None).cast("int"))
            return rest if placed is None else placed.union(rest)
        placed = ready if placed is None else placed.union(ready)
        left = pinned(left.join(ready, KEY, "left_anti"))
        needs = needs.join(ready.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti").checkpoint()
        level += 1


def json_schemas(tools: DataFrame) -> DataFrame:
    """``tools`` with their JSON schemas as text in ``parameters``.

    ``properties`` (map of name to type) and ``required`` may stand in for a schema.
    """
    if "parameters" in tools.columns:
        return tools
    typed = F.transform_values("properties", lambda name, kind: F.struct(kind.alias("type")))
    return tools.withColumn("parameters", F.to_json(F.struct(F.lit("object").alias("type"), typed.alias("properties"), "required")))


def schema_rules(tools: DataFrame) -> tuple[DataFrame, int]:
    """parameters and rules (place in the arguments to what is asked there) of every schema, and their greatest depth.

    Schemas are taken apart level by level, each distinct one once. A place
    is written like ``pickup.date`` or ``ids[]``. Text that is no JSON has no rules.
    """
    node = F.col("node")
    level = tools.select("parameters").distinct().select("parameters", F.lit("").alias("place"), F.try_parse_json("parameters").alias("node"))
    level = pinned(level.where("node is not null"))
    levels = []
    while not levels or not level.isEmpty():
        levels.append(level)
        inner = F.map_entries(F.try_variant_get(node, "$.properties", "map<string,variant>"))
        inner = F.transform(inner, lambda e: F.struct(below("place", e["key"]).alias("place"), e["value"].alias("node")))
        items = F.array(F.struct(F.concat("place", F.lit("[]")).alias("place"), F.try_variant_get(node, "$.items", "variant").alias("node")))
        children = F.explode(F.concat(F.coalesce(inner, F.filter(items, lambda e: F.lit(False))), items)).alias("child")
        level = pinned(level.select("parameters", children).select("parameters", "child.*").where("node is not null"))
    kinds = F.coalesce(F.try_variant_get(node, "$.type", "array<string>"), F.array(F.try_variant_get(node, "$.type", "string")))
    allowed = F.transform(F.try_variant_get(node, "$.enum", "array<variant>"), as_text)
    starts = F.create_map(*[F.lit(part) for pair in TYPES.items() for part in pair])
    begins = F.flatten(F.array_compact(F.transform(kinds, lambda kind: F.try_element_at(starts, kind))))
    rule = F.struct(
        F.array_compact(kinds).alias("types"), begins.alias("starts"), F.try_variant_get(node, "$.required", "array<string>").alias("required"),
        F.map_keys(F.try_variant_get(node, "$.properties", "map<string,variant>")).alias("names"), allowed.alias("allowed"),
        F.try_variant_get(node, "$.minimum", "double").alias("minimum"), F.try_variant_get(node, "$.maximum", "double").alias("maximum"))
    asked = reduce(DataFrame.union, levels).select("parameters", F.struct("place", rule).alias("rule"))
    return asked.groupBy("parameters").agg(F.map_from_entries(F.collect_list("rule")).alias("rules")), len(levels)


def below(place: Column | str, name: Column) -> Column:
    place = F.col(place) if isinstance(place, str) else place
    return F.when(place == "", name).otherwise(F.concat(place, F.lit("."), name))


def as_text(value: Column) -> Column:
    """A parsed JSON value as text that is equal for equal values."""
    return F.to_json(F.struct(value.alias("v")))


def parts(value: Column) -> Column:
    """The members of a parsed object or array with their places."""
    members = F.map_entries(F.try_variant_get(value["value"], "$", "map<string,variant>"))
    items = F.try_variant_get(value["value"], "$", "array<variant>")
    return F.coalesce(
        F.transform(members, lambda e: F.struct(below(value["place"], e["key"]).alias("place"), e["value"].alias("value"))),
        F.transform(items, lambda e: F.struct(F.concat(value["place"], F.lit("[]")).alias("place"), e.alias("value"))),
        F.array().cast("array<struct<place:string,value:variant>>"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def argument_errors(depth: int) -> Column:
    """What is wrong with ``parsed`` arguments under ``rules``, down to ``depth`` levels, the greatest of any schema."""
    whole, none = F.col("parsed"), F.array().cast("array<string>")

    def all_parts(level: Column, deeper: int) -> Column:
        if deeper <= 0:
            return level
        return bound(F.flatten(F.transform(level, parts)), lambda inner: F.concat(level, all_parts(inner, deeper - 1)))

    def errors(given: Column) -> Column:
        return bound(F.element_at("rules", given["place"]), lambda rule: F.when(rule.isNull(), none).otherwise(bound(
            F.struct(
                F.schema_of_variant(given["value"]).alias("found"),
                F.map_keys(F.try_variant_get(given["value"], "$", "map<string,variant>")).alias("names")),
            lambda seen: broken(rule, given["value"], given["place"], seen["found"], seen["names"]))))

    def broken(rule: Column, value: Column, place: Column, found: Column, names: Column) -> Column:
        fits = (F.size(rule["types"]) == 0) | F.exists(rule["starts"], found.startswith)
        number = F.when(found.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(value, "$", "double"))

        def named(what: str, of: Column) -> Column:
            return F.coalesce(F.transform(of, lambda name: F.concat(F.lit(f"{what} "), below(place, name))), none)

        def wrong(what: str, where: Column) -> Column:
            return F.when(where, F.array(F.concat(F.lit(f"{what} "), place))).otherwise(none)

        return F.concat(
            named("missing", F.array_except(rule["required"], names)), named("unknown", F.array_except(names, rule["names"])),
            wrong("mistyped", ~fits), wrong("not allowed", ~F.array_contains(rule["allowed"], as_text(value))),
            wrong("out of range", (number < rule["minimum"]) | (number > rule["maximum"])))

    values = all_parts(F.array(F.struct(F.lit("").alias("place"), whole.alias("value"))), depth - 1)
    return (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(whole.isNull() | ~F.schema_of_variant(whole).startswith("OBJECT"), F.array(F.lit("arguments are no JSON object")))
        .when(F.col("rules").isNull(), none)
        .otherwise(F.array_sort(F.array_distinct(F.flatten(F.transform(values, errors)))))
    )


def numbered(calls: DataFrame) -> DataFrame:
    """``calls`` with an identifier each, ``at`` (the turn, -1 if null) and ``copy``, counted from 1 where a turn repeats an identifier."""
    # calls without conversation are not grouped, so they are dealt out by their content
    apart = F.when(F.col("conv_id").isNull(), F.xxhash64("name", "arguments"))
    order = [c for c in ("name", "arguments", "needs") if c in calls.columns]
    copy = F.row_number().over(Window.partitionBy("conv_id", "turn", "call_id", apart).orderBy(*order))
    unnamed = F.col("call_id").isNull() & F.col("conv_id").isNotNull()
    return calls.withColumn("copy", copy).withColumn("at", F.coalesce("turn", F.lit(-1)).cast("long")).withColumns({
        "call_id": F.when(unnamed, F.concat_ws("-", F.lit("turn"), "turn", "copy")).otherwise(F.col("call_id")),
        "copy": F.when(unnamed, 1).otherwise(F.col("copy")),
    })


def occurrence(call_id: str, at: str) -> Column:
    return F.concat(F.col(call_id), F.lit("@"), F.col(at))


def with_latest_call(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """conv_id, rest, found and call: the last call with the row's identifier up to its turn ``at``, or else the first one, and its turn."""
    known = calls.where("conv_id is not null").select(*KEY, "at").distinct()
    kind = rows.schema["rest"].dataType
    both = known.select(*KEY, "at", F.lit(0).alias("later"), F.lit(None).cast(kind).alias("rest")).union(
        rows.where("conv_id is not null and call_id is not null").select(*KEY, "at", F.lit(1), "rest")
    )
    one = Window.partitionBy(*KEY)
    turn = F.when(F.col("later") == 0, F.col("at"))
    found = F.coalesce(F.last(turn, ignorenulls=True).over(one.orderBy("at", "later")), F.min(turn).over(one))
    return both.withColumn("found", found).where("later = 1 and found is not null").select("conv_id", "rest", "found", occurrence("call_id", "found").alias("call"))


def with_levels(named: DataFrame) -> DataFrame:
    """Calls with ``level``, their place among the calls of their turn by what they need, and ``early``, true if they need a later turn."""
    needs = named.select("conv_id", "call_id", "at", "call", F.explode("needs").alias("need"))
    # a call that needs its own identifier means an earlier one
    before = F.col("at") - (F.col("need") == F.col("call_id")).cast("long")
    needs = with_latest_call(needs.select("conv_id", F.col("need").alias("call_id"), before.alias("at"), F.struct("call", "at").alias("rest")), named)
    needs = needs.select("conv_id", "rest.*", "found", F.col("call").alias("need"))
    # turns are in order of time, so only calls of one turn are left to order
    together = pinned(needs.where("found = at"))
    levels = call_levels(
        together.select("conv_id", F.col("call").alias("call_id"), F.array("need").alias("needs"))
        .union(together.select("conv_id", "need", F.array().cast("array<string>")))
    ).select("conv_id", F.col("call_id").alias("call"), F.coalesce("level", F.lit(NEVER)).alias("level"))
    early = needs.where("found > at").select("conv_id", "call").distinct().withColumn("early", F.lit(True))
    placed = named.join(levels, ["conv_id", "call"], "left").join(early, ["conv_id", "call"], "left")
    return placed.withColumns({"level": F.coalesce("level", F.lit(0)), "early": F.coalesce("early", F.lit(False))})


def format_messages(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: texts, tool calls and tool results in the order a model should see them.

    turns: conv_id, turn, role, text. calls: conv_id, turn, call_id, name,
    arguments (JSON text) and, if known, needs (ids of calls whose results it uses).
    results: conv_id, call_id, content and, if known, turn. tools: name, parameters
    (JSON schema as text) and, if each conversation has its own, conv_id.

    Returns conv_id, turn, step (order inside the turn: the text, then each
    level of calls and its results), call_id, errors (null for texts; empty
    for a valid call) and message, a JSON object with sorted keys and no
    spaces. Every call is a message. One without identifier is named after its
    turn and numbered inside it. Results and needs belong to the last call with
    their identifier up to their turn; without a turn, to the first. If a turn
    repeats an identifier, its first call has the results and the others an
    error. A call without a result, with arguments that break the tool's
    schema, in a circle of needs or with a need of a later turn stays, with its
    errors. Results of no call
    are left out, and rows without conversation are linked to nothing. A null
    text is empty.
    """
    named = numbered(calls).withColumn("call", occurrence("call_id", "at"))
    turn = F.col("turn") if "turn" in results.columns else F.lit(None)
    answers = with_latest_call(results.select(*KEY, F.coalesce(turn, F.lit(-1)).cast("long").alias("at"), F.struct("content").alias("rest")), named)
    answers = answers.groupBy("conv_id", "call").agg(F.sort_array(F.collect_list("rest")).alias("answers"))
    if "needs" in named.columns:
        named = with_levels(named)
    else:
        named = named.withColumns({"level": F.lit(0), "early": F.lit(False)})
    tools = json_schemas(tools)
    rules, depth = schema_rules(tools)
    by = [c for c in ("conv_id", "name") if c in tools.columns]
    tools = tools.groupBy(*by).agg(F.coalesce(F.min("parameters"), F.lit("")).alias("parameters"))

    def error(where: Column, text: str) -> Column:
        return F.when(where, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))

    linked = (
        named.join(answers.hint("shuffle_hash"), ["conv_id", "call"], "left")
        .join(tools, by, "left")
        .join(rules, "parameters", "left")
        .withColumns({"answers": F.when(F.col("copy") == 1, F.col("answers")), "parsed": F.try_parse_json("arguments")})
        .withColumn("errors", F.concat(
            argument_errors(depth),
            error((F.col("copy") > 1) & F.col("conv_id").isNotNull(), "repeated identifier"),
            error(F.col("answers").isNull() & ((F.col("copy") == 1) | F.col("conv_id").isNull()), "no result"),
            error(F.col("level") == NEVER, "circular needs"),
            error(F.col("early"), "needs a later turn"),
        ))
    )
    # a parsed object keeps its keys sorted at every depth, and unnamed nulls are left out
    asked = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.when(F.col("parsed").isNull(), F.col("arguments")).alias("raw"))
    none = F.lit(None)
    texts = turns.select(
        "conv_id", "turn", F.lit(0).alias("step"), none.cast("string").alias("call_id"), none.cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("message"),
    )
    last = 1 + 2 * F.col("level")
    request = F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(asked).alias("tool_calls")))

    def reply(answer: Column) -> Column:
        message = F.struct(F.coalesce(answer["content"], F.lit("")).alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))
        return F.struct((last + 1).alias("step"), F.to_json(message).alias("message"))

    # a call and its results leave together, so that its arguments are checked once
    said = F.concat(F.array(F.struct(last.alias("step"), request.alias("message"))), F.transform(F.coalesce("answers", F.array()), reply))
    exchanges = linked.select("conv_id", "turn", "call_id", "errors", F.inline(said))
    return texts.union(exchanges.select(texts.columns))


def format_chats(chats: DataFrame) -> DataFrame:
    """``format_messages`` for chats that hold their tools and messages as arrays.

    chats: chat_id, tools (name, parameters) and messages (role, content,
    tool_calls, call_id) in order of time. The place of a message is its turn.
    Each answer is moved behind its call. A message with calls has a text only
    if it isn't null.
    """
    said = chats.select(F.col("chat_id").alias("conv_id"), F.posexplode("messages").alias("turn", "m")).select("conv_id", "turn", "m.*")
    called = F.coalesce(F.size("tool_calls"), F.lit(0)) > 0
    turns = said.where("role is null or role <> 'tool'").where(F.col("content").isNotNull() | ~called).select("conv_id", "turn", "role", F.col("content").alias("text"))
    calls = said.select("conv_id", "turn", F.explode("tool_calls").alias("c")).select(
        "conv_id", "turn", F.col("c.call_id").cast("string").alias("call_id"), "c.name", "c.arguments")
    results = said.where("role = 'tool'").select("conv_id", "turn", F.col("call_id").cast("string").alias("call_id"), "content")
    tools = chats.select(F.col("chat_id").alias("conv_id"), F.explode("tools").alias("t")).select("conv_id", "t.name", "t.parameters")
    return format_messages(turns, calls, results, tools).withColumnRenamed("conv_id", "chat_id")

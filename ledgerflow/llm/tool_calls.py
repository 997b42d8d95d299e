"""Linking tool calls with their results and formatting conversations, in built-in functions only.

A table of messages has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (a list of ``id``,
``name``, ``arguments`` as JSON text, and ``depends_on``, the ids of other calls) and, on messages
of the role ``tool``, the ``tool_call_id`` that they answer. The last two may be missing from a
table of plain chats. Other columns are ignored.

A call may depend on calls of its own or an earlier turn. Turns are therefore in topological order
already, and sorting is left only among the calls of one message, which takes no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.json_schema import parse_canonical_object, find_schema_violations
from ledgerflow.llm.rows import let
from ledgerflow.operators.columns import union_by_name
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.session import materialise

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_KEY = ["conversation", "call_id"]
_BYTES_PER_MESSAGE = 100


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], max_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems``, ``valid``, ``json``.

    ``json`` is the canonical list of messages: sorted keys, no white space and no null fields,
    every call after those it depends on, and the results right behind their calls in that order.
    Faulty calls and results are kept, and named in ``problems`` as `link_messages` describes.

    Rows without a ``conv_id`` form one conversation, messages without a turn come last, different
    messages of one turn are ordered by a hash, and repeated rows count once. Texts are kept whole,
    and an empty table gives no rows.

    Args:
        tools: The JSON Schema of each tool's arguments, by the tool's name.
        max_bytes: A larger conversation is not gathered in one task. It gets a row per message,
            to be read in order of ``part``, which is null otherwise.
    """
    messages = _with_tool_columns(messages)
    size = (
        F.octet_length(F.concat_ws("", "text", F.to_json("tool_calls")))
        + _BYTES_PER_MESSAGE
    )
    oversized = materialise(
        messages.groupBy(F.struct("conv_id").alias("conversation"))
        .agg((F.sum(size) > max_bytes).alias("oversized"))
        .filter("oversized")
    )
    entry = F.struct("place", "json", "n_calls", "problems")
    gathered = (
        link_messages(messages, tools)
        .join(oversized, "conversation", "left")
        .groupBy(
            "conversation", F.when(F.col("oversized"), F.col("place")).alias("part")
        )
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    )
    texts = F.array_compact("entries.json")
    problems = F.flatten("entries.problems")
    return gathered.select(
        "conversation.conv_id",
        "part",
        F.size(texts).alias("n_messages"),
        F.aggregate("entries.n_calls", F.lit(0), lambda total, n: total + n).alias(
            "n_calls"
        ),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")).alias("json"),
    )


def link_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Give each message its ``json`` and a ``place`` by which its ``conversation`` sorts.

    Further rows, without JSON, hold the ``problems`` of calls, each a ``call_id`` and a
    ``problem``: ``unknown_tool``, ``invalid_arguments``, a schema violation, ``missing_id``,
    ``duplicate_id``, ``missing_result``, ``duplicate_result``, ``result_before_call``,
    ``unknown_dependency``, ``later_dependency`` or ``dependency_cycle``. A result that answers no
    single call stays in its turn as an ``orphan_result``.
    """
    messages = _with_sorted_calls(_with_tool_columns(messages))
    is_result = F.col("role").eqNullSafe("tool")
    results = messages.filter(is_result).withColumn("call_id", F.col("tool_call_id"))
    calls = materialise(_validate_calls(messages, tools))
    uses = materialise(_aggregate_call_id_usage(calls, results))

    call = F.col("first_call")
    answer = F.col("first_result")
    is_linked = F.coalesce(call == F.col("last_call"), F.lit(False))
    behind_call = call["place"].withField("step", call["step"])
    behind_call = behind_call.withField("result", F.col("place.message"))
    linked = _join_call_id_usage(results, uses).withColumns(
        {
            "place": F.when(is_linked, behind_call).otherwise(F.col("place")),
            "name": F.when(is_linked, call["name"]),
            "problems": _true_condition_names({"orphan_result": ~is_linked}),
        }
    )
    others = messages.filter(~is_result).withColumn(
        "problems", _true_condition_names({})
    )
    written = union_by_name([linked, others]).withColumns(
        {"json": _message_json(), "n_calls": F.size("calls")}
    )

    faults = {
        "missing_id": F.col("call_id").isNull(),
        "duplicate_id": call != F.col("last_call"),
        "missing_result": answer.isNull(),
        "duplicate_result": is_linked & (answer != F.col("last_result")),
        "result_before_call": is_linked & (answer["turn"] < F.col("place.turn")),
    }
    judged = _join_call_id_usage(calls, uses).withColumn(
        "problems", F.concat("problems", _true_condition_names(faults))
    )
    complaints = union_by_name([judged, _validate_dependencies(calls, uses)]).filter(
        F.size("problems") > 0
    )

    problems = F.transform(
        "problems", lambda name: F.struct("call_id", name.alias("problem"))
    )
    return union_by_name([written, complaints.withColumn("n_calls", F.lit(0))]).select(
        "conversation", "place", "json", "n_calls", problems.alias("problems")
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """The names of the conditions that hold."""
    names = F.array(*[F.when(holds, name) for name, holds in conditions.items()])
    return F.array_compact(names.cast("array<string>"))


def _with_tool_columns(messages: DataFrame) -> DataFrame:
    for name, kind in (("tool_calls", TOOL_CALLS_SCHEMA), ("tool_call_id", "string")):
        if name not in messages.columns:
            messages = messages.withColumn(name, F.lit(None).cast(kind))
    return messages


def _with_sorted_calls(messages: DataFrame) -> DataFrame:
    def tidied(call: Column) -> Column:
        given = F.coalesce(F.nullif(F.trim(call["arguments"]), F.lit("")), F.lit("{}"))
        depends_on = F.array_compact(F.coalesce(call["depends_on"], F.array()))
        return F.struct(
            call["id"].alias("id"),
            call["name"].alias("name"),
            given.alias("given"),
            parse_canonical_object(given).alias("arguments"),
            F.sort_array(F.array_distinct(depends_on)).alias("depends_on"),
            F.lit(False).alias("in_cycle"),
        )

    content = F.to_json(F.struct("turn", "role", "text", "tool_calls", "tool_call_id"))
    place = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        F.xxhash64(content).alias("message"),
        F.lit(-1).alias("step"),
        F.lit(0).cast("bigint").alias("result"),
    )
    calls = _sort_topologically(
        F.transform(F.coalesce("tool_calls", F.array()), tidied)
    )
    return messages.select(
        F.struct("conv_id").alias("conversation"),
        place.alias("place"),
        calls.alias("calls"),
        "role",
        "text",
        "tool_call_id",
    )


def _sort_topologically(calls: Column) -> Column:
    """Kahn's algorithm by layers, each in the given order. Calls held up by a cycle come last."""

    def next_layer(state: Column, _: Column) -> Column:
        def blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], F.array_compact(state["waiting"]["id"])
            )

        ready = F.filter(state["waiting"], lambda call: ~blocked(call))
        waiting = F.filter(state["waiting"], blocked)
        return F.struct(
            F.concat(state["done"], ready).alias("done"), waiting.alias("waiting")
        )

    def finish(state: Column) -> Column:
        stuck = F.transform(
            state["waiting"], lambda call: call.withField("in_cycle", F.lit(True))
        )
        return F.concat(state["done"], stuck)

    def sort(own: Column) -> Column:
        start = F.struct(F.slice(own, 1, 0).alias("done"), own.alias("waiting"))
        return F.aggregate(own, start, next_layer, finish)

    return let(calls, sort)


def _validate_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One narrow row per call, with the problems that show without other messages."""
    calls = messages.select(
        "conversation", "place", F.posexplode("calls").alias("step", "call")
    )
    name = F.col("call.name")
    arguments = F.col("call.arguments")
    broken = F.when(arguments.isNull(), F.array(F.lit("invalid_arguments")))
    for tool, schema in tools.items():
        broken = broken.when(name == tool, find_schema_violations(arguments, schema))
    faults = {
        "unknown_tool": name.isNull() | ~name.isin(*tools),
        "dependency_cycle": F.col("call.in_cycle"),
    }
    return calls.select(
        "conversation",
        F.col("call.id").alias("call_id"),
        "place",
        "step",
        "call.name",
        "call.depends_on",
        F.concat(_true_condition_names(faults), broken.otherwise(F.array())).alias(
            "problems"
        ),
    )


def _aggregate_call_id_usage(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The first and last call and result of each id: one row, so that no join multiplies rows."""
    as_call = calls.select(*_CALL_KEY, F.struct("place", "step", "name").alias("call"))
    return (
        union_by_name(
            [as_call, results.select(*_CALL_KEY, F.col("place").alias("result"))]
        )
        .filter(F.col("call_id").isNotNull())
        .groupBy(*_CALL_KEY)
        .agg(
            F.min("call").alias("first_call"),
            F.max("call").alias("last_call"),
            F.min("result").alias("first_result"),
            F.max("result").alias("last_result"),
        )
    )


def _join_call_id_usage(rows: DataFrame, uses: DataFrame) -> DataFrame:
    """Hash-join by call id. An id, or the lack of one, that very many rows share is salted."""
    hot = find_hot_keys(rows, _CALL_KEY)
    copied = hot.replicate(uses).hint("shuffle_hash")
    return (
        hot.salt(rows)
        .join(copied, [*_CALL_KEY, *hot.salt_columns], "left")
        .drop(*hot.salt_columns)
    )


def _validate_dependencies(calls: DataFrame, uses: DataFrame) -> DataFrame:
    needs = calls.withColumnRenamed("call_id", "caller").select(
        "conversation", "place", "caller", F.explode("depends_on").alias("call_id")
    )
    faults = {
        "unknown_dependency": F.col("first_call").isNull(),
        "later_dependency": F.col("first_call.place") > F.col("place"),
    }
    return _join_call_id_usage(needs, uses).select(
        "conversation",
        "place",
        F.col("caller").alias("call_id"),
        _true_condition_names(faults).alias("problems"),
    )


def _message_json() -> Column:
    """A message with its fields in alphabetical order; unreadable arguments are kept as text."""

    def unless_empty(values: Column) -> Column:
        return F.when(F.size(values) > 0, values)

    def written(call: Column) -> Column:
        return F.struct(
            call["arguments"].alias("arguments"),
            unless_empty(call["depends_on"]).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
            F.when(call["arguments"].isNull(), call["given"]).alias("raw_arguments"),
        )

    calls = unless_empty(F.transform("calls", written)).alias("tool_calls")
    content = F.col("text").alias("content")
    message = F.struct(content, "name", "role", "tool_call_id", calls)
    return F.to_json(message, {"ignoreNullFields": "true"})

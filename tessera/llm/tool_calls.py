"""Link the tool calls of conversations to their results.

Calls and results meet by their identifier, and by their order where it is used
again.  Calls that use other calls' results come after those.  Arguments are checked against the tool's
schema, and every linked call is written as canonical JSON, so that equal calls
are equal texts.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, work_root

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": (int, float),
}


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a fraction."""
    return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def read_json(text: str) -> object:
    """The value of a JSON text.  ``NaN`` and ``Infinity`` are no JSON (ValueError);
    a number beyond the range of doubles has no value (OverflowError)."""

    def number(digits: str) -> float:
        if math.isinf(value := float(digits)):
            raise OverflowError(digits)
        return value

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    return json.loads(text, parse_float=number, parse_constant=refuse)


def _plain(value: object) -> object:
    if isinstance(value, float) and math.isfinite(value) and value.is_integer() and abs(value) < 2**53:
        return int(value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def schema_problem(value: object, schema: dict, place: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.  Known
    keywords: type, enum, minimum, maximum, required, properties,
    additionalProperties (false) and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_has_type(value, kind) for kind in kinds):
        return f"{place} is not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{place} is not one of the allowed values"
    if _has_type(value, "number") and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        return f"{place} is out of range"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := schema_problem(v, schema["items"], f"{place}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = [k for k in schema.get("required", []) if k not in value]
        extra = sorted(set(value) - set(known)) if schema.get("additionalProperties") is False else []
        if missing or extra:
            return f"{place}.{missing[0]} is missing" if missing else f"{place}.{extra[0]} is unknown"
        return next((p for k in sorted(known) if k in value and (p := schema_problem(value[k], known[k], f"{place}.{k}"))), None)
    return None


def _has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool) and kind != "boolean":
        return False
    return isinstance(value, _TYPES.get(kind, object)) and (kind != "integer" or isinstance(value, int) or value.is_integer())


def _write(rows: pd.DataFrame) -> pd.DataFrame:
    """The message and the first problem of each linked call.  Arguments that
    cannot be read stay as their text."""
    out = []
    for row in rows.astype(object).where(rows.notna(), None).itertuples():
        problem, arguments = None, row.arguments
        if row.name is None:
            problem = "no call"
        elif row.parameters is None:
            problem = "unknown tool"
        else:
            try:
                value = read_json(row.arguments or "{}")
                canonical_json(value)
                arguments, problem = value, schema_problem(value, json.loads(row.parameters))
            except RecursionError:
                problem = "arguments are nested too deeply"
            except OverflowError:
                problem = "arguments hold a number that is too large"
            except ValueError:
                problem = "arguments are not JSON"
        if problem is None and row.answered is None:
            problem = "no result"
        message = {"id": row.call_id, "name": row.name, "arguments": arguments, "result": row.content}
        out.append((canonical_json(message), problem))
    return pd.DataFrame(out, columns=["message", "problem"])


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` for ``conv_id, call_id, uses`` rows: 0 for
    calls that use no other, else one more than the last of those they use.

    Calls that use one other form chains, which can be as long as a
    conversation.  They are followed by doubling -- each round, every call
    points twice as far up its chain -- so a chain of a thousand calls takes ten
    rounds.  What remains are the calls that use several; a round takes those
    whose needs are all met, for all conversations at once.  Calls in a circle,
    or after one, have no row.  Uses of calls that don't exist are ignored.
    """
    work_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    nodes = calls.select(*key).distinct()
    needs = (
        calls.select(*key, F.explode("uses").alias("used"))
        .distinct()
        .join(nodes.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi")
        .checkpoint()
    )
    counts = needs.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("used").alias("start")).checkpoint()
    chains = _follow(counts.where("n = 1").select(*key, "start", F.lit(1).alias("above")))

    levels = nodes.join(counts, key, "left_anti").withColumn("step", F.lit(0)).checkpoint()
    tops = chains.select("conv_id", F.col("call_id").alias("used"), "start", "above")
    waiting = (
        needs.join(counts.where("n > 1").select(*key, "n"), key)
        .join(tops, ["conv_id", "used"], "left")
        .select(*key, "n", F.coalesce("start", "used").alias("start"), (F.coalesce("above", F.lit(0)) + 1).alias("above"))
        .checkpoint()
    )
    while not waiting.isEmpty():
        met = waiting.join(levels.withColumnRenamed("call_id", "start"), ["conv_id", "start"])
        step = F.max(F.col("step") + F.col("above")).alias("step")
        ready = met.groupBy(*key, "n").agg(F.count(F.lit(1)).alias("met"), step).where("met = n").select(*key, "step").checkpoint()
        if ready.isEmpty():
            break
        levels = levels.unionByName(ready).checkpoint()
        waiting = waiting.join(ready, key, "left_anti").checkpoint()
    above = chains.join(levels.withColumnRenamed("call_id", "start"), ["conv_id", "start"])
    return levels.unionByName(above.select(*key, (F.col("step") + F.col("above")).alias("step")))


def _follow(chains: DataFrame) -> DataFrame:
    """Point each call (``conv_id, call_id, start, above``) past all calls of its
    chain, to the first that is not in ``chains``; circles stay inside."""
    chains = chains.checkpoint()
    for _ in range(chains.count().bit_length()):
        onward = chains.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"), F.col("above").alias("more"))
        further = chains.join(onward, ["conv_id", "start"], "left").checkpoint()
        chains = further.select(
            "conv_id", "call_id", F.coalesce("next", "start").alias("start"), (F.col("above") + F.coalesce("more", F.lit(0))).alias("above")
        )
        if further.where("next is not null").isEmpty():
            break
    return chains


def pair_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``conv_id, call_id, call, result, reused``: every different call and
    result once, in one row if they belong together.

    Where an identifier is used again, its calls and results are read by turn.
    Results answer the calls since the results before them, in order; if there
    are fewer results than calls, they answer the last ones.  Results ahead of
    all calls come last.  ``call.number`` counts an identifier's calls.  With both
    sides numbered in this way, calls and results meet in a hash join.
    """
    key = ["conv_id", "call_id"]
    asked = calls.select(*key, "turn", "name", "arguments", "uses", F.lit(0).alias("answer"))
    answers = results.select(*key, "turn", "content", F.lit(1).alias("answer"))
    work_root(calls.sparkSession)
    rows = asked.unionByName(answers, allowMissingColumns=True).dropna(subset=key).distinct()

    content = ["turn", "answer", "name", "arguments", "uses", "content"]
    every = Window.partitionBy(*key)
    ordered = every.orderBy(*content)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_call = 1 - F.col("answer")
    asked_again = F.when((F.col("answer") == 0) & (F.lag("answer").over(ordered) == 1), 1).otherwise(0)
    rows = (
        rows.withColumn("asked_again", asked_again)
        .withColumn("run", F.sum("asked_again").over(so_far))
        .withColumn("number", F.sum(is_call).over(so_far))
        .withColumn("reused", (F.sum(is_call).over(every) > 1) | (F.sum("answer").over(every) > 1))
        .withColumn("first_run", F.min(F.when(F.col("answer") == 0, F.col("run"))).over(every))
        .withColumn("early", F.coalesce(F.col("run") < F.col("first_run"), F.lit(False)))
        .withColumn("run", F.greatest("run", "first_run"))
    )
    run = Window.partitionBy(*key, "run")
    unanswered = F.greatest(F.sum(is_call - F.col("answer")).over(run), F.lit(0))
    place = F.row_number().over(Window.partitionBy(*key, "run", "answer").orderBy("early", *content))
    placed = (
        rows.withColumn("unanswered", unanswered).withColumn("place", place + F.col("answer") * F.col("unanswered")).checkpoint()
    )
    met = [*key, "run", "place"]
    call = F.struct("turn", "number", "name", "arguments", "uses").alias("call")
    result = F.struct("turn", "content").alias("result")
    return (
        placed.where("answer = 0").select(*met, call, "reused")
        .join(placed.where("answer = 1").select(*met, result, F.col("reused").alias("also_reused")).hint("shuffle_hash"), met, "full")
        .select(*key, "call", "result", F.coalesce("reused", "also_reused").alias("reused"))
    )


def _numbered_uses(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, uses`` with numbered identifiers, for
    :func:`call_steps`, from ``conv_id, call_id, turn, number, uses`` rows.

    A use means the identifier's last call up to the user's turn, or else its
    first; a call that uses its own identifier means the call before it.
    """
    own = F.concat_ws(":", "number", "call_id")
    used = calls.select("conv_id", own.alias("user"), F.col("call_id").alias("user_id"), F.col("number").alias("user_number"), "turn", F.explode("uses").alias("call_id"))
    known = calls.select("conv_id", "call_id", "turn", "number")
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("user").isNotNull(), "number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meant = F.when(F.col("user_id") == F.col("call_id"), F.greatest(F.col("user_number") - 1, F.lit(1))).otherwise(F.coalesce("last", F.lit(1)))
    uses = (
        used.unionByName(known, allowMissingColumns=True)
        .withColumn("last", F.last("number", ignorenulls=True).over(so_far))
        .where("user is not null")
        .select("conv_id", F.col("user").alias("call_id"), F.array(F.concat_ws(":", meant, "call_id")).alias("uses"))
    )
    return calls.select("conv_id", own.alias("call_id"), F.array().cast("array<string>").alias("uses")).unionByName(uses)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, call_id, step, turn, name, message, problem``: one row for each
    call with its result, and for each result without a call.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON) and ``uses``
    (identifiers of other calls); ``results``: ``conv_id, turn, call_id,
    content``; ``tools``: ``name, parameters`` (JSON schema), one row a tool.

    Exact repeats of a call or result count once.  If different ones share an
    identifier in a conversation, each is kept (see :func:`pair_calls`), and
    ``problem`` ends in "identifier is reused".  Before that, it says what is wrong
    (no call, unknown tool, arguments that are no JSON, cannot be read or break the
    schema, no result, circular use) and is null otherwise; missing arguments are an
    empty object.  Sorting a conversation by ``step,
    turn, call_id`` puts every call after those it uses.  Rows with a null
    conversation or identifier are left out.
    """
    work_root(calls.sparkSession)
    pairs = pair_calls(calls, results).withColumn("node", F.concat_ws(":", "call.number", "call_id")).checkpoint()
    steps = call_steps(_numbered_uses(pairs.where("call is not null").select("conv_id", "call_id", "call.*")))
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    write = F.pandas_udf(_write, "message string, problem string")
    linked = (
        pairs.select("*", "call.name", "call.arguments", F.coalesce("call.turn", "result.turn").alias("turn"), "result.content")
        .join(steps.select("conv_id", F.col("call_id").alias("node"), "step"), ["conv_id", "node"], "left")
        .withColumn("step", F.when(F.col("call").isNotNull(), F.col("step")))
        .join(broadcast_if_small(schemas), "name", "left")
        .withColumn("answered", F.when(F.col("result").isNotNull(), True))
        .withColumn("written", write(F.struct("call_id", "name", "arguments", "parameters", "content", "answered")))
    )
    circular = F.when(F.col("step").isNull() & F.col("name").isNotNull(), "circular use")
    problem = F.concat_ws("; ", F.coalesce(circular, "written.problem"), F.when(F.col("reused"), "identifier is reused"))
    return linked.select("conv_id", "call_id", "step", "turn", "name", F.col("written.message").alias("message"), F.nullif(problem, F.lit("")).alias("problem"))

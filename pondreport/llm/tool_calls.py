"""Link tool calls in chat data to their results and write them as canonical JSON.

* Calls and results are joined by conversation and call identifier.
* A call can use the result of another one by a reference ``{"$ref": "<call id>"}`` anywhere
  in its arguments.  ``step`` orders the calls topologically: 0 without references, else one
  more than the latest call referred to.
* Arguments are checked against the tool's schema (the JSON Schema keywords ``type``,
  ``properties``, ``required``, ``additionalProperties``, ``enum`` and ``items``).
* The call is written as JSON with sorted keys, no spaces and no escapes beyond JSON's own.

Every call and every result is kept.  ``status`` says what is wrong with its links:
``linked``, ``unanswered`` (no result), ``orphan`` (a result without a call), ``dangling``
(refers to a call that does not exist) or ``cyclic`` (its references never end; ``step`` is
null).  If an identifier repeats in a conversation, calls and results are paired in the order
of their turns, and ``repeats`` tells how many further calls have it.  Without an identifier
a call or result has no links.  Arguments that are null count as ``{}``.

Texts that are no JSON are kept as strings, and so are those with what JSON can't hold or few readers
take: NaN, infinite numbers, more than 100 levels, integers of more than 300 digits.  Half of a
surrogate pair becomes U+FFFD.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.session import materialize

KEY = ["conv_id", "call_id"]
_HALF_PAIR = re.compile("[\ud800-\udfff]")
MOST_LEVELS = 100
MOST_DIGITS = 300
# Neighbouring calls that are ordered together.
CALLS_AT_ONCE = 20_000
_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON text that is equal for equal values; whole floats are written as integers."""

    def plain(v: object) -> object:
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() and abs(v) < 2**53 else v

    text = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _whole(text)


def _whole(text: str) -> str:
    """The text with each half of a surrogate pair replaced, so that it can be written as UTF-8."""
    return _HALF_PAIR.sub("\ufffd", text)


def references(value: object) -> Iterator[str]:
    if isinstance(value, dict):
        if isinstance(value.get("$ref"), str):
            yield value["$ref"]
        value = list(value.values())
    if isinstance(value, list):
        for x in value:
            yield from references(x)


def _has_type(value: object, name: str) -> bool:
    if name in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (name == "number" or float(value).is_integer())
    return isinstance(value, _TYPES[name]) if name in _TYPES else True


def schema_errors(value: object, schema: dict | bool, at: str = "$") -> Iterator[str]:
    """What in a value breaks the schema; references stand for values of any type.

    As in JSON Schema, ``true`` allows everything and ``false`` nothing.  Anything else that is no
    schema allows everything.
    """
    if schema is False:
        yield f"{at}: not allowed"
    if not isinstance(schema, dict):
        return
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return
    kinds = schema.get("type")
    names = [k for k in (kinds if isinstance(kinds, list) else [kinds]) if isinstance(k, str)]
    if names and not any(_has_type(value, k) for k in names):
        yield f"{at}: not of type {kinds}"
        return
    allowed = schema.get("enum")
    if isinstance(allowed, list) and canonical(value) not in map(canonical, allowed):
        yield f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties")
        known, required = known if isinstance(known, dict) else {}, schema.get("required")
        yield from (f"{at}.{k}: missing" for k in (required if isinstance(required, list) else ()) if k not in value)
        for k, v in sorted(value.items()):
            if k in known:
                yield from schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{k}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            yield from schema_errors(v, schema["items"], f"{at}[{i}]")


def _levels(text: str) -> int:
    """The deepest nesting of brackets outside of strings."""
    depth = deepest = 0
    for mark in re.findall(r"[\[\]{}]", re.sub(r'"(?:[^"\\]|\\.)*"', "", text, flags=re.DOTALL)):
        depth += 1 if mark in "[{" else -1
        deepest = max(deepest, depth)
    return deepest


def _number(text: str) -> float | int:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(text)
    return value


def _integer(text: str) -> int:
    if len(text) > MOST_DIGITS:
        raise ValueError(text)
    return int(text)


def _parse(text: str | None, default: object) -> tuple[object, bool]:
    """The value of a JSON text, and whether it could be read."""
    if text is None:
        return default, True
    try:
        if _levels(text) > MOST_LEVELS:
            return text, False
        return json.loads(text, parse_constant=_number, parse_float=_number, parse_int=_integer), True
    except ValueError:
        return text, False


def _checked(joined: DataFrame) -> DataFrame:
    """Add the references, the schema errors and the canonical JSON of each call."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needs, errors, texts = [], [], []
            for row in batch.to_pylist():
                arguments, readable = _parse(row["arguments"], {})
                schema = _parse(row["schema"], None)[0]
                wrong = [] if readable else ["$: not JSON"]
                if row["orphan"]:
                    wrong = []
                elif not isinstance(schema, dict):
                    wrong.append("no schema for this tool")
                elif readable:
                    wrong += schema_errors(arguments, schema)
                needs.append(sorted(set(map(_whole, references(arguments)))))
                errors.append(list(map(_whole, wrong)))
                texts.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": _parse(row["result"], None)[0]}))
            kept = batch.select([*KEY, "turn", "name", "repeats", "answered", "orphan"])
            for name, values, kind in (("needs", needs, pa.list_(pa.string())), ("errors", errors, pa.list_(pa.string())), ("json", texts, pa.string())):
                kept = kept.append_column(name, pa.array(values, kind))
            yield kept

    return joined.mapInArrow(check, "conv_id bigint, call_id string, turn bigint, name string, repeats bigint, answered boolean, orphan boolean, needs array<string>, errors array<string>, json string")


def _paired(events: DataFrame) -> DataFrame:
    """One row per call with its result, and per result that is left over.

    An identifier may be used again after a result.  Each such use is a group of its own, in
    which results belong to calls in their order; if results are missing, to the latest calls.
    """
    same, order = Window.partitionBy(*KEY), ["turn", "is_result", "name", "arguments", "result"]
    after_result = F.coalesce(F.lag("is_result").over(same.orderBy(*order)), F.lit(True))
    rows = events.withColumn("begins", (~F.col("is_result") & after_result).cast("int"))
    rows = rows.withColumn("use", F.sum("begins").over(same.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    # Results before the first call come last among its results.
    rows = rows.withColumn("early", F.col("use") == 0).withColumn("use", F.greatest("use", F.lit(1)))
    use = Window.partitionBy(*KEY, "use")
    missing = F.greatest(F.count_if(~F.col("is_result")).over(use) - F.count_if("is_result").over(use), F.lit(0))
    place = F.row_number().over(Window.partitionBy(*KEY, "use", "is_result").orderBy("early", *order))
    rows = rows.withColumn("place", place - F.when(F.col("is_result"), 0).otherwise(missing))
    rows = rows.withColumn("repeats", F.greatest(F.count_if(~F.col("is_result")).over(same) - 1, F.lit(0)))
    return rows.groupBy(*KEY, "use", "place").agg(*_sides(F.max), F.max("repeats").alias("repeats")).drop("use", "place")


def _sides(pick: Callable[[Column], Column] = lambda side: side) -> list[Column]:
    call = F.when(~F.col("is_result"), F.struct("turn", "name", "arguments"))
    return [pick(call).alias("call"), pick(F.when(F.col("is_result"), F.struct("turn", "result"))).alias("answer")]


def _links(calls: DataFrame) -> DataFrame:
    """The ``row`` of each call that refers to others, and of the call ``needed``: the latest one
    with that identifier so far, else the first; null if there is none."""
    asks = calls.withColumn("needed", F.explode("needs"))
    own = F.col("call_id").eqNullSafe(F.col("needed"))
    asks = asks.select("conv_id", F.col("needed").alias("call_id"), "turn", F.when(own, F.col("row")).otherwise(2**63 - 1).alias("at"), F.lit(None).cast("bigint").alias("target"), "row", F.lit(True).alias("asks"))
    targets = calls.where("call_id is not null").select(*KEY, "turn", F.col("row").alias("at"), F.col("row").alias("target"), F.lit(None).cast("bigint").alias("row"), F.lit(False).alias("asks"))
    order = Window.partitionBy(*KEY).orderBy("turn", "at", F.col("target").asc_nulls_first())
    latest = F.last("target", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("target", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return asks.unionByName(targets).select("row", F.coalesce(latest, first).alias("needed"), "asks").where("asks").drop("asks")


def _resolve(group: pd.DataFrame) -> pd.DataFrame:
    """Steps of the calls of one block that follow from known steps and from each other.

    A row is a link: ``row`` needs ``needed``, whose step is ``before`` if it is known.
    """
    needs, users, step = Counter(group["row"].tolist()), defaultdict(list), {}
    for row, needed, before in zip(group["row"].tolist(), group["needed"].tolist(), group["before"].tolist()):
        if before >= 0:
            step[row] = max(step.get(row, 0), before + 1)
            needs[row] -= 1
        else:
            users[needed].append(row)
    ready = [row for row, left in needs.items() if not left]
    found = []
    while ready:
        row = ready.pop()
        found.append((row, step[row]))
        for user in users[row]:
            step[user] = max(step.get(user, 0), step[row] + 1)
            needs[user] -= 1
            if not needs[user]:
                ready.append(user)
    return pd.DataFrame(found, columns=["row", "step"], dtype="int64")


def _steps(calls: DataFrame, links: DataFrame, block: int = CALLS_AT_ONCE) -> DataFrame:
    """Topological step of each call.

    Calls are sorted by conversation and turn and cut into blocks of ``block`` calls.  Each round
    resolves whole chains within the blocks, so a round is only needed for each time that a chain
    leaves a block, and a task never holds more than a block, however long a conversation is.
    """
    order = ["conv_id", "turn", "row"]
    asking = calls.where(F.size("needs") > 0).select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = asking.select("row", F.floor(F.monotonically_increasing_id() / block).alias("block"))
    waiting = materialize(links.join(blocks, "row"))
    known = new = materialize(calls.where(F.size("needs") == 0).select("row", F.lit(0).cast("bigint").alias("step")))
    waiting = waiting.withColumn("before", F.lit(-1).cast("bigint"))
    while True:
        told = waiting.join(new.select(F.col("row").alias("needed"), F.col("step").alias("told")), "needed", "left")
        waiting = told.withColumn("before", F.coalesce("told", "before")).select("row", "needed", "before", "block")
        # A call without a target never gets a step.
        waiting = materialize(waiting.withColumn("needed", F.coalesce("needed", F.lit(-1))))
        new = materialize(waiting.groupBy("block").applyInPandas(_resolve, "row bigint, step bigint"))
        if new.isEmpty():
            return known
        known = materialize(known.unionByName(new))
        waiting = waiting.join(new.select("row"), "row", "left_anti")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text); ``results``: conv_id,
    call_id, turn, content; ``schemas``: name, schema (JSON text).
    """
    asked = calls.select(*KEY, "turn", "name", "arguments", F.lit(None).cast("string").alias("result"), F.lit(False).alias("is_result"))
    told = results.select(*KEY, "turn", *(F.lit(None).cast("string").alias(c) for c in ("name", "arguments")), F.col("content").alias("result"), F.lit(True).alias("is_result"))
    events = asked.unionByName(told)
    alone = events.where("call_id is null").select(*KEY, *_sides(), F.lit(0).cast("bigint").alias("repeats"))
    linked = _paired(events.where("call_id is not null")).unionByName(alone).select(
        *KEY,
        F.when(F.col("call").isNull(), F.col("answer.turn")).otherwise(F.col("call.turn")).alias("turn"),
        F.col("call.name").alias("name"),
        "call.arguments",
        "answer.result",
        "repeats",
        F.col("answer").isNotNull().alias("answered"),
        F.col("call").isNull().alias("orphan"),
    )
    known = schemas.groupBy(F.col("name").alias("tool")).agg(F.min("schema").alias("schema"))
    checked = _checked(linked.join(known, F.col("name") == F.col("tool"), "left").drop("tool"))
    checked = materialize(checked.withColumn("row", F.when(~F.col("orphan"), F.monotonically_increasing_id())))
    asked = checked.where("not orphan")
    links = materialize(_links(asked))
    dangling = links.where("needed is null").select("row", F.lit(True).alias("dangling")).distinct()
    out = checked.join(_steps(asked, links), "row", "left").join(dangling, "row", "left")
    status = (
        F.when(F.col("orphan"), "orphan").when(F.col("dangling"), "dangling").when(F.col("step").isNull(), "cyclic").when(~F.col("answered"), "unanswered").otherwise("linked")
    )
    return out.select(*KEY, "turn", "name", F.when(~F.col("orphan"), F.col("step")).alias("step"), status.alias("status"), "repeats", "errors", "json")

"""Tool calls of conversations, joined with their results, checked, ordered and written as JSON."""

from __future__ import annotations

import json
import math
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import checkpoint_root

KEY = ["conv_id", "call_id"]
JSON_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
    "null": type(None),
}


def _is_a(value: Any, kind: str) -> bool:
    return isinstance(value, JSON_TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_fault(value: Any, schema: dict, at: str = "$") -> str | None:
    """The first fault of a JSON value under a schema, or None.

    Understands type (one or a list), enum, required, properties, additionalProperties (true or
    false), items, minimum and maximum.
    """
    wanted = schema.get("type", [])
    kinds = [wanted] if isinstance(wanted, str) else wanted
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            return f"{at}: out of range"
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value) if (f := schema_fault(x, schema["items"], f"{at}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known and (fault := schema_fault(value[name], known[name], f"{at}.{name}")):
                return fault
            if name not in known and not schema.get("additionalProperties", True):
                return f"{at}.{name}: unknown"
    return None


def _number(text: str) -> int | float:
    """Equal numbers are written alike: 1.0 and 1e0 as 1."""
    number = float(text)
    if math.isinf(number):
        raise ValueError("number out of range")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def canonical_json(value: Any) -> str:
    """Sorted keys, no spare white space, characters as they are: one text for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls must come before, or null within or behind a circle.

    ``calls`` has conv_id, call_id and parent_id, unique by the first two; a parent that is
    null or not among the calls counts as none.  Each round doubles the distance
    that every call has looked back, so chains of any length need few rounds.
    """
    checkpoint_root(calls.sparkSession)
    parents = calls.select("conv_id", F.col("call_id").alias("above"))
    known = calls.select(*KEY, F.col("parent_id").alias("above")).join(parents, ["conv_id", "above"], "left_semi")
    steps = calls.select(*KEY).join(known, KEY, "left")
    steps = steps.withColumn("depth", F.col("above").isNotNull().cast("long")).checkpoint()
    looked_back, n_calls = 1, steps.count()
    while looked_back <= n_calls and not steps.where("above is not null").isEmpty():
        further = steps.select(
            "conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more")
        )
        steps = (
            steps.join(further, ["conv_id", "above"], "left")
            .select(*KEY, F.col("next").alias("above"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
            .checkpoint()
        )
        looked_back *= 2
    return steps.select(*KEY, F.when(F.col("above").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result without a call, with a canonical JSON message.

    ``calls`` has conv_id, call_id, turn, parent_id (the call whose result this
    one uses, or null), tool and arguments (JSON); ``results`` has conv_id,
    call_id, turn and content; ``schemas`` maps each tool to the schema of its
    arguments.  Of several rows with one id the one of the earliest turn counts.
    Rows with a null conv_id or call_id cannot be linked and are left out; two
    empty tables give no rows.  Arguments that are no JSON or nested too deeply are
    written as text.

    Returns conv_id, call_id, depth, turn, status, fault and message.  Within a
    conversation, order by (depth, turn, call_id): parents come before the calls
    that use them.  ``status`` is ok, invalid (``fault`` says why), no_result,
    no_call or circular.
    """
    called = F.struct("turn", "tool", "arguments", "parent_id")
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first_calls = calls.where(has_id).groupBy(*KEY).agg(F.min(called).alias("call")).select(*KEY, "call.*")
    first_results = (
        results.where(has_id)
        .groupBy(*KEY)
        .agg(F.min(F.struct("turn", "content")).alias("r"))
        .select(*KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content"), F.lit(True).alias("answered"))
    )
    ordered = first_calls.join(call_depths(first_calls), KEY).withColumn("called", F.lit(True))
    linked = ordered.join(first_results.hint("shuffle_hash"), KEY, "full")

    @F.pandas_udf("fault string, message string")
    def write(call_id: pd.Series, tool: pd.Series, arguments: pd.Series, content: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_written(schemas, *row) for row in zip(call_id, tool, arguments, content, strict=True)],
            columns=["fault", "message"],
        )

    written = linked.withColumn("w", write(F.col("call_id").cast("string"), "tool", "arguments", "content"))
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("w.fault").isNotNull(), "invalid")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("ok")
    )
    return written.select(
        *KEY,
        "depth",
        F.coalesce("turn", "result_turn").alias("turn"),
        status.alias("status"),
        F.when(F.col("called"), F.col("w.fault")).alias("fault"),
        F.col("w.message").alias("message"),
    )


def _written(schemas: dict, call_id: str, tool: str | None, arguments: str | None, content: str | None) -> tuple:
    fault = None if tool in schemas else "unknown tool"
    call = {"id": call_id, "tool": tool, "arguments": None, "result": content}
    try:
        if arguments is not None:
            call["arguments"] = json.loads(arguments, parse_float=_number, parse_constant=_no_constant)
        return fault or schema_fault(call["arguments"], schemas[tool]), canonical_json(call)
    except ValueError:
        fault = "$: not JSON"
    except RecursionError:
        fault = "$: nested too deeply"
    return fault, canonical_json(call | {"arguments": arguments})

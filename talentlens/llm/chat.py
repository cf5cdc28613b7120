"""Tool calls in chats: linked to their results, put in order, checked, and written as JSON."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

#: An argument value that stands for the result of another call names it like this.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}
_HALVES = re.compile("[\ud800-\udfff]")
_NUMBER, _SCHEMA = (int, float), (dict, bool)
#: Keywords of JSON Schema that are checked, with the types of their values.
_KEYWORDS = {
    "type": (str, list), "enum": list, "const": object, "minimum": _NUMBER, "maximum": _NUMBER, "exclusiveMinimum": _NUMBER,
    "exclusiveMaximum": _NUMBER, "minLength": int, "maxLength": int, "pattern": str, "items": _SCHEMA, "minItems": int,
    "maxItems": int, "required": list, "properties": dict, "additionalProperties": _SCHEMA, "anyOf": list, "oneOf": list,
    "allOf": list, "$ref": str, "$defs": dict, "definitions": dict,
}
#: Keywords that allow and forbid nothing.
_REMARKS = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated", "readOnly", "writeOnly"}


def _target(ref: str, root: dict):
    """The part of ``root`` that a reference such as ``#/$defs/name`` names, or None."""
    found = root if ref.startswith("#") else None
    for part in ref.split("/")[1:]:
        found = found.get(part.replace("~1", "/").replace("~0", "~")) if isinstance(found, dict) else None
    return found if ref == "#" or ref.startswith("#/") else None


def _endless(schema, root: dict, above: tuple = ()) -> bool:
    """Whether references lead from ``schema`` back to itself for the same value."""
    if not isinstance(schema, dict):
        return False
    inner = [x for k in ("anyOf", "oneOf", "allOf") for x in schema.get(k, [])]
    inner += [_target(schema["$ref"], root)] if "$ref" in schema else []
    return id(schema) in above or any(_endless(x, root, (*above, id(schema))) for x in inner)


def unsupported(schema, root: dict | None = None) -> list[str]:
    """Keywords in ``schema`` that `schema_errors` does not check, or whose values it cannot read."""
    if isinstance(schema, bool):
        return []
    root, out = schema if root is None else root, set()
    for k, v in schema.items():
        if k in _REMARKS:
            continue
        kind = _KEYWORDS.get(k, ())
        fits = isinstance(v, kind) and not (isinstance(v, bool) and kind in (int, _NUMBER))
        inner = []
        if fits and k == "type":
            fits = all(isinstance(x, str) and x in _TYPES for x in ([v] if isinstance(v, str) else v))
        elif fits and k == "pattern":
            try:
                re.compile(v)
            except re.error:
                fits = False
        elif fits and k == "$ref":
            fits = isinstance(_target(v, root), _SCHEMA)
        elif fits and k in ("properties", "$defs", "definitions"):
            inner = list(v.values())
        elif fits and k in ("anyOf", "oneOf", "allOf"):
            inner = v
        elif fits and k in ("items", "additionalProperties"):
            inner = [v]
        fits = fits and all(isinstance(x, _SCHEMA) for x in inner)
        out |= {x for i in inner for x in unsupported(i, root)} if fits else {k}
    return sorted(out or ({"$ref"} if _endless(schema, root) else set()))


def _plain(value):
    """A form in which values are equal as in JSON: 1 is 1.0, but not true."""
    if isinstance(value, dict):
        return "object", {k: _plain(v) for k, v in value.items()}
    return (type(value).__name__, value) if isinstance(value, bool) else [_plain(v) for v in value] if isinstance(value, list) else value


def _refers(value) -> bool:
    """Whether ``value`` has a ``$result`` reference in it."""
    if isinstance(value, dict):
        return set(value) == {"$result"} or any(map(_refers, value.values()))
    return isinstance(value, list) and any(map(_refers, value))


def _is(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def schema_errors(value, schema, at: str = "", root: dict | None = None) -> list[str]:
    """Where ``value`` breaks ``schema``, a JSON Schema without `unsupported` keywords. A ``$result``
    reference fits everywhere."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    where, root = at or "arguments", schema if root is None else root
    if isinstance(schema, bool):
        return [] if schema else [f"{where}: not allowed"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{where}: not {' or '.join(kinds)}"]
    out = []
    allowed = schema.get("enum", [value]), [schema.get("const", value)]
    if not _refers(value) and not all(_plain(value) in map(_plain, x) for x in allowed):
        out.append(f"{where}: not allowed")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        inside = schema.get("minimum", value) <= value <= schema.get("maximum", value)
        above = "exclusiveMinimum" not in schema or value > schema["exclusiveMinimum"]
        if not (inside and above and ("exclusiveMaximum" not in schema or value < schema["exclusiveMaximum"])):
            out.append(f"{where}: out of range")
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            out.append(f"{where}: wrong length")
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        out.append(f"{where}: does not match")
    if isinstance(value, dict):
        known, other = schema.get("properties", {}), schema.get("additionalProperties", True)
        out += [f"{at}.{k}: missing".lstrip(".") for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known or other is not False:
                out += schema_errors(value[k], known.get(k, other), f"{at}.{k}".lstrip("."), root)
            else:
                out.append(f"{at}.{k}: unknown".lstrip("."))
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            out += schema_errors(x, schema["items"], f"{at}[{i}]", root)
    for part in [*schema.get("allOf", []), *([_target(schema["$ref"], root)] if "$ref" in schema else [])]:
        out += schema_errors(value, part, at, root)
    for k in ("anyOf", "oneOf"):
        if k in schema:
            n = sum(not schema_errors(value, x, at, root) for x in schema[k])
            if n == 0 or (k == "oneOf" and n > 1 and not _refers(value)):
                out.append(f"{where}: fits {n} of {k}")
    return out


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; half a surrogate pair stays escaped. Infinite numbers and NaN raise ValueError."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _HALVES.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def read_arguments(text: str | None, schema: dict | None) -> tuple[object, list[str]]:
    """The arguments of a call and where they break ``schema``. What is no JSON, or is nested too
    deeply to be checked, stays text."""
    try:
        arguments = json.loads(text or "{}")
        canonical([[arguments]])  # as deep as it will be written
        return arguments, [] if schema is None else schema_errors(arguments, schema)
    except RecursionError:
        return text, ["arguments: nested too deeply"]
    except ValueError:
        return text, ["arguments: not JSON"]


def _levels(calls: DataFrame) -> DataFrame:
    """``chat``, ``id`` and ``level`` of calls that use others' results: one more than all of those.

    Each pass places the calls whose references are all placed. Calls that wait for one another,
    or for such calls, are left over and get no level.
    """
    wants = calls.select("chat", "id", F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("needs"))
    known = calls.select("chat", F.col("id").alias("needs"))
    edges = materialize(wants.join(known, ["chat", "needs"], "left_semi").distinct(), "chat-references")
    placed, level, n = None, 1, edges.count()
    while n:
        waiting = edges.select("chat", F.col("id").alias("needs")).distinct()
        blocked = materialize(edges.join(waiting, ["chat", "needs"], "left_semi"), "chat-references")
        left = blocked.count()
        ready = edges.select("chat", "id").distinct().join(blocked, ["chat", "id"], "left_anti")
        ready = ready.withColumn("level", F.lit(None if left == n else level).cast("int"))
        placed = ready if placed is None else placed.unionByName(ready)
        if left == n:
            return placed.unionByName(blocked.select("chat", "id").distinct().withColumn("level", F.lit(None).cast("int")))
        edges, n, level = blocked, left, level + 1
    return placed if placed is not None else edges.select("chat", "id", F.lit(0).alias("level"))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each tool call, and for each result that is not linked to a call.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name and arguments as JSON)
    and tool_call_id (of results, whose role is ``tool``). ``tools``: the arguments' schema by name.

    Returns conv_id, level (calls that use no other's result are 0), turn, position, call_id, name,
    status, errors and record, canonical JSON of the call with its result. Sorting a conversation by
    level, turn and position puts each call after all that it uses. Status is the first that holds:
    ``no_call`` (a result that no call asked for), ``extra_result`` (its call has an earlier one),
    ``repeated`` (an earlier call has the id), ``cyclic``, ``unknown_tool``,
    ``unsupported_schema`` (errors name the keywords that cannot be checked), ``invalid``,
    ``no_result`` or ``ok``. Null ids link to nothing; a null conversation is one conversation.
    """
    chat = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat")
    calls = messages.select("conv_id", chat, "turn", F.posexplode("tool_calls").alias("position", "call")).select(
        "conv_id", "chat", "turn", "position", F.col("call.id").alias("id"), "call.name", "call.arguments"
    )
    calls = materialize(calls, "chat-calls")
    first = calls.where("id is not null").groupBy("chat", "id").agg(
        F.min(F.struct("turn", "position", "name", "arguments")).alias("first")
    )
    answers = messages.where("role = 'tool'").select(
        "conv_id", chat, "turn", F.col("tool_call_id").alias("id"), "text", F.monotonically_increasing_id().alias("row")
    )
    answers = materialize(answers, "chat-results")
    results = answers.where("id is not null").groupBy("chat", "id").agg(F.min(F.struct("turn", "text", "row")).alias("result"))
    once = first.select("chat", "id", F.col("first.arguments").alias("arguments"))
    ids = first.join(_levels(once).withColumn("uses", F.lit(True)), ["chat", "id"], "left")
    linked = calls.join(ids, ["chat", "id"], "left").join(results, ["chat", "id"], "left")
    mine = F.struct("turn", "position", "name", "arguments")
    rows = linked.select(
        "conv_id", F.when(F.col("uses"), F.col("level")).otherwise(0).alias("level"),
        F.col("turn").cast("bigint").alias("turn"), F.col("position").cast("int").alias("position"),
        F.col("id").alias("call_id"), "name", "arguments", F.col("result.text").alias("result"),
        F.when(F.col("first").isNotNull() & ~mine.eqNullSafe(F.col("first")), "repeated")
        .when(F.col("uses") & F.col("level").isNull(), "cyclic").alias("status"),
    )
    taken = results.join(first, ["chat", "id"], "left").select("chat", "id", F.col("result.row").alias("least"), F.col("first").isNotNull().alias("called"))
    loose = answers.where("id is not null").join(taken, ["chat", "id"]).where("not called or row <> least")
    none = F.lit(None).cast("string")
    rest = loose.unionByName(answers.where("id is null").withColumns({"least": F.col("row"), "called": F.lit(False)})).select(
        "conv_id", F.lit(0).alias("level"), F.col("turn").cast("bigint").alias("turn"), F.lit(None).cast("int").alias("position"),
        F.col("id").alias("call_id"), none.alias("name"), none.alias("arguments"), F.col("text").alias("result"),
        F.when(F.col("called"), "extra_result").otherwise("no_call").alias("status"),
    )
    rows = rows.unionByName(rest)

    schemas = {name: {"type": "object", **schema} for name, schema in tools.items()}
    unread = {name: [f"schema: {k} is not supported" for k in unsupported(schema)] for name, schema in schemas.items()}

    def check(batches):
        for b in batches:
            status, errors, records = [], [], []
            for call, name, text, result, known in zip(*(b.column(i).to_pylist() for i in range(4, 9)), strict=True):
                arguments, wrong = read_arguments(text, None if unread.get(name) else schemas.get(name))
                skipped = not wrong and unread.get(name)
                wrong = skipped or [_HALVES.sub("?", w) for w in wrong]
                found = known or (
                    "unknown_tool" if name not in tools else "unsupported_schema" if skipped
                    else "invalid" if wrong else "no_result" if result is None else "ok"
                )
                status.append(found)
                errors.append(wrong)
                records.append(canonical({"arguments": arguments, "id": call, "name": name, "result": result}))
            yield pa.record_batch(
                [*b.columns[:6], pa.array(status, pa.string()), pa.array(errors, pa.list_(pa.string())), pa.array(records, pa.string())],
                ["conv_id", "level", "turn", "position", "call_id", "name", "status", "errors", "record"],
            )

    kind = messages.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        check,
        f"conv_id {kind}, level int, turn bigint, position int, call_id string, name string, status string, "
        "errors array<string>, record string",
    )

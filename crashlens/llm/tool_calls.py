"""Tool calls and their results as training records, in DataFrame functions only.

Calls and results of a conversation are separate records tied by an identifier. They are
joined on it, the arguments are checked against the tool's schema, and all JSON is written in
one canonical form (sorted keys, no spaces), so that equal calls are equal texts. A call may
use results of other calls; ``step`` orders calls so that each comes after all it uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

#: Tool -> parameter -> (what it must be, whether it must be given). A value must be of a JSON type
#: ("string"), an array of one ("array of string"), or one of some texts (("km", "m")).
Schemas = Mapping[str, Mapping[str, tuple[str | tuple[str, ...], bool]]]

_KEY = ["conv_id", "call_id"]


_END = "end of text"


def strict_json(text: Column) -> Column:
    """The text as a variant value; NULL if it is no JSON, repeats a key or goes on after its end.

    The parser stops at the end of the first value. So the text is read as the first of two elements,
    and the second must follow it.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    return F.when((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _END), F.get(pair, F.lit(0)))


def _equal_numbers_alike(json: Column) -> Column:
    """Write whole numbers without fraction or exponent, and others in their shortest form as doubles."""
    # Escaped characters stand aside, so that a quote always begins or ends a string. JSON texts hold no control characters.
    plain = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.regexp_extract_all(plain, F.lit(r'("[^"]*"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'), F.lit(1))

    def written(part: Column) -> Column:
        whole, number = part.try_cast("decimal(38,0)"), part.try_cast("double")
        return (F.when(~part.rlike("^-?[0-9]"), part).when(whole.cast("double") == number, whole.cast("string"))
                 .otherwise(number.cast("string")))

    joined = F.array_join(F.transform(parts, written), "")
    return F.replace(F.replace(joined, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys, no white space and equal numbers alike; NULL if it is no JSON."""
    return _equal_numbers_alike(F.to_json(strict_json(text)))


def _json_type(value: Column) -> Column:
    """JSON type of a variant value: string, integer, number, boolean, array, object or null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
             .when(kind == "VOID", "null").when(kind.startswith("ARRAY"), "array")
             .when(kind.startswith("OBJECT"), "object").otherwise("number"))


def _fits(value: Column, kind: str | tuple[str, ...]) -> Column:
    """Whether a variant value is what a schema asks for."""
    if isinstance(kind, tuple):
        return (_json_type(value) == "string") & F.try_variant_get(value, "$", "string").isin(*kind)
    if kind.startswith("array of "):
        return (_json_type(value) == "array") & F.forall(F.try_variant_get(value, "$", "array<variant>"),
                                                         lambda item: _fits(item, kind.removeprefix("array of ")))
    return _json_type(value).isin(*(("number", "integer") if kind == "number" else (kind,)))


def _problems(schemas: Schemas) -> Column:
    """What is wrong with the column ``given`` (parameter -> variant) for the tool in ``name``."""
    rules = F.lit(None).cast("array<string>")
    for tool, parameters in schemas.items():
        found = [F.when(~F.map_contains_key("given", F.lit(name)), F.lit(f"missing {name}") if needed else None)
                  .when(~F.coalesce(_fits(F.col("given")[name], kind), F.lit(False)),
                        f"{name} is not {kind if isinstance(kind, str) else ' or '.join(kind)}")
                 for name, (kind, needed) in parameters.items()]
        unknown = F.transform(F.array_except(F.map_keys("given"), F.array(*map(F.lit, parameters)).cast("array<string>")),
                              lambda name: F.concat(F.lit("unknown "), name))
        rules = F.when(F.col("name") == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")),
                                                       F.array_sort(unknown))).otherwise(rules)
    return (F.when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
             .otherwise(F.coalesce(rules, F.array(F.lit("unknown tool")))))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no other, else one more than the last they use.

    ``calls`` has ``conv_id``, ``call_id`` and ``uses``, an array of call ids. Calls that use
    themselves in a circle, or a call that does not exist, have no row. One join per step.
    """
    needs = stored(calls.select(*_KEY, F.explode("uses").alias("used")).distinct(), "call-uses")
    done = stored(calls.select(*_KEY).distinct().join(needs, _KEY, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    last = done
    while not needs.isEmpty() and not last.isEmpty():
        used = done.select("conv_id", F.col("call_id").alias("used"), "step")
        last = stored(needs.join(used, ["conv_id", "used"], "left").groupBy(*_KEY)
                           .agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                           .where("open = 0").select(*_KEY, (F.col("step") + 1).alias("step")), "call-steps")
        needs = stored(needs.join(last, _KEY, "left_anti"), "call-uses")
        done = done.unionByName(last)
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Join calls with their results, check and order them, and write each pair as JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text), ``uses``
    (ids of calls whose results it uses). ``results``: ``conv_id``, ``call_id``, ``content``. Other
    columns are ignored. One row per identifier of a conversation: ``conv_id``, ``call_id``,
    ``turn``, ``step`` (NULL if the order has no solution), ``problems`` (empty for a good call) and
    ``record``, the canonical JSON. A call that is repeated counts by its first turn, then by its
    text; of several results the smallest text counts. Results without a call and calls without a
    result are kept and reported as problems. NULL identifiers tie nothing and are left out.
    """
    first = F.struct("turn", "name", "arguments", "uses")
    calls = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*_KEY).agg(F.min(first).alias("call")).select(*_KEY, "call.*")
    calls = stored(calls.withColumn("called", F.lit(True)), "tool-calls")
    results = (results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*_KEY)
                      .agg(F.min("content").alias("content"), F.lit(True).alias("answered")))
    linked = (calls.join(results.hint("shuffle_hash"), _KEY, "full").join(call_steps(calls), _KEY, "left")
                   .withColumn("parsed", strict_json(F.col("arguments")))
                   .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>")))
    problems = (F.when(F.col("called").isNull(), F.array(F.lit("result without a call")))
                 .otherwise(F.concat(_problems(schemas),
                                     F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
                                     F.when(F.col("step").isNull(), F.array(F.lit("no order"))).otherwise(F.array().cast("array<string>")))))
    record = _equal_numbers_alike(F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"),
                                "name", F.col("content").alias("result"))))
    return linked.select(*_KEY, "turn", "step", problems.alias("problems"), record.alias("record"))

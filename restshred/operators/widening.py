"""One type for values that drift: how often each JSON kind stands at each path, and the column that fits them all.

A profile has a row per table, location and kind with its number of values. Profiles of
separate batches add up, so a table's types follow from the sum whatever the order in
which the batches came. Integers and decimals meet as DOUBLE, other scalars as text; where
an object or a list meets another kind, the whole value becomes JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import KEY_BRACKET, KEY_DOT
from restshred.operators.tables import distinct_names
from restshred.operators.walk import summarize

JSON_TEXT = "JSON"
NESTED = "NESTED"


def profile(records: DataFrame, table_keys: list[str]) -> DataFrame:
    """Values per table, ``location`` and ``kind`` of records read with numbers as written; nulls are left out.

    A location is the path with its list positions taken out. Integers beyond 64 bits count as numbers.
    """
    too_long = (F.col("kind") == "integer") & F.col("text").try_cast("bigint").isNull()
    kind = F.when(too_long, "number").otherwise(F.col("kind")).alias("kind")
    groups = summarize(records, table_keys, [*table_keys, "location", kind], [F.count("*").alias("filled")])
    return groups.filter(F.col("kind") != "null")


def _type(kinds: Column) -> Column:
    only = lambda *allowed: F.size(F.array_except(kinds, F.array(*map(F.lit, allowed)))) == 0
    nested = F.arrays_overlap(kinds, F.array(F.lit("object"), F.lit("array")))
    return (
        F.when(nested & (F.size(kinds) == 1), NESTED).when(nested, JSON_TEXT)
        .when(only("integer"), "BIGINT").when(only("integer", "number"), "DOUBLE").when(only("boolean"), "BOOLEAN").otherwise("STRING")
    )


def widened(profiles: DataFrame, table_keys: list[str]) -> DataFrame:
    """The type of every location over all profiles, with ``filled``; nothing below a value that is kept as JSON text."""
    place = [*table_keys, "location"]
    typed = profiles.groupBy(*place).agg(F.collect_set("kind").alias("kinds"), F.sum("filled").alias("filled")).withColumn("type", _type(F.col("kinds")))
    # A location ends where a '.' or '[' follows; those of the keys themselves are marked otherwise.
    loc = F.col("location")
    ends = F.filter(F.sequence(F.lit(0), F.length(loc) - 1), lambda i: loc.substr(i + 1, F.lit(1)).isin(".", "["))
    above = typed.select(*place, F.explode(F.transform(ends, lambda i: loc.substr(F.lit(1), i))).alias("above"))
    texts = typed.filter(F.col("type") == JSON_TEXT).select(*table_keys, F.col("location").alias("above"))
    inside = above.join(texts, [*table_keys, "above"], "left_semi").select(*place).distinct()
    return typed.join(inside, place, "left_anti")


@dataclass
class _Node:
    type: str = NESTED
    members: dict[str, _Node] = field(default_factory=dict)
    element: _Node | None = None


def _tree(types: dict[str, str]) -> _Node:
    root = _Node()
    for location, type_name in types.items():
        node = root
        for step in location.replace("[]", ".[]").split("."):
            if step == "[]":
                node.element = node = node.element or _Node()
            elif step or not location.startswith("["):
                key = step.replace(KEY_DOT, ".").replace(KEY_BRACKET, "[")
                node = node.members.setdefault(key, _Node())
        node.type = type_name
    return root


def _value(node: _Node, v: Column) -> Column | None:
    """``v`` as the node's type; None for objects and lists in which nothing but nulls was ever seen."""
    if node.type == JSON_TEXT:
        return F.when(~F.is_variant_null(v), jsonv.json_text(v))
    if node.type != NESTED:
        text = F.replace(F.try_variant_get(v, "$", "string"), F.lit(jsonv.NUMBER_MARK), F.lit(""))
        return text if node.type == "STRING" else text.try_cast(node.type)
    if node.element is not None:
        if _value(node.element, v) is None:
            return None
        return F.transform(jsonv.as_array(v), lambda e: _value(node.element, e))
    members = _members(node, v, set())
    return F.when(~F.is_variant_null(v), F.struct(*members)) if members else None


def _members(node: _Node, v: Column, reserved: set[str]) -> list[Column]:
    keys = sorted(node.members)
    values = [_value(node.members[k], F.try_variant_get(v, jsonv.key_path(k), "variant")) for k in keys]
    return [value.alias(name) for name, value in zip(distinct_names(keys, reserved), values) if value is not None]


def typed_columns(types: dict[str, str], record: Column, reserved: set[str]) -> list[Column]:
    """The columns of a table whose locations have ``types``: objects as structs, lists as arrays.

    Names that differ in case only, or are ``reserved``, get a numeric suffix.
    """
    return _members(_tree(types), record, reserved)

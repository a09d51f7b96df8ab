"""Column helpers over Spark's VARIANT type for schema-free JSON.

JSON text is parsed once with ``parse`` (strict JSON; text that isn't exactly one JSON
value gives SQL NULL). Every helper here is a plain Column expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds as reported throughout the library.
KINDS = ("object", "array", "string", "integer", "number", "boolean", "null")

_END = "end of the text"

#: Set before a number that is kept as text, inside a JSON string. A Unicode noncharacter, so no text of a document has it.
NUMBER_MARK = "\ufdd0"
# A JSON number that isn't the key of an object, and whatever text and strings stand before it. Possessive repeats need no stack.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*+[:0-9.eE+-])"
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column, numbers_as_written: bool = False) -> Column:
    """Strict JSON text -> VARIANT; NULL when the text is not exactly one JSON value.

    VARIANT rewrites numbers (``1.50`` to ``1.5``, ``1e5`` to ``100000.0``). With ``numbers_as_written`` they are kept
    as marked strings, which ``kind``, ``scalar_text`` and ``json_text`` read as the numbers they are.

    Spark's parser stops behind the first value. So the text is parsed as the first element
    of a list of two: whatever follows the value then breaks the list or shifts its second element.
    """
    if numbers_as_written:
        text = F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{NUMBER_MARK}$2"')
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = lambda p: (F.try_variant_get(p, "$[1]", "string") == _END) & F.try_variant_get(p, "$[2]", "variant").isNull()
    return F.get(F.transform(F.array(pair), lambda p: F.when(alone(p), F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def variant_type(v: Column) -> Column:
    """Top-level Spark type name of a variant value (``OBJECT<..>``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(v)


def kind_from_type(t: Column) -> Column:
    """JSON kind from a ``schema_of_variant`` string.

    ``integer`` is a number written without fraction or exponent; every other number
    is ``number`` (a whole-valued ``3.0`` parses as a decimal, so it stays ``number``).
    """
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.isin(*_INTEGER_TYPES), "integer")
        .otherwise("number")
    )


def kind_of(v: Column, t: Column) -> Column:
    """JSON kind of a value from its type, numbers kept as text included."""
    text = F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    written = F.when(text.startswith(NUMBER_MARK), F.when(text.rlike("[.eE]"), "number").otherwise("integer"))
    return F.coalesce(written, kind_from_type(t))


def kind(v: Column) -> Column:
    return kind_of(v, variant_type(v))


def json_text(v: Column) -> Column:
    """A value as JSON text, with numbers kept as text as they were written."""
    return F.regexp_replace(F.to_json(v), f'"{NUMBER_MARK}([^"]*+)"', "$1")


def json_type(v: Column) -> Column:
    """JSON type of a value as records report it: integers and other numbers are both 'number'."""
    k = kind(v)
    return F.when(k == "integer", F.lit("number")).otherwise(k)


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """The members of a JSON object as ``map<string,variant>``; NULL otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    """Whether a value is a JSON object; unlike its type name this needs no look at its members."""
    return F.try_variant_get(v, "$", "struct<_:variant>").isNotNull()


def key_path(*keys: str) -> str:
    """A variant path that matches object keys exactly (dots and spaces allowed)."""
    parts = ["$"]
    for k in keys:
        escaped = k.replace("\\", "\\\\").replace('"', '\\"')
        parts.append(f'["{escaped}"]')
    return "".join(parts)


def dotted_get(v: Column, dotted: Column | str) -> Column:
    """Value at a dotted path of object keys given as a string column or literal."""
    if isinstance(dotted, str):
        return F.try_variant_get(v, key_path(*dotted.split(".")), "variant")
    keys = F.split(dotted, r"\.")
    # Variant paths cannot be built per row, so walk the keys with a map lookup.
    return F.aggregate(
        keys,
        v,
        lambda acc, k: F.element_at(as_object(acc), k),
    )


def scalar_text(v: Column, t: Column) -> Column:
    """A scalar as text: strings unchanged, booleans ``true``/``false``, numbers as JSON writes them.

    Containers and JSON null give NULL. A whole-valued number written with a fraction
    (``3.0``) parses as a scale-0 decimal and is rendered back with its ``.0``.
    """
    raw = F.try_variant_get(v, "$", "string")
    is_container = t.startswith("OBJECT") | t.startswith("ARRAY")
    whole_decimal = t.startswith("DECIMAL") & t.endswith(",0)")
    return (
        F.when(is_container | (t == "VOID") | t.isNull(), F.lit(None).cast("string"))
        .when(whole_decimal, F.concat(raw, F.lit(".0")))
        .when(raw.startswith(NUMBER_MARK), F.substring(raw, 2, 1 << 30))
        .otherwise(raw)
    )


def decode_json_string(v: Column, t: Column, numbers_as_written: bool = False) -> Column:
    """A JSON string whose text is itself JSON is replaced by the parsed value, once."""
    inner = parse(F.try_variant_get(v, "$", "string"), numbers_as_written)
    return F.when(is_object(v), v).when((t == "STRING") & inner.isNotNull(), inner).otherwise(v)

"""Table and column naming rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: In locations, these stand for a '.' and a '[' that belong to a key, so that different places never look the same.
KEY_DOT, KEY_BRACKET = "\u001e", "\u001d"


def key_in_location(key: Column) -> Column:
    return F.translate(key, ".[", KEY_DOT + KEY_BRACKET)


def shown_location(location: Column) -> Column:
    """A location as people write it."""
    return F.translate(location, KEY_DOT + KEY_BRACKET, ".[")


def endpoint_table_name(custom_name: Column, endpoint: Column) -> Column:
    """Root table name E: the custom endpoint name, else the endpoint path,
    upper-cased, with '/', '.' and white space made '_'."""
    base = F.coalesce(custom_name, endpoint)
    return F.upper(F.regexp_replace(base, r"[/.\s]", "_"))


def warehouse_name(name: Column) -> Column:
    """Column or table name for the warehouse: upper-cased, '.' and '/' made '_'."""
    return F.upper(F.regexp_replace(name, r"[./]", "_"))


def quote_identifier(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"

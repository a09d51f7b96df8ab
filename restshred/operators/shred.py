"""Surrogate keys and table assignment for walked records.

Keys are reproducible: the root key hashes (endpoint, request, position) of a
record, an element key hashes the root key with the element's location, so the
same input always gives the same keys and identical records still get different
keys. Each array element belongs to the table named after its path; its parent is
the nearest enclosing element's table, or the root table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restshred.functions.names import shown_location, warehouse_name
from restshred.operators.joins import join_small

SEP = "\u001f"


def root_key(endpoint_id: Column, request_id: Column, pos: Column) -> Column:
    return F.md5(F.concat_ws(SEP, F.lit("r"), endpoint_id, request_id, pos.cast("string")))


def element_key(root: Column, path: Column) -> Column:
    return F.md5(F.concat_ws(SEP, F.lit("e"), root, path))


def child_table_name(root_name: Column, table_path: Column) -> Column:
    """E, '_', then the table path's keys upper-cased with '.' and '/' made '_'."""
    return F.concat(root_name, F.lit("_"), warehouse_name(shown_location(table_path)))


def keyed_elements(nodes: DataFrame, root_names: DataFrame) -> DataFrame:
    """Array elements with ``gid``, ``parent_gid``, ``table_name`` and ``parent_table``.

    ``nodes`` are walk rows of object records keyed by (endpoint_id, request_id,
    pos); ``root_names`` maps endpoint_id to the root table name ``E``.
    """
    elems = nodes.filter(F.col("via_index"))
    rk = root_key(F.col("endpoint_id"), F.col("request_id"), F.col("pos"))
    named = join_small(elems, root_names.select("endpoint_id", "E"), "endpoint_id", "left")
    return named.select(
        "*",
        rk.alias("root_gid"),
        element_key(rk, F.col("path")).alias("gid"),
        F.when(F.col("parent_anchor") == "", rk).otherwise(element_key(rk, F.col("parent_anchor"))).alias("parent_gid"),
        child_table_name(F.col("E"), F.col("table_path")).alias("table_name"),
        F.when(F.col("parent_anchor") == "", F.col("E"))
        .otherwise(child_table_name(F.col("E"), F.col("parent_anchor_table"))).alias("parent_table"),
    )


def assert_unique_table_names(elements: DataFrame) -> None:
    """Fail when two different array paths of one endpoint map to one table name."""
    clashes = (
        elements.groupBy("endpoint_id", "table_name")
        .agg(F.count_distinct("table_path").alias("n"))
        .filter(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if clashes:
        raise ValueError(f"array paths collide on table names: {[tuple(r) for r in clashes]}")

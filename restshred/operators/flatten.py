"""Flatten walked JSON nodes into (column_name, value) cells under the naming rules.

Column names come from the object keys between a row's anchor (record or array
element) and the scalar. ``short_name`` picks the default name; where two paths
of one scope give the same default name, each of them takes its full key path
joined by '_' instead. A path that only ever holds null where an object (or array)
is found elsewhere gives no column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restshred.operators.joins import join_small

SCALAR_KINDS = ("string", "integer", "number", "boolean")


def root_short_name(keys: Column) -> Column:
    """Root-table rule: ``a`` -> a, ``a.b`` -> a_b, ``a.b.c`` -> b_c."""
    n = F.size(keys)
    return (
        F.when(n == 1, keys[0])
        .when(n == 2, F.concat_ws("_", keys[0], keys[1]))
        .when(n == 3, F.concat_ws("_", keys[1], keys[2]))
    )


def full_name(keys: Column) -> Column:
    return F.array_join(keys, "_")


def flatten_cells(nodes: DataFrame, scope: list[str], max_keys: int, short_name=full_name) -> DataFrame:
    """Cells (``scope`` + row keys + ``column_name``, ``text``, ``kind``) of scalar leaves.

    ``nodes`` must already be restricted to the rows being flattened and carry
    ``rel_keys`` (keys from the row anchor), ``kind`` and ``text``. Only leaves at
    most ``max_keys`` keys below the anchor are kept.
    """
    nkeys = F.size("rel_keys")
    within = nodes.filter((nkeys >= 1) & (nkeys <= max_keys))
    pkey = F.array_join("rel_keys", "\u0000")
    kinds = within.groupBy(*scope, pkey.alias("_pkey")).agg(
        F.first("rel_keys").alias("rel_keys"),
        F.max(F.col("kind").isin(*SCALAR_KINDS).cast("int")).alias("_scalar"),
        F.max((F.col("kind") == "null").cast("int")).alias("_null"),
        F.max(F.col("kind").isin("object", "array").cast("int")).alias("_container"),
    )
    columns = kinds.filter((F.col("_scalar") == 1) | ((F.col("_null") == 1) & (F.col("_container") == 0))).select(
        *scope, "_pkey", short_name(F.col("rel_keys")).alias("_short"), full_name(F.col("rel_keys")).alias("_full")
    )
    clashes = columns.groupBy(*scope, "_short").agg(F.count(F.lit(1)).alias("_n"))
    names = columns.join(clashes, [*scope, "_short"]).select(
        *scope, "_pkey", F.when(F.col("_n") > 1, F.col("_full")).otherwise(F.col("_short")).alias("column_name")
    )
    leaves = within.filter(F.col("kind").isin(*SCALAR_KINDS)).withColumn("_pkey", pkey)
    return join_small(leaves, names, [*scope, "_pkey"], "inner").drop("_pkey")

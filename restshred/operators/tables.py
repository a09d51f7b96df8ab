"""Shred records into wide relational tables (profile 'full').

The root table ``E`` has one row per record; every array path is a child table
``E_<PATH>`` with one row per element, its own key ``<TABLE>_GID`` and its parent's
key ``<PARENT>_GID``. Scalars reached through objects become columns named by their
full key path (upper-cased, '.' and '/' made '_'); scalar elements fill ``VALUE``.
Column types follow the JSON kinds seen: integers -> BIGINT, other numbers ->
DOUBLE, booleans -> BOOLEAN, strings -> STRING (zoned ISO timestamps -> TIMESTAMP),
mixed kinds -> STRING text. Colliding names get a numeric suffix; generated keys
keep their names.

Element values are written once, partitioned by table, so building a table reads
only its own partition and is a pure projection without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.timestamps import is_zoned_timestamp, to_utc_instant_sql
from restshred.operators import shred as K
from restshred.operators.joins import join_small
from restshred.operators.walk import walk

REC = ["endpoint_id", "request_id", "pos"]

# Stored array elements (the two partition columns come last when read back).
ELEMENT_SCHEMA = (
    "table_path string, parent_table string, gid string, parent_gid string, kind string, text string, value variant, "
    "endpoint_id string, table_name string"
)


@dataclass
class TableSet:
    """Shredded tables of one batch of records: name -> DataFrame, plus lineage."""

    tables: dict[tuple[str, str], DataFrame] = field(default_factory=dict)
    parents: dict[tuple[str, str], str | None] = field(default_factory=dict)
    run_ids: dict[str, int] = field(default_factory=dict)
    row_counts: dict[tuple[str, str], int] = field(default_factory=dict)

    def manifest(self, spark: SparkSession) -> DataFrame:
        rows = [(ep, name, self.parents[(ep, name)]) for (ep, name) in sorted(self.tables)]
        return spark.createDataFrame(rows, "endpoint_id string, table_name string, parent_table string")


def _column_type(kinds: set[str]) -> str:
    k = kinds - {"null"}
    if not k:
        return "string"
    if k == {"integer"}:
        return "bigint"
    if k <= {"integer", "number"}:
        return "double"
    if k == {"boolean"}:
        return "boolean"
    return "string"


class _Col:
    """One flattened column: its key path, JSON kinds and whether it holds timestamps."""

    def __init__(self, **kw):
        self.__dict__.update(kw)


def distinct_names(names: list[str], reserved: set[str]) -> list[str]:
    """``names`` with numeric suffixes where they would differ from each other or ``reserved`` in case only."""
    out, seen = [], {n.upper() for n in reserved}
    for n in names:
        cand, i = n, 1
        while cand.upper() in seen:
            i += 1
            cand = f"{n}_{i}"
        seen.add(cand.upper())
        out.append(cand)
    return out


def shred_tables(
    records: DataFrame, endpoint_names: DataFrame, work_dir: str, booleans_as_text: bool | set[str] = False, timestamps: str = "null"
) -> TableSet:
    """Shred object records (``endpoint_id, request_id, pos, run_id, rec``) into tables.

    ``endpoint_names`` maps endpoint_id to the root name ``E``. ``work_dir`` receives
    the element values partitioned by table (a folder the caller owns).
    ``booleans_as_text`` writes booleans as 'true'/'false' text, for all endpoints
    or for the endpoint ids in a set. ``timestamps`` decides string columns holding
    zoned ISO-8601 timestamps: ``'null'`` promotes them and nulls other values,
    ``'keep'`` promotes only columns where every non-empty value matches, ``'raise'``
    promotes and fails on the first non-empty value that does not match.
    """
    if timestamps not in ("null", "keep", "raise"):
        raise ValueError(f"unknown timestamp mode {timestamps!r}")
    text_bools = booleans_as_text if isinstance(booleans_as_text, set) else None
    spark = records.sparkSession
    nodes = walk(records.select(*REC, "rec"), REC, keep_value="elements")
    names = endpoint_names.select("endpoint_id", "E")
    elements = K.keyed_elements(nodes, names)
    K.assert_unique_table_names(elements)
    elements.filter(F.col("via_index")).select(
        "endpoint_id", "table_name", "table_path", "parent_table", "gid", "parent_gid", "kind", "text", "value"
    ).hint("rebalance", "endpoint_id", "table_name").write.mode("overwrite").partitionBy("endpoint_id", "table_name").parquet(work_dir)
    stored = spark.read.schema(ELEMENT_SCHEMA).parquet(work_dir)

    # Columns: scalars reached through objects from each row's anchor.
    cols = nodes.filter((F.size("rel_keys") >= 1) & ~F.col("kind").isin("object", "array")).groupBy(
        "endpoint_id", "anchor_table", F.array_join("rel_keys", "\u0000").alias("p")
    ).agg(F.first("rel_keys").alias("rel_keys"), F.collect_set("kind").alias("kinds"))
    strings = nodes.filter((F.size("rel_keys") >= 1) & (F.col("kind") == "string")).groupBy(
        "endpoint_id", "anchor_table", F.array_join("rel_keys", "\u0000").alias("p")
    ).agg(
        F.max(is_zoned_timestamp(F.col("text")).cast("int")).alias("ts_any"),
        F.min(F.when(F.col("text") != "", is_zoned_timestamp(F.col("text")).cast("int"))).alias("ts_all"),
    ).select("endpoint_id", "anchor_table", "p", (F.col("ts_any") == 1).alias("ts_any"), (F.col("ts_all") == 1).alias("ts_all"))
    schema_rows = [
        r.asDict() | {"ts": bool(r.ts_any) and (timestamps != "keep" or bool(r.ts_all))}
        for r in cols.join(strings, ["endpoint_id", "anchor_table", "p"], "left").collect()
    ]
    schema_rows = [_Col(**r) for r in schema_rows]
    value_kinds = {
        (r.endpoint_id, r.table_name): set(r.kinds)
        for r in stored.filter(~F.col("kind").isin("object", "array")).groupBy("endpoint_id", "table_name").agg(
            F.collect_set("kind").alias("kinds")
        ).collect()
    }
    table_rows = stored.groupBy("endpoint_id", "table_name", "table_path", "parent_table").agg(
        F.count(F.lit(1)).alias("n")
    ).collect()
    root_names = {r.endpoint_id: r.E for r in names.collect()}
    per_endpoint = records.groupBy("endpoint_id").agg(F.first("run_id").alias("run_id"), F.count(F.lit(1)).alias("n")).collect()
    run_ids = {r.endpoint_id: r.run_id for r in per_endpoint}

    by_anchor: dict[tuple[str, str], list] = {}
    for r in schema_rows:
        by_anchor.setdefault((r.endpoint_id, r.anchor_table), []).append(r)

    out = TableSet(run_ids=run_ids)
    recs = join_small(records, names, "endpoint_id", "left")
    for row in sorted(per_endpoint, key=lambda r: r.endpoint_id):
        ep = row.endpoint_id
        E = root_names[ep]
        out.row_counts[(ep, E)] = row.n
        src = recs.filter(F.col("endpoint_id") == ep)
        keyed = src.withColumn("_gid", K.root_key(F.col("endpoint_id"), F.col("request_id"), F.col("pos")))
        base = [f"_gid AS {_sql_ident(E + '_GID')}", "E AS TABLEPREFIX"]
        bools = (ep in text_bools) if text_bools is not None else booleans_as_text
        exprs = base + _value_columns(by_anchor.get((ep, ""), []), "rec", {f"{E}_GID", "TABLEPREFIX"}, bools)
        out.tables[(ep, E)] = _with_timestamps(keyed, exprs, timestamps == "raise")
        out.parents[(ep, E)] = None
    for r in sorted(table_rows, key=lambda r: (r.endpoint_id, r.table_name)):
        ep, name, parent = r.endpoint_id, r.table_name, r.parent_table
        table_path = r.table_path
        src = stored.filter((F.col("endpoint_id") == ep) & (F.col("table_name") == name))
        own, par = f"{name}_GID", f"{parent}_GID"
        bools = (ep in text_bools) if text_bools is not None else booleans_as_text
        base = [f"gid AS {_sql_ident(own)}", f"parent_gid AS {_sql_ident(par)}"]
        reserved = {own, par}
        kinds = value_kinds.get((ep, name), set())
        value_col = []
        if kinds - {"null"} or not kinds:
            t = _column_type(kinds)
            reserved.add("VALUE")
            value_col = [f"{_typed_sql('value', 'text', t, False, bools)} AS VALUE"]
        cols_for = by_anchor.get((ep, table_path), [])
        exprs = base + value_col + _value_columns(cols_for, "value", reserved, bools)
        out.tables[(ep, name)] = _with_timestamps(src, exprs, timestamps == "raise")
        out.parents[(ep, name)] = parent
        out.row_counts[(ep, name)] = r.n
    return out


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scalar_text_sql(v: str) -> str:
    """SQL form of ``jsonv.scalar_text`` for a variant expression ``v``."""
    t = f"schema_of_variant({v})"
    s = f"try_variant_get({v}, '$', 'string')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'VOID' OR {t} LIKE 'OBJECT%' OR {t} LIKE 'ARRAY%' THEN NULL "
        f"WHEN {t} LIKE 'DECIMAL%,0)' THEN concat({s}, '.0') ELSE {s} END"
    )


def _typed_sql(v: str, text: str | None, t: str, ts: bool, booleans_as_text: bool) -> str:
    if t == "bigint":
        return f"try_variant_get({v}, '$', 'bigint')"
    if t == "double":
        return f"try_variant_get({v}, '$', 'double')"
    if t == "boolean" and not booleans_as_text:
        return f"try_variant_get({v}, '$', 'boolean')"
    txt = text or scalar_text_sql(v)
    if ts:
        return f"restshred_ts({txt})"
    return txt


def _value_columns(rows: list, value_col: str, reserved: set[str], booleans_as_text: bool) -> list[str]:
    """SQL select expressions for the flattened columns of one table."""
    rows = sorted(rows, key=lambda r: r.p)
    names = distinct_names([jsonv_name(r.rel_keys) for r in rows], reserved)
    out = []
    for r, name in zip(rows, names):
        v = f"try_variant_get({_sql_ident(value_col)}, {_sql_str(jsonv.key_path(*r.rel_keys))}, 'variant')"
        t = _column_type(set(r.kinds))
        out.append(f"{_typed_sql(v, None, t, bool(r.ts) and t == 'string', booleans_as_text)} AS {_sql_ident(name)}")
    return out


def _with_timestamps(df: DataFrame, exprs: list[str], strict: bool = False) -> DataFrame:
    """Evaluate the projection; columns marked for promotion become UTC instants."""
    plain, promoted = [], []
    for e in exprs:
        if e.startswith("restshred_ts("):
            inner, alias = e[len("restshred_ts("):].rsplit(") AS ", 1)
            plain.append(f"{inner} AS {alias}")
            promoted.append(alias)
        else:
            plain.append(e)
    projected = df.selectExpr(*plain)
    if not promoted:
        return projected
    def convert(c: str) -> str:
        ts = to_utc_instant_sql(c)
        if strict:
            return f"CASE WHEN {c} IS NULL OR {c} = '' OR {ts} IS NOT NULL THEN {ts} ELSE raise_error(concat('not a zoned timestamp: ', {c})) END"
        return ts

    return projected.selectExpr(
        *[f"{convert(_sql_ident(c))} AS {_sql_ident(c)}" if _sql_ident(c) in promoted else _sql_ident(c) for c in projected.columns]
    )


def jsonv_name(keys: list[str]) -> str:
    """Warehouse column name of a key path: joined by '_', upper-cased, '.' and '/' made '_'."""
    return "_".join(keys).upper().replace(".", "_").replace("/", "_")

"""Walk nested JSON records into one row per node, at any depth, on the JVM.

Records are VARIANT values. Each level of containers is expanded with the
``variant_explode`` table function; the walk stops when a level has no containers
left, so it follows the data's real depth. Each level is checkpointed before the
next is derived from it, which computes every level once and cuts the lineage, so
later steps never recompute the records feeding the walk.

Node columns
  path          location with positions: ``jobs[1].tasks[0].n`` ('' is the record); here and in
                ``table_path`` and the anchors, ``key_in_location`` marks dots of the keys themselves
  spath         schema path, array steps as ``[]``: ``jobs[].tasks[].n``
  table_path    path of the table a node belongs to: keys joined by '.', an array
                nested directly in an array adding ``.item``
  depth         steps from the record (a top-level value has depth 1)
  array_steps   array steps on the way to the node
  key, idx      the last step: object key, or array position
  via_index     the node is an array element
  anchor        path of the nearest array element at or above the node ('' = record)
  parent_anchor anchor of the parent (nearest enclosing element strictly above)
  parent_path   path of the parent node
  vtype, kind   Spark type name and JSON kind of the value
  text          scalar as text (NULL for containers and JSON null)
  size          number of members of an object or elements of an array
  shape         one letter per step, ``k`` for a key and ``i`` for a position:
                ``y[2].a.b[0]`` has shape ``kikki``
  rel_keys      object keys from the nearest enclosing element (or record) down
  anchor_table, parent_anchor_table
                table_path of ``anchor`` / ``parent_anchor`` ('' = the record)
  parent_scalar_only
                the parent is an array whose elements are all scalars or nulls
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import key_in_location
from restshred.session import materialize, stored

NODE_COLUMNS = [
    "path", "spath", "table_path", "depth", "array_steps", "key", "idx", "via_index",
    "anchor", "parent_anchor", "parent_path", "vtype", "kind", "text", "size", "shape",
    "rel_keys", "anchor_table", "parent_anchor_table", "parent_scalar_only",
]

_CARRIED = [
    "path", "spath", "table_path", "depth", "array_steps", "via_index", "anchor", "shape",
    "rel_keys", "anchor_table", "scalar_only",
]


# Levels that ``summarize`` opens in one pass; only what nests deeper takes another.
LEVELS_AT_ONCE = 12


def _node_shape(df: DataFrame, value_col: str, keep_value: bool, array_json: bool) -> DataFrame:
    t = F.col("vtype")
    v = F.col(value_col)
    is_obj = t.startswith("OBJECT")
    is_arr = t.startswith("ARRAY")
    out = (
        df.withColumn("vtype", jsonv.variant_type(v))
        .withColumn("kind", jsonv.kind_of(v, t))
        .withColumn("text", jsonv.scalar_text(v, t))
        .withColumn(
            "size",
            F.when(is_arr, F.size(jsonv.as_array(v))).when(is_obj, F.size(F.map_keys(jsonv.as_object(v)))).cast("int"),
        )
    )
    # The array's own type tells typed arrays apart; only mixed arrays are scanned.
    containers = F.exists(jsonv.as_array(v), lambda e: F.schema_of_variant(e).rlike("^(OBJECT|ARRAY)"))
    scalar_only = (
        F.when(t.startswith("ARRAY<OBJECT") | t.startswith("ARRAY<ARRAY"), F.lit(False))
        .when(t == "ARRAY<VARIANT>", ~containers)
        .otherwise(F.lit(True))
    )
    out = out.withColumn("scalar_only", F.when(is_arr, scalar_only).otherwise(F.lit(False)))
    if array_json:
        out = out.withColumn("array_json", F.when(is_arr & (F.col("array_steps") == 0), jsonv.json_text(v)))
    # Only non-empty containers are expanded further; scalars drop their value.
    keep = (is_obj | is_arr) & (F.col("size") > 0)
    if keep_value == "elements":
        out = out.withColumn("value", F.when(F.col("via_index"), v))
    elif keep_value:
        out = out.withColumn("value", v)
    out = out.withColumn("v", F.when(keep, v))
    if value_col != "v":
        out = out.drop(value_col)
    return out


def walk(
    records: DataFrame,
    key_cols: list[str],
    col: str = "rec",
    max_depth: int | None = None,
    keep_value: bool | str = False,
    array_json: bool = False,
) -> DataFrame:
    """Every node below the records in ``col``, one row per node (see module doc).

    ``key_cols`` identify a record and are carried to every node. ``max_depth`` stops
    the walk early (1 = top-level members only). ``keep_value`` keeps each node's
    variant in ``value`` (``"elements"``: array elements only); ``array_json`` adds the JSON text of arrays reached through
    objects only.
    """
    spark = records.sparkSession
    frontier = records.select(
        *key_cols,
        F.lit("").alias("path"),
        F.lit("").alias("spath"),
        F.lit("").alias("table_path"),
        F.lit(0).alias("depth"),
        F.lit(0).alias("array_steps"),
        F.lit(False).alias("via_index"),
        F.lit("").alias("anchor"),
        F.lit("").alias("shape"),
        F.array().cast("array<string>").alias("rel_keys"),
        F.lit("").alias("anchor_table"),
        F.lit(False).alias("scalar_only"),
        F.col(col).alias("v"),
    ).filter(F.col("v").isNotNull())
    levels: list[DataFrame] = []
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        exploded = spark.sql(
            "SELECT f.*, e.pos AS _pos, e.key AS _key, e.value AS _cv "
            "FROM {f} AS f, LATERAL variant_explode(f.v) AS e",
            f=frontier,
        )
        is_idx = F.col("_key").isNull()
        key = F.col("_key")

        def join_key(base, key=key_in_location(F.col("_key"))):
            return F.when(base == "", key).otherwise(F.concat(base, F.lit("."), key))

        child = exploded.select(
            *key_cols,
            F.when(is_idx, F.concat(F.col("path"), F.lit("["), F.col("_pos").cast("string"), F.lit("]")))
            .otherwise(join_key(F.col("path"))).alias("path"),
            F.when(is_idx, F.concat(F.col("spath"), F.lit("[]"))).otherwise(join_key(F.col("spath"), key)).alias("spath"),
            F.when(is_idx & F.col("via_index"), F.concat(F.col("table_path"), F.lit(".item")))
            .when(is_idx, F.col("table_path"))
            .otherwise(join_key(F.col("table_path"))).alias("table_path"),
            (F.col("depth") + 1).alias("depth"),
            (F.col("array_steps") + F.when(is_idx, 1).otherwise(0)).alias("array_steps"),
            key.alias("key"),
            F.when(is_idx, F.col("_pos")).cast("long").alias("idx"),
            is_idx.alias("via_index"),
            F.when(is_idx, F.concat(F.col("path"), F.lit("["), F.col("_pos").cast("string"), F.lit("]")))
            .otherwise(F.col("anchor")).alias("anchor"),
            F.col("anchor").alias("parent_anchor"),
            F.col("path").alias("parent_path"),
            F.concat(F.col("shape"), F.when(is_idx, F.lit("i")).otherwise(F.lit("k"))).alias("shape"),
            F.when(is_idx, F.array().cast("array<string>")).otherwise(F.concat(F.col("rel_keys"), F.array(key))).alias("rel_keys"),
            F.col("anchor_table").alias("parent_anchor_table"),
            F.col("scalar_only").alias("parent_scalar_only"),
            F.col("_cv"),
        )
        child = child.withColumn(
            "anchor_table", F.when(F.col("via_index"), F.col("table_path")).otherwise(F.col("parent_anchor_table"))
        )
        level = materialize(_node_shape(child, "_cv", keep_value, array_json))
        levels.append(level.drop("v", "scalar_only"))
        frontier = level.filter(F.col("v").isNotNull()).select(*key_cols, *_CARRIED, "v")
        if frontier.isEmpty():
            break
    if not levels:
        raise ValueError("walk produced no levels")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def _opened(nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """``nodes`` and the members of those whose value ``v`` is still to be opened."""
    both = nodes.sparkSession.sql(
        "SELECT f.*, _new, e.pos AS _pos, e.key AS _key, e.value AS _cv FROM {f} AS f, "
        "LATERAL explode(IF(f.v IS NULL, array(false), array(false, true))) AS t(_new), "
        "LATERAL variant_explode_outer(IF(_new, f.v, NULL)) AS e WHERE NOT _new OR e.pos IS NOT NULL",
        f=nodes,
    )
    new, is_idx, cv = F.col("_new"), F.col("_key").isNull(), F.col("_cv")
    marked = key_in_location(F.col("_key"))

    def below(base: str, key):
        return F.when(F.col(base) == "", key).otherwise(F.concat(F.col(base), F.lit("."), key))

    # Opening an object or a non-empty array tells what it is; its full type name would take a look at all that is in it.
    vtype = (
        F.when(jsonv.is_object(cv), "OBJECT").when(F.try_variant_get(cv, "$[0]", "variant").isNotNull(), "ARRAY").otherwise(jsonv.variant_type(cv))
    )
    values = {
        "spath": F.when(is_idx, F.concat("spath", F.lit("[]"))).otherwise(below("spath", F.col("_key"))),
        "location": F.when(is_idx, F.concat("location", F.lit("[]"))).otherwise(below("location", marked)),
        "table_path": F.when(~is_idx, below("table_path", marked)).when(F.col("via_index"), F.concat("table_path", F.lit(".item"))).otherwise(F.col("table_path")),
        "depth": F.col("depth") + 1,
        "array_steps": F.col("array_steps") + F.when(is_idx, 1).otherwise(0),
        "via_index": is_idx,
        "counted": F.lit(False),
    }
    members = both.select(
        *key_cols, *[F.when(new, value).otherwise(F.col(name)).alias(name) for name, value in values.items()],
        F.when(new, vtype).alias("_type"), "_new", "_cv", "kind", "text",
    )
    t = F.col("_type")
    return members.select(
        *key_cols, *values, F.when(new, jsonv.kind_of(cv, t)).otherwise(F.col("kind")).alias("kind"),
        F.when(new, jsonv.scalar_text(cv, t)).otherwise(F.col("text")).alias("text"),
        F.when(t.startswith("OBJECT") | t.startswith("ARRAY"), cv).alias("v"),
    )


def summarize(records: DataFrame, key_cols: list[str], by: list, aggregates: list, col: str = "rec", max_depth: int | None = None) -> DataFrame:
    """Groups of the nodes that ``walk`` would list, for reports that need no row per node.

    Many levels are opened in one pass over the records, and the nodes are grouped in the same pass, so that only the
    groups are stored. ``by`` and ``aggregates`` may use ``key_cols``, ``spath``, ``table_path``, ``depth``, ``array_steps``,
    ``via_index``, ``kind`` and ``text`` as in ``walk``, and ``location``, the ``spath`` with marked keys. A record itself
    counts as a node of depth 0 without a kind. Records that nest deeper than one pass opens add rows to a group: add them up.
    """
    start = {"spath": "", "location": "", "table_path": "", "depth": 0, "array_steps": 0, "via_index": False, "counted": False}
    nothing = F.lit(None).cast("string")
    nodes = records.select(*key_cols, *[F.lit(value).alias(name) for name, value in start.items()], nothing.alias("kind"), nothing.alias("text"), F.col(col).alias("v"))
    summary, depth = None, 0
    while True:
        levels = LEVELS_AT_ONCE if max_depth is None else min(LEVELS_AT_ONCE, max_depth - depth)
        for _ in range(levels):
            nodes = _opened(nodes, key_cols)
        depth += levels
        groups = stored(nodes.groupBy(*by, "counted").agg(*aggregates, F.count("v").alias("_unopened")))
        fresh = groups.filter(~F.col("counted")).drop("counted", "_unopened")
        summary = fresh if summary is None else summary.unionByName(fresh)
        if depth == max_depth or not groups.agg(F.sum("_unopened")).first()[0]:
            return summary
        nodes = stored(nodes.filter(F.col("v").isNotNull()).withColumn("counted", F.lit(True)))

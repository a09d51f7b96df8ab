"""Keys, unnesting, flattening and table sets of each endpoint's loaded run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import shown_location
from restshred.operators import pages as P
from restshred.operators import shred as K
from restshred.operators.flatten import flatten_cells, full_name, root_short_name
from restshred.operators.joins import join_small
from restshred.operators.walk import summarize, walk
from restshred.plans.context import Extraction

REC = ["endpoint_id", "request_id", "pos"]
ELEM_COLS = ["endpoint_id", "table_name", "request_id", "pos"]


def _loaded_nodes(x: Extraction, max_depth: int | None = None, **kw) -> DataFrame:
    return walk(x.loaded_records(), REC, max_depth=max_depth, **kw)


def _keyed(x: Extraction, max_depth: int | None = None) -> DataFrame:
    return K.keyed_elements(_loaded_nodes(x, max_depth), x.endpoint_names)


def _elem_pos(c="idx"):
    return F.col(c).cast("long").alias("elem_pos")


def assign_root_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible root key and the root table marker for every loaded record."""
    x = Extraction(spark, tables_dir)
    recs = join_small(x.loaded_records(), x.endpoint_names, "endpoint_id", "left")
    return recs.select(
        "endpoint_id", "request_id", F.col("pos").cast("long").alias("pos"),
        K.root_key(F.col("endpoint_id"), F.col("request_id"), F.col("pos")).alias("root_gid"),
        F.col("E").alias("TABLEPREFIX"),
    )


def assign_nested_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own key and nearest-enclosing-element key of every array element at any depth."""
    x = Extraction(spark, tables_dir)
    return _keyed(x).select(
        "endpoint_id", "request_id", F.col("pos").cast("long").alias("pos"),
        shown_location(F.col("path")).alias("elem_path"), shown_location(F.col("table_path")).alias("table_path"), "gid", "parent_gid",
    )


def _object_rows_of_shape(x: Extraction, shape: str) -> DataFrame:
    keyed = _keyed(x, max_depth=len(shape))
    return keyed.filter((F.col("shape") == shape) & (F.col("kind") == "object"))


def unnest_level1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of top-level arrays ``y[]`` as rows of ``E_Y``."""
    x = Extraction(spark, tables_dir)
    rows = _object_rows_of_shape(x, "ki")
    return rows.select(*ELEM_COLS[:3], F.col("pos").cast("long").alias("pos"), _elem_pos(), "gid", "parent_gid")


def _path_rows(x: Extraction, shape: str) -> DataFrame:
    rows = _object_rows_of_shape(x, shape)
    return rows.select(*ELEM_COLS[:3], F.col("pos").cast("long").alias("pos"), shown_location(F.col("path")).alias("elem_path"), "gid", "parent_gid")


def unnest_level2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of ``y[].a[]`` linked to their ``y`` element."""
    return _path_rows(Extraction(spark, tables_dir), "kiki")


def unnest_level3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of ``y[].a[].c[]`` linked to their ``a`` element."""
    return _path_rows(Extraction(spark, tables_dir), "kikiki")


def unnest_through_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of ``y[].a.b[]`` (``a`` an object) linked to their ``y`` element."""
    return _path_rows(Extraction(spark, tables_dir), "kikki")


def unnest_through_object_level2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of ``y[].a.b[].d[]`` linked to their ``b`` element."""
    return _path_rows(Extraction(spark, tables_dir), "kikkiki")


def _scalar_rows(x: Extraction, shape: str) -> DataFrame:
    keyed = _keyed(x, max_depth=len(shape))
    rows = keyed.filter((F.col("shape") == shape) & F.col("parent_scalar_only"))
    return rows.select(*ELEM_COLS[:3], F.col("pos").cast("long").alias("pos"), _elem_pos(), F.col("text").alias("value"))


def unnest_scalar_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of top-level arrays of scalars, nulls and repeats kept."""
    return _scalar_rows(Extraction(spark, tables_dir, numbers_as_written=True), "ki")


def unnest_object_scalar_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of scalar arrays ``y.z[]`` held in top-level objects."""
    return _scalar_rows(Extraction(spark, tables_dir, numbers_as_written=True), "kki")


def flatten_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-table cells: ``a``, ``a_b``, ``b_c`` naming, full paths where names clash."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    nodes = _loaded_nodes(x, 3).filter(F.col("array_steps") == 0)
    cells = flatten_cells(nodes, ["endpoint_id"], 3, root_short_name)
    return cells.select("endpoint_id", "request_id", F.col("pos").cast("long").alias("pos"), "column_name", F.col("text").alias("value"))


def flatten_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of object elements of top-level arrays: own scalars and one object level."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    nodes = _loaded_nodes(x, 4).filter(F.regexp_replace("shape", "k+$", "") == "ki").filter(F.size("rel_keys") >= 1)
    nodes = nodes.withColumn("array_key", F.regexp_extract("anchor", r"^(.*)\[[0-9]+\]$", 1))
    cells = flatten_cells(nodes, ["endpoint_id", "array_key"], 2, full_name)
    return cells.select(
        "endpoint_id", "request_id", F.col("pos").cast("long").alias("pos"), shown_location(F.col("array_key")).alias("array_key"),
        F.regexp_extract("anchor", r"\[([0-9]+)\]$", 1).cast("long").alias("elem_pos"),
        "column_name", F.col("text").alias("value"),
    )


def flatten_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scalar reached through objects, full path names; arrays as JSON text cells."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    nodes = walk(x.loaded_records(), REC, array_json=True).filter(F.col("array_steps") == 0)
    name = F.array_join("rel_keys", "_")
    leaves = nodes.filter(F.col("kind").isin("string", "integer", "number", "boolean", "array")).select(
        *REC, name.alias("column_name"), F.array_join("rel_keys", "\u0000").alias("_p"),
        F.when(F.col("kind") == "array", F.col("array_json")).otherwise(F.col("text")).alias("value"),
    )
    clashes = leaves.groupBy("endpoint_id", "column_name").agg(F.count_distinct("_p").alias("n")).filter(F.col("n") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"flattened paths collide: {[tuple(r) for r in clashes]}")
    return leaves.select("endpoint_id", "request_id", F.col("pos").cast("long").alias("pos"), "column_name", "value")


def table_counts(x: Extraction, records: DataFrame, keyed: DataFrame) -> DataFrame:
    """Row count per table (root and every child path) and its parent table."""
    roots = join_small(records, x.endpoint_names, "endpoint_id", "left").groupBy("endpoint_id", F.col("E").alias("table_name")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("parent_table", F.lit(None).cast("string"))
    children = keyed.groupBy("endpoint_id", "table_name").agg(
        F.first("parent_table").alias("parent_table"), F.count(F.lit(1)).alias("row_count")
    )
    return roots.unionByName(children).select("endpoint_id", "table_name", "parent_table", "row_count")


def shred_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table set of every loaded run: the root table and one table per array path, with row counts."""
    x = Extraction(spark, tables_dir)
    keyed = _keyed(x)
    K.assert_unique_table_names(keyed)
    return table_counts(x, x.loaded_records(), keyed)


# Array shapes of the classic profile: (shape, object elements only, parent shape).
CLASSIC_SHAPES = (
    ("ki", False, ""),
    ("kiki", True, "ki"),
    ("kikiki", True, "kiki"),
    ("kikki", True, "ki"),
    ("kikkiki", True, "kikki"),
)


def shred_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table set under the classic profile: only its six array shapes, object elements below the first level."""
    x = Extraction(spark, tables_dir)
    keyed = _keyed(x, max_depth=7)
    parts = []
    for shape, objects_only, _parent in CLASSIC_SHAPES:
        rows = keyed.filter(F.col("shape") == shape)
        rows = rows.filter(F.col("kind") == "object") if objects_only else rows.filter(F.col("kind") != "array")
        parts.append(rows)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return table_counts(x, x.loaded_records(), rows)


def shred_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys unique, parents present and row counts per shredded table."""
    x = Extraction(spark, tables_dir)
    recs = join_small(x.loaded_records(), x.endpoint_names, "endpoint_id", "left")
    roots = recs.select(
        "endpoint_id", F.col("E").alias("table_name"),
        K.root_key(F.col("endpoint_id"), F.col("request_id"), F.col("pos")).alias("gid"),
        F.lit(None).cast("string").alias("parent_gid"), F.lit(None).cast("string").alias("parent_table"),
    )
    elems = _keyed(x).select("endpoint_id", "table_name", "gid", "parent_gid", "parent_table")
    rows = roots.unionByName(elems)
    parents = rows.select("endpoint_id", F.col("table_name").alias("parent_table"), F.col("gid").alias("parent_gid"))
    orphans = elems.join(parents, ["endpoint_id", "parent_table", "parent_gid"], "left_anti").groupBy("endpoint_id", "table_name").agg(
        F.count(F.lit(1)).alias("orphans")
    )
    per_table = rows.groupBy("endpoint_id", "table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("gid").alias("distinct_keys")
    )
    return per_table.join(orphans, ["endpoint_id", "table_name"], "left").select(
        "endpoint_id", "table_name", "rows", "distinct_keys", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans")
    )


def run_table_counts(x: Extraction, records: DataFrame) -> DataFrame:
    """Rows of every table that each run's object ``records`` give when the run is shredded alone."""
    run = ["endpoint_id", "run_id"]
    place = [F.when(F.col("via_index"), F.col("table_path")).alias("table_path"), (F.col("depth") == 0).alias("is_record")]
    counts = summarize(records, run, [*run, *place], [F.count(F.lit(1)).alias("n")]).filter(F.col("is_record") | F.col("table_path").isNotNull())
    table = F.when(F.col("is_record"), F.col("E")).otherwise(K.child_table_name(F.col("E"), F.col("table_path")))
    return join_small(counts, x.endpoint_names, "endpoint_id", "left").groupBy(*run, table.alias("table_name")).agg(F.sum("n").alias("records"))


def stale_table_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables earlier completed runs produced that the loaded run no longer has."""
    x = Extraction(spark, tables_dir)
    complete = x.runs.filter(F.col("status") == "complete").select("run_id", "started_at")
    recs = join_small(x.records().filter(jsonv.is_object(F.col("rec"))), complete.select("run_id"), "run_id", "left_semi")
    produced = run_table_counts(x, recs).drop("records").join(complete, "run_id")
    order = F.struct("started_at", "run_id")
    loaded = produced.groupBy("endpoint_id").agg(F.max_by("run_id", order).alias("loaded_run_id"))
    in_loaded = produced.join(loaded, "endpoint_id").filter(F.col("run_id") == F.col("loaded_run_id")).select("endpoint_id", "table_name")
    earlier = produced.join(loaded, "endpoint_id").filter(F.col("run_id") != F.col("loaded_run_id"))
    return (
        earlier.join(in_loaded, ["endpoint_id", "table_name"], "left_anti")
        .groupBy("endpoint_id", "table_name")
        .agg(F.max_by("run_id", order).alias("last_run_id"))
    )


def order_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and exact gross line value per order status, from order documents."""
    x = Extraction(spark, tables_dir)
    recs = join_small(x.loaded_records(), x.endpoint_names, "endpoint_id", "left").filter(
        F.col("endpoint_path").startswith("v1/orders")
    )
    orders = P.business_records(recs)
    st = F.try_variant_get(F.col("biz"), "$.status", "variant")
    status = F.when(
        jsonv.variant_type(st) == "STRING",
        F.lower(F.regexp_replace(F.try_variant_get(st, "$", "string"), r"^\s+|\s+$", "")),
    ).otherwise(F.lit("unknown"))
    lines = F.try_variant_get(F.col("biz"), "$.lines", "array<variant>")
    with_lines = orders.select(status.alias("status"), F.coalesce(lines, F.array().cast("array<variant>")).alias("lines"))

    def gross_of(ln):
        g = F.try_variant_get(ln, "$.price.gross", "variant")
        numeric = F.schema_of_variant(g).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(numeric, F.try_variant_get(g, "$", "decimal(38,10)"))

    per_order = with_lines.select(
        "status", F.size("lines").alias("n_lines"),
        F.aggregate(F.transform("lines", gross_of), F.lit(0).cast("decimal(38,10)"), lambda acc, g: (acc + F.coalesce(g, F.lit(0).cast("decimal(38,10)"))).cast("decimal(38,10)")).alias("gross"),
    )
    return per_order.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n_lines").cast("long").alias("lines"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
    )


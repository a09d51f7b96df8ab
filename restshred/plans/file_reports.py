"""Landed JSON files, exported CSV files and bundle publication."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.operators import bundle as B
from restshred.operators.tables import distinct_names
from restshred.operators.walk import walk
from restshred.session import materialize, output_root, scratch_folder, stored
from restshred.sources import landed as LF
from restshred.sources.csv_text import csv_cells, csv_values
from restshred.sources.tables import read_table

FILE_KEY = ["path", "modified_at"]


def parse_records(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per landed file: whether it is strict JSON, its records and decoded string elements."""
    files = read_table(spark, tables_dir, "landed_files")
    distinct = files.withColumn("_h", F.sha2("content", 256)).dropDuplicates(["path", "modified_at", "_h"]).drop("_h")
    dec = LF.decode_files(distinct)
    target = quarantine_dir or f"{output_root(spark)}/quarantine/landed_files"
    dec.filter(~F.col("parsed")).select("path", "modified_at", "size_bytes").write.mode("overwrite").parquet(target)
    t = jsonv.variant_type(F.col("v"))
    arr = jsonv.as_array(F.col("v"))
    decodable = F.filter(
        arr, lambda e: (F.schema_of_variant(e) == "STRING") & jsonv.parse(F.try_variant_get(e, "$", "string")).isNotNull()
    )
    return dec.select(
        "path", "modified_at", "parsed",
        F.when(F.col("parsed"), F.when(t.startswith("ARRAY"), F.size(arr)).otherwise(1)).cast("long").alias("n_records"),
        F.when(F.col("parsed"), F.when(t.startswith("ARRAY"), F.size(decodable)).otherwise(0)).cast("long").alias("n_decoded"),
    )


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = LF.json_files(read_table(spark, tables_dir, "landed_files"))
    return LF.file_records(LF.decode_files(files))


def read_landed_json(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Records of every landed JSON file, remembering the file each came from."""
    files = LF.json_files(read_table(spark, tables_dir, "landed_files"))
    dec = LF.decode_files(files)
    target = quarantine_dir or f"{output_root(spark)}/quarantine/landed_json"
    dec.filter(~F.col("parsed")).select("path", "modified_at", "size_bytes").write.mode("overwrite").parquet(target)
    recs = LF.file_records(dec)
    return recs.select("path", "modified_at", F.col("pos").cast("long").alias("pos"), "record_type", "n_keys")


def _endpoint_of(path_col: str = "path"):
    return F.split(F.col(path_col), "/")[2]


def union_drifting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the by-name union of each endpoint folder's landed records."""
    recs = landed_records(spark, tables_dir).withColumn("endpoint", _endpoint_of()).withColumnRenamed("path", "file")
    keys = ["endpoint", "file", "modified_at", "pos"]
    top = walk(recs.filter(F.col("record_type") == "object").select(*keys, "rec"), keys, max_depth=1)
    present = top.filter(F.col("kind") != "null").groupBy("endpoint", F.col("key").alias("field")).agg(F.count(F.lit(1)).alias("present"))
    fields = top.select("endpoint", F.col("key").alias("field")).distinct()
    counts = recs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("records"))
    return fields.join(counts, "endpoint").join(present, ["endpoint", "field"], "left").select(
        "endpoint", "field", "records", F.coalesce("present", F.lit(0)).cast("long").alias("present")
    )


def landed_union_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load one table per endpoint folder: all landed records unioned by field name.

    Records with a top-level ``data`` array are replaced by its elements. Every field
    becomes a text column (JSON text for nested values); names differing only in
    case get a numeric suffix so both survive in case-insensitive catalogs.
    """
    recs = landed_records(spark, tables_dir).withColumn("endpoint", _endpoint_of())
    data = F.try_variant_get(F.col("rec"), "$.data", "array<variant>")
    unwrapped = recs.select(
        "endpoint", "path", "modified_at", "pos", F.posexplode(F.when(data.isNotNull(), data).otherwise(F.array("rec"))).alias("epos", "row")
    )
    unwrapped = materialize(unwrapped)
    keys = ["endpoint", "file", "modified_at", "pos", "epos"]
    objects = unwrapped.withColumnRenamed("path", "file").filter(jsonv.variant_type(F.col("row")).startswith("OBJECT"))
    fields = walk(objects.select(*keys, "row"), keys, col="row", max_depth=1).select("endpoint", "key").distinct()
    field_rows = fields.collect()
    root = out_dir or f"{output_root(spark)}/landed_tables"
    by_endpoint: dict[str, list[str]] = {}
    for r in field_rows:
        by_endpoint.setdefault(r.endpoint, []).append(r.key)
    endpoints = [r.endpoint for r in unwrapped.select("endpoint").distinct().collect()]
    for ep in endpoints:
        cols, seen = [], {}
        for k in sorted(by_endpoint.get(ep, [])):
            name = k.upper()
            seen[name] = seen.get(name, 0) + 1
            alias = k if seen[name] == 1 else f"{k}_{seen[name]}"
            cols.append(F.try_variant_get(F.col("row"), jsonv.key_path(k), "string").alias(alias))
        table = unwrapped.filter(F.col("endpoint") == ep).select("path", "modified_at", "pos", "epos", *cols)
        table.write.mode("overwrite").parquet(f"{root}/{ep.upper()}")
    counts = unwrapped.groupBy("endpoint").agg(F.count(F.lit(1)).alias("row_count"))
    ncols = fields.groupBy("endpoint").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    return counts.join(ncols, "endpoint", "left").select(
        "endpoint", "row_count", F.coalesce("column_count", F.lit(0)).cast("int").alias("column_count")
    )


def _csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "csv_exports")
    return files.withColumn("table_name", F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.csv$", ""))


def read_csv_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every exported CSV file, as text, honoring quotes and line breaks."""
    files = _csv_files(spark, tables_dir)
    cells = csv_cells(files.select("path", "table_name", "content"), ["path", "table_name"])
    return cells.select("path", "table_name", "row_no", "column_name", "value")


def narrow_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type of every column of every exported CSV table."""
    cells = read_csv_tables(spark, tables_dir)
    return B.narrow_types(cells, ["path"])


def parse_storage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and bundle keys of the object store split into customer, API, area and table."""
    objs = read_table(spark, tables_dir, "storage_objects").select("key")
    return B.parse_storage_paths(objs).select("key", "customer", "api", "area", "table_name")


def stale_bundles(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per customer and API: newest bundle and whether it must be rebuilt."""
    objs = read_table(spark, tables_dir, "storage_objects").select("key", "modified_at")
    return B.stale_bundles(B.parse_storage_paths(objs), as_of)


BUNDLE_FOLDERS = ["_customer", "_api", "_area", "_table"]
WRITE_THREADS = 8
# Making a table's folder and file takes longer than writing its few rows, so that many tables at most fall to one task.
TABLES_PER_TASK = 16


def bundle_table_folder(root: str, customer: str, api: str, table_name: str) -> str:
    """Where the typed table of one CSV export lies."""
    values = zip(BUNDLE_FOLDERS, (customer, api, "total", table_name))
    # Spark writes these characters of a partition's value as their codes.
    return "/".join([root, *[f"{c}=" + re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v) for c, v in values]])


def publish_bundle(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Rebuild stale bundles as typed Parquet tables and publish their manifest last.

    Tables with the same columns and types are written by one job, each to its own folder below its customer, API and
    ``total`` (see ``bundle_table_folder``), so the number of jobs follows from the number of different layouts, not of
    files. The tables of a layout are dealt out to tasks. The manifest is written after every table and is what the job returns.
    """
    root = out_dir or f"{output_root(spark)}/bundles"
    stale = stale_bundles(spark, tables_dir, as_of).filter(F.col("rebuild")).select("customer", "api")
    files = _csv_files(spark, tables_dir)
    seg = F.split("path", "/")
    files = files.filter((F.size(seg) == 4) & (seg[2] == "endpoints")).withColumn("customer", seg[0]).withColumn("api", seg[1])
    chosen = files.join(stale, ["customer", "api"], "left_semi").select("customer", "api", "path", "table_name", "content")
    keys = ["customer", "api", "path", "table_name"]
    values = stored(csv_values(chosen, keys))
    header = values.filter(F.col("rec") == 0).select(*keys, "col_no", F.col("value").alias("column_name"))
    body = values.filter(F.col("rec") > 0)
    types = B.narrow_types(body.join(header, [*keys, "col_no"], "left").select(*keys, "column_name", "value"), keys)
    column = F.struct("col_no", "column_name", F.coalesce("type", F.lit("STRING")).alias("type"))
    layouts = header.join(types, [*keys, "column_name"], "left").groupBy(*keys).agg(F.sort_array(F.collect_list(column)).alias("layout"))
    records = body.groupBy(*keys, "rec").agg(F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("cells"))
    counts = body.groupBy(*keys).agg(F.count_distinct("rec").alias("row_count"))
    tables = stored(layouts.join(counts, keys, "left").fillna(0, "row_count").withColumn("layout_id", F.sha2(F.to_json("layout"), 256)))
    rows_dir = scratch_folder(spark)
    records.join(tables.select(*keys, "layout_id"), keys).hint("rebalance", "layout_id").write.partitionBy("layout_id").parquet(rows_dir)
    rows_schema = "customer string, api string, table_name string, cells map<int,string>"

    def columns(layout: list) -> list[Column]:
        names = distinct_names([c.column_name or f"_c{c.col_no}" for c in layout], set(BUNDLE_FOLDERS))
        return [B.typed_value(F.element_at("cells", F.lit(c.col_no)), c.type).alias(name) for c, name in zip(layout, names)]

    def publish(rows: DataFrame, table_name: Column, cells: list[Column]) -> None:
        folders = [c.alias(name) for c, name in zip((F.col("customer"), F.col("api"), F.lit("total"), table_name), BUNDLE_FOLDERS)]
        rows.select(*cells, *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*BUNDLE_FOLDERS).parquet(root)

    def write_layout(r) -> None:
        rows = spark.read.schema(rows_schema).parquet(f"{rows_dir}/layout_id={r.layout_id}")
        if r.tables > TABLES_PER_TASK:
            rows = rows.repartition(-(-r.tables // TABLES_PER_TASK), "customer", "api", "table_name")
        publish(rows, F.col("table_name"), columns(r.layout))

    def write_empty(r) -> None:
        nothing = spark.createDataFrame([], rows_schema).select(*columns(r.layout))
        nothing.write.mode("overwrite").parquet(bundle_table_folder(root, r.customer, r.api, r.table_name))

    filled = tables.filter("row_count > 0").groupBy("layout_id").agg(F.first("layout").alias("layout"), F.count(F.lit(1)).alias("tables"))
    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        list(pool.map(write_layout, filled.orderBy(F.desc("tables")).collect()))
        list(pool.map(write_empty, tables.filter("row_count = 0").collect()))
    # A group without any export gets an empty bundle.
    publish(stale.join(tables, ["customer", "api"], "left_anti"), F.lit("_tables"), [F.lit(0).alias("tables")])
    out = tables.select("customer", "api", "table_name", F.col("row_count").cast("long").alias("row_count"), F.size("layout").alias("column_count"))
    out.write.mode("overwrite").parquet(f"{root}/_manifest")
    return spark.read.parquet(f"{root}/_manifest")


def bundle_refresh_run(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole bundle refresh: list the store, pick stale groups, publish typed bundles."""
    return publish_bundle(spark, tables_dir, as_of, out_dir)


# The store-listing jobs stated as DuckDB SQL (tables registered as views under their names).

STORAGE_PATHS_SQL = """
SELECT key, s[1] AS customer, s[2] AS api, s[3] AS area,
       CASE WHEN s[3] = 'endpoints' THEN replace(s[4], '.csv', '') END AS table_name
FROM (SELECT key, string_split(key, '/') AS s FROM storage_objects)
WHERE len(s) >= 4 AND s[3] IN ('endpoints', 'total') AND s[len(s)] <> ''
  AND NOT list_bool_or(list_transform(s, lambda x: starts_with(x, 'od_') OR starts_with(x, 'arrays_')))
"""

STALE_BUNDLES_SQL = """
WITH p AS (
  SELECT s[1] AS customer, s[2] AS api, s[3] AS area, modified_at
  FROM (SELECT modified_at, string_split(key, '/') AS s FROM storage_objects)
  WHERE len(s) >= 4 AND s[3] IN ('endpoints', 'total') AND s[len(s)] <> ''
    AND NOT list_bool_or(list_transform(s, lambda x: starts_with(x, 'od_') OR starts_with(x, 'arrays_'))))
SELECT customer, api, max(modified_at) FILTER (WHERE area = 'total') AS bundle_modified_at,
       coalesce(min(modified_at) FILTER (WHERE area = 'total') <= TIMESTAMPTZ '2026-07-03 00:00:00+00', true) AS rebuild
FROM p GROUP BY customer, api
"""

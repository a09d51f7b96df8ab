"""Schema and content profiles of delivered records, computed from the JSON walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import shown_location, warehouse_name
from restshred.functions.timestamps import is_zoned_timestamp, to_utc_instant
from restshred.operators import pages as P
from restshred.operators.flatten import flatten_cells, root_short_name
from restshred.operators.joins import join_small
from restshred.operators.paging import prefix_sums
from restshred.operators.walk import summarize, walk
from restshred.plans.context import Extraction
from restshred.session import output_root, stored

REC = ["endpoint_id", "request_id", "pos"]


def _object_records(x: Extraction) -> DataFrame:
    return x.records().filter(jsonv.is_object(F.col("rec")))


def infer_endpoint_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path of every endpoint's records with the JSON kinds seen there."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    kinds = summarize(_object_records(x), ["endpoint_id"], ["endpoint_id", F.col("spath").alias("path"), "kind"], [F.count(F.lit(1)).alias("n")])
    return kinds.filter(F.col("kind").isNotNull()).groupBy("endpoint_id", "path").agg(
        F.array_sort(F.collect_set("kind")).alias("types"), F.sum("n").alias("present")
    )


def discover_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty array paths of the loaded runs with their element counts."""
    x = Extraction(spark, tables_dir)
    nodes = walk(x.loaded_records(), REC)
    arrays = nodes.filter((F.col("kind") == "array") & (F.col("size") > 0))
    return arrays.groupBy("endpoint_id", F.concat(F.col("spath"), F.lit("[]")).alias("path")).agg(
        F.sum("size").cast("long").alias("elements"),
        F.max("size").cast("long").alias("max_size"),
    )


def schema_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deeply each endpoint's records nest."""
    x = Extraction(spark, tables_dir)
    arrays_on_path = F.col("array_steps") + F.when(F.col("kind") == "array", 1).otherwise(0)
    found = summarize(_object_records(x), REC, REC, [F.max("depth").alias("d"), F.max(arrays_on_path).alias("a")])
    per_record = found.groupBy(*REC).agg(F.max("d").alias("d"), F.max("a").alias("a"))
    return per_record.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("d").cast("int").alias("max_depth"),
        F.count(F.when(F.col("d") > 4, 1)).alias("deep_records"),
        F.max("a").cast("int").alias("array_levels"),
    )


def _top_level(records: DataFrame, col: str, keys: list[str]) -> DataFrame:
    return walk(records, keys, col=col, max_depth=1)


def type_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields whose non-null values come in more than one JSON kind."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    biz = P.business_records(_object_records(x))
    by = ["endpoint_id", F.col("spath").alias("field"), "kind"]
    kinds = summarize(biz, ["endpoint_id"], by, [F.count(F.lit(1)).alias("n")], col="biz", max_depth=1).filter(F.col("kind") != "null")
    return (
        kinds.groupBy("endpoint_id", "field")
        .agg(F.array_sort(F.collect_set("kind")).alias("types"), F.sum("n").alias("cells"))
        .filter(F.size("types") >= 2)
    )


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse column name of each scalar top-level field, with collisions flagged."""
    x = Extraction(spark, tables_dir)
    nodes = _top_level(x.loaded_records(), "rec", REC)
    fields = nodes.filter(~F.col("kind").isin("object", "array")).select("endpoint_id", F.col("key").alias("field")).distinct()
    named = fields.withColumn("name", warehouse_name(F.col("field")))
    w = Window.partitionBy("endpoint_id", "name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def root_id_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields that are always present, scalar and unique in the loaded run."""
    x = Extraction(spark, tables_dir)
    recs = x.loaded_records()
    nodes = _top_level(recs, "rec", REC)
    scalar = F.col("kind").isin("string", "integer", "number", "boolean")
    value_key = F.when(scalar, F.concat(F.when(F.col("kind") == "string", "s:").otherwise("j:"), F.col("text")))
    per_field = nodes.groupBy("endpoint_id", F.col("key").alias("field")).agg(
        F.count(value_key).alias("filled"), F.count_distinct(value_key).alias("distinct")
    )
    counts = recs.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("records"))
    out = per_field.join(counts, "endpoint_id")
    return out.select(
        "endpoint_id", "field", "records", "filled", "distinct",
        ((F.col("filled") == F.col("records")) & (F.col("distinct") == F.col("filled"))).alias("candidate"),
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields gained and lost by each completed run against the previous one."""
    x = Extraction(spark, tables_dir)
    complete = x.runs.filter(F.col("status") == "complete").select("run_id", "started_at")
    recs = join_small(_object_records(x), complete.select("run_id"), "run_id", "left_semi")
    run = ["endpoint_id", "run_id"]
    keys = summarize(recs, run, [*run, F.when(F.col("depth") == 1, F.col("spath")).alias("key")], [], max_depth=1)
    per_run = keys.groupBy(*run).agg(F.collect_set("key").alias("fields")).join(complete, "run_id")
    w = Window.partitionBy("endpoint_id").orderBy("started_at", "run_id")
    cur = F.col("fields")
    prev = F.lag(cur).over(w)
    seq = per_run.select("endpoint_id", "run_id", F.lag("run_id").over(w).alias("prev_run_id"), cur.alias("cur"), prev.alias("prev"))
    return seq.filter(F.col("prev_run_id").isNotNull()).select(
        "endpoint_id", "run_id", "prev_run_id",
        F.array_sort(F.array_except("cur", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "cur")).alias("removed"),
    )


def approx_field_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per endpoint and top-level scalar field (HyperLogLog++)."""
    x = Extraction(spark, tables_dir)
    biz = P.business_records(_object_records(x))
    # Objects, lists and nulls have no text.
    json_value = F.when(F.col("kind") == "string", F.to_json(F.array("text"))).otherwise(F.col("text"))
    counts = [F.count("text").alias("non_null"), F.approx_count_distinct(json_value, rsd).alias("approx_distinct")]
    fields = summarize(biz, ["endpoint_id"], ["endpoint_id", "depth", F.col("spath").alias("field")], counts, col="biz", max_depth=1)
    return fields.filter((F.col("depth") == 1) & (F.col("non_null") > 0)).drop("depth")


def identified_records(x: Extraction, complete_only: bool = True) -> DataFrame:
    """Business records in ``biz`` with their natural ``record_id``, null where a record has none."""
    recs = _object_records(x)
    if complete_only:
        complete = x.runs.filter(F.col("status") == "complete").select("run_id", "started_at")
        recs = join_small(recs, complete, "run_id", "inner")
    biz = P.business_records(recs)
    biz = join_small(biz, x.endpoint_names, "endpoint_id", "left")
    field = P.record_id_field(F.col("endpoint_path"))
    value = F.coalesce(*[F.when(field == name, F.try_variant_get("biz", F.lit(jsonv.key_path(name)), "variant")) for _, name in P.RECORD_ID_FIELDS])
    text = F.transform(F.array(value), lambda v: jsonv.scalar_text(v, jsonv.variant_type(v)))
    return biz.withColumn("record_id", F.get(text, F.lit(0)))


def approx_distinct_record_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct record ids delivered by each endpoint's completed runs."""
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    ids = identified_records(x).filter(F.col("record_id").isNotNull())
    return ids.groupBy("endpoint_id").agg(F.approx_count_distinct("record_id", rsd).alias("approx_ids"))


def merge_latest_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest version of every record per endpoint and record id over all completed runs.

    The winner is chosen with ``max_by`` on (started_at, run_id, page_no, pos,
    elem_pos), a partial aggregation, so a very hot id never lands whole in one
    task. Records without a scalar id are written to a quarantine folder; the
    current table is rewritten by id, so re-applying runs changes nothing.
    """
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    record = F.when(F.col("record_id").isNull(), jsonv.json_text(F.col("biz"))).alias("record")
    # The pages are parsed once for both tables.
    ids = stored(identified_records(x).select(*REC, "elem_pos", "run_id", "started_at", "page_no", "record_id", record))
    order = F.struct("started_at", "run_id", "page_no", "pos", F.coalesce("elem_pos", F.lit(-1)))
    winner = F.struct("run_id", "request_id", "pos", "elem_pos")
    current = ids.filter(F.col("record_id").isNotNull()).groupBy("endpoint_id", "record_id").agg(
        F.max_by(winner, order).alias("w")
    ).select("endpoint_id", "record_id", "w.run_id", "w.request_id", F.col("w.pos").cast("long").alias("pos"), "w.elem_pos")
    root = out_dir or output_root(spark)
    ids.filter(F.col("record_id").isNull()).select(
        "endpoint_id", "run_id", "request_id", "pos", "elem_pos", "record"
    ).write.mode("overwrite").parquet(f"{root}/quarantine/records_without_id")
    current.write.mode("overwrite").partitionBy("endpoint_id").parquet(f"{root}/current_records")
    return spark.read.parquet(f"{root}/current_records").select(
        "endpoint_id", "record_id", "run_id", "request_id", "pos", "elem_pos"
    )


def _sampled(recs: DataFrame, sample: int | None) -> DataFrame:
    """The first ``sample`` records per endpoint by (page_no, pos).

    Records are counted per page; a distributed prefix sum over the pages, in
    (endpoint, page_no) order, gives each page the number of records before it within
    its endpoint, so the cut never ranks a whole endpoint in one task.
    """
    if sample is None:
        return recs
    per_page = recs.groupBy("endpoint_id", "page_no").agg(F.count(F.lit(1)).alias("n"))
    summed = prefix_sums(per_page, [F.col("endpoint_id"), F.col("page_no")], "n")
    start = summed.groupBy("endpoint_id").agg(F.min("before").alias("_start"))
    before = summed.join(start, "endpoint_id").select(
        "endpoint_id", "page_no", (F.col("before") - F.col("_start")).alias("before")
    ).filter(F.col("before") < sample)
    kept = join_small(recs, before, ["endpoint_id", "page_no"], "inner")
    rank_in_page = F.row_number().over(Window.partitionBy("endpoint_id", "page_no").orderBy("pos"))
    return kept.withColumn("_r", rank_in_page).filter(F.col("before") + F.col("_r") <= sample).drop("_r", "before")


def root_cells(records: DataFrame, col: str = "rec") -> DataFrame:
    """flatten_root cells of object records: (endpoint_id, request_id, pos, column_name, text, kind)."""
    nodes = walk(records, REC, col=col, max_depth=3).filter(F.col("array_steps") == 0)
    return flatten_cells(nodes, ["endpoint_id"], 3, root_short_name).select(*REC, "column_name", "text", "kind")


def detect_timestamp_columns(spark: SparkSession, tables_dir: str, sample: int | None = None) -> DataFrame:
    """Root columns holding zoned ISO-8601 timestamps, with match counts."""
    x = Extraction(spark, tables_dir)
    recs = _sampled(x.loaded_records(), sample)
    cells = root_cells(recs).filter(F.col("kind") == "string")
    return cells.groupBy("endpoint_id", "column_name").agg(
        F.count(F.lit(1)).alias("string_cells"),
        F.count(F.when(is_zoned_timestamp(F.col("text")), 1)).alias("matched"),
    ).withColumn("flagged", F.col("matched") > 0)


def promote_timestamps(spark: SparkSession, tables_dir: str, on_error: str = "null") -> DataFrame:
    """UTC instants for every string cell of each flagged column.

    ``on_error='null'`` nulls values that do not match; ``'raise'`` fails the job on
    the first non-matching, non-empty value, as the loaders did.
    """
    x = Extraction(spark, tables_dir)
    cells = root_cells(x.loaded_records()).filter(F.col("kind") == "string")
    matched = is_zoned_timestamp(F.col("text"))
    flags = cells.groupBy("endpoint_id", "column_name").agg(F.max(matched.cast("int")).alias("_m")).filter(F.col("_m") == 1)
    out = cells.join(flags.drop("_m"), ["endpoint_id", "column_name"], "left_semi").select(
        *REC, "column_name", to_utc_instant(F.col("text")).alias("ts"), matched.alias("matched"), "text"
    )
    if on_error == "raise":
        failed = F.raise_error(F.lit("value is not a zoned ISO-8601 timestamp"))
        out = out.withColumn("ts", F.when(F.col("matched") | (F.col("text") == ""), F.col("ts")).otherwise(failed))
    return out.drop("text")


def element_cells(nodes: DataFrame, anchor_shape: str) -> DataFrame:
    """Child-table cells of object elements whose position has shape ``anchor_shape``
    (``ki`` for ``y[]``, ``kiki`` for ``y[].a[]``): own scalars and one nested object level."""
    at_shape = nodes.filter(F.regexp_replace("shape", "k+$", "") == anchor_shape).filter(F.size("rel_keys") >= 1)
    return flatten_cells(at_shape, ["endpoint_id", "anchor_table"], 2).select(
        *REC, "anchor", "anchor_table", "column_name", "text", "kind"
    )


def booleans_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean cells of root, first- and second-level child tables as 'true'/'false' text."""
    x = Extraction(spark, tables_dir)
    nodes = walk(x.loaded_records(), REC, max_depth=6)
    root = flatten_cells(nodes.filter(F.col("array_steps") == 0), ["endpoint_id"], 3, root_short_name).select(
        *REC, F.lit("").alias("elem_path"), "column_name", "text", "kind"
    )
    children = [
        element_cells(nodes, shape).select(*REC, shown_location(F.col("anchor")).alias("elem_path"), "column_name", "text", "kind")
        for shape in ("ki", "kiki")
    ]
    cells = root.unionByName(children[0]).unionByName(children[1])
    return cells.filter(F.col("kind") == "boolean").select(*REC, "elem_path", "column_name", F.col("text").alias("value"))

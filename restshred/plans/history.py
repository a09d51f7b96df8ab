"""History of every record: each version with the time from which and until which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.plans.context import Extraction
from restshred.plans.schema_reports import identified_records
from restshred.session import output_root, stored

RECORD = ["endpoint_id", "record_id"]
PLACE = ["request_id", "pos", "_elem"]


def stretches(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Longest stretches of consecutive runs in which a record's ``digest`` stays the same.

    ``versions`` has one row per record and run, ``runs`` numbers each endpoint's runs without gaps (``run_no``). A run
    that lacks a record ends its stretch. Each row keeps the other columns of ``versions`` of the stretch's first run.
    """
    in_order = Window.partitionBy(*RECORD).orderBy("run_no")
    numbered = versions.join(runs.select("endpoint_id", "run_id", "run_no"), ["endpoint_id", "run_id"])
    before = F.lag(F.struct("run_no", "digest")).over(in_order)
    goes_on = F.coalesce(before == F.struct((F.col("run_no") - 1).alias("run_no"), "digest"), F.lit(False))
    marked = numbered.withColumn("_no", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_order))
    first = F.struct(*[c for c in numbered.columns if c not in RECORD])
    held = marked.groupBy(*RECORD, "_no").agg(F.min_by(first, "run_no").alias("first"), F.max("run_no").alias("last_no"))
    return held.select(*RECORD, "first.*", "last_no")


def record_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every record over all completed runs, with the run that brought it and its period.

    Each run is a full refresh: a record that it lacks was deleted. Versions are compared as JSON values, whatever the
    order of their keys. The table below ``record_history`` also holds each version's text in ``record``. It is derived
    from all runs and replaced as a whole, so working it out again changes nothing.
    """
    x = Extraction(spark, tables_dir, numbers_as_written=True)
    text = jsonv.json_text(F.col("biz"))  # an object's keys come out sorted
    found = identified_records(x).filter(F.col("record_id").isNotNull()).select(
        *RECORD, "run_id", "started_at", "page_no", "request_id", "pos", F.coalesce("elem_pos", F.lit(-1)).alias("_elem"), text.alias("record")
    )
    found = stored(found.withColumn("digest", F.sha2("record", 256)))  # parsed once; the texts are only read for the table
    by_start = Window.partitionBy("endpoint_id").orderBy("started_at", "run_id")
    runs = found.select("endpoint_id", "run_id", "started_at").distinct().withColumn("run_no", F.row_number().over(by_start))
    latest = F.max_by(F.struct("digest", *PLACE), F.struct("page_no", "pos", "_elem"))
    versions = found.groupBy(*RECORD, "run_id", "started_at").agg(latest.alias("_v")).select(*RECORD, "run_id", "started_at", "_v.*")
    following = runs.select("endpoint_id", (F.col("run_no") - 1).alias("last_no"), F.col("started_at").alias("valid_to"))
    history = stretches(versions, runs).join(following, ["endpoint_id", "last_no"], "left").select(
        *RECORD, F.col("run_id").alias("from_run_id"), F.col("started_at").alias("valid_from"), "valid_to", *PLACE
    )
    target = f"{out_dir or output_root(spark)}/record_history"
    history.join(found.select(*PLACE, "record"), PLACE).drop(*PLACE).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*RECORD, "from_run_id", "valid_from", "valid_to")

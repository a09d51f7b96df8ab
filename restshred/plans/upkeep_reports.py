"""Reports for the upkeep of extractions: lookup keys without an answer, staging folders left behind, what is in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.operators import pages as P
from restshred.operators.requests import normalize_configs
from restshred.operators.joins import join_small
from restshred.plans.context import Extraction
from restshred.session import output_root
from restshred.sources import landed as LF
from restshred.sources.tables import read_table

RUN_LABEL = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def lookup_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table-driven endpoint and account: rows in the warehouse, requests that asked for it, and answers.

    An account with ``pages_sent`` 0 was never asked for, one with ``source_rows`` 0 is unknown to the warehouse.
    """
    x = Extraction(spark, tables_dir)
    lookups = normalize_configs(x.configs.filter(F.col("pagination") == "lookup")).select(
        F.col("endpointID").alias("endpoint_id"), F.element_at("payload_map", "PayloadKey").alias("_key")
    )
    endpoints = [r.endpoint_id for r in lookups.select("endpoint_id").collect()]
    pages = P.dedupe_pages(x.raw_pages.filter(F.col("endpoint_id").isin(endpoints)))
    sent = join_small(x.classified(pages).select("endpoint_id", "request_body", "outcome", "fetched_at"), lookups, "endpoint_id", "left")
    requests = F.try_variant_get(jsonv.parse(F.col("request_body"), numbers_as_written=True), F.lit("$.requests"), "array<variant>")
    values = F.transform(requests, lambda e: F.element_at(jsonv.as_object(e), F.col("_key")))
    integers = F.transform(
        F.filter(values, lambda v: jsonv.kind(v) == "integer"), lambda v: jsonv.scalar_text(v, jsonv.variant_type(v)).try_cast("bigint")
    )
    ok = F.col("outcome") == P.OK
    asked = sent.select("endpoint_id", "outcome", "fetched_at", F.explode(F.array_distinct(integers)).alias("account_id"))
    asked = asked.filter(F.col("account_id").isNotNull()).groupBy("endpoint_id", "account_id").agg(
        F.count(F.lit(1)).alias("pages_sent"), F.count_if(ok).alias("pages_ok"), F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at")
    )
    accounts = read_table(spark, tables_dir, "lookup_accounts").filter(F.col("account_id").isNotNull())
    accounts = accounts.groupBy(F.col("account_id").cast("bigint").alias("account_id")).agg(F.count(F.lit(1)).alias("source_rows"))
    names = F.array(*[F.lit(e) for e in endpoints]).cast("array<string>")
    known = accounts.select(F.explode(names).alias("endpoint_id"), "account_id", "source_rows")
    return known.join(asked, ["endpoint_id", "account_id"], "full").fillna(0, ["source_rows", "pages_sent", "pages_ok"]).select(
        "endpoint_id", "account_id", "source_rows", "pages_sent", "pages_ok", "last_ok_at"
    )


def staging_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run folders in the object store with their size, and whether a newer run of the same endpoint has replaced them.

    A run folder is ``customer/schema/endpoint/dd-MM-yyyy HH:mm:ss``; exports, bundles and other keys are never listed.
    """
    steps = F.split("key", "/")
    label = F.get(steps, F.lit(3))
    started = F.when(label.rlike(RUN_LABEL), F.try_to_timestamp(label, F.lit("dd-MM-yyyy HH:mm:ss")))
    owner = ["customer", "schema_name", "endpoint"]
    keys = read_table(spark, tables_dir, "storage_objects").filter(F.size(steps) > 4).select(
        *[F.get(steps, F.lit(i)).alias(name) for i, name in enumerate(owner)], label.alias("run_label"), started.alias("_started"), "size_bytes"
    )
    runs = keys.filter(F.col("_started").isNotNull()).groupBy(*owner, "run_label", "_started").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes")
    )
    newest = runs.groupBy(*owner).agg(F.max("_started").alias("_newest"))
    return runs.join(newest, owner).select(*owner, "run_label", "objects", "total_bytes", (F.col("_started") < F.col("_newest")).alias("superseded"))


def quarantine_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected pages by run and outcome, and landed files that are no JSON by folder, with their number and bytes.

    Both are written to quarantine first, each once however often it was delivered, and replace what an earlier call wrote.
    """
    root = f"{out_dir or output_root(spark)}/quarantine/everything"
    x = Extraction(spark, tables_dir)
    x.classified().filter(F.col("outcome") != P.OK).drop("v").write.mode("overwrite").parquet(f"{root}/pages")
    files = LF.decode_files(LF.json_files(read_table(spark, tables_dir, "landed_files"))).filter(~F.col("parsed"))
    files.drop("v", "parsed").dropDuplicates(["path", "modified_at", "content"]).write.mode("overwrite").parquet(f"{root}/files")
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*\z", 1)
    pages = spark.read.parquet(f"{root}/pages").select(F.lit("page").alias("source"), F.col("run_id").cast("string").alias("run"), "outcome", F.col("body").alias("_text"))
    unparsable = spark.read.parquet(f"{root}/files").select(F.lit("file").alias("source"), folder.alias("run"), F.lit("unparsable").alias("outcome"), F.col("content").alias("_text"))
    return pages.unionByName(unparsable).groupBy("source", "run", "outcome").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.coalesce(F.octet_length("_text"), F.lit(0))).cast("bigint").alias("total_bytes")
    )

"""Jobs over recorded pages: acceptance, records, envelopes, paging values and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.operators import pages as P
from restshred.operators.joins import join_small
from restshred.plans.context import Extraction
from restshred.session import output_root, stored
from restshred.sinks.files import land_pages


def gate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every distinct response under its endpoint's acceptance rules.

    Responses that aren't ``ok`` are written whole, with their outcome, to the quarantine folder ``responses``.
    """
    x = Extraction(spark, tables_dir)
    outcomes = stored(x.classified().select("request_id", "run_id", "endpoint_id", "page_no", "status", "outcome"))
    rejected = outcomes.filter(F.col("outcome") != P.OK).select("request_id", "outcome")
    P.dedupe_pages(join_small(x.raw_pages, rejected, "request_id")).write.mode("overwrite").parquet(f"{output_root(spark)}/quarantine/responses")
    return outcomes


def split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every usable page: list bodies per element, object bodies whole."""
    x = Extraction(spark, tables_dir)
    return x.records().select(
        "request_id", "endpoint_id", "run_id", "page_no", F.col("pos").cast("long").alias("pos"),
        "record_type", "n_keys", F.to_json("rec").alias("record"),
    )


def _status200_object_pages(x: Extraction) -> DataFrame:
    pages = x.pages(["request_id", "endpoint_id", "status", "body"]).filter(F.col("status") == 200)
    v = jsonv.parse(F.col("body"))
    return pages.select("request_id", "endpoint_id", v.alias("v")).filter(
        jsonv.variant_type(F.col("v")).startswith("OBJECT")
    )


def unwrap_envelope(spark: SparkSession, tables_dir: str, path: str = "data") -> DataFrame:
    """Records under the envelope array at ``path`` of status-200 object bodies."""
    x = Extraction(spark, tables_dir)
    recs = P.unwrap_envelope(_status200_object_pages(x), path)
    return recs.select("request_id", "endpoint_id", F.col("pos").cast("long").alias("pos"), "record_type", "n_keys")


def unwrap_all_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every top-level array of status-200 object bodies."""
    x = Extraction(spark, tables_dir)
    recs = P.unwrap_all_arrays(_status200_object_pages(x))
    return recs.select("request_id", "endpoint_id", "array_key", F.col("pos").cast("long").alias("pos"), "record_type")


def _integer_value(v):
    t = jsonv.variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    as_int = F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), text.try_cast("long"))
    digits = F.when((t == "STRING") & text.rlike(r"^\s*[0-9]+\s*$"), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("long"))
    return F.coalesce(as_int, digits)


def paging_values(pages: DataFrame, configs: DataFrame) -> DataFrame:
    """page_limit, page_count and next_link read at the endpoint's configured paths.

    Expects de-duplicated pages with the parsed body in ``v``. Bodies other than objects have none.
    """
    cfg = configs.select(
        F.col("endpointID").alias("endpoint_id"),
        F.col("offsetPagination.limit").alias("_limit_path"),
        F.col("offsetPagination.count").alias("_count_path"),
        F.col("nextLink").alias("_link_path"),
    )
    p = join_small(pages, cfg, "endpoint_id", "left")
    v = F.col("v")
    link = jsonv.dotted_get(v, F.col("_link_path"))
    link_text = F.when(jsonv.variant_type(link) == "STRING", F.regexp_replace(F.try_variant_get(link, "$", "string"), r"^\s+|\s+$", ""))
    return p.select(
        "*",
        F.when(F.col("_limit_path").isNotNull(), _integer_value(jsonv.dotted_get(v, F.col("_limit_path")))).alias("page_limit"),
        F.when(F.col("_count_path").isNotNull(), _integer_value(jsonv.dotted_get(v, F.col("_count_path")))).alias("page_count"),
        F.when(F.col("_link_path").isNotNull() & (link_text != ""), link_text).alias("next_link"),
    ).drop("_limit_path", "_count_path", "_link_path")


def extract_json_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging values (page size, total, next link) carried by every object response."""
    x = Extraction(spark, tables_dir)
    pages = x.pages(["request_id", "endpoint_id", "body"]).select("request_id", "endpoint_id", jsonv.parse(F.col("body")).alias("v"))
    pages = pages.filter(jsonv.variant_type(F.col("v")).startswith("OBJECT"))
    return paging_values(pages, x.configs).select("request_id", "endpoint_id", "page_limit", "page_count", "next_link")


def dedupe_redelivered_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries, distinct pages and repeats per run; writes the de-duplicated pages."""
    x = Extraction(spark, tables_dir)
    target = out_dir or f"{output_root(spark)}/pages_dedup"
    x.pages().write.mode("overwrite").partitionBy("endpoint_id").parquet(target)
    per_page = x.raw_pages.groupBy("run_id", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("endpoint_id").alias("endpoint_id")
    )
    return per_page.groupBy("run_id").agg(
        F.first("endpoint_id").alias("endpoint_id"),
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_pages"),
    ).select("run_id", "endpoint_id", "deliveries", "distinct_pages", (F.col("deliveries") - F.col("distinct_pages")).alias("repeats"))


def landing_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch-to-landing delay per endpoint, and pages landing over an hour late."""
    x = Extraction(spark, tables_dir)
    pages = x.pages(["request_id", "endpoint_id", "fetched_at", "landed_at"])
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))) / F.lit(1e6)
    return pages.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(delay > 3600, 1)).alias("late_pages"),
        F.max(delay).cast("double").alias("max_delay_s"),
    )


def run_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs by status, pages by outcome and last completion, per configured endpoint."""
    x = Extraction(spark, tables_dir)
    runs = x.runs.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "complete", 1)).alias("complete_runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
        F.count(F.when(F.col("status") == "no_data", 1)).alias("no_data_runs"),
        F.count(F.when(F.col("status") == "running", 1)).alias("running_runs"),
        F.max(F.when(F.col("status") == "complete", F.col("finished_at"))).alias("last_complete_at"),
    )
    pages = x.classified(x.pages(["request_id", "run_id", "endpoint_id", "status", "body"])).groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("outcome") == P.OK, 1)).alias("ok_pages"),
        F.count(F.when(F.col("outcome") == P.NO_DATA, 1)).alias("no_data_pages"),
        F.count(F.when(F.col("outcome").isin(P.BAD_JSON, P.ERROR), 1)).alias("bad_pages"),
    )
    eps = x.configs.select(F.col("endpointID").alias("endpoint_id"))
    out = eps.join(runs, "endpoint_id", "left").join(pages, "endpoint_id", "left")
    counts = ["runs", "complete_runs", "failed_runs", "no_data_runs", "running_runs", "pages", "ok_pages", "no_data_pages", "bad_pages"]
    return out.select("endpoint_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], "last_complete_at")


def latest_loaded_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run each endpoint's tables hold now, with its usable pages and records."""
    x = Extraction(spark, tables_dir)
    ok = x.ok_pages(P.dedupe_pages(x.pages_of_runs(x.loaded_run_ids)))
    recs = P.split_records(ok).groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    okc = ok.groupBy("run_id").agg(F.count(F.lit(1)).alias("ok_pages"))
    return (
        x.loaded_runs.join(okc, "run_id", "left").join(recs, "run_id", "left")
        .select("endpoint_id", "run_id", "started_at", F.coalesce("ok_pages", F.lit(0)).cast("long").alias("ok_pages"),
                F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    )


def approx_body_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of response body bytes per endpoint; exact max.

    ``percentile_approx`` keeps a bounded sketch per group (rank error ~1/accuracy),
    merged across partitions, so no group is ever collected whole.
    """
    x = Extraction(spark, tables_dir)
    pages = x.pages(["request_id", "endpoint_id", "body"]).filter(F.col("body").isNotNull())
    size = F.octet_length("body").cast("long")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return pages.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("pages"), q.alias("_q"), F.max(size).alias("max_size")).select(
        "endpoint_id", "pages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_size"
    )


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of the latest run (any status) of every active endpoint, tagged with its catalogue entry.

    The runs' raw pages are landed first; what is returned is read from there.
    """
    x = Extraction(spark, tables_dir)
    active = x.configs.filter(F.col("active")).select(
        F.col("endpointID").alias("endpoint_id"), F.col("tagCustomerID").alias("customer"),
        F.col("tagAPIID").alias("api"), "pagination",
    )
    order = F.struct("started_at", "run_id")
    latest = x.runs.join(active.select("endpoint_id"), "endpoint_id", "left_semi").groupBy("endpoint_id").agg(
        F.max_by("run_id", order).alias("run_id")
    )
    landing = f"{output_root(spark)}/landing"
    land_pages(x.landing_rows(P.dedupe_pages(join_small(x.raw_pages, latest, ["endpoint_id", "run_id"], "left_semi"))), landing)
    pages = spark.read.parquet(landing).select("request_id", F.col("run_id").cast("long"), "endpoint_id", "page_no", "status")
    picked = join_small(pages, latest, ["endpoint_id", "run_id"], "inner")
    return join_small(picked, active, "endpoint_id", "inner").select(
        "endpoint_id", "customer", "api", "pagination", "run_id", "request_id", "page_no", "status"
    )


# Jobs above whose results plain SQL states exactly, as DuckDB SQL over the same
# tables registered as views under their names.

LANDING_LATENCY_SQL = """
SELECT endpoint_id, count(*) AS pages,
       count(*) FILTER (WHERE delay > 3600) AS late_pages,
       CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM (SELECT DISTINCT ON (request_id) endpoint_id,
             (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay
      FROM api_pages)
GROUP BY endpoint_id
"""

REDELIVERED_PAGES_SQL = """
SELECT run_id, any_value(endpoint_id) AS endpoint_id, count(*) AS deliveries,
       count(DISTINCT request_id) AS distinct_pages, count(*) - count(DISTINCT request_id) AS repeats
FROM api_pages GROUP BY run_id
"""

LATEST_RUN_PAGES_SQL = """
WITH active AS (SELECT endpointID AS endpoint_id, tagCustomerID AS customer, tagAPIID AS api, pagination
                FROM endpoint_configs WHERE active),
latest AS (SELECT endpoint_id, arg_max(run_id, (started_at, run_id)) AS run_id
           FROM fetch_runs WHERE endpoint_id IN (SELECT endpoint_id FROM active) GROUP BY endpoint_id),
pages AS (SELECT DISTINCT ON (request_id) request_id, run_id, endpoint_id, page_no, status FROM api_pages)
SELECT p.endpoint_id, a.customer, a.api, a.pagination, p.run_id, p.request_id, p.page_no, p.status
FROM pages p JOIN latest l USING (endpoint_id, run_id) JOIN active a USING (endpoint_id)
"""

"""Configs, first requests and pagination replays over the recorded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import quote_identifier
from restshred.operators import paging as G
from restshred.operators import requests as Q
from restshred.operators.joins import join_small
from restshred.operators.pages import OK
from restshred.plans.context import Extraction
from restshred.plans.page_reports import paging_values
from restshred.sources.tables import read_table


def normalize_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter, header and payload pair lists of every endpoint as maps."""
    x = Extraction(spark, tables_dir)
    return Q.normalize_configs(x.configs).select(
        "endpointID", "params", F.col("headers_map").alias("headers"), F.col("payload_map").alias("payload")
    )


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, full URL and JSON body of every endpoint's first request."""
    return Q.build_requests(Extraction(spark, tables_dir).configs)


def _classified_for(x: Extraction, paginations: tuple[str, ...]) -> DataFrame:
    eps = x.configs.filter(F.col("pagination").isin(*paginations)).select(F.col("endpointID").alias("endpoint_id"))
    pages = join_small(x.pages(["request_id", "run_id", "endpoint_id", "page_no", "url", "status", "body"]), eps, "endpoint_id", "left_semi")
    return x.classified(pages)


def offset_plans(x: Extraction) -> DataFrame:
    """Planned pages of every offset-paged run, with whether each was recorded."""
    pages = _classified_for(x, ("offset", "lookup"))
    firsts = paging_values(pages.filter((F.col("page_no") == 0) & (F.col("outcome") == OK) & jsonv.variant_type(F.col("v")).startswith("OBJECT")), x.configs)
    firsts = firsts.dropDuplicates(["run_id"])
    base = Q.build_requests(x.configs).select(F.col("endpointID").alias("endpoint_id"), F.col("url").alias("base_url"))
    plan = G.offset_plan(join_small(firsts.select("run_id", "endpoint_id", "page_limit", "page_count"), base, "endpoint_id", "left"))
    recorded = pages.filter(F.col("outcome") == OK).select("run_id", F.col("page_no").alias("page_index")).distinct()
    return plan.join(recorded.withColumn("recorded", F.lit(True)), ["run_id", "page_index"], "left").withColumn(
        "recorded", F.coalesce("recorded", F.lit(False))
    )


def rest_offset_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page each offset-paged run calls for, from its first response."""
    x = Extraction(spark, tables_dir)
    return offset_plans(x).select("run_id", "endpoint_id", "page_index", "offset", "url", "recorded")


def offset_page_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned versus recorded pages of each offset-paged run, with the missing offsets."""
    x = Extraction(spark, tables_dir)
    plan = offset_plans(x)
    return plan.groupBy("run_id", "endpoint_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count(F.when(F.col("recorded"), 1)).alias("recorded"),
        F.array_sort(F.collect_list(F.when(~F.col("recorded"), F.col("offset")))).alias("missing_offsets"),
    )


def static_limit_pages(x: Extraction) -> DataFrame:
    pages = _classified_for(x, ("static_limit",))
    arr = jsonv.as_array(F.col("v"))
    marked = pages.select(
        "run_id", "endpoint_id", "page_no", "request_id",
        ((F.col("outcome") == OK) & (F.size(arr) > 0)).alias("good"),
        F.size(arr).cast("long").alias("records"),
    )
    return G.static_limit_walk(marked)


def rest_static_limit_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each fixed-limit run keeps before its first empty, failed or missing page."""
    x = Extraction(spark, tables_dir)
    kept = static_limit_pages(x)
    limits = x.configs.select(F.col("endpointID").alias("endpoint_id"), "staticLimit")
    return join_small(kept, limits, "endpoint_id", "left").select(
        "run_id", "endpoint_id", "page_no", (F.col("page_no") * F.col("staticLimit")).cast("long").alias("offset"), "records"
    )


def next_link_hops(x: Extraction) -> DataFrame:
    pages = paging_values(_classified_for(x, ("next_link",)), x.configs)
    nodes = pages.select("run_id", "request_id", "url", "page_no", (F.col("outcome") == OK).alias("ok"), "next_link")
    hops = G.next_link_chains(nodes)
    data = F.size(F.try_variant_get(F.col("v"), "$.data", "array<variant>")).cast("long")
    return hops.join(pages.select("run_id", "request_id", "endpoint_id", "url", data.alias("data_size")), ["run_id", "request_id"])


def rest_next_link_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each next-link run's chain of pages, hop by hop, from its first usable page."""
    x = Extraction(spark, tables_dir)
    return next_link_hops(x).select("run_id", "hop", "request_id", "url", "data_size")


def _lookup_payload(x: Extraction) -> dict:
    """Payload map of the table-driven endpoint (one small config row on the driver)."""
    row = (
        Q.normalize_configs(x.configs.filter(F.col("pagination") == "lookup"))
        .orderBy("endpointID").select("payload_map").limit(1).collect()
    )
    if not row:
        raise ValueError("no table-driven endpoint configured")
    return dict(row[0].payload_map)


def read_warehouse_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column a table-driven request body names, read whole from the named table."""
    x = Extraction(spark, tables_dir)
    payload = _lookup_payload(x)
    table = read_table(spark, tables_dir, payload["Table"])
    return table.select(F.col(quote_identifier(payload["Column"])).alias(payload["Column"]))


def collect_payloads(spark: SparkSession, tables_dir: str, batch_size: int | None = None) -> DataFrame:
    """Request bodies ``{"requests":[{key: v}, ...]}`` folded from the lookup column."""
    x = Extraction(spark, tables_dir)
    payload = _lookup_payload(x)
    values = read_warehouse_column(spark, tables_dir)
    return G.payload_batches(values, payload["Column"], payload.get("PayloadKey", "id"), batch_size)


# The lookup column read stated as DuckDB SQL.
WAREHOUSE_COLUMN_SQL = "SELECT account_id FROM lookup_accounts"

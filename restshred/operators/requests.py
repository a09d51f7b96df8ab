"""Endpoint configs: pair lists to maps, and the first request of each endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _last_wins(pairs: Column) -> Column:
    """Pairs with distinct keys in order of first appearance, each with its last value,
    then pairs whose value is null or empty dropped."""
    arr = F.coalesce(pairs, F.array().cast("array<struct<key:string,value:string>>"))
    firsts = F.filter(arr, lambda x, i: x["key"].isNotNull() & ~F.exists(F.slice(arr, 1, i), lambda y: y["key"] == x["key"]))
    resolved = F.transform(
        firsts,
        lambda x: F.struct(
            x["key"].alias("key"),
            F.element_at(F.filter(arr, lambda y: y["key"] == x["key"]), -1)["value"].alias("value"),
        ),
    )
    return F.filter(resolved, lambda x: x["value"].isNotNull() & (x["value"] != ""))


def pairs_to_map(pairs: Column, encode_spaces: bool = False) -> Column:
    entries = _last_wins(pairs)
    if encode_spaces:
        entries = F.transform(entries, lambda x: F.struct(x["key"].alias("key"), F.replace(x["value"], F.lit(" "), F.lit("%20")).alias("value")))
    return F.map_from_entries(entries).cast("map<string,string>")


def normalize_configs(configs: DataFrame) -> DataFrame:
    """Add maps ``params`` (spaces encoded as %20), ``headers_map`` and ``payload_map``."""
    return configs.select(
        "*",
        pairs_to_map(F.col("param"), encode_spaces=True).alias("params"),
        pairs_to_map(F.col("headers")).alias("headers_map"),
        pairs_to_map(F.col("payload")).alias("payload_map"),
    )


def first_request_url(configs: DataFrame) -> Column:
    """URL of the first request: base, endpoint, parameters, then paging parameters."""
    entries = F.transform(
        _last_wins(F.col("param")),
        lambda x: F.concat(x["key"], F.lit("="), F.replace(x["value"], F.lit(" "), F.lit("%20"))),
    )
    pag = F.col("pagination")
    offset_part = F.when(F.col("offsetType").isNotNull(), F.concat(F.col("offsetType"), F.lit("=0")))
    limit_part = F.when(
        F.col("staticLimitType").isNotNull() & F.col("staticLimit").isNotNull(),
        F.concat(F.col("staticLimitType"), F.lit("="), F.col("staticLimit").cast("string")),
    )
    paging = (
        F.when(pag.isin("offset", "lookup"), F.array(offset_part))
        .when(pag == "static_limit", F.array(offset_part, limit_part))
        .otherwise(F.array().cast("array<string>"))
    )
    parts = F.filter(F.concat(entries, paging), lambda s: s.isNotNull())
    query = F.when(F.size(parts) > 0, F.concat(F.lit("?"), F.array_join(parts, "&"))).otherwise(F.lit(""))
    base = F.regexp_replace(F.col("dataUrl"), "/+$", "")
    return F.concat(base, F.lit("/"), F.col("endpoint"), query)


def first_request_body(configs: DataFrame) -> Column:
    payload = _last_wins(F.col("payload"))
    return F.when(
        (F.col("pagination") != "lookup") & (F.size(payload) > 0),
        F.to_json(F.map_from_entries(payload)),
    )


def first_requests(configs: DataFrame) -> DataFrame:
    """Each endpoint's first request as the HTTP source takes it, with its configured headers."""
    return configs.select(
        F.col("endpointID").alias("request_id"), F.upper("requesttype").alias("method"), first_request_url(configs).alias("url"),
        first_request_body(configs).alias("body"), pairs_to_map(F.col("headers")).alias("headers"),
    )


def build_requests(configs: DataFrame) -> DataFrame:
    return configs.select(
        "endpointID",
        F.upper("requesttype").alias("method"),
        first_request_url(configs).alias("url"),
        first_request_body(configs).alias("body"),
    )

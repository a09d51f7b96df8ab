"""Builders of small recorded-table folders for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def config(endpoint_id, pagination="unpaged", auth="none", endpoint="v1/orders", custom=None, **kw):
    row = dict(
        endpointID=endpoint_id, tagCustomerID="cust-a", tagAPIID="billing", requesttype="GET",
        dataUrl="https://api.example.test/", endpoint=endpoint, customEndpointName=custom,
        param=[{"key": "status", "value": "on hold"}], headers=[{"key": "Accept", "value": "application/json"}], payload=[],
        offsetPagination=None, offsetType=None, staticLimit=None, staticLimitType=None, nextLink=None,
        pagination=pagination, authType=auth, inMemoryRecordLimit=20, formatRecordLimit=10,
        database="RAW", schema="S1", destinationType=None, schedule=None, active=True,
    )
    row.update(kw)
    return row


CONFIG_SCHEMA = (
    "endpointID string, tagCustomerID string, tagAPIID string, requesttype string, dataUrl string, endpoint string, "
    "customEndpointName string, param array<struct<key:string,value:string>>, headers array<struct<key:string,value:string>>, "
    "payload array<struct<key:string,value:string>>, offsetPagination struct<limit:string,count:string>, offsetType string, "
    "staticLimit int, staticLimitType string, nextLink string, pagination string, authType string, inMemoryRecordLimit int, "
    "formatRecordLimit int, database string, schema string, destinationType string, schedule string, active boolean"
)
RUN_SCHEMA = "run_id bigint, endpoint_id string, run_name string, started_at timestamp, finished_at timestamp, status string, attempt int, trigger string"
PAGE_SCHEMA = (
    "request_id string, run_id bigint, endpoint_id string, page_no bigint, method string, url string, request_body string, "
    "status int, body string, error string, fetched_at timestamp, landed_at timestamp"
)


def run(run_id, endpoint_id, status="complete", day=0):
    start = T0 + timedelta(days=day)
    return dict(run_id=run_id, endpoint_id=endpoint_id, run_name=start.strftime("%d-%m-%Y %H:%M:%S"), started_at=start,
                finished_at=start + timedelta(minutes=5), status=status, attempt=1, trigger="schedule")


def page(request_id, run_id, endpoint_id, page_no, body, status=200, url=None):
    if body is not None and not isinstance(body, str):
        body = json.dumps(body)
    t = T0 + timedelta(minutes=page_no)
    return dict(request_id=request_id, run_id=run_id, endpoint_id=endpoint_id, page_no=page_no, method="GET",
                url=url or f"https://api.example.test/v1/orders?skip={page_no}", request_body=None, status=status,
                body=body, error=None, fetched_at=t, landed_at=t + timedelta(seconds=30))


def write_tables(spark, folder, configs, runs, pages, extra=None):
    """Write small recorded tables (``<name>.parquet``) into ``folder``."""
    spark.createDataFrame(configs, CONFIG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/endpoint_configs.parquet")
    spark.createDataFrame(runs, RUN_SCHEMA).write.mode("overwrite").parquet(f"{folder}/fetch_runs.parquet")
    spark.createDataFrame(pages, PAGE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/api_pages.parquet")
    for name, (rows, schema) in (extra or {}).items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)

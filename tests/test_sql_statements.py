"""Jobs compared with SQL statements of the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from restshred.plans import file_reports, page_reports, paging_reports

TABLES = ["endpoint_configs", "fetch_runs", "api_pages", "landed_files", "storage_objects", "csv_exports", "lookup_accounts"]

CASES = [
    ("landing_latency_report", page_reports.landing_latency_report, page_reports.LANDING_LATENCY_SQL),
    ("dedupe_redelivered_pages", page_reports.dedupe_redelivered_pages, page_reports.REDELIVERED_PAGES_SQL),
    ("ingest_catalog", page_reports.ingest_catalog, page_reports.LATEST_RUN_PAGES_SQL),
    ("parse_storage_paths", file_reports.parse_storage_paths, file_reports.STORAGE_PATHS_SQL),
    ("stale_bundles", file_reports.stale_bundles, file_reports.STALE_BUNDLES_SQL),
    ("read_warehouse_column", paging_reports.read_warehouse_column, paging_reports.WAREHOUSE_COLUMN_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, root)
    assert _bag(got.collect()) == _bag(want)

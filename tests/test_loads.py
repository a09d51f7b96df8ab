"""End-to-end family job on a small folder: tables loaded equal the shredded table set."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F
from recorded import config, page, run, write_tables

from restshred.plans import load_jobs as LJ


def test_timestamp_modes_of_the_shredder(spark, tmp_path):
    import pytest

    from restshred.operators.tables import shred_tables
    from restshred.plans.context import Extraction
    from restshred.plans.load_jobs import loaded_object_records

    docs = [{"id": 1, "at": "2023-01-02T03:04:05Z"}, {"id": 2, "at": "2023-01-02"}]
    folder = write_tables(spark, tmp_path / "in", [config("ep-1", endpoint="co")], [run(1, "ep-1")], [page("p", 1, "ep-1", 0, docs)])
    x = Extraction(spark, folder)
    recs = loaded_object_records(x, None)

    def table(mode, n):
        return shred_tables(recs, x.endpoint_names, str(tmp_path / f"w{n}"), timestamps=mode).tables[("ep-1", "CO")]

    assert dict(table("null", 1).dtypes)["AT"] == "timestamp"
    assert sorted(r.AT is None for r in table("null", 2).collect()) == [False, True]
    assert dict(table("keep", 3).dtypes)["AT"] == "string"
    with pytest.raises(Exception):
        table("raise", 4).collect()


def test_wide_tables_edge_cases(spark, tmp_path):
    from restshred.operators.tables import shred_tables
    from restshred.plans.context import Extraction
    from restshred.plans.load_jobs import loaded_object_records

    same = {"id": 7, "v": [{"a": 1}, 2]}
    docs = [
        {"bill": {"addr": {"city": "X"}}, "ship": {"addr": {"city": "Y"}}, "a.b": 1, "c/d": 2, "e.f/g": 3},
        same, same,
    ]
    folder = write_tables(spark, tmp_path / "in", [config("ep-1", endpoint="co")], [run(1, "ep-1")], [page("p", 1, "ep-1", 0, docs)])
    x = Extraction(spark, folder)
    ts = shred_tables(loaded_object_records(x, None), x.endpoint_names, str(tmp_path / "w"))
    root = ts.tables[("ep-1", "CO")]
    assert {"BILL_ADDR_CITY", "SHIP_ADDR_CITY", "A_B", "C_D", "E_F_G"} <= set(root.columns)
    keys = [r.CO_GID for r in root.collect()]
    assert len(keys) == 3 and len(set(keys)) == 3
    v = ts.tables[("ep-1", "CO_V")].collect()
    assert len(v) == 4 and collections.Counter((r.A, r.VALUE) for r in v) == collections.Counter({(1, None): 2, (None, 2): 2})
    assert {r.CO_GID for r in v} <= set(keys)


def test_lookup_job_sends_its_keys_in_batches(spark, data_dir, tmp_path, monkeypatch):
    spark.read.parquet(f"{data_dir}/sf0.001/endpoint_configs.parquet").write.parquet(f"{tmp_path}/endpoint_configs.parquet")
    spark.range(2500).select(F.col("id").alias("account_id")).write.parquet(f"{tmp_path}/lookup_accounts.parquet")
    monkeypatch.setattr(LJ, "run_family", lambda *args: None)  # only the request bodies matter here
    spark.conf.set("spark.restshred.outputDir", str(tmp_path / "out"))
    try:
        LJ.endpoint_lookup_run(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.restshred.outputDir")
    sent = spark.read.parquet(f"{tmp_path}/out/lookup_requests").orderBy("batch_no").collect()
    assert [r.n_keys for r in sent] == [1000, 1000, 500]
    assert [v for r in sent for request in json.loads(r.body)["requests"] for v in request.values()] == list(range(2500))


def test_stopped_job_goes_on_from_landed_pages(spark, tmp_path, monkeypatch):
    pages = [page("p", 1, "ep-1", 0, [{"id": 1}, {"id": 2}]), page("bad", 1, "ep-1", 1, "{", status=200)]
    folder = write_tables(spark, tmp_path / "in", [config("ep-1", endpoint="co")], [run(1, "ep-1")], pages)
    out = str(tmp_path / "out")
    landings = []
    land = LJ.FS.land_pages
    monkeypatch.setattr(LJ.FS, "land_pages", lambda rows, root, *keys: (landings.append(root), land(rows, root, *keys)))

    def stop(*args, **kw):
        raise RuntimeError("stopped before the tables were written")

    with monkeypatch.context() as m:
        m.setattr(LJ, "load_tables", stop)
        with pytest.raises(RuntimeError):
            LJ.run_family(spark, folder, "unpaged", root=out)
    assert landings == [f"{out}/landing", f"{out}/quarantine/pages"]
    assert [tuple(r) for r in LJ.run_family(spark, folder, "unpaged", root=out).collect()] == [("ep-1", 1, "CO", 2)]
    assert len(landings) == 2  # the source was not read again
    LJ.run_family(spark, folder, "unpaged", root=out)  # a new load, not the rest of a stopped one
    assert len(landings) == 4 and [r.request_id for r in spark.read.parquet(f"{out}/quarantine/pages").collect()] == ["bad"]

"""Reports over whole records read them in one pass, however deep they nest, and store groups instead of nodes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from recorded import config, page, run, write_tables

from restshred.functions import jsonv
from restshred.operators import walk as W
from restshred.plans import schema_reports as R

DEEP = '{"a.b": [[{"c[0]": null, "": true}], []], "n": 1.50, "d": {"d": {"d": {"d": {"d": {"e": [1, "x", {}]}}}}}}'


@pytest.mark.parametrize("levels", [2, 12])
def test_summary_counts_every_node_of_the_walk(spark, monkeypatch, levels):
    monkeypatch.setattr(W, "LEVELS_AT_ONCE", levels)
    records = spark.createDataFrame([(1, DEEP), (2, "{}")], "id int, t string").select("id", jsonv.parse(F.col("t"), True).alias("rec"))
    columns = ["id", "spath", "table_path", "depth", "array_steps", "via_index", "kind", "text"]
    groups = W.summarize(records, ["id"], columns, [F.count("*").alias("n")])
    found = groups.filter("depth > 0").groupBy(*columns).agg(F.sum("n")).collect()
    assert sorted(map(str, found)) == sorted(map(str, W.walk(records, ["id"]).groupBy(*columns).agg(F.count("*").alias("sum(n)")).collect()))
    assert {r.id for r in groups.filter("depth = 0").collect()} == {1, 2}


@pytest.fixture()
def no_walk(monkeypatch):
    def refuse(*args, **kw):
        raise AssertionError("a row per node was stored")

    monkeypatch.setattr(R, "walk", refuse)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    first = [{"id": 1, "x": {"y": [{"z": {"w": 1}}]}}, {"id": "1", "old": None}]
    pages = [page("p1", 1, "ep-1", 0, first), page("p2", 2, "ep-1", 0, [{"id": 2, "new": True}, {}])]
    return write_tables(spark, tmp_path_factory.mktemp("in"), [config("ep-1")], [run(1, "ep-1"), run(2, "ep-1", day=1)], pages)


def test_depth_profile(spark, folder, no_walk):
    assert [tuple(r) for r in R.schema_depth_profile(spark, folder).collect()] == [("ep-1", 4, 5, 1, 1)]


def test_endpoint_schema(spark, folder, no_walk):
    found = {r.path: (r.types, r.present) for r in R.infer_endpoint_schema(spark, folder).collect()}
    assert found["id"] == (["integer", "string"], 3) and found["x.y[].z.w"] == (["integer"], 1) and found["old"] == (["null"], 1)
    assert len(found) == 8


def test_field_cardinality(spark, folder, no_walk):
    assert {tuple(r) for r in R.approx_field_cardinality(spark, folder).collect()} == {("ep-1", "id", 3, 3), ("ep-1", "new", 1, 1)}


def test_schema_drift(spark, folder, no_walk):
    assert [tuple(r) for r in R.schema_drift_report(spark, folder).collect()] == [("ep-1", 2, 1, ["new"], ["old", "x"])]


def test_type_conflicts(spark, folder, no_walk):
    assert [tuple(r) for r in R.type_conflict_report(spark, folder).collect()] == [("ep-1", "id", ["integer", "string"], 3)]

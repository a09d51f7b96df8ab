"""Bundles: tables of one layout are written together, each readable on its own."""

from __future__ import annotations

from datetime import datetime

import pytest

from restshred.plans.file_reports import bundle_refresh_run, bundle_table_folder, publish_bundle

AT = datetime(2026, 7, 1)


@pytest.mark.parametrize("job", [publish_bundle, bundle_refresh_run])
def test_each_export_becomes_a_typed_table(spark, tmp_path, job):
    # Two exports share a layout, one has a header only, and the group b/x has no export left.
    csv = {"a/x/endpoints/T.csv": "n,s\n1,p\n2,\n", "a/y/endpoints/T.csv": "n,s\n3,q\n", "a/y/endpoints/E:1.csv": "n,_table\n"}
    spark.createDataFrame([(p, c, AT) for p, c in csv.items()], "path string, content string, modified_at timestamp").write.parquet(f"{tmp_path}/csv_exports.parquet")
    keys = [(k, 1, AT) for k in [*csv, "b/x/endpoints/GONE.csv"]]
    spark.createDataFrame(keys, "key string, size_bytes bigint, modified_at timestamp").write.parquet(f"{tmp_path}/storage_objects.parquet")
    root = f"{tmp_path}/out"
    found = {tuple(r) for r in job(spark, str(tmp_path), out_dir=root).collect()}
    assert found == {("a", "x", "T", 2, 2), ("a", "y", "T", 1, 2), ("a", "y", "E:1", 0, 2)}
    read = lambda *name: spark.read.parquet(bundle_table_folder(root, *name))
    assert sorted(map(tuple, read("a", "x", "T").collect())) == [(1, "p"), (2, None)]
    assert [tuple(r) for r in read("a", "y", "T").collect()] == [(3, "q")]
    assert read("a", "y", "E:1").columns == ["n", "_table_2"] and read("b", "x", "_tables").first().tables == 0


def test_tables_of_one_layout_are_written_by_several_tasks(spark, tmp_path):
    paths = [f"c{i}/x/endpoints/T.csv" for i in range(40)]
    spark.createDataFrame([(p, f"n\n{i}\n", AT) for i, p in enumerate(paths)], "path string, content string, modified_at timestamp").write.parquet(f"{tmp_path}/csv_exports.parquet")
    spark.createDataFrame([(p, 1, AT) for p in paths], "key string, size_bytes bigint, modified_at timestamp").write.parquet(f"{tmp_path}/storage_objects.parquet")
    assert bundle_refresh_run(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 40
    tables = spark.read.parquet(f"{tmp_path}/out/_customer=*/_api=x/_area=total/_table=T")
    files = [f.rsplit("/", 1)[1] for f in tables.inputFiles()]
    assert sorted(r.n for r in tables.collect()) == list(range(40))
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1

"""Exact ends of JSON texts, timestamps and numbers; loaded runs behind many empty ones."""

from __future__ import annotations

import json

from recorded import config, page, run, write_tables

from restshred.functions import jsonv
from restshred.functions.timestamps import is_zoned_timestamp
from restshred.plans.context import Extraction


def test_only_one_whole_json_value_parses(spark):
    good = ['{"a":1}', " [1,2] ", "3.0", '"x"', "null", "[]", '{"a":{"b":[null]}}']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', "1,2", "5 apples", "123 Main St", "", " ", '{"a":1', "[1", "1],[2"]
    frame = spark.createDataFrame([(t,) for t in good + bad + [None]], "t string")
    rows = {r.t: r.j for r in frame.select("t", jsonv.parse(frame.t).cast("string").alias("s"), jsonv.variant_type(jsonv.parse(frame.t)).alias("j")).collect()}
    assert all(rows[t] is not None for t in good)
    assert all(rows[t] is None for t in [*bad, None])


def test_trailing_line_break_is_no_timestamp(spark):
    frame = spark.createDataFrame([("2026-01-05T00:00:00Z",), ("2026-01-05T00:00:00Z\n",)], "t string")
    assert [r[0] for r in frame.select(is_zoned_timestamp(frame.t)).collect()] == [True, False]


def test_run_behind_many_empty_ones_is_loaded(spark, tmp_path):
    runs = [run(1, "ep-1", day=0)] + [run(i, "ep-1", day=i) for i in range(2, 28)]
    pages = [page("r1", 1, "ep-1", 0, json.dumps([{"id": 1}]))] + [page(f"r{i}", i, "ep-1", 0, "[]") for i in range(2, 28)]
    folder = write_tables(spark, tmp_path, [config("ep-1")], runs, pages)
    assert [r.run_id for r in Extraction(spark, folder).loaded_runs.collect()] == [1]

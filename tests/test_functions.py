"""Timestamps, CSV text, type narrowing, configs and store listings."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.timestamps import is_zoned_timestamp, to_utc_instant, to_utc_instant_sql
from restshred.operators import bundle as B
from restshred.operators import requests as Q
from restshred.sources.csv_text import csv_cells

PROMOTED = ["2023-01-02T03:04:05Z", "2023-01-02T03:04:05.123+05:30", "2024-02-29T00:00:00Z"]
NOT_TIMESTAMPS = ["2023-01-02", "2023-01-02T03:04:05", "2023-01-02 03:04:05Z", "2023-02-29T00:00:00Z", "2023-01-02T03:04:05+0530", " 2023-01-02T03:04:05Z", ""]


def test_timestamp_recognition_and_conversion(spark):
    df = spark.createDataFrame([(v,) for v in PROMOTED + NOT_TIMESTAMPS + [None]], "s string")
    rows = df.select("s", is_zoned_timestamp(F.col("s")).alias("m"), to_utc_instant(F.col("s")).alias("a"), F.expr(to_utc_instant_sql("s")).alias("b")).collect()
    got = {r.s: (r.m, r.a, r.b) for r in rows}
    for v in PROMOTED:
        assert got[v][0] and got[v][1] is not None and got[v][1] == got[v][2]
    for v in NOT_TIMESTAMPS:
        assert got[v] == (False, None, None)
    assert got["2023-01-02T03:04:05.123+05:30"][1] == datetime(2023, 1, 1, 21, 34, 5, 123000)


def _python_csv(text):
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return rows


def test_csv_tokenizer_matches_python_csv(spark):
    csv.field_size_limit(10_000_000)
    texts = [
        'A,B,C\n1,"x, y",\n"he said ""hi""",2,"multi\nline"\n',
        "A,B\n007,3.0\n,\n",
        'A\n"only"',
        "A,B\r\n1,2\r\n",
        'A,B\n5" pipe,"ab"cd\n',
        'A,B\n"' + 'long, ""quoted""\n' * 100_000 + '",x\n',
    ]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string")
    cells = csv_cells(df, ["path"]).collect()
    for i, t in enumerate(texts):
        rows = _python_csv(t)
        header, body = rows[0], rows[1:]
        got = {(c.row_no, c.column_name): c.value for c in cells if c.path == str(i)}
        want = {(n, header[j]): v for n, r in enumerate(body, 1) for j, v in enumerate(r)}
        # Python's csv reader does not tell quoted empty fields from empty ones.
        assert {k: (v or "") for k, v in got.items()} == want


def test_quoted_empty_is_empty_string_and_bare_empty_is_null(spark):
    df = spark.createDataFrame([("p", 'A,B\n"",\n')], "path string, content string")
    got = {c.column_name: c.value for c in csv_cells(df, ["path"]).collect()}
    assert got == {"A": "", "B": None}


def test_narrow_types(spark):
    cells = [("c1", v) for v in ["007", "3.0", "-2", None, ""]] + [("c2", v) for v in ["1.5", "3"]] + [
        ("c3", v) for v in ["true", "False"]] + [("c4", v) for v in [" 3"]] + [("c5", None)] + [("c6", "9223372036854775808")]
    df = spark.createDataFrame([("p", c, v) for c, v in cells], "path string, column_name string, value string")
    got = {r.column_name: r.type for r in B.narrow_types(df, ["path"]).collect()}
    assert got == {"c1": "BIGINT", "c2": "DOUBLE", "c3": "BOOLEAN", "c4": "STRING", "c5": "STRING", "c6": "DOUBLE"}


def test_configs_last_key_wins_and_urls(spark):
    from recorded import CONFIG_SCHEMA, config

    rows = [
        config("e1", "offset", param=[{"key": "status", "value": "closed"}, {"key": "since", "value": "2025"}, {"key": "status", "value": "on hold"}],
               offsetType="skip"),
        config("e2", "static_limit", param=[{"key": "q", "value": ""}], offsetType="start", staticLimit=50, staticLimitType="limit",
               payload=[{"key": "include", "value": "a b"}]),
        config("e3", "unpaged", dataUrl="https://x.test", param=[]),
    ]
    df = spark.createDataFrame(rows, CONFIG_SCHEMA)
    norm = {r.endpointID: r for r in Q.normalize_configs(df).collect()}
    assert norm["e1"].params == {"status": "on%20hold", "since": "2025"}
    assert norm["e2"].params == {} and norm["e2"].payload_map == {"include": "a b"}
    reqs = {r.endpointID: (r.method, r.url, r.body) for r in Q.build_requests(df).collect()}
    assert reqs["e1"] == ("GET", "https://api.example.test/v1/orders?status=on%20hold&since=2025&skip=0", None)
    assert reqs["e2"] == ("GET", "https://api.example.test/v1/orders?start=0&limit=50", '{"include":"a b"}')
    assert reqs["e3"] == ("GET", "https://x.test/v1/orders", None)


def test_storage_paths_and_stale_bundles(spark):
    as_of = datetime(2026, 7, 4, tzinfo=timezone.utc)
    keys = [
        ("c1/a1/endpoints/T.csv", datetime(2026, 7, 1)),
        ("c1/a2/endpoints/T.csv", datetime(2026, 7, 1)),
        ("c1/a2/total/a2.hyper", datetime(2026, 7, 3, 0, 1)),
        ("c2/a1/endpoints/Old Export (copy).CSV", datetime(2026, 7, 1)),
        ("c2/a1/total/a1.hyper", datetime(2026, 7, 3, 0, 0)),
        ("c3/S/run/od_response/x.json", datetime(2026, 7, 1)),
        ("c3/a/endpoints/", datetime(2026, 7, 1)),
    ]
    df = spark.createDataFrame(keys, "key string, modified_at timestamp")
    paths = {r.key: r.table_name for r in B.parse_storage_paths(df).collect()}
    assert paths == {"c1/a1/endpoints/T.csv": "T", "c1/a2/endpoints/T.csv": "T", "c1/a2/total/a2.hyper": None,
                     "c2/a1/endpoints/Old Export (copy).CSV": "Old Export (copy).CSV", "c2/a1/total/a1.hyper": None}
    stale = {(r.customer, r.api): r.rebuild for r in B.stale_bundles(B.parse_storage_paths(df), as_of).collect()}
    assert stale == {("c1", "a1"): True, ("c1", "a2"): False, ("c2", "a1"): True}


def test_numbers_as_written(spark):
    """Numbers keep their text, strings stay as they are, and the same texts count as JSON either way."""
    values = ["1.50", "1e5", "12345678901234567890", "-0.0", "7", "1E-7"]
    good = [f'{{"a": {v}, "b": "x {v} \\" {v}", "{v}": [ {v} , [{v}]]}}' for v in values] + [" 3.10 ", '"12"', "[]", "null", '"' + "\\n" * 100_000 + '"']
    bad = ["01", "{1:2}", "{1 : 2}", "[1.]", "[-]", "[1,2", "[1 2]", "[+1]", "[.5]", "[1e]", "[1.5.2]", "tru1", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", jsonv.parse(F.col("t")).alias("p"), jsonv.parse(F.col("t"), True).alias("w"))
    a = F.try_variant_get("w", "$.a", "variant")
    rows = df.select("t", F.col("p").isNotNull().alias("p"), F.col("w").isNotNull().alias("w"), jsonv.json_text(F.col("w")).alias("json"), jsonv.kind(a).alias("kind"), jsonv.scalar_text(a, jsonv.variant_type(a)).alias("a")).collect()
    assert [r.t for r in rows if r.p] == [r.t for r in rows if r.w] == good
    for value, r in zip(values, rows):
        assert r.a == value and r.kind == ("number" if set(value) & set(".eE") else "integer")
        assert json.loads(r.json, parse_int=str, parse_float=str) == json.loads(r.t, parse_int=str, parse_float=str)

"""Acceptance gate, record splitting and envelopes on small hand-built pages."""

from __future__ import annotations

import json

from recorded import config, page, run, write_tables

from restshred.plans import page_reports as PR
from restshred.plans import paging_reports


def _folder(spark, tmp_path):
    configs = [
        config("ep-1", "offset", "none"),
        config("ep-2", "next_link", "bearer", nextLink="links.next"),
        config("ep-3", "unpaged", "basic_to_bearer"),
    ]
    runs = [run(1, "ep-1"), run(2, "ep-2"), run(3, "ep-3")]
    pages = [
        page("r1", 1, "ep-1", 0, {"meta": {"limit": 2, "count": 3}, "items": [{"id": 1}, {"id": 2}]}),
        page("r1", 1, "ep-1", 0, {"meta": {"limit": 2, "count": 3}, "items": [{"id": 1}, {"id": 2}]}),  # repeated delivery
        page("r2", 1, "ep-1", 1, " [ ] "),  # blank after trimming? no: '[ ]' is not '[]'
        page("r3", 1, "ep-1", 2, "", status=204),
        page("r4", 1, "ep-1", 3, '{"truncated": [1, 2', status=200),
        page("r5", 1, "ep-1", 4, "{}", status=404),
        page("r6", 1, "ep-1", 5, '{"a": 1}', status=202),  # 202 only accepted for basic_to_bearer
        page("r7", 2, "ep-2", 0, {"status_code": 500, "data": []}),
        page("r8", 2, "ep-2", 1, {"status_code": 200, "links": {"next": None}, "data": [{"id": "9"}]}),
        page("r9", 3, "ep-3", 0, '["{\\"id\\": 1}", "plain", 5, null, {"id": 2, "id": 3}]', status=202),
        page("r10", 3, "ep-3", 1, None, status=None),
        page("r11", 3, "ep-3", 2, "  \n ", status=200),
    ]
    return write_tables(spark, tmp_path, configs, runs, pages)


def test_gate_outcomes(spark, tmp_path):
    got = {r.request_id: r.outcome for r in PR.gate_responses(spark, _folder(spark, tmp_path)).collect()}
    assert got == {
        "r1": "ok", "r2": "ok", "r3": "no_data", "r4": "bad_json", "r5": "no_data", "r6": "error",
        "r7": "error", "r8": "ok", "r9": "ok", "r10": "error", "r11": "no_data",
    }


def test_split_records_decodes_strings_once_and_keeps_envelopes(spark, tmp_path):
    rows = PR.split_records(spark, _folder(spark, tmp_path)).collect()
    by = {(r.request_id, r.pos): r for r in rows}
    assert by[("r1", 0)].record_type == "object" and by[("r1", 0)].n_keys == 2
    assert ("r2", 0) not in by  # an empty array gives no records
    assert [by[("r9", i)].record_type for i in range(5)] == ["object", "string", "number", "null", "object"]
    assert json.loads(by[("r9", 0)].record) == {"id": 1}
    assert by[("r9", 4)].n_keys == 1 and json.loads(by[("r9", 4)].record) == {"id": 3}  # repeated key: last wins
    assert len(rows) == len(by) == 1 + 1 + 5


def test_envelope_and_all_arrays(spark, tmp_path):
    configs = [config("ep-1")]
    pages = [
        page("a", 1, "ep-1", 0, {"data": [{"id": 1}, "{\"id\": 2}"], "open": [1], "closed": [], "meta": {"data": [9]}}),
        page("b", 1, "ep-1", 1, [{"data": [1]}]),
        page("c", 1, "ep-1", 2, {"Data": [1]}),
        page("d", 1, "ep-1", 3, {"data": [1]}, status=500),
    ]
    folder = write_tables(spark, tmp_path, configs, [run(1, "ep-1")], pages)
    env = {(r.request_id, r.pos): (r.record_type, r.n_keys) for r in PR.unwrap_envelope(spark, folder).collect()}
    assert env == {("a", 0): ("object", 1), ("a", 1): ("object", 1)}
    arrays = sorted((r.request_id, r.array_key, r.pos, r.record_type) for r in PR.unwrap_all_arrays(spark, folder).collect())
    assert arrays == [("a", "data", 0, "object"), ("a", "data", 1, "string"), ("a", "open", 0, "number"), ("c", "Data", 0, "number")]


def test_extract_json_path(spark, tmp_path):
    configs = [
        config("ep-1", "offset", offsetPagination={"limit": "meta.limit", "count": "meta.count"}),
        config("ep-2", "next_link", nextLink="links.next"),
    ]
    pages = [
        page("a", 1, "ep-1", 0, {"meta": {"limit": " 20 ", "count": 45}}),
        page("b", 1, "ep-1", 1, {"meta": {"limit": 2.5, "count": "x"}}),
        page("c", 2, "ep-2", 0, {"links": {"next": "  https://n/2 "}}),
        page("d", 2, "ep-2", 1, {"links": {"next": "   "}}),
        page("e", 2, "ep-2", 2, {"links": None}),
        page("f", 2, "ep-2", 3, [1, 2]),
    ]
    folder = write_tables(spark, tmp_path, configs, [run(1, "ep-1"), run(2, "ep-2")], pages)
    got = {r.request_id: (r.page_limit, r.page_count, r.next_link) for r in PR.extract_json_path(spark, folder).collect()}
    assert got == {
        "a": (20, 45, None), "b": (None, None, None), "c": (None, None, "https://n/2"), "d": (None, None, None), "e": (None, None, None),
    }


def test_loaded_run_is_latest_complete_with_records(spark, tmp_path):
    configs = [config("ep-1")]
    runs = [run(1, "ep-1", day=0), run(2, "ep-1", day=1), run(3, "ep-1", day=2), run(4, "ep-1", "failed", day=3)]
    pages = [
        page("a", 1, "ep-1", 0, [{"id": 1}]),
        page("b", 2, "ep-1", 0, [{"id": 2}, {"id": 3}]),
        page("c", 3, "ep-1", 0, "[]"),
        page("d", 4, "ep-1", 0, [{"id": 4}]),
    ]
    folder = write_tables(spark, tmp_path, configs, runs, pages)
    rows = PR.latest_loaded_run(spark, folder).collect()
    assert [(r.endpoint_id, r.run_id, r.ok_pages, r.records) for r in rows] == [("ep-1", 2, 1, 2)]


def test_timestamp_detection_sample_takes_first_records_in_page_order(spark, tmp_path):
    from restshred.plans import schema_reports as S

    configs = [config("ep-1")]
    pages = [
        page("a", 1, "ep-1", 0, [{"t": "x"}, {"t": "y"}]),
        page("b", 1, "ep-1", 1, [{"t": "2023-01-02T03:04:05Z"}, {"t": "z"}]),
        page("c", 1, "ep-1", 2, [{"t": "2023-01-02T03:04:05Z"}]),
    ]
    folder = write_tables(spark, tmp_path, configs, [run(1, "ep-1")], pages)
    by_n = {n: [(r.string_cells, r.matched) for r in S.detect_timestamp_columns(spark, folder, sample=n).collect()] for n in (2, 3, None)}
    assert by_n == {2: [(2, 0)], 3: [(3, 1)], None: [(5, 2)]}


def test_a_list_page_ends_a_link_chain_and_stays_in_it(spark, tmp_path):
    link = "https://api.example.test/v1/orders?skip=1"
    pages = [page("p0", 1, "ep-1", 0, {"next": link, "data": [1, 2]}), page("p1", 1, "ep-1", 1, [{"id": 3}])]
    tables = write_tables(spark, tmp_path, [config("ep-1", "next_link", nextLink="next")], [run(1, "ep-1")], pages)
    rows = paging_reports.rest_next_link_scan(spark, tables).collect()
    assert sorted((r.hop, r.request_id, r.data_size) for r in rows) == [(0, "p0", 2), (1, "p1", None)]


def test_rejected_responses_are_quarantined_with_their_outcome(spark, tmp_path):
    spark.conf.set("spark.restshred.outputDir", str(tmp_path / "out"))
    try:
        outcomes = {r.request_id: r.outcome for r in PR.gate_responses(spark, _folder(spark, tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.restshred.outputDir")
    kept = spark.read.parquet(str(tmp_path / "out/quarantine/responses")).collect()
    assert {r.request_id: r.outcome for r in kept} == {i: o for i, o in outcomes.items() if o != "ok"} and len(kept) < len(outcomes)
    assert next(r.body for r in kept if r.request_id == "r4") == '{"truncated": [1, 2'


def test_catalogue_runs_are_landed(spark, tmp_path):
    spark.conf.set("spark.restshred.outputDir", str(tmp_path / "out"))
    try:
        found = {r.request_id for r in PR.ingest_catalog(spark, _folder(spark, tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.restshred.outputDir")
    landed = spark.read.parquet(str(tmp_path / "out/landing")).collect()
    assert found == {r.request_id for r in landed} and len(landed) == len(found) and any(r.body for r in landed)

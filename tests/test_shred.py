"""Shredding: the golden document, keys, naming rules and a brute-force walk property."""

from __future__ import annotations

import collections
import json

import pytest
from recorded import config, page, run, write_tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from restshred.plans import schema_reports as S
from restshred.plans import shred_reports as R

GOLDEN = {
    "id": 1, "created": "2023-01-02T03:04:05Z",
    "owner": {"name": "A", "addr": {"city": "X", "geo": {"lat": 1.5}}, "phones": ["p1", "p2"]},
    "tags": ["t", "t", None],
    "none": [],
    "jobs": [
        {"code": "j1",
         "tasks": [{"n": 1, "cost": {"net": {"usd": 5}}, "steps": [{"s": 1}, {"s": 2}]}, {"n": 2, "steps": []}],
         "body": {"kind": "k", "paging": {"count": 1}, "pay": [{"amt": 10, "taxes": [{"t": 1}, {"t": 2}]}]}},
        {"code": "j2", "notes": ["x"], "body": {"kind": "k", "pay": [{"amt": 20}]}},
    ],
}


def _golden(spark, tmp_path, docs=None):
    configs = [config("ep-1", endpoint="co")]
    return write_tables(spark, tmp_path, configs, [run(1, "ep-1")], [page("p", 1, "ep-1", 0, docs or [GOLDEN])])


def test_golden_document_full_profile(spark, tmp_path):
    got = {r.table_name: (r.parent_table, r.row_count) for r in R.shred_full(spark, _golden(spark, tmp_path)).collect()}
    assert got == {
        "CO": (None, 1), "CO_TAGS": ("CO", 3), "CO_JOBS": ("CO", 2), "CO_JOBS_TASKS": ("CO_JOBS", 2),
        "CO_JOBS_TASKS_STEPS": ("CO_JOBS_TASKS", 2), "CO_JOBS_BODY_PAY": ("CO_JOBS", 2),
        "CO_JOBS_BODY_PAY_TAXES": ("CO_JOBS_BODY_PAY", 2), "CO_OWNER_PHONES": ("CO", 2), "CO_JOBS_NOTES": ("CO_JOBS", 1),
    }


def test_golden_document_classic_profile(spark, tmp_path):
    got = {r.table_name: (r.parent_table, r.row_count) for r in R.shred_reference(spark, _golden(spark, tmp_path)).collect()}
    assert got == {
        "CO": (None, 1), "CO_TAGS": ("CO", 3), "CO_JOBS": ("CO", 2), "CO_JOBS_TASKS": ("CO_JOBS", 2),
        "CO_JOBS_TASKS_STEPS": ("CO_JOBS_TASKS", 2), "CO_JOBS_BODY_PAY": ("CO_JOBS", 2),
        "CO_JOBS_BODY_PAY_TAXES": ("CO_JOBS_BODY_PAY", 2),
    }


def test_flatten_root_naming_and_collisions(spark, tmp_path):
    docs = [
        {"bill": {"addr": {"city": "X"}}, "ship": {"addr": {"city": "Y"}}, "a.b": 1, "c/d": True, "deep": {"x": {"y": {"z": 1}}}},
        {"bill": None, "ship": {"addr": {"city": None}}, "n": 3.0},
    ]
    folder = _golden(spark, tmp_path, docs)
    cells = sorted((r.pos, r.column_name, r.value) for r in R.flatten_root(spark, folder).collect())
    assert cells == [(0, "a.b", "1"), (0, "bill_addr_city", "X"), (0, "c/d", "true"), (0, "ship_addr_city", "Y"), (1, "n", "3.0")]
    names = {r.field: (r.name, r.collides) for r in S.normalize_names(spark, folder).collect()}
    assert names["a.b"] == ("A_B", False) and names["c/d"] == ("C_D", False)


def test_keys_are_unique_linked_and_reproducible(spark, tmp_path):
    folder = _golden(spark, tmp_path, [GOLDEN, GOLDEN])
    first = {(r.pos, r.elem_path): (r.gid, r.parent_gid) for r in R.assign_nested_keys(spark, folder).collect()}
    second = {(r.pos, r.elem_path): (r.gid, r.parent_gid) for r in R.assign_nested_keys(spark, folder).collect()}
    assert first == second
    gids = [g for g, _ in first.values()]
    roots = {r.pos: r.root_gid for r in R.assign_root_keys(spark, folder).collect()}
    assert len(set(gids)) == len(gids) and roots[0] != roots[1]
    assert all(p in set(gids) | set(roots.values()) for _, p in first.values())
    checks = R.shred_integrity_check(spark, folder).collect()
    assert all(r.rows == r.distinct_keys and r.orphans == 0 for r in checks)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["a", "b", "c.d", "E"]), inner, max_size=3),
    max_leaves=12,
)


def _brute_tables(docs):
    counts = collections.Counter({"CO": len(docs)})

    def go(v, tpath, via_index):
        if isinstance(v, dict):
            for k, c in v.items():
                go(c, f"{tpath}.{k}" if tpath else k, False)
        elif isinstance(v, list):
            tp = tpath + (".item" if via_index else "")
            for c in v:
                counts["CO_" + tp.upper().replace(".", "_")] += 1
                go(c, tp, True)

    for d in docs:
        go(d, "", False)
    return dict(counts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(st.sampled_from(["x", "y", "z"]), json_values, max_size=3), min_size=1, max_size=4))
def test_shred_matches_brute_force(spark, tmp_path_factory, docs):
    expected = _brute_tables(docs)
    if len({k for k in expected}) != len(expected):
        return
    folder = _golden(spark, tmp_path_factory.mktemp("prop"), docs)
    try:
        got = {r.table_name: r.row_count for r in R.shred_full(spark, folder).collect()}
    except ValueError:
        # Different array paths that map to one table name are refused by design.
        return
    assert got == expected, json.dumps(docs)


def test_keys_that_hold_dots_never_share_an_element_key(spark, tmp_path):
    tables = _golden(spark, tmp_path, [{"a.b": [1], "a": {"b": [2]}}])
    rows = R.assign_nested_keys(spark, tables).collect()
    assert [r.elem_path for r in rows] == ["a.b[0]"] * 2 and len({r.gid for r in rows}) == 2
    with pytest.raises(ValueError, match="collide"):
        R.shred_full(spark, tables)


def test_cells_hold_numbers_as_written(spark, tmp_path):
    """Numbers that a parser would round or rewrite, beside strings of the same digits."""
    body = '[{"id": 12345678901234567890, "p": 1.50, "s": "1.50", "o": {"e": 1e5, "z": [0.10, "0.10", null]}, "t": [2.0, 3], "l": [{"x": -0.0}]}]'
    folder = write_tables(spark, tmp_path, [config("ep-1", endpoint="co")], [run(1, "ep-1")], [page("p", 1, "ep-1", 0, body)])
    assert {r.column_name: r.value for r in R.flatten_root(spark, folder).collect()} == {"id": "12345678901234567890", "p": "1.50", "s": "1.50", "o_e": "1e5"}
    assert [(r.column_name, r.value) for r in R.flatten_child(spark, folder).collect()] == [("x", "-0.0")]
    deep = {r.column_name: r.value for r in R.flatten_deep(spark, folder).collect()}
    assert deep == {"id": "12345678901234567890", "p": "1.50", "s": "1.50", "o_e": "1e5", "o_z": '[0.10,"0.10",null]', "t": "[2.0,3]", "l": '[{"x":-0.0}]'}
    assert [r.value for r in R.unnest_scalar_array(spark, folder).orderBy("elem_pos").collect()] == ["2.0", "3"]
    assert [r.value for r in R.unnest_object_scalar_array(spark, folder).orderBy("elem_pos").collect()] == ["0.10", "0.10", None]
    types = {r.path: r.types for r in S.infer_endpoint_schema(spark, folder).collect()}
    assert types["id"] == ["integer"] and types["o.e"] == ["number"] and types["s"] == ["string"] and types["t[]"] == ["integer", "number"]
    assert types["o.z[]"] == ["null", "number", "string"]


def test_newest_version_of_records_with_long_ids(spark, tmp_path):
    """A number of twenty digits and a string of the same digits are one id."""
    folder = write_tables(
        spark, tmp_path / "in", [config("ep-1")], [run(1, "ep-1"), run(2, "ep-1", day=1)],
        [page("a", 1, "ep-1", 0, '[{"id": 12345678901234567890}, {"id": "x"}, {"id": null}]'), page("b", 2, "ep-1", 0, '[{"id": "12345678901234567890"}]')],
    )
    rows = S.merge_latest_records(spark, folder, str(tmp_path / "out")).collect()
    assert {(r.record_id, r.request_id, r.pos) for r in rows} == {("12345678901234567890", "b", 0), ("x", "a", 1)}
    assert [r.record for r in spark.read.parquet(str(tmp_path / "out/quarantine/records_without_id")).collect()] == ['{"id":null}']

"""Table counts of all runs are grouped while the records are read."""

from __future__ import annotations

import pytest
from recorded import config, page, run, write_tables

from restshred.operators import walk as W
from restshred.plans import load_jobs, shred_reports


@pytest.fixture()
def folder(spark, tmp_path, monkeypatch):
    def refuse(df):
        raise AssertionError("a row per node was stored")

    monkeypatch.setattr(W, "materialize", refuse)
    pages = [page("p1", 1, "ep-1", 0, [{"a": [1, 2]}, {}]), page("p2", 2, "ep-1", 0, [{"b": 1}])]
    return write_tables(spark, tmp_path, [config("ep-1", endpoint="co")], [run(1, "ep-1"), run(2, "ep-1", day=1)], pages)


def test_stale_tables(spark, folder):
    assert [tuple(r) for r in shred_reports.stale_table_sweep(spark, folder).collect()] == [("ep-1", "CO_A", 1)]


def test_audit_counts(spark, folder):
    rows = load_jobs.load_audit(spark, folder).filter("event = 'rows_written'").collect()
    assert {(r.run_id, r.table_name, r.records) for r in rows} == {(1, "CO", 2), (1, "CO_A", 2), (2, "CO", 1)}

"""Physical plans: the JSON walk and table projections stay on the JVM without shuffles."""

from __future__ import annotations

from recorded import config, page, run, write_tables
from test_shred import GOLDEN

from restshred.operators.tables import shred_tables
from restshred.operators.walk import walk
from restshred.plans.context import Extraction
from restshred.plans.load_jobs import loaded_object_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_walk_and_table_projection_plans(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in", [config("ep-1", endpoint="co")], [run(1, "ep-1")], [page("p", 1, "ep-1", 0, [GOLDEN])])
    x = Extraction(spark, folder)
    recs = loaded_object_records(x, None)
    nodes = walk(recs.select("endpoint_id", "request_id", "pos", "rec"), ["endpoint_id", "request_id", "pos"])
    plan = _plan(nodes)
    assert not any(p in plan for p in PYTHON_NODES)
    ts = shred_tables(recs, x.endpoint_names, str(tmp_path / "w"))
    for (ep, name), df in ts.tables.items():
        p = _plan(df)
        assert not any(n in p for n in PYTHON_NODES)
        exchanges = [line for line in p.splitlines() if "Exchange" in line and "Broadcast" not in line]
        if ts.parents[(ep, name)] is None:
            # The root table projects the records themselves: only the page de-duplication shuffles.
            assert all("hashpartitioning(request_id" in line for line in exchanges)
        else:
            assert exchanges == []

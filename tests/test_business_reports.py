"""Reports on current records, lookup keys and staging folders, on small tables built here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from recorded import config, page, run, write_tables

from restshred.plans import business_reports as B
from restshred.plans import upkeep_reports as U
from restshred.plans.history import record_history


def test_order_balance_counts_every_element_of_the_newest_version_once(spark, tmp_path):
    old = {"id": 1, "lines": [{"price": {"gross": 999}}]}
    # The amounts are written as text: 1.005 must be rounded from its digits, not from a double.
    new = (
        '[{"id": 1, "lines": [{"price": {"gross": 1.005}, "discounts": [{"amt": 0.5}, {"amt": "9"}]}, {"price": {"gross": 10}}, {"price": null}],'
        ' "payments": [{"amount": 2e1, "detail": {"refunds": [{"amt": 3}]}}, {"amount": 1}]}, {"id": "b", "lines": 5}, {"lines": []}]'
    )
    pages = [page("p1", 1, "e", 0, [old]), page("p2", 2, "e", 0, new), page("p3", 3, "e", 0, [old])]
    runs = [run(1, "e"), run(2, "e", day=1), run(3, "e", "failed", day=2)]
    folder = write_tables(spark, tmp_path, [config("e")], runs, pages)
    rows = {r.record_id: tuple(r)[2:] for r in B.order_payment_balance(spark, folder).collect()}
    zero = Decimal("0.00")
    assert rows == {"1": tuple(map(Decimal, ("11.01", "0.50", "21.00", "3.00", "-7.49"))), "b": (zero,) * 5}


def test_readings_without_site_metric_or_time_still_count(spark, tmp_path):
    readings = [
        {"metric": "t", "ts": "2026-03-01T10:59:00+01:00", "value": 1.5}, {"metric": "t", "ts": "2026-03-01T09:00:00Z", "value": "2"},
        {"metric": 7, "ts": "soon", "value": 4}, 3,
    ]
    devices = [{"device_id": "a", "site": {"code": "X"}, "readings": readings}, {"device_id": "b", "readings": [{}]}]
    folder = write_tables(spark, tmp_path, [config("e", endpoint="v3/devices/readings")], [run(1, "e")], [page("p", 1, "e", 0, devices)])
    rows = {tuple(r) for r in B.device_readings_hourly(spark, folder).collect()}
    assert rows == {
        ("X", "t", datetime(2026, 3, 1, 9), 2, 1, 1.5, 1.5, 1.5), ("X", None, None, 1, 1, 4.0, 4.0, 4.0), (None, None, None, 1, 0, None, None, None),
    }


def test_backlog_runs_over_days(spark, tmp_path):
    days = [("2026-01-01T23:00:00-05:00", "2026-01-03"), ("2026-01-01", None), ("2026-01-03", "2026-01-02"), ("2026-02-30", "2026-01-02")]
    tickets = [{"ticketId": i, "custom/team": "A", "opened": o, "closed": c} for i, (o, c) in enumerate(days)]
    folder = write_tables(spark, tmp_path, [config("e", endpoint="api/v2/tickets")], [run(1, "e")], [page("p", 1, "e", 0, tickets)])
    rows = sorted(tuple(r)[2:] for r in B.ticket_backlog_daily(spark, folder).collect())
    assert rows == [(date(2026, 1, 1), 2, 0, 2), (date(2026, 1, 2), 0, 1, 2), (date(2026, 1, 3), 1, 1, 1)]


def test_lookup_keys_sent_answered_and_unknown(spark, tmp_path):
    bodies = {"p1": ('{"requests": [{"id": 1}, {"id": 1}, {"id": 2}, {"id": 3.0}, {"id": "4"}, 5]}', 200), "p2": ('{"requests": [{"id": 1}]}', 500), "p3": ("no", 200)}
    pages = [page(k, 1, "e", i, [{"x": 1}], status) | {"request_body": body} for i, (k, (body, status)) in enumerate(bodies.items())]
    payload = [{"key": "PayloadKey", "value": "id"}]
    accounts = {"lookup_accounts": ([(1,), (1,), (9,), (None,)], "account_id bigint")}
    folder = write_tables(spark, tmp_path, [config("e", "lookup", payload=payload)], [run(1, "e")], pages + pages[:1], accounts)
    rows = {r.account_id: (r.source_rows, r.pages_sent, r.pages_ok, r.last_ok_at is not None) for r in U.lookup_key_coverage(spark, folder).collect()}
    assert rows == {1: (2, 2, 1, True), 2: (0, 1, 1, True), 9: (1, 0, 0, False)}


def test_older_staging_folders_are_superseded(spark, tmp_path):
    keys = ["c/S/e/31-01-2026 10:00:00/a", "c/S/e/31-01-2026 10:00:00/", "c/S/e/01-02-2026 10:00:00/x/y", "c/S/E/30-02-2026 10:00:00/a", "c/api/endpoints/T.csv"]
    spark.createDataFrame([(k, 5) for k in keys], "key string, size_bytes bigint").write.parquet(f"{tmp_path}/storage_objects.parquet")
    rows = {tuple(r)[3:] for r in U.staging_cleanup_plan(spark, str(tmp_path)).collect()}
    assert rows == {("31-01-2026 10:00:00", 2, 10, True), ("01-02-2026 10:00:00", 1, 5, False)}


def test_history_ends_with_a_change_or_a_deletion(spark, tmp_path):
    bodies = [
        '[{"id": 1, "a": 1.0, "b": 2}, {"id": 2}]', '[{"b": 2, "a": 1.0, "id": 1}]', "[]",
        '[{"id": 1, "a": 1, "b": 2}, {"id": 2}, {"id": 3, "v": 1}, {"id": 3, "v": 2}, {"x": 1}]',
    ]
    runs = [run(i, "e", day=i) for i in range(4)]
    pages = [page(f"p{i}", i, "e", 0, body) for i, body in enumerate(bodies)]
    folder = write_tables(spark, tmp_path / "in", [config("e")], runs, pages + pages[:1])
    rows = {(r.record_id, r.from_run_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in record_history(spark, folder, str(tmp_path)).collect()}
    # Run 2 holds no record and so deletes none; run 3 writes 1 for 1.0.
    assert rows == {("1", 0, 1, 4), ("1", 3, 4, None), ("2", 0, 1, 2), ("2", 3, 4, None), ("3", 3, 4, None)}
    texts = {r.record for r in spark.read.parquet(f"{tmp_path}/record_history").filter("record_id = 3").collect()}
    assert texts == {'{"id":3,"v":2}'}


def test_quarantine_counts_each_item_once(spark, tmp_path):
    # The bodies and the second file are broken on purpose.
    pages = [page("a", 1, "e", 0, "[1"), page("b", 1, "e", 1, "é", 500), page("c", 1, "e", 2, None, 204), page("d", 1, "e", 3, [{}])]
    files = [("f/x.json", 1, ""), ("f/x.json", 1, ""), ("y.json", 1, "{é"), ("f/z.csv", 1, "{")]
    landed = {"landed_files": ([(p, run(1, "e")["started_at"], n, t) for p, n, t in files], "path string, modified_at timestamp, size_bytes bigint, content string")}
    folder = write_tables(spark, tmp_path / "in", [config("e")], [run(1, "e")], pages + pages[:1], landed)
    for _ in range(2):
        rows = {tuple(r) for r in U.quarantine_report(spark, folder, str(tmp_path)).collect()}
        assert rows == {
            ("page", "1", "bad_json", 1, 2), ("page", "1", "error", 1, 2), ("page", "1", "no_data", 1, 0), ("file", "f", "unparsable", 1, 0), ("file", "", "unparsable", 1, 3),
        }

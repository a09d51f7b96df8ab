"""The archive of landed files: types widen from batch to batch and no earlier value is lost."""

from __future__ import annotations

from datetime import datetime, timezone

from restshred.plans import archive as A

FILE_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content string"
FOLDER = ("acme", "S1", "orders")


def _files(spark, *contents, folder="acme/S1/orders/run", start=0):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(f"{folder}/p{start + i}.json", at, len(text), text) for i, text in enumerate(contents)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def _columns(spark, root):
    return {r.path: (r.type, r.filled) for r in A.archive_columns(spark, root).collect()}


FIRST = '[{"id": 1, "price": 1.50, "code": 1.50, "tags": [1, null], "who": {"a.b": true}, "none": null, "empty": []}]'
SECOND = '{"data": [{"id": 12345678901234567890, "code": "x", "tags": [2.5], "who": "me", "Id": 3}, 7]}'


def test_columns_widen_and_keep_earlier_rows_whatever_the_order(spark, tmp_path):
    results = []
    for name, order in (("forth", [FIRST, SECOND]), ("back", [SECOND, FIRST])):
        root = str(tmp_path / name)
        for text in order:
            files = _files(spark, text, start=int(text is SECOND))
            A.add_files(files, root)
            A.add_files(files, root)  # nothing is taken twice
        results.append(_columns(spark, root))
        rows = {r.price: r for r in A.read_archive(spark, root, *FOLDER).collect()}
        assert len(rows) == 2
        assert (rows[1.5].code, rows[None].code) == ("1.50", "x")
        assert (rows[1.5].tags, rows[None].tags) == ([1.0, None], [2.5])
        assert (rows[1.5].who, rows[None].who) == ('{"a.b":true}', '"me"')
        assert rows[None].id_2 == 1.2345678901234567e19 and rows[None].Id == 3
        assert [(r.reason, r.record) for r in A.read_quarantine(spark, root).collect()] == [("no_object", "7")]
    assert results[0] == results[1] == {
        "id": ("DOUBLE", 2), "Id": ("BIGINT", 1), "price": ("DOUBLE", 1), "code": ("STRING", 2), "tags[]": ("DOUBLE", 2), "who": ("STRING", 2),
    }


def test_unchanged_types_add_rows_only(spark, tmp_path):
    root = str(tmp_path)
    A.add_files(_files(spark, '{"id": 1, "o": {"k": [[{"n": 1}]]}}'), root)
    A.add_files(_files(spark, '{"id": 2, "o": {"k": [[{"n": 2}], []]}}', start=1), root)
    log = A._log(spark, root)
    assert len({r.batch for r in log}) == 2 and len({r.version for r in log}) == 1
    rows = sorted((r.id, [[e.n for e in inner] for inner in r.o.k]) for r in A.read_archive(spark, root, *FOLDER).collect())
    assert rows == [(1, [[1]]), (2, [[2], []])]
    assert _columns(spark, root) == {"id": ("BIGINT", 2), "o.k[][].n": ("BIGINT", 2)}


def test_files_set_aside(spark, tmp_path):
    root = str(tmp_path)
    # The second text is cut off on purpose.
    A.add_files(_files(spark, "", '{"id": 1', "[]", folder="acme/S1/orders/run").union(_files(spark, '{"id": 1}', folder="loose")), root)
    A.add_files(_files(spark, ""), root)
    assert sorted(r.reason for r in A.read_quarantine(spark, root).collect()) == ["odd_path", "unparsable", "unparsable"]
    assert _columns(spark, root) == {}

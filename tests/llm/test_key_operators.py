"""URL verdicts, vector search and shards against plain restatements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from restshred.llm import pivot_search, sharding, url_filter

LISTED = [("org/", "allow", True), ("example.org/es/", "block", True), ("example.org/en/1", "block", True), ("spam.example.org/", "block", False), ("spam.net/", "block", False)]


def test_url_verdicts(spark):
    urls = {
        "http://Example.ORG/es/1?x=/en/": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12#top": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "https://spam.example.org/x": ("spam.example.org", "/x", "org/", "allow"),
        "https://www.spam.net/": ("www.spam.net", "/", None, "block"),
        "https://org": ("org", "", None, "allow"),
        "https://other.net/http://spam.net/": ("other.net", "/http://spam.net/", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate(urls)] * 2 + [(None, "http://x.org/", "clash")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, verdict string")
    listed = spark.createDataFrame(LISTED, "entry string, verdict string, is_rule boolean")
    got = Counter(map(tuple, url_filter.judge_urls(pages, listed).collect()))
    want = Counter({(i, *found): 2 for i, found in enumerate(urls.values())})
    assert got == want + Counter([(None, "x.org", "/", "org/", "allow")])
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0


def test_nearest_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", 10)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (400, 6))
    vectors[100:140] = vectors[7]
    again = [7, 7, 40]  # repeated rows count as candidates, but not as queries of their own
    rows = [(i, vectors[i].tolist(), 0) for i in [*range(400), *again]] + [(None, [1] * 6, 0), (900, None, 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, score int")
    got = [tuple(r) for r in pivot_search.nearest(frame, F.col("vec_id") % 20 == 0).collect()]
    want = []
    for q in range(0, 400, 20):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in [*range(400), *again] if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(got) == want
    assert pivot_search.nearest(frame.limit(0), F.lit(True)).count() == 0
    assert pivot_search.nearest(frame.where("vec_id = 3"), F.lit(True)).count() == 0


def test_shards(spark):
    rows = [(i, "é" * (i % 5), 9) for i in range(4000)] + [(3, "again", 9), (3, "again", 9), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int").repartition(7)
    placed = sharding.assign_shards(docs, sharding.balanced_tree(16)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.size for r in placed) == sorted(len((t or "").encode()) + 1 for _, t, _ in rows)
    assert len({r.shard for r in placed if r.doc_id == 3}) == 1


def test_changed_weights_move_keys_only_within_their_subtree(spark):
    tree = sharding.balanced_tree(16)
    lighter = [sharding.Shard(s.number, s.region, s.rack, 0.5 if s.number == 0 else 1.0) for s in tree]
    keys = spark.range(20_000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), lighter).alias("b"))
    for r in keys.where("a <> b").distinct().collect():
        assert r.a < 8  # the region that lost weight gives; the other one gives none

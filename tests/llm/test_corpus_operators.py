"""Spelling variants, resampling and web archives against plain restatements of what they do."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa

from restshred.llm import resampling, spelling, warc

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected_forms(texts):
    counts = Counter(w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_forms_equal_those_of_all_pairs(spark):
    """Made-up words over three letters, so that many are near each other, with counts that make chains of forms."""
    draw = random.Random(8)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(250)} | {"banana", "banane", "bananas", "aaaaaa", "aaaaaaa"}
    texts = [f"{word.title()}, " * draw.choice([3, 5, 7, 30, 160, 900]) for word in sorted(words)]
    texts += [None, "", "BANANA\U0001f600banana ÀÉÎabc łbanana " * 9, "x" * 100_000 + " " + "short " * 50, texts[0], texts[0]]
    docs = spark.createDataFrame([(text, 1, "a") for text in texts], "text string, n int, word string")
    found = [tuple(r) for r in spelling.spelling_forms(docs).collect()]
    want = expected_forms(texts)
    assert len(found) == len(want) and set(found) == want
    assert any(form != root for _, form, root, *_ in want if form)  # some forms lead on
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_pivots_are_the_best_disjoint_pair():
    draw = random.Random(1)
    for _ in range(500):
        ranks = [draw.randrange(9) for _ in range(draw.randint(5, 12))]
        a, b = spelling.pivots(ranks)
        pairs = [(max(x, y), min(x, y)) for i, x in enumerate(ranks) for y in ranks[i + 2 :]]
        assert b - a >= 2 and (max(ranks[a], ranks[b]), min(ranks[a], ranks[b])) == min(pairs)


def expected_buckets(text, run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % resampling.BUCKETS for k in range(1, run + 1) for i in range(len(words) - k + 1)]


TEXTS = [None, "", " .,!", "One two, THREE two-one", "naïve 日本語 été x", "word " * 400, "a b c d e f g h i j k l m n o p q r s t u v", "one", "x" * 3000 + " tail"]


def test_features_of_word_runs(monkeypatch):
    for block in (resampling.BLOCK_BYTES, 7, 40):  # long texts are cut between words
        monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
        for run in (1, 2, 4):
            found, words = defaultdict(Counter), Counter()
            for owner, bucket, word_owner in resampling.features(pa.array(TEXTS), run):
                words.update(word_owner.tolist())
                for text, b in zip(owner.tolist(), bucket.tolist(), strict=True):
                    found[text][b] += 1
            for i, text in enumerate(TEXTS):
                assert found[i] == Counter(expected_buckets(text, run)) and words[i] == len(expected_buckets(text, 1))


def test_resampling_draws_the_highest_scores(spark):
    rows = [(i, f"{TEXTS[i % len(TEXTS)] or ''} filler{i % 7} " * 9, i) for i in range(300)] + [(5, None, 0), (7, "again and again " * 9, 0), (None, "no id " * 20, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    target = spark.createDataFrame([("one two filler3",), (None,)], "text string")
    per_row = [(doc_id, expected_buckets(text, 1)) for doc_id, text, _ in rows]
    corpus, wanted = Counter(b for _, found in per_row for b in found), Counter(expected_buckets("one two filler3", 1))
    n, m = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    want = []
    for doc_id, found in per_row:
        weight = sum(floor(1000 * log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(found), weight, None if doc_id is None else weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))))
    got = [tuple(r) for r in resampling.resample(docs, target).collect()]
    assert Counter(r[:4] for r in got) == Counter(want)
    may = sorted((r for r in want if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    assert [r[:4] for r in sorted((r for r in got if r[4]), key=lambda r: r[4])] == may[: len(may) // 10]
    assert resampling.resample(docs.limit(0), target).count() == 0


def test_archived_pages_come_back(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "y" * 1000
    rows = [(1, "http://a/1", long), (9, "http://a/9", long), (3, None, long), (4, "http://a/\r\nx: y", None), (5, "", "short"), (6, "u", "short"), (7, "u", other), (7, "u", other), (None, "u", long), (8, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, payload string")
    got = warc.archived_pages(pages, str(tmp_path / "a")).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = html == long and page_id != 9
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 9 if again else None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    one = spark.read.format("warc").load(str(tmp_path / "a")).where("record_id = 'urn:page:4'").collect()
    assert [(r.target_uri, bytes(r.payload), r.headers["warc-type"]) for r in one] == [("http://a/%0D%0Ax: y", b"", "response")]
    assert warc.archived_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records, plain and packed without noted lengths: not all hold HTTP, and payloads look like records."""
    def record(kind, number, block, media_type):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\nContent-Type: {media_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    body = np.random.default_rng(2).bytes(200_000) + b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"
    records = [record("warcinfo", 1, b"software: x\r\n", "application/warc-fields"), record("response", 2, b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + body, "application/http;msgtype=response"), record("resource", 3, b"", "text/plain"), record("response", 4, b"HTTP/1.1 404 No\r\n\r\n", "application/http")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "_unfinished.warc.gz").write_bytes(b"half a record")
    found = warc.register(spark).read.format("warc").load(str(tmp_path))
    rows = sorted((r.record_id, r.record_type, r.payload_bytes, bytes(r.payload)) for r in found.collect())
    assert rows == sorted(2 * [("urn:x:1", "warcinfo", 13, b"software: x\r\n"), ("urn:x:2", "response", len(body), body), ("urn:x:3", "resource", 0, b""), ("urn:x:4", "response", 0, b"")])
    wanted = found.where("record_type in ('response', 'resource') and record_id like 'urn:x:%' and payload_bytes > 0 and date < '2025-01-01'")
    assert [r.record_id for r in wanted.select("record_id").collect()] == ["urn:x:2"] * 2
    reader = warc.WarcReader(str(tmp_path), found.schema)
    kept = [warc.EqualTo(("record_type",), "resource"), warc.StringStartsWith(("record_id",), "urn:")]
    left = warc.EqualTo(("payload_bytes",), 0)
    assert list(reader.pushFilters([*kept, left])) == [left] and reader.conditions == kept
    assert sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part)) == 2

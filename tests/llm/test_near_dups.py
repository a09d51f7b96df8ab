"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from restshred.llm import near_dups


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_by_all_pairs(rows):
    root = {doc_id: doc_id for doc_id, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = [(doc_id, shingles(text or "")) for doc_id, text in rows]
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: find(doc_id) for doc_id, _ in rows}


def made_up_rows():
    """Made-up texts: a large group of copies with a few to many words changed, exact copies, odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    base, rows = [word() for _ in range(120)], []
    for doc_id in range(300):
        text = list(base)
        for _ in range(draw.randint(0, 12)):
            text[draw.randrange(len(text))] = word()
        rows.append((doc_id, " ".join(text)))
    rows += [(300 + i, " ".join(word() for _ in range(40))) for i in range(50)]
    rows += [(400 + i, rows[300 + i % 5][1]) for i in range(20)]
    rows += [(500, None), (501, None), (502, ""), (503, " \n"), (504, "one two"), (505, "one two"), (506, "one three"), (507, "a " * 50_000), (508, "a " * 45_000)]
    return rows


def test_classes_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumnRenamed("doc_id", "doc_id").selectExpr("*", "1 as class_id", "2 as node")
    found = near_dups.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_by_all_pairs(rows)
    sizes = Counter(r.class_id for r in found)
    assert all(r.class_size == sizes[r.class_id] for r in found)


def test_one_of_each_class_keeps_columns_and_one_row(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "g h i j k l", None), (3, "g h i j k l", None), (None, "m n o p q r", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, class_id string")
    kept = near_dups.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
    assert near_dups.near_duplicate_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    items = draw.integers(1, 2**62, 60, dtype=np.uint64)
    weights = draw.integers(0, 9, (2, 60))
    shared = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    shingle = np.concatenate([np.repeat(items, w) for w in weights])
    text = np.repeat([0, 1], weights.sum(axis=1))
    points, total = near_dups.signatures(shingle, text, 2, size=5000)
    assert abs((points[0] == points[1]).mean() - shared) < 0.03
    assert total.tolist() == weights.sum(axis=1).tolist()

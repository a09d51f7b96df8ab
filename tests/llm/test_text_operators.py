"""Quality counts, licence places, languages, boilerplate lines and tokens against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from restshred.llm import byte_bpe, language_id, license_scan, line_dedup, packing, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, repeated rows and lines, symbols, a very long one, characters beyond ASCII."""
    return [
        (1, None), (2, ""), (3, " \n\t"), (4, "one two\none two\n\r\none two "), (5, "a b c d e f a b c d e f g"), (5, "a b c d e f a b c d e f g"),
        (6, "Under CC-BY 4.0.\nAll Rights  reserved, all rights reserved"), (7, "ccé by acc by CC by the GNU general public\nlicense"),
        (8, "Licensed under the Apache License, Version 2.0."), (9, "x#$ %&|<> *** über naïve \U0001f600 " * 3), (10, "word " * 300_000),
        (11, "I'll say ¿qué? 12345  日本語　x <|endoftext|>\n\n  İstanbul é"), (None, "a null id is a row like others here and now ok"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i and i % 2 else None, None, "clash") for i, t in texts], SCHEMA)


def expected_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    at = defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i : i + 5])].append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(docs, texts):
    rows = quality.judge(docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(got, key=repr) == sorted(((i, *expected_counts(t)) for i, t in texts), key=repr)
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_ranges_follow_the_group(spark):
    prose, table = "one two three four five six seven eight nine ten eleven %d", "| 1 | 2 | 3 | 4 | 5 | 6 | 7 | 8 | 9 | 10 | %d"
    rows = [(i, (table if i < 40 else prose) % i, "en", "tables" if i < 40 else "prose", "") for i in range(80)]
    rows += [(100, table % 100, "en", "prose", "")]
    kept = quality.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_words"]
    assert {r.doc_id for r in kept.collect()} == set(range(80))
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_license_places_and_labels(docs, texts):
    rows = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    assert len(rows) == len({i for i, _ in texts})
    found = {i: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in rows.items()}
    assert found[6] == (3, 1, 8, "cc-by,reserved", "cc-by,reserved")
    assert found[7] == (2, 4, 8, "cc-by,gpl", "cc-by,gpl")
    assert found[8] == (0, None, None, "", "apache") and rows[8].score == 1.0
    assert found[1] == found[2] == (0, None, None, "", "") and rows[10].n_words == 300_000


def test_license_notices_across_line_breaks(spark):
    """Common licence headers, wrapped as in source files, at every distance from the start of a made-up text."""
    headers = {
        "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:",
        "mpl": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this",
    }
    rows = [(100 * n + before, "filler\n" * before + header + "\nfiller" * 50) for n, header in enumerate(headers.values()) for before in range(45)]
    rows += [(1000, headers["bsd"].split("\n")[0] + " filler" * 100 + headers["bsd"].split("\n")[1])]
    found = {r.doc_id: (r.labels, r.score) for r in license_scan.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found.pop(1000) == ("", 0.0)
    assert found == {100 * n + before: (label, 1.0) for n, label in enumerate(headers) for before in range(45)}


def test_boilerplate_lines(spark):
    rows = [(i, f"Menu \nown line {i}\n\nshared by few {i // 2}", None, "a" if i % 2 else None, "") for i in range(40)]
    rows += [(100, "Menu\nonly here", None, "b", ""), (101, None, None, "a", ""), (102, "", None, "a", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got[3] == ("own line 3\n\nshared by few 1", 1) and got[4] == ("own line 4\n\nshared by few 2", 1)
    assert got[100] == ("Menu\nonly here", 0) and got[101] == (None, 0) and got[102] == ("", 0) and len(got) == 43
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_of_a_large_site(spark):
    """A header on 3 % and a footer on 2 % of 1,000 pages go; lines that only five or ten pages share stay."""
    lines = lambda i: [*["Header"] * (i % 100 < 3), f"own line {i}", *["ten pages"] * (i % 100 == 50), *["five pages"] * (i % 200 == 60), *["Footer"] * (i % 50 == 7)]
    docs = spark.createDataFrame([(i, "\n".join(lines(i)), None, "large", "") for i in range(1000)], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: "\n".join(x for x in lines(i) if x not in ("Header", "Footer")) for i in range(1000)}


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").selectExpr("*", "'x' as score", "doc_id % 4 = 2 as held_out")
    found = language_id.identify(docs, language_id.learn_profiles(docs.where("not held_out")))
    rows = found.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id int, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, language_id.learn_profiles(docs)).collect()} == {("und", 0.0)}
    assert language_id.learn_profiles(docs.limit(0)) == {}


def test_long_texts_have_the_vector_of_the_whole(monkeypatch):
    text = "un été à la mer, 7 b c d " * 40
    whole = language_id.text_vectors([text, "x", None, text[:13]])
    for size in (2, 13, 100):
        monkeypatch.setattr(language_id, "CHUNK_BYTES", size)
        assert np.allclose(language_id.text_vectors([text, "x", None, text[:13]]), whole, atol=1e-5)


def test_byte_bpe_takes_linear_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        bpe = byte_bpe.ByteBPE(f.read())
    text = "".join(np.random.default_rng(6).choice(list("abcdefghij"), 500_000))
    start = time.process_time()
    assert bpe.decode(bpe.encode(text)) == text.encode()
    assert time.process_time() - start < 20  # minutes, if each token took time in proportion to the text


def test_byte_bpe_gives_the_ids_of_tiktoken(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        bpe = byte_bpe.ByteBPE(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, special_tokens={}, mergeable_ranks={b: rank for rank, b in bpe.bytes.items()})
    rows = byte_bpe.encode_and_decode(docs, path).collect()
    want = []
    for doc_id, text in texts:
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        want.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in texts}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r["offset"], r.length))
    for i, tokens in ids.items():
        copies = sum(doc_id == i for doc_id, _ in texts)
        assert sum(n for _, n in by_doc[i]) == copies * len(tokens)
    for pieces in by_sequence.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= packing.WINDOW and at & (at - 1) == 0


def test_nonnegative_least_squares_leaves_no_better_step():
    draw = np.random.default_rng(4)
    a, b = draw.random((20, 40)), draw.random(20) * 9
    x = packing.nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and gain.max() < 1e-3 and abs(gain[x > 0]).max() < 1e-3

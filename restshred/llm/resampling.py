"""Draw the documents that resemble a target corpus, by importance resampling over hashed word runs.

Features are runs of one or more consecutive words, joined by one space and hashed to buckets by their CRC-32. A
bucket's gain is the logarithm of how much more frequent it is in the target than in the corpus; a document weighs
the mean of its features' gains. Adding Gumbel noise to the weights and keeping the largest draws documents without
replacement, in proportion to their likelihood ratio.

The features' checksums are never taken from their text. An Aho-Corasick automaton holds the distinct words of a
block of texts, each between two delimiters, with its checksum and length. One scan gives these for every word in
turn, and the checksum of a run follows from those of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import in_small_batches, staged
from restshred.operators.paging import global_index

BUCKETS = 10_000
#: Bytes of text that share an automaton. A longer text is cut between words.
BLOCK_BYTES = 4_000_000
LEAST_WORDS = 20

#: Bytes of words, A to Z in lower case; others (ASCII without letters and digits) part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@lru_cache(maxsize=1)
def _shifts() -> list[np.ndarray]:
    """For each k, what 2**k zero bytes behind a text do to its CRC-32, as a table for each of its four bytes."""
    bits = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        bits = np.where(bits & 1, (bits >> 1) ^ np.uint32(0xEDB88320), bits >> 1)
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(value >> 8) ^ bits[value & 0xFF]]
    while len(tables) < 31:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts end to end from the CRC-32 of each and the second one's bytes."""
    for k, table in enumerate(_shifts()):
        if not (length >> k).any():
            break
        first = np.where(length >> k & 1, _shifted(first, table), first)
    return first ^ second


def _blocks(texts: pa.Array, run: int) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
    """Pieces of texts in blocks of bounded size, with each one's text number and how many words it repeats.

    Pieces start and end with a delimiter. One that goes on with a text starts with the last words of the one before it.
    """
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        rest = " " + (text.as_py() or "").encode().translate(_WORD_BYTES).decode("latin-1") + " "
        at, before = 0, []
        while at < len(rest) - 1:
            end = rest.index(" ", min(at + BLOCK_BYTES, len(rest) - 1))
            owners.append((i, len(before)))
            pieces.append("".join(f" {word}" for word in before) + rest[at : end + 1])
            size += len(pieces[-1])
            if run > 1 and end < len(rest) - 1:
                before = [word for word in pieces[-1].split(" ") if word][1 - run :]
            at = end
            if size >= BLOCK_BYTES:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def _scan(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32, length in bytes and piece of every word, in order."""
    text = "".join(pieces)
    words = set(text.split(" "))
    words.discard("")
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word} ", zlib.crc32(word.encode("latin-1")) | len(word) << 32)
    automaton.make_automaton()
    end, payload = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2).T
    piece = np.searchsorted(np.cumsum([len(p) for p in pieces]), end, "right")
    return (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32, piece


def features(texts: pa.Array, run: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number and bucket of every run of one to ``run`` words, and the text number of every word; block by block."""
    space = np.uint32(zlib.crc32(b" "))
    for owners, pieces in _blocks(texts, run):
        crc, length, piece = _scan(pieces)
        owner, repeated = np.array(owners, np.int64).reshape(-1, 2).T
        place = np.arange(len(crc)) - np.searchsorted(piece, piece)
        texts_of, buckets = [], []
        runs = crc
        for k in range(run):
            if k:  # the run that starts at each word grows by the word k places further on
                runs = joined_crc(joined_crc(runs[:-1], space, np.int64(1)), crc[k:], length[k:])
            last = np.arange(k, k + len(runs))
            whole = (piece[last - k] == piece[last]) & (place[last] >= repeated[piece[last]])
            texts_of.append(owner[piece[last[whole]]])
            buckets.append((runs[whole] % BUCKETS).astype(np.int64))
        yield np.concatenate(texts_of), np.concatenate(buckets), owner[piece[place >= repeated[piece]]]


def bucket_counts(texts: DataFrame, run: int = 1) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket. Tasks and Spark add up; one row a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, bucket, _ in features(batch.column("text"), run):
                total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["bucket", "n"])

    parts = in_small_batches(texts).select("text").mapInArrow(count, "bucket int, n bigint")
    out = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, one feature added to each."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, run: int = 1, seed: int = 2024) -> DataFrame:
    """Weight of every row of ``docs`` and the place of those drawn: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.

    Words are runs of letters, digits and characters beyond ASCII in the whole ``text``, A to Z in lower case. ``weight``
    is the mean gain of the row's features, rounded down, 0 without any. ``score`` adds noise that depends on ``seed`` and
    ``doc_id`` alone. Of the rows with at least 20 words, ``percent`` of a hundred with the highest scores are drawn, equal
    ones by ``doc_id``; ``rank`` counts them from 1 and is null for all others. A null text has no words. A row with a null
    ``doc_id`` has no score and isn't drawn. Rows that repeat a ``doc_id`` are judged one by one. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    gain = gains(bucket_counts(docs, run), bucket_counts(target, run))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, words, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for owner, bucket, word_owner in features(batch.column("text"), run):
                n += np.bincount(owner, minlength=len(n))
                words += np.bincount(word_owner, minlength=len(n))
                total += np.bincount(owner, gain[bucket], len(n)).astype(np.int64)
            columns = [batch.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1)), pa.array(words)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "n_words"])

    weighed = in_small_batches(docs).mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint, n_words bigint")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("may_be_drawn", (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull())
    # Ranking looks at its rows twice, so they are stored first.
    placed = global_index(staged(scored), [F.desc("may_be_drawn"), F.desc("score"), F.col("doc_id")], name="place")
    n_drawn = placed.agg(F.count_if("may_be_drawn")).first()[0] * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < n_drawn, F.col("place") + 1).alias("rank"))

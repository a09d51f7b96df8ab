"""Language identification with hyperdimensional profiles of letter trigrams.

Each letter has a random vector of +1 and -1. A trigram's vector binds those of its letters: their product,
the first letter's rotated twice and the second's once, so that order counts. A text is the sum of its
trigrams' vectors, a language the sum of its texts of unit length. A text gets the language whose profile has
the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from restshred.llm.staging import in_small_batches
from restshred.llm.texts import CHUNK_BYTES, release_memory

UNKNOWN = "und"
DIMENSIONS = 512
#: Letters a to z are told apart; all others share the remaining numbers. 0 is whatever isn't a letter.
LETTERS = 40


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """Number of every code point's lower-case letter."""
    out = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            low = ord(letter.lower()[0])
            out[c] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return out


def _trigram_vectors(numbers: np.ndarray) -> np.ndarray:
    """Vectors of trigrams, each given as the number that its three letters' numbers make up."""
    letter = np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    first, second = np.roll(letter, 2, axis=1), np.roll(letter, 1, axis=1)
    return first[numbers // LETTERS**2] * second[numbers // LETTERS % LETTERS] * letter[numbers % LETTERS]


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, bool, bool]], list[str]]]:
    """Texts in runs of bounded size; a very long text comes in several pieces that overlap by two characters.

    Each piece has its text's number and whether the text starts before it and goes on behind it.
    """
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), CHUNK_BYTES):
            owners.append((i, at > 0, at + CHUNK_BYTES < len(text)))
            pieces.append(text[max(0, at - 2) : at + CHUNK_BYTES])
            size += len(pieces[-1])
            if size >= CHUNK_BYTES // 2 or len(pieces) == 500:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each whole text; zeros for one without letters. Runs of other characters part the words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for owners, pieces in _pieces(texts):
        codes = np.frombuffer(("\n\n" + "\n\n".join(pieces) + "\n\n").encode("utf-32-le", "replace"), np.uint32)
        letter = _letter_numbers()[codes].astype(np.int32)
        trigram = (letter[:-2] * LETTERS + letter[1:-1]) * LETTERS + letter[2:]
        kept = (letter[1:-1] > 0) | ((letter[:-2] > 0) & (letter[2:] > 0))
        ends = np.cumsum([len(p) + 2 for p in pieces])
        owner, starts_before, goes_on = map(np.array, zip(*owners, strict=True))
        inner = np.concatenate([ends[goes_on] - 2, (ends - [len(p) + 2 for p in pieces])[starts_before]])
        kept[inner] = kept[inner + 1] = False  # trigrams with the edge of a cut
        piece = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))[: len(trigram)]
        trigram, piece = trigram[kept[: len(trigram)]], piece[kept[: len(piece)]]
        seen = np.flatnonzero(np.bincount(trigram, minlength=LETTERS**3))
        if len(seen):
            column = np.zeros(LETTERS**3, np.int64)
            column[seen] = np.arange(len(seen))
            counts = np.bincount(piece * len(seen) + column[trigram], minlength=len(pieces) * len(seen)).reshape(len(pieces), -1)
            np.add.at(out, owner, counts.astype(np.float32) @ _trigram_vectors(seen).astype(np.float32))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_profiles(labelled: DataFrame) -> dict[str, list[float]]:
    """Unit profile of each language in ``lang`` from the rows' ``text``; rows without either are left out.

    Each task sums its own texts; Spark adds the sums. What returns to the driver is one vector for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            vectors = text_vectors(batch.column("text").to_pylist())
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["lang", "dimension", "total"]
            )

    parts = in_small_batches(labelled).select("text", "lang").where("lang is not null and text is not null").mapInArrow(bundle, "lang string, dimension int, total double")
    sums = parts.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "total"))).alias("profile")).collect()
    profiles = {r.lang: np.array([p.total for p in r.profile]) for r in rows}
    return {lang: (p / max(float(np.linalg.norm(p)), 1e-9)).tolist() for lang, p in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, list[float]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    ``score`` is the cosine with the predicted language's profile, 0 to 1. A null text, one without letters, and
    every text when there are no profiles get ``und`` and 0. Equal cosines go to the name that sorts first.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        vectors = text_vectors(texts.to_pylist())
        release_memory()
        known = vectors.any(axis=1) & bool(names)
        cosines = vectors @ matrix.T if names else np.zeros((len(texts), 1))
        found = np.where(known, np.array(names or [UNKNOWN], object)[cosines.argmax(axis=1)], UNKNOWN)
        score = np.where(known, cosines.max(axis=1).astype(float).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang_pred", "score"])

    plain = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return in_small_batches(docs).select(*plain, predict("text").alias("_language")).select(*plain, "_language.*")

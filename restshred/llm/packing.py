"""Pack tokenised documents into training sequences without padding.

Long documents first give whole windows. The rests of a block of documents are then combined: all pairs and
triples of length classes that fill a window are listed, and non-negative least squares finds how often to use
each so that together they match the block's histogram of lengths. The counts are rounded down and the rests
dealt to them. What remains fills the gaps greedily, cut where a window is full. The last tokens of a block
become sequences of 2048, 1024 and so on down, so no sequence needs padding.

A block is a few million tokens of one partition: packing needs no shuffle, and its memory doesn't grow with the data.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from restshred.llm.staging import in_small_batches
from restshred.llm.texts import release_memory

WINDOW = 4096
END_OF_DOCUMENT = 2
BLOCK_TOKENS = 4_000_000
#: Lengths are rounded up to one of so many classes.
CLASSES = 64
#: Bytes that the ids of known words may take, about, and the longest word worth remembering.
REMEMBERED_BYTES, REMEMBERED_CHARS = 80_000_000, 64
#: Bytes of a remembered word besides its characters and ids: two objects and their place in a dictionary.
WORD_BYTES = 200

#: Letters that have one lower-case form and no decomposed spelling in a word like this.
LATIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
#: Punctuation that is encoded apart from the word before it.
MARKS = ".,;:!?"

Piece = tuple[int, int, int]  # document, start, length


class WordIds:
    """Ids of whole texts. Tokens of this vocabulary never span a space or line feed, so each word is encoded once.

    Known words are kept in two generations. When the young one has taken its half of the memory, it replaces the old
    one; words of the old one that come up again join the young one. So frequent words stay, however many rare ones pass.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        steps = ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the vocabulary writes letters beyond ASCII.
        self.letters = {c: steps.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x180)}
        self.marks = {"": b""}
        self.merges = self.tokenizer.model.tokenize

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) * WORD_BYTES > REMEMBERED_BYTES // 2:
            self.old, self.known = self.known, {}
        known = self.known.get
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        ids = [list(map(known, words)) for words in split]
        partial = [i for i, found in enumerate(ids) if None in found]
        if partial:
            missing = {word for i in partial for word, found in zip(split[i], ids[i], strict=True) if found is None}
            old, encode = self.old.get, self._encode_word
            self.known.update([(word, old(word) or encode(word)) for word in missing])
            for i in partial:
                ids[i] = list(map(known, split[i]))
            for word in missing:
                if len(word) > REMEMBERED_CHARS:
                    del self.known[word]
        return [b"".join(found) for found in ids]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word. One of Latin letters goes straight to the merges, which takes a third of the time."""
        letters = word.rstrip(MARKS)
        if letters.isascii() and letters.isalpha():
            tokens = self.merges(letters.lower())
        elif LATIN_WORD.fullmatch(letters):
            tokens = self.merges(letters.lower().translate(self.letters))
        else:
            return self._encode_any(word)
        marks = word[len(letters) :]
        if marks not in self.marks:
            if len(self.marks) > 1000:
                self.marks = {"": b""}
            self.marks[marks] = self._encode_any(marks)
        return array("I", [token.id for token in tokens]).tobytes() + self.marks[marks]

    def _encode_any(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's whole chain of steps."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _loaded(tokenizer: bytes) -> WordIds:
    """One encoder for all tasks of a Python process, so that words are remembered from task to task."""
    return WordIds(tokenizer)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest |a @ x - b|, by growing the set of columns in use (Lawson and Hanson)."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-6 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (best[used] > 0).all():
                break
            falls = used & (best <= 0)
            step = (x[falls] / np.maximum(x[falls] - best[falls], 1e-12)).min()
            x += step * (best - x)
            used &= x > 1e-9
            x[~used] = 0
        x = best
    return x


@lru_cache(maxsize=1)
def _combinations() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Up to three length classes that fill a window, and how often each has each class."""
    n = CLASSES
    found = [(n,)] + [(i, n - i) for i in range(1, n // 2 + 1)]
    found += [(i, j, n - i - j) for i in range(1, n // 3 + 1) for j in range(i, (n - i) // 2 + 1)]
    uses = np.zeros((n + 1, len(found)))
    for k, classes in enumerate(found):
        for c in classes:
            uses[c, k] += 1
    return found, uses


def combine(rests: list[Piece]) -> tuple[list[list[Piece]], list[Piece]]:
    """Groups of pieces that nearly fill a window each, and the pieces that no group took."""
    by_class: list[list[Piece]] = [[] for _ in range(CLASSES + 1)]
    for piece in rests:
        by_class[-(-piece[2] * CLASSES // WINDOW)].append(piece)
    combinations, uses = _combinations()
    counts = nonnegative_least_squares(uses, np.array([len(x) for x in by_class], float))
    groups = []
    for k in np.argsort(-counts):
        for _ in range(int(counts[k] + 1e-6)):
            if any(len(by_class[c]) < combinations[k].count(c) for c in combinations[k]):
                break
            groups.append([by_class[c].pop() for c in combinations[k]])
    return groups, [piece for pieces in by_class for piece in pieces]


def pack(lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these numbers of tokens."""
    sequence = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - n % WINDOW, WINDOW):
            yield doc, start, WINDOW, sequence, 0
            sequence += 1
    groups, loose = combine([(doc, n - n % WINDOW, n % WINDOW) for doc, n in enumerate(lengths) if n % WINDOW])
    left = sum(n for group in groups for _, _, n in group) + sum(n for _, _, n in loose)
    while left:
        room = size = WINDOW if left >= WINDOW else 1 << (left.bit_length() - 1)
        pieces = groups.pop() if groups and size == WINDOW else []
        while room:
            if not pieces:
                if not loose:
                    loose = groups.pop(0)
                pieces = [loose.pop()]
            doc, start, n = pieces.pop()
            taken = min(n, room)
            yield doc, start, taken, sequence, size - room
            room -= taken
            if taken < n:
                loose.append((doc, start + taken, n - taken))
        sequence += 1
        left -= size


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence, each of 4096 tokens or a smaller power of two.

    A document's tokens are the ids of its whole ``text`` (null: none) and an end-of-document id. Returns for each piece
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Rows that repeat a
    ``doc_id`` are packed like others. ``tokenizer_file`` is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded(tokenizer.value)
        first = TaskContext.get().partitionId() << 36
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        ids: list[bytes] = []
        doc_ids: list[int | None] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            rows = [
                (doc_ids[doc], start, n, zlib.crc32(memoryview(ids[doc])[4 * start : 4 * (start + n)]), len(ids[doc]) // 4, first + sequence, offset)
                for doc, start, n, sequence, offset in pack([len(x) // 4 for x in ids])
            ]
            first = max(row[5] for row in rows) + 1
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                for doc_id, encoded in zip(part.column("doc_id").to_pylist(), words.encode(part.column("text").to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(encoded + end)
                    size += len(encoded) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, doc_ids, size = [], [], 0
        if ids:
            yield block()
        ids, doc_ids = [], []
        release_memory()

    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, ", ".join(f"`{name}` bigint" for name in names))

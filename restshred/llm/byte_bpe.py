"""Byte-level BPE in linear time, from a file of token ranks.

A piece of text is covered with the longest tokens that fit, found by one pass of an Aho-Corasick automaton
over its bytes (each byte stands as the Latin-1 character of its number, since the automaton takes text). Such
a cover is the one that BPE's merges give exactly if no two neighbours in it would have merged otherwise. Whether
two tokens can stand side by side is worked out once and remembered. Where a token can't follow the last one, a
shorter one is tried, then the last one is taken back; a position from which nothing led to the end isn't tried again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import in_small_batches

#: Split pattern of the vocabulary: contractions, words, numbers and other runs with a space before, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs that a task remembers before it starts anew, and the longest piece worth remembering.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 64


class ByteBPE:
    """Encoder and decoder for one vocabulary, given as the text of its rank file."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.bytes = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        #: The two parts that a token was last merged from; a single byte has none.
        self.parts = {token: self.last_merge(token) for token in self.ranks}
        usable = [token for token in self.ranks if len(token) == 1 or self.parts[token]]  # the others never come out of the merges
        self.automaton = ahocorasick.Automaton()
        for token in usable:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.usable = set(usable)
        self.longest = max(map(len, usable))
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """Merge the token's bytes by rank, the first of equals, until two parts are left; None if they get stuck before."""
        parts = list(token)
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
            if rank == 1 << 40:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def fits(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens side by side.

        Their merges are undone, the latest first, to see each pair that once met at the border. The tokens don't
        fit if such a pair would have merged before the merge that came next in either token.
        """
        next_merge = float("inf")
        while True:
            if self.ranks.get(left + right, next_merge) < next_merge:
                return False
            of_left = self.ranks[left] if len(left) > 1 else -1
            of_right = self.ranks[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                next_merge, left = of_left, self.parts[left][1]
            else:  # of equal ranks the border's merge is first, as it stands further left
                next_merge, right = of_right + 0.5, self.parts[right][0]

    def shortened(self, token: str) -> str:
        """The longest token that this one begins with, other than itself; empty for a single byte."""
        if (known := self.shorter.get(token)) is None:
            known = token[:-1]
            while known and known not in self.usable:
                known = known[:-1]
            self.shorter[token] = known
        return known

    def cover(self, text: str) -> list[str]:
        """Tokens of one piece, given as Latin-1 text of its bytes."""
        if text in self.usable:
            return [text]
        longest = lambda at: next(self.automaton.iter_long(text[at : at + self.longest]))[1]  # the automaton would copy a whole text
        found: list[str] = []
        position, closed = 0, set()
        token = longest(0)
        while True:
            last = found[-1] if found else ""
            while token:
                if position + len(token) not in closed:
                    if not last:
                        break
                    if (known := self.pairs.get((last, token))) is None:
                        if len(self.pairs) >= REMEMBERED:
                            self.pairs.clear()
                        known = self.pairs[last, token] = self.fits(last, token)
                    if known:
                        break
                token = self.shortened(token)
            if token:
                found.append(token)
                position += len(token)
                if position == len(text):
                    return found
                token = longest(position)
            else:
                closed.add(position)
                token = found.pop()
                position -= len(token)
                token = self.shortened(token)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces, out = self.pieces, []
        for piece in self.split.findall(text):
            ids = pieces.get(piece)
            if ids is None:
                ids = b"".join(map(self.packed.__getitem__, self.cover(piece.encode().decode("latin-1"))))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(pieces) >= REMEMBERED:
                        pieces.clear()
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Bytes that ids from ``encode`` stand for."""
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _loaded(ranks: bytes) -> ByteBPE:
    """One encoder for all tasks of a Python process."""
    return ByteBPE(ranks)


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Digest of each row's tokens: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    The ids of the whole ``text`` (null: empty) are hashed as little-endian unsigned 32-bit integers, then decoded,
    and the decoded bytes hashed. ``rank_file`` is read on the driver and sent to the tasks; it has the vocabulary's size.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            n, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digest, schema)

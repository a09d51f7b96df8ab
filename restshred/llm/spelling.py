"""Spelling variants of a corpus's words, found with pivotal bigrams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Bigrams are ranked from
rare to frequent. Each word gets two pivots: disjoint bigrams, so that one edit spoils at most one of them, chosen
by dynamic programming so that the more frequent one is as rare as possible. A word's prefix holds its bigrams up to
the rank of that pivot. Of two near words, a pivot of the one with the lower-ranked pivots survives in the other's
prefix, at the same place or one beside it. So joining pivots with prefixes finds all near pairs; each is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import in_small_batches, staged

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near one that is at least so many times as frequent.
TIMES = 5
#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 500_000

#: Letters by their Latin-1 byte, A to Z in lower case; every other byte parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Differences in length and place that one edit before or behind a bigram makes.
_SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            # Characters beyond Latin-1 become question marks, which part words as well.
            words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
            counts.update(word for word in words if len(word) >= MIN_LETTERS)
            if len(counts) >= WORDS_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of six letters or more in ``text``, if there are at least five.

    A word is a longest run of letters from A to Z and from U+00C0 to U+00FF, of which only A to Z are lower-cased.
    """
    parts = in_small_batches(docs).select("text").mapInArrow(_count_words, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def pivots(ranks: list[int]) -> tuple[int, int]:
    """Places of two disjoint bigrams, given by rank, whose larger rank is smallest (then the smaller one)."""
    best = None
    low = 0  # place of the rarest bigram that ends before the current one starts
    for place in range(2, len(ranks)):
        if ranks[place - 2] < ranks[low]:
            low = place - 2
        pair = (max(ranks[low], ranks[place]), min(ranks[low], ranks[place]), low, place)
        best = min(best or pair, pair)
    return best[2], best[3]


def _bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def _entries(words: DataFrame) -> DataFrame:
    """Every bigram of each word's prefix, with its place and whether it is a pivot.

    ``reach`` is the rank of the word's more frequent pivot. There are 90 letters, so at most 8,100 bigrams
    are ranked on the driver.
    """
    bigrams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("bigram"))
    counted = bigrams.groupBy("bigram").count().collect()
    rank = {r.bigram: i for i, r in enumerate(sorted(counted, key=lambda r: (r["count"], r.bigram)))}

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                ranks = [rank[bigram] for bigram in _bigrams(word)]
                chosen = pivots(ranks)
                reach = max(ranks[place] for place in chosen)
                rows += [(word, n, len(ranks), reach, r, place, place in chosen) for place, r in enumerate(ranks) if r <= reach]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["word", "n", "size", "reach", "bigram", "place", "is_pivot"]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
    return words.select("word", "n").mapInArrow(entries, "word string, n bigint, size int, reach int, bigram int, place int, is_pivot boolean")


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of near words once: ``a`` < ``b`` with their counts ``n_a`` and ``n_b``."""
    entries = staged(_entries(words))
    shifts = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(later).alias("later")) for longer, later in _SHIFTS])
    pivot = entries.where("is_pivot").withColumn("shift", F.explode(shifts)).select(
        F.col("word").alias("x"), F.col("n").alias("n_x"), F.col("reach").alias("reach_x"), "bigram",
        (F.col("size") + F.col("shift.longer")).alias("size"), (F.col("place") + F.col("shift.later")).alias("place"),
    )
    prefix = entries.select(F.col("word").alias("y"), F.col("n").alias("n_y"), F.col("reach").alias("reach_y"), "bigram", "size", "place")
    near = pivot.join(prefix, ["bigram", "size", "place"]).where((F.col("reach_x") <= F.col("reach_y")) & (F.levenshtein("x", "y", 1) == 1))
    first = F.col("x") < F.col("y")
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return near.select(either("x", "y").alias("a"), either("y", "x").alias("b"), either("n_x", "n_y").alias("n_a"), either("n_y", "n_x").alias("n_b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Last form that each ``word`` leads to. Each round doubles the steps taken.

    A form is at least five times as frequent as its word, so chains are short and never lead back.
    """
    ahead = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(ahead.join(further, "root", "left"))
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ahead


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The corpus's words with their usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words and their counts ``n`` are those of ``word_counts`` over ``text``. ``n_near`` counts a word's near words.
    ``form`` is the most frequent of them (of equals, the first in code-point order), if it is at least five times as
    frequent as the word, else null; ``form_n`` is its count. ``root`` is where the forms lead in the end, the word itself
    if it has none. Null and empty texts have no words; repeated rows count as often as they stand; other columns are ignored.
    """
    words = staged(word_counts(docs))
    pairs = staged(near_pairs(words))
    both = pairs.select(F.col("a").alias("word"), F.col("n_b").alias("near_n"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("n_a").alias("near_n"), F.col("a").alias("near"))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    near = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n"))
    usual = F.col("near_n") >= TIMES * F.col("n")
    found = staged(words.join(near, "word", "left").select("word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )

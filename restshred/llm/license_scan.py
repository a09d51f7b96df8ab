"""Find licence notices: fixed phrases by their place, and known notices by an exact set-similarity join.

A text is cut into overlapping blocks of words, so that each notice lies whole in one of them whatever its line breaks.
A block matches a notice if it holds at least a given share of the notice's distinct words. To find every such block
without comparing all blocks with all notices, words are ordered by how rare they are in the whole corpus. A block that
holds enough of a notice must share a word with it among the first few of either; blocks with too few of the words, or
that first meet too far back, can't reach the share. What remains is counted exactly.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import staged

#: Phrases that always give a label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wordings of short licence notices, and the first sentences of common licences.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
CONTAINMENT = 0.9

#: Characters between words. All others are ASCII letters and digits, and everything beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text):
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), f"{_BETWEEN}+"), lambda w: w != "")


def _needed(words: list[str], containment: float) -> int:
    return math.ceil(containment * len(set(words)) - 1e-9)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every row of ``docs`` (``doc_id``, ``text``), over its whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where the words of a phrase stand one after another), ``first_word``
    and ``last_word`` (their smallest and largest start, counted in words from 0; null without any), ``base_labels``,
    ``labels`` (with those of notices; both sorted, distinct, joined by commas) and ``score``: the largest share of a notice's
    words that a block holds if it reaches ``containment``, 1 with a phrase, else 0. A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    phrase_words = {p: p.split() for p in phrases}
    any_phrase = "|".join(f"{_BETWEEN}+".join(words) for words in phrase_words.values())
    has_phrase = text.rlike(f"(?i)(?<!{_WORD})(?:{any_phrase})(?!{_WORD})")

    notice_words = {label: sorted(set(notice.split())) for label, notice in notices.items()}
    vocabulary = sorted({w for words in notice_words.values() for w in words})
    fewest = min(_needed(words, containment) for words in notice_words.values())
    # A text that lacks too many words of every notice has no block with enough of them. An array of one holds its words,
    # so that they are looked up once for all notices.
    held = F.array(F.array_intersect(F.split(F.lower(text), f"{_BETWEEN}+"), F.lit(vocabulary)))
    has_enough = lambda h, words: F.size(F.array_intersect(h, F.lit(words))) >= _needed(words, containment)
    may_match = F.exists(held, lambda h: (F.size(h) >= fewest) & reduce(or_, [has_enough(h, words) for words in notice_words.values()]))
    scanned = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.regexp_count(text, F.lit(f"{_WORD}+")).cast("bigint").alias("n_words"),
        F.when(has_phrase | may_match, _words(text)).alias("words"),
    ))

    # Blocks are twice as long as the longest notice and start at every such length. Only a notice's words can count, so
    # of each block just those are kept, and blocks with too few of them go at once.
    step = max(len(notice.split()) for notice in notices.values())
    first_words = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    cut = F.transform(first_words, lambda first: F.array_intersect(F.slice("words", first, 2 * step), F.lit(vocabulary)))
    cut = F.filter(cut, lambda block: F.size(block) >= fewest)
    blocks = staged(scanned.where("words is not null").select("row", F.posexplode(cut).alias("block", "words")))
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()  # at most the notices' words
    rarity = {r["word"]: (r["count"], r["word"]) for r in counts}
    order = sorted(vocabulary, key=lambda w: rarity.get(w, (0, w)))
    index = []
    for label, words in notice_words.items():
        needed, ordered = _needed(words, containment), sorted(words, key=order.index)
        index += [(word, label, place, needed, ordered) for place, word in enumerate(ordered[: len(ordered) - needed + 1])]
    index = docs.sparkSession.createDataFrame(index, "word string, label string, place int, needed int, notice array<string>")

    ordered_block = F.filter(F.lit(order), lambda w: F.array_contains("words", w))
    tokens = blocks.select("row", "block", ordered_block.alias("words")).select("row", "block", "words", F.posexplode("words").alias("at", "word"))
    room = 1 + F.least(F.size("notice") - F.col("place"), F.size("words") - F.col("at")) - 1
    near = (F.size("words") >= F.col("needed")) & (F.col("at") <= F.size("words") - F.col("needed")) & (room >= F.col("needed"))
    pairs = tokens.join(F.broadcast(index), "word").where(near)
    shared = F.size(F.array_intersect("words", "notice"))
    matched = pairs.where(shared >= F.col("needed")).groupBy("row").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("notice")).alias("share"))

    size = F.size("words")
    places = lambda words: F.filter(
        F.sequence(F.lit(0), F.greatest(size - len(words), F.lit(0))), lambda i: F.slice("words", i + 1, len(words)) == F.lit(words)
    )
    hits = {label: F.when(F.col("words").isNotNull(), places(phrase_words[p])) for p, label in phrases.items()}
    starts = F.flatten(F.array(*[F.coalesce(h, F.lit([]).cast("array<int>")) for h in hits.values()]))
    base = F.filter(F.array(*[F.when(F.size(h) > 0, F.lit(label)) for label, h in hits.items()]), lambda x: x.isNotNull())
    found = scanned.select("row", "doc_id", "n_words", starts.alias("starts"), base.alias("base")).join(staged(matched), "row", "left")
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.lit([]).cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )

"""Quality rules whose thresholds adapt to each language and source.

A first pass measures every text. Quantile sketches of the measures, which Spark merges
across tasks, then give each (lang, source) group its usual range; a document far outside
the range of its own group is rejected. So a source of tables or code isn't judged by the
habits of prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from restshred.llm.staging import in_small_batches, staged
from restshred.llm.texts import SHINGLE_WORDS, chunks, counted, running
from restshred.operators.joins import join_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A measure is out of range beyond the group's upper quartile by this many spreads (or below the lower one).
FENCE = 6.0
#: Share of the group outside of which the quartile-like quantiles are read.
LOW, HIGH = 0.25, 0.75
#: Measures of the adaptive rules and the least spread that each is given, so that uniform groups don't reject small differences.
MEASURES = {"mean_word_chars": 1.0, "symbol_share": 0.02, "dup_line_share": 0.1}

_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over each whole text.

    A word is a run of characters other than ASCII white space. ``word_chars``: characters in words.
    ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines holding a word that equal an earlier
    line. ``n_repeat_words``: words in runs of five words that occur twice or more. ``n_lines``: lines holding
    a word. A null text has none.
    """
    found = {name: [np.zeros(0, np.int64)] for name in COUNTS}
    for _, t in chunks(texts):
        starts, ends, words = t.words()
        per_text = lambda sums: sums[t.bounds[1:]] - sums[t.bounds[:-1]]
        found["n_words"].append(np.diff(words))
        letters = running(~_CONTINUES[t.data])
        lengths = running(letters[ends] - letters[starts])
        found["word_chars"].append(lengths[words[1:]] - lengths[words[:-1]])
        found["n_symbols"].append(per_text(running(_SYMBOL[t.data])))
        # Lines: each text's start, and behind every line feed.
        line = np.unique(np.concatenate([t.bounds[:-1], np.flatnonzero(t.data == 10) + 1]))
        owner = np.searchsorted(t.bounds, line, "right") - 1
        line, owner = line[owner < len(t)], owner[owner < len(t)]
        feeds = np.append(np.flatnonzero(t.data == 10), len(t.data))
        line_end = np.minimum(feeds[np.searchsorted(feeds, line)], t.bounds[owner + 1])
        full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line)
        line, line_end, owner = line[full], line_end[full], owner[full]
        n_lines = np.bincount(owner, minlength=len(t))
        order, runs, _ = counted(t.hashes(line, line_end), owner)
        distinct = np.bincount(owner[order[runs]], minlength=len(t))
        found["n_dup_lines"].append(n_lines - distinct)
        found["n_lines"].append(n_lines)
        # Words that stand in a run of five words which the text holds more than once.
        window, text = t.shingles()
        place = words[text] + np.arange(len(text)) - np.searchsorted(text, text)
        order, runs, length = counted(window, text)
        again = place[order[np.repeat(length > 1, length)]]
        cover = np.zeros(len(starts) + SHINGLE_WORDS + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + SHINGLE_WORDS, -1)
        covered = running(np.cumsum(cover)[: len(starts)] > 0)
        found["n_repeat_words"].append(covered[words[1:]] - covered[words[:-1]])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(found[name]).astype(np.int64)) for name in COUNTS], COUNTS)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` and a struct ``_found`` of the counts, the base rule's outcome and the measures."""
    count = lambda name: F.col(f"_counts.{name}")
    words = F.greatest(count("n_words"), F.lit(1))
    found = F.struct(
        *[count(name).alias(name) for name in COUNTS],
        ((count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > MAX_REPEAT_PERCENT * count("n_words"))).alias("base_failed"),
        (count("word_chars") / words).alias("mean_word_chars"),
        (count("n_symbols") / words).alias("symbol_share"),
        (count("n_dup_lines") / F.greatest(count("n_lines"), F.lit(1))).alias("dup_line_share"),
    )
    return in_small_batches(docs).withColumn("_counts", text_counts("text")).withColumn("_found", found).drop("_counts")


def thresholds(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure for each (lang, source), from mergeable quantile sketches."""
    sketches = measured.where("not _found.base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(f"_found.{name}").alias(name) for name in MEASURES]
    )
    columns = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (LOW, HIGH))
        spread = F.greatest(high - low, F.lit(least))
        columns += [(low - FENCE * spread).alias(f"{name}_from"), (high + FENCE * spread).alias(f"{name}_to")]
    return sketches.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *columns)


def _judged(measured: DataFrame, ranges: DataFrame) -> DataFrame:
    """``measured`` with ``_kept``: the base rule holds and every measure lies within its group's range."""
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    kept = ~F.col("_found.base_failed")
    for name in MEASURES:
        kept &= F.coalesce(F.col(f"_found.{name}").between(F.col(f"{name}_from"), F.col(f"{name}_to")), F.lit(True))
    return join_small(measured, ranges, same, "left").withColumn("_kept", kept)


def judge(docs: DataFrame) -> DataFrame:
    """Verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``): the counts, ``base_failed``, ``kept``, the measures.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated runs. The others are kept
    if every measure lies within its group's range. A null lang or source forms a group of its own; a group
    in which all fail the base rule has no range, and none to judge by it. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "source", "text")
    measured = staged(_measured(docs).drop("text"))
    judged = _judged(measured, staged(thresholds(measured)))
    return judged.select("doc_id", *[f"_found.{c}" for c in COUNTS], "_found.base_failed", F.col("_kept").alias("kept"), *[f"_found.{m}" for m in MEASURES])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge`` keeps. Texts are measured twice rather than moved or stored."""
    ranges = staged(thresholds(_measured(docs.select("lang", "source", "text"))))
    return _judged(_measured(docs), ranges).where("_kept").select(*docs.columns)

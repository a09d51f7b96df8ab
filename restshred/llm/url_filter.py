"""Judge URLs by a list of hosts and path prefixes, however long the list is.

A URL is covered by an entry if the entry's host is the URL's host or a parent domain of it, and the URL's path
starts with the entry's. So each URL has a few canonical keys under which it may be listed: its host and parent
domains, each with the starts of its path whose lengths occur in the list. A blocked Bloom filter of the listed
keys, in which a key has all its bits in one 64-bit word, lets only possible hits through to an exact hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the filter: 256 KB, which lets through under 1 % of unlisted keys for lists of up to 200,000 entries.
#: Longer lists are judged as exactly, but more keys reach the join; raise it for them.
FILTER_WORDS = 32_768
BITS_PER_KEY = 4
#: Copies of the list that the join deals over as many tasks, since a third of all URLs may fall under one entry.
SPREAD = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).cast("int")


def _bits(key: Column) -> Column:
    """The key's bits within its word, from a second hash."""
    draw = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("bigint")
    for k in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(draw, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def bloom_filter(keys: DataFrame, column: str) -> DataFrame:
    """One row with the filter's words as an array ``words``; its size is fixed."""
    words = keys.groupBy(_word(F.col(column)).alias("word")).agg(F.bit_or(_bits(F.col(column))).alias("bits"))
    every = keys.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    dense = words.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``listed`` has ``entry`` (host and path, like ``example.org/en/``), ``verdict`` and ``is_rule``. The longest rule
    that covers a URL decides and is named in ``rule``. Without one, ``rule`` is null and the longest other entry decides;
    ``default`` is for URLs that no entry covers, among them null ones and those without ``://``. Repeated rows are all returned.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = listed.select("entry", F.col("verdict").alias("listed_verdict"), "is_rule").where(F.instr("entry", "/") > 1)
    lengths = listed.agg(F.collect_set(F.length("entry") - F.instr("entry", "/") + 1).alias("lengths")).scalar()

    # Host, parent domains, and for each of them the path's starts.
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    judged_by = rows.where("host <> '' and path <> ''").distinct().withColumn("lengths", lengths)
    judged_by = judged_by.select("page_id", "host", "path", F.explode(domains).alias("domain"), "lengths")
    judged_by = judged_by.select("page_id", "host", "path", "domain", F.explode("lengths").alias("length")).where(F.length("path") >= F.col("length"))
    keys = judged_by.select("page_id", "host", "path", F.concat("domain", F.substr("path", F.lit(1), F.col("length"))).alias("entry"))
    maybe = keys.withColumn("words", bloom_filter(listed, "entry").scalar())
    maybe = maybe.where(F.get("words", _word(F.col("entry"))).bitwiseAND(_bits(F.col("entry"))) == _bits(F.col("entry"))).drop("words")

    maybe = maybe.withColumn("spread", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SPREAD).cast("bigint")))
    copies = listed.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    hits = maybe.join(copies.hint("shuffle_hash"), ["entry", "spread"])
    hit = F.struct("is_rule", F.length("entry").alias("length"), "entry", "listed_verdict")
    nothing = F.lit(None).cast("struct<is_rule:boolean,length:int,entry:string,listed_verdict:string>")
    both = rows.withColumns({"copies": F.lit(1), "hit": nothing}).unionByName(
        hits.select("page_id", "host", "path", F.lit(0).alias("copies"), hit.alias("hit"))
    )
    found = both.groupBy("page_id", "host", "path").agg(F.sum("copies").alias("copies"), F.max("hit").alias("hit"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "page_id", "host", "path", F.when(F.col("hit.is_rule"), F.col("hit.entry")).alias("rule"), F.coalesce("hit.listed_verdict", F.lit(default)).alias("verdict")
    )

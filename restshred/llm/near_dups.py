"""Near-duplicate documents by weighted MinHash over five-word shingles, with every candidate verified.

A document is the multiset of its shingles. ``signatures`` draws, for each shingle, points of Poisson
processes over its weight: the weight axis is halved again and again into the intervals (0, 1], (1, 2],
(2, 4], (4, 8] and so on, each with its own process, so a shingle that occurs a thousand times costs ten
processes and not a thousand. A point counts if its weight coordinate lies within the shingle's weight.
Each signature component keeps its earliest point; two documents agree in a component with a probability
equal to their weighted Jaccard similarity. Points are drawn in order of time and only up to the time by
which all components have one, which makes long documents cheap.

Documents that agree in a band of components are candidates. A candidate pair is linked only if the exact
overlap of the two multisets reaches the threshold. Groups of copies aren't expanded into all pairs: members of
a bucket are first compared with one leader, and linked ones form a class. Only buckets that still hold several
classes are looked at again: small ones pair by pair, large ones in blocks of members whose overlaps come from one
matrix product, of which no more than one link for any two classes leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.graph import connected_classes
from restshred.llm.staging import in_small_batches, staged
from restshred.llm.texts import chunks, counted, mix
from restshred.operators.joins import join_small

THRESHOLD = 0.8
#: Bands of rows. A pair at the threshold shares a band with probability 0.9999.
BANDS, ROWS = 24, 5
#: Members of a bucket that are compared pair by pair, and members in a block of a larger bucket.
FEW_MEMBERS, BLOCK_MEMBERS = 8, 250

_STEP = 0xD1342543DE82EF95


def _point_bits(seed: np.ndarray, n: int) -> np.ndarray:
    """Random bits of the n-th point of each process."""
    return mix(seed + np.uint64((n + 1) * _STEP % 2**64))


def signatures(shingle: np.ndarray, text: np.ndarray, n_texts: int, size: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Earliest point of each component for each text (infinite for a text without shingles), and the texts' weights."""
    order, starts, weight = counted(shingle, text)
    shingle, text = shingle[order[starts]], text[order[starts]]
    total = np.bincount(text, weight, n_texts).astype(np.int64)
    out = np.full((n_texts, size), np.inf)
    # One process for each interval of weights that a shingle's weight reaches into.
    seed, owner, low, width, weights = [], [], [], [], []
    lower, upper = 0, 1
    while (reaches := weight > lower).any():
        seed.append(mix(shingle[reaches] + np.uint64(upper)))
        owner.append(text[reaches])
        weights.append(weight[reaches])
        low.append(np.full(reaches.sum(), lower))
        width.append(np.full(reaches.sum(), upper - lower))
        lower, upper = upper, 2 * upper
    if not seed:
        return out, total
    seed, owner, low, width, weights = map(np.concatenate, (seed, owner, low, width, weights))
    until = size * (np.log(size) + 4) / np.maximum(total, 1)
    missing = total > 0
    while missing.any():
        live = np.flatnonzero(missing[owner])
        time, n = np.zeros(len(live)), 0
        while len(live):
            bits = _point_bits(seed[live], n)
            time = time - np.log(((bits >> np.uint64(20)) + np.uint64(1)) * 2.0**-44) / width[live]
            early = time <= until[owner[live]]
            live, time, bits = live[early], time[early], bits[early]
            component = ((bits & np.uint64(0xFFFFF)) * np.uint64(size)) >> np.uint64(20)
            slot, at = owner[live] * size + component.astype(np.int64), time
            if (wide := width[live] > 1).any():
                share = (mix(bits) >> np.uint64(11)) * 2.0**-53
                inside = ~wide | (low[live] + np.floor(share * width[live]) < weights[live])
                slot, at = slot[inside], time[inside]
            np.minimum.at(out.reshape(-1), slot, at)
            n += 1
        missing &= np.isinf(out).any(axis=1)
        until[missing] *= 2
    return out, total


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, t in chunks(batch.column("text")):
            points, total = signatures(*t.shingles(), len(t))
            bits = points.view(np.uint64).reshape(len(t), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(t), BANDS))
            for k in range(ROWS):
                band = mix(band * np.uint64(_STEP) + bits[:, :, k])
            bands = pa.ListArray.from_arrays(np.arange(0, (len(t) + 1) * BANDS, BANDS, dtype=np.int32), band.reshape(-1).view(np.int64))
            part = batch.slice(row, len(t))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(total), bands], ["doc_id", "text_key", "weight", "bands"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle multisets overlap enough."""
    for batch in batches:
        both = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")])
        n = batch.num_rows
        order = np.arange(2 * n).reshape(2, n).T.reshape(-1)  # a pair's two texts side by side, so that chunks can end between pairs
        step = max(1, int(n * 4_000_000 / max(1, both.nbytes)))
        keep = np.zeros(n, bool)
        for at in range(0, n, step):
            pairs = both.take(pa.array(order[2 * at : 2 * (at + step)]))
            shingles, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, t in chunks(pairs):
                shingle, text = t.shingles()
                shingles.append(shingle)
                owners.append(text + row)
            shingle, owner = np.concatenate(shingles), np.concatenate(owners)
            pair, size = owner // 2, len(pairs) // 2
            order_, starts, length = counted(shingle, pair)
            if len(starts):
                second = np.add.reduceat(owner[order_] % 2, starts)
                pair = pair[order_[starts]]
                shared = np.bincount(pair, np.minimum(second, length - second), size)
                union = np.bincount(pair, np.maximum(second, length - second), size)
                keep[at : at + size] = (union > 0) & (shared >= THRESHOLD * union)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _links_between_classes(table: pa.Table) -> pa.Table:
    """Overlaps of all texts of a block with each other; one link for every two classes that have any."""
    found = [(shingle, text + row) for row, t in chunks(table.column("text").combine_chunks()) for shingle, text in [t.shingles()]]
    shingle, text = (np.concatenate(x) for x in zip(*found, strict=True))
    order, starts, length = counted(shingle, text)
    # A shingle's second occurrence in a text is an element of its own, so that sets stand for multisets.
    copy = np.arange(len(text)) - np.repeat(starts, length)
    element, owner = mix(np.repeat(shingle[order[starts]], length) + copy.astype(np.uint64)), np.repeat(text[order[starts]], length)
    _, element, uses = np.unique(element, return_inverse=True, return_counts=True)
    column = (np.cumsum(uses > 1) - 1)[element]
    column, holder = column[uses[element] > 1], owner[uses[element] > 1]
    by_column = np.argsort(column)
    column, holder = column[by_column], holder[by_column]
    n = len(table)
    shared = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        holds = np.zeros((n, 4096), np.float32)
        holds[holder[part], column[part] - at] = 1
        shared += holds @ holds.T
    weight = np.bincount(owner, minlength=n)
    class_id, node = table.column("class_id").to_numpy(), table.column("node").to_numpy()
    a, b = np.nonzero((shared >= THRESHOLD * (weight[:, None] + weight[None, :] - shared)) & (class_id[:, None] > class_id[None, :]))
    _, first = np.unique(np.stack([class_id[a], class_id[b]]), axis=1, return_index=True)
    return pa.table({"a": pa.array(node[a[first]]), "b": pa.array(node[b[first]])})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the threshold."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return staged(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_overlap, "a bigint, b bigint"))


def _close_in_weight(x: str, y: str):
    """Similarity can't exceed the ratio of the weights, so other pairs need no look at their texts."""
    return F.least(x, y) >= THRESHOLD * F.greatest(x, y)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of each document: one row (``doc_id``, ``class_id``, ``class_size``) for each row of ``docs``.

    Documents are linked if their texts are equal or the multisets of their five-word shingles have a weighted
    Jaccard similarity of 0.8 or more; linked documents, also by way of others, share a class. ``class_id`` is
    the smallest ``doc_id`` in it. A text of one to four words is one shingle. Null texts, and texts without
    words, form classes of their own: each such document is alone. Rows that repeat a ``doc_id`` count as one document.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text")
    signed = staged(
        docs.select("doc_id", F.md5("text").alias("text_key"), "text")
        .mapInArrow(_sign, "doc_id bigint, text_key string, weight bigint, bands array<bigint>")
    )
    worded = signed.where((F.col("weight") > 0) & F.col("doc_id").isNotNull())
    distinct = staged(worded.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("weight").alias("weight"), F.first("bands").alias("bands")))
    entries = distinct.select("node", "weight", F.explode("bands").alias("bucket"))
    leaders = staged(
        entries.groupBy("bucket").agg(F.min(F.struct("node", "weight")).alias("leader"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    shared = staged(entries.join(leaders, "bucket").select("bucket", "members", "node", "weight", F.col("leader.node").alias("b"), F.col("leader.weight").alias("weight_b")))
    texts = staged(
        docs.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(F.first("text").alias("text"))
    )
    pairs = shared.where((F.col("node") != F.col("b")) & _close_in_weight("weight", "weight_b")).select(F.col("node").alias("a"), "b").distinct()
    links = _verified(pairs, texts)
    classes = connected_classes(links)
    placed = shared.select("bucket", "members", "node", "weight").join(classes, "node", "left").withColumn("class_id", F.coalesce("class_id", "node"))
    mixed = staged(placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("bucket"))
    rest = staged(placed.where("members > 2").join(mixed, "bucket", "left_semi"))
    few = rest.where(F.col("members") <= FEW_MEMBERS)
    other = few.select("bucket", F.col("node").alias("b"), F.col("weight").alias("weight_b"), F.col("class_id").alias("class_b"))
    pairs = few.join(other, "bucket").where((F.col("node") > F.col("b")) & (F.col("class_id") != F.col("class_b")) & _close_in_weight("weight", "weight_b"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    many = rest.where(F.col("members") > FEW_MEMBERS).withColumn("blocks", blocks).withColumn("own", own)
    many = many.join(texts.withColumnRenamed("doc_id", "node"), "node").withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = many.select("bucket", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "node", "class_id", "text").groupBy("bucket", "i", "j")
    more = _verified(pairs.select(F.col("node").alias("a"), "b").distinct(), texts).unionByName(
        staged(cells.applyInArrow(_links_between_classes, "a bigint, b bigint").distinct())
    )
    if not more.isEmpty():
        classes = connected_classes(links.unionByName(more))
    named = distinct.select("text_key", "node").join(classes, "node", "left")
    named = staged(named.select("text_key", F.coalesce("class_id", "node").alias("class_id")))
    rows = signed.select("doc_id", F.when(F.col("weight") > 0, F.col("text_key")).alias("text_key"))
    found = staged(rows.join(named, "text_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    sizes = staged(found.groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1"))
    return found.join(sizes, "class_id", "left").select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay when one document of each near-duplicate class is kept: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id``, one stays. Rows with a null ``doc_id`` stay.
    """
    classes = near_duplicate_classes(docs)
    dropped = staged(classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct())
    repeated = staged(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    rest = join_small(docs, dropped, "doc_id", "left_anti")
    once = join_small(rest, repeated, "doc_id", "left_anti")
    return once.unionByName(join_small(rest, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)

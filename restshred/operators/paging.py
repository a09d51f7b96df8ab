"""Pagination replay: offset plans, fixed-limit walks, next-link chains, payload batches."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.session import materialize


def offset_plan(first_pages: DataFrame) -> DataFrame:
    """One row per planned page of each run from its first page's limit L and total C.

    ``first_pages``: run_id, endpoint_id, page_limit, page_count, base_url (the first
    request URL ending in ``=0``). Runs with L or C missing or not positive plan nothing.
    """
    n = F.ceil(F.col("page_count") / F.col("page_limit")).cast("long")
    valid = first_pages.filter((F.col("page_limit") > 0) & (F.col("page_count") > 0))
    planned = valid.select("*", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("page_index"))
    offset = F.col("page_index") * F.col("page_limit")
    return planned.select(
        "run_id", "endpoint_id", "page_index", offset.alias("offset"),
        F.regexp_replace(F.col("base_url"), "=0$", F.concat(F.lit("="), offset.cast("string"))).alias("url"),
    )


def static_limit_walk(pages: DataFrame) -> DataFrame:
    """Pages of each run kept from page 0 until the first unusable or missing page.

    ``pages``: run_id, endpoint_id, page_no, good (usable, non-empty array), records.
    The stop point is the smaller of the first bad page and the first gap in the page
    numbers (found with an anti-join against the next page number); both are plain
    aggregations, so a run with a very large number of pages never lands in one task.
    """
    distinct = pages.groupBy("run_id", "page_no").agg(F.max(F.col("good").cast("int")).alias("g"))
    first_bad = distinct.filter(F.col("g") == 0).groupBy("run_id").agg(F.min("page_no").alias("bad"))
    nxt = distinct.select("run_id", (F.col("page_no") - 1).alias("page_no"))
    gaps = distinct.join(nxt, ["run_id", "page_no"], "left_anti").groupBy("run_id").agg((F.min("page_no") + 1).alias("gap"))
    starts = distinct.filter(F.col("page_no") == 0).select("run_id").distinct()
    stop = (
        distinct.select("run_id").distinct()
        .join(first_bad, "run_id", "left").join(gaps, "run_id", "left")
        .join(starts.withColumn("has0", F.lit(True)), "run_id", "left")
        .select("run_id", F.when(F.col("has0").isNull(), F.lit(0)).otherwise(F.least(F.coalesce("bad", "gap"), F.coalesce("gap", "bad"))).alias("stop"))
    )
    kept = pages.join(stop, "run_id").filter((F.col("page_no") >= 0) & (F.col("page_no") < F.col("stop"))).drop("stop")
    return kept.dropDuplicates(["run_id", "page_no"])


def next_link_chains(pages: DataFrame) -> DataFrame:
    """Hop number of every page on each run's next-link chain.

    ``pages``: run_id, request_id, url, page_no, ok (bool), next_link. The chain starts
    at the usable page 0 and follows next_link to the usable page with that exact
    url; it ends at a missing, empty or unknown link, an unusable target, or a
    repeated url. Hops are found by pointer doubling: round k extends every known
    hop by 2^k steps with a jump table squared each round, so a chain of n pages
    needs about log2(n) joins instead of n.
    """
    url_owner = (
        pages.filter(F.col("ok")).groupBy("run_id", "url")
        .agg(F.min(F.struct("page_no", "request_id")).alias("o"))
        .select("run_id", "url", F.col("o.request_id").alias("target"))
    )
    succ = (
        pages.filter(F.col("ok") & F.col("next_link").isNotNull())
        .select("run_id", F.col("request_id").alias("src"), F.col("next_link").alias("url"))
        .join(url_owner, ["run_id", "url"])
        .select("run_id", "src", F.col("target").alias("dst"))
    )
    heads = (
        pages.filter(F.col("ok") & (F.col("page_no") == 0)).groupBy("run_id")
        .agg(F.min("request_id").alias("node"))
        .withColumn("hop", F.lit(0).cast("long"))
    )
    reach = materialize(heads)
    jump = materialize(succ)
    step = 1
    while True:
        moved = reach.join(jump.withColumnRenamed("src", "node"), ["run_id", "node"]).select(
            "run_id", F.col("dst").alias("node"), (F.col("hop") + step).alias("hop")
        )
        grown = reach.unionByName(moved).groupBy("run_id", "node").agg(F.min("hop").alias("hop"))
        grown = materialize(grown)
        if grown.count() == reach.count():
            reach = grown
            break
        reach = grown
        jump = materialize(
            jump.alias("a").join(jump.alias("b"), (F.col("a.run_id") == F.col("b.run_id")) & (F.col("a.dst") == F.col("b.src")))
            .select(F.col("a.run_id").alias("run_id"), F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
        )
        step *= 2
    # With repeats (cycles) some nodes can be reached at several distances; the walk
    # visits each node at its first distance, and those distances run 0..m-1.
    return reach.select("run_id", F.col("node").alias("request_id"), "hop")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` doesn't have, whatever the case."""
    taken = {c.lower() for c in df.columns}
    return next(name for i in itertools.count() if (name := f"_{stem}_{i}").lower() not in taken)


def _range_sorted(df: DataFrame, order_cols: list, parts: int | None) -> tuple[DataFrame, str]:
    """``df`` stored in range partitions sorted by ``order_cols``, and the name of an added column with each row's place.

    A place is the partition's number times 2**33 plus the position in it. A tiebreaker lets the range
    partitioner split a value that holds many rows.
    """
    n = parts or max(1, df.sparkSession.sparkContext.defaultParallelism)
    tie, place = free_name(df, "tie"), free_name(df, "place")
    order = [*order_cols, F.col(tie)]
    ranged = df.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(n, *order).sortWithinPartitions(*order)
    return materialize(ranged.drop(tie).withColumn(place, F.monotonically_increasing_id())), place


def _add_offsets(ordered: DataFrame, part, totals, local, name: str) -> DataFrame:
    """``name``: ``local`` plus the ``totals`` of all earlier partitions. The offsets have one row for each partition."""
    key, offset = free_name(ordered, "part"), free_name(ordered, "offset")
    sizes = ordered.groupBy(part.alias(key)).agg(totals.alias(offset))
    earlier = F.sum(offset).over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(key, F.coalesce(earlier, F.lit(0)).alias(offset))
    return ordered.withColumn(key, part).join(F.broadcast(offsets), key).withColumn(name, (F.col(offset) + local).cast("long")).drop(key, offset)


def global_index(df: DataFrame, order_cols: list, parts: int | None = None, name: str = "idx") -> DataFrame:
    """Add a 0-based ``name`` in the global order of ``order_cols`` without one-task ranking.

    Rows are range-partitioned and sorted; the partition sizes (one small row per partition)
    give every partition its offset. ``name`` must not be a column of ``df`` in any case.
    """
    ordered, place = _range_sorted(df, order_cols, parts)
    local = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    return _add_offsets(ordered, F.shiftright(place, 33), F.count(F.lit(1)), local, name).drop(place)


def prefix_sums(df: DataFrame, order_cols: list, weight: str, parts: int | None = None, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows earlier in the global order.

    Same scheme as ``global_index``: sum within each sorted partition, then offset every
    partition by the totals of the partitions before it.
    """
    ordered, place = _range_sorted(df, order_cols, parts)
    part = F.shiftright(place, 33)
    earlier = Window.partitionBy(part).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    local = free_name(ordered, "local")
    summed = ordered.withColumn(local, F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    return _add_offsets(summed, part, F.coalesce(F.sum(weight), F.lit(0)), F.col(local), name).drop(place, local)


def payload_batches(values: DataFrame, value_col: str, key: str, batch_size: int | None) -> DataFrame:
    """Fold a column into ``{"requests":[{key: v}, ...]}`` bodies, sorted, nulls last.

    ``batch_size=None`` keeps every value in batch 0; a positive size cuts the sorted
    values into consecutive slices, each built by one bounded group.
    """
    values = values.select(F.col(value_col).alias("v"))
    if batch_size is None:
        indexed = values.withColumn("batch_no", F.lit(0).cast("long"))
        grouped = indexed.groupBy("batch_no").agg(F.sort_array(F.collect_list(F.struct(F.col("v").isNull().alias("n"), F.col("v").alias("v")))).alias("items"))
    else:
        indexed = global_index(values, [F.col("v").asc_nulls_last()])
        indexed = indexed.withColumn("batch_no", F.floor(F.col("idx") / batch_size).cast("long"))
        grouped = indexed.groupBy("batch_no").agg(F.sort_array(F.collect_list(F.struct(F.col("idx").alias("n"), F.col("v").alias("v")))).alias("items"))
    body = F.to_json(F.struct(F.transform("items", lambda it: F.create_map(F.lit(key), it["v"])).alias("requests")))
    return grouped.select("batch_no", F.size("items").cast("long").alias("n_keys"), body.alias("body"))

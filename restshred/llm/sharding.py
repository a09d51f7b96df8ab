"""Assign documents to shards by a weighted hash tree of regions, racks and shards.

At every level a document draws a number for each child from a hash of its id and the child's name, scaled by the
child's weight, and follows the smallest. A child's chance is its share of the weight. If a weight changes, only
draws against that child come out differently, so documents move only into or out of the subtrees that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restshred.llm.staging import staged


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(shards: int, racks: int = 4, regions: int = 2) -> list[Shard]:
    """Shards dealt over racks and the racks over regions."""
    return [Shard(i, f"region-{i * regions // shards}", f"rack-{i * racks // shards}") for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own. All other weights stay, so documents move only into the new shard."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"added-{number}", f"added-{number}", weight)]


def _follow(key: Column, children: dict[str, float]) -> Column:
    """Name of the child with the smallest exponential draw; equal draws go to the name that sorts first."""
    draws = []
    for name, weight in sorted(children.items()):
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        draws.append(F.struct((-F.log(chance) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.least(*draws)["name"] if len(draws) > 1 else F.lit(next(iter(children)))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that a key belongs to, a function of the key and the tree alone."""

    def descend(leaves: list[Shard], levels: list[str]) -> Column:
        children: dict[str, list[Shard]] = {}
        for leaf in leaves:
            children.setdefault(str(getattr(leaf, levels[0])), []).append(leaf)
        chosen = _follow(key, {name: sum(s.weight for s in below) for name, below in children.items()})
        if len(levels) == 1:
            return chosen.cast("int")
        *most, last = children.items()
        out = descend(last[1], levels[1:])
        for name, below in most:
            out = F.when(chosen == name, descend(below, levels[1:])).otherwise(out)
        return out

    return descend(tree, ["region", "rack", "number"])


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Shard and place of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``shard``, ``slot`` (its place in
    the shard, from 0 without gaps) and ``grown_shard`` (its shard if the tree grew by one). A null text has no bytes.
    Rows with equal or null ids share a shard, with a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    placed = staged(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id").cast("bigint"), tree).alias("shard"), shard_of(F.col("doc_id").cast("bigint"), grown(tree)).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    ))
    # The upper bits of a row's number are those of the task that wrote it. Slots are counted within a shard's rows of
    # one task, and begin where those of the tasks before it end.
    placed = placed.withColumn("task", F.shiftright("row", 33))
    sizes = placed.groupBy("shard", "task").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.select("shard", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot")))
    local = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row")) - 1
    return placed.withColumn("local", local).join(starts, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first_slot") + F.col("local")).alias("slot"), "grown_shard"
    )

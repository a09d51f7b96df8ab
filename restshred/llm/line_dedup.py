"""Remove boilerplate: lines that stand on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import staged
from restshred.operators.joins import join_small

#: A line on more than this share of its site's pages is boilerplate, if it is on so many pages at least.
MAX_SHARE, LEAST_PAGES = 0.01, 4
#: Most sites whose lists of boilerplate lines are sent to every task.
BROADCAST_SITES = 5_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate(pages: DataFrame, site: str) -> DataFrame:
    """Keys of each site's boilerplate lines: one row (``site``, ``lines``) for each site that has any.

    Pages of a site with equal texts count as one, so that a much copied page isn't taken for boilerplate. A site's
    list is short however large the site is: no more lines than the mean number of lines on a page, divided by the share.
    """
    texts = pages.where("text is not null").select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.btrim(x, F.lit(" \t\r")) != ""), _line_key))
    seen = texts.select("site", "page", F.explode(F.array_append(keys, F.lit(None).cast("bigint"))).alias("line")).distinct()
    counts = staged(seen.groupBy("site", "line").agg(F.count("*").alias("pages")).where((F.col("pages") >= LEAST_PAGES) | F.col("line").isNull()))
    totals = counts.where("line is null").select(F.col("site").alias("of_site"), F.col("pages").alias("all_pages"))
    common = join_small(counts.where("line is not null"), totals, F.col("site").eqNullSafe(F.col("of_site")))
    return common.where(F.col("pages") > MAX_SHARE * F.col("all_pages")).groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, site: str = "source") -> DataFrame:
    """``pages`` with its boilerplate lines taken out of ``text``, and ``dropped_lines``, their number.

    Lines are compared without white space at their ends; blank ones always stay. The rest of a text is unchanged.
    A null ``site`` is a site of its own; a null text stays null. Rows and other columns stay as they are.
    """
    found = staged(boilerplate(pages, site)).withColumnsRenamed({"site": "_site", "boilerplate": "_boilerplate"})
    joined = join_small(pages, found, F.col(site).eqNullSafe(F.col("_site")), "left", BROADCAST_SITES)
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_boilerplate", _line_key(x)) | (F.btrim(x, F.lit(" \t\r")) == ""))
    joined = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in pages.columns if c != "dropped_lines"]
    return joined.select(*columns, F.when(F.col("_kept").isNull(), 0).otherwise(dropped).alias("dropped_lines"))

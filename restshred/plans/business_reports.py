"""Reports on the business content of the current records: orders, device readings, tickets.

A record's current version is the one of the newest completed run that delivered it. The few
values a report needs are taken from each delivered version first, so that choosing the
newest one moves these values and never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.timestamps import to_utc_instant
from restshred.operators.joins import join_small
from restshred.plans.context import Extraction
from restshred.plans.schema_reports import identified_records

MONEY = "decimal(38,2)"


def current_values(spark: SparkSession, tables_dir: str, endpoint_path: str, values: dict[str, Column]) -> DataFrame:
    """``endpoint_id, record_id, customer`` and ``values`` of the current records of endpoints below ``endpoint_path``.

    ``values`` are columns over ``biz``, the record as a variant with numbers as written. Only pages of these endpoints are read.
    """
    everything = Extraction(spark, tables_dir)
    wanted = everything.configs.filter(F.col("endpoint").startswith(endpoint_path)).select(F.col("endpointID").alias("endpoint_id"), F.col("tagCustomerID").alias("customer"))
    ids = [r.endpoint_id for r in wanted.select("endpoint_id").collect()]
    x = Extraction(spark, tables_dir, pages=everything.raw_pages.filter(F.col("endpoint_id").isin(ids)), numbers_as_written=True)
    delivered = identified_records(x).filter(F.col("record_id").isNotNull())
    newest = F.struct("started_at", "run_id", "page_no", "pos", F.coalesce("elem_pos", F.lit(-1)))
    versions = delivered.select("endpoint_id", "record_id", newest.alias("_order"), F.struct(*[v.alias(k) for k, v in values.items()]).alias("_values"))
    current = versions.groupBy("endpoint_id", "record_id").agg(F.max_by("_values", "_order").alias("_values"))
    return join_small(current, wanted, "endpoint_id", "left").select("endpoint_id", "record_id", "customer", "_values.*")


def _number(v: Column, path: str, type_name: str) -> Column:
    """The JSON number at ``path`` as ``type_name``; null for anything else."""
    text = F.try_variant_get(v, F.lit(path), "string")
    return F.when(text.startswith(jsonv.NUMBER_MARK), F.substring(text, 2, 1 << 30).try_cast(type_name))


def _text(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null for anything else."""
    value = F.try_variant_get(v, F.lit(path), "variant")
    return F.when(jsonv.kind(value) == "string", F.try_variant_get(value, F.lit("$"), "string"))


def _elements(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, F.lit(path), "array<variant>"), F.array().cast("array<variant>"))


def _total(items: Column, path: str) -> Column:
    """Sum of the amounts at ``path`` of all ``items``, each rounded to cents first."""
    amounts = F.transform(items, lambda e: F.coalesce(_number(e, path, MONEY), F.lit(0).cast(MONEY)))
    return F.aggregate(amounts, F.lit(0).cast(MONEY), lambda total, amount: (total + amount).cast(MONEY))


def order_payment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every current order still owes: lines less discounts and payments, plus refunds.

    Each list is summed inside its order, so payments never multiply lines. A balance
    below zero means that the customer paid too much. Amounts that aren't JSON numbers count as zero.
    """
    order = F.col("biz")
    lines, payments = _elements(order, "$.lines"), _elements(order, "$.payments")
    sums = current_values(spark, tables_dir, "v1/orders", {
        "billed": _total(lines, "$.price.gross"),
        "discounted": _total(F.flatten(F.transform(lines, lambda e: _elements(e, "$.discounts"))), "$.amt"),
        "paid": _total(payments, "$.amount"),
        "refunded": _total(F.flatten(F.transform(payments, lambda e: _elements(e, "$.detail.refunds"))), "$.amt"),
    })
    balance = F.col("billed") - F.col("discounted") - F.col("paid") + F.col("refunded")
    return sums.drop("customer").withColumn("balance", balance.cast(MONEY))


def device_readings_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the current device documents per site, metric and UTC hour.

    Readings without a site, metric or valid time form groups of their own, so the counts add up to all
    readings. Only values that are JSON numbers enter the statistics.
    """
    device = F.col("biz")
    objects = F.filter(_elements(device, "$.readings"), lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    readings = F.transform(objects, lambda e: F.struct(
        _text(e, "$.metric").alias("metric"), _text(e, "$.ts").alias("ts"), _number(e, "$.value", "double").alias("value")
    ))
    devices = current_values(spark, tables_dir, "v3/devices/readings", {"site": _text(device, "$.site.code"), "readings": readings})
    single = devices.select("site", F.explode("readings").alias("r")).select("site", "r.*")
    return single.groupBy("site", "metric", F.date_trunc("hour", to_utc_instant(F.col("ts"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("measured"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def _day(text: Column) -> Column:
    """The day that ``text`` starts with, as written; null if there is no such day."""
    return F.when(text.rlike("^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).cast("date"))


def ticket_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, closed and still open per customer, support team and day on which either happened.

    A ticket closed before it was opened counts as closed on its day and never as open. Tickets without an opening
    day are left out. The running total goes over days, not tickets.
    """
    ticket = F.col("biz")
    tickets = current_values(spark, tables_dir, "api/v2/tickets", {
        "team": _text(ticket, jsonv.key_path("custom/team")), "opened_on": _day(_text(ticket, "$.opened")), "closed_on": _day(_text(ticket, "$.closed")),
    }).filter(F.col("opened_on").isNotNull())
    stayed = F.coalesce(F.col("closed_on") > F.col("opened_on"), F.lit(True)).cast("long")
    event = lambda day, opened, closed, change: F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), change.alias("change"))
    events = tickets.select("customer", "team", F.explode(F.array(event("opened_on", 1, 0, stayed), event("closed_on", 0, 1, -stayed))).alias("e")).select("customer", "team", "e.*")
    days = events.filter(F.col("day").isNotNull()).groupBy("customer", "team", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("change").alias("change")
    )
    so_far = Window.partitionBy("customer", "team").orderBy("day")
    return days.withColumn("open_at_end", F.sum("change").over(so_far)).drop("change")

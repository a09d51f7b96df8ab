"""Recorded HTTP pages: de-duplication, acceptance gate, records and envelopes.

A page row is one HTTP response (``request_id``, ``run_id``, ``endpoint_id``,
``page_no``, ``status``, ``body`` ...). Deliveries can repeat; copies share the
``request_id`` and are identical, so one row per ``request_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.operators.joins import join_small

OK, NO_DATA, BAD_JSON, ERROR = "ok", "no_data", "bad_json", "error"

# Statuses that may carry "no data" with an empty body.
NO_DATA_STATUSES = (200, 202, 204, 404)

# Business-record envelopes: an object record holding an array under one of these
# top-level keys stands for the object elements of that array.
ENVELOPE_KEYS = ("items", "data")

# Natural id field of records, by endpoint path prefix.
RECORD_ID_FIELDS = (
    ("v1/orders", "id"),
    ("api/v2/tickets", "ticketId"),
    ("v3/devices/readings", "device_id"),
    ("v1/people/assignments", "employeeId"),
)


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per ``request_id`` (repeated deliveries are identical copies)."""
    return pages.dropDuplicates(["request_id"])


# A body without data: nothing, an empty list or an empty object, whatever white space is around it.
_BLANK = r"\A\s*+(?:\[\]|\{\})?\s*+\z"


def classify_pages(pages: DataFrame, configs: DataFrame, numbers_as_written: bool = False) -> DataFrame:
    """Add ``outcome`` ('ok', 'no_data', 'bad_json', 'error') and the parsed body ``v``.

    A body is blank when null or, trimmed, empty, ``[]`` or ``{}``. Status 200 is
    accepted everywhere, 202 only for endpoints authenticating basic-to-bearer. Link-
    paged endpoints also reject a body whose top-level ``status_code`` is not 200.
    """
    cfg = configs.select(
        F.col("endpointID").alias("endpoint_id"),
        F.col("pagination").alias("_pagination"),
        F.col("authType").alias("_auth"),
    )
    p = join_small(pages, cfg, "endpoint_id", "left")
    body = F.col("body")
    blank = body.isNull() | body.rlike(_BLANK)
    # As the output of a generator the parsed body is a column that later filters and projections read, never work out again.
    parsed = p.withColumn("_blank", blank).select("*", F.explode(F.array(F.when(~F.col("_blank"), jsonv.parse(body, numbers_as_written)))).alias("v"))
    status = F.col("status")
    accepted = (status == 200) | ((status == 202) & (F.col("_auth") == "basic_to_bearer"))
    status_code = F.replace(F.try_variant_get(F.col("v"), "$.status_code", "string"), F.lit(jsonv.NUMBER_MARK), F.lit(""))
    link_ok = (F.col("_pagination") != "next_link") | F.col("_pagination").isNull() | status_code.isNull() | (status_code == "200")
    outcome = (
        F.when(status.isin(*NO_DATA_STATUSES) & F.col("_blank"), NO_DATA)
        .when(accepted & ~F.col("_blank") & F.col("v").isNull(), BAD_JSON)
        .when(accepted & ~F.col("_blank") & F.col("v").isNotNull() & link_ok, OK)
        .otherwise(ERROR)
    )
    return parsed.withColumn("outcome", F.coalesce(outcome, F.lit(ERROR))).drop("_blank", "_pagination", "_auth")


def split_records(ok_pages: DataFrame, numbers_as_written: bool = False) -> DataFrame:
    """Records of usable pages: array bodies give one record per element, object bodies one.

    Expects the parsed body in ``v``. String elements holding JSON text are decoded
    once. Adds ``pos``, ``rec`` (variant), ``record_type`` and ``n_keys``.
    """
    v = F.col("v")
    elements = F.coalesce(jsonv.as_array(v), F.when(jsonv.is_object(v), F.array(v)))
    # Strings are decoded before the list is exploded, so that each is parsed once, however often ``rec`` is read.
    decoded = F.transform(elements, lambda e: jsonv.decode_json_string(e, jsonv.variant_type(e), numbers_as_written))
    records = ok_pages.select(*[c for c in ok_pages.columns if c != "v"], F.posexplode(decoded).alias("pos", "rec"))
    return with_record_shape(records, "rec")


def with_record_shape(df: DataFrame, col: str = "rec") -> DataFrame:
    """Add ``record_type`` and ``n_keys`` (distinct top-level keys of an object)."""
    t = jsonv.variant_type(F.col(col))
    kind = jsonv.kind_of(F.col(col), F.col("_t"))
    return df.withColumn("_t", t).select(
        "*",
        F.when(kind == "integer", F.lit("number")).otherwise(kind).alias("record_type"),
        F.when(F.col("_t").startswith("OBJECT"), F.size(F.map_keys(jsonv.as_object(F.col(col))))).cast("int").alias("n_keys"),
    ).drop("_t")


def record_id_field(endpoint_path):
    """Name of the natural id field for an endpoint path column (NULL if unknown)."""
    expr = F.lit(None).cast("string")
    for prefix, field in reversed(RECORD_ID_FIELDS):
        expr = F.when(endpoint_path.startswith(prefix), F.lit(field)).otherwise(expr)
    return expr


def business_records(object_records: DataFrame, col: str = "rec") -> DataFrame:
    """Replace envelope records by the object elements of their ``items``/``data`` array.

    Other object records stand for themselves with ``elem_pos`` NULL. The result has
    the business record in ``biz``.
    """
    v = F.col(col)
    env = F.coalesce(*[F.try_variant_get(v, f"$.{k}", "array<variant>") for k in ENVELOPE_KEYS])
    exploded = object_records.select(
        "*",
        env.isNotNull().alias("_enveloped"),
        F.posexplode(F.when(env.isNotNull(), env).otherwise(F.array(v))).alias("_epos", "biz"),
    )
    return (
        exploded.filter(jsonv.is_object(F.col("biz")))
        .withColumn("elem_pos", F.when(F.col("_enveloped"), F.col("_epos").cast("long")))
        .drop("_enveloped", "_epos")
    )


def unwrap_envelope(pages: DataFrame, path: str = "data") -> DataFrame:
    """Records under a fixed envelope path (dotted object keys) of object bodies."""
    v = F.col("v")
    arr = F.when(
        jsonv.variant_type(v).startswith("OBJECT"),
        F.try_variant_get(v, jsonv.key_path(*path.split(".")), "array<variant>"),
    )
    exploded = pages.select(*[c for c in pages.columns if c != "v"], F.posexplode(arr).alias("pos", "_el"))
    el_type = jsonv.variant_type(F.col("_el"))
    return with_record_shape(exploded.withColumn("rec", jsonv.decode_json_string(F.col("_el"), el_type)).drop("_el"))


def unwrap_all_arrays(pages: DataFrame) -> DataFrame:
    """Every element of every top-level array of object bodies, with its ``array_key``."""
    members = jsonv.as_object(F.col("v"))
    keyed = pages.select(*[c for c in pages.columns if c != "v"], F.explode(members).alias("array_key", "_val"))
    arr = jsonv.as_array(F.col("_val"))
    out = keyed.select(*[c for c in keyed.columns if c != "_val"], F.posexplode(arr).alias("pos", "rec"))
    return out.withColumn("record_type", jsonv.json_type(F.col("rec")))


def latest_runs(runs: DataFrame, run_ids_with_records: DataFrame | None = None) -> DataFrame:
    """Per endpoint, its latest 'complete' run by ``started_at`` then ``run_id``.

    With ``run_ids_with_records`` only runs listed there qualify (runs that yield
    records). One row per endpoint: ``endpoint_id``, ``run_id``, ``started_at``.
    """
    complete = runs.filter(F.col("status") == "complete")
    if run_ids_with_records is not None:
        complete = complete.join(run_ids_with_records.select("run_id").distinct(), "run_id", "left_semi")
    order = F.struct("started_at", "run_id")
    return complete.groupBy("endpoint_id").agg(
        F.max_by("run_id", order).alias("run_id"),
        F.max_by("started_at", order).alias("started_at"),
    )

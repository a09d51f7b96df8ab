"""Archive of everything that landed: one typed table per endpoint folder, whose columns widen as the data drifts.

The archive folder holds, per batch of new files, the parsed records with their numbers as written
(``contents``), the kinds seen at each path (``profiles``), which files it took (``files``) and the typed
rows (``tables``). A batch counts once it stands in ``_log``, which is written last: what a stopped job left
behind is never read. A table whose types are unchanged gets the new rows only. If a column widens, the table is
written anew from the stored records, so that earlier rows keep their exact values, and no file is parsed twice.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import shown_location
from restshred.operators.joins import join_small
from restshred.operators.widening import NESTED, JSON_TEXT, profile, typed_columns, widened
from restshred.session import output_root
from restshred.sources import landed as LF
from restshred.sources.tables import read_table

TABLE = ["customer", "schema_name", "endpoint"]
ARCHIVED, UNPARSABLE, ODD_PATH, NO_OBJECT = "archived", "unparsable", "odd_path", "no_object"
# Columns of every archive table beside those of its records: where a row came from.
ORIGIN = ["_file", "_modified_at", "_pos"]
WRITE_THREADS = 8

_NAMES = "customer string, schema_name string, endpoint string"
CONTENT_SCHEMA = f"{_NAMES}, _file string, _modified_at timestamp, _pos bigint, rec variant, batch string, state string, folder string"
PROFILE_SCHEMA = f"{_NAMES}, location string, kind string, filled bigint, batch string"
FILE_SCHEMA = "file_id string, batch string"
LOG_SCHEMA = f"batch string, folder string, {_NAMES}, version string, types string, entered_at bigint"


def _log(spark: SparkSession, root: str) -> list:
    try:
        return sorted(spark.read.schema(LOG_SCHEMA).json(f"{root}/_log").collect(), key=lambda r: r.entered_at)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing has been archived yet


def _of_batches(spark: SparkSession, root: str, part: str, schema: str, batches: list[str]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{part}").filter(F.col("batch").isin(batches))


def _contents(files: DataFrame) -> DataFrame:
    """Every record of ``files`` with the table it belongs to, or the reason why it belongs to none."""
    values = LF.file_values(LF.decode_files(files, numbers_as_written=True), numbers_as_written=True)
    data = F.when(jsonv.variant_type(F.col("rec")).startswith("OBJECT"), F.try_variant_get("rec", F.lit("$.data"), "array<variant>"))
    rows = values.withColumn("_data", data).select(
        "path", "modified_at", "pos", "parsed", F.posexplode(F.when(F.col("_data").isNotNull(), F.col("_data")).otherwise(F.array("rec"))).alias("_at", "rec")
    )
    steps = F.split("path", "/")
    state = (
        F.when(~F.col("parsed"), UNPARSABLE).when(F.size(steps) < 4, ODD_PATH)
        .when(~F.coalesce(jsonv.variant_type(F.col("rec")).startswith("OBJECT"), F.lit(False)), NO_OBJECT).otherwise(ARCHIVED)
    )
    names = [F.get(steps, F.lit(i)).alias(name) for i, name in enumerate(TABLE)]
    return rows.select(
        *names, F.col("path").alias("_file"), F.col("modified_at").alias("_modified_at"), F.col("pos").cast("long").alias("_pos"), "rec",
        state.alias("state"), F.md5(F.concat_ws("/", *[F.get(steps, F.lit(i)) for i in range(3)])).alias("folder"),
    )


def add_files(files: DataFrame, root: str) -> None:
    """Archive those of ``files`` (``path, modified_at, size_bytes, content``) that the archive at ``root`` doesn't hold yet."""
    spark = files.sparkSession
    log = _log(spark, root)
    done = sorted({r.batch for r in log})
    batch = uuid.uuid4().hex
    file_id = F.sha2(F.concat_ws("\u001f", "path", F.unix_micros("modified_at"), "size_bytes", F.sha2("content", 256)), 256)
    known = _of_batches(spark, root, "files", FILE_SCHEMA, done).select("file_id")
    fresh = join_small(files.withColumn("file_id", file_id), known, "file_id", "left_anti")
    fresh.select("file_id").distinct().write.parquet(f"{root}/files/batch={batch}")
    if spark.read.schema("file_id string").parquet(f"{root}/files/batch={batch}").isEmpty():
        return
    _contents(fresh.drop("file_id")).hint("rebalance", "state", "folder").write.partitionBy("state", "folder").parquet(f"{root}/contents/batch={batch}")
    contents = _of_batches(spark, root, "contents", CONTENT_SCHEMA, [*done, batch]).filter(F.col("state") == ARCHIVED)
    added = contents.filter(F.col("batch") == batch)
    profile(added, TABLE).write.parquet(f"{root}/profiles/batch={batch}")

    touched = {r.folder: r for r in added.select("folder", *TABLE).distinct().collect()}
    profiles = _of_batches(spark, root, "profiles", PROFILE_SCHEMA, [*done, batch])
    types: dict[tuple, dict[str, str]] = {}
    names = added.select(*TABLE).distinct()
    for r in widened(join_small(profiles, names, TABLE, "left_semi"), TABLE).select(*TABLE, "location", "type").collect():
        types.setdefault((r.customer, r.schema_name, r.endpoint), {})[r.location] = r.type
    before = {r.folder: r for r in log if r.folder is not None}

    def write(folder: str) -> tuple:
        name = tuple(touched[folder][c] for c in TABLE)
        layout = types.get(name, {})
        text = json.dumps(layout, sort_keys=True)
        same = folder in before and before[folder].types == text
        version = before[folder].version if same else batch
        rows = (added if same else contents).filter(F.col("folder") == folder)
        table = rows.select(*ORIGIN, *typed_columns(layout, F.col("rec"), set(ORIGIN)))
        table.write.parquet(f"{root}/tables/{folder}/{version}/{batch}")
        return (batch, folder, *name, version, text, time.time_ns())

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        entries = list(pool.map(write, sorted(touched)))
    # A batch in which every file was set aside is logged as well, so that its files aren't taken again.
    entries = entries or [(batch, None, None, None, None, None, None, time.time_ns())]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_log")


def read_archive(spark: SparkSession, root: str, customer: str, schema_name: str, endpoint: str) -> DataFrame:
    """The typed table of one endpoint folder, all batches together."""
    parts = [r for r in _log(spark, root) if (r.customer, r.schema_name, r.endpoint) == (customer, schema_name, endpoint)]
    if not parts:
        raise KeyError(f"nothing archived for {customer}/{schema_name}/{endpoint}")
    return spark.read.parquet(*[f"{root}/tables/{r.folder}/{r.version}/{r.batch}" for r in parts if r.version == parts[-1].version])


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """What the archive set aside: files that don't parse, files outside an endpoint folder, records that are no objects."""
    contents = _of_batches(spark, root, "contents", CONTENT_SCHEMA, sorted({r.batch for r in _log(spark, root)}))
    return contents.filter(F.col("state") != ARCHIVED).select("_file", "_modified_at", "_pos", F.col("state").alias("reason"), jsonv.json_text(F.col("rec")).alias("record"))


def archive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every scalar or JSON text path of every archive table with its type and its number of values."""
    profiles = _of_batches(spark, root, "profiles", PROFILE_SCHEMA, sorted({r.batch for r in _log(spark, root)}))
    columns = widened(profiles, TABLE).filter(F.col("type") != NESTED)
    type_name = F.when(F.col("type") == JSON_TEXT, "STRING").otherwise(F.col("type"))
    return columns.select(*TABLE, shown_location(F.col("location")).alias("path"), type_name.alias("type"), "filled")


def landing_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the archive of a landing area up to date and list the columns of its tables.

    Without ``out_dir`` each landing area has an archive of its own below the session's output folder.
    """
    root = out_dir or f"{output_root(spark)}/archive/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    add_files(LF.json_files(read_table(spark, tables_dir, "landed_files")), root)
    return archive_columns(spark, root)

"""Loads of shredded tables: landing, quarantine, replace, export, batches, audit, verify,
and the whole extraction job of each pagination family."""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import quote_identifier
from restshred.operators import pages as P
from restshred.operators.joins import join_small
from restshred.operators.paging import free_name, global_index
from restshred.operators.tables import TableSet, shred_tables
from restshred.plans.context import Extraction
from restshred.plans.paging_reports import collect_payloads, next_link_hops, offset_plans, static_limit_pages
from restshred.plans.shred_reports import run_table_counts
from restshred.session import materialize, output_root
from restshred.sinks import files as FS
from restshred.sinks import steps
from restshred.sinks import warehouse as WH

APPEND_BATCH_ROWS = 100_000
WRITE_THREADS = 8
# Most keys in one request body of a table-driven endpoint.
LOOKUP_BATCH_KEYS = 1_000


class Destinations:
    """Folders a load writes to, under the session's output root unless given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = root or output_root(spark)
        self.warehouse = f"{self.root}/warehouse"
        self.landing = f"{self.root}/landing"
        self.quarantine = f"{self.root}/quarantine/pages"
        self.exports = f"{self.root}/exports"
        self.chunks = f"{self.root}/chunks"

    def work(self) -> str:
        return f"{self.root}/_work/{uuid.uuid4().hex}"


def _parallel(fn, items):
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(fn, items))


def _config_rows(x: Extraction) -> dict[str, object]:
    return {r.endpointID: r for r in x.configs.collect()}


def family_pages(x: Extraction, pagination: str | None) -> DataFrame:
    """Pages whose records an endpoint's job reads, for one pagination family.

    offset: usable pages at planned offsets; next_link: pages on the chain;
    static_limit: pages before the first empty or failed one; unpaged, lookup (each
    page answers its own key batch) and ``None``: every usable page.
    """
    if pagination == "offset":
        plan = offset_plans(x).filter(F.col("recorded")).select("run_id", F.col("page_index").alias("page_no"))
        return x.pages().join(plan, ["run_id", "page_no"], "left_semi")
    if pagination == "next_link":
        return x.pages().join(next_link_hops(x).select("run_id", "request_id"), ["run_id", "request_id"], "left_semi")
    if pagination == "static_limit":
        return x.pages().join(static_limit_pages(x).select("run_id", "request_id"), ["run_id", "request_id"], "left_semi")
    return x.pages()


def loaded_object_records(x: Extraction, endpoint_ids: list[str] | None, pagination: str | None = None) -> DataFrame:
    pages = P.dedupe_pages(x.pages_of_runs(x.loaded_run_ids))
    if endpoint_ids is not None:
        pages = pages.filter(F.col("endpoint_id").isin(endpoint_ids))
    if pagination is not None:
        pages = pages.join(family_pages(x, pagination).select("request_id"), "request_id", "left_semi")
    return x.records(pages).filter(F.col("record_type") == "object")


def _counts(ts: TableSet) -> dict[tuple[str, str], int]:
    return ts.row_counts


def shred_loaded(x: Extraction, dest: Destinations, endpoint_ids=None, pagination=None, booleans_as_text=False) -> TableSet:
    recs = loaded_object_records(x, endpoint_ids, pagination)
    return shred_tables(recs, x.endpoint_names, dest.work(), booleans_as_text=booleans_as_text)


def _audit_rows(spark, rows):
    return spark.createDataFrame(rows, WH.AUDIT_SCHEMA)


def _log(records, database, schema, table):
    return f"{records} record(s) written to {database}_{schema}_{table}"


def load_tables(
    x: Extraction, dest: Destinations, ts: TableSet, csv_only: bool | set[str] = False, batched_root: bool | set[str] = False
) -> list[tuple]:
    """Replace (or export) every table of ``ts``; append audit rows; return (endpoint, run, table, rows).

    ``csv_only`` and ``batched_root`` apply to every endpoint, or to the ids in a set.
    """
    spark = x.spark
    cfg = _config_rows(x)
    expected = _counts(ts)

    def applies(flag, ep):
        return ep in flag if isinstance(flag, set) else bool(flag)

    def load(item):
        (ep, name), df = item
        c = cfg[ep]
        if applies(csv_only, ep):
            FS.export_csv(df, f"{dest.exports}/{c.tagCustomerID}/{c.tagAPIID}/endpoints/{name}.csv")
            return (ep, ts.run_ids[ep], name, expected[(ep, name)])
        if applies(batched_root, ep) and ts.parents[(ep, name)] is None:
            rows = append_batches(df, dest, c.database, c.schema, name)
            return (ep, ts.run_ids[ep], name, sum(r[1] for r in rows))
        n = WH.replace_table(df, dest.warehouse, c.database, c.schema, name, expected[(ep, name)])
        return (ep, ts.run_ids[ep], name, n)

    results = _parallel(load, sorted(ts.tables.items(), key=lambda kv: kv[0]))
    audit = [(ep, run, "rows_written", name, n, _log(n, cfg[ep].database, cfg[ep].schema, name)) for ep, run, name, n in results]
    audit += [(ep, run, "completed", None, None, WH.COMPLETED_LOG) for ep, run in sorted(ts.run_ids.items())]
    WH.append_audit(spark, dest.warehouse, _audit_rows(spark, audit))
    return results


def append_batches(df: DataFrame, dest: Destinations, database: str, schema: str, table: str, batch_rows: int = APPEND_BATCH_ROWS):
    """Empty the target once, then append the rows in numbered batches of ``batch_rows``.

    Batch numbers come from a distributed global index; all batches are written by
    one job into the new version, every row exactly once, and each batch is audited.
    """
    spark = df.sparkSession
    index, batch = free_name(df, "index"), free_name(df, "batch")
    indexed = global_index(df, [F.col(quote_identifier(df.columns[0]))], name=index).withColumn(batch, F.floor(F.col(index) / batch_rows).cast("long"))
    base = WH.table_dir(dest.warehouse, database, schema, table)
    version = uuid.uuid4().hex
    indexed.drop(index).write.partitionBy(batch).parquet(f"{base}/_v/{version}")
    written = spark.read.parquet(f"{base}/_v/{version}")
    sizes = sorted((r.batch_no, r.n) for r in written.groupBy(F.col(batch).alias("batch_no")).agg(F.count(F.lit(1)).alias("n")).collect())
    WH.point_to(spark, base, version, sum(n for _, n in sizes))
    return sizes


def landed_pages(x: Extraction, dest: Destinations, runs: dict[int, str]) -> DataFrame:
    """Raw pages of ``runs`` (each with the version of its pages), read from where they are landed.

    Runs that a stopped job has landed before aren't read from the source again. Of the others the pages are landed
    and the rejected ones quarantined; both replace what was stored of the same run.
    """
    spark = x.spark
    fresh = {run_id: version for run_id, version in runs.items() if run_id not in steps.waiting(spark, dest.root, runs)}
    if fresh:
        FS.land_pages(x.landing_rows(P.dedupe_pages(x.pages_of_runs(list(fresh)))), dest.landing)
    landed = spark.read.parquet(dest.landing).withColumn("run_id", F.col("run_id").cast("long"))
    if fresh:
        rejected = x.classified(landed.filter(F.col("run_id").isin(list(fresh))).select(*x.raw_pages.columns)).filter(F.col("outcome") != P.OK).drop("v")
        FS.land_pages(rejected, dest.quarantine, ("run_id",))
        steps.finish(spark, dest.root, fresh, steps.LANDED)
    return landed.filter(F.col("run_id").isin(list(runs))).select(*x.raw_pages.columns)


def extract_endpoints(
    x: Extraction, dest: Destinations, families: dict[str, str], csv_endpoints: set[str] | None = None, versions: dict[str, str] | None = None
) -> list[tuple]:
    """Land, quarantine, shred and load the loaded runs of several endpoints at once.

    ``families`` maps endpoint id to its pagination; each endpoint's records come from
    the landed pages its family's paging reaches, and all of them are shredded by one walk.
    ``versions`` tells for an endpoint which pages of its run are there, if more can follow.
    """
    if not families:
        return []
    ids = sorted(families)
    runs = {run_id: (versions or {}).get(ep, "") for ep, run_id, _ in x._loaded if ep in families}
    landed = x.over(landed_pages(x, dest, runs))
    parts = [
        loaded_object_records(landed, sorted(e for e in ids if families[e] == fam), fam)
        for fam in sorted(set(families.values()))
    ]
    recs = parts[0]
    for p in parts[1:]:
        recs = recs.unionByName(p)
    fixed = {e for e in ids if families[e] == "static_limit"}
    ts = shred_tables(recs, x.endpoint_names, dest.work(), booleans_as_text=fixed)
    results = load_tables(x, dest, ts, csv_only=csv_endpoints or set(), batched_root=fixed)
    steps.finish(x.spark, dest.root, runs, steps.LOADED)
    return results


def extract_family(x: Extraction, dest: Destinations, pagination: str, endpoint_ids: list[str], csv_only: bool = False) -> list[tuple]:
    """Land, quarantine, shred and load the loaded runs of ``endpoint_ids`` (one family)."""
    return extract_endpoints(x, dest, {e: pagination for e in endpoint_ids}, set(endpoint_ids) if csv_only else None)


def family_endpoints(x: Extraction, pagination: str, destination: str | None = None) -> list[str]:
    """Endpoints of a family that have a loaded run (one small config row each)."""
    eps = x.configs.filter(F.col("pagination") == pagination)
    if destination == "Tableau":
        eps = eps.filter(F.col("destinationType") == "Tableau")
    loaded = {r.endpoint_id for r in x.loaded_runs.select("endpoint_id").collect()}
    return sorted(r.endpointID for r in eps.select("endpointID").collect() if r.endpointID in loaded)


def run_family(spark: SparkSession, tables_dir: str, pagination: str, destination: str | None = None, root: str | None = None) -> DataFrame:
    """Whole extraction job of every endpoint of one pagination family, replayed from pages.

    Lands the loaded runs' raw pages, quarantines rejected pages, shreds the records
    of the pages the family's paging reaches, promotes zoned timestamps, replaces
    each table at its target (or exports CSV for ``destination='Tableau'``),
    appends audit rows and verifies every load by count. Endpoints without a
    loaded run keep their old tables and give no rows.
    """
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark, root)
    ids = family_endpoints(x, pagination, destination)
    results = extract_family(x, dest, pagination, ids, csv_only=(destination == "Tableau"))
    return spark.createDataFrame(results, "endpoint_id string, run_id bigint, table_name string, row_count bigint")


def endpoint_offset_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of offset-paged endpoints: planned pages, shredded, typed and loaded."""
    return run_family(spark, tables_dir, "offset")


def endpoint_next_link_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of link-paged endpoints along each run's chain of pages."""
    return run_family(spark, tables_dir, "next_link")


def endpoint_static_limit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of fixed-limit endpoints; booleans as text, root table in batches."""
    return run_family(spark, tables_dir, "static_limit")


def endpoint_unpaged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of unpaged endpoints: one response per run, shredded and loaded."""
    return run_family(spark, tables_dir, "unpaged")


def endpoint_lookup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of table-driven endpoints, replies paged by offset."""
    collect_payloads(spark, tables_dir, LOOKUP_BATCH_KEYS).write.mode("overwrite").parquet(f"{Destinations(spark).root}/lookup_requests")
    return run_family(spark, tables_dir, "lookup")


def endpoint_csv_export_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of CSV-destination endpoints, every table written as customer/api/endpoints/TABLE.csv."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    eps = x.configs.filter(F.col("destinationType") == "Tableau").select("endpointID", "pagination", "tagCustomerID", "tagAPIID").collect()
    loaded = {r.endpoint_id for r in x.loaded_runs.select("endpoint_id").collect()}
    families = {r.endpointID: r.pagination for r in eps if r.endpointID in loaded}
    results = extract_endpoints(x, dest, families, set(families))
    cfg = {r.endpointID: r for r in eps}
    rows = [(ep, run, f"{cfg[ep].tagCustomerID}/{cfg[ep].tagAPIID}/endpoints/{name}.csv", n) for ep, run, name, n in results]
    return spark.createDataFrame(rows, "endpoint_id string, run_id bigint, path string, row_count bigint")


def catalog_sync_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active endpoint extracted by its own family, one manifest published after all loads.

    All endpoints are shredded together; if that fails, each endpoint is retried on
    its own from its landed pages, so one broken endpoint does not stop the others. The
    audit log gets a row with the error of each endpoint that fails alone.
    """
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    active = x.configs.filter(F.col("active")).select("endpointID", "pagination", "destinationType").collect()
    loaded = {r.endpoint_id for r in x.loaded_runs.select("endpoint_id").collect()}
    families = {r.endpointID: r.pagination for r in active if r.endpointID in loaded}
    csv_eps = {r.endpointID for r in active if r.destinationType == "Tableau"}
    try:
        results = extract_endpoints(x, dest, families, csv_eps)
    except Exception:
        results = []
        for ep in sorted(families):
            try:
                results += extract_endpoints(x, dest, {ep: families[ep]}, csv_eps & {ep})
            except Exception as error:
                run_id = next(r.run_id for r in x.loaded_runs.collect() if r.endpoint_id == ep)
                row = (ep, run_id, "failed", None, None, f"{type(error).__name__}: {str(error)[:500]}")
                WH.append_audit(spark, dest.warehouse, _audit_rows(spark, [row]))
    rows = [(ep, families[ep], run, name, n) for ep, run, name, n in results]
    schema = "endpoint_id string, pagination string, run_id bigint, table_name string, row_count bigint"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{dest.root}/catalog_manifest")
    return spark.read.parquet(f"{dest.root}/catalog_manifest")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows per run: rows written per table, completion, or no data; appended to the log."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    complete = x.runs.filter(F.col("status") == "complete").select("run_id")
    objects = x.records().filter(jsonv.is_object(F.col("rec")))
    counts = run_table_counts(x, join_small(objects, complete, "run_id", "left_semi"))
    cfg = x.configs.select(F.col("endpointID").alias("endpoint_id"), "database", "schema")
    written = join_small(counts, cfg, "endpoint_id", "left").select(
        "endpoint_id", "run_id", F.lit("rows_written").alias("event"), "table_name", F.col("records").cast("long"),
        WH.written_log(F.col("records"), F.col("database"), F.col("schema"), F.col("table_name")).alias("log"),
    )
    with_records = materialize(x.records().select("run_id").distinct())  # of any type, tables or none
    completed = x.runs.filter(F.col("status") == "complete").join(with_records, "run_id", "left_semi").select(
        "endpoint_id", "run_id", F.lit("completed").alias("event"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("long").alias("records"), F.lit(WH.COMPLETED_LOG).alias("log"),
    )
    no_data = x.runs.filter(
        (F.col("status") == "no_data") | ((F.col("status") == "complete") & ~F.col("run_id").isin([]))
    ).join(with_records, "run_id", "left_anti").filter(F.col("status").isin("no_data", "complete")).select(
        "endpoint_id", "run_id", F.lit("no_data").alias("event"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("long").alias("records"), F.lit(WH.NO_DATA_LOG).alias("log"),
    )
    rows = written.unionByName(completed).unionByName(no_data)
    WH.append_audit(spark, dest.warehouse, rows)
    return rows


def _loaded_tables(x: Extraction, dest: Destinations) -> tuple[TableSet, list[tuple]]:
    ts = shred_loaded(x, dest)
    return ts, load_tables(x, dest, ts)


def load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every shredded table of the loaded runs at database.schema.TABLE."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    _, results = _loaded_tables(x, dest)
    cfg = _config_rows(x)
    rows = [(ep, WH.target_name(cfg[ep].database, cfg[ep].schema, name), n) for ep, _run, name, n in results]
    return spark.createDataFrame(rows, "endpoint_id string, target string, row_count bigint")


def verify_load(spark: SparkSession, tables_dir: str, show_rows: int = 10) -> DataFrame:
    """Read every loaded table back, show its first rows by key, and compare its count with its row in the audit table."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    ts, results = _loaded_tables(x, dest)
    cfg = _config_rows(x)

    def check(item):
        ep, run, name, _ = item
        c = cfg[ep]
        table = WH.read_table(spark, dest.warehouse, c.database, c.schema, name)
        first_col = table.columns[0]
        table.orderBy(first_col).show(show_rows)
        return (ep, run, name, table.count())

    loaded = spark.createDataFrame(_parallel(check, results), "endpoint_id string, run_id bigint, table_name string, loaded_rows bigint")
    keys = ["endpoint_id", "run_id", "table_name"]
    written = WH.read_audit(spark, dest.warehouse).where("event = 'rows_written'")
    audited = written.groupBy(*keys).agg(F.max_by("records", "logged_at").alias("audited_rows"))
    out = loaded.join(audited, keys, "left").select("endpoint_id", "table_name", "loaded_rows", "audited_rows")
    return out.withColumn("ok", F.coalesce(F.col("loaded_rows") == F.col("audited_rows"), F.lit(False)))


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every shredded table of CSV-destination endpoints as customer/api/endpoints/TABLE.csv."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    ids = [r.endpointID for r in x.configs.filter(F.col("destinationType") == "Tableau").select("endpointID").collect()]
    loaded = {r.endpoint_id for r in x.loaded_runs.select("endpoint_id").collect()}
    ids = sorted(i for i in ids if i in loaded)
    ts = shred_loaded(x, dest, ids)
    results = load_tables(x, dest, ts, csv_only=True)
    cfg = _config_rows(x)
    rows = [(ep, f"{cfg[ep].tagCustomerID}/{cfg[ep].tagAPIID}/endpoints/{name}.csv", n) for ep, _r, name, n in results]
    return spark.createDataFrame(rows, "endpoint_id string, path string, row_count bigint")


def write_chunked(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Write every shredded table to its own folder as JSON files of at most ``max_rows`` rows."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    ts = shred_loaded(x, dest)
    cfg = _config_rows(x)
    counts = _counts(ts)

    def write(item):
        (ep, name), df = item
        limit = max_rows or cfg[ep].inMemoryRecordLimit
        FS.write_chunked(df, f"{dest.chunks}/{ep}/{name}", limit)
        n = counts[(ep, name)]
        return (ep, name, n, int(math.ceil(n / limit)))

    rows = _parallel(write, sorted(ts.tables.items(), key=lambda kv: kv[0]))
    return spark.createDataFrame(rows, "endpoint_id string, table_name string, row_count bigint, min_files bigint")


def load_append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root tables of fixed-limit endpoints: emptied once, appended in 100,000-row batches."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    ids = [r.endpointID for r in x.configs.filter(F.col("pagination") == "static_limit").select("endpointID").collect()]
    loaded = {r.endpoint_id for r in x.loaded_runs.select("endpoint_id").collect()}
    ids = sorted(i for i in ids if i in loaded)
    ts = shred_loaded(x, dest, ids, booleans_as_text=True)
    cfg = _config_rows(x)
    rows, audit = [], []
    for (ep, name), df in sorted(ts.tables.items()):
        if ts.parents[(ep, name)] is not None:
            continue
        for batch_no, n in append_batches(df, dest, cfg[ep].database, cfg[ep].schema, name):
            rows.append((ep, name, int(batch_no), int(n)))
            audit.append((ep, ts.run_ids[ep], "rows_written", name, int(n), _log(n, cfg[ep].database, cfg[ep].schema, name)))
    if audit:
        WH.append_audit(spark, dest.warehouse, _audit_rows(spark, audit))
    return spark.createDataFrame(rows, "endpoint_id string, table_name string, batch_no bigint, rows bigint")


def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every distinct page raw under customer/schema/endpoint/run; report each run folder."""
    x = Extraction(spark, tables_dir)
    dest = Destinations(spark)
    FS.land_pages(x.landing_rows(x.pages()), dest.landing)
    landed = spark.read.parquet(dest.landing).withColumn("run_id", F.col("run_id").cast("long"))
    return landed.groupBy("customer", "schema", "endpoint", "run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("body_bytes"),
    )


def shred_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types the shredder gives every table of the loaded runs.

    One row per endpoint, table and column, in table column order, with the Spark type
    chosen from the JSON kinds seen (BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, STRING) and
    the table's row count, so a warehouse schema can be reviewed before loading.
    """
    x = Extraction(spark, tables_dir)
    ts = shred_loaded(x, Destinations(spark))
    rows = [
        (ep, name, i, field.name, field.dataType.simpleString().upper(), ts.row_counts[(ep, name)])
        for (ep, name), df in sorted(ts.tables.items())
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "endpoint_id string, table_name string, position int, column_name string, type string, row_count bigint"
    )

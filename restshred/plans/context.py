"""Shared derivations of the recorded extraction tables.

``Extraction`` reads ``endpoint_configs``, ``fetch_runs`` and ``api_pages`` from a
folder and derives, lazily, the de-duplicated pages, their acceptance outcome, the
records of usable pages and each endpoint's loaded run: its latest 'complete' run,
by ``started_at`` then ``run_id``, whose usable pages yield at least one record.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restshred.functions import jsonv
from restshred.functions.names import endpoint_table_name
from restshred.operators import pages as P
from restshred.operators.joins import join_small
from restshred.sources.tables import Tables

# Each look further back takes this many times more of an endpoint's runs.
LOOK_BACK_GROWS = 4


class Extraction:
    """Derivations over one folder of recorded tables.

    ``pages`` and ``runs`` replace ``api_pages`` and ``fetch_runs`` when given, e.g.
    with the pages landed so far by a stream and the runs it has seen complete.
    ``numbers_as_written`` keeps the numbers of records as the text they came in.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, pages: DataFrame | None = None, runs: DataFrame | None = None, numbers_as_written: bool = False
    ):
        self.numbers_as_written = numbers_as_written
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self._pages_override = pages
        self._runs_override = runs

    def over(self, pages: DataFrame) -> Extraction:
        """The same endpoints, runs and loaded runs, read from other ``pages`` (those that were landed)."""
        other = Extraction(self.spark, self.t.dir, pages, self.runs, self.numbers_as_written)
        other._loaded = self._loaded
        return other

    @cached_property
    def configs(self) -> DataFrame:
        return self.t.endpoint_configs

    @cached_property
    def runs(self) -> DataFrame:
        return self._runs_override if self._runs_override is not None else self.t.fetch_runs

    @cached_property
    def raw_pages(self) -> DataFrame:
        return self._pages_override if self._pages_override is not None else self.t.api_pages

    def pages(self, columns: list[str] | None = None) -> DataFrame:
        """One row per request_id, optionally pruned to ``columns`` before the shuffle."""
        src = self.raw_pages
        if columns is not None:
            src = src.select(*columns)
        return P.dedupe_pages(src)

    def classified(self, pages: DataFrame | None = None) -> DataFrame:
        """De-duplicated pages with ``outcome`` and parsed body ``v``."""
        return P.classify_pages(self.pages() if pages is None else pages, self.configs, self.numbers_as_written)

    def ok_pages(self, pages: DataFrame | None = None) -> DataFrame:
        return self.classified(pages).filter(F.col("outcome") == P.OK)

    def records(self, pages: DataFrame | None = None) -> DataFrame:
        """split_records of the usable pages (all runs unless ``pages`` narrows them)."""
        return P.split_records(self.ok_pages(pages), self.numbers_as_written)

    @cached_property
    def endpoint_names(self) -> DataFrame:
        """endpoint_id -> root table name E and the endpoint path."""
        return self.configs.select(
            F.col("endpointID").alias("endpoint_id"),
            endpoint_table_name(F.col("customEndpointName"), F.col("endpoint")).alias("E"),
            F.col("endpoint").alias("endpoint_path"),
        )

    def pages_of_runs(self, run_ids: list[int] | DataFrame) -> DataFrame:
        """Raw pages of the given runs; a short id list is pushed into the scan."""
        if isinstance(run_ids, list):
            return self.raw_pages.filter(F.col("run_id").isin(run_ids))
        return join_small(self.raw_pages, run_ids.select("run_id").distinct(), "run_id", "left_semi")

    def landing_rows(self, pages: DataFrame) -> DataFrame:
        """``pages`` with the customer, schema and endpoint folder that they are landed under."""
        folders = self.configs.select(
            F.col("endpointID").alias("endpoint_id"), F.col("tagCustomerID").alias("customer"), "schema",
            endpoint_table_name(F.col("customEndpointName"), F.col("endpoint")).alias("endpoint"),
        )
        return join_small(pages, folders, "endpoint_id", "left")

    def complete_run_record_counts(self) -> DataFrame:
        """Records yielded by each 'complete' run's usable pages (runs with none omitted)."""
        complete = self.runs.filter(F.col("status") == "complete").select("run_id")
        pages = join_small(self.pages(["request_id", "run_id", "endpoint_id", "status", "body"]), complete, "run_id", "left_semi")
        ok = self.ok_pages(pages)
        t = jsonv.variant_type(F.col("v"))
        n = F.when(t.startswith("ARRAY"), F.size(jsonv.as_array(F.col("v")))).when(t.startswith("OBJECT"), 1).otherwise(0)
        return ok.groupBy("run_id").agg(F.sum(n).alias("records")).filter(F.col("records") > 0)

    def _run_yields(self, run_ids: list[int]) -> set[int]:
        """Which of ``run_ids`` yield at least one record from their usable pages."""
        pages = P.dedupe_pages(self.pages_of_runs(run_ids).select("request_id", "run_id", "endpoint_id", "status", "body"))
        ok = P.classify_pages(pages, self.configs).filter(F.col("outcome") == P.OK)
        t = jsonv.variant_type(F.col("v"))
        n = F.when(t.startswith("ARRAY"), F.size(jsonv.as_array(F.col("v")))).when(t.startswith("OBJECT"), 1).otherwise(0)
        return {r.run_id for r in ok.groupBy("run_id").agg(F.sum(n).alias("n")).filter(F.col("n") > 0).collect()}

    @cached_property
    def _loaded(self) -> list[tuple]:
        """Loaded runs, found newest first; kept on the driver (one row per endpoint).

        The first look takes the latest complete run of every endpoint and parses only
        those runs' pages (the run ids are pushed into the scan). Endpoints whose runs
        yielded no records are looked at again, four times further back each time, until
        a run is found or none is left. Usually one look suffices.
        """
        newest_first = Window.partitionBy("endpoint_id").orderBy(F.desc("started_at"), F.desc("run_id"))
        complete = self.runs.filter(F.col("status") == "complete").select("endpoint_id", "run_id", "started_at").distinct()
        complete = complete.withColumn("age", F.row_number().over(newest_first))
        found: dict[str, tuple] = {}
        seen, until = 0, 1
        while True:
            todo = complete.filter((F.col("age") > seen) & (F.col("age") <= until))
            if found:
                todo = todo.filter(~F.col("endpoint_id").isin(list(found)))
            candidates = todo.orderBy("age").collect()
            if not candidates:
                return list(found.values())
            good = self._run_yields([c.run_id for c in candidates])
            for c in candidates:
                if c.run_id in good:
                    found.setdefault(c.endpoint_id, (c.endpoint_id, c.run_id, c.started_at))
            seen, until = until, until * LOOK_BACK_GROWS

    @property
    def loaded_runs(self) -> DataFrame:
        """endpoint_id, run_id, started_at of each endpoint's loaded run."""
        return self.spark.createDataFrame(self._loaded, "endpoint_id string, run_id bigint, started_at timestamp")

    @property
    def loaded_run_ids(self) -> list[int]:
        return [run_id for _, run_id, _ in self._loaded]

    def loaded_records(self, objects_only: bool = True) -> DataFrame:
        """Records of each endpoint's loaded run (object records by default)."""
        recs = self.records(P.dedupe_pages(self.pages_of_runs(self.loaded_run_ids)))
        if objects_only:
            recs = recs.filter(F.col("record_type") == "object")
        return recs

"""Run volume against a learned per-endpoint baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.operators import pages as P
from restshred.plans.context import Extraction

# A run is anomalous when its robust z-score (distance from the endpoint median in
# units of 1.4826 x median absolute deviation) exceeds this, on pages or records.
ANOMALY_Z = 3.5
MIN_HISTORY = 3


def run_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose page or record count departs sharply from their endpoint's runs.

    The baseline per endpoint is the median and median absolute deviation of its
    runs' volumes, from bounded quantile sketches, so no endpoint's history is
    gathered into one task. Endpoints with fewer than ``MIN_HISTORY`` runs are not
    scored.
    """
    x = Extraction(spark, tables_dir)
    pages = x.classified(x.pages(["request_id", "run_id", "endpoint_id", "status", "body"]))
    t = F.schema_of_variant(F.col("v"))
    n = F.when(F.col("outcome") != P.OK, 0).when(t.startswith("ARRAY"), F.size(F.try_variant_get("v", "$", "array<variant>"))).when(
        t.startswith("OBJECT"), 1
    ).otherwise(0)
    per_run = pages.groupBy("endpoint_id", "run_id").agg(F.count(F.lit(1)).alias("pages"), F.sum(n).cast("long").alias("records"))
    runs = x.runs.select("run_id", "endpoint_id", "status").join(per_run, ["endpoint_id", "run_id"], "left").fillna(0, ["pages", "records"])
    med = runs.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("history"),
        F.percentile_approx("pages", 0.5, 10_000).alias("med_pages"),
        F.percentile_approx("records", 0.5, 10_000).alias("med_records"),
    )
    dev = runs.join(med, "endpoint_id").groupBy("endpoint_id").agg(
        F.percentile_approx(F.abs(F.col("pages") - F.col("med_pages")), 0.5, 10_000).alias("mad_pages"),
        F.percentile_approx(F.abs(F.col("records") - F.col("med_records")), 0.5, 10_000).alias("mad_records"),
    )

    def z(col, med_col, mad_col):
        scale = F.greatest(F.col(mad_col) * 1.4826, F.lit(1.0))
        return F.abs(F.col(col) - F.col(med_col)) / scale

    scored = runs.join(med, "endpoint_id").join(dev, "endpoint_id").select(
        "endpoint_id", "run_id", "status", "pages", "records", "med_pages", "med_records",
        z("pages", "med_pages", "mad_pages").alias("z_pages"), z("records", "med_records", "mad_records").alias("z_records"), "history",
    )
    return scored.withColumn(
        "anomaly", (F.col("history") >= MIN_HISTORY) & ((F.col("z_pages") > ANOMALY_Z) | (F.col("z_records") > ANOMALY_Z))
    )

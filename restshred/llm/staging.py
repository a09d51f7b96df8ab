"""Written intermediate tables: computed once, readable by every executor, safe when one is lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from restshred.session import ensure_checkpoint_dir, ship_package


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it re-read.

    The files stay until the cluster cleans that folder, since the returned DataFrame reads them lazily.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send Python tasks a thousand rows or 4 MB at a time, since whole texts can be long."""
    ship_package(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return docs

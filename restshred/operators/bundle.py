"""Export-store listings, bundle staleness and column type narrowing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Instant at which the recorded store listings are evaluated unless a caller passes one.
DEFAULT_AS_OF = datetime(2026, 7, 4, 0, 0, 0, tzinfo=timezone.utc)

# A bundle this old (or older) is rebuilt.
BUNDLE_MAX_AGE_HOURS = 24


def parse_storage_paths(objects: DataFrame, key_col: str = "key") -> DataFrame:
    """customer/api/area/table of export (``endpoints``) and bundle (``total``) keys.

    Staging folders (a segment starting with ``od_`` or ``arrays_``), folder markers
    and other shapes give no row. ``.csv`` is removed case-sensitively from tables.
    """
    seg = F.split(F.col(key_col), "/")
    staging = F.exists(seg, lambda s: s.startswith("od_") | s.startswith("arrays_"))
    last = F.element_at(seg, -1)
    area = seg[2]
    keep = (F.size(seg) >= 4) & area.isin("endpoints", "total") & (last != "") & ~staging
    return objects.filter(keep).select(
        "*",
        seg[0].alias("customer"),
        seg[1].alias("api"),
        area.alias("area"),
        F.when(area == "endpoints", F.replace(seg[3], F.lit(".csv"), F.lit(""))).alias("table_name"),
    )


def stale_bundles(paths: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per (customer, api): newest bundle time and whether to rebuild.

    Rebuild when there is no bundle, or when any bundle object is at least
    ``BUNDLE_MAX_AGE_HOURS`` older than ``as_of``. Source CSV times do not matter.
    """
    cutoff = F.lit(as_of or DEFAULT_AS_OF).cast("timestamp") - F.expr(f"INTERVAL {BUNDLE_MAX_AGE_HOURS} HOURS")
    is_total = F.col("area") == "total"
    return paths.groupBy("customer", "api").agg(
        F.max(F.when(is_total, F.col("modified_at"))).alias("bundle_modified_at"),
        F.min(F.when(is_total, F.col("modified_at"))).alias("_oldest"),
    ).select(
        "customer", "api", "bundle_modified_at",
        (F.col("_oldest").isNull() | (F.col("_oldest") <= cutoff)).alias("rebuild"),
    )


_INTEGRAL = r"^[+-]?[0-9]+(\.0+)?\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def cell_type_flags(value: Column) -> list[Column]:
    """Aggregates deciding a column type over its non-empty cells."""
    present = value.isNotNull() & (value != "")
    integral = value.rlike(_INTEGRAL) & F.regexp_replace(value, r"\.0+$", "").try_cast("long").isNotNull()
    return [
        F.count(F.when(present, 1)).alias("_n"),
        F.count(F.when(present & integral, 1)).alias("_int"),
        F.count(F.when(present & value.rlike(_DECIMAL), 1)).alias("_dec"),
        F.count(F.when(present & F.lower(value).isin("true", "false"), 1)).alias("_bool"),
    ]


def narrowest_type() -> Column:
    n = F.col("_n")
    return (
        F.when(n == 0, "STRING")
        .when(F.col("_int") == n, "BIGINT")
        .when(F.col("_dec") == n, "DOUBLE")
        .when(F.col("_bool") == n, "BOOLEAN")
        .otherwise("STRING")
    )


def narrow_types(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Narrowest type per column: BIGINT, then DOUBLE, BOOLEAN, else STRING."""
    return cells.groupBy(*keys, "column_name").agg(*cell_type_flags(F.col("value"))).select(
        *keys, "column_name", narrowest_type().alias("type")
    )


def typed_value(value: Column, type_name: str) -> Column:
    empty = value.isNull() | (value == "")
    if type_name == "BIGINT":
        return F.when(~empty, F.regexp_replace(value, r"\.0+$", "").try_cast("long"))
    if type_name == "DOUBLE":
        return F.when(~empty, value.try_cast("double"))
    if type_name == "BOOLEAN":
        return F.when(~empty, F.lower(value) == "true")
    return value

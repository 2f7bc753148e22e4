"""The two dimensions: services (dim_api) and calendar days (dim_date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.keys import api_key, date_key
from vigil.functions.timestamps import as_of_date


def build_dim_api(monitor_config: DataFrame, api_catalog: DataFrame) -> DataFrame:
    """Resolve the configured services against the built-in catalog.

    Items without a name are skipped; when a name is listed twice the item
    with the highest position decides. A catalogued name takes url and
    category from the catalog; otherwise the item's own values are used, with
    ``https://api.<name in lower case>.com`` and ``Other`` as fallbacks.
    """
    items = monitor_config.filter(F.col("api_name").isNotNull() & (F.col("api_name") != ""))
    latest = items.groupBy("api_name").agg(
        F.max_by(F.struct("api_url", "api_category"), F.col("position")).alias("item")
    )
    # The catalog is joined without a hint: read straight from its files, its
    # size is known to the planner, which broadcasts it while it stays under
    # the broadcast threshold and shuffles otherwise.
    catalog = api_catalog.select(
        "api_name",
        F.col("api_url").alias("catalog_url"),
        F.col("api_category").alias("catalog_category"),
        F.lit(True).alias("catalogued"),
    )
    resolved = latest.join(catalog, "api_name", "left")
    catalogued = F.coalesce(F.col("catalogued"), F.lit(False))
    fallback_url = F.concat(F.lit(S.FALLBACK_URL_PREFIX), F.lower(F.col("api_name")), F.lit(S.FALLBACK_URL_SUFFIX))
    return resolved.select(
        api_key(F.col("api_name")).alias("api_key"),
        "api_name",
        F.when(catalogued, F.col("catalog_url"))
        .otherwise(F.coalesce(F.col("item.api_url"), fallback_url))
        .alias("api_url"),
        F.when(catalogued, F.col("catalog_category"))
        .otherwise(F.coalesce(F.col("item.api_category"), F.lit(S.FALLBACK_CATEGORY)))
        .alias("api_category"),
    )


def date_window(as_of: dt.datetime | str) -> tuple[dt.date, dt.date]:
    """First and last day of the date dimension built at ``as_of``."""
    day = as_of_date(as_of)
    return (
        day - dt.timedelta(days=S.DATE_WINDOW_DAYS_BACK),
        day + dt.timedelta(days=S.DATE_WINDOW_DAYS_AHEAD),
    )


def build_dim_date(spark: SparkSession, as_of: dt.datetime | str) -> DataFrame:
    """One row per day of the window around ``as_of``."""
    first, last = date_window(as_of)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )

"""Fact preparation and referential checks.

A cleaned check or daily row may enter a fact table only when its service is
in dim_api (exact name) and its UTC day is in dim_date. Rows that fail are
either set aside (quarantine) or make the whole load fail before anything is
written (strict). Both dimensions are broadcast behind a size check, so the
check is a map-side lookup without a shuffle of the large side. Callers hint
the dimensions once (``dimension_hints``) and pass them to every check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.keys import date_key, metric_key
from vigil.functions.timestamps import utc_date
from vigil.session import broadcast_if_small

UNKNOWN_SERVICE = "unknown_service"
DATE_OUTSIDE_WINDOW = "date_outside_window"


class ReferenceViolation(ValueError):
    """Raised by a strict load when rows break the warehouse references."""


def _reason() -> Column:
    return (
        F.when(F.col("api_key").isNull(), F.lit(UNKNOWN_SERVICE))
        .when(F.col("_in_window").isNull(), F.lit(DATE_OUTSIDE_WINDOW))
    )


def attach_references(rows: DataFrame, dim_api: DataFrame, dim_date: DataFrame, date_col: Column) -> DataFrame:
    """Add ``date``, ``date_key``, ``api_key`` and ``reason`` (NULL = accepted)."""
    names = dim_api.select("api_name", "api_key")
    days = dim_date.select("date_key", F.lit(True).alias("_in_window"))
    dated = rows.withColumn("date", date_col).withColumn("date_key", date_key(F.col("date")).cast("int"))
    checked = dated.join(names, "api_name", "left").join(days, "date_key", "left")
    return checked.withColumn("reason", _reason()).drop("_in_window")


def dimension_hints(dim_api: DataFrame, dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Broadcast-hint both dimensions: dim_date holds one row per calendar day
    of the warehouse's life (a few hundred per year), a proven bound; dim_api
    grows with the number of services and is checked (``broadcast_if_small``)."""
    return broadcast_if_small(dim_api), F.broadcast(dim_date)


def check_references_of_checks(cleaned: DataFrame, dim_api: DataFrame, dim_date: DataFrame) -> DataFrame:
    date_col = F.col("date") if "date" in cleaned.columns else utc_date(F.col("timestamp"))
    return attach_references(cleaned, dim_api, dim_date, date_col)


def check_references_of_daily(daily: DataFrame, dim_api: DataFrame, dim_date: DataFrame) -> DataFrame:
    return attach_references(daily, dim_api, dim_date, F.col("date"))


def fact_checks_rows(checked: DataFrame) -> DataFrame:
    """Accepted checks as fact_api_checks rows with their NULL sentinels.

    ``check_ts`` keeps the cleaned check time, so that the most recent checks
    can be found without going back to the cleaned table.
    """
    return checked.filter(F.col("reason").isNull()).select(
        F.col("monitoring_id").alias("check_key"),
        "api_key",
        "date_key",
        F.coalesce(F.col("status_code"), F.lit(-1)).alias("status_code"),
        F.coalesce(F.col("response_time_ms"), F.lit(0.0)).alias("response_time_ms"),
        F.coalesce(F.col("response_size_bytes"), F.lit(0)).cast("bigint").alias("response_size_bytes"),
        F.col("availability_flag"),
        F.col("timestamp").alias("check_ts"),
    )


def fact_metrics_rows(checked: DataFrame) -> DataFrame:
    """Accepted daily rows as fact_api_metrics rows."""
    return checked.filter(F.col("reason").isNull()).select(
        metric_key(F.col("api_key"), F.col("date_key")).alias("metric_key"),
        "api_key",
        "date_key",
        *S.SCORE_COLUMNS,
    )


def orphan_checks(checked: DataFrame) -> DataFrame:
    """Rejected checks with the reason they were rejected."""
    return checked.filter(F.col("reason").isNotNull()).select("monitoring_id", "api_name", "date", "reason")


def orphan_daily(checked: DataFrame) -> DataFrame:
    """Rejected daily rows with the reason they were rejected."""
    return checked.filter(F.col("reason").isNotNull()).select("api_name", "date", "reason")


def require_no_orphans(rejects: DataFrame, what: str) -> None:
    """Strict mode: fail when any row would break the references."""
    if not rejects.isEmpty():
        sample = [tuple(r) for r in rejects.limit(5).collect()]
        raise ReferenceViolation(f"{what}: rows break the warehouse references, e.g. {sample}")

"""Dashboard, service explorer and check-log drawer.

The headline figures and the status counts are computed in a single
aggregation over the star rows; the latest day and the size of the service
dimension enter as scalar subqueries, so the whole header is one Spark job
and no intermediate result goes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.keys import api_key
from vigil.functions.labels import fixed_label
from vigil.functions.numeric import exact_mean, round2
from vigil.functions.status import health_status
from vigil.operators.reports import window_filter

_KPIS = {
    "avg_reliability": "reliability_score",
    "avg_health": "health_score",
    "avg_latency": "average_response_time",
    "avg_uptime": "uptime_percentage",
    "avg_error": "error_rate",
}
_STATUS_COUNTS = ["total_apis", "healthy_apis", "degraded_apis", "offline_apis"]


def _status() -> Column:
    return health_status(F.col("health_score"), F.col("uptime_percentage"))


def _kpi_aggs(keep: Column) -> list[Column]:
    return [
        F.coalesce(round2(exact_mean(F.when(keep, F.col(src)))), F.lit(0.0)).alias(out) for out, src in _KPIS.items()
    ]


def _latest_day(star: DataFrame) -> Column:
    return star.select(F.max("full_date")).scalar()


def _status_aggs(star: DataFrame) -> list[Column]:
    on_latest = F.col("full_date") == _latest_day(star)
    return [
        F.count(F.when(on_latest, F.lit(1))).alias("_latest_rows"),
        F.count(F.when(on_latest & (_status() == "Healthy"), F.lit(1))).alias("_healthy"),
        F.count(F.when(on_latest & (_status() == "Degraded"), F.lit(1))).alias("_degraded"),
        F.count(F.when(on_latest & (_status() == "Offline"), F.lit(1))).alias("_offline"),
    ]


def _status_columns(dim_api: DataFrame) -> list[Column]:
    # With no metrics at all, every registered service counts as healthy.
    registered = dim_api.select(F.count(F.lit(1))).scalar()
    empty = F.col("_latest_rows") == 0
    return [
        F.when(empty, registered).otherwise(F.col("_latest_rows")).alias("total_apis"),
        F.when(empty, registered).otherwise(F.col("_healthy")).alias("healthy_apis"),
        F.when(empty, F.lit(0)).otherwise(F.col("_degraded")).cast("bigint").alias("degraded_apis"),
        F.when(empty, F.lit(0)).otherwise(F.col("_offline")).cast("bigint").alias("offline_apis"),
    ]


def dashboard_kpis(star: DataFrame, api: str = "All", days: int | str = 30, as_of: dt.datetime | str = "") -> DataFrame:
    """Headline means for a service ('All' = every service) and a trailing
    window of days; 0.0 when nothing is kept."""
    return star.agg(*_kpi_aggs(window_filter(api, days, as_of)))


def status_counts(star: DataFrame, dim_api: DataFrame) -> DataFrame:
    """Services per status class on the latest day with metrics (ignores any
    service or window filter)."""
    return star.agg(*_status_aggs(star)).select(*_status_columns(dim_api))


def dashboard_summary(
    star: DataFrame, dim_api: DataFrame, api: str = "All", days: int | str = 30, as_of: dt.datetime | str = ""
) -> DataFrame:
    """Headline means and status counts in one pass over the star rows."""
    both = star.agg(*_kpi_aggs(window_filter(api, days, as_of)), *_status_aggs(star))
    return both.select(*_KPIS.keys(), *_status_columns(dim_api))


def dashboard_labels(summary: DataFrame) -> DataFrame:
    """Card texts of the dashboard header."""
    return summary.select(
        F.when(F.col("avg_latency") > 0, fixed_label(F.col("avg_latency"), 1, "ms"))
        .otherwise(F.lit("N/A"))
        .alias("avg_response_time"),
        fixed_label(F.col("avg_reliability"), 2, "%").alias("avg_reliability"),
        fixed_label(F.col("avg_health"), 2, "%").alias("avg_health"),
        fixed_label(F.col("avg_uptime"), 2, "%").alias("avg_uptime"),
        *_STATUS_COUNTS,
    )


def latest_day_status(star: DataFrame) -> DataFrame:
    """Every service's health, uptime and class on the warehouse's latest day."""
    return star.filter(F.col("full_date") == _latest_day(star)).select(
        "api_name", F.col("full_date").alias("date"), "health_score", "uptime_percentage", _status().alias("status")
    )


def _latest_rows(star: DataFrame) -> DataFrame:
    newest = Window.partitionBy("api_name").orderBy(F.col("full_date").desc())
    return star.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1).drop("_n")


def latest_per_service(star: DataFrame) -> DataFrame:
    """Each service's most recent day of metrics, whatever its date.

    A row_number = 1 filter, which Spark executes as a per-partition group
    limit before the shuffle."""
    return _latest_rows(star).select("api_name", F.col("full_date").alias("date"), *S.SCORE_COLUMNS)


def _explorer_rows(star: DataFrame) -> DataFrame:
    return _latest_rows(star).select(
        "api_name",
        "api_url",
        "api_category",
        _status().alias("status"),
        fixed_label(F.col("average_response_time"), 1, "ms").alias("latency_label"),
        fixed_label(F.col("health_score"), 1, "%").alias("health_label"),
        fixed_label(F.col("sla_score"), 1, "%").alias("sla_label"),
        fixed_label(F.col("reliability_score"), 1, "%").alias("reliability_label"),
        "average_response_time",
        "health_score",
        "sla_score",
        "reliability_score",
    )


def explorer_list(star: DataFrame, sort_by: str = "API Name") -> DataFrame:
    """The explorer grid in the chosen order (unknown choice = by name)."""
    column, ascending = S.EXPLORER_SORTS.get(sort_by, S.EXPLORER_SORTS["API Name"])
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return _explorer_rows(star).orderBy(key, F.col("api_name").asc())


def explorer_search(star: DataFrame, search: str = "") -> DataFrame:
    """Explorer rows whose name or category matches a case-insensitive
    regular expression anywhere (empty = all), by name."""
    rows = _explorer_rows(star)
    if search:
        pattern = "(?i)" + search
        rows = rows.filter(
            F.col("api_name").rlike(pattern) | F.coalesce(F.col("api_category").rlike(pattern), F.lit(False))
        )
    return rows.orderBy("api_name")


def _checks_of(fact_checks: DataFrame, dim_api: DataFrame, api_name: str) -> DataFrame:
    # The key literal lets the scan skip row groups; the join keeps only a
    # service that is registered under exactly this name. dim_api holds one
    # row per name, so the broadcast side has at most one row.
    service = dim_api.filter(F.col("api_name") == F.lit(api_name)).select("api_key")
    own = fact_checks.filter(F.col("api_key") == api_key(F.lit(api_name)))
    return own.join(F.broadcast(service), "api_key")


def recent_checks(
    fact_checks: DataFrame, dim_api: DataFrame, dim_date: DataFrame, api_name: str, limit: int = 50
) -> DataFrame:
    """The ``limit`` checks of one service with the greatest check key."""
    days = dim_date.select("date_key", "full_date")
    return (
        _checks_of(fact_checks, dim_api, api_name)
        .join(days, "date_key")
        .orderBy(F.col("check_key").desc())
        .limit(limit)
        .select(
            F.col("full_date").alias("date"),
            "status_code",
            "response_time_ms",
            "response_size_bytes",
            "availability_flag",
        )
    )


# Days that a search for recent checks takes in at first; each further step takes four times as many.
_FIRST_DAYS = 7


def _of_newest_days(checks: DataFrame, limit: int, newest: dt.date) -> DataFrame:
    """The checks of as many days as it takes to find ``limit`` of them, from ``newest``
    backwards and with all later ones. Only the partitions of these days are read; when
    four steps find too few, all are."""
    for step in range(4):
        first = newest - dt.timedelta(days=_FIRST_DAYS * 4**step)
        recent = checks.filter(F.col("date_key") >= first.year * 10000 + first.month * 100 + first.day)
        if recent.limit(limit).count() == limit:
            return recent
    return checks


def recent_checks_by_time(
    fact_checks: DataFrame, dim_api: DataFrame, api_name: str, limit: int = 50, newest: dt.date | None = None
) -> DataFrame:
    """The ``limit`` most recent checks of one service by check time. With ``newest``, a day
    near the last one, earlier days are read only as far as needed."""
    checks = _checks_of(fact_checks, dim_api, api_name)
    return (
        (checks if newest is None else _of_newest_days(checks, limit, newest))
        .orderBy(F.col("check_ts").desc(), F.col("check_key").desc())
        .limit(limit)
        .select(
            "check_key",
            "check_ts",
            "status_code",
            "response_time_ms",
            "response_size_bytes",
            "availability_flag",
        )
    )


def service_names(dim_api: DataFrame) -> DataFrame:
    """Registered service names, sorted."""
    return dim_api.select("api_name").orderBy("api_name")


def monthly_labels(monthly: DataFrame) -> DataFrame:
    """Display rows of the monthly report, in its order."""
    return monthly.select(
        "api_name",
        F.format_string("%d-%02d", F.col("year"), F.col("month")).alias("month_label"),
        fixed_label(F.col("avg_reliability_score"), 1, "%").alias("reliability"),
        fixed_label(F.col("avg_sla_score"), 1, "%").alias("sla"),
        fixed_label(F.col("avg_response_time_ms"), 0, "ms").alias("latency"),
    )


def recent_check_labels(recent: DataFrame) -> DataFrame:
    """Display rows of the check-log drawer, in its order."""
    latency = F.col("response_time_ms")
    return recent.select(
        "date",
        "status_code",
        F.when(latency <= 0, F.lit("Err")).otherwise(fixed_label(latency, 0, "ms")).alias("latency"),
        "availability_flag",
    )


def api_summary_labels(summary: DataFrame) -> DataFrame:
    """Display text of one service's summary card."""
    return summary.select(
        "api_name",
        fixed_label(F.col("avg_response_time_ms"), 1, "ms").alias("latency"),
        fixed_label(F.col("avg_reliability_score"), 2, "%").alias("reliability"),
        fixed_label(F.col("avg_sla_score"), 2, "%").alias("sla"),
        fixed_label(F.col("avg_health_score"), 2, "%").alias("health"),
        fixed_label(F.col("avg_uptime_percentage"), 2, "%").alias("uptime"),
        F.concat(F.col("total_days_tracked").cast("string"), F.lit(" days")).alias("days"),
    )

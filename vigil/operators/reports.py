"""Reports over the star rows (see ``vigil.plans.model.Star.rows``).

Every average is an unweighted mean of daily values (days, not checks),
computed exactly and rounded to two decimals. A day without latency readings
holds 0.0 and takes part in latency averages. Rankings aggregate first, so the
only single-partition step (the global rank) sees one row per service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.numeric import exact_mean, round2
from vigil.functions.status import health_status
from vigil.functions.timestamps import as_of_date


def _rounded_means(star: DataFrame, group: list[str], means: dict[str, str]) -> DataFrame:
    return star.groupBy(*group).agg(*[round2(exact_mean(F.col(src))).alias(out) for out, src in means.items()])


def _ranked(df: DataFrame, score: str) -> DataFrame:
    order = Window.orderBy(F.col(score).desc(), F.col("api_name").asc())
    return df.withColumn("rank", F.row_number().over(order))


def star_join(star: DataFrame) -> DataFrame:
    """The star rows with service and calendar attributes, one per service-day."""
    return star.select(
        "api_name",
        "api_url",
        "api_category",
        "date_key",
        "full_date",
        "month",
        "quarter",
        "year",
        *S.SCORE_COLUMNS,
    )


def leaderboard(star: DataFrame) -> DataFrame:
    """Services ranked by 0.40 reliability + 0.30 health + 0.30 SLA (means of
    daily values, weighted before rounding), best first."""
    means = star.groupBy("api_name").agg(
        exact_mean(F.col("reliability_score")).alias("mean_reliability"),
        exact_mean(F.col("health_score")).alias("mean_health"),
        exact_mean(F.col("sla_score")).alias("mean_sla"),
        exact_mean(F.col("average_response_time")).alias("mean_latency"),
    )
    score = (
        F.col("mean_reliability") * S.LEADERBOARD_RELIABILITY_WEIGHT
        + F.col("mean_health") * S.LEADERBOARD_HEALTH_WEIGHT
        + F.col("mean_sla") * S.LEADERBOARD_SLA_WEIGHT
    )
    scored = means.select(
        "api_name",
        round2(F.col("mean_reliability")).alias("avg_reliability_score"),
        round2(F.col("mean_health")).alias("avg_health_score"),
        round2(F.col("mean_sla")).alias("avg_sla_score"),
        round2(F.col("mean_latency")).alias("avg_response_time_ms"),
        round2(score).alias("leaderboard_score"),
    )
    return (
        _ranked(scored, "leaderboard_score")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "api_name",
            "avg_reliability_score",
            "avg_health_score",
            "avg_sla_score",
            "avg_response_time_ms",
            "leaderboard_score",
        )
        .orderBy("rank")
    )


def top3(board: DataFrame) -> DataFrame:
    """The podium: leaderboard rows ranked 1 to 3."""
    return board.filter(F.col("rank") <= 3).orderBy("rank")


def score_ranking(star: DataFrame, score: str) -> DataFrame:
    """Services ranked by the mean of one daily score, best first."""
    means = _rounded_means(star, ["api_name"], {score: score})
    return (
        _ranked(means, score)
        .select(F.col("rank").cast("int").alias("rank"), "api_name", score)
        .orderBy("rank")
    )


def health_score_ranking(star: DataFrame) -> DataFrame:
    return score_ranking(star, "health_score")


def sla_ranking(star: DataFrame) -> DataFrame:
    return score_ranking(star, "sla_score")


def reliability_ranking(star: DataFrame) -> DataFrame:
    return score_ranking(star, "reliability_score")


_RELIABILITY_MEANS = {
    "avg_reliability_score": "reliability_score",
    "avg_uptime_percentage": "uptime_percentage",
    "avg_sla_score": "sla_score",
}


def top_reliable_apis(star: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` services with the highest mean reliability."""
    means = _rounded_means(star, ["api_name"], _RELIABILITY_MEANS)
    return means.orderBy(F.col("avg_reliability_score").desc(), "api_name").limit(limit)


def least_reliable_apis(star: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` services with the lowest mean reliability."""
    means = _rounded_means(star, ["api_name"], _RELIABILITY_MEANS)
    return means.orderBy(F.col("avg_reliability_score").asc(), "api_name").limit(limit)


def fastest_apis(star: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` services with the lowest mean daily latency, with their
    best and worst day."""
    stats = star.groupBy("api_name").agg(
        round2(exact_mean(F.col("average_response_time"))).alias("avg_response_time_ms"),
        F.min("average_response_time").alias("min_response_time_ms"),
        F.max("average_response_time").alias("max_response_time_ms"),
    )
    return stats.orderBy(F.col("avg_response_time_ms").asc(), "api_name").limit(limit)


def slowest_apis(star: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` services with the highest mean daily latency, with their
    worst day."""
    stats = star.groupBy("api_name").agg(
        round2(exact_mean(F.col("average_response_time"))).alias("avg_response_time_ms"),
        F.max("average_response_time").alias("max_response_time_ms"),
    )
    return stats.orderBy(F.col("avg_response_time_ms").desc(), "api_name").limit(limit)


_MONTHLY_MEANS = {
    "avg_sla_score": "sla_score",
    "avg_reliability_score": "reliability_score",
    "avg_health_score": "health_score",
    "avg_uptime_percentage": "uptime_percentage",
    "avg_error_rate": "error_rate",
    "avg_response_time_ms": "average_response_time",
}


def monthly_report(star: DataFrame) -> DataFrame:
    """Per service and calendar month, the mean of each daily KPI; newest
    month first, most reliable first within a month."""
    return _rounded_means(star, ["api_name", "year", "month"], _MONTHLY_MEANS).orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("avg_reliability_score").desc(), "api_name"
    )


def api_summary(star: DataFrame, api_name: str) -> DataFrame:
    """One service over all tracked days: six KPI means and the day count.
    No row when the service has no days."""
    one = star.filter(F.col("api_name") == F.lit(api_name))
    return one.groupBy("api_name").agg(
        *[round2(exact_mean(F.col(src))).alias(out) for out, src in _MONTHLY_MEANS.items()],
        F.count(F.lit(1)).alias("total_days_tracked"),
    )


def _only_service(star: DataFrame, api_name: str | None) -> DataFrame:
    return star if api_name is None else star.filter(F.col("api_name") == F.lit(api_name))


def reliability_trends(star: DataFrame, api_name: str | None = None) -> DataFrame:
    """Daily reliability, uptime and SLA per service, oldest day first."""
    return (
        _only_service(star, api_name)
        .select(
            F.col("full_date").alias("date"), "api_name", "reliability_score", "uptime_percentage", "sla_score"
        )
        .orderBy("date", "api_name")
    )


def response_time_trends(star: DataFrame, api_name: str | None = None) -> DataFrame:
    """Daily mean latency per service, oldest day first."""
    return (
        _only_service(star, api_name)
        .select(F.col("full_date").alias("date"), "api_name", "average_response_time")
        .orderBy("date", "api_name")
    )


def trailing_days(days: int | str) -> int:
    """Day count of a trailing window given as a number or a dashboard label."""
    if isinstance(days, str):
        return S.DATE_RANGE_LABELS.get(days, S.DEFAULT_TRAILING_DAYS)
    return int(days)


def window_filter(api: str, days: int | str, as_of: dt.datetime | str) -> Column:
    """Service filter ('All' = every service) and trailing-day filter
    (days <= 0 = no limit) of the dashboard."""
    cond = F.lit(True)
    n = trailing_days(days)
    if n > 0:
        cond = cond & (F.col("full_date") >= F.lit(as_of_date(as_of) - dt.timedelta(days=n)))
    if api != "All":
        cond = cond & (F.col("api_name") == F.lit(api))
    return cond


def trend_data(star: DataFrame, api: str = "All", days: int | str = 30, as_of: dt.datetime | str = "") -> DataFrame:
    """All six daily KPIs of the chosen service(s) in a trailing window."""
    return (
        star.filter(window_filter(api, days, as_of))
        .select(F.col("full_date").alias("date"), "api_name", *S.SCORE_COLUMNS)
        .orderBy("date", "api_name")
    )


def export_scores(star: DataFrame, score: str) -> DataFrame:
    """Daily values of one score per service, newest day first."""
    return star.select("api_name", F.col("full_date").alias("date"), score).orderBy(
        F.col("date").desc(), F.col("api_name").asc()
    )


def daily_fleet_means(star: DataFrame) -> DataFrame:
    """Per day, the unweighted mean over services of uptime, error rate and
    SLA (not rounded): the 'all services' line of the charts."""
    return star.groupBy(F.col("full_date").alias("date")).agg(
        exact_mean(F.col("uptime_percentage")).alias("mean_uptime_percentage"),
        exact_mean(F.col("error_rate")).alias("mean_error_rate"),
        exact_mean(F.col("sla_score")).alias("mean_sla_score"),
    )


def service_status(star: DataFrame) -> DataFrame:
    """Status class of every service-day."""
    return star.select(
        "api_name",
        F.col("full_date").alias("date"),
        "health_score",
        "uptime_percentage",
        health_status(F.col("health_score"), F.col("uptime_percentage")).alias("status"),
    )


_COMPARED = {"latency": "average_response_time", "reliability": "reliability_score", "health": "health_score"}
ALL_SERVICES = "All"


def period_comparison(star: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Means of the trailing ``days`` per service, and of all services as ``All``,
    with their change in percent against the same number of days before. A change
    is NULL when there is nothing, or 0, to compare with."""
    start = as_of_date(as_of) - dt.timedelta(days=days)
    current = F.col("full_date") >= start
    means = []
    for name, score in _COMPARED.items():
        means += [
            exact_mean(F.when(current, F.col(score))).alias(f"{name}_now"),
            exact_mean(F.when(~current, F.col(score))).alias(f"{name}_before"),
        ]
    both = (
        star.filter(F.col("full_date") >= start - dt.timedelta(days=days))
        .rollup("api_name")
        .agg(F.grouping("api_name").alias("overall"), F.count(F.when(current, 1)).alias("rows_now"), *means)
        .filter("rows_now > 0")
    )

    def change(name: str) -> Column:
        now, before = F.col(f"{name}_now"), F.col(f"{name}_before")
        return F.round(F.try_divide((now - before) * 100, before), 1).alias(f"{name}_change")

    return both.select(
        F.when(F.col("overall") == 1, F.lit(ALL_SERVICES)).otherwise(F.col("api_name")).alias("api_name"),
        *[round2(F.col(f"{name}_now")).alias(f"avg_{name}") for name in _COMPARED],
        *[change(name) for name in _COMPARED],
    )


def leaderboard_movement(board: DataFrame, earlier: DataFrame) -> DataFrame:
    """A leaderboard next to an earlier one; a positive ``rank_change`` means that
    the service rose, NULL that it is new."""
    previous = earlier.select(
        "api_name", F.col("rank").alias("previous_rank"), F.col("leaderboard_score").alias("previous_score")
    )
    return (
        board.join(previous, "api_name", "left")
        .select("api_name", "rank", "leaderboard_score", "previous_rank", "previous_score",
                (F.col("previous_rank") - F.col("rank")).alias("rank_change"))
        .orderBy("rank")
    )

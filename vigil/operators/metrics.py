"""Daily KPI roll-up: one row per service and UTC day.

For n checks of which a are available and s answered 2xx:
  uptime_percentage = 100 a / n     error_rate = 100 (n - a) / n
  sla_score = 100 s / n             average_response_time = mean latency
  reliability_score = 0.7 uptime + 0.3 sla
  health_score = clamp(100 - 1.5 error_rate - min(50, latency / 100), 0, 100)
each rounded to two decimals; reliability and health use the rounded inputs.
A 3xx answer counts for uptime but not for SLA. A day without any latency
reading averages to 0.0.

It is one aggregation with partial (map-side) aggregation, so a service that
owns a large share of the checks is pre-aggregated in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.numeric import exact_sum, percentage, round2
from vigil.functions.status import is_successful
from vigil.functions.timestamps import utc_date


# What the scores of a service-day follow from. Totals of different checks add up.
TOTALS = ("checks", "available", "successful", "latency_sum", "latencies")
_SUM_TYPES = {"latency_sum": "decimal(30,2)"}


def _typed_totals(totals: DataFrame) -> DataFrame:
    return totals.select("api_name", "date", *[F.col(c).cast(_SUM_TYPES.get(c, "bigint")).alias(c) for c in TOTALS])


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Per (api_name, date): checks, available checks, 2xx checks, the exact sum of the
    latencies and their number. NULL service names are left out."""
    with_date = cleaned if "date" in cleaned.columns else cleaned.withColumn("date", utc_date(F.col("timestamp")))
    latency = F.col("response_time_ms")
    return _typed_totals(
        with_date.filter(F.col("api_name").isNotNull())
        .groupBy("api_name", "date")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.sum("availability_flag").alias("available"),
            F.count(F.when(is_successful(F.col("status_code")), F.lit(1))).alias("successful"),
            F.coalesce(exact_sum(latency), F.lit(0)).alias("latency_sum"),
            F.count(F.when(~F.isnan(latency), latency)).alias("latencies"),
        )
    )


def added_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Totals of the checks behind both tables."""
    both = totals.select("api_name", "date", *TOTALS).unionByName(more)
    return _typed_totals(both.groupBy("api_name", "date").agg(*[F.sum(c).alias(c) for c in TOTALS]))


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_latency", F.try_divide(F.col("latency_sum").cast("double"), F.col("latencies")))


def daily_counts(cleaned: DataFrame) -> DataFrame:
    """Per (api_name, date): checks, available checks, 2xx checks, mean latency."""
    return _with_mean(daily_totals(cleaned)).select("api_name", "date", "checks", "available", "successful", "mean_latency")


def kpis_with_totals(totals: DataFrame) -> DataFrame:
    """Daily KPI rows next to the totals that they follow from."""
    return kpis_from_counts(_with_mean(totals), *TOTALS)


def kpis_from_counts(counts: DataFrame, *keep: str) -> DataFrame:
    """The six scores from the counts of a service-day, next to the counts to ``keep``."""
    n, a, s = F.col("checks"), F.col("available"), F.col("successful")
    uptime = percentage(a, n, 100.0)
    error_rate = percentage(n - a, n, 0.0)
    sla = percentage(s, n, 100.0)
    latency = F.coalesce(round2(F.col("mean_latency")), F.lit(0.0))
    staged = counts.select(
        "api_name",
        "date",
        *keep,
        sla.alias("sla_score"),
        uptime.alias("uptime_percentage"),
        error_rate.alias("error_rate"),
        latency.alias("average_response_time"),
    )
    reliability = round2(
        F.col("uptime_percentage") * S.RELIABILITY_UPTIME_WEIGHT + F.col("sla_score") * S.RELIABILITY_SLA_WEIGHT
    )
    raw_health = (
        F.lit(100.0)
        - F.col("error_rate") * S.HEALTH_ERROR_PENALTY
        - F.least(F.lit(S.HEALTH_LATENCY_PENALTY_CAP), F.col("average_response_time") / S.HEALTH_LATENCY_DIVISOR)
    )
    health = round2(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw_health)))
    return staged.select(
        "api_name",
        "date",
        *keep,
        "sla_score",
        reliability.alias("reliability_score"),
        health.alias("health_score"),
        "uptime_percentage",
        "error_rate",
        "average_response_time",
    )


def daily_metrics(cleaned: DataFrame) -> DataFrame:
    """Daily KPI rows of cleaned checks (NULL service names are left out)."""
    return kpis_from_counts(daily_counts(cleaned))

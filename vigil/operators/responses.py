"""Captured HTTP attempts of the probes, turned into check records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import percentage, round2
from vigil.functions.status import is_available

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_TRIM_PATTERN = r"^\s+|\s+$"


def response_size(content_length: Column, body: Column) -> Column:
    """Declared Content-Length when it is an integer that fits 64 bits, else
    the UTF-8 byte length of the body (NULL without a body)."""
    declared = F.regexp_replace(content_length, _TRIM_PATTERN, "")
    as_integer = F.when(declared.rlike(_SIGNED_DIGITS), declared.try_cast("bigint"))
    return F.coalesce(as_integer, F.octet_length(body).cast("bigint"))


def response_sizes(responses: DataFrame) -> DataFrame:
    """Size of every captured attempt."""
    return responses.select(
        "monitoring_id", "attempt", response_size(F.col("content_length"), F.col("body")).alias("response_size_bytes")
    )


def http_error_text(status_code: Column) -> Column:
    return F.concat(F.lit("HTTP Error: Status Code "), status_code.cast("string"))


def checks_from_responses(responses: DataFrame) -> DataFrame:
    """One check record per monitoring_id from its last attempt.

    Size is computed per attempt first, so the aggregation carries a few
    small fields instead of response bodies; ``max_by`` is partially
    aggregated in every task before the shuffle.
    """
    last = (
        responses.select(
            "monitoring_id",
            "attempt",
            F.struct(
                "status_code",
                "elapsed_ms",
                response_size(F.col("content_length"), F.col("body")).alias("size"),
                "error_text",
            ).alias("try"),
        )
        .groupBy("monitoring_id")
        .agg(F.count(F.lit(1)).cast("int").alias("attempts"), F.max_by("try", "attempt").alias("last"))
    )
    status = F.col("last.status_code")
    available = is_available(status)
    return last.select(
        "monitoring_id",
        "attempts",
        status.alias("status_code"),
        round2(F.col("last.elapsed_ms")).alias("response_time_ms"),
        F.col("last.size").alias("response_size_bytes"),
        available.cast("int").alias("availability_flag"),
        F.when(available, F.lit(None).cast("string"))
        .when(status.isNotNull(), http_error_text(status))
        .otherwise(F.col("last.error_text"))
        .alias("error_message"),
    )


# Seconds that a probe waits after its k-th try are this to the power of k.
BACK_OFF = 1.5


def retry_effect(responses: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What retries hide, per service: availability at the first try next to the recorded
    one, and the seconds that tries and waits cost before the last try."""
    available = is_available(F.col("status_code"))
    spent = F.when(F.isnan("elapsed_ms") | F.col("elapsed_ms").isNull(), 0.0).otherwise(F.col("elapsed_ms") / 1000)
    attempt = F.struct("attempt", available.alias("available"), spent.alias("spent"))
    tries = responses.groupBy("monitoring_id").agg(
        F.min(attempt).alias("first"), F.max(attempt).alias("last"), F.count(F.lit(1)).alias("tries"),
        F.sum(spent).alias("spent"))
    waits = (F.pow(F.lit(BACK_OFF), F.col("tries")) - BACK_OFF) / (BACK_OFF - 1)
    named = cleaned.select("monitoring_id", "api_name").filter(F.col("api_name").isNotNull())
    share = lambda column: percentage(F.count(F.when(F.col(column), 1)), F.count(F.lit(1)), 100.0)
    return tries.join(named, "monitoring_id").groupBy("api_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count(F.when(F.col("tries") > 1, 1)).alias("retried_checks"),
        F.count(F.when(~F.col("first.available") & F.col("last.available"), 1)).alias("recovered_checks"),
        share("first.available").alias("first_try_uptime"), share("last.available").alias("uptime_percentage"),
        F.sum(F.col("spent") - F.col("last.spent") + waits).alias("retry_seconds"))

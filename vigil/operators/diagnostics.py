"""Why checks fail, how slow the slow ones are, how long services were down and
how much of a day was monitored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.numeric import percentage, round2
from vigil.functions.timestamps import utc_date

# How an error text begins, and the cause it stands for.
CAUSES = {"Timeout error: ": "timeout", "Request error: ": "request", "Unexpected error: ": "unexpected"}
HTTP_CAUSE = r"^HTTP Error: Status Code ([0-9]+)"

_MONTH = ("api_name", "year", "month")


def _by_month(checks: DataFrame) -> DataFrame:
    day = utc_date(F.col("timestamp"))
    return checks.withColumn("year", F.year(day)).withColumn("month", F.month(day))


def failure_cause(error_message: Column) -> Column:
    """Cause of a failed check by the start of its error text."""
    status = F.regexp_extract(error_message, HTTP_CAUSE, 1)
    cause = F.when(status != "", F.concat(F.lit("HTTP "), status))
    for start, name in CAUSES.items():
        cause = cause.when(error_message.startswith(start), F.lit(name))
    return cause.otherwise(F.lit("unknown"))


def failure_causes(checks: DataFrame) -> DataFrame:
    """Failed checks per service, month and cause, and their share of the
    service's failures in that month."""
    failed = _by_month(checks.filter(F.col("availability_flag") == 0))
    counts = failed.groupBy(*_MONTH, failure_cause(F.col("error_message")).alias("cause")).agg(
        F.count(F.lit(1)).alias("failed_checks"))
    total = F.sum("failed_checks").over(Window.partitionBy(*_MONTH))
    return counts.withColumn("share", percentage(F.col("failed_checks"), total, 0.0))


def latency_percentiles(checks: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile latency per service and month; each is
    a latency that occurs. Equal latencies are counted before they are sorted,
    so a busy service brings its distinct latencies to one task, not its checks."""
    measured = _by_month(checks.filter(F.col("response_time_ms").isNotNull()))
    counts = measured.groupBy(*_MONTH, "response_time_ms").count()
    group = Window.partitionBy(*_MONTH)
    ranked = counts.withColumn("total", F.sum("count").over(group)).withColumn(
        "upto", F.sum("count").over(group.orderBy("response_time_ms")))

    def at(percent: int) -> Column:
        reached = F.col("upto") * 100 >= F.col("total") * percent
        return F.min(F.when(reached, F.col("response_time_ms"))).alias(f"p{percent}_ms")

    return ranked.groupBy(*_MONTH).agg(
        F.sum("count").alias("checks"), at(50), at(95), at(99), F.max("response_time_ms").alias("max_ms"))


def _changes(same: Column, window) -> Column:
    """Number of the run of equal values that a row of ``window`` belongs to."""
    return F.sum(F.when(same, 0).otherwise(1)).over(window)


def outages(checks: DataFrame) -> DataFrame:
    """One row per unbroken run of failed checks of a service, in order of check
    time (ties: check id); ``recovered_at`` is the service's next check, if any.

    Runs are first built within each hour of a service, so that a busy service is
    spread over many tasks. Only the first and last run of an hour can go on in
    another one; those few are then joined across hours.
    """
    failed = (F.col("availability_flag") == 0).alias("failed")
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    first = F.struct("timestamp", "monitoring_id", "error_message").alias("first")
    rows = checks.select("api_name", hour, failed, "timestamp", "monitoring_id", first)
    within = Window.partitionBy("api_name", "hour")
    ordered = within.orderBy("timestamp", "monitoring_id")
    runs = (
        rows.withColumn("same", F.col("failed") == F.lag("failed").over(ordered))
        .withColumn("run", _changes(F.col("same"), ordered))
        .groupBy("api_name", "hour", "run")
        .agg(
            F.first("failed").alias("failed"),
            F.min_by("first", F.struct("timestamp", "monitoring_id")).alias("first"),
            F.max("timestamp").alias("last_at"),
            F.count(F.lit(1)).alias("checks"),
        )
        .withColumn("next_at", F.lead("first.timestamp").over(within.orderBy("run")))
    )
    at_edge = (F.col("run") == 1) | F.col("next_at").isNull()
    inner = runs.filter(~at_edge)
    service = Window.partitionBy("api_name").orderBy("hour", "run")
    # Two edge runs of one hour are never the same run.
    goes_on = (F.col("failed") == F.lag("failed").over(service)) & (F.col("hour") != F.lag("hour").over(service))
    edges = (
        runs.filter(at_edge)
        .withColumn("same", goes_on)
        .withColumn("whole", _changes(F.col("same"), service))
        .groupBy("api_name", "whole")
        .agg(
            F.first("failed").alias("failed"),
            F.min_by("first", F.struct("hour", "run")).alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("checks").alias("checks"),
            F.max_by("next_at", F.struct("hour", "run")).alias("next_at"),
        )
        .withColumn("later", F.lead("first.timestamp").over(Window.partitionBy("api_name").orderBy("whole")))
        .withColumn("next_at", F.coalesce("next_at", "later"))
    )
    columns = ["api_name", "failed", "first", "last_at", "checks", "next_at"]
    return inner.select(*columns).unionByName(edges.select(*columns)).filter("failed").select(
        F.col("first.monitoring_id").alias("first_check_id"),
        "api_name",
        F.col("first.timestamp").alias("started_at"),
        F.col("last_at").alias("last_failed_at"),
        F.col("checks").alias("failed_checks"),
        F.col("first.error_message").alias("first_error"),
        F.col("next_at").alias("recovered_at"),
        (F.unix_seconds("next_at") - F.unix_seconds("first.timestamp")).alias("duration_seconds"),
    )


CYCLE_SECONDS = 15 * 60
CYCLES_A_DAY = 24 * 3600 // CYCLE_SECONDS


def check_coverage(checks: DataFrame, dim_api: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per service and UTC day from ``first`` to ``last``: its checks, and how many
    of the day's monitoring cycles hold one. Days without checks show 0."""
    cycle = F.floor(F.unix_seconds("timestamp") / CYCLE_SECONDS).alias("cycle")
    date = utc_date(F.col("timestamp")).alias("date")
    in_cycle = checks.select("api_name", date, cycle).filter(F.col("date").between(first, last))
    # Counted per cycle first: a busy service leaves 96 rows a day.
    seen = (
        in_cycle.groupBy("api_name", "date", "cycle").count()
        .groupBy("api_name", "date")
        .agg(F.sum("count").alias("checks"), F.count(F.lit(1)).cast("int").alias("cycles_covered"))
    )
    days = dim_api.select("api_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    covered = F.coalesce("cycles_covered", F.lit(0))
    return days.join(seen, ["api_name", "date"], "left").select(
        "api_name",
        "date",
        F.coalesce("checks", F.lit(0).cast("bigint")).alias("checks"),
        covered.alias("cycles_covered"),
        round2(covered * 100 / CYCLES_A_DAY).alias("coverage"),
    )


# Cycles whose outcomes one number holds, a bit for each.
CYCLES_A_BLOCK = CYCLES_A_DAY // 2


def shared_failures(checks: DataFrame) -> DataFrame:
    """How strongly the failures of each pair of services coincide, over the monitoring
    cycles in which both have checks. A service failed in a cycle when any of its checks
    there did. Pairs without a common cycle have no row.

    Half a day of a service becomes two numbers, one bit a cycle, so that pairs are
    compared half a day at a time.
    """
    cycle = F.floor(F.unix_seconds("timestamp") / CYCLE_SECONDS)
    place = F.pmod(cycle, F.lit(CYCLES_A_BLOCK)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    blocks = checks.groupBy("api_name", F.floor(cycle / CYCLES_A_BLOCK).alias("block")).agg(
        F.bit_or(bit).alias("checked"),
        F.bit_or(F.when(F.col("availability_flag") == 0, bit).otherwise(F.lit(0).cast("bigint"))).alias("failed"))
    other = blocks.select("block", *[F.col(c).alias(f"other_{c}") for c in ("api_name", "checked", "failed")])
    both = F.col("checked").bitwiseAND(F.col("other_checked"))

    def cycles(bits: Column) -> Column:
        return F.sum(F.bit_count(bits).cast("bigint"))

    failed, other_failed = both.bitwiseAND(F.col("failed")), both.bitwiseAND(F.col("other_failed"))
    pairs = (
        blocks.join(other, "block").filter(F.col("api_name") < F.col("other_api_name"))
        .groupBy("api_name", "other_api_name")
        .agg(
            cycles(both).alias("cycles"),
            cycles(failed).alias("failed_cycles"),
            cycles(other_failed).alias("other_failed_cycles"),
            cycles(failed.bitwiseAND(F.col("other_failed"))).alias("both_failed_cycles"),
        )
        .filter("cycles > 0")
    )
    n, a, b, c = (F.col(name).cast("double") for name in pairs.columns[2:])
    spread = F.sqrt(a * (n - a)) * F.sqrt(b * (n - b))
    return pairs.withColumn("correlation", F.round(F.when(spread > 0, (n * c - a * b) / spread), 4))


# Uptime that a service should reach: the lower limit of Healthy.
TARGET_UPTIME = S.HEALTHY_MIN_UPTIME


def error_budget(checks: DataFrame, target: float = TARGET_UPTIME) -> DataFrame:
    """How much of a month's allowed failures each service has used, in percent, and the
    failed check with which they were used up (null: they weren't).

    The checks are read once, and leave a count for each hour and each time of a failure.
    Only the hour in which the budget runs out is then looked at failure by failure, so
    that a busy service isn't sorted as a whole.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    failed_at = F.when(F.col("availability_flag") == 0, F.col("timestamp")).alias("failed_at")
    moments = _by_month(checks).groupBy(*_MONTH, hour, failed_at).agg(F.count(F.lit(1)).alias("checks")).checkpoint()
    failed = F.when(F.col("failed_at").isNotNull(), F.col("checks")).otherwise(0)
    hours = moments.groupBy(*_MONTH, "hour").agg(F.sum("checks").alias("checks"), F.sum(failed).alias("failed"))
    month = Window.partitionBy(*_MONTH)
    # Allowed failures times 100, in whole numbers where the target is one.
    allowed = F.col("checks") * (100 - target)
    totals = hours.groupBy(*_MONTH).agg(F.sum("checks").alias("checks"), F.sum("failed").alias("failed_checks"))
    running = hours.drop("checks").withColumn("upto", F.sum("failed").over(month.orderBy("hour")))
    last = running.join(totals, list(_MONTH)).filter(
        (F.col("upto") * 100 > allowed) & ((F.col("upto") - F.col("failed")) * 100 <= allowed)
    ).select(*_MONTH, "hour", "checks", (F.col("upto") - F.col("failed")).alias("before"))
    failures = moments.filter("failed_at is not null").withColumnRenamed("checks", "failures")
    exhausted = (
        failures.join(last, [*_MONTH, "hour"])
        .withColumn("upto", F.col("before") + F.sum("failures").over(month.orderBy("failed_at")))
        .filter(F.col("upto") * 100 > allowed).groupBy(*_MONTH).agg(F.min("failed_at").alias("exhausted_at"))
    )
    used = round2(F.col("failed_checks") * 10000 / allowed)
    return totals.withColumn("budget_used", used).join(exhausted, list(_MONTH), "left")


def latency_spikes(star: DataFrame, days: int = 28, least_days: int = 7, factor: float = 2.0) -> DataFrame:
    """Service-days at least ``factor`` times as slow as usual: as the median of the
    service's days in the ``days`` before, of which there must be ``least_days``. Days
    without any latency count neither as spikes nor as usual."""
    measured = star.filter(F.col("average_response_time") > 0).select(
        "api_name", F.col("full_date").alias("date"), "average_response_time")
    past = Window.partitionBy("api_name").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    earlier = F.sort_array(F.collect_list("average_response_time").over(past))
    # The smallest value that half of them don't exceed.
    median = F.try_element_at("earlier", F.ceil(F.size("earlier") / 2).cast("int"))
    return (
        measured.withColumn("earlier", earlier).filter(F.size("earlier") >= least_days)
        .select("api_name", "date", "average_response_time", median.alias("usual_response_time"))
        .filter(F.col("average_response_time") >= factor * F.col("usual_response_time"))
    )

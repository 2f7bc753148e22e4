"""Availability alerts, kept up to date as checks arrive.

An alert is an unbroken run of checks at which the service's availability over its latest
checks was below a threshold. New checks can raise, resolve, extend, split or withdraw
alerts from their own time on, however late they arrive. A batch therefore looks again at
the services it has checks of, from the earliest of them: or from the beginning of the
alert that was standing then. Earlier checks and alerts aren't read, but for the few days
that fill the first window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.timestamps import utc_date
from vigil.operators.references import check_references_of_checks
from vigil.plans.etl import QUARANTINE, warehouse_dimensions
from vigil.plans.refresh import merge_cleaned, note_pending, pending_days
from vigil.session import broadcast_if_small
from vigil.sources.warehouse import Warehouse

WINDOW = 20  # latest checks of a service that its availability is taken over
THRESHOLD = S.DEGRADED_MIN_UPTIME
# Days before the first changed check that are searched for a full window; then all.
RUN_UP_DAYS = (1, 8, 64)

_ORDER = ("timestamp", "monitoring_id")


def availability_alerts(checks: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Alerts of ``checks`` (api_name, monitoring_id, timestamp, availability_flag). With
    ``starts`` (api_name, start: a check's timestamp and id), those raised from there on,
    for the services listed; earlier checks only fill the windows."""
    service = Window.partitionBy("api_name").orderBy(*_ORDER)
    latest = service.rowsBetween(1 - WINDOW, 0)
    uptime = F.when(F.count(F.lit(1)).over(latest) == WINDOW, F.sum("availability_flag").over(latest) * 100 / WINDOW)
    rated = checks.withColumn("uptime", uptime).withColumn("next_at", F.lead("timestamp").over(service))
    if starts is not None:
        rated = rated.join(broadcast_if_small(starts), "api_name").filter(F.struct(*_ORDER) >= F.col("start"))
    low = F.coalesce(F.col("uptime") < THRESHOLD, F.lit(False))
    # Checks of one run have the same number of good ones before them.
    runs = rated.withColumn("low", low).withColumn("run", F.sum(F.when(F.col("low"), 0).otherwise(1)).over(service))
    place = F.struct(*_ORDER)
    return runs.filter("low").groupBy("api_name", "run").agg(
        F.min(place).alias("first"), F.min("uptime").alias("lowest_uptime"), F.max_by("next_at", place).alias("resolved_at")
    ).select(
        F.col("first.monitoring_id").alias("first_check_id"), "api_name", F.col("first.timestamp").alias("raised_at"),
        "lowest_uptime", "resolved_at", utc_date(F.col("first.timestamp")).alias("date"))


def _timed(warehouse: Warehouse, checks: DataFrame) -> DataFrame:
    """Accepted checks whose own time could be read."""
    checked = check_references_of_checks(checks, *warehouse_dimensions(warehouse))
    return checked.filter("reason is null and not timestamp_filled").select("api_name", *_ORDER, "availability_flag", "date")


def _with_run_up(checks: DataFrame, starts: DataFrame) -> DataFrame:
    """The checks from each service's start on, and enough earlier ones to fill a window."""
    first = starts.agg(F.min(utc_date(F.col("start.timestamp")))).first()[0]
    own = checks.join(broadcast_if_small(starts), "api_name")
    earlier = F.count(F.when(F.struct(*_ORDER) < F.col("start"), 1))
    for days in RUN_UP_DAYS:
        recent = own.filter(F.col("date") >= first - dt.timedelta(days=days))
        if recent.groupBy("api_name").agg(earlier.alias("earlier")).filter(F.col("earlier") < WINDOW - 1).isEmpty():
            return recent.drop("start")
    return own.drop("start")


def _place(timestamp: Column, monitoring_id: Column) -> Column:
    return F.struct(timestamp.alias("timestamp"), monitoring_id.alias("monitoring_id"))


def apply_to_alerts(warehouse: Warehouse, raw_batch: DataFrame, as_of: dt.datetime | str) -> None:
    """Apply new raw checks to the cleaned checks and the alerts. The warehouse has its
    dimensions. Applying a batch again, also after it was cut off, changes nothing more."""
    unfinished = pending_days(warehouse)
    merge = merge_cleaned(warehouse, raw_batch, as_of, QUARANTINE)
    if not (merge.touched_days or unfinished):
        return
    stored = _timed(warehouse, warehouse.read("cleaned_checks"))
    if merge.replaced or unfinished:
        # A replaced check may have left another service: look at all of them.
        first = F.lit(min([*merge.touched_days, *unfinished]))
        changed = warehouse.read("dim_api").select("api_name", F.timestamp_seconds(F.unix_date(first) * 86400).alias("since"))
    else:
        changed = _timed(warehouse, merge.winners).groupBy("api_name").agg(F.min("timestamp").alias("since"))
    alerts = warehouse.read("availability_alerts")
    standing = alerts.join(broadcast_if_small(changed), "api_name").filter(
        (F.col("raised_at") < F.col("since")) & (F.col("resolved_at").isNull() | (F.col("resolved_at") >= F.col("since"))))
    starts = (
        changed.select("api_name", _place(F.col("since"), F.lit(None).cast("string")).alias("start"))
        .unionByName(standing.select("api_name", _place(F.col("raised_at"), F.col("first_check_id")).alias("start")))
        .groupBy("api_name").agg(F.min("start").alias("start")).checkpoint()
    )
    if not starts.isEmpty():
        found = availability_alerts(_with_run_up(stored, starts), starts).checkpoint()
        outdated = alerts.join(broadcast_if_small(starts), "api_name").filter(
            _place(F.col("raised_at"), F.col("first_check_id")) >= F.col("start")).select("first_check_id", "date").checkpoint()
        days = [row["date"] for row in outdated.select("date").distinct().collect()]
        if days or not found.isEmpty():
            warehouse.upsert("availability_alerts", found, moved_from=days, retired=outdated)
    note_pending(warehouse, [])

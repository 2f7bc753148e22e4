"""Predicates on HTTP status codes and the service status class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil import schemas as S


def is_available(status_code: Column) -> Column:
    """2xx or 3xx; a missing status is not available."""
    return F.coalesce(status_code.between(200, 399), F.lit(False))


def is_successful(status_code: Column) -> Column:
    """2xx only; a missing status is not successful."""
    return F.coalesce(status_code.between(200, 299), F.lit(False))


def health_status(health: Column, uptime: Column) -> Column:
    """'Healthy', 'Degraded' or 'Offline' from health score and uptime."""
    return (
        F.when((health >= S.HEALTHY_MIN_HEALTH) & (uptime >= S.HEALTHY_MIN_UPTIME), F.lit("Healthy"))
        .when((health >= S.DEGRADED_MIN_HEALTH) & (uptime >= S.DEGRADED_MIN_UPTIME), F.lit("Degraded"))
        .otherwise(F.lit("Offline"))
    )

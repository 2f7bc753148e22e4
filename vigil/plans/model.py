"""The star model that every report reads.

``Star`` holds the two dimensions and the two fact tables. It can come from a
written warehouse (``Star.from_warehouse``) or be derived lazily from the
landed tables (``Star.from_sources``); in the latter case Catalyst plans the
cleaning, the daily roll-up, the reference checks and the report as one query,
and nothing is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.cleaning import clean_checks
from vigil.operators.dimensions import build_dim_api, build_dim_date
from vigil.operators.metrics import daily_metrics
from vigil.operators.references import (
    check_references_of_checks,
    check_references_of_daily,
    dimension_hints,
    fact_checks_rows,
    fact_metrics_rows,
)
from vigil.sources.warehouse import Warehouse


@dataclass
class Star:
    """Dimensions are expected broadcast-hinted (``dimension_hints``); both
    constructors do so."""

    dim_api: DataFrame
    dim_date: DataFrame
    fact_api_metrics: DataFrame
    fact_api_checks: DataFrame
    _rows: DataFrame | None = field(default=None, repr=False)

    def rows(self) -> DataFrame:
        """One wide row per fact_api_metrics row: its service and day
        attributes next to the six scores (``full_date`` is the day)."""
        if self._rows is None:
            self._rows = self.fact_api_metrics.join(self.dim_api, "api_key").join(self.dim_date, "date_key")
        return self._rows

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Star:
        dim_api, dim_date = dimension_hints(warehouse.read("dim_api"), warehouse.read("dim_date"))
        return cls(
            dim_api=dim_api,
            dim_date=dim_date,
            fact_api_metrics=warehouse.read("fact_api_metrics"),
            fact_api_checks=warehouse.read("fact_api_checks"),
        )

    @classmethod
    def from_sources(
        cls,
        spark: SparkSession,
        check_log: DataFrame,
        monitor_config: DataFrame,
        api_catalog: DataFrame,
        as_of: dt.datetime | str,
    ) -> Star:
        cleaned = clean_checks(check_log, as_of)
        dim_api, dim_date = dimension_hints(build_dim_api(monitor_config, api_catalog), build_dim_date(spark, as_of))
        metrics = fact_metrics_rows(check_references_of_daily(daily_metrics(cleaned), dim_api, dim_date))
        checks = fact_checks_rows(check_references_of_checks(cleaned, dim_api, dim_date))
        return cls(dim_api=dim_api, dim_date=dim_date, fact_api_metrics=metrics, fact_api_checks=checks)

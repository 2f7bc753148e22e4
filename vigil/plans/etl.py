"""The one-shot batch run: clean raw checks, roll up daily KPIs, load the star
schema with keyed upserts and export the five standard reports.

Each stage writes a table and the next stage reads it back, so a run that was cut off
can resume at the stage it was in (``run_etl(resume=True)``) and a lost executor never
forces recomputation from the raw data. Running the job twice on the same input leaves every table
unchanged: overwrites are deterministic and fact loads are keyed upserts.
Errors propagate; a failed run never returns an empty result.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.operators import reports
from vigil.operators.cleaning import clean_checks
from vigil.operators.dimensions import build_dim_api, build_dim_date
from vigil.operators.metrics import daily_totals, kpis_with_totals
from vigil.operators.references import (
    check_references_of_checks,
    check_references_of_daily,
    dimension_hints,
    fact_checks_rows,
    fact_metrics_rows,
    orphan_checks,
    orphan_daily,
    require_no_orphans,
)
from vigil.plans import check_index, run_record
from vigil.plans.model import Star
from vigil.sources.warehouse import Warehouse

log = logging.getLogger("vigil.etl")

STRICT = "strict"
QUARANTINE = "quarantine"


@dataclass
class EtlResult:
    warehouse: Warehouse
    counts: dict[str, int] = field(default_factory=dict)
    exports: dict[str, int] = field(default_factory=dict)


def warehouse_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Both dimensions of the warehouse, broadcast-hinted for reference checks."""
    return dimension_hints(warehouse.read("dim_api"), warehouse.read("dim_date"))


def load_cleaned(warehouse: Warehouse, check_log: DataFrame, as_of: dt.datetime | str) -> dict[str, int]:
    """Write the cleaned checks, partitioned by UTC day.

    The previous cleaned table is replaced only when there are records; the
    cleaned rows are counted during the write instead of by extra scans.
    """
    if check_log.isEmpty():
        if not warehouse.exists("cleaned_checks"):
            # A first run without input still leaves a typed, empty table.
            warehouse.overwrite("cleaned_checks", clean_checks(check_log, as_of, lineage=True))
        else:
            log.warning("no raw checks; the cleaned table is left as it was")
        return {"raw_rows": 0, "cleaned_rows": 0, "timestamps_filled": 0}
    cleaned_seen = Observation(f"cleaned_checks_{uuid.uuid4().hex}")
    cleaned = clean_checks(check_log, as_of, lineage=True).observe(
        cleaned_seen,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("timestamp_filled").cast("long")).alias("filled"),
    )
    check_index.reset(warehouse)
    warehouse.overwrite("cleaned_checks", cleaned)
    return {
        "raw_rows": check_log.count(),
        "cleaned_rows": int(cleaned_seen.get["rows"]),
        "timestamps_filled": int(cleaned_seen.get["filled"] or 0),
    }


def load_daily_metrics(warehouse: Warehouse) -> None:
    """Recompute the daily KPI table from the cleaned checks."""
    warehouse.overwrite("daily_metrics", kpis_with_totals(daily_totals(warehouse.read("cleaned_checks"))))


def load_dimensions(
    warehouse: Warehouse, monitor_config: DataFrame, api_catalog: DataFrame, as_of: dt.datetime | str
) -> None:
    """Upsert both dimensions; services no longer configured and days that
    left the window stay."""
    warehouse.upsert("dim_api", build_dim_api(monitor_config, api_catalog))
    warehouse.upsert("dim_date", build_dim_date(warehouse.spark, as_of))


def load_fact_checks(
    warehouse: Warehouse, cleaned: DataFrame, mode: str = QUARANTINE, dims: tuple[DataFrame, DataFrame] | None = None,
    by_day: bool = False,
) -> int:
    """Reference-check cleaned checks and upsert the accepted ones into
    fact_api_checks. Strict mode refuses the batch before any write. ``dims``
    are the hinted dimensions when the caller already holds them; ``by_day`` says that
    ``cleaned`` is read from a table split by day."""
    checked = check_references_of_checks(cleaned, *(dims or warehouse_dimensions(warehouse)))
    rejects = orphan_checks(checked)
    if mode == STRICT:
        require_no_orphans(rejects, "fact_api_checks")
    else:
        # Rejects of other batches stay, and what is accepted now leaves.
        accepted = fact_checks_rows(checked).select(F.col("check_key").alias("monitoring_id"))
        warehouse.upsert("quarantine_checks", rejects, retired=accepted)
    warehouse.upsert("fact_api_checks", fact_checks_rows(checked), by_day=by_day)
    rows = warehouse.read("fact_api_checks").count()
    log.info("fact_api_checks holds %d rows", rows)
    return rows


def load_fact_metrics(
    warehouse: Warehouse, daily: DataFrame, mode: str = QUARANTINE, dims: tuple[DataFrame, DataFrame] | None = None
) -> int:
    """Reference-check daily rows and upsert the accepted ones into
    fact_api_metrics; rows of other days are never deleted."""
    checked = check_references_of_daily(daily, *(dims or warehouse_dimensions(warehouse)))
    rejects = orphan_daily(checked)
    if mode == STRICT:
        require_no_orphans(rejects, "fact_api_metrics")
    else:
        warehouse.upsert("quarantine_metrics", rejects, retired=daily.select("api_name", "date"))
    warehouse.upsert("fact_api_metrics", fact_metrics_rows(checked))
    rows = warehouse.read("fact_api_metrics").count()
    log.info("fact_api_metrics holds %d rows", rows)
    return rows


def report_frames(star: DataFrame) -> dict[str, DataFrame]:
    """The five standard reports, each in its row order."""
    return {
        "sla_scores": reports.export_scores(star, "sla_score"),
        "health_scores": reports.export_scores(star, "health_score"),
        "reliability_scores": reports.export_scores(star, "reliability_score"),
        "leaderboard": reports.leaderboard(star),
        "monthly_report": reports.monthly_report(star),
    }


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header, replacing an earlier one;
    blanks at either end of a name are part of it."""
    (
        frame.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def export_reports(warehouse: Warehouse, export_dir: str) -> dict[str, int]:
    """Write the five reports as CSV folders with a header, replacing earlier
    ones. Rows keep their order: each report is globally sorted, so part files
    follow one another in name order. Row counts are observed while writing."""
    star = Star.from_warehouse(warehouse).rows().persist()
    written: dict[str, int] = {}
    try:
        for name, frame in report_frames(star).items():
            seen = Observation(f"export_{name}_{uuid.uuid4().hex}")
            write_csv(frame.observe(seen, F.count(F.lit(1)).alias("rows")), f"{export_dir.rstrip('/')}/{name}")
            written[name] = int(seen.get["rows"])
    finally:
        star.unpersist()
    return written


STAGES = ("clean", "metrics", "load", "export")


def run_etl(
    check_log: DataFrame,
    monitor_config: DataFrame,
    api_catalog: DataFrame,
    warehouse: Warehouse,
    as_of: dt.datetime | str,
    mode: str = QUARANTINE,
    export_dir: str | None = None,
    export: bool = True,
    resume: bool = False,
) -> EtlResult:
    """Run the stages clean, metrics, load and export over all of ``check_log``; see the
    module docstring. ``export=False`` skips the CSV exports. With ``resume``, the
    warehouse keeps a record of finished stages, and those that an earlier run finished
    on the same input aren't repeated; the result then has the counts of the others."""
    if mode not in (STRICT, QUARANTINE):
        raise ValueError(f"mode must be {STRICT!r} or {QUARANTINE!r}, not {mode!r}")
    result = EtlResult(warehouse)

    def clean() -> int:
        result.counts.update(load_cleaned(warehouse, check_log, as_of))
        return result.counts["cleaned_rows"]

    def load() -> int:
        load_dimensions(warehouse, monitor_config, api_catalog, as_of)
        result.counts.update(load_facts(warehouse, mode))
        return result.counts["fact_check_rows"] + result.counts["fact_metric_rows"]

    def write_reports() -> int:
        result.exports = export_reports(warehouse, export_dir or warehouse.path("exports"))
        return sum(result.exports.values())

    work = {"clean": clean, "metrics": lambda: load_daily_metrics(warehouse), "load": load, "export": write_reports}
    stages = [stage for stage in STAGES if export or stage != "export"]
    recorded = resume or warehouse.exists("run_stages")
    if not recorded:
        for stage in stages:
            work[stage]()
        return result
    version = run_record.input_version(check_log, monitor_config, api_catalog, as_of, mode)
    done = run_record.standing(warehouse, stages, version) if resume else []
    todo, run = stages[len(done):], run_record.next_run(warehouse)
    if todo:
        run_record.note(warehouse, run, todo, version)
    for stage in todo:
        rows = work[stage]()
        if stage == "metrics":
            rows = warehouse.read("daily_metrics").count()
        run_record.note(warehouse, run, [stage], version, rows)
    return result


def load_facts(warehouse: Warehouse, mode: str) -> dict[str, int]:
    """Load both facts from the cleaned checks and the daily KPIs."""
    cleaned, daily = warehouse.read("cleaned_checks"), warehouse.read("daily_metrics")
    dims = warehouse_dimensions(warehouse)
    if mode == STRICT:
        # Both facts are checked before either is written.
        require_no_orphans(orphan_checks(check_references_of_checks(cleaned, *dims)), "fact_api_checks")
        require_no_orphans(orphan_daily(check_references_of_daily(daily, *dims)), "fact_api_metrics")
    return {
        "fact_check_rows": load_fact_checks(warehouse, cleaned, mode, dims, by_day=True),
        "fact_metric_rows": load_fact_metrics(warehouse, daily, mode, dims),
        "rejected_rows": warehouse.read("quarantine_checks").count() if mode == QUARANTINE else 0,
    }


def audit_row(counts: dict[str, int]) -> list[tuple[int, ...]]:
    """The load audit of one run as a single row of counts."""
    return [
        (
            counts["raw_rows"],
            counts["raw_rows"] - counts["cleaned_rows"],
            counts["cleaned_rows"],
            counts["timestamps_filled"],
            counts["fact_check_rows"],
            counts["fact_metric_rows"],
            counts["rejected_rows"],
        )
    ]


AUDIT_SCHEMA = (
    "raw_rows bigint, duplicates_removed bigint, cleaned_rows bigint, timestamps_filled bigint, "
    "fact_check_rows bigint, fact_metric_rows bigint, rejected_rows bigint"
)


"""Job entry points: each takes a SparkSession and the folder holding the
landed tables (``<name>.parquet``) and returns the job's result DataFrame.

Reports read the warehouse built by the batch run from the landed tables:
the first report of a session for a given folder and ``as_of`` runs the batch
run into a fresh folder below the session's checkpoint directory, later ones
only read its small fact and dimension tables (with partition pruning on the
day). Once rows land in the tables, the next report builds a new one. Over a
warehouse that is kept up to date elsewhere, call ``serve_reports_from``. Jobs whose purpose is to
write (the batch run, the loads, the exports) write their own fresh warehouse
and return what they wrote, read back.

``AS_OF`` is the reporting instant of the landed data set; every job accepts
another ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.operators import dashboard, diagnostics, reports
from vigil.operators.cleaning import clean_checks, duplicate_checks, timestamp_spellings
from vigil.functions.timestamps import as_of_date
from vigil.operators.dimensions import build_dim_api, build_dim_date, date_window
from vigil.operators.metrics import daily_counts, daily_metrics, kpis_from_counts
from vigil.operators.references import (
    check_references_of_checks,
    check_references_of_daily,
    dimension_hints,
    orphan_checks,
    orphan_daily,
)
from vigil.operators.responses import checks_from_responses, response_sizes, retry_effect
from vigil.plans.etl import (
    AUDIT_SCHEMA,
    QUARANTINE,
    audit_row,
    load_cleaned,
    load_daily_metrics,
    load_dimensions,
    load_fact_checks,
    load_fact_metrics,
    run_etl,
    write_csv,
)
from vigil.plans.model import Star
from vigil.plans.refresh import repair_service_names
from vigil.session import fresh_work_dir
from vigil.sources import archive, tables
from vigil.sources.landing import (
    ingest_landing_json,
    land_records,
    parse_landing_files,
    read_landing_directory,
    rejected_files,
)
from vigil.sources.warehouse import Warehouse

AS_OF = "2026-05-01T00:00:00Z"
RECENT_CHECKS_LIMIT = 50
TOP_LIMIT = 5


# Report warehouses of this process, by (application, tables folder, as_of), each
# with the version of the tables it was built from. A warehouse is written once
# into its own fresh folder and never changed afterwards, so its star (and the
# file listings behind it) can be reused by every report.
_REPORT_STARS: dict[tuple, tuple[tuple, Star]] = {}
_SOURCES = ("check_log", "monitor_config", "api_catalog")
# Warehouses that reports read instead, by (application, tables folder).
_SERVED: dict[tuple, Warehouse] = {}


def serve_reports_from(warehouse: Warehouse, tables_dir: str) -> None:
    """From now on, reports about ``tables_dir`` read this stored warehouse."""
    _SERVED[warehouse.spark.sparkContext.applicationId, tables_dir.rstrip("/")] = warehouse


def report_star(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = AS_OF) -> Star:
    """Star of the warehouse built from ``tables_dir`` at ``as_of``, built by
    the batch run on first use in this session and after rows have landed."""
    place = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    if place in _SERVED:
        return Star.from_warehouse(_SERVED[place])
    version = tables.table_version(spark, tables_dir, _SOURCES)
    built_from, star = _REPORT_STARS.get((*place, str(as_of)), (None, None))
    if built_from != version:
        warehouse = new_warehouse(spark, "reports")
        run_etl(
            tables.read_check_log(spark, tables_dir),
            tables.read_monitor_config(spark, tables_dir),
            tables.read_api_catalog(spark, tables_dir),
            warehouse,
            as_of,
            QUARANTINE,
            export=False,
        )
        star = Star.from_warehouse(warehouse)
        _REPORT_STARS[(*place, str(as_of))] = (version, star)
    return star


_BUSIEST: dict[tuple, tuple[tuple, str | None]] = {}


def busiest_service(spark: SparkSession, tables_dir: str) -> str | None:
    """The service name with the most raw checks (ties: smallest name); the
    default subject of the per-service views. Looked up once per version of the
    table."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    version = tables.table_version(spark, tables_dir, ["check_log"])
    if _BUSIEST.get(key, (None,))[0] != version:
        counts = tables.read_table(spark, tables_dir, "check_log", ["api_name"]).filter(F.col("api_name").isNotNull())
        top = counts.groupBy("api_name").count().orderBy(F.col("count").desc(), "api_name").first()
        _BUSIEST[key] = (version, top["api_name"] if top else None)
    return _BUSIEST[key][1]


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, fresh_work_dir(spark, purpose))


# Cleaning, ingestion and audits ------------------------------------------------


def clean_checks_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the cleaned checks table and return its rows."""
    warehouse = new_warehouse(spark, "clean")
    load_cleaned(warehouse, tables.read_check_log(spark, tables_dir), as_of)
    return warehouse.read("cleaned_checks").select(*S.CHECK_COLUMNS)


def daily_metrics_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Write cleaned checks and the daily KPI table; return the daily rows."""
    warehouse = new_warehouse(spark, "daily")
    load_cleaned(warehouse, tables.read_check_log(spark, tables_dir), as_of)
    load_daily_metrics(warehouse)
    return warehouse.read("daily_metrics").select("api_name", "date", *S.SCORE_COLUMNS)


def timestamp_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamp_spellings(tables.read_table(spark, tables_dir, "check_log", ["timestamp"]))


def duplicate_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_checks(tables.read_check_log(spark, tables_dir))


def ingest_landing_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_landing_json(tables.read_landing_files(spark, tables_dir))


def rejected_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose body is not readable as check records."""
    return rejected_files(parse_landing_files(tables.read_landing_files(spark, tables_dir)))


def archive_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move all landing files into a fresh archive, make sure that it holds them, and
    return its monthly inventory."""
    files, folder = tables.read_landing_files(spark, tables_dir), fresh_work_dir(spark, "archive")
    archive.add_files(files, folder)
    archive.require_archived(files, folder)
    return archive.inventory(spark, folder)


def response_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_sizes(tables.read_http_responses(spark, tables_dir))


def checks_from_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks_from_responses(tables.read_http_responses(spark, tables_dir))


# Warehouse loads ------------------------------------------------------------


def build_dim_api_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert dim_api into a warehouse and return it."""
    warehouse = new_warehouse(spark, "dim-api")
    dim = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    warehouse.upsert("dim_api", dim)
    return warehouse.read("dim_api")


def _loaded_warehouse(spark: SparkSession, tables_dir: str, as_of, purpose: str) -> Warehouse:
    warehouse = new_warehouse(spark, purpose)
    load_cleaned(warehouse, tables.read_check_log(spark, tables_dir), as_of)
    load_dimensions(
        warehouse, tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir), as_of
    )
    return warehouse


def load_fact_checks_job(spark: SparkSession, tables_dir: str, as_of=AS_OF, mode: str = QUARANTINE) -> DataFrame:
    """Load cleaned checks into fact_api_checks and return the fact rows."""
    warehouse = _loaded_warehouse(spark, tables_dir, as_of, "fact-checks")
    load_fact_checks(warehouse, warehouse.read("cleaned_checks"), mode, by_day=True)
    return warehouse.read("fact_api_checks").select(*S.FACT_CHECKS_COLUMNS)


def load_fact_metrics_job(spark: SparkSession, tables_dir: str, as_of=AS_OF, mode: str = QUARANTINE) -> DataFrame:
    """Load daily KPI rows into fact_api_metrics and return the fact rows."""
    warehouse = _loaded_warehouse(spark, tables_dir, as_of, "fact-metrics")
    load_daily_metrics(warehouse)
    load_fact_metrics(warehouse, warehouse.read("daily_metrics"), mode)
    return warehouse.read("fact_api_metrics").select(*S.FACT_METRICS_COLUMNS)


def _checked(spark: SparkSession, tables_dir: str, as_of, lineage: bool = False) -> DataFrame:
    """Cleaned checks with the reason why the fact load rejects them, if any."""
    cleaned = clean_checks(tables.read_check_log(spark, tables_dir), as_of, lineage)
    dim_api = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    return check_references_of_checks(cleaned, *dimension_hints(dim_api, build_dim_date(spark, as_of)))


def failure_causes_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Why checks failed, per service and month."""
    return diagnostics.failure_causes(_checked(spark, tables_dir, as_of).filter("reason is null"))


def latency_percentiles_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Median and high latencies, per service and month."""
    return diagnostics.latency_percentiles(_checked(spark, tables_dir, as_of).filter("reason is null"))


def _timed(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Accepted checks whose own time could be read."""
    return _checked(spark, tables_dir, as_of, lineage=True).filter("reason is null and not timestamp_filled")


def error_budget_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """How much of each month's allowed downtime a service has used, and since when it
    is used up."""
    return diagnostics.error_budget(_timed(spark, tables_dir, as_of))


def latency_spikes_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Days on which a service was far slower than in the weeks before."""
    return diagnostics.latency_spikes(report_star(spark, tables_dir, as_of).rows())


def retry_effect_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Availability at the first try against the recorded one, and what retrying cost."""
    cleaned = clean_checks(tables.read_check_log(spark, tables_dir), as_of)
    return retry_effect(tables.read_http_responses(spark, tables_dir), cleaned)


def shared_failures_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Which services fail together, a sign of something they both depend on."""
    return diagnostics.shared_failures(_timed(spark, tables_dir, as_of))


def outages_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Unbroken runs of failed checks per service; checks without a readable time
    have no place in the order and are left out."""
    return diagnostics.outages(_timed(spark, tables_dir, as_of))


def check_coverage_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Monitored cycles per service for the days of the warehouse before ``as_of``."""
    checks = clean_checks(tables.read_check_log(spark, tables_dir), as_of, lineage=True).filter("not timestamp_filled")
    dim_api = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    yesterday = as_of_date(as_of) - dt.timedelta(days=1)
    return diagnostics.check_coverage(checks, dim_api, date_window(as_of)[0], yesterday)


def capture_to_metrics_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Land the checks that captured HTTP attempts stand for as JSON files, then
    compute the daily KPIs from those files. Service and check time come from the
    check log."""
    known = clean_checks(tables.read_check_log(spark, tables_dir), as_of).select(
        "monitoring_id", "api_name", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp"))
    captured = checks_from_responses(tables.read_http_responses(spark, tables_dir))
    folder = fresh_work_dir(spark, "capture")
    records = captured.join(known, "monitoring_id", "left").select(*S.CHECK_COLUMNS).checkpoint()
    files = (
        read_landing_directory(spark, folder) if land_records(records, folder)
        else spark.createDataFrame([], "file_name string, landed_at timestamp, body string")
    )
    landed = ingest_landing_json(files).withColumnRenamed("file_name", "source_file")
    return kpis_from_counts(daily_counts(clean_checks(landed, as_of)), "checks")


def orphan_checks_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the cleaned checks that the fact load rejects to the quarantine
    table, with the reason, and return its rows."""
    warehouse = new_warehouse(spark, "orphans")
    warehouse.overwrite("quarantine_checks", orphan_checks(_checked(spark, tables_dir, as_of)))
    return warehouse.read("quarantine_checks").select("monitoring_id", "api_name", "date", "reason")


def orphan_daily_metrics_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily KPI rows the metrics fact load rejects, with the reason."""
    cleaned = clean_checks(tables.read_check_log(spark, tables_dir), as_of)
    dim_api = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    dims = dimension_hints(dim_api, build_dim_date(spark, as_of))
    return orphan_daily(check_references_of_daily(daily_metrics(cleaned), *dims))


def repair_service_names_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Run the batch job, then load the checks that were rejected only for the spelling
    of their service; return the service-days that gained checks."""
    warehouse = new_warehouse(spark, "names")
    run_etl(
        tables.read_check_log(spark, tables_dir), tables.read_monitor_config(spark, tables_dir),
        tables.read_api_catalog(spark, tables_dir), warehouse, as_of, export=False)
    return repair_service_names(warehouse)


def _etl(spark: SparkSession, tables_dir: str, as_of, mode: str):
    return run_etl(
        tables.read_check_log(spark, tables_dir),
        tables.read_monitor_config(spark, tables_dir),
        tables.read_api_catalog(spark, tables_dir),
        new_warehouse(spark, "etl"),
        as_of,
        mode,
    )


def etl_run_job(spark: SparkSession, tables_dir: str, as_of=AS_OF, mode: str = QUARANTINE) -> DataFrame:
    """Run the whole batch job; return the loaded fact_api_metrics."""
    result = _etl(spark, tables_dir, as_of, mode)
    return result.warehouse.read("fact_api_metrics").select(*S.FACT_METRICS_COLUMNS)


def export_reports_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Run the batch job; return the rows written per exported report."""
    result = _etl(spark, tables_dir, as_of, QUARANTINE)
    return spark.createDataFrame(sorted(result.exports.items()), "report string, rows bigint")


def load_audit_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Run the batch job in quarantine mode; return its counts."""
    result = _etl(spark, tables_dir, as_of, QUARANTINE)
    return spark.createDataFrame(audit_row(result.counts), AUDIT_SCHEMA)


def warehouse_ready_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build dim_api in a warehouse, then check it is ready to serve."""
    warehouse = new_warehouse(spark, "ready")
    dim = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    warehouse.upsert("dim_api", dim)
    return spark.createDataFrame([(warehouse.ready(),)], "ready boolean")


# Reports over the star --------------------------------------------------------


def star_join_job(spark, tables_dir, as_of=AS_OF):
    return reports.star_join(report_star(spark, tables_dir, as_of).rows())


def leaderboard_job(spark, tables_dir, as_of=AS_OF):
    return reports.leaderboard(report_star(spark, tables_dir, as_of).rows())


def top3_job(spark, tables_dir, as_of=AS_OF):
    return reports.top3(leaderboard_job(spark, tables_dir, as_of))


def health_score_ranking_job(spark, tables_dir, as_of=AS_OF):
    return reports.health_score_ranking(report_star(spark, tables_dir, as_of).rows())


def sla_ranking_job(spark, tables_dir, as_of=AS_OF):
    return reports.sla_ranking(report_star(spark, tables_dir, as_of).rows())


def reliability_ranking_job(spark, tables_dir, as_of=AS_OF):
    return reports.reliability_ranking(report_star(spark, tables_dir, as_of).rows())


def top_reliable_apis_job(spark, tables_dir, as_of=AS_OF, limit=TOP_LIMIT):
    return reports.top_reliable_apis(report_star(spark, tables_dir, as_of).rows(), limit)


def least_reliable_apis_job(spark, tables_dir, as_of=AS_OF, limit=TOP_LIMIT):
    return reports.least_reliable_apis(report_star(spark, tables_dir, as_of).rows(), limit)


def fastest_apis_job(spark, tables_dir, as_of=AS_OF, limit=TOP_LIMIT):
    return reports.fastest_apis(report_star(spark, tables_dir, as_of).rows(), limit)


def slowest_apis_job(spark, tables_dir, as_of=AS_OF, limit=TOP_LIMIT):
    return reports.slowest_apis(report_star(spark, tables_dir, as_of).rows(), limit)


def _exported(spark, report: DataFrame, name: str, export_dir: str | None) -> DataFrame:
    """Write a report as CSV, by default into a fresh work folder, and return it."""
    write_csv(report, f"{(export_dir or fresh_work_dir(spark, 'exports')).rstrip('/')}/{name}")
    return report


def monthly_report_job(spark, tables_dir, as_of=AS_OF, export_dir=None):
    """Monthly averages per service, exported as monthly_report."""
    report = reports.monthly_report(report_star(spark, tables_dir, as_of).rows())
    return _exported(spark, report, "monthly_report", export_dir)


def monthly_labels_job(spark, tables_dir, as_of=AS_OF):
    return dashboard.monthly_labels(reports.monthly_report(report_star(spark, tables_dir, as_of).rows()))


def api_summary_job(spark, tables_dir, as_of=AS_OF, api_name=None):
    """Summary of one service; by default the one with the most checks."""
    name = api_name if api_name is not None else busiest_service(spark, tables_dir)
    return reports.api_summary(report_star(spark, tables_dir, as_of).rows(), name)


def api_summary_labels_job(spark, tables_dir, as_of=AS_OF, api_name=None):
    return dashboard.api_summary_labels(api_summary_job(spark, tables_dir, as_of, api_name))


def reliability_trends_job(spark, tables_dir, as_of=AS_OF, api_name=None):
    return reports.reliability_trends(report_star(spark, tables_dir, as_of).rows(), api_name)


def response_time_trends_job(spark, tables_dir, as_of=AS_OF, api_name=None):
    return reports.response_time_trends(report_star(spark, tables_dir, as_of).rows(), api_name)


def trend_data_job(spark, tables_dir, as_of=AS_OF, api="All", days=S.DEFAULT_TRAILING_DAYS):
    return reports.trend_data(report_star(spark, tables_dir, as_of).rows(), api, days, as_of)


def export_sla_scores_job(spark, tables_dir, as_of=AS_OF, export_dir=None):
    """Daily sla scores per service, exported as sla_scores."""
    report = reports.export_scores(report_star(spark, tables_dir, as_of).rows(), "sla_score")
    return _exported(spark, report, "sla_scores", export_dir)


def export_health_scores_job(spark, tables_dir, as_of=AS_OF, export_dir=None):
    """Daily health scores per service, exported as health_scores."""
    report = reports.export_scores(report_star(spark, tables_dir, as_of).rows(), "health_score")
    return _exported(spark, report, "health_scores", export_dir)


def export_reliability_scores_job(spark, tables_dir, as_of=AS_OF, export_dir=None):
    """Daily reliability scores per service, exported as reliability_scores."""
    report = reports.export_scores(report_star(spark, tables_dir, as_of).rows(), "reliability_score")
    return _exported(spark, report, "reliability_scores", export_dir)


def period_comparison_job(spark, tables_dir, as_of=AS_OF, days=S.DEFAULT_TRAILING_DAYS):
    """Headline means of the trailing days against the days before them."""
    return reports.period_comparison(report_star(spark, tables_dir, as_of).rows(), days, as_of)


def daily_fleet_means_job(spark, tables_dir, as_of=AS_OF):
    return reports.daily_fleet_means(report_star(spark, tables_dir, as_of).rows())


def service_status_job(spark, tables_dir, as_of=AS_OF):
    return reports.service_status(report_star(spark, tables_dir, as_of).rows())


# Dashboard and explorer -----------------------------------------------------------


def dashboard_kpis_job(spark, tables_dir, as_of=AS_OF, api="All", days=S.DEFAULT_TRAILING_DAYS):
    return dashboard.dashboard_kpis(report_star(spark, tables_dir, as_of).rows(), api, days, as_of)


def status_counts_job(spark, tables_dir, as_of=AS_OF):
    star = report_star(spark, tables_dir, as_of)
    return dashboard.status_counts(star.rows(), star.dim_api)


def dashboard_summary_job(spark, tables_dir, as_of=AS_OF, api="All", days=S.DEFAULT_TRAILING_DAYS):
    star = report_star(spark, tables_dir, as_of)
    return dashboard.dashboard_summary(star.rows(), star.dim_api, api, days, as_of)


def dashboard_labels_job(spark, tables_dir, as_of=AS_OF, api="All", days=S.DEFAULT_TRAILING_DAYS):
    return dashboard.dashboard_labels(dashboard_summary_job(spark, tables_dir, as_of, api, days))


def latest_day_status_job(spark, tables_dir, as_of=AS_OF):
    return dashboard.latest_day_status(report_star(spark, tables_dir, as_of).rows())


def latest_per_service_job(spark, tables_dir, as_of=AS_OF):
    return dashboard.latest_per_service(report_star(spark, tables_dir, as_of).rows())


def explorer_list_job(spark, tables_dir, as_of=AS_OF, sort_by="Health Score"):
    return dashboard.explorer_list(report_star(spark, tables_dir, as_of).rows(), sort_by)


def explorer_search_job(spark, tables_dir, as_of=AS_OF, search="pay|geo"):
    return dashboard.explorer_search(report_star(spark, tables_dir, as_of).rows(), search)


def recent_checks_job(spark, tables_dir, as_of=AS_OF, api_name=None, limit=RECENT_CHECKS_LIMIT):
    """Latest checks of one service by check key; by default the busiest."""
    name = api_name if api_name is not None else busiest_service(spark, tables_dir)
    star = report_star(spark, tables_dir, as_of)
    return dashboard.recent_checks(star.fact_api_checks, star.dim_api, star.dim_date, name, limit)


def recent_check_labels_job(spark, tables_dir, as_of=AS_OF, api_name=None, limit=RECENT_CHECKS_LIMIT):
    return dashboard.recent_check_labels(recent_checks_job(spark, tables_dir, as_of, api_name, limit))


def recent_checks_by_time_job(spark, tables_dir, as_of=AS_OF, api_name=None, limit=RECENT_CHECKS_LIMIT):
    """Latest checks of one service by check time; by default the busiest."""
    name = api_name if api_name is not None else busiest_service(spark, tables_dir)
    star = report_star(spark, tables_dir, as_of)
    return dashboard.recent_checks_by_time(star.fact_api_checks, star.dim_api, name, limit, as_of_date(as_of))


def service_names_job(spark, tables_dir):
    dim = build_dim_api(tables.read_monitor_config(spark, tables_dir), tables.read_api_catalog(spark, tables_dir))
    return dashboard.service_names(dim)

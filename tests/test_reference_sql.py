"""Every job that has a DuckDB statement of its result returns that result."""

import pytest

from tests.conftest import as_bag, duck, rows, sql_rows
from vigil.plans import jobs
from vigil.plans import reference_sql as R

ORDERED = {"leaderboard", "top3", "monthly_report", "reliability_trends", "trend_data", "export_sla_scores",
           "top_reliable_apis", "least_reliable_apis", "fastest_apis", "slowest_apis", "recent_checks",
           "recent_checks_by_time", "service_names", "health_score_ranking"}

CASES = {
    "clean_checks": (jobs.clean_checks_job, R.CLEAN_CHECKS_SQL),
    "daily_metrics": (jobs.daily_metrics_job, R.DAILY_METRICS_SQL),
    "timestamp_spellings": (jobs.timestamp_spellings_job, R.TIMESTAMP_SPELLINGS_SQL),
    "duplicate_checks": (jobs.duplicate_checks_job, R.DUPLICATE_CHECKS_SQL),
    "response_size": (jobs.response_size_job, R.RESPONSE_SIZE_SQL),
    "checks_from_responses": (jobs.checks_from_responses_job, R.CHECKS_FROM_RESPONSES_SQL),
    "build_dim_api": (jobs.build_dim_api_job, R.BUILD_DIM_API_SQL),
    "orphan_checks": (jobs.orphan_checks_job, R.ORPHAN_CHECKS_SQL),
    "failure_causes": (jobs.failure_causes_job, R.FAILURE_CAUSES_SQL),
    "latency_percentiles": (jobs.latency_percentiles_job, R.LATENCY_PERCENTILES_SQL),
    "outages": (jobs.outages_job, R.OUTAGES_SQL),
    "shared_failures": (jobs.shared_failures_job, R.SHARED_FAILURES_SQL),
    "error_budget": (jobs.error_budget_job, R.ERROR_BUDGET_SQL),
    "latency_spikes": (jobs.latency_spikes_job, R.LATENCY_SPIKES_SQL),
    "retry_effect": (jobs.retry_effect_job, R.RETRY_EFFECT_SQL),
    "repair_service_names": (jobs.repair_service_names_job, R.REPAIR_SERVICE_NAMES_SQL),
    "check_coverage": (jobs.check_coverage_job, R.CHECK_COVERAGE_SQL),
    "period_comparison": (jobs.period_comparison_job, R.PERIOD_COMPARISON_SQL),
    "capture_to_metrics": (jobs.capture_to_metrics_job, R.CAPTURE_TO_METRICS_SQL),
    "sla_ranking": (jobs.sla_ranking_job, R.SLA_RANKING_SQL),
    "reliability_ranking": (jobs.reliability_ranking_job, R.RELIABILITY_RANKING_SQL),
    "response_time_trends": (jobs.response_time_trends_job, R.RESPONSE_TIME_TRENDS_SQL),
    "load_fact_metrics": (jobs.load_fact_metrics_job, R.FACT_API_METRICS_SQL),
    "orphan_daily_metrics": (jobs.orphan_daily_metrics_job, R.ORPHAN_DAILY_METRICS_SQL),
    "load_fact_checks": (jobs.load_fact_checks_job, R.LOAD_FACT_CHECKS_SQL),
    "etl_run": (jobs.etl_run_job, R.FACT_API_METRICS_SQL),
    "load_audit": (jobs.load_audit_job, R.LOAD_AUDIT_SQL),
    "export_reports": (jobs.export_reports_job, R.EXPORT_REPORTS_SQL),
    "star_join": (jobs.star_join_job, R.STAR_JOIN_SQL),
    "leaderboard": (jobs.leaderboard_job, R.LEADERBOARD_SQL),
    "top3": (jobs.top3_job, R.TOP3_SQL),
    "health_score_ranking": (jobs.health_score_ranking_job, R.HEALTH_SCORE_RANKING_SQL),
    "top_reliable_apis": (jobs.top_reliable_apis_job, R.TOP_RELIABLE_APIS_SQL),
    "least_reliable_apis": (jobs.least_reliable_apis_job, R.LEAST_RELIABLE_APIS_SQL),
    "fastest_apis": (jobs.fastest_apis_job, R.FASTEST_APIS_SQL),
    "slowest_apis": (jobs.slowest_apis_job, R.SLOWEST_APIS_SQL),
    "monthly_report": (jobs.monthly_report_job, R.MONTHLY_REPORT_SQL),
    "api_summary": (jobs.api_summary_job, R.API_SUMMARY_SQL),
    "reliability_trends": (jobs.reliability_trends_job, R.RELIABILITY_TRENDS_SQL),
    "trend_data": (jobs.trend_data_job, R.TREND_DATA_SQL),
    "export_sla_scores": (jobs.export_sla_scores_job, R.EXPORT_SLA_SCORES_SQL),
    "daily_fleet_means": (jobs.daily_fleet_means_job, R.DAILY_FLEET_MEANS_SQL),
    "service_status": (jobs.service_status_job, R.SERVICE_STATUS_SQL),
    "dashboard_summary": (jobs.dashboard_summary_job, R.DASHBOARD_SUMMARY_SQL),
    "latest_day_status": (jobs.latest_day_status_job, R.LATEST_DAY_STATUS_SQL),
    "latest_per_service": (jobs.latest_per_service_job, R.LATEST_PER_SERVICE_SQL),
    "recent_checks": (jobs.recent_checks_job, R.RECENT_CHECKS_SQL),
    "recent_checks_by_time": (jobs.recent_checks_by_time_job, R.RECENT_CHECKS_BY_TIME_SQL),
    "service_names": (jobs.service_names_job, R.SERVICE_NAMES_SQL),
}


# Jobs that write a warehouse run once, on the small tables; the others also
# run on the odd tables (nulls, repeated rows and keys).
WRITERS = {"clean_checks", "load_fact_metrics", "daily_metrics", "build_dim_api", "load_fact_checks", "etl_run", "load_audit", "export_reports"}
MATRIX = [(n, "small_dir") for n in sorted(CASES)] + [(n, "odd_dir") for n in sorted(CASES) if n not in WRITERS]


@pytest.mark.parametrize("name,which", MATRIX)
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = rows(job(spark, tables_dir))
    expected = sql_rows(duck(tables_dir), sql)
    if name in ORDERED:
        assert got == expected
    else:
        assert as_bag(got) == as_bag(expected)


def test_explorer_values_match(spark, small_dir):
    got = rows(jobs.explorer_list_job(spark, small_dir).select(
        "api_name", "api_url", "api_category", "status", "average_response_time", "health_score", "sla_score",
        "reliability_score"))
    assert got == sql_rows(duck(small_dir), R.EXPLORER_LIST_VALUES_SQL)
    found = rows(jobs.explorer_search_job(spark, small_dir).select(
        "api_name", "api_url", "api_category", "status", "average_response_time", "health_score", "sla_score",
        "reliability_score"))
    assert found == sql_rows(duck(small_dir), R.EXPLORER_SEARCH_VALUES_SQL)

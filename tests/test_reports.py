import datetime as dt

from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.operators import dashboard, reports
from vigil.operators.dimensions import build_dim_date
from vigil.plans.model import Star

AS_OF = "2026-05-01T00:00:00Z"
DIM_API_DDL = "api_key string, api_name string, api_url string, api_category string"


def make_star(spark, daily, names=("alpha", "beta", "gamma")):
    """A star from literal daily rows (api_name, date, sla, rel, health, uptime, err, latency)."""
    dim_api = spark.createDataFrame(
        [(n, n, f"https://{n}.example", "Payments" if n == "alpha" else "Maps") for n in names], DIM_API_DDL
    )
    metrics = spark.createDataFrame(
        [(f"{n}_{d:%Y%m%d}", n, int(f"{d:%Y%m%d}"), *v) for n, d, *v in daily],
        "metric_key string, api_key string, date_key int, "
        + ", ".join(f"{c} double" for c in S.SCORE_COLUMNS),
    )
    empty_checks = spark.createDataFrame([], "check_key string, api_key string, date_key int")
    return Star(dim_api, build_dim_date(spark, AS_OF), metrics, empty_checks)


D1, D2, D3 = dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 3, 1)
DAILY = [
    ("alpha", D1, 100.0, 100.0, 98.0, 100.0, 0.0, 120.0),
    ("alpha", D2, 90.0, 96.0, 90.0, 98.0, 2.0, 0.0),
    ("beta", D1, 100.0, 100.0, 98.0, 100.0, 0.0, 120.0),
    ("beta", D2, 90.0, 96.0, 90.0, 98.0, 2.0, 0.0),
    ("gamma", D3, 50.0, 70.0, 60.0, 80.0, 20.0, 900.0),
]


def test_leaderboard_ties_break_by_name(spark):
    board = reports.leaderboard(make_star(spark, DAILY).rows()).collect()
    assert [(r["rank"], r["api_name"]) for r in board] == [(1, "alpha"), (2, "beta"), (3, "gamma")]
    assert board[0]["avg_reliability_score"] == 98.0 and board[0]["avg_response_time_ms"] == 60.0
    # 0.4 * 98 + 0.3 * 94 + 0.3 * 95
    assert board[0]["leaderboard_score"] == 95.9
    assert [r["api_name"] for r in reports.top3(reports.leaderboard(make_star(spark, DAILY).rows())).collect()] == [
        "alpha", "beta", "gamma"
    ]


def test_latency_extremes_include_zero_days(spark):
    fast = reports.fastest_apis(make_star(spark, DAILY).rows(), 2).collect()
    assert [tuple(r) for r in fast] == [("alpha", 60.0, 0.0, 120.0), ("beta", 60.0, 0.0, 120.0)]
    slow = reports.slowest_apis(make_star(spark, DAILY).rows(), 1).collect()
    assert [tuple(r) for r in slow] == [("gamma", 900.0, 900.0)]


def test_status_counts_use_global_latest_day(spark):
    star = make_star(spark, DAILY)
    assert tuple(dashboard.status_counts(star.rows(), star.dim_api).first()) == (2, 0, 2, 0)
    latest = {r["api_name"]: r["status"] for r in dashboard.latest_day_status(star.rows()).collect()}
    assert latest == {"alpha": "Degraded", "beta": "Degraded"}


def test_status_counts_without_metrics_count_registry(spark):
    star = make_star(spark, [])
    assert tuple(dashboard.status_counts(star.rows(), star.dim_api).first()) == (3, 3, 0, 0)
    summary = dashboard.dashboard_summary(star.rows(), star.dim_api, "All", 30, AS_OF).first()
    assert tuple(summary) == (0.0, 0.0, 0.0, 0.0, 0.0, 3, 3, 0, 0)
    labels = dashboard.dashboard_labels(dashboard.dashboard_summary(star.rows(), star.dim_api, "All", 30, AS_OF))
    assert labels.first()["avg_response_time"] == "N/A"


def test_dashboard_window_and_service_filters(spark):
    star = make_star(spark, DAILY)
    last30 = dashboard.dashboard_kpis(star.rows(), "All", 30, AS_OF).first()
    assert last30["avg_latency"] == 60.0 and last30["avg_error"] == 1.0
    everything = dashboard.dashboard_kpis(star.rows(), "All", 0, AS_OF).first()
    assert everything["avg_latency"] == round((120 + 0 + 120 + 0 + 900) / 5, 2)
    gamma = dashboard.dashboard_kpis(star.rows(), "gamma", "All Time", AS_OF).first()
    assert gamma["avg_health"] == 60.0
    assert reports.trend_data(star.rows(), "All", "Last 7 Days", AS_OF).count() == 0
    assert reports.trend_data(star.rows(), "All", "Last 90 Days", AS_OF).count() == 5
    assert reports.trend_data(star.rows(), "gamma", 30, AS_OF).count() == 0


def test_explorer_sorting_and_search(spark):
    star = make_star(spark, DAILY)
    by_latency = [r["api_name"] for r in dashboard.explorer_list(star.rows(), "Latency").collect()]
    assert by_latency == ["alpha", "beta", "gamma"]
    unknown = [r["api_name"] for r in dashboard.explorer_list(star.rows(), "Color").collect()]
    assert unknown == ["alpha", "beta", "gamma"]
    found = dashboard.explorer_search(star.rows(), "PAY|gam").collect()
    assert [r["api_name"] for r in found] == ["alpha", "gamma"]
    assert found[1]["latency_label"] == "900.0ms" and found[1]["status"] == "Offline"


def test_monthly_report_and_labels(spark):
    star = make_star(spark, DAILY)
    monthly = reports.monthly_report(star.rows())
    assert [(r["api_name"], r["year"], r["month"]) for r in monthly.collect()] == [
        ("alpha", 2026, 4), ("beta", 2026, 4), ("gamma", 2026, 3)
    ]
    labels = dashboard.monthly_labels(monthly).collect()
    assert tuple(labels[2]) == ("gamma", "2026-03", "70.0%", "50.0%", "900ms")


def test_api_summary_unknown_service_has_no_row(spark):
    star = make_star(spark, DAILY)
    assert reports.api_summary(star.rows(), "nobody").count() == 0
    row = reports.api_summary(star.rows(), "alpha").first()
    assert row["total_days_tracked"] == 2 and row["avg_sla_score"] == 95.0
    text = dashboard.api_summary_labels(reports.api_summary(star.rows(), "alpha")).first()
    assert text["days"] == "2 days" and text["latency"] == "60.0ms"


def test_fleet_means_are_unrounded(spark):
    daily = [
        ("alpha", D1, 100.0, 0.0, 0.0, 99.99, 1.0, 0.0),
        ("beta", D1, 100.0, 0.0, 0.0, 99.98, 0.0, 0.0),
        ("gamma", D1, 100.0, 0.0, 0.0, 99.98, 0.0, 0.0),
    ]
    got = reports.daily_fleet_means(make_star(spark, daily).rows()).first()
    assert abs(got["mean_uptime_percentage"] - 299.95 / 3) < 1e-12
    assert abs(got["mean_error_rate"] - 1 / 3) < 1e-12

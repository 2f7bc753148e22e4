"""Table schemas and the fixed constants of the service-health model."""

from __future__ import annotations

from pyspark.sql import types as T

# Text written into error_message when a check failed without any message.
DEFAULT_ERROR_MESSAGE = "Connection failed or timeout occurred"

# Status classes: Healthy needs health >= 95 and uptime >= 98; Degraded needs
# health >= 80 and uptime >= 90; everything else is Offline.
HEALTHY_MIN_HEALTH = 95.0
HEALTHY_MIN_UPTIME = 98.0
DEGRADED_MIN_HEALTH = 80.0
DEGRADED_MIN_UPTIME = 90.0

# KPI weights: reliability = 0.70 uptime + 0.30 SLA; health loses 1.5 points
# per error-rate point and latency/100 points capped at 50; the leaderboard
# score is 0.40 reliability + 0.30 health + 0.30 SLA.
RELIABILITY_UPTIME_WEIGHT = 0.7
RELIABILITY_SLA_WEIGHT = 0.3
HEALTH_ERROR_PENALTY = 1.5
HEALTH_LATENCY_DIVISOR = 100.0
HEALTH_LATENCY_PENALTY_CAP = 50.0
LEADERBOARD_RELIABILITY_WEIGHT = 0.4
LEADERBOARD_HEALTH_WEIGHT = 0.3
LEADERBOARD_SLA_WEIGHT = 0.3

# The date dimension covers as_of - 120 days .. as_of + 29 days (150 days).
DATE_WINDOW_DAYS_BACK = 120
DATE_WINDOW_DAYS_AHEAD = 29

# Trailing-window labels of the dashboard; an unknown label means 30 days and
# a day count <= 0 means no date filter.
DATE_RANGE_LABELS = {"Last 7 Days": 7, "Last 30 Days": 30, "Last 90 Days": 90, "All Time": 120}
DEFAULT_TRAILING_DAYS = 30

# Registry fallbacks for a configured service the catalog does not know.
FALLBACK_CATEGORY = "Other"
FALLBACK_URL_PREFIX = "https://api."
FALLBACK_URL_SUFFIX = ".com"

# Sort choices of the service explorer and the column each one orders by.
EXPLORER_SORTS = {
    "API Name": ("api_name", True),
    "Health Score": ("health_score", False),
    "SLA Score": ("sla_score", False),
    "Latency": ("average_response_time", True),
    "Reliability": ("reliability_score", False),
}

# Payload columns of a check record, in their canonical order.
CHECK_COLUMNS = [
    "monitoring_id",
    "api_name",
    "timestamp",
    "status_code",
    "response_time_ms",
    "response_size_bytes",
    "availability_flag",
    "error_message",
]

SCORE_COLUMNS = [
    "sla_score",
    "reliability_score",
    "health_score",
    "uptime_percentage",
    "error_rate",
    "average_response_time",
]

CHECK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("monitoring_id", T.StringType()),
        T.StructField("api_name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("response_size_bytes", T.LongType()),
        T.StructField("availability_flag", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("monitoring_id", T.StringType()),
        T.StructField("api_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("response_size_bytes", T.LongType()),
        T.StructField("availability_flag", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

DAILY_METRICS_SCHEMA = T.StructType(
    [T.StructField("api_name", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
)

DIM_API_SCHEMA = T.StructType(
    [
        T.StructField("api_key", T.StringType()),
        T.StructField("api_name", T.StringType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("api_category", T.StringType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

FACT_CHECKS_COLUMNS = [
    "check_key",
    "api_key",
    "date_key",
    "status_code",
    "response_time_ms",
    "response_size_bytes",
    "availability_flag",
]

FACT_METRICS_COLUMNS = ["metric_key", "api_key", "date_key"] + SCORE_COLUMNS

# Keys of the landing JSON records; every value is first read as text so that
# numbers written as 200.0, flags written as true and NaN latencies survive.
LANDING_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CHECK_COLUMNS])

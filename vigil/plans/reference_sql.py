"""DuckDB SQL stating what each job of ``vigil.plans.jobs`` returns for the
default reporting instant, over the landed tables registered as views under
their own names (check_log, monitor_config, api_catalog, landing_files,
http_responses). The tests run these statements and compare the results with
the Spark jobs.

The SQL is written independently of the Spark code: rank windows instead of
aggregations, ``try_strptime`` instead of a canonical rewrite, and so on.
Display labels have no statement here: their rounding at an exact half is
allowed to differ between formatters.
"""

from __future__ import annotations

import datetime as dt

from vigil import schemas as S
from vigil.operators.dimensions import date_window
from vigil.plans.jobs import AS_OF, RECENT_CHECKS_LIMIT, TOP_LIMIT
from vigil.functions.timestamps import as_of_date

_AS_OF_DAY = as_of_date(AS_OF)
_FIRST_DAY, _LAST_DAY = date_window(AS_OF)
_TRAILING_START = _AS_OF_DAY - dt.timedelta(days=S.DEFAULT_TRAILING_DAYS)


def _mean(col: str) -> str:
    """Exact mean of a two-decimal column."""
    return f"(sum(CAST({col} AS DECIMAL(20,2)))::DOUBLE / count(CAST({col} AS DECIMAL(20,2))))"


_ISO = r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
_OFFSET = r"([+-])(\d{2}):(\d{2})$"

# Parsed UTC time of a trimmed text column ``t`` (NULL when not accepted).
_PARSED_TS = f"""(
  try_strptime(
    CASE
      WHEN regexp_full_match(t, '{_ISO}')
        THEN regexp_extract(t, '{_ISO}', 1) || ' ' || regexp_extract(t, '{_ISO}', 2)
      WHEN regexp_full_match(t, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
        THEN substr(t, 7, 4) || '-' || substr(t, 1, 2) || '-' || substr(t, 4, 2) || ' ' || substr(t, 12, 5) || ':00'
      WHEN regexp_full_match(t, '\\d{{8}}')
        THEN substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2) || ' 00:00:00'
    END,
    '%Y-%m-%d %H:%M:%S')
  - to_minutes(
    CASE WHEN regexp_full_match(t, '{_ISO}') AND regexp_matches(t, '{_OFFSET}')
      THEN (CASE WHEN regexp_extract(t, '{_OFFSET}', 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(t, '{_OFFSET}', 2) AS INTEGER) * 60
              + CAST(regexp_extract(t, '{_OFFSET}', 3) AS INTEGER))
      ELSE 0 END)
)"""

CLEANED_CTES = f"""
first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY monitoring_id ORDER BY landed_at, source_file) AS copy_rank
    FROM check_log) WHERE copy_rank = 1
),
trimmed AS (
  SELECT *, regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS t FROM first_copy
),
parsed AS (
  SELECT *, {_PARSED_TS} AS parsed_ts FROM trimmed
),
cleaned AS (
  SELECT monitoring_id, api_name,
    coalesce(parsed_ts, TIMESTAMP '{_AS_OF_DAY} 00:00:00') AS "timestamp",
    status_code,
    CASE WHEN isnan(response_time_ms) THEN NULL ELSE response_time_ms END AS response_time_ms,
    response_size_bytes,
    coalesce(availability_flag, 0) AS availability_flag,
    CASE WHEN availability_flag = 0 AND (error_message IS NULL OR error_message = '')
      THEN '{S.DEFAULT_ERROR_MESSAGE}' ELSE error_message END AS error_message,
    parsed_ts IS NULL AS timestamp_filled
  FROM parsed
)"""

DAILY_CTES = f"""{CLEANED_CTES},
daily_counts AS (
  SELECT api_name, CAST("timestamp" AS DATE) AS date,
    count(*) AS n,
    sum(availability_flag) AS a,
    count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS s,
    {_mean("response_time_ms")} AS mean_latency
  FROM cleaned WHERE api_name IS NOT NULL GROUP BY ALL
),
daily_base AS (
  SELECT api_name, date,
    round(s::DOUBLE / n * 100, 2) AS sla_score,
    round(a::DOUBLE / n * 100, 2) AS uptime_percentage,
    round((n - a)::DOUBLE / n * 100, 2) AS error_rate,
    coalesce(round(mean_latency, 2), 0.0) AS average_response_time
  FROM daily_counts
),
daily AS (
  SELECT api_name, date, sla_score,
    round(uptime_percentage * 0.7 + sla_score * 0.3, 2) AS reliability_score,
    round(greatest(0.0, least(100.0, 100.0 - error_rate * 1.5 - least(50.0, average_response_time / 100.0))), 2)
      AS health_score,
    uptime_percentage, error_rate, average_response_time
  FROM daily_base
)"""

DIM_CTES = f"""
config_items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY api_name ORDER BY position DESC) AS item_rank
    FROM monitor_config WHERE api_name IS NOT NULL AND api_name <> '') WHERE item_rank = 1
),
dim_api AS (
  SELECT md5(i.api_name) AS api_key, i.api_name,
    CASE WHEN c.api_name IS NOT NULL THEN c.api_url
      ELSE coalesce(i.api_url, 'https://api.' || lower(i.api_name) || '.com') END AS api_url,
    CASE WHEN c.api_name IS NOT NULL THEN c.api_category
      ELSE coalesce(i.api_category, 'Other') END AS api_category
  FROM config_items i LEFT JOIN api_catalog c ON c.api_name = i.api_name
),
dim_date AS (
  SELECT CAST(strftime(g.d, '%Y%m%d') AS INTEGER) AS date_key, CAST(g.d AS DATE) AS full_date,
    month(g.d) AS month, quarter(g.d) AS quarter, year(g.d) AS year
  FROM generate_series(DATE '{_FIRST_DAY}', DATE '{_LAST_DAY}', INTERVAL 1 DAY) AS g(d)
)"""

STAR_CTES = f"""{DAILY_CTES},{DIM_CTES},
fact_api_metrics AS (
  SELECT a.api_key || '_' || CAST(dd.date_key AS VARCHAR) AS metric_key, a.api_key, dd.date_key,
    d.sla_score, d.reliability_score, d.health_score, d.uptime_percentage, d.error_rate, d.average_response_time
  FROM daily d JOIN dim_api a ON a.api_name = d.api_name JOIN dim_date dd ON dd.full_date = d.date
),
star AS (
  SELECT a.api_name, a.api_url, a.api_category, dd.full_date, dd.month, dd.quarter, dd.year, m.*
  FROM fact_api_metrics m JOIN dim_api a USING (api_key) JOIN dim_date dd USING (date_key)
)"""

CHECKED_CTES = f"""{CLEANED_CTES},{DIM_CTES},
checked AS (
  SELECT c.*, a.api_key, CAST(c."timestamp" AS DATE) AS date,
    CAST(strftime(c."timestamp", '%Y%m%d') AS INTEGER) AS date_key,
    CASE WHEN a.api_key IS NULL THEN 'unknown_service'
         WHEN dd.date_key IS NULL THEN 'date_outside_window' END AS reason
  FROM cleaned c
  LEFT JOIN dim_api a ON a.api_name = c.api_name
  LEFT JOIN dim_date dd ON dd.full_date = CAST(c."timestamp" AS DATE)
),
fact_api_checks AS (
  SELECT monitoring_id AS check_key, api_key, date_key,
    coalesce(status_code, -1) AS status_code, coalesce(response_time_ms, 0.0) AS response_time_ms,
    coalesce(response_size_bytes, 0) AS response_size_bytes, availability_flag, "timestamp" AS check_ts
  FROM checked WHERE reason IS NULL
)"""

BUSIEST_SERVICE = """(SELECT api_name FROM check_log WHERE api_name IS NOT NULL
  GROUP BY api_name ORDER BY count(*) DESC, api_name LIMIT 1)"""

_SCORES = ", ".join(S.SCORE_COLUMNS)
_HEALTH_CLASS = f"""CASE
  WHEN health_score >= {S.HEALTHY_MIN_HEALTH} AND uptime_percentage >= {S.HEALTHY_MIN_UPTIME} THEN 'Healthy'
  WHEN health_score >= {S.DEGRADED_MIN_HEALTH} AND uptime_percentage >= {S.DEGRADED_MIN_UPTIME} THEN 'Degraded'
  ELSE 'Offline' END"""

CLEAN_CHECKS_SQL = f"""WITH {CLEANED_CTES}
SELECT {", ".join('"timestamp"' if c == "timestamp" else c for c in S.CHECK_COLUMNS)} FROM cleaned"""

DAILY_METRICS_SQL = f"WITH {DAILY_CTES} SELECT api_name, date, {_SCORES} FROM daily"

TIMESTAMP_SPELLINGS_SQL = f"""SELECT timestamp_text, {_PARSED_TS} AS parsed, rows
FROM (SELECT "timestamp" AS timestamp_text, regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS t,
             count(*) AS rows FROM check_log GROUP BY ALL)"""

DUPLICATE_CHECKS_SQL = """SELECT monitoring_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT {'a': api_name, 't': "timestamp", 's': status_code, 'r': response_time_ms,
                  'b': response_size_bytes, 'f': availability_flag, 'e': error_message}) AS payloads,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM check_log GROUP BY monitoring_id HAVING count(*) > 1"""

RESPONSE_SIZE_SQL = """SELECT monitoring_id, attempt,
  coalesce(CASE WHEN regexp_full_match(trim(content_length), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(content_length) AS BIGINT) END, strlen(body)) AS response_size_bytes
FROM http_responses"""

CHECKS_FROM_RESPONSES_SQL = f"""SELECT monitoring_id, CAST(attempts AS INTEGER) AS attempts, status_code,
  round(elapsed_ms, 2) AS response_time_ms, response_size_bytes,
  CASE WHEN status_code BETWEEN 200 AND 399 THEN 1 ELSE 0 END AS availability_flag,
  CASE WHEN status_code BETWEEN 200 AND 399 THEN NULL
       WHEN status_code IS NOT NULL THEN 'HTTP Error: Status Code ' || CAST(status_code AS VARCHAR)
       ELSE error_text END AS error_message
FROM (
  SELECT r.*, s.response_size_bytes,
    count(*) OVER (PARTITION BY r.monitoring_id) AS attempts,
    row_number() OVER (PARTITION BY r.monitoring_id ORDER BY r.attempt DESC) AS newest
  FROM http_responses r JOIN ({RESPONSE_SIZE_SQL}) s USING (monitoring_id, attempt)
) WHERE newest = 1"""

BUILD_DIM_API_SQL = f"WITH {DIM_CTES} SELECT api_key, api_name, api_url, api_category FROM dim_api"

SERVICE_NAMES_SQL = f"WITH {DIM_CTES} SELECT api_name FROM dim_api ORDER BY api_name"

WAREHOUSE_READY_SQL = f"WITH {DIM_CTES} SELECT count(*) > 0 AS ready FROM dim_api"

ORPHAN_CHECKS_SQL = f"""WITH {CHECKED_CTES}
SELECT monitoring_id, api_name, date, reason FROM checked WHERE reason IS NOT NULL"""

LOAD_FACT_CHECKS_SQL = f"""WITH {CHECKED_CTES}
SELECT check_key, api_key, date_key, status_code, response_time_ms, response_size_bytes, availability_flag
FROM fact_api_checks"""

FACT_API_METRICS_SQL = f"""WITH {STAR_CTES}
SELECT metric_key, api_key, date_key, {_SCORES} FROM fact_api_metrics"""

STAR_JOIN_SQL = f"""WITH {STAR_CTES}
SELECT api_name, api_url, api_category, date_key, full_date, month, quarter, year, {_SCORES} FROM star"""

LEADERBOARD_SQL = f"""WITH {STAR_CTES},
means AS (
  SELECT api_name, {_mean("reliability_score")} AS r, {_mean("health_score")} AS h,
         {_mean("sla_score")} AS s, {_mean("average_response_time")} AS l
  FROM star GROUP BY api_name
),
board AS (
  SELECT api_name, round(r, 2) AS avg_reliability_score, round(h, 2) AS avg_health_score,
         round(s, 2) AS avg_sla_score, round(l, 2) AS avg_response_time_ms,
         round(r * 0.4 + h * 0.3 + s * 0.3, 2) AS leaderboard_score
  FROM means
)
SELECT CAST(row_number() OVER (ORDER BY leaderboard_score DESC, api_name) AS INTEGER) AS rank, *
FROM board ORDER BY rank"""

TOP3_SQL = f"SELECT * FROM ({LEADERBOARD_SQL}) WHERE rank <= 3 ORDER BY rank"


def _ranking_sql(score: str) -> str:
    return f"""WITH {STAR_CTES},
means AS (SELECT api_name, round({_mean(score)}, 2) AS {score} FROM star GROUP BY api_name)
SELECT CAST(row_number() OVER (ORDER BY {score} DESC, api_name) AS INTEGER) AS rank, api_name, {score}
FROM means ORDER BY rank"""


HEALTH_SCORE_RANKING_SQL = _ranking_sql("health_score")
SLA_RANKING_SQL = _ranking_sql("sla_score")
RELIABILITY_RANKING_SQL = _ranking_sql("reliability_score")

_RELIABILITY_MEANS = f"""SELECT api_name, round({_mean("reliability_score")}, 2) AS avg_reliability_score,
  round({_mean("uptime_percentage")}, 2) AS avg_uptime_percentage, round({_mean("sla_score")}, 2) AS avg_sla_score
FROM star GROUP BY api_name"""

TOP_RELIABLE_APIS_SQL = f"""WITH {STAR_CTES}
{_RELIABILITY_MEANS} ORDER BY avg_reliability_score DESC, api_name LIMIT {TOP_LIMIT}"""

LEAST_RELIABLE_APIS_SQL = f"""WITH {STAR_CTES}
{_RELIABILITY_MEANS} ORDER BY avg_reliability_score ASC, api_name LIMIT {TOP_LIMIT}"""

FASTEST_APIS_SQL = f"""WITH {STAR_CTES}
SELECT api_name, round({_mean("average_response_time")}, 2) AS avg_response_time_ms,
  min(average_response_time) AS min_response_time_ms, max(average_response_time) AS max_response_time_ms
FROM star GROUP BY api_name ORDER BY avg_response_time_ms ASC, api_name LIMIT {TOP_LIMIT}"""

SLOWEST_APIS_SQL = f"""WITH {STAR_CTES}
SELECT api_name, round({_mean("average_response_time")}, 2) AS avg_response_time_ms,
  max(average_response_time) AS max_response_time_ms
FROM star GROUP BY api_name ORDER BY avg_response_time_ms DESC, api_name LIMIT {TOP_LIMIT}"""

_SIX_MEANS = f"""round({_mean("sla_score")}, 2) AS avg_sla_score,
  round({_mean("reliability_score")}, 2) AS avg_reliability_score,
  round({_mean("health_score")}, 2) AS avg_health_score,
  round({_mean("uptime_percentage")}, 2) AS avg_uptime_percentage,
  round({_mean("error_rate")}, 2) AS avg_error_rate,
  round({_mean("average_response_time")}, 2) AS avg_response_time_ms"""

MONTHLY_REPORT_SQL = f"""WITH {STAR_CTES}
SELECT api_name, year, month, {_SIX_MEANS}
FROM star GROUP BY api_name, year, month
ORDER BY year DESC, month DESC, avg_reliability_score DESC, api_name"""

API_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT api_name, {_SIX_MEANS}, count(*) AS total_days_tracked
FROM star WHERE api_name = {BUSIEST_SERVICE} GROUP BY api_name"""

RELIABILITY_TRENDS_SQL = f"""WITH {STAR_CTES}
SELECT full_date AS date, api_name, reliability_score, uptime_percentage, sla_score
FROM star ORDER BY date, api_name"""

RESPONSE_TIME_TRENDS_SQL = f"""WITH {STAR_CTES}
SELECT full_date AS date, api_name, average_response_time FROM star ORDER BY date, api_name"""

TREND_DATA_SQL = f"""WITH {STAR_CTES}
SELECT full_date AS date, api_name, {_SCORES} FROM star
WHERE full_date >= DATE '{_TRAILING_START}' ORDER BY date, api_name"""


def _export_sql(score: str) -> str:
    return f"""WITH {STAR_CTES}
SELECT api_name, full_date AS date, {score} FROM star ORDER BY date DESC, api_name ASC"""


EXPORT_SLA_SCORES_SQL = _export_sql("sla_score")
EXPORT_HEALTH_SCORES_SQL = _export_sql("health_score")
EXPORT_RELIABILITY_SCORES_SQL = _export_sql("reliability_score")

DAILY_FLEET_MEANS_SQL = f"""WITH {STAR_CTES}
SELECT full_date AS date, {_mean("uptime_percentage")} AS mean_uptime_percentage,
  {_mean("error_rate")} AS mean_error_rate, {_mean("sla_score")} AS mean_sla_score
FROM star GROUP BY full_date"""

SERVICE_STATUS_SQL = f"""WITH {STAR_CTES}
SELECT api_name, full_date AS date, health_score, uptime_percentage, {_HEALTH_CLASS} AS status FROM star"""

_KPIS = f"""coalesce(round({_mean("reliability_score")}, 2), 0.0) AS avg_reliability,
  coalesce(round({_mean("health_score")}, 2), 0.0) AS avg_health,
  coalesce(round({_mean("average_response_time")}, 2), 0.0) AS avg_latency,
  coalesce(round({_mean("uptime_percentage")}, 2), 0.0) AS avg_uptime,
  coalesce(round({_mean("error_rate")}, 2), 0.0) AS avg_error"""

DASHBOARD_KPIS_SQL = f"""WITH {STAR_CTES}
SELECT {_KPIS} FROM star WHERE full_date >= DATE '{_TRAILING_START}'"""

_STATUS_COUNTS = f"""latest AS (SELECT * FROM star WHERE full_date = (SELECT max(full_date) FROM star)),
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE {_HEALTH_CLASS} = 'Healthy') AS healthy,
    count(*) FILTER (WHERE {_HEALTH_CLASS} = 'Degraded') AS degraded,
    count(*) FILTER (WHERE {_HEALTH_CLASS} = 'Offline') AS offline
  FROM latest
),
status_counts AS (
  SELECT CASE WHEN n = 0 THEN (SELECT count(*) FROM dim_api) ELSE n END AS total_apis,
    CASE WHEN n = 0 THEN (SELECT count(*) FROM dim_api) ELSE healthy END AS healthy_apis,
    CASE WHEN n = 0 THEN 0 ELSE degraded END AS degraded_apis,
    CASE WHEN n = 0 THEN 0 ELSE offline END AS offline_apis
  FROM counts
)"""

STATUS_COUNTS_SQL = f"WITH {STAR_CTES}, {_STATUS_COUNTS} SELECT * FROM status_counts"

DASHBOARD_SUMMARY_SQL = f"""WITH {STAR_CTES}, {_STATUS_COUNTS},
kpis AS (SELECT {_KPIS} FROM star WHERE full_date >= DATE '{_TRAILING_START}')
SELECT kpis.*, status_counts.* FROM kpis, status_counts"""

LATEST_DAY_STATUS_SQL = f"""WITH {STAR_CTES}
SELECT api_name, full_date AS date, health_score, uptime_percentage, {_HEALTH_CLASS} AS status
FROM star WHERE full_date = (SELECT max(full_date) FROM star)"""

_LATEST_PER_SERVICE = """latest_per_service AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY api_name ORDER BY full_date DESC) AS newest FROM star)
  WHERE newest = 1
)"""

LATEST_PER_SERVICE_SQL = f"""WITH {STAR_CTES}, {_LATEST_PER_SERVICE}
SELECT api_name, full_date AS date, {_SCORES} FROM latest_per_service"""

_EXPLORER_ROWS = f"""SELECT api_name, api_url, api_category, {_HEALTH_CLASS} AS status,
  average_response_time, health_score, sla_score, reliability_score FROM latest_per_service"""

# The explorer's display labels are left out of the statement (see above).
EXPLORER_LIST_VALUES_SQL = f"""WITH {STAR_CTES}, {_LATEST_PER_SERVICE}
{_EXPLORER_ROWS} ORDER BY health_score DESC, api_name"""

EXPLORER_SEARCH_VALUES_SQL = f"""WITH {STAR_CTES}, {_LATEST_PER_SERVICE}
SELECT * FROM ({_EXPLORER_ROWS})
WHERE regexp_matches(api_name, '(?i)pay|geo') OR regexp_matches(api_category, '(?i)pay|geo')
ORDER BY api_name"""

RECENT_CHECKS_SQL = f"""WITH {CHECKED_CTES}
SELECT dd.full_date AS date, f.status_code, f.response_time_ms, f.response_size_bytes, f.availability_flag
FROM fact_api_checks f JOIN dim_api a USING (api_key) JOIN dim_date dd USING (date_key)
WHERE a.api_name = {BUSIEST_SERVICE}
ORDER BY f.check_key DESC LIMIT {RECENT_CHECKS_LIMIT}"""

RECENT_CHECKS_BY_TIME_SQL = f"""WITH {CHECKED_CTES}
SELECT f.check_key, f.check_ts, f.status_code, f.response_time_ms, f.response_size_bytes, f.availability_flag
FROM fact_api_checks f JOIN dim_api a USING (api_key)
WHERE a.api_name = {BUSIEST_SERVICE}
ORDER BY f.check_ts DESC, f.check_key DESC LIMIT {RECENT_CHECKS_LIMIT}"""

LOAD_AUDIT_SQL = f"""WITH {CHECKED_CTES}, {DAILY_CTES.replace(CLEANED_CTES + ",", "", 1)},
fact_metric_rows AS (
  SELECT d.* FROM daily d JOIN dim_api a ON a.api_name = d.api_name JOIN dim_date dd ON dd.full_date = d.date
)
SELECT (SELECT count(*) FROM check_log) AS raw_rows,
  (SELECT count(*) FROM check_log) - (SELECT count(*) FROM cleaned) AS duplicates_removed,
  (SELECT count(*) FROM cleaned) AS cleaned_rows,
  (SELECT count(*) FROM cleaned WHERE timestamp_filled) AS timestamps_filled,
  (SELECT count(*) FROM fact_api_checks) AS fact_check_rows,
  (SELECT count(*) FROM fact_metric_rows) AS fact_metric_rows,
  (SELECT count(*) FROM checked WHERE reason IS NOT NULL) AS rejected_rows"""

EXPORT_REPORTS_SQL = f"""WITH {STAR_CTES}
SELECT 'health_scores' AS report, count(*) AS rows FROM star
UNION ALL SELECT 'leaderboard', count(DISTINCT api_name) FROM star
UNION ALL SELECT 'monthly_report', count(DISTINCT (api_name, year, month)) FROM star
UNION ALL SELECT 'reliability_scores', count(*) FROM star
UNION ALL SELECT 'sla_scores', count(*) FROM star
ORDER BY report"""


ORPHAN_DAILY_METRICS_SQL = f"""WITH {DAILY_CTES},{DIM_CTES}
SELECT d.api_name, d.date,
  CASE WHEN a.api_key IS NULL THEN 'unknown_service' ELSE 'date_outside_window' END AS reason
FROM daily d LEFT JOIN dim_api a ON a.api_name = d.api_name LEFT JOIN dim_date dd ON dd.full_date = d.date
WHERE a.api_key IS NULL OR dd.date_key IS NULL"""

FAILURE_CAUSES_SQL = f"""WITH {CHECKED_CTES},
failed AS (
  SELECT api_name, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
    CASE WHEN regexp_matches(error_message, '^HTTP Error: Status Code [0-9]')
           THEN 'HTTP ' || regexp_extract(error_message, '^HTTP Error: Status Code ([0-9]+)', 1)
         WHEN error_message LIKE 'Timeout error: %' THEN 'timeout'
         WHEN error_message LIKE 'Request error: %' THEN 'request'
         WHEN error_message LIKE 'Unexpected error: %' THEN 'unexpected'
         ELSE 'unknown' END AS cause
  FROM checked WHERE reason IS NULL AND availability_flag = 0
)
SELECT api_name, year, month, cause, count(*) AS failed_checks,
  round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY api_name, year, month), 2)::DOUBLE AS share
FROM failed GROUP BY api_name, year, month, cause"""

LATENCY_PERCENTILES_SQL = f"""WITH {CHECKED_CTES},
ranked AS (
  SELECT api_name, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
    response_time_ms AS ms,
    row_number() OVER (PARTITION BY api_name, year("timestamp"), month("timestamp") ORDER BY response_time_ms) AS place,
    count(*) OVER (PARTITION BY api_name, year("timestamp"), month("timestamp")) AS checks
  FROM checked WHERE reason IS NULL AND response_time_ms IS NOT NULL
)
SELECT api_name, year, month, count(*) AS checks, min(ms) FILTER (place * 100 >= checks * 50) AS p50_ms,
  min(ms) FILTER (place * 100 >= checks * 95) AS p95_ms, min(ms) FILTER (place * 100 >= checks * 99) AS p99_ms,
  max(ms) AS max_ms
FROM ranked GROUP BY api_name, year, month"""

OUTAGES_SQL = f"""WITH {CHECKED_CTES},
timed AS (
  SELECT *, row_number() OVER w AS n, lead("timestamp") OVER w AS next_at,
    row_number() OVER (PARTITION BY api_name, availability_flag ORDER BY "timestamp", monitoring_id) AS n_same
  FROM checked WHERE reason IS NULL AND NOT timestamp_filled
  WINDOW w AS (PARTITION BY api_name ORDER BY "timestamp", monitoring_id)
)
SELECT first(monitoring_id ORDER BY n) AS first_check_id, api_name, min("timestamp") AS started_at,
  max("timestamp") AS last_failed_at, count(*) AS failed_checks, first(error_message ORDER BY n) AS first_error,
  last(next_at ORDER BY n) AS recovered_at,
  date_diff('second', min("timestamp"), last(next_at ORDER BY n)) AS duration_seconds
FROM timed WHERE availability_flag = 0 GROUP BY api_name, n - n_same"""

CHECK_COVERAGE_SQL = f"""WITH {CLEANED_CTES},{DIM_CTES},
timed AS (
  SELECT api_name, CAST("timestamp" AS DATE) AS full_date, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS cycle
  FROM cleaned WHERE NOT timestamp_filled
)
SELECT a.api_name, d.full_date AS date, count(t.cycle) AS checks,
  CAST(count(DISTINCT t.cycle) AS INTEGER) AS cycles_covered, round(count(DISTINCT t.cycle) * 100 / 96.0::DOUBLE, 2) AS coverage
FROM dim_api a CROSS JOIN dim_date d LEFT JOIN timed t ON t.api_name = a.api_name AND t.full_date = d.full_date
WHERE d.full_date < DATE '{_AS_OF_DAY}' GROUP BY ALL"""

_COMPARED_MEANS = ", ".join(
    f"{_mean(f'CASE WHEN {condition} THEN {score} END')} AS {name}_{period}"
    for period, condition in (("now", "is_now"), ("before", "NOT is_now"))
    for name, score in (("l", "average_response_time"), ("r", "reliability_score"), ("h", "health_score"))
)
PERIOD_COMPARISON_SQL = f"""WITH {STAR_CTES},
periods AS (
  SELECT *, full_date >= DATE '{_TRAILING_START}' AS is_now FROM star
  WHERE full_date >= DATE '{_TRAILING_START - dt.timedelta(days=S.DEFAULT_TRAILING_DAYS)}'
),
means AS (
  SELECT api_name, bool_or(is_now) AS current, {_COMPARED_MEANS} FROM periods GROUP BY api_name
  UNION ALL SELECT 'All', bool_or(is_now), {_COMPARED_MEANS} FROM periods
)
SELECT api_name, round(l_now, 2), round(r_now, 2), round(h_now, 2),
  round((l_now - l_before) * 100 / nullif(l_before, 0), 1) AS latency_change,
  round((r_now - r_before) * 100 / nullif(r_before, 0), 1) AS reliability_change,
  round((h_now - h_before) * 100 / nullif(h_before, 0), 1) AS health_change
FROM means WHERE current"""

_CAPTURED_DAILY = DAILY_CTES.replace(f"{CLEANED_CTES},", "", 1).replace("FROM cleaned", "FROM captured", 1)
CAPTURE_TO_METRICS_SQL = f"""WITH {CLEANED_CTES},
captured AS (
  SELECT c.api_name, c."timestamp", r.status_code, r.response_time_ms, r.availability_flag
  FROM ({CHECKS_FROM_RESPONSES_SQL}) r JOIN cleaned c USING (monitoring_id)
),{_CAPTURED_DAILY}
SELECT d.api_name, d.date, n.n AS checks, {_SCORES}
FROM daily d JOIN daily_counts n ON n.api_name = d.api_name AND n.date = d.date"""


# Names without outer white space and in small letters; each stands for one service.
_BLANKS = " || ".join(f"chr({c})" for c in (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288))
_REPAIRED_CTES = f"""{CHECKED_CTES},
plain_names AS (
  SELECT lower(trim(api_name, {_BLANKS})) AS plain, min(api_name) AS right_name FROM dim_api GROUP BY plain HAVING count(*) = 1
),
repaired AS (
  SELECT c.monitoring_id, p.right_name, c.date
  FROM checked c JOIN plain_names p ON p.plain = lower(trim(c.api_name, {_BLANKS})) JOIN dim_date d ON d.full_date = c.date
  WHERE c.reason = 'unknown_service'
),
renamed AS (
  SELECT c.* REPLACE (coalesce(r.right_name, c.api_name) AS api_name) FROM cleaned c LEFT JOIN repaired r USING (monitoring_id)
)"""
_REPAIRED_DAILY = DAILY_CTES[len(CLEANED_CTES):].replace("FROM cleaned", "FROM renamed")
REPAIR_SERVICE_NAMES_SQL = f"""WITH {_REPAIRED_CTES}{_REPAIRED_DAILY},
gained AS (SELECT right_name AS api_name, date, count(*) AS repaired_checks FROM repaired GROUP BY ALL)
SELECT api_name, date, repaired_checks, {_SCORES} FROM gained JOIN daily USING (api_name, date)"""

ERROR_BUDGET_SQL = f"""WITH {CHECKED_CTES},
timed AS (
  SELECT api_name, year(date) AS year, month(date) AS month, "timestamp", availability_flag = 0 AS failed,
    count(*) OVER (PARTITION BY api_name, year(date), month(date)) AS n,
    sum(CAST(availability_flag = 0 AS INT)) OVER (
      PARTITION BY api_name, year(date), month(date) ORDER BY "timestamp", monitoring_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM checked WHERE reason IS NULL AND NOT timestamp_filled
)
SELECT api_name, year, month, count(*) AS checks, count(*) FILTER (WHERE failed) AS failed_checks,
  round(count(*) FILTER (WHERE failed) * 5000.0::DOUBLE / count(*), 2) AS budget_used,
  min("timestamp") FILTER (WHERE failed AND upto * 50 > n) AS exhausted_at
FROM timed GROUP BY api_name, year, month"""

LATENCY_SPIKES_SQL = f"""WITH {STAR_CTES},
measured AS (SELECT api_name, full_date AS date, average_response_time FROM star WHERE average_response_time > 0),
usual AS (
  SELECT a.api_name, a.date, a.average_response_time, quantile_disc(b.average_response_time, 0.5) AS usual_response_time
  FROM measured a JOIN measured b ON a.api_name = b.api_name AND b.date BETWEEN a.date - 28 AND a.date - 1
  GROUP BY ALL HAVING count(*) >= 7
)
SELECT * FROM usual WHERE average_response_time >= 2 * usual_response_time"""

RETRY_EFFECT_SQL = f"""WITH {CLEANED_CTES},
tries AS (
  SELECT monitoring_id, attempt, coalesce(status_code BETWEEN 200 AND 399, false) AS available,
    CASE WHEN elapsed_ms IS NULL OR isnan(elapsed_ms) THEN 0 ELSE elapsed_ms / 1000 END AS spent,
    row_number() OVER (PARTITION BY monitoring_id ORDER BY attempt) AS k, count(*) OVER (PARTITION BY monitoring_id) AS n
  FROM http_responses
),
checks AS (
  SELECT monitoring_id, max(n) AS n, bool_or(available) FILTER (WHERE k = 1) AS first_ok,
    bool_or(available) FILTER (WHERE k = n) AS last_ok, coalesce(sum(spent + 1.5 ** k) FILTER (WHERE k < n), 0) AS lost
  FROM tries GROUP BY monitoring_id
)
SELECT api_name, count(*) AS checks, count(*) FILTER (WHERE n > 1) AS retried_checks,
  count(*) FILTER (WHERE NOT first_ok AND last_ok) AS recovered_checks,
  round(count(*) FILTER (WHERE first_ok)::DOUBLE / count(*) * 100, 2) AS first_try_uptime,
  round(count(*) FILTER (WHERE last_ok)::DOUBLE / count(*) * 100, 2) AS uptime_percentage, sum(lost) AS retry_seconds
FROM checks JOIN cleaned USING (monitoring_id) WHERE api_name IS NOT NULL GROUP BY api_name"""

SHARED_FAILURES_SQL = f"""WITH {CHECKED_CTES},
cycles AS (
  SELECT api_name, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS cycle, bool_or(availability_flag = 0) AS failed
  FROM checked WHERE reason IS NULL AND NOT timestamp_filled GROUP BY ALL
)
SELECT a.api_name, b.api_name AS other_api_name, count(*) AS cycles, count(*) FILTER (WHERE a.failed) AS failed_cycles,
  count(*) FILTER (WHERE b.failed) AS other_failed_cycles, count(*) FILTER (WHERE a.failed AND b.failed) AS both_failed_cycles,
  round(nullif(corr(CAST(a.failed AS INT), CAST(b.failed AS INT)), 'NaN'::DOUBLE), 4) AS correlation
FROM cycles a JOIN cycles b ON a.cycle = b.cycle AND a.api_name < b.api_name GROUP BY ALL"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions import (
    as_of_literal,
    exact_mean,
    health_status,
    is_available,
    is_successful,
    parse_check_timestamp,
    percentage,
    round2,
    utc_date,
)
from vigil.operators.responses import response_size


def one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_round2_halves_on_the_scaled_value(spark):
    got = one(spark, round2(F.col("x")), "x double", [123.456, 2.675, 1.005, -1.255, 0.125, None])
    assert got == [123.46, 2.68, 1.0, -1.25, 0.13, None]


def test_exact_mean_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1, 100.0), (1, 200.0), (1, 300.0), (1, None), (1, float("nan")), (2, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(exact_mean(F.col("x")).alias("m")).collect())
    assert got == {1: 200.0, 2: None}


@pytest.mark.parametrize(
    "part,total,empty,expected",
    [(9, 10, 100.0, 90.0), (0, 0, 100.0, 100.0), (99, 100, 100.0, 99.0), (5, 100, 0.0, 5.0), (0, 0, 0.0, 0.0), (1, 3, 0.0, 33.33)],
)
def test_percentage(spark, part, total, empty, expected):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    assert df.select(percentage(F.col("p"), F.col("t"), empty)).first()[0] == expected


def test_status_predicates(spark):
    codes = [200, 302, 400, 500, None, 299, 300, 399]
    assert one(spark, is_available(F.col("c")), "c int", codes) == [True, True, False, False, False, True, True, True]
    assert one(spark, is_successful(F.col("c")), "c int", codes) == [True, False, False, False, False, True, False, False]


def test_health_status_boundaries(spark):
    df = spark.createDataFrame([(95.0, 98.0), (95.0, 97.99), (80.0, 90.0), (79.99, 100.0), (100.0, 89.99)], "h double, u double")
    got = [r[0] for r in df.select(health_status(F.col("h"), F.col("u"))).collect()]
    assert got == ["Healthy", "Degraded", "Degraded", "Offline", "Offline"]


SPELLINGS = [
    ("2026-03-05T10:43:28.788115+00:00", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("2026-03-05T10:43:28Z", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("2026-03-05T10:43:28.788Z", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("2026-03-05 16:13:28+05:30", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("2026-03-05T05:43:28-05:00", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("2026-03-05 10:43:28", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("  2026-03-05 10:43:28 ", dt.datetime(2026, 3, 5, 10, 43, 28)),
    ("03/05/2026 10:43", dt.datetime(2026, 3, 5, 10, 43, 0)),
    ("20260305", dt.datetime(2026, 3, 5, 0, 0, 0)),
    ("2026-06-05 16:07:01+05:30", dt.datetime(2026, 6, 5, 10, 37, 1)),
    ("2026-01-01T02:00:00+05:30", dt.datetime(2025, 12, 31, 20, 30, 0)),
    ("2026-13-45T99:00:00Z", None),
    ("2026-02-30 10:00:00", None),
    ("", None),
    ("N/A", None),
    ("NaT", None),
    ("yesterday", None),
    ("0", None),
    (None, None),
    ("2026-03-05", None),
    ("3/5/2026 10:43", None),
]


def test_parse_check_timestamp_spellings(spark):
    got = one(spark, parse_check_timestamp(F.col("t")), "t string", [s for s, _ in SPELLINGS])
    assert got == [e for _, e in SPELLINGS]


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-05T23:30:00Z",)], "t string")
        ts = parse_check_timestamp(F.col("t"))
        r = df.select(F.unix_seconds(ts), utc_date(ts), F.unix_seconds(as_of_literal("2026-05-01T00:00:00Z"))).first()
        assert r[0] == int(dt.datetime(2026, 3, 5, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        assert r[1] == dt.date(2026, 3, 5)
        assert r[2] == int(dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_response_size(spark):
    # Made-up header values and bodies, including junk and multi-byte text.
    cases = [
        ("1024", "x", 1024),
        (None, "hello world!", 12),
        (" 120 ", "ab", 120),
        ("-1", "ab", -1),
        ("+5", "ab", 5),
        ("abc", "é€", 5),
        ("", "", 0),
        ("1e3", "abcd", 4),
        ("12.5", "abc", 3),
        ("12345678901234567890", "ab", 2),
        ("abc", None, None),
    ]
    df = spark.createDataFrame([(c, b) for c, b, _ in cases], "c string, b string")
    got = [r[0] for r in df.select(response_size(F.col("c"), F.col("b"))).collect()]
    assert got == [e for _, _, e in cases]


def test_round2_on_tie_heavy_values(spark):
    got = one(spark, round2(F.col("x")), "x double", [1.005, 0.285, 2.675, 3.125])
    assert got == [1.0, 0.28, 2.68, 3.13]


@pytest.mark.parametrize(
    "checks,available,successful,latency,expected",
    [
        # uptime 100, SLA 90: reliability 0.7 * 100 + 0.3 * 90
        (10, 10, 9, 50.0, {"uptime_percentage": 100.0, "sla_score": 90.0, "reliability_score": 97.0}),
        # uptime 98.5, SLA 95
        (200, 197, 190, 0.0, {"uptime_percentage": 98.5, "sla_score": 95.0, "reliability_score": 97.45}),
        # error rate 10, latency 500: health 100 - 15 - 5
        (10, 9, 9, 500.0, {"error_rate": 10.0, "health_score": 80.0}),
        # no errors, latency 100: health 100 - 0 - 1
        (4, 4, 4, 100.0, {"error_rate": 0.0, "health_score": 99.0}),
        # no latency reading at all
        (3, 0, 0, None, {"average_response_time": 0.0, "health_score": 0.0}),
    ],
)
def test_kpi_formulas_on_literal_counts(spark, checks, available, successful, latency, expected):
    from vigil.operators.metrics import kpis_from_counts

    counts = spark.createDataFrame(
        [("svc", dt.date(2026, 3, 1), checks, available, successful, latency)],
        "api_name string, date date, checks long, available long, successful long, mean_latency double",
    )
    row = kpis_from_counts(counts).first().asDict()
    assert {k: row[k] for k in expected} == expected

import datetime as dt

from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions import keys
from vigil.operators.cleaning import clean_checks, duplicate_checks, timestamp_spellings
from vigil.operators.metrics import daily_metrics

AS_OF = "2026-05-01T00:00:00Z"
T0 = dt.datetime(2026, 3, 1, 12, 0)
T1 = dt.datetime(2026, 3, 2, 12, 0)


def raw(spark, records):
    return spark.createDataFrame(records, S.CHECK_LOG_SCHEMA)


def rec(mid, api="svc", ts="2026-03-05T10:00:00Z", code=200, lat=100.0, size=10, flag=1, msg=None, file="f1", landed=T0):
    return (mid, api, ts, code, lat, size, flag, msg, file, landed)


def test_earliest_landed_copy_wins_then_smaller_file(spark):
    df = raw(
        spark,
        [
            rec("a", code=503, flag=0, file="f2", landed=T1),
            rec("a", code=200, file="f1", landed=T0),
            rec("b", code=500, flag=0, file="f9", landed=T0),
            rec("b", code=201, file="f3", landed=T0),
            rec("b", code=201, file="f3", landed=T0),
            rec("A", code=404, flag=0),
        ],
    )
    got = {r["monitoring_id"]: r["status_code"] for r in clean_checks(df, AS_OF).collect()}
    assert got == {"a": 200, "b": 201, "A": 404}


def test_row_rules(spark):
    df = raw(
        spark,
        [
            rec("1", flag=0, msg=None, code=None, lat=float("nan")),
            rec("2", flag=0, msg="", code=503),
            rec("3", flag=1, msg=None),
            rec("4", flag=None, msg=None, ts=None),
            rec("5", flag=0, msg="boom", ts="junk"),
        ],
    )
    got = {r["monitoring_id"]: r for r in clean_checks(df, AS_OF).collect()}
    default = S.DEFAULT_ERROR_MESSAGE
    assert got["1"]["error_message"] == default and got["1"]["response_time_ms"] is None
    assert got["2"]["error_message"] == default
    assert got["3"]["error_message"] is None
    assert got["4"]["availability_flag"] == 0 and got["4"]["error_message"] is None
    assert got["4"]["timestamp"] == dt.datetime(2026, 5, 1)
    assert got["5"]["error_message"] == "boom" and got["5"]["timestamp"] == dt.datetime(2026, 5, 1)


def test_daily_kpis(spark):
    df = raw(
        spark,
        [
            rec("1", code=200, lat=100.0),
            rec("2", code=301, lat=200.0),
            rec("3", code=None, flag=0, lat=None),
            rec("4", code=503, flag=0, lat=300.0),
            rec("5", api="quiet", code=None, flag=0, lat=None),
            rec("6", api=None),
            rec("7", ts="2026-03-05T23:59:59-00:30"),
        ],
    )
    got = {(r["api_name"], r["date"]): r for r in daily_metrics(clean_checks(df, AS_OF)).collect()}
    assert set(got) == {("svc", dt.date(2026, 3, 5)), ("quiet", dt.date(2026, 3, 5)), ("svc", dt.date(2026, 3, 6))}
    day = got[("svc", dt.date(2026, 3, 5))]
    # 4 checks: 2 available (200, 301), 1 answered 2xx, latencies 100, 200, 300.
    assert day["uptime_percentage"] == 50.0
    assert day["error_rate"] == 50.0
    assert day["sla_score"] == 25.0
    assert day["average_response_time"] == 200.0
    assert day["reliability_score"] == 42.5
    assert day["health_score"] == 23.0
    quiet = got[("quiet", dt.date(2026, 3, 5))]
    assert quiet["average_response_time"] == 0.0 and quiet["health_score"] == 0.0 and quiet["uptime_percentage"] == 0.0


def test_kpi_literals_of_the_model(spark):
    # Reliability 0.7 * 98.5 + 0.3 * 95 and health 100 - 1.5 * 10 - 500 / 100.
    df = raw(spark, [rec(str(i), code=200 if i < 19 else 503, flag=1 if i < 19 else 0, lat=500.0) for i in range(20)])
    r = daily_metrics(clean_checks(df, AS_OF)).first()
    assert (r["uptime_percentage"], r["sla_score"], r["error_rate"]) == (95.0, 95.0, 5.0)
    assert r["reliability_score"] == 95.0
    assert r["health_score"] == 87.5


def test_health_is_clamped(spark):
    df = raw(spark, [rec("1", code=None, flag=0, lat=10000.0)])
    assert daily_metrics(clean_checks(df, AS_OF)).first()["health_score"] == 0.0


def test_duplicate_and_spelling_audits(spark):
    nan = float("nan")
    df = raw(
        spark,
        [
            rec("a", lat=nan, file="f1", landed=T0),
            rec("a", lat=nan, file="f1", landed=T0),
            rec("a", lat=nan, file="f2", landed=T1),
            rec("a", code=503, flag=0, lat=nan, file="f3", landed=T1),
            rec("b", msg=None, file="f1"),
            rec("b", msg=None, file="f1"),
            rec("c"),
        ],
    )
    got = {r["monitoring_id"]: tuple(r)[1:] for r in duplicate_checks(df).collect()}
    assert got == {"a": (4, 3, 2, T0, T1), "b": (2, 1, 1, T0, T0)}
    texts = raw(spark, [rec("1", ts=None), rec("2", ts=None), rec("3", ts="20260305"), rec("4", ts="x")])
    spelled = {r[0]: (r[1], r[2]) for r in timestamp_spellings(texts).collect()}
    assert spelled == {None: (None, 2), "20260305": (dt.datetime(2026, 3, 5), 1), "x": (None, 1)}


def test_cleaning_a_hot_id_keeps_one_row(spark):
    # One id holding most rows must still come out once, from its first copy.
    hot = [rec("hot", code=500 + (i % 3), file=f"f{i:04d}", landed=T1) for i in range(3000)]
    df = raw(spark, hot + [rec("hot", code=204, file="f0000", landed=T0), rec("cold")]).repartition(8)
    got = clean_checks(df, AS_OF).filter(F.col("monitoring_id") == "hot").collect()
    assert len(got) == 1 and got[0]["status_code"] == 204


def test_cleaning_is_the_same_when_too_many_ids_repeat(spark, monkeypatch):
    df = raw(spark, [rec("a", code=500, landed=T1), rec("a", code=204, landed=T0), rec("b"), rec("c"), rec("c", landed=T1)])
    few = sorted(map(str, clean_checks(df, AS_OF).collect()))
    monkeypatch.setattr(keys, "MAX_HASHES", 0)
    assert sorted(map(str, clean_checks(df, AS_OF).collect())) == few and len(few) == 3

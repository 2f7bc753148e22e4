import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.conftest import as_bag, rows
from vigil.operators import diagnostics, reports

DDL = "monitoring_id string, api_name string, timestamp timestamp, availability_flag int, error_message string"
T0 = dt.datetime(2026, 1, 1)


def runs_by_hand(checks):
    found = []
    for name, own in groupby(sorted(checks, key=lambda c: (c[1], c[2], c[0])), key=lambda c: c[1]):
        runs = [list(run) for _, run in groupby(own, key=lambda c: c[3])]
        for run, following in zip(runs, [*runs[1:], None]):
            if run[0][3] == 0:
                end = following[0][2] if following else None
                found.append((run[0][0], name, run[0][2], run[-1][2], len(run), run[0][4], end,
                              int((end - run[0][2]).total_seconds()) if end else None))
    return found


def test_outages_equal_runs_found_one_by_one(spark):
    # Made-up checks: several an hour, hours without any, and many equal times.
    rng = random.Random(5)
    checks = [
        (f"{i:04d}", rng.choice("abc"), T0 + dt.timedelta(minutes=20 * rng.randrange(300)), int(rng.random() < 0.4),
         rng.choice([None, "x", "y"]))
        for i in range(900)
    ]
    got = diagnostics.outages(spark.createDataFrame(checks, DDL))
    assert as_bag(rows(got)) == as_bag(runs_by_hand(checks))


def test_outages_of_no_checks(spark):
    assert diagnostics.outages(spark.createDataFrame([], DDL)).count() == 0


def test_coverage_shows_days_without_checks(spark):
    checks = spark.createDataFrame(
        [("1", "a", T0, 1, None), ("2", "a", T0 + dt.timedelta(minutes=14, seconds=59), 1, None),
         ("3", "a", T0 + dt.timedelta(minutes=15), 0, None), ("4", "a", T0 + dt.timedelta(hours=23, minutes=59), 1, None)],
        DDL)
    services = spark.createDataFrame([("a",), ("b",)], "api_name string")
    day, next_day = T0.date(), T0.date() + dt.timedelta(days=1)
    assert as_bag(rows(diagnostics.check_coverage(checks, services, day, next_day))) == as_bag([
        ("a", day, 4, 3, 3.13), ("a", next_day, 0, 0, 0.0), ("b", day, 0, 0, 0.0), ("b", next_day, 0, 0, 0.0)])


def test_shared_failures_count_common_cycles_only(spark):
    # Made-up checks, one a cycle over two days: "b" fails with "a", "c" never does, "d" has no common cycle.
    def at(cycle):
        return T0 + dt.timedelta(minutes=15 * cycle)

    checks = [(f"a{i}", "a", at(i), int(i % 4 > 0), None) for i in range(150)]
    checks += [(f"b{i}", "b", at(i), int(i % 4 > 0), None) for i in range(50, 190)]
    checks += [(f"c{i}", "c", at(i), 1, None) for i in range(47, 49)] + [("d", "d", at(500), 0, None)]
    checks.append(("a0 again", "a", at(0) + dt.timedelta(minutes=14, seconds=59), 1, None))
    assert as_bag(rows(diagnostics.shared_failures(spark.createDataFrame(checks, DDL)))) == as_bag([
        ("a", "b", 100, 25, 25, 25, 1.0), ("a", "c", 2, 1, 0, 0, None)])


def test_leaderboard_movement(spark):
    ddl = "api_name string, rank int, leaderboard_score double"
    now = spark.createDataFrame([("a", 2, 80.0), ("b", 1, 90.0), ("c", 3, 70.0)], ddl)
    before = spark.createDataFrame([("a", 1, 85.0), ("b", 2, 84.0)], ddl)
    assert rows(reports.leaderboard_movement(now, before)) == [
        ("b", 1, 90.0, 2, 84.0, 1), ("a", 2, 80.0, 1, 85.0, -1), ("c", 3, 70.0, None, None, None)]


def test_months_are_those_of_utc(spark):
    # Half an hour into March in UTC is still February in New York.
    checks = spark.createDataFrame(
        [("1", "a", dt.datetime(2026, 3, 1, 0, 30), 0, None), ("2", "a", dt.datetime(2026, 3, 1, 9), 0, None)], DDL
    ).withColumn("response_time_ms", F.lit(5.0)).cache()
    checks.count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [diagnostics.failure_causes(checks), diagnostics.latency_percentiles(checks), diagnostics.error_budget(checks)]
        assert [[(r.year, r.month) for r in table.collect()] for table in found] == [[(2026, 3)]] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_error_budget_reads_the_checks_once(spark, tmp_path):
    # Both failures of one second use the budget up; the made-up ids don't decide.
    at = dt.datetime(2026, 3, 1, 9)
    checks = [(str(i), "a", at + dt.timedelta(minutes=i // 2), int(i not in (4, 5)), None) for i in range(60)]
    spark.createDataFrame(checks, DDL).write.parquet(str(tmp_path / "checks"))
    found = diagnostics.error_budget(spark.read.parquet(str(tmp_path / "checks")))
    assert found.inputFiles() == []
    assert [(r.checks, r.failed_checks, r.exhausted_at) for r in found.collect()] == [(60, 2, at + dt.timedelta(minutes=2))]

import os

import pytest

from vigil.sources.warehouse import Warehouse

FACT_DDL = "check_key string, api_key string, status_code int, date_key int"


def table(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def content(warehouse, name):
    return sorted(tuple(r) for r in warehouse.read(name).select("check_key", "api_key", "status_code", "date_key").collect())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_upsert_new_batch_wins_and_moved_key_leaves_old_day(spark, warehouse):
    warehouse.upsert("fact_api_checks", table(spark, [("a", "k", 200, 1), ("b", "k", 200, 1), ("c", "k", 200, 2), ("d", "k", 200, 3)]))
    batch = table(spark, [("a", "k", 503, 2), ("d", "k", 500, 4), ("e", "k", 201, 2)])
    touched = warehouse.upsert("fact_api_checks", batch)
    assert sorted(touched) == [1, 2, 3, 4]
    expected = [("a", "k", 503, 2), ("b", "k", 200, 1), ("c", "k", 200, 2), ("d", "k", 500, 4), ("e", "k", 201, 2)]
    assert content(warehouse, "fact_api_checks") == expected
    # Day 3 lost its only row: the partition is empty, not stale.
    assert warehouse.read("fact_api_checks").filter("date_key = 3").count() == 0
    warehouse.upsert("fact_api_checks", batch)
    assert content(warehouse, "fact_api_checks") == expected


def test_upsert_of_keys_that_never_move_rewrites_only_batch_days(spark, warehouse):
    ddl = "metric_key string, api_key string, date_key int, sla_score double"
    first = spark.createDataFrame([("k_1", "k", 1, 90.0), ("k_2", "k", 2, 80.0)], ddl)
    warehouse.upsert("fact_api_metrics", first)
    touched = warehouse.upsert("fact_api_metrics", spark.createDataFrame([("k_2", "k", 2, 85.0), ("j_2", "j", 2, 70.0)], ddl))
    assert touched == [2]
    got = sorted(tuple(r) for r in warehouse.read("fact_api_metrics").select("metric_key", "sla_score").collect())
    assert got == [("j_2", 70.0), ("k_1", 90.0), ("k_2", 85.0)]
    parts = sorted(p for p in os.listdir(warehouse.path("fact_api_metrics")) if p.startswith("date_key="))
    assert parts == ["date_key=1", "date_key=2"]


def test_unpartitioned_upsert_keeps_rows_not_in_batch(spark, warehouse):
    ddl = "api_key string, api_name string, api_url string, api_category string"
    warehouse.upsert("dim_api", spark.createDataFrame([("1", "a", "u", "c"), ("2", "b", "u", "c")], ddl))
    warehouse.upsert("dim_api", spark.createDataFrame([("2", "b", "v", "d"), ("3", "c", "u", "c")], ddl))
    got = sorted(tuple(r) for r in warehouse.read("dim_api").collect())
    assert got == [("1", "a", "u", "c"), ("2", "b", "v", "d"), ("3", "c", "u", "c")]


def test_write_that_fails_leaves_a_small_table_as_it_was(spark, warehouse):
    from pyspark.sql import functions as F

    ddl = "api_key string, api_name string"
    warehouse.overwrite("dim_api", spark.createDataFrame([("1", "a")], ddl))
    broken = spark.createDataFrame([("2", "b"), ("3", "c")], ddl).withColumn(
        "api_name", F.when(F.col("api_key") == "3", F.raise_error(F.lit("cut off"))).otherwise(F.col("api_name")))
    with pytest.raises(Exception, match="cut off"):
        warehouse.upsert("dim_api", broken)
    assert [tuple(r) for r in warehouse.read("dim_api").collect()] == [("1", "a")]
    for n in range(6):
        warehouse.upsert("dim_api", spark.createDataFrame([("1", f"a{n}")], ddl))
    assert [tuple(r) for r in warehouse.read("dim_api").collect()] == [("1", "a5")]
    # Three complete versions stay, and what the broken write left.
    assert len(os.listdir(warehouse.path("dim_api"))) <= 4


def test_ready(spark, warehouse):
    assert warehouse.ready() is False
    ddl = "api_key string, api_name string, api_url string, api_category string"
    warehouse.overwrite("dim_api", spark.createDataFrame([], ddl))
    assert warehouse.ready() is False
    warehouse.overwrite("dim_api", spark.createDataFrame([("1", "a", "u", "c")], ddl))
    assert warehouse.ready() is True


def test_checks_of_a_day_are_stored_by_service(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(f"c{i}", f"s{i * 7 % 10}", 20260301 + i % 2) for i in range(200)]
    warehouse.overwrite("fact_api_checks", spark.createDataFrame(rows, "check_key string, api_key string, date_key int").repartition(5))
    files = glob.glob(str(tmp_path / "wh/fact_api_checks/date_key=*/*.parquet"))
    stored = [pq.ParquetFile(f).read()["api_key"].to_pylist() for f in files]
    assert sum(map(len, stored)) == 200 and all(keys == sorted(keys) for keys in stored)


def test_rows_that_come_by_day_are_written_without_a_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    ids = spark.range(0, 40, 1, 4)
    # Each task holds one day.
    checks = ids.selectExpr("cast(id as string) monitoring_id", "'svc' api_name", "'late' reason", "date_add(date'2026-03-01', int(id div 10)) date")
    warehouse.overwrite("quarantine_checks", checks, by_day=True)
    stored = warehouse.read("quarantine_checks")
    assert stored.count() == 40 and len(stored.inputFiles()) == 4


def test_upsert_leaves_days_without_replaced_rows_as_they_are(spark, warehouse):
    def files():
        return {f.split("/fact_api_checks/")[1] for f in warehouse.read("fact_api_checks").inputFiles()}

    first = [("a", "k", 200, 1), ("b", "k", 200, 2), ("c", "k", 200, 3)]
    warehouse.upsert("fact_api_checks", table(spark, first))
    before = files()
    batch = table(spark, [("d", "k", 200, 1), ("c", "k", 503, 3)])
    assert warehouse.upsert("fact_api_checks", batch) == [1, 3]
    kept = {f for f in before if not f.startswith("date_key=3/")}
    assert kept < files() and not (before - kept) & files()
    after = files()
    # What is stored already isn't written again.
    everything = warehouse.read("fact_api_checks").checkpoint()
    assert warehouse.upsert("fact_api_checks", everything) == [] and files() == after
    assert content(warehouse, "fact_api_checks") == [("a", "k", 200, 1), ("b", "k", 200, 2), ("c", "k", 503, 3), ("d", "k", 200, 1)]

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, rows
from vigil import schemas as S
from vigil.operators.references import ReferenceViolation
from vigil.plans.etl import STRICT, run_etl
from vigil.sources import tables
from vigil.sources.warehouse import Warehouse

AS_OF = "2026-05-01T00:00:00Z"
WAREHOUSE_TABLES = ["cleaned_checks", "daily_metrics", "dim_api", "dim_date", "fact_api_checks", "fact_api_metrics"]


def sources(spark, tables_dir):
    return (
        tables.read_check_log(spark, tables_dir),
        tables.read_monitor_config(spark, tables_dir),
        tables.read_api_catalog(spark, tables_dir),
    )


def snapshot(warehouse):
    return {t: as_bag(rows(warehouse.read(t))) for t in WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def etl_once(spark, small_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("etl") / "wh"))
    result = run_etl(*sources(spark, small_dir), warehouse, AS_OF)
    return result, snapshot(warehouse)


def test_counts_are_consistent(etl_once, spark, small_dir):
    result, snap = etl_once
    c = result.counts
    assert c["raw_rows"] == tables.read_check_log(spark, small_dir).count()
    assert c["cleaned_rows"] == len(snap["cleaned_checks"]) < c["raw_rows"]
    assert c["fact_check_rows"] + c["rejected_rows"] == c["cleaned_rows"]
    assert c["fact_metric_rows"] == len(snap["fact_api_metrics"])


def test_second_run_changes_nothing(etl_once, spark, small_dir):
    result, before = etl_once
    run_etl(*sources(spark, small_dir), result.warehouse, AS_OF)
    assert snapshot(result.warehouse) == before


def test_exports_have_header_and_order(etl_once):
    result, snap = etl_once
    folder = result.warehouse.path("exports")
    assert sorted(os.listdir(folder)) == ["health_scores", "leaderboard", "monthly_report", "reliability_scores", "sla_scores"]
    lines = []
    for part in sorted(glob.glob(f"{folder}/sla_scores/part-*.csv")):
        with open(part, newline="") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["api_name", "date", "sla_score"]
            lines.extend(reader)
    assert len(lines) == result.exports["sla_scores"] == len(snap["fact_api_metrics"])
    keys = [(r[1], r[0]) for r in lines]
    assert keys == sorted(keys, key=lambda k: (-int(k[0].replace("-", "")), k[1]))


def test_strict_mode_refuses_before_any_fact_write(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ReferenceViolation):
        run_etl(*sources(spark, small_dir), warehouse, AS_OF, mode=STRICT)
    assert not warehouse.exists("fact_api_checks") and not warehouse.exists("fact_api_metrics")


def test_strict_mode_loads_clean_batches(spark, small_dir, tmp_path):
    check_log, config, catalog = sources(spark, small_dir)
    known = [r[0] for r in config.select("api_name").filter(F.col("api_name").isNotNull()).collect()]
    parseable = F.col("timestamp").rlike(r"^2026-0[1-4]-\d\dT\d\d:\d\d:\d\dZ$")
    good = check_log.filter(F.col("api_name").isin(known) & parseable)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    result = run_etl(good, config, catalog, warehouse, AS_OF, mode=STRICT)
    assert result.counts["fact_check_rows"] == result.counts["cleaned_rows"] > 0


def test_empty_input_keeps_previous_cleaned_table(etl_once, spark):
    result, before = etl_once
    empty = spark.createDataFrame([], S.CHECK_LOG_SCHEMA)
    config = spark.createDataFrame([], "position int, api_name string, api_url string, api_category string, item_kind string")
    catalog = spark.createDataFrame([], "api_name string, api_url string, api_category string")
    run_etl(empty, config, catalog, result.warehouse, AS_OF)
    assert as_bag(rows(result.warehouse.read("cleaned_checks"))) == before["cleaned_checks"]


def test_first_run_without_rows_leaves_readable_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], S.CHECK_LOG_SCHEMA)
    config = spark.createDataFrame([(1, "svc", None, None, "name")], "position int, api_name string, api_url string, api_category string, item_kind string")
    catalog = spark.createDataFrame([], "api_name string, api_url string, api_category string")
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    result = run_etl(empty, config, catalog, warehouse, AS_OF)
    assert result.counts["fact_metric_rows"] == 0 and result.exports["leaderboard"] == 0
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table).columns
    from vigil.operators import dashboard
    from vigil.plans.model import Star

    star = Star.from_warehouse(warehouse)
    assert tuple(dashboard.status_counts(star.rows(), star.dim_api).first()) == (1, 1, 0, 0)

import csv
import datetime as dt
import glob

from vigil import schemas as S
from vigil.plans import jobs

CONFIG = "position int, api_name string, api_url string, api_category string, item_kind string"
CATALOG = "api_name string, api_url string, api_category string"


def test_reports_see_checks_that_land_and_exports_keep_blanks(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")

    def land(i, day):
        row = (i, "svc ", f"2026-03-0{day}T10:00:00Z", 200, 10.0, 1, 1, None, f"f{i}", dt.datetime(2026, 3, day, 12))
        spark.createDataFrame([row], S.CHECK_LOG_SCHEMA).write.mode("append").parquet(f"{tables_dir}/check_log.parquet")

    spark.createDataFrame([(1, "svc ", None, None, "name")], CONFIG).write.parquet(f"{tables_dir}/monitor_config.parquet")
    spark.createDataFrame([], CATALOG).write.parquet(f"{tables_dir}/api_catalog.parquet")
    land("a", 1)
    assert jobs.star_join_job(spark, tables_dir).count() == 1
    land("b", 2)
    exported = jobs.export_sla_scores_job(spark, tables_dir, export_dir=str(tmp_path / "out"))
    assert [(r.api_name, r.sla_score) for r in exported.collect()] == [("svc ", 100.0)] * 2
    lines = [row for part in sorted(glob.glob(str(tmp_path / "out/sla_scores/part-*"))) for row in csv.DictReader(open(part))]
    assert [row["api_name"] for row in lines] == ["svc ", "svc "]

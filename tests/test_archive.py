import datetime as dt

import pytest

from tests.conftest import as_bag, rows
from vigil.sources import archive, tables

DDL = "file_name string, landed_at timestamp, body string"
JAN, FEB = dt.datetime(2026, 1, 31, 23, 59), dt.datetime(2026, 2, 1)
# Made-up landing files: good, empty, broken and without a body.
FIRST = [("a", JAN, '[{"monitoring_id":"1"},{"monitoring_id":"1"}]'), ("b", JAN, "[]"), ("c", FEB, "{broken é"), ("d", FEB, None)]
LATER = [("e", FEB, '{"monitoring_id":"2"}'), ("a", FEB, "[]")]


def test_files_are_archived_once_and_come_back_as_they_landed(spark, tmp_path):
    folder = str(tmp_path / "archive")
    first, later = spark.createDataFrame(FIRST * 2, DDL), spark.createDataFrame(FIRST + LATER, DDL)
    assert archive.inventory(spark, folder).collect() == []
    archive.add_files(first, folder)
    assert as_bag(rows(archive.inventory(spark, folder))) == as_bag([(2026, 1, 2, 0, 2, 47), (2026, 2, 2, 2, 0, 10)])
    with pytest.raises(RuntimeError, match="lacks landing files"):
        archive.require_archived(later, folder)
    for _ in range(2):
        archive.add_files(later, folder)
        archive.require_archived(later, folder)
        assert as_bag(rows(archive.inventory(spark, folder))) == as_bag([(2026, 1, 2, 0, 2, 47), (2026, 2, 4, 2, 1, 33)])
    assert as_bag(rows(archive.read_files(spark, folder, 2026, 1))) == as_bag(FIRST[:2])
    assert as_bag(rows(archive.read_files(spark, folder, 2026, 2))) == as_bag(FIRST[2:] + LATER)


def test_many_files_share_an_archive_file(spark, tmp_path, small_dir):
    folder = tmp_path / "archive"
    files = tables.read_landing_files(spark, small_dir)
    archive.add_files(files.repartition(8), str(folder))
    months = list(folder.glob("year=*/month=*"))
    assert len(months) > 1 and all(len(list(month.glob("*.parquet"))) == 1 for month in months)

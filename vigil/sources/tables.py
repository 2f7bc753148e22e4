"""Readers of the landed tables, one Parquet dataset per table.

Each reader selects only the columns it is asked for, so the Parquet scan
reads no other column (see ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_check_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw check records as landed, with the landing file and time."""
    return read_table(spark, tables_dir, "check_log")


def read_monitor_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured services in list order."""
    return read_table(spark, tables_dir, "monitor_config")


def read_api_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built-in map of known services to url and category."""
    return read_table(spark, tables_dir, "api_catalog", ["api_name", "api_url", "api_category"])


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing JSON files as rows of (file_name, landed_at, body)."""
    return read_table(spark, tables_dir, "landing_files", ["file_name", "landed_at", "body"])


def read_http_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured HTTP attempts of the probes."""
    return read_table(spark, tables_dir, "http_responses")


def table_version(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> tuple:
    """Names, sizes and modification times of the tables' files: it changes
    whenever rows land."""
    files = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in store.listStatus(path)]
    return tuple(sorted(files))
